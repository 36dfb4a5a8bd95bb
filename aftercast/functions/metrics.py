"""Forecast accuracy metrics and winner selection rules."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from aftercast.functions.text import ColumnLike, as_column

ACCURACY = "accuracy"
WAPE = "wape"


@dataclass(frozen=True)
class ForecastSide:
    """One of the competing forecasts, with its column names and display label."""

    name: str
    prefix: str
    label: str

    @property
    def forecast(self) -> str:
        return f"{self.prefix}_fcast"

    @property
    def abs_error(self) -> str:
        return f"{self.prefix}_abs_error"


STATS = ForecastSide(name="stats_model", prefix="stats", label="Stats Model")
MARKETING = ForecastSide(name="marketing", prefix="marketing", label="Marketing")
SIDES = (STATS, MARKETING)

# Loss function for each goal; the side with the lower loss wins.
_LOSS_BY_GOAL = {
    "nearest_one": lambda value: F.abs(value - 1.0),
    "lowest": lambda value: value,
    "highest": lambda value: -value,
}


def zero_if_missing(value: ColumnLike) -> Column:
    """Replace null and NaN with 0 so the value is safe to sum."""
    zero = F.lit(0.0)
    return F.coalesce(F.nanvl(value, zero), zero)


def safe_divide(numerator: ColumnLike, divisor: ColumnLike) -> Column:
    """Divide, returning null if the divisor is 0. Adding 0.0 normalizes -0.0 to 0.0."""
    return F.try_divide(numerator, divisor) + 0.0


def abs_error(forecast: ColumnLike, actuals: ColumnLike = "actuals") -> Column:
    return F.abs(as_column(actuals) - as_column(forecast))


def accuracy(side: ForecastSide, actuals: ColumnLike = "actuals") -> Column:
    """Return actuals divided by forecast: 1 is exact, and above 1 is an under-forecast."""
    return safe_divide(actuals, side.forecast)


def wape(side: ForecastSide) -> Column:
    """Return the weighted absolute percentage error: absolute error divided by signed actuals."""
    return safe_divide(side.abs_error, "actuals")


def bias(side: ForecastSide) -> Column:
    """Return the signed error (forecast minus actuals) as a fraction of actuals."""
    return safe_divide(F.col(side.forecast) - F.col("actuals"), "actuals")


def winner(
    stats: ColumnLike, marketing: ColumnLike, goal: str = "nearest_one"
) -> Column:
    """Return the winning side's label, ``Tie``, or '' if either value is null.

    ``goal`` is ``nearest_one`` (accuracy), ``lowest`` (errors) or ``highest``.
    """
    stats_loss, marketing_loss = (
        _LOSS_BY_GOAL[goal](as_column(value)) for value in (stats, marketing)
    )
    return (
        F.when(stats_loss < marketing_loss, STATS.label)
        .when(stats_loss > marketing_loss, MARKETING.label)
        .when(stats_loss == marketing_loss, "Tie")
        .otherwise("")
    )


def metric_winner(stats: str, marketing: str) -> Column:
    """Return the winner of a dashboard row, choosing the goal based on its ``metric``."""
    is_wape = F.col("metric") == WAPE
    return F.when(is_wape, winner(stats, marketing, "lowest")).otherwise(
        winner(stats, marketing)
    )


def priority_sort_key(value: ColumnLike, priority_values: tuple[str, ...]) -> Column:
    """Return a sort key that ranks ``priority_values`` first, in order, and all others last."""
    column = as_column(value)
    rank = F.lit(len(priority_values))
    for index, priority_value in enumerate(priority_values):
        rank = F.when(column == priority_value, index).otherwise(rank)
    return rank
