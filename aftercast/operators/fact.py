"""The accuracy fact table: actuals, both forecasts and their errors per month and catalog group."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aftercast.functions.metrics import SIDES, abs_error
from aftercast.functions.text import clean_key
from aftercast.operators.catalog import GROUP, SCORED_UNITS
from aftercast.operators.mapping import roll_up_marketing
from aftercast.operators.rollups import ROLLUP_KEY, roll_up_actuals, roll_up_stats
from aftercast.rules import DEFAULT_RULES, Rules

FACT_KEY = ("month_start", *GROUP)
FACT_AMOUNTS = (
    "actuals",
    "stats_fcast",
    "marketing_fcast",
    "stats_abs_error",
    "marketing_abs_error",
)
FEED_DATES = {
    "marketing": "forecast_month",
    "stats": "forecast_month",
    "actuals": "month_start",
}


@dataclass(frozen=True)
class Inputs:
    """The three feeds and the catalog, each with the schema of its stored table."""

    marketing: DataFrame
    catalog: DataFrame
    stats: DataFrame
    actuals: DataFrame

    def feed(self, name: str) -> DataFrame:
        return getattr(self, name)

    def dated(self, predicate: Callable[[str], Column]) -> Inputs:
        """Filter each feed by ``predicate``, which receives the name of the feed's date column."""
        feeds = {
            name: self.feed(name).filter(predicate(column))
            for name, column in FEED_DATES.items()
        }
        return replace(self, **feeds)


def with_product_key(groups: DataFrame) -> DataFrame:
    """Add the normalized keys used to join catalog groups to actuals and model forecasts."""
    return groups.withColumns(
        {"product_key": clean_key("product"), "bu_key": clean_key("bu_code")}
    )


def join_rollup(keyed_groups: DataFrame, rollup: DataFrame, column: str) -> DataFrame:
    """Left join a rollup on product, BU and month. Each group gets the full amount, or 0."""
    joined = keyed_groups.join(
        rollup.select(*ROLLUP_KEY, column), list(ROLLUP_KEY), "left"
    )
    return joined.withColumn(column, F.coalesce(column, F.lit(0.0)))


def with_errors(df: DataFrame) -> DataFrame:
    """Add each forecast's absolute error."""
    return df.withColumns({side.abs_error: abs_error(side.forecast) for side in SIDES})


def with_actuals(forecasts: DataFrame, actuals_rollup: DataFrame) -> DataFrame:
    """Replace the actuals in fact rows and recompute the errors."""
    keyed = with_product_key(forecasts.drop("actuals"))
    return _to_fact(join_rollup(keyed, actuals_rollup, "actuals"))


def _to_fact(amounts: DataFrame) -> DataFrame:
    return with_errors(amounts).select(*FACT_KEY, *FACT_AMOUNTS)


class Rollups(NamedTuple):
    """Monthly aggregates of the three feeds."""

    marketing: DataFrame
    stats: DataFrame
    actuals: DataFrame

    def side_by_side(self) -> DataFrame:
        """Join model forecasts and actuals onto the marketing groups, keeping the join keys.

        A downstream join or aggregation that includes those keys and the month needs no shuffle.
        If the marketing rollup already has the keys, they are reused to preserve its partitioning.
        """
        has_join_keys = set(ROLLUP_KEY) <= set(self.marketing.columns)
        groups = self.marketing if has_join_keys else with_product_key(self.marketing)
        forecasts = join_rollup(groups, self.stats, "stats_fcast")
        return join_rollup(forecasts, self.actuals, "actuals")

    def fact(self) -> DataFrame:
        return _to_fact(self.side_by_side())


def roll_up(inputs: Inputs, rules: Rules = DEFAULT_RULES) -> Rollups:
    """Aggregate each feed by month, mapping marketing rows to catalog groups."""
    return Rollups(
        roll_up_marketing(inputs.marketing, inputs.catalog, rules),
        roll_up_stats(inputs.stats, rules),
        roll_up_actuals(inputs.actuals, rules),
    )


def build_fact(inputs: Inputs, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Build the fact table for all months, scanning each input once."""
    return roll_up(inputs, rules).fact()


def filter_scored_units(fact: DataFrame) -> DataFrame:
    """Filter to rows with known units. Others stay in the fact table but cannot be aggregated."""
    return fact.filter(F.col("units").isin(*SCORED_UNITS))
