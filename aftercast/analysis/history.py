"""Monthly forecast history per product and the metrics derived from it.

Each series has one row per month, so its window partition is bounded by the number of months.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aftercast.functions.dates import month_index
from aftercast.functions.metrics import (
    SIDES,
    ForecastSide,
    abs_error,
    accuracy,
    bias,
    safe_divide,
    wape,
    winner,
)
from aftercast.operators.coverage import get_complete_months, filter_by_months
from aftercast.operators.fact import (
    FACT_AMOUNTS,
    Inputs,
    roll_up,
    filter_scored_units,
    with_errors,
)
from aftercast.operators.relational import join_null_safe, with_row_numbers, sum_columns
from aftercast.operators.rollups import (
    PRODUCT_KEY,
    ROLLUP_KEY,
    roll_up_actuals,
    with_rollup_key,
)
from aftercast.operators.upsert import upsert_actuals
from aftercast.rules import DEFAULT_RULES, Rules
from aftercast.storage import materialize

SERIES_KEY = ("units", "bu_code", "product")
HISTORY_KEY = (*SERIES_KEY, "month_start")
FORECAST_COLUMNS = tuple(side.forecast for side in SIDES)

# Differences up to this value are treated as floating-point noise.
FLOAT_TOLERANCE = 1e-6

_NAIVE = ForecastSide(name="naive", prefix="naive", label="Naive")


def _pick_winner(actuals_col: str) -> Column:
    return winner(*(accuracy(side, actuals_col) for side in SIDES))


def _sum_by_series(rollup: DataFrame, inputs: Inputs, *amount_cols: str) -> DataFrame:
    """Sum the amount columns per series and month, for complete months only.

    The series determines the normalized keys; grouping by them too preserves the partitioning.
    """
    scored = filter_scored_units(rollup).filter(F.isnotnull("product"))
    totals = scored.groupBy(*HISTORY_KEY, *PRODUCT_KEY).agg(*sum_columns(*amount_cols))
    return filter_by_months(totals, get_complete_months(inputs))


def _build_keyed_history(inputs: Inputs, rules: Rules) -> DataFrame:
    rollup = roll_up(inputs, rules).side_by_side()
    return with_errors(_sum_by_series(rollup, inputs, "actuals", *FORECAST_COLUMNS))


def build_product_history(inputs: Inputs, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return actuals, forecasts, errors and the winner per series for months all feeds cover."""
    history = _build_keyed_history(inputs, rules).drop(*PRODUCT_KEY)
    return history.withColumn("winner", _pick_winner("actuals"))


def compute_restatement_impact(
    inputs: Inputs, incoming: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return history rows whose actuals change when ``incoming`` is upserted; flag winner changes.

    Only stored rows that match an incoming row on product, BU and month are restated.
    """
    incoming = materialize(incoming, "incoming")
    keys = with_rollup_key(incoming, "month_start", rules).select(*ROLLUP_KEY)
    stored = with_rollup_key(inputs.actuals, "month_start", rules)
    affected = materialize(
        join_null_safe(stored, keys, ROLLUP_KEY, "left_semi"), "affected"
    )
    after = roll_up_actuals(upsert_actuals(affected, incoming), rules)
    before = (
        roll_up(inputs, rules)
        .side_by_side()
        .withColumnRenamed("actuals", "actuals_before")
    )
    joined = before.join(after, list(ROLLUP_KEY), "left")
    joined = joined.withColumn("actuals_after", F.coalesce("actuals", "actuals_before"))
    winners = (
        _pick_winner(f"actuals_{suffix}").alias(f"winner_{suffix}")
        for suffix in ("before", "after")
    )
    return (
        _sum_by_series(
            joined, inputs, "actuals_before", "actuals_after", *FORECAST_COLUMNS
        )
        .filter(abs_error("actuals_after", "actuals_before") > FLOAT_TOLERANCE)
        .select(*HISTORY_KEY, "actuals_before", "actuals_after", *winners)
        .withColumn("winner_changed", F.expr("winner_before != winner_after"))
    )


def build_error_metrics() -> list[Column]:
    """Build WAPE and bias columns per side. Expects summed amounts named as in the fact table."""
    return [
        metric(side).alias(f"{side.prefix}_{name}")
        for name, metric in (("wape", wape), ("bias", bias))
        for side in SIDES
    ]


def compute_rolling_wape_bias(history: DataFrame, months: int = 12) -> DataFrame:
    """Compute WAPE and bias over trailing calendar months; gaps leave fewer rows in the window."""
    trailing_window = (
        Window.partitionBy(*SERIES_KEY)
        .orderBy(month_index("month_start"))
        .rangeBetween(1 - months, 0)
    )
    return history.select(
        *HISTORY_KEY,
        F.count("*").over(trailing_window).cast("int").alias("months"),
        *(F.sum(name).over(trailing_window).alias(name) for name in FACT_AMOUNTS),
    ).select(
        *HISTORY_KEY,
        "months",
        F.col("actuals").alias("actuals_sum"),
        *build_error_metrics(),
    )


def winner_streaks(history: DataFrame, min_months: int = 3) -> DataFrame:
    """Find consecutive months won by one side; streaks ending in the latest month are ``ongoing``."""
    # Gaps and islands: month index minus row number is constant across consecutive months.
    winner_window = Window.partitionBy(*SERIES_KEY, "winner").orderBy("month_start")
    streak_id = month_index("month_start") - F.row_number().over(winner_window)
    streaks = materialize(
        history.withColumn("run", streak_id)
        .groupBy(*SERIES_KEY, "winner", "run")
        .agg(
            F.min("month_start").alias("first_month"),
            F.max("month_start").alias("last_month"),
            F.count("*").cast("int").alias("months"),
        ),
        "runs",
    )
    latest_month = streaks.agg(F.max("last_month")).scalar()
    has_winner = F.col("winner").isin(*(side.label for side in SIDES))
    return streaks.filter(has_winner & (F.col("months") >= min_months)).select(
        *SERIES_KEY,
        "first_month",
        "last_month",
        "winner",
        "months",
        (F.col("last_month") == latest_month).alias("ongoing"),
    )


def unpivot_errors_by_side(
    df: DataFrame, id_cols: list[str], value_col: str
) -> DataFrame:
    """Unpivot each row to one row per ``model_side``, with its absolute error in ``value_col``."""
    error_cols = [F.col(side.abs_error).alias(side.name) for side in SIDES]
    return df.unpivot(id_cols, error_cols, "model_side", value_col)


def compute_error_pareto(history: DataFrame) -> DataFrame:
    """Rank series by absolute error per units and side, with individual and cumulative shares."""
    series_errors = history.groupBy(*SERIES_KEY).agg(
        *sum_columns(*(side.abs_error for side in SIDES))
    )
    partition_cols = ["units", "model_side"]
    ranked = with_row_numbers(
        unpivot_errors_by_side(series_errors, list(SERIES_KEY), "abs_error_sum"),
        partition_cols,
        [F.desc("abs_error_sum"), "bu_code", "product"],
        accumulate="abs_error_sum",
    )
    # At most four rows to broadcast. Use the last running total so the shares end at exactly 1.
    totals = ranked.groupBy(*partition_cols).agg(F.max("running_total").alias("total"))
    return ranked.join(F.broadcast(totals), partition_cols).select(
        *partition_cols,
        "bu_code",
        "product",
        "abs_error_sum",
        F.col("row_no").alias("error_rank"),
        safe_divide("abs_error_sum", "total").alias("error_share"),
        safe_divide("running_total", "total").alias("cumulative_share"),
    )


def _build_naive_forecast(actuals_rollup: DataFrame) -> DataFrame:
    """Build the seasonal naive forecast, ``naive_fcast``, by shifting actuals forward 12 months."""
    shifted = actuals_rollup.withColumn("month_start", F.add_months("month_start", 12))
    return shifted.withColumnRenamed("actuals", _NAIVE.forecast)


def compute_forecast_value_added(
    inputs: Inputs, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute each side's WAPE improvement over the naive forecast, for rows that have one."""
    all_sides = (_NAIVE, *SIDES)
    group_cols = ("month_start", "units", "bu_code")
    return (
        _build_keyed_history(inputs, rules)
        .join(
            _build_naive_forecast(roll_up_actuals(inputs.actuals, rules)),
            list(ROLLUP_KEY),
        )
        .withColumn(_NAIVE.abs_error, abs_error(_NAIVE.forecast))
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("products"),
            *sum_columns("actuals", *(s.abs_error for s in all_sides)),
        )
        .select(
            *group_cols,
            "products",
            *(wape(side).alias(f"{side.prefix}_wape") for side in all_sides),
            *(
                (wape(_NAIVE) - wape(side)).alias(f"{side.prefix}_value_added")
                for side in SIDES
            ),
        )
    )
