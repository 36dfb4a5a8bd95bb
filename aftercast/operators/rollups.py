"""Aggregate actuals and model forecasts by product group, BU and month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aftercast.functions.dates import month_start
from aftercast.functions.metrics import zero_if_missing
from aftercast.functions.text import clean_bu_key, clean_key
from aftercast.rules import DEFAULT_RULES, Rules

PRODUCT_KEY = ("product_key", "bu_key")
ROLLUP_KEY = ("month_start", *PRODUCT_KEY)
CANDIDATE_COLUMNS = ("blend_sum", "recommended_sum")


def with_rollup_key(
    df: DataFrame, date_column: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add the month and normalized keys to actuals or model forecasts, dropping null dates."""
    return df.filter(F.isnotnull(date_column)).withColumns(
        {
            "month_start": month_start(date_column),
            "product_key": clean_key("product_code"),
            "bu_key": clean_bu_key("bu_code", rules.bu_aliases),
        }
    )


def roll_up_actuals(actuals: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Sum actuals by key across all rows and loads. A null key forms its own group."""
    keyed = with_rollup_key(actuals, "month_start", rules)
    return keyed.groupBy(*ROLLUP_KEY).agg(
        F.sum(zero_if_missing("actuals")).alias("actuals")
    )


def sum_candidates(
    stats: DataFrame, rules: Rules = DEFAULT_RULES, *extra_keys: str
) -> DataFrame:
    """Sum the blend and recommended forecasts into separate columns in a single pass.

    A sum is null if and only if the key has no matching rows, so the sums can be re-aggregated.
    """
    is_blend = clean_key("model_type") == rules.preferred_model
    is_recommended = F.col("recommended_model")
    value = zero_if_missing("forecast_value")
    return (
        with_rollup_key(
            stats.filter(is_recommended | is_blend), "forecast_month", rules
        )
        .groupBy(*ROLLUP_KEY, *extra_keys)
        .agg(
            F.sum(F.when(is_blend, value)).alias("blend_sum"),
            F.sum(F.when(is_recommended, value)).alias("recommended_sum"),
        )
    )


def _select_candidate(candidates: DataFrame, has_blend: Column) -> DataFrame:
    forecast_columns = {
        "basis": F.when(has_blend, "blend").otherwise("recommended"),
        "stats_fcast": F.when(has_blend, F.col("blend_sum")).otherwise(
            F.col("recommended_sum")
        ),
    }
    return candidates.withColumns(forecast_columns).drop(*CANDIDATE_COLUMNS)


def select_forecast_per_run(candidates: DataFrame) -> DataFrame:
    """Select the forecast for each key and run; ``run_age`` is 1 for the key's latest run.

    The basis is chosen across all runs of a key. Each window partition has one row per run.
    """
    key_window = Window.partitionBy(*ROLLUP_KEY)
    selected = _select_candidate(candidates, F.count("blend_sum").over(key_window) > 0)
    run_age = F.row_number().over(key_window.orderBy(F.desc_nulls_last("run_id")))
    return selected.filter(F.isnotnull("stats_fcast")).withColumn("run_age", run_age)


def run_columns(rules: Rules) -> tuple[str, ...]:
    """Return the extra columns that candidates must be grouped by for ``select_forecast``."""
    return ("run_id",) if rules.latest_run_only else ()


def select_forecast(candidates: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Select each key's blend forecast, even if it sums to 0, falling back to the recommended one."""
    if rules.latest_run_only:
        return (
            select_forecast_per_run(candidates)
            .filter("run_age = 1")
            .drop("run_id", "run_age")
        )
    return _select_candidate(candidates, F.isnotnull("blend_sum"))


def roll_up_stats(stats: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return one statistical forecast per key, with its ``basis`` (blend or recommended)."""
    return select_forecast(sum_candidates(stats, rules, *run_columns(rules)), rules)
