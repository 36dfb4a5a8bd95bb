"""Statistical model evaluation: rankings, accuracy by horizon and overcounting from reruns."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aftercast.functions.dates import month_index
from aftercast.functions.metrics import abs_error, safe_divide
from aftercast.functions.text import clean_key
from aftercast.operators.coverage import filter_by_months, get_distinct_months
from aftercast.operators.fact import (
    Inputs,
    join_rollup,
    filter_scored_units,
    with_product_key,
)
from aftercast.operators.mapping import roll_up_marketing
from aftercast.operators.relational import first_per_key, join_null_safe
from aftercast.operators.rollups import (
    PRODUCT_KEY,
    ROLLUP_KEY,
    select_forecast_per_run,
    roll_up_actuals,
    sum_candidates,
    with_rollup_key,
)
from aftercast.rules import DEFAULT_RULES, Rules


def _clean_model_forecasts(stats: DataFrame, rules: Rules) -> DataFrame:
    """Drop rows missing a month, product, BU, model or value, and normalize the keys."""
    complete_rows = stats.dropna(
        subset=["product_code", "bu_code", "model_type", "forecast_value"]
    )
    return with_rollup_key(complete_rows, "forecast_month", rules).select(
        *ROLLUP_KEY, clean_key("model_type").alias("model"), "forecast_value", "run_id"
    )


def build_model_leaderboard(
    stats: DataFrame, actuals: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Rank the models of each product and BU by the WAPE of their latest forecast per month."""
    latest_forecasts = first_per_key(
        _clean_model_forecasts(stats, rules),
        [*ROLLUP_KEY, "model"],
        [F.desc_nulls_last("run_id"), F.desc("forecast_value")],
    )
    rank_window = Window.partitionBy(*PRODUCT_KEY).orderBy(
        F.asc_nulls_last("wape"), "model"
    )
    return (
        latest_forecasts.join(roll_up_actuals(actuals, rules), list(ROLLUP_KEY))
        .groupBy(*PRODUCT_KEY, "model")
        .agg(
            F.count("*").cast("int").alias("months"),
            F.sum("actuals").alias("actuals_sum"),
            F.sum(abs_error("forecast_value")).alias("abs_error_sum"),
        )
        .withColumn(
            "wape",
            F.when(
                F.col("actuals_sum") > 0, safe_divide("abs_error_sum", "actuals_sum")
            ),
        )
        .withColumn("model_rank", F.row_number().over(rank_window))
    )


def compute_accuracy_by_horizon(
    inputs: Inputs, runs: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute accuracy and WAPE per units, model and horizon (months from run to forecast month).

    Only products scored in the report are included, because their units come from the catalog.
    """
    plan_rollup = with_product_key(
        filter_scored_units(roll_up_marketing(inputs.marketing, inputs.catalog, rules))
    )
    closed_plan = filter_by_months(
        plan_rollup, get_distinct_months(inputs.actuals, "month_start")
    )
    actuals = join_rollup(
        closed_plan, roll_up_actuals(inputs.actuals, rules), "actuals"
    )
    actuals = actuals.select(*ROLLUP_KEY, "units", "actuals").distinct()
    horizon = month_index("month_start") - month_index("run_dtm")
    return (
        join_null_safe(_clean_model_forecasts(inputs.stats, rules), actuals, ROLLUP_KEY)
        .join(runs, "run_id")
        .groupBy("units", "model", horizon.alias("horizon"))
        .agg(
            F.count("*").alias("forecasts"),
            safe_divide(F.sum("actuals"), F.sum("forecast_value")).alias("accuracy"),
            safe_divide(F.sum(abs_error("forecast_value")), F.sum("actuals")).alias(
                "wape"
            ),
        )
    )


def compute_rerun_overcount(
    stats: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """For keys with multiple runs, split the total forecast into latest run and overcount."""
    is_latest_run = F.col("run_age") == 1
    forecast = F.col("stats_fcast")
    return (
        select_forecast_per_run(sum_candidates(stats, rules, "run_id"))
        .groupBy(*ROLLUP_KEY, "basis")
        .agg(
            F.count("*").cast("int").alias("run_count"),
            F.max("run_id").alias("latest_run_id"),
            F.sum(forecast).alias("all_runs_fcast"),
            F.sum(F.when(is_latest_run, forecast)).alias("latest_run_fcast"),
            F.sum(F.when(~is_latest_run, forecast)).alias("overcount"),
        )
        .filter("run_count > 1")
    )
