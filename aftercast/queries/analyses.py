"""Product history, model performance, plan revision, catalog quality and approximate queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aftercast.analysis import (
    history,
    models,
    planning,
    reconciliation,
    sketches,
    sku_clusters,
    sku_suggestions,
)
from aftercast.operators.fact import build_fact
from aftercast.periods import Period
from aftercast.queries.common import (
    TREND_WINDOW,
    DataSource,
    load_product_history,
    read,
    read_each,
    read_feeds,
    stored,
)
from aftercast.sources import sheets
from aftercast.sources.exports import get_latest_actuals


def product_history(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return each product's actuals, forecasts, errors and winner for every complete month."""
    return load_product_history(spark, data)


def rolling_wape_bias(spark: SparkSession, data: DataSource) -> DataFrame:
    """Compute each product's WAPE and bias over a rolling twelve-month window."""
    return history.compute_rolling_wape_bias(load_product_history(spark, data))


def winner_streaks(spark: SparkSession, data: DataSource) -> DataFrame:
    """Find streaks of three or more months in which a product has the same winning forecast."""
    return history.winner_streaks(load_product_history(spark, data))


def error_pareto(
    spark: SparkSession, data: DataSource, window: Period = TREND_WINDOW
) -> DataFrame:
    """Rank all products by their share of each forecast's absolute error."""
    return history.compute_error_pareto(load_product_history(spark, data, window))


def forecast_value_added(spark: SparkSession, data: DataSource) -> DataFrame:
    """Compare each forecast with a naive baseline of prior-year actuals, per month and BU."""
    return history.compute_forecast_value_added(stored(spark, data))


def restatement_impact(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the product results and winners that change when the actuals feed is loaded."""
    incoming_df = get_latest_actuals(read(spark, data, "actuals_feed"))
    return history.compute_restatement_impact(stored(spark, data), incoming_df)


def model_leaderboard(spark: SparkSession, data: DataSource) -> DataFrame:
    """Rank each product's statistical models by WAPE."""
    input_dfs = read_each(spark, data, "stats_forecast", "actuals_monthly")
    return models.build_model_leaderboard(*input_dfs)


def accuracy_by_horizon(spark: SparkSession, data: DataSource) -> DataFrame:
    """Compute each model's accuracy by forecast horizon in months."""
    runs_df = read(spark, data, "forecast_runs")
    return models.compute_accuracy_by_horizon(stored(spark, data), runs_df)


def stats_rerun_overcount(spark: SparkSession, data: DataSource) -> DataFrame:
    """Report where summing all model runs inflates the statistical forecast, and by how much."""
    return models.compute_rerun_overcount(read(spark, data, "stats_forecast"))


def budget_forecast_actual(spark: SparkSession, data: DataSource) -> DataFrame:
    """Compare budget, current marketing forecast and actuals per family, monthly and YTD."""
    sheet_df, catalog_df, actuals_df = read_each(
        spark, data, "marketing_sheet", "product_catalog", "actuals_monthly"
    )
    return planning.compare_budget_forecast_actuals(
        sheets.read_forecast(sheet_df).rows, catalog_df, actuals_df
    )


def snapshot_revisions(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return every change that planners made to a forecast between snapshots."""
    return planning.find_snapshot_revisions(
        sheets.parse_valid_sheets(read(spark, data, "marketing_sheet"))
    )


def shared_sku_clusters(spark: SparkSession, data: DataSource) -> DataFrame:
    """Group catalog products into connected components linked by shared SKUs."""
    return sku_clusters.cluster_products_by_shared_sku(
        read(spark, data, "product_catalog")
    )


def skipped_sku_suggestions(spark: SparkSession, data: DataSource) -> DataFrame:
    """Suggest the nearest catalog SKU within edit distance 2 for each unmapped marketing code."""
    input_dfs = read_each(spark, data, "marketing_forecast", "product_catalog")
    return sku_suggestions.suggest_skus(*input_dfs)


def reconcile_stats_to_plan(spark: SparkSession, data: DataSource) -> DataFrame:
    """Scale the statistical forecasts to the marketing totals per family and per manager."""
    return reconciliation.reconcile_stats_to_plan(build_fact(stored(spark, data)))


def approx_error_quantiles(spark: SparkSession, data: DataSource) -> DataFrame:
    """Estimate median and tail quantiles of product percentage errors, per month and forecast."""
    return sketches.compute_error_quantiles(load_product_history(spark, data))


def approx_feed_cardinality(spark: SparkSession, data: DataSource) -> DataFrame:
    """Estimate the number of distinct products in each feed, per month and overall."""
    return sketches.estimate_feed_cardinality(read_feeds(spark, data))


def approx_frequent_keys(spark: SparkSession, data: DataSource) -> DataFrame:
    """Find the products and locations that account for at least 1% of the marketing rows."""
    return sketches.find_frequent_keys(read(spark, data, "marketing_forecast"))
