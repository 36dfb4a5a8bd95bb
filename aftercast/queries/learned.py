"""Queries that train models on earlier months and apply them to later months."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from aftercast.learning import blend, seasonal, segments, winner_choice
from aftercast.operators.rollups import roll_up_actuals
from aftercast.periods import Period
from aftercast.queries.common import (
    HOLDOUT_PERIOD,
    DataSource,
    load_product_history,
    read,
    read_each,
)
from aftercast.sources.exports import get_latest_actuals


def learned_blend_weights(
    spark: SparkSession, data: DataSource, test_from: date = HOLDOUT_PERIOD.first
) -> DataFrame:
    """Fit blend weights for the two forecasts per BU and evaluate them on the holdout period."""
    return blend.evaluate_blend_weights(load_product_history(spark, data), test_from)


def learned_winner_choice(
    spark: SparkSession, data: DataSource, test_from: date = HOLDOUT_PERIOD.first
) -> DataFrame:
    """Predict the statistical model's win probability per product, before the month's actuals are known."""
    return winner_choice.predict_winners(load_product_history(spark, data), test_from)


def learned_error_segments(spark: SparkSession, data: DataSource) -> DataFrame:
    """Cluster products into five segments by forecast error and bias."""
    return segments.assign_error_segments(load_product_history(spark, data))


def learned_challenger_forecast(
    spark: SparkSession, data: DataSource, horizon: Period = HOLDOUT_PERIOD
) -> DataFrame:
    """Return a challenger forecast fitted on past actuals only, with the naive baseline and actuals."""
    actuals_df = roll_up_actuals(read(spark, data, "actuals_monthly"))
    return seasonal.build_challenger_forecast(actuals_df, horizon)


def learned_actuals_anomalies(spark: SparkSession, data: DataSource) -> DataFrame:
    """Score the actuals feed against each product's level and seasonality, and flag anomalies."""
    feed_df, history_df = read_each(spark, data, "actuals_feed", "actuals_monthly")
    return seasonal.flag_anomalies(get_latest_actuals(feed_df), history_df)


def keyed_actuals_anomalies(spark: SparkSession, data: DataSource) -> DataFrame:
    """Score manually entered actuals and flag anomalies before they are loaded."""
    manual_df, history_df = read_each(spark, data, "actuals_keyed", "actuals_monthly")
    return seasonal.flag_anomalies(get_latest_actuals(manual_df), history_df)
