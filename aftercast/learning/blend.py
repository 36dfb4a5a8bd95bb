"""Fit and backtest the optimal weighted blend of the two forecasts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aftercast.analysis.history import FORECAST_COLUMNS
from aftercast.functions.metrics import SIDES, abs_error, safe_divide
from aftercast.operators.relational import join_null_safe
from aftercast.storage import materialize

_GROUP_KEY = ["units", "bu_code"]


def fit_weights(train_df: DataFrame) -> DataFrame:
    """Fit the stats model's blend weight by least squares, per units and BU.

    The squared error is quadratic in the weight, so it has a closed-form minimum, and clipping
    that weight to [0, 1] gives the constrained optimum. Identical forecasts get equal weights.
    """
    forecast_diff = F.expr("stats_fcast - marketing_fcast")
    residual = F.expr("actuals - marketing_fcast")
    weight = F.coalesce(
        safe_divide(
            F.sum(forecast_diff * residual), F.sum(forecast_diff * forecast_diff)
        ),
        F.lit(0.5),
    )
    return train_df.groupBy(*_GROUP_KEY).agg(
        F.least(F.greatest(weight, F.lit(0.0)), F.lit(1.0)).alias("stats_weight"),
        F.count("*").alias("train_rows"),
    )


def evaluate_blend_weights(history: DataFrame, test_from: date) -> DataFrame:
    """Fit on months before ``test_from`` and report blend and per-side WAPE on the holdout."""
    with_both_forecasts = history.filter("stats_fcast != 0 AND marketing_fcast != 0")
    df = materialize(
        with_both_forecasts.select(
            *_GROUP_KEY, "month_start", "actuals", *FORECAST_COLUMNS
        ),
        "history",
    )
    is_train = F.col("month_start") < F.lit(test_from)
    weights = fit_weights(df.filter(is_train))

    blend = F.expr("stats_weight * stats_fcast + (1 - stats_weight) * marketing_fcast")
    forecasts = {
        "blend": blend,
        **{side.prefix: F.col(side.forecast) for side in SIDES},
    }
    wapes = {
        f"{name}_wape": safe_divide(F.sum(abs_error(forecast)), F.sum("actuals"))
        for name, forecast in forecasts.items()
    }
    test_metrics = (
        join_null_safe(df.filter(~is_train), weights, _GROUP_KEY)
        .groupBy(*_GROUP_KEY)
        .agg(
            F.count("*").alias("test_rows"),
            *(value.alias(name) for name, value in wapes.items()),
        )
    )
    return weights.join(test_metrics, _GROUP_KEY, "left").fillna({"test_rows": 0})
