"""Predict the more accurate forecast for a product and month before actuals are available."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aftercast.analysis.history import HISTORY_KEY, SERIES_KEY
from aftercast.functions.metrics import MARKETING, SIDES, STATS
from aftercast.storage import materialize

FEATURES = ("win_record", "error_record", "outlook")

# Prior for each side: zero bias and this error variance, weighted as this many months of history.
_PRIOR_VARIANCE = 0.09
_PRIOR_MONTHS = 2


def _log_ratio_sql(numerator: str, divisor: str) -> str:
    """Build SQL for a log ratio, clipped to limit outliers. Null unless both are positive."""
    return f"if({numerator} > 0 AND {divisor} > 0, least(greatest(ln({numerator} / {divisor}), -1.5), 1.5), NULL)"


def build_winner_features(history: DataFrame) -> DataFrame:
    """Build the ``stats_won`` label and features for rows with a winner, without target leakage.

    ``win_record`` and ``error_record`` compare the sides' past wins and mean squared errors.
    ``outlook`` corrects the month's two forecasts for past bias, combines them by inverse-variance
    weighting to estimate actuals, and measures how strongly that estimate favors the stats model.
    """
    past_window = Window.partitionBy(*SERIES_KEY).orderBy("month_start")
    past_window = past_window.rowsBetween(Window.unboundedPreceding, -1)
    history_cols, variance_cols = {}, {}
    for side in SIDES:
        prefix = side.prefix
        log_error = F.expr(_log_ratio_sql(side.forecast, "actuals"))
        month_count = F.count(log_error).over(past_window) + _PRIOR_MONTHS
        sse = (
            F.zeroifnull(F.sum(log_error * log_error).over(past_window))
            + _PRIOR_MONTHS * _PRIOR_VARIANCE
        )
        wins = F.count_if(F.col("winner") == side.label).over(past_window)
        history_cols[f"{prefix}_wins"] = wins + _PRIOR_MONTHS
        history_cols[f"{prefix}_bias"] = (
            F.zeroifnull(F.sum(log_error).over(past_window)) / month_count
        )
        history_cols[f"{prefix}_mse"] = sse / month_count
        variance_cols[f"{prefix}_noise"] = F.expr(
            f"{prefix}_mse - pow({prefix}_bias, 2)"
        )

    # Work on a log scale where the marketing forecast is 0 and the stats forecast is ``log_ratio``.
    log_ratio = f"coalesce({_log_ratio_sql(STATS.forecast, MARKETING.forecast)}, 0)"
    total_variance = "(stats_noise + marketing_noise)"
    estimate = f"(({log_ratio} - stats_bias) * marketing_noise - marketing_bias * stats_noise) / {total_variance}"
    z_score = f"sign({log_ratio}) * ({estimate} - {log_ratio} / 2) / sqrt(stats_noise * marketing_noise / {total_variance})"
    return (
        history.withColumns(history_cols)
        .withColumns(variance_cols)
        .filter(F.col("winner").isin(STATS.label, MARKETING.label))
        .selectExpr(
            *HISTORY_KEY,
            f"winner = '{STATS.label}' AS stats_won",
            "ln(stats_wins / marketing_wins) AS win_record",
            "ln(marketing_mse / stats_mse) AS error_record",
            f"tanh({z_score} / 2) AS outlook",
        )
    )


def _fit_win_probability(train_df: DataFrame) -> Column:
    """Fit a logistic regression and return its predicted probability as a column expression."""
    row_count, win_count = train_df.agg(F.count("*"), F.count_if("stats_won")).first()
    if win_count in (0, row_count):
        return F.lit((win_count + 1) / (row_count + 2))
    examples = train_df.select(
        array_to_vector(F.array(*FEATURES)).alias("features"),
        F.col("stats_won").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=1 / row_count, tol=1e-5).fit(examples)
    # Round for determinism: the last digits depend on the order in which partial sums are merged.
    terms = [
        f"{weight:.5e} * {name}" for weight, name in zip(model.coefficients, FEATURES)
    ]
    return F.expr(f"1 / (1 + exp(-({model.intercept:.5e} + {' + '.join(terms)})))")


def predict_winners(history: DataFrame, test_from: date) -> DataFrame:
    """Train on months before ``test_from`` and predict ``stats_probability`` on the holdout."""
    features_df = materialize(build_winner_features(history), "features")
    is_train = F.col("month_start") < F.lit(test_from)
    probability = _fit_win_probability(features_df.filter(is_train)).alias(
        "stats_probability"
    )
    return features_df.filter(~is_train).select(*HISTORY_KEY, "stats_won", probability)
