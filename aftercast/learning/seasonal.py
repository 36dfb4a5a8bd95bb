"""Per-product level, seasonality and trend, estimated from actuals only.

Each series gets its own ridge regression on an annual sinusoid and a linear trend. It is solved
from grouped covariances in Spark SQL, so fitting any number of series takes one shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aftercast.operators.relational import union_all
from aftercast.operators.rollups import (
    PRODUCT_KEY,
    ROLLUP_KEY,
    roll_up_actuals,
    with_rollup_key,
)
from aftercast.periods import Period
from aftercast.rules import DEFAULT_RULES, Rules
from aftercast.storage import materialize


class _RegressionTerm(NamedTuple):
    """A feature derived from the month, and the ridge penalty on its coefficient."""

    formula: str
    penalty: int


MIN_MONTHS = 12

_TERMS = {
    "sine": _RegressionTerm("sin(month(month_start) * pi() / 6)", penalty=1),
    "cosine": _RegressionTerm("cos(month(month_start) * pi() / 6)", penalty=1),
    "drift": _RegressionTerm(
        "year(month_start) - 2000 + month(month_start) / 12", penalty=10
    ),
}
# Before fitting, actuals are clipped to this many mean absolute deviations from their median.
_CLIP_SIGMAS = 2
# Converts a median absolute deviation to a standard deviation, assuming Gaussian noise.
_MAD_TO_SIGMA = 1.4826
# Lower bound on a series' residual standard deviation, relative to its size.
_MIN_SPREAD = 0.05
# Below this fraction of the series scale, amounts are compared by difference instead of ratio.
_SMALL_AMOUNT = 0.1


def _build_training_rows(actuals_rollup: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add the regression terms and a ``target`` column of actuals with outliers clipped."""
    # Order the window so floating-point sums are deterministic across runs.
    window = Window.partitionBy(*key).orderBy("month_start")
    window = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    median = F.col("median")
    max_deviation = _CLIP_SIGMAS * F.avg(F.abs(F.col("actuals") - median)).over(window)
    return (
        actuals_rollup.dropna(subset=PRODUCT_KEY)
        .withColumn("median", F.percentile("actuals", 0.5).over(window))
        .withColumn("reach", max_deviation)
        .withColumn(
            "target", F.expr("least(greatest(actuals, median - reach), median + reach)")
        )
        .withColumns({name: F.expr(term.formula) for name, term in _TERMS.items()})
    )


def _scatter_sql(left: str, right: str) -> str:
    """Build SQL for a scatter matrix entry, adding the ridge penalty on the diagonal."""
    penalty = _TERMS[left].penalty if left == right else 0
    return f"(count(*) * covar_pop({min(left, right)}, {max(left, right)}) + {penalty})"


def _determinant_sql(columns: list[str]) -> str:
    """Build SQL for the determinant of the 3x3 scatter matrix of the terms against ``columns``."""
    (a, b, c), (d, e, f), (g, h, i) = (
        [_scatter_sql(row, col) for col in columns] for row in _TERMS
    )
    return (
        f"({a}*({e}*{i} - {f}*{h}) - {b}*({d}*{i} - {f}*{g}) + {c}*({d}*{h} - {e}*{g}))"
    )


def _solve_coefficient(term: str) -> Column:
    """Solve for a term's coefficient by Cramer's rule. The penalties keep the divisor positive."""
    numerator_cols = ["target" if name == term else name for name in _TERMS]
    return F.expr(
        f"{_determinant_sql(numerator_cols)} / {_determinant_sql(list(_TERMS))}"
    ).alias(term)


def fit_seasonal(
    actuals_rollup: DataFrame, key: Sequence[str] = PRODUCT_KEY
) -> DataFrame:
    """Fit a model for each series with at least ``MIN_MONTHS`` months and nonzero volume.

    Use ``expected()`` to predict. ``series_scale`` is the series' mean absolute actuals.
    """
    intercept_sql = "mean_target - " + " - ".join(
        f"{name} * mean_{name}" for name in _TERMS
    )
    return (
        _build_training_rows(actuals_rollup, key)
        .groupBy(*key)
        .agg(
            F.count("*").alias("months"),
            F.avg(F.abs("actuals")).alias("series_scale"),
            *(F.avg(name).alias(f"mean_{name}") for name in (*_TERMS, "target")),
            *map(_solve_coefficient, _TERMS),
        )
        .filter(f"months >= {MIN_MONTHS} AND series_scale > 0")
        .selectExpr(*key, "series_scale", f"{intercept_sql} AS level", *_TERMS)
    )


def expected() -> Column:
    """Return the prediction for ``month_start`` from the row's model coefficients."""
    terms = " + ".join(f"{name} * ({term.formula})" for name, term in _TERMS.items())
    return F.expr(f"level + {terms}")


def build_challenger_forecast(actuals_rollup: DataFrame, horizon: Period) -> DataFrame:
    """Forecast each month in ``horizon`` using only actuals from before the horizon.

    The result also includes the month's actuals, if available, and the seasonal naive forecast.
    """
    models = fit_seasonal(
        actuals_rollup.filter(F.col("month_start") < F.lit(horizon.first))
    )
    lookup_period = Period.trailing(horizon.last, len(horizon.months) + 12)
    actuals_by_month = F.map_from_entries(
        F.collect_list(F.struct("month_start", "actuals"))
    )
    actuals_lookup = (
        actuals_rollup.filter(lookup_period.contains("month_start"))
        .groupBy(*PRODUCT_KEY)
        .agg(actuals_by_month.alias("known"))
    )
    prior_year_actuals = F.try_element_at("known", F.add_months("month_start", -12))
    return (
        models.join(actuals_lookup, list(PRODUCT_KEY), "left")
        .withColumn("month_start", F.explode(F.lit(horizon.months)))
        .select(
            *PRODUCT_KEY,
            "month_start",
            "series_scale",
            F.try_element_at("known", "month_start").alias("actuals"),
            F.coalesce(prior_year_actuals, F.lit(0.0)).alias("naive_fcast"),
            F.greatest(expected(), F.lit(0.0)).alias("challenger_fcast"),
        )
    )


def _log_scale(amount_col: str) -> Column:
    """Apply a scaled asinh transform, which is log-like but handles zero and negative amounts."""
    return F.asinh(F.col(amount_col) / (_SMALL_AMOUNT * F.col("series_scale")))


def flag_anomalies(
    incoming: DataFrame,
    stored: DataFrame,
    threshold: float = 3.0,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Score incoming actuals per product, BU and month against models fitted to stored actuals.

    Each month gets its own model, fitted only to earlier months to prevent data leakage.
    ``score`` is the log ratio of actuals to ``expected_actuals``, divided by a robust estimate of
    the residual standard deviation, so drops and spikes are scored symmetrically.
    ``verdict`` is ``too_high`` or ``too_low`` (score beyond ``threshold``), ``missing_amount``,
    ``no_history`` (insufficient training data) or ``ok``. ``is_anomaly`` is true for the first
    three.
    """
    history = roll_up_actuals(stored, rules)
    incoming_rollup = (
        with_rollup_key(incoming, "month_start", rules)
        .groupBy(*ROLLUP_KEY)
        .agg(F.expr("sum(nanvl(actuals, NULL)) AS actuals"))
        .withColumns({"delivered": F.lit(True), "judged_month": F.col("month_start")})
    )
    incoming_rollup = materialize(incoming_rollup, "arrivals")
    model_key = [*PRODUCT_KEY, "judged_month"]
    # Both sides have one row per series and month, so the month count bounds the join fan-out.
    train_df = history.join(incoming_rollup.select(*model_key), list(PRODUCT_KEY))
    train_df = train_df.filter("month_start < judged_month")
    residual = _log_scale("actuals") - _log_scale("expected_actuals")
    median_abs_residual = F.median(F.when(F.isnull("delivered"), F.abs(residual)))
    median_abs_residual = median_abs_residual.over(Window.partitionBy(*model_key))
    sigma = F.greatest(_MAD_TO_SIGMA * median_abs_residual, F.lit(_MIN_SPREAD))
    verdict = (
        F.when(F.isnull("actuals"), "missing_amount")
        .when(F.isnull("score"), "no_history")
        .when(F.col("score") > threshold, "too_high")
        .when(F.col("score") < -threshold, "too_low")
        .otherwise("ok")
    )
    return (
        union_all([train_df, incoming_rollup])
        .join(fit_seasonal(train_df, model_key), model_key, "left")
        .withColumn("expected_actuals", expected())
        .withColumn("score", residual / sigma)
        .filter("delivered")
        .select(
            *ROLLUP_KEY,
            "actuals",
            "expected_actuals",
            "score",
            verdict.alias("verdict"),
        )
        .withColumn("is_anomaly", ~F.col("verdict").isin("ok", "no_history"))
    )
