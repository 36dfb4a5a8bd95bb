"""Sign-off evidence: identify material variances between two outputs and attribute their causes."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aftercast.functions.metrics import ACCURACY, SIDES, WAPE, metric_winner
from aftercast.operators.dashboards import (
    BU_SCOPE,
    DIMENSIONS,
    FAMILY,
    OVERALL,
    PRODUCT,
    TOTAL_SCOPE,
    TOTALS,
    VALUES,
    Dashboard,
    build_dashboards,
)
from aftercast.operators.fact import Inputs, build_fact
from aftercast.operators.relational import max_columns, sum_columns, union_all
from aftercast.operators.trend import DETAIL_COLUMNS, LEVELS
from aftercast.rules import DEFAULT_RULES, Rules

TOLERANCE = 0.01

# The dashboard and scope that each trend level is reconciled against.
_DASHBOARD_BY_LEVEL = {
    "total": (TOTALS, TOTAL_SCOPE),
    "bu": (TOTALS, BU_SCOPE),
    "prod_fam": (FAMILY, BU_SCOPE),
    "product": (PRODUCT, BU_SCOPE),
}
_TIE_OUT_KEY = ("view_level", "model_side")
_ROW_COUNT_COLUMNS = ("trend_rows", "report_rows")


def variance_reason(tolerance: float = TOLERANCE) -> Column:
    """Return the first reason a dashboard comparison row is a material variance, or null.

    A variance is material if the row is missing from either run, a forecast value is null in only
    one run, the winner differs, or a value changes by more than ``tolerance``.
    """
    source_winner, baseline_winner = (
        metric_winner(f"stats_{run}", f"marketing_{run}")
        for run in ("source", "baseline")
    )
    null_mismatch_sql = " OR ".join(
        f"isnull({side.prefix}_source) != isnull({side.prefix}_baseline)"
        for side in SIDES
    )
    exceeds_tolerance = (
        F.greatest(*(F.abs(f"{side.prefix}_delta") for side in SIDES)) > tolerance
    )
    return (
        F.when(F.col("presence") != "both", "missing_row")
        .when(F.expr(null_mismatch_sql), "missing_value")
        .when(source_winner != baseline_winner, "winner_changed")
        .when(exceeds_tolerance, "beyond_tolerance")
    )


def material_variances(
    comparison_df: DataFrame, tolerance: float = TOLERANCE
) -> DataFrame:
    """Filter a dashboard comparison to its material variances and add a ``reason`` column."""
    return comparison_df.withColumn("reason", variance_reason(tolerance)).filter(
        F.isnotnull("reason")
    )


def variance_bridge(
    baseline: Inputs,
    source: Inputs,
    input_names: Sequence[str] = ("marketing", "catalog", "actuals"),
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Replace baseline inputs with source inputs one at a time and report each step's change."""
    steps = {"baseline": baseline}
    current_inputs = baseline
    for name in input_names:
        current_inputs = steps[name] = replace(
            current_inputs, **{name: getattr(source, name)}
        )
    dashboard_specs = [Dashboard("overall", OVERALL, (ACCURACY, WAPE))]
    totals_df = union_all(
        build_dashboards(build_fact(inputs, rules), dashboard_specs).withColumns(
            {"step_no": F.lit(step_no), "step_name": F.lit(name)}
        )
        for step_no, (name, inputs) in enumerate(steps.items())
    )
    metric_key = ("month_start", "units", "metric")
    previous_step_window = (
        Window.partitionBy(*metric_key).orderBy("step_no").rangeBetween(-1, -1)
    )
    changes = (
        (F.col(side.name) - F.max(side.name).over(previous_step_window)).alias(
            f"{side.prefix}_change"
        )
        for side in SIDES
    )
    return totals_df.select("step_no", *metric_key, "step_name", *VALUES, *changes)


def _trend_values(trend_df: DataFrame) -> DataFrame:
    """Align trend keys with dashboard keys by nulling detail columns outside each level's grain."""
    for name in DETAIL_COLUMNS:
        levels = [level for level, grain in LEVELS.items() if name in grain]
        trend_df = trend_df.withColumn(
            name, F.when(F.col("view_level").isin(levels), F.col(name))
        )
    value_exprs = ("1 AS trend_rows", "metric_value AS trend")
    return trend_df.selectExpr(*_TIE_OUT_KEY, "units", *DIMENSIONS, *value_exprs)


def _report_values(dashboards_df: DataFrame) -> DataFrame:
    """Unpivot dashboard accuracies to one row per forecast side, tagged with their trend level."""
    level_exprs = [
        F.when(
            (F.col("dashboard") == dashboard.name) & (F.col("scope") == scope), level
        )
        for level, (dashboard, scope) in _DASHBOARD_BY_LEVEL.items()
    ]
    id_columns = ["view_level", "units", *DIMENSIONS, "report_rows"]
    return (
        dashboards_df.withColumns(
            {"view_level": F.coalesce(*level_exprs), "report_rows": F.lit(1)}
        )
        .filter((F.col("metric") == ACCURACY) & F.isnotnull("view_level"))
        .unpivot(id_columns, VALUES, "model_side", "report")
    )


def _build_placeholder_rows(spark: SparkSession) -> DataFrame:
    """Build a zero-count row per level and side, so every combination appears in the output."""
    return (
        spark.range(1, numPartitions=1)
        .select(F.explode(F.lit(list(LEVELS))).alias("view_level"))
        .withColumn("model_side", F.explode(F.lit(list(VALUES))))
        .withColumns(dict.fromkeys(_ROW_COUNT_COLUMNS, F.lit(0)))
    )


def tie_out(
    trend_df: DataFrame, dashboards_df: DataFrame, tolerance: float = 1e-9
) -> DataFrame:
    """Reconcile one month's trend rows with its dashboards, per level and forecast side."""
    value_dfs = [
        _trend_values(trend_df),
        _report_values(dashboards_df),
        _build_placeholder_rows(trend_df.sparkSession),
    ]
    both_null = F.expr(
        "trend_rows > 0 AND report_rows > 0 AND trend IS NULL AND report IS NULL"
    )
    within_tolerance = F.expr(
        f"abs(trend - report) <= {tolerance} * greatest(abs(trend), abs(report))"
    )
    all_rows_match = F.expr(
        "trend_rows = agreeing_rows AND report_rows = agreeing_rows"
    )
    return (
        union_all(value_dfs)
        .groupBy(*_TIE_OUT_KEY, "units", *DIMENSIONS)
        .agg(*sum_columns(*_ROW_COUNT_COLUMNS), *max_columns("trend", "report"))
        .groupBy(*_TIE_OUT_KEY)
        .agg(
            *sum_columns(*_ROW_COUNT_COLUMNS),
            F.count_if(both_null | within_tolerance).alias("agreeing_rows"),
            F.count_if(both_null).alias("null_rows"),
        )
        .withColumn("tied_out", all_rows_match)
    )
