"""Reconcile the published trend with the published report as the last step before sign-off."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aftercast.errors import InputError
from aftercast.operators.dashboards import BU_SCOPE, DASHBOARDS
from aftercast.operators.relational import union_all
from aftercast.periods import MonthLike, month_text, resolve_month
from aftercast.plans.outputs import Outputs
from aftercast.quality.sign_off import tie_out


def run_tie_out(
    spark: SparkSession, output_dir: str, month: MonthLike = None
) -> DataFrame:
    """Reconcile a month's published dashboards with the trend anchored on that month."""
    month = resolve_month(month)
    partition = month_text(month)
    outputs = Outputs(spark, output_dir)
    report_store = outputs.reports()
    trend_store = outputs.trend()
    if partition not in report_store.parts(
        "dashboard_totals"
    ) or partition not in trend_store.parts("trend"):
        raise InputError(
            f"publish both the report and the trend for {partition} before the tie-out"
        )

    dashboards_df = union_all(
        report_store.read(f"dashboard_{dashboard.name}", [partition]).withColumn(
            "dashboard", F.lit(dashboard.name)
        )
        for dashboard in DASHBOARDS
    ).fillna({"scope": BU_SCOPE})
    trend_df = trend_store.read("trend", [partition]).filter(
        F.col("month_start") == F.lit(month)
    )
    return tie_out(trend_df, dashboards_df)
