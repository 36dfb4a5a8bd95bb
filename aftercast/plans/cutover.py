"""Cutover evidence for retiring the file route: a monthly comparison with both newer routes.

Each route is scored once for all months, since no month's result depends on another's.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aftercast.functions.dates import month_partition, month_start
from aftercast.operators.compare import compare_dashboards
from aftercast.operators.coverage import list_month_partitions
from aftercast.operators.dashboards import DASHBOARDS, build_dashboards
from aftercast.operators.fact import build_fact
from aftercast.operators.relational import union_all
from aftercast.periods import MonthLike, Period, month_text, resolve_month
from aftercast.plans import routes
from aftercast.plans.dual_run import comparison_columns, summary_measures
from aftercast.plans.outputs import Outputs
from aftercast.quality.sign_off import TOLERANCE, variance_reason
from aftercast.rules import DEFAULT_RULES, Rules
from aftercast.session import run_concurrently
from aftercast.sources import Tables
from aftercast.sources.exports import parse_marketing_pull
from aftercast.sources.stats_library import StatsLibrary
from aftercast.storage import Update, materialize

logger = logging.getLogger(__name__)

SOURCES = (routes.DB, routes.SHEET)
COMPARED = "compared"
NO_STATS_FILE = "no_stats_file"

_PRESENCE_COUNT_COLUMNS = {
    "both_rows": "both",
    "source_only_rows": "left_only",
    "baseline_only_rows": "right_only",
}


def run_cutover_evidence(
    tables: Tables,
    output_dir: str,
    stats_library: StatsLibrary,
    months: Iterable[MonthLike] | None = None,
    tolerance: float = TOLERANCE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Publish the comparisons and return their row counts by month, source and dashboard.

    ``months`` defaults to all months in the legacy marketing export. A month with no directory
    in ``stats_library`` is reported as ``no_stats_file`` and is not compared. A rerun overwrites
    only the partitions for the requested months.
    """
    spark = tables.spark
    if months is None:
        months = list_month_partitions(
            parse_marketing_pull(tables.read("marketing_pull")), "forecast_month"
        )
    months = sorted(set(map(resolve_month, months)))
    available_months = list(filter(stats_library.has_month, months))
    for month in sorted(set(months) - set(available_months)):
        logger.warning(
            "%s has no model forecasts and is not compared", month_text(month)
        )

    comparison = _compare_sources(
        tables, stats_library.read_months(available_months), available_months, rules
    )
    padded_comparison = union_all([comparison, _build_placeholder_rows(spark, months)])
    is_compared = F.col("month_start").isin(available_months)
    grouped = padded_comparison.filter(is_compared).groupBy("month_start", "source")
    output_tables = {
        "evidence": _count_rows(padded_comparison, is_compared, tolerance),
        "summary": grouped.agg(
            F.lit(routes.FILES).alias("baseline"), *summary_measures()
        ),
    }
    for name, columns in comparison_columns(comparison).items():
        output_tables[f"dashboard_{name}"] = comparison.filter(
            F.col("dashboard") == name
        ).select(*columns)

    partitions = list(map(month_text, months))
    with Outputs(spark, output_dir).cutover().update() as update:
        run_concurrently(
            spark,
            *(
                partial(_replace, update, *item, partitions)
                for item in output_tables.items()
            ),
        )
        return update.read("evidence", partitions)


def _compare_sources(
    tables: Tables, stats: DataFrame, months: list[date], rules: Rules
) -> DataFrame:
    period = Period(months[0], months[-1]) if months else Period.month(None)

    def build_route_dashboards(route: str) -> DataFrame:
        period_inputs = routes.read_period_inputs(tables, route, period, rules, stats)
        inputs = period_inputs.dated(
            lambda date_col: month_start(date_col).isin(months)
        )
        return materialize(build_dashboards(build_fact(inputs, rules)), "dashboards")

    dashboard_tasks = (
        partial(build_route_dashboards, route) for route in (routes.FILES, *SOURCES)
    )
    baseline_dashboards, *source_dashboards = run_concurrently(
        tables.spark, *dashboard_tasks
    )
    comparisons = (
        compare_dashboards(dashboards, baseline_dashboards).withColumn(
            "source", F.lit(source)
        )
        for source, dashboards in zip(SOURCES, source_dashboards)
    )
    return materialize(union_all(comparisons), "compared")


def _build_placeholder_rows(spark: SparkSession, months: list[date]) -> DataFrame:
    """Build one placeholder row per month, source and dashboard so empty groups are reported."""
    return (
        spark.range(1, numPartitions=1)
        .select(F.explode(F.lit(months).cast("array<date>")).alias("month_start"))
        .withColumn("source", F.explode(F.lit(list(SOURCES))))
        .withColumn(
            "dashboard", F.explode(F.lit([dashboard.name for dashboard in DASHBOARDS]))
        )
    )


def _count_rows(
    comparison: DataFrame, is_compared: Column, tolerance: float
) -> DataFrame:
    counts = {
        name: F.count_if(F.col("presence") == value)
        for name, value in _PRESENCE_COUNT_COLUMNS.items()
    }
    counts["material_rows"] = F.count(variance_reason(tolerance))
    return comparison.groupBy("month_start", "source", "dashboard").agg(
        F.when(is_compared, COMPARED).otherwise(NO_STATS_FILE).alias("status"),
        *(F.when(is_compared, count).alias(name) for name, count in counts.items()),
    )


def _replace(update: Update, table: str, rows: DataFrame, parts: list[str]) -> None:
    written_partitions = update.write_parts(table, rows, month_partition("month_start"))
    update.drop_parts(table, set(parts) - set(written_partitions))
