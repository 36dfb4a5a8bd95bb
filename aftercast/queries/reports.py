"""Report publishing jobs. Failed quality checks only warn by default, except in the backfill."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aftercast.functions.dates import month_partition
from aftercast.operators.dashboards import BY_BU
from aftercast.periods import MonthLike
from aftercast.plans import routes
from aftercast.plans.backfill import run_backfill
from aftercast.plans.dual_run import run_comparison
from aftercast.plans.fact_refresh import FACT, run_fact_refresh
from aftercast.plans.monthly_close import CloseOptions, run_monthly_close
from aftercast.plans.monthly_report import run_file_report, run_monthly_report
from aftercast.quality import gate
from aftercast.queries.common import (
    CLOSED_MONTH,
    DataSource,
    open_tables,
    open_warehouse,
    resolve_output_dir,
)
from aftercast.rules import DEFAULT_RULES, Rules
from aftercast.sources import Tables


def _run_report_with_quality_gate(
    tables: Tables, output_dir: str | None, **kwargs: Any
) -> DataFrame:
    output_path = resolve_output_dir(tables.spark, output_dir)
    return run_monthly_report(tables, output_path, **kwargs).drop("month_start")


def _compare_with_file_baseline(
    tables: Tables, output_dir: str | None, **kwargs: Any
) -> DataFrame:
    output_path = resolve_output_dir(tables.spark, output_dir)
    return run_comparison(tables, output_path, baseline=routes.FILES, **kwargs).drop(
        "month_start"
    )


def monthly_report_db(
    spark: SparkSession,
    data: DataSource,
    output_dir: str | None = None,
    month: MonthLike = CLOSED_MONTH,
    quality_mode: str = gate.WARN,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Publish the monthly report from the stored tables and return its five dashboards."""
    tables = open_tables(spark, data)
    return _run_report_with_quality_gate(
        tables, output_dir, month=month, quality_mode=quality_mode, rules=rules
    )


def monthly_report_sheet(
    spark: SparkSession,
    data: DataSource,
    output_dir: str | None = None,
    month: MonthLike = CLOSED_MONTH,
    quality_mode: str = gate.WARN,
    start_line: int | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Publish the monthly report from the planning sheets and the source files."""
    tables = open_tables(spark, data)
    rules = rules if start_line is None else replace(rules, sheet_start_line=start_line)
    return _run_report_with_quality_gate(
        tables,
        output_dir,
        month=month,
        source=routes.SHEET,
        quality_mode=quality_mode,
        rules=rules,
    )


def monthly_report_dim_fallback(
    spark: SparkSession,
    data: DataSource,
    output_dir: str | None = None,
    month: MonthLike = CLOSED_MONTH,
    quality_mode: str = gate.WARN,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Publish the monthly report using the dimension tables as a fallback for the catalog."""
    tables = open_tables(spark, data).replacing(product_catalog=None)
    return _run_report_with_quality_gate(
        tables, output_dir, month=month, quality_mode=quality_mode, rules=rules
    )


def monthly_report_files(
    spark: SparkSession,
    data: DataSource,
    output_dir: str | None = None,
    month: date = CLOSED_MONTH,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Publish the monthly report directly from the source files, without a quality gate."""
    tables = open_tables(spark, data)
    output_path = resolve_output_dir(spark, output_dir)
    return run_file_report(tables, output_path, month, rules).drop("month_start")


def dual_run_db_vs_files(
    spark: SparkSession,
    data: DataSource,
    output_dir: str | None = None,
    month: date = CLOSED_MONTH,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Publish and return a monthly dashboard comparison of stored tables vs. source files."""
    tables = open_tables(spark, data)
    return _compare_with_file_baseline(
        tables, output_dir, month=month, source=routes.DB, rules=rules
    )


def dual_run_sheet_vs_files(
    spark: SparkSession,
    data: DataSource,
    output_dir: str | None = None,
    month: date = CLOSED_MONTH,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Publish and return a monthly dashboard comparison of the sheets vs. the legacy export."""
    tables = open_tables(spark, data)
    return _compare_with_file_baseline(
        tables, output_dir, month=month, source=routes.SHEET, rules=rules
    )


def monthly_close_run(
    spark: SparkSession,
    data: DataSource,
    output_dir: str | None = None,
    month: date = CLOSED_MONTH,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Run the full monthly close and return the published trend at the total and BU levels."""
    output_path = resolve_output_dir(spark, output_dir)
    options = CloseOptions(month, quality_mode=gate.WARN)
    trend_df = run_monthly_close(
        open_warehouse(spark, data, output_path), output_path, options, rules
    ).trend
    metric_columns = ("actuals_sum", "forecast_sum", "abs_error_sum", "metric_value")
    return trend_df.filter(F.col("view_level").isin("total", "bu")).select(
        "month_start", "units", "view_level", *BY_BU, "model_side", *metric_columns
    )


def report_backfill(
    spark: SparkSession, data: DataSource, output_dir: str | None = None
) -> DataFrame:
    """Publish every month that passes the quality gate and return each month's status."""
    return run_backfill(open_tables(spark, data), resolve_output_dir(spark, output_dir))


def fact_incremental_refresh(
    spark: SparkSession, data: DataSource, output_dir: str | None = None
) -> DataFrame:
    """Load the actuals feed and return the fact table, flagging the ``refreshed`` months."""
    warehouse = open_warehouse(spark, data, output_dir)
    is_refreshed = month_partition("month_start").isin(run_fact_refresh(warehouse))
    return warehouse.store.read(FACT).withColumn("refreshed", is_refreshed)
