"""Sign-off controls that account for every input row and explain variances between outputs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from aftercast.operators.compare import compare_dashboards, compare_facts
from aftercast.operators.coverage import get_complete_months, filter_by_months
from aftercast.operators.dashboards import build_dashboards
from aftercast.operators.fact import Inputs, build_fact
from aftercast.operators.trend import build_trend
from aftercast.periods import Period, month_text
from aftercast.plans import routes
from aftercast.plans.close_signoff import run_close_signoff
from aftercast.plans.cutover import run_cutover_evidence
from aftercast.plans.monthly_close import CloseOptions, run_monthly_close
from aftercast.plans.monthly_report import write_dashboards
from aftercast.plans.outputs import Outputs
from aftercast.plans.tie_out import run_tie_out
from aftercast.quality import controls, gate, sign_off
from aftercast.queries.common import (
    CLOSED_MONTH,
    SIGNED_OFF_MONTH,
    TREND_WINDOW,
    DataSource,
    open_stats_library,
    open_tables,
    open_warehouse,
    resolve_output_dir,
    read_each,
)
from aftercast.rules import DEFAULT_RULES, Rules
from aftercast.session import run_concurrently


def _read_db_and_file_inputs(
    spark: SparkSession, data: DataSource, month: date, rules: Rules
) -> list[Inputs]:
    tables = open_tables(spark, data)
    return [
        routes.read_month_inputs(tables, route, month, rules)
        for route in (routes.DB, routes.FILES)
    ]


def marketing_control_totals(
    spark: SparkSession, data: DataSource, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute monthly control totals that account for every marketing row and dollar."""
    input_dfs = read_each(spark, data, "marketing_forecast", "product_catalog")
    return controls.compute_control_totals(*input_dfs, rules)


def marketing_alias_overcount(
    spark: SparkSession, data: DataSource, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the monthly overcount that a combined product causes in multi-SKU groups."""
    input_dfs = read_each(spark, data, "marketing_forecast", "product_catalog")
    return controls.compute_alias_overcount(*input_dfs, rules)


def unforecast_actuals(
    spark: SparkSession, data: DataSource, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find the actuals that are never scored because they have no matching marketing forecast."""
    input_dfs = read_each(
        spark, data, "marketing_forecast", "product_catalog", "actuals_monthly"
    )
    return controls.find_unforecast_actuals(*input_dfs, rules)


def compare_fact_db_vs_files(
    spark: SparkSession,
    data: DataSource,
    month: date = CLOSED_MONTH,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compare a month's fact rows built from the stored tables with those built from the files."""
    route_inputs = _read_db_and_file_inputs(spark, data, month, rules)
    return compare_facts(*(build_fact(inputs, rules) for inputs in route_inputs))


def material_variances(
    spark: SparkSession,
    data: DataSource,
    month: date = CLOSED_MONTH,
    rules: Rules = DEFAULT_RULES,
    tolerance: float = sign_off.TOLERANCE,
) -> DataFrame:
    """Return the dashboard rows that differ materially between the stored tables and the files."""
    fact_dfs = (
        build_fact(inputs, rules)
        for inputs in _read_db_and_file_inputs(spark, data, month, rules)
    )
    comparison_df = compare_dashboards(*map(build_dashboards, fact_dfs))
    return sign_off.material_variances(comparison_df, tolerance).drop("month_start")


def variance_bridge(
    spark: SparkSession,
    data: DataSource,
    month: date = CLOSED_MONTH,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Break down the variance between the files and the stored tables by source."""
    db_inputs, file_inputs = _read_db_and_file_inputs(spark, data, month, rules)
    return sign_off.variance_bridge(file_inputs, db_inputs, rules=rules).drop(
        "month_start"
    )


def close_signoff(
    spark: SparkSession,
    data: DataSource,
    output_dir: str | None = None,
    month: date = SIGNED_OFF_MONTH,
    rules: Rules = DEFAULT_RULES,
    tolerance: float = sign_off.TOLERANCE,
) -> DataFrame:
    """Run the monthly close and its sign-off checks, and return the checklist."""
    tables = open_tables(spark, data)
    output_path = resolve_output_dir(spark, output_dir)
    library = open_stats_library(tables, output_path)
    options = CloseOptions(month, quality_mode=gate.WARN)
    run_monthly_close(
        open_warehouse(spark, tables, output_path), output_path, options, rules, library
    )
    return run_close_signoff(
        tables, output_path, output_path, library, month, tolerance=tolerance
    )


def cutover_evidence(
    spark: SparkSession,
    data: DataSource,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
    tolerance: float = sign_off.TOLERANCE,
) -> DataFrame:
    """Compare the stored tables and the sheets against the files for every delivered month."""
    tables = open_tables(spark, data)
    output_path = resolve_output_dir(spark, output_dir)
    return run_cutover_evidence(
        tables,
        output_path,
        open_stats_library(tables, output_path),
        None,
        tolerance,
        rules,
    )


def trend_monthly_tie_out(
    spark: SparkSession,
    data: DataSource,
    output_dir: str | None = None,
    window: Period = TREND_WINDOW,
) -> DataFrame:
    """Write the trend and its last month's dashboards independently, then reconcile them.

    Both are written to a ``tie_out`` directory, separate from the published reports.
    """
    tables = open_tables(spark, data)
    partition = month_text(window.last)
    output_path = f"{resolve_output_dir(spark, output_dir)}/tie_out"
    outputs = Outputs(spark, output_path)

    def write_trend() -> None:
        inputs = routes.read_stored_inputs(tables, window)
        trend_df = build_trend(
            filter_by_months(build_fact(inputs), get_complete_months(inputs))
        )
        with outputs.trend().update() as update:
            update.write("trend", trend_df, partition)

    def write_report() -> None:
        fact_df = build_fact(
            routes.read_stored_inputs(tables, Period.month(window.last))
        )
        with outputs.reports().update() as update:
            write_dashboards(update, fact_df, partition)

    run_concurrently(spark, write_trend, write_report)
    return run_tie_out(spark, output_path, window.last)
