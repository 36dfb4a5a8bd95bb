"""Monthly report job: validate the sources, then publish the dashboards and supporting tables."""

from __future__ import annotations

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from aftercast.operators.catalog import rename_legacy_bus
from aftercast.operators.dashboards import DASHBOARDS, build_dashboards
from aftercast.operators.fact import Inputs, Rollups, roll_up
from aftercast.operators.layouts import LAYOUT_COLUMNS, build_layouts
from aftercast.operators.mapping import SKIPPED_ORDER, map_marketing, skipped_marketing
from aftercast.periods import MonthLike, month_text, resolve_month
from aftercast.plans import routes
from aftercast.plans.outputs import Outputs
from aftercast.quality import gate
from aftercast.quality.source_checks import check_inputs
from aftercast.rules import DEFAULT_RULES, Rules
from aftercast.session import run_concurrently
from aftercast.sources import Tables
from aftercast.sources.schemas import get_column_names
from aftercast.sources.sheets import rejected_sheets
from aftercast.sources.stats_library import StatsLibrary
from aftercast.storage import Update

logger = logging.getLogger(__name__)


def run_monthly_report(
    tables: Tables,
    output_dir: str,
    month: MonthLike = None,
    source: str = routes.DB,
    quality_mode: str = gate.FAIL,
    rules: Rules = DEFAULT_RULES,
    stats_library: StatsLibrary | None = None,
) -> DataFrame:
    """Score one month (the previous month by default) and return the published dashboards.

    The quality log is written first. In ``fail`` mode, a failed critical check then raises
    ``QualityGateError`` before any report table is written. A rerun overwrites only that month's
    partition. If ``stats_library`` is provided, the file routes require its folder for the month.
    """
    month = resolve_month(month)
    gate.validate_mode(quality_mode)
    outputs = Outputs(tables.spark, output_dir)
    route_inputs = routes.deliver(tables, source, month, rules, stats_library)

    has_sheets = route_inputs.sheet_statuses is not None
    if has_sheets:
        with outputs.quality().update() as update:
            rejected_df = rejected_sheets(route_inputs.sheet_statuses)
            update.write("rejected_sheets", rejected_df, month_text(month))
    results_df = check_inputs(
        route_inputs.as_received, month, rules, full_year=has_sheets
    )
    log_df = gate.build_log(
        results_df, source=source, catalog=route_inputs.catalog_table
    )
    gate.enforce_gate(
        gate.write_log(outputs.quality(), f"{source}_checks", log_df), quality_mode
    )

    return publish_report(route_inputs.inputs, outputs, month, rules)


def run_file_report(
    tables: Tables,
    output_dir: str,
    month: MonthLike = None,
    rules: Rules = DEFAULT_RULES,
    stats_library: StatsLibrary | None = None,
) -> DataFrame:
    """Score one month directly from the source files, skipping the quality checks and gate.

    If ``stats_library`` is provided, model forecasts are read from its folder for the month.
    """
    month = resolve_month(month)
    inputs = routes.read_month_inputs(tables, routes.FILES, month, rules, stats_library)
    outputs = Outputs(tables.spark, output_dir)
    return publish_report(
        routes.with_marketing_extracted(inputs), outputs, month, rules
    )


def publish_report(
    inputs: Inputs, outputs: Outputs, month: date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Write all report and validation tables for one month in a single commit."""
    store = outputs.reports()
    partition = month_text(month)
    mapped_df = map_marketing(inputs.marketing, inputs.catalog, rules)
    skipped_df = skipped_marketing(inputs.marketing, inputs.catalog, rules)
    lookup_df = rename_legacy_bus(inputs.catalog, rules).select(
        *get_column_names("product_catalog")
    )
    with store.update() as update:
        dashboards_df, *_ = run_concurrently(
            store.spark,
            lambda: _write_scores(update, inputs, partition, rules),
            lambda: update.write("marketing_mapped", mapped_df, partition),
            lambda: update.write(
                "marketing_skipped", skipped_df, partition, SKIPPED_ORDER
            ),
            lambda: update.write("catalog_lookup", lookup_df, partition),
        )
    logger.info("published the report for %s to %s", partition, store.folder.root)
    return dashboards_df


def write_dashboards(update: Update, fact_df: DataFrame, partition: str) -> DataFrame:
    """Write one table per dashboard and return the combined rows of all five."""
    columns = {dashboard.name: dashboard.columns for dashboard in DASHBOARDS}
    return update.write_tables(
        "dashboard", build_dashboards(fact_df), "dashboard", columns, partition
    )


def _write_scores(
    update: Update, inputs: Inputs, partition: str, rules: Rules
) -> DataFrame:
    """Write the rollup, fact, dashboard and layout tables, and return the dashboards.

    Each step reads the tables written by the previous step to avoid recomputation.
    """
    write_tasks = [
        partial(update.write, f"{feed}_rollup", rollup_df, partition)
        for feed, rollup_df in roll_up(inputs, rules)._asdict().items()
    ]
    rollups = Rollups(*run_concurrently(inputs.catalog.sparkSession, *write_tasks))
    fact_df = update.write("fact", rollups.fact(), partition)
    dashboards_df = write_dashboards(update, fact_df, partition)
    columns = {
        dashboard.name: (*dashboard.columns, *LAYOUT_COLUMNS)
        for dashboard in DASHBOARDS
    }
    update.write_tables(
        "layout",
        build_layouts(dashboards_df, rules=rules),
        "dashboard",
        columns,
        partition,
    )
    return dashboards_df
