"""Queries that read the source files and load them into copies of the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aftercast.plans import loads
from aftercast.plans.warehouse import ACTUALS
from aftercast.queries.common import (
    DataSource,
    open_stats_library,
    open_tables,
    open_warehouse,
    resolve_output_dir,
    read,
)
from aftercast.rules import DEFAULT_RULES, Rules
from aftercast.sources import exports, sheets


def marketing_sheet_parse(
    spark: SparkSession,
    data: DataSource,
    start_line: int = DEFAULT_RULES.sheet_start_line,
) -> DataFrame:
    """Parse the monthly rows of the marketing sheets into typed forecast records."""
    sheet_df = read(spark, data, "marketing_sheet")
    return sheets.parse_sheets(sheet_df, Rules(sheet_start_line=start_line))


def marketing_load_dry_run(
    spark: SparkSession,
    data: DataSource,
    start_line: int = DEFAULT_RULES.sheet_start_line,
) -> DataFrame:
    """Validate each sheet and return its status, months and codes without writing anything."""
    sheet_df = read(spark, data, "marketing_sheet")
    return sheets.validate_sheets(sheet_df, Rules(sheet_start_line=start_line))


def marketing_pull_read(spark: SparkSession, data: DataSource) -> DataFrame:
    """Parse the legacy marketing export into the marketing forecast schema."""
    return exports.parse_marketing_pull(read(spark, data, "marketing_pull"))


def actuals_feed_latest(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the latest actuals feed record for each product, BU and month."""
    return exports.get_latest_actuals(read(spark, data, "actuals_feed")).drop("row_id")


def stats_month_folders(
    spark: SparkSession, data: DataSource, output_dir: str | None = None
) -> DataFrame:
    """Write the statistical forecasts to one folder per month and return a summary of each folder."""
    return open_stats_library(
        open_tables(spark, data), resolve_output_dir(spark, output_dir)
    ).inventory()


def actuals_upsert_load(
    spark: SparkSession, data: DataSource, output_dir: str | None = None
) -> DataFrame:
    """Upsert the actuals feed and return the persisted table."""
    warehouse = open_warehouse(spark, data, output_dir)
    loads.load_actuals(warehouse)
    return warehouse.read(ACTUALS)


def marketing_snapshot_load(
    spark: SparkSession, data: DataSource, output_dir: str | None = None
) -> DataFrame:
    """Load the valid sheets by snapshot month, and return the current forecast."""
    warehouse = open_warehouse(spark, data, output_dir)
    loads.load_snapshots(warehouse, loads.read_sheet_lines(warehouse))
    return loads.get_current_forecast(warehouse)


def catalog_bu_load(
    spark: SparkSession, data: DataSource, output_dir: str | None = None
) -> DataFrame:
    """Upsert the catalog file and return the stored catalog with each row's load action."""
    return loads.load_catalog(open_warehouse(spark, data, output_dir))
