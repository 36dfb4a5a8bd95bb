"""Queries for the source data quality checks and the records that fail them."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from aftercast.plans import routes
from aftercast.plans.outputs import Outputs
from aftercast.quality import findings, gate, source_checks
from aftercast.queries.common import (
    CLOSED_MONTH,
    DataSource,
    open_tables,
    resolve_output_dir,
    read,
    read_feeds,
    stored,
)
from aftercast.sources import sheets


def dq_monthly_checks(spark: SparkSession, data: DataSource) -> DataFrame:
    """Run the twelve source checks on the stored tables for every month."""
    results_df = source_checks.evaluate_checks_by_month(stored(spark, data))
    return results_df.select("month_start", *gate.CHECK_RESULT_COLUMNS)


def dq_sheet_checks(
    spark: SparkSession, data: DataSource, month: date = CLOSED_MONTH
) -> DataFrame:
    """Run the sheet route's thirteen source checks on the files as delivered."""
    delivery = routes.deliver(open_tables(spark, data), routes.SHEET, month)
    results_df = source_checks.evaluate_checks(
        delivery.as_received, month, full_year=True
    )
    return results_df.select(*gate.CHECK_RESULT_COLUMNS)


def dq_gate_log(
    spark: SparkSession, data: DataSource, output_dir: str | None = None
) -> DataFrame:
    """Write each month's JSON quality log and return the quality gate decision for each mode."""
    log_df = gate.build_log(
        source_checks.check_by_month(stored(spark, data)), source=routes.DB
    )
    store = Outputs(spark, resolve_output_dir(spark, output_dir)).quality()
    decisions_df = gate.evaluate_gate(
        gate.write_log(store, f"{routes.DB}_checks", log_df)
    )
    return decisions_df.select(
        "month_start", "dq_mode", *gate.COUNTER_COLUMNS, "messages", "proceeds"
    )


def dq_incomplete_keys(spark: SparkSession, data: DataSource) -> DataFrame:
    """Find the planning keys whose current sheets do not cover all twelve months."""
    forecast = sheets.read_forecast(read(spark, data, "marketing_sheet"))
    return findings.incomplete_keys(forecast.rows)


def dq_duplicate_keys(spark: SparkSession, data: DataSource) -> DataFrame:
    """Find duplicate keys in the three feeds and flag those with conflicting amounts."""
    return findings.find_duplicate_keys(read_feeds(spark, data))


def dq_out_of_region_sample(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return up to fifteen marketing rows per month from outside the reporting region."""
    return findings.out_of_region_sample(read(spark, data, "marketing_forecast"))


def dq_padded_region_rows(spark: SparkSession, data: DataSource) -> DataFrame:
    """Summarise marketing rows whose padded geography passes the check but not the report filter."""
    return findings.summarise_padded_regions(read(spark, data, "marketing_forecast"))


def dq_catalog_conflicts(spark: SparkSession, data: DataSource) -> DataFrame:
    """Find the catalog entries that cause the report to double-count or drop an amount."""
    return findings.find_catalog_conflicts(read(spark, data, "product_catalog"))
