"""Defaults and helpers shared by the predefined queries."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from aftercast.analysis.history import build_product_history
from aftercast.operators.fact import Inputs
from aftercast.periods import Period
from aftercast.plans.routes import read_stored_inputs
from aftercast.plans.trend_report import WINDOW_MONTHS
from aftercast.plans.warehouse import Warehouse
from aftercast.session import JOIN_SETTINGS, apply_default_settings
from aftercast.sources import FolderTables, Tables
from aftercast.sources.schemas import FEED_TABLES
from aftercast.sources.stats_library import StatsLibrary
from aftercast.storage import scratch_folder

# A path to a table directory, or any other table source such as a warehouse.
DataSource = str | Tables

CLOSED_MONTH = date(2026, 6, 1)
SIGNED_OFF_MONTH = date(2026, 5, 1)
TREND_WINDOW = Period.trailing(CLOSED_MONTH, WINDOW_MONTHS)
# ML models are trained on the months before this period and evaluated from its start onward.
HOLDOUT_PERIOD = Period(date(2026, 1, 1), CLOSED_MONTH)
SYNC_TIME = datetime(2026, 7, 10)


def open_tables(spark: SparkSession, data: DataSource) -> Tables:
    """Open ``data`` as ``Tables``, applying defaults for join settings the session has not set."""
    apply_default_settings(spark, JOIN_SETTINGS)
    return data if isinstance(data, Tables) else FolderTables(spark, data)


def read(spark: SparkSession, data: DataSource, table_name: str) -> DataFrame:
    return open_tables(spark, data).read(table_name)


def read_each(
    spark: SparkSession, data: DataSource, *table_names: str
) -> list[DataFrame]:
    return open_tables(spark, data).read_each(*table_names)


def read_feeds(spark: SparkSession, data: DataSource) -> dict[str, DataFrame]:
    """Read the three stored feeds, keyed by name, for queries that do not need the catalog."""
    return dict(zip(FEED_TABLES, read_each(spark, data, *FEED_TABLES.values())))


def stored(
    spark: SparkSession, data: DataSource, period: Period | None = None
) -> Inputs:
    """Read the three stored feeds and the catalog."""
    return read_stored_inputs(open_tables(spark, data), period)


def load_product_history(
    spark: SparkSession, data: DataSource, period: Period | None = None
) -> DataFrame:
    return build_product_history(stored(spark, data, period))


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a new temporary directory."""
    return str(output_dir) if output_dir else scratch_folder(spark, "output")


def open_warehouse(
    spark: SparkSession, data: DataSource, output_dir: str | None
) -> Warehouse:
    return Warehouse(
        open_tables(spark, data), f"{resolve_output_dir(spark, output_dir)}/warehouse"
    )


def open_stats_library(tables: Tables, output_dir: str) -> StatsLibrary:
    """Write the statistical forecasts by month under ``output_dir`` and return the library."""
    library = StatsLibrary(tables.spark, f"{output_dir}/stats_library")
    library.write(tables.read("stats_forecast"))
    return library
