"""Queries for each stage from the stored tables to the accuracy fact table, across all months."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aftercast.functions.dates import month_partition
from aftercast.operators import catalog, mapping, rollups
from aftercast.operators.fact import build_fact
from aftercast.queries.common import (
    DataSource,
    resolve_output_dir,
    read,
    read_each,
    stored,
)
from aftercast.storage import Store


def _read_marketing_and_catalog(
    spark: SparkSession, data: DataSource
) -> list[DataFrame]:
    return read_each(spark, data, "marketing_forecast", "product_catalog")


def catalog_sku_map(spark: SparkSession, data: DataSource) -> DataFrame:
    """Explode the catalog to one row per SKU and add aliases for combined products."""
    return catalog.sku_map(read(spark, data, "product_catalog")).drop("product_key")


def catalog_from_dimensions(spark: SparkSession, data: DataSource) -> DataFrame:
    """Build the fallback catalog from the product and BU dimensions."""
    dim_dfs = read_each(spark, data, "dim_product", "dim_business_unit")
    return catalog.catalog_from_dimensions(*dim_dfs)


def marketing_mapped(spark: SparkSession, data: DataSource) -> DataFrame:
    """Map each marketing row to its matching catalog groups."""
    return mapping.map_marketing(*_read_marketing_and_catalog(spark, data))


def marketing_skipped(
    spark: SparkSession, data: DataSource, output_dir: str | None = None
) -> DataFrame:
    """Write and return marketing rows with no catalog match, partitioned by month and sorted by BU."""
    unmatched_df = mapping.skipped_marketing(*_read_marketing_and_catalog(spark, data))
    table = "marketing_skipped"
    partition = month_partition("forecast_month")
    store = Store(spark, resolve_output_dir(spark, output_dir))
    with store.update() as update:
        update.write_parts(
            table,
            unmatched_df,
            partition,
            clear=store.parts(table),
            order=mapping.SKIPPED_ORDER,
        )
        return update.read(table)


def marketing_rollup(spark: SparkSession, data: DataSource) -> DataFrame:
    """Aggregate the marketing forecast by month and catalog group."""
    return mapping.roll_up_marketing(*_read_marketing_and_catalog(spark, data))


def actuals_rollup(spark: SparkSession, data: DataSource) -> DataFrame:
    """Aggregate actuals by month, product group and BU."""
    return rollups.roll_up_actuals(read(spark, data, "actuals_monthly"))


def stats_rollup(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return one statistical forecast per month, product group and BU."""
    return rollups.roll_up_stats(read(spark, data, "stats_forecast"))


def accuracy_fact(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return actuals, both forecasts and their absolute errors per month and catalog group."""
    return build_fact(stored(spark, data))
