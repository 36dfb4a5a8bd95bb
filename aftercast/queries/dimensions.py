"""Queries that compare and sync the product dimension with the catalog file."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from aftercast.functions.metrics import SIDES
from aftercast.operators import dimension
from aftercast.operators.catalog import catalog_from_dimensions
from aftercast.operators.compare import AFTER_VS_BEFORE, compare_dashboards
from aftercast.operators.dashboards import FAMILY, build_dashboards
from aftercast.operators.fact import build_fact
from aftercast.periods import Period
from aftercast.plans.dimension_sync import run_dimension_sync
from aftercast.plans.routes import read_stored_inputs
from aftercast.queries.common import (
    CLOSED_MONTH,
    SYNC_TIME,
    DataSource,
    open_tables,
    open_warehouse,
    resolve_output_dir,
)
from aftercast.sources import Tables
from aftercast.storage import Store


def _read(spark: SparkSession, data: DataSource, *others: str) -> list[DataFrame]:
    """Read the catalog file, followed by the other named tables."""
    return open_tables(spark, data).read_each("catalog_master", *others)


def _preview_sync(tables: Tables) -> DataFrame:
    """Return the dimension with approved updates applied, without writing anything."""
    master_df = tables.read("catalog_master")
    dim_df = tables.read("dim_product")
    queue_df = dimension.review_queue(master_df, dim_df, tables.read("sync_exclusions"))
    return dimension.apply_updates(dim_df, queue_df, SYNC_TIME)


def dim_missing_keys(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the catalog file's (product, BU) keys that are missing from the dimension."""
    return dimension.find_missing_keys(*_read(spark, data, "dim_product"))


def dim_attribute_mismatches(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return (product, BU) keys whose attributes differ between the catalog file and the dimension."""
    return dimension.find_attribute_mismatches(*_read(spark, data, "dim_product"))


def dim_review_queue(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the proposed dimension updates with their approval status."""
    return dimension.review_queue(*_read(spark, data, "dim_product", "sync_exclusions"))


def dim_safe_additions(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return new products that belong to a single BU."""
    return dimension.safe_additions(*_read(spark, data, "dim_product"))


def product_bu_additions(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return (product, BU) keys to add to the stored catalog, with a primary BU for new products."""
    input_dfs = _read(spark, data, "product_catalog", "sync_exclusions")
    return dimension.product_bu_additions(*input_dfs)


def multi_bu_products(
    spark: SparkSession, data: DataSource, output_dir: str | None = None
) -> DataFrame:
    """Write and return products with multiple BUs, sorted by descending BU count."""
    products_df = dimension.multi_bu_products(*_read(spark, data))
    with Store(spark, resolve_output_dir(spark, output_dir)).update() as update:
        return update.write(
            "multi_bu_products", products_df, order=dimension.multi_bu_sort_order()
        )


def dim_sync_summary(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return a single-row summary of the proposed sync."""
    input_dfs = _read(spark, data, "dim_product", "product_catalog", "sync_exclusions")
    return dimension.summarise_sync(*input_dfs[:2], dimension.propose_sync(*input_dfs))


def dim_product_sync(
    spark: SparkSession,
    data: DataSource,
    output_dir: str | None = None,
    run_time: datetime = SYNC_TIME,
) -> DataFrame:
    """Sync a copy of the dimension, save the audit trail and return the persisted result."""
    return run_dimension_sync(open_warehouse(spark, data, output_dir), run_time)


def dim_sync_changes(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the before and after values of every attribute a sync would change."""
    tables = open_tables(spark, data)
    return dimension.diff_attributes(tables.read("dim_product"), _preview_sync(tables))


def dim_sync_impact(
    spark: SparkSession, data: DataSource, month: date = CLOSED_MONTH
) -> DataFrame:
    """Compare family accuracy before and after a sync, using the dimension-derived catalog."""
    tables = open_tables(spark, data).replacing(product_catalog=None)
    baseline_inputs = read_stored_inputs(tables, Period.month(month))
    synced_catalog_df = catalog_from_dimensions(
        _preview_sync(tables), tables.read("dim_business_unit")
    )
    run_inputs = (replace(baseline_inputs, catalog=synced_catalog_df), baseline_inputs)
    family_dfs = (
        build_dashboards(build_fact(inputs), [FAMILY]) for inputs in run_inputs
    )
    return compare_dashboards(*family_dfs, AFTER_VS_BEFORE).select(
        "units",
        *FAMILY.grain,
        "presence",
        *(
            f"{side.prefix}_{suffix}"
            for side in SIDES
            for suffix in ("before", "after")
        ),
        *(f"{side.prefix}_delta" for side in SIDES),
    )
