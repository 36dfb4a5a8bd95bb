"""Dashboard and layout queries across all months."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aftercast.operators.dashboards import (
    FAMILY,
    FAMILY_WAPE,
    MANAGER,
    PRODUCT,
    TOTALS,
    Dashboard,
    build_dashboards,
)
from aftercast.operators.fact import build_fact
from aftercast.operators.layouts import build_layouts
from aftercast.queries.common import DataSource, stored


def _rows(spark: SparkSession, data: DataSource, *boards: Dashboard) -> DataFrame:
    return build_dashboards(build_fact(stored(spark, data)), boards)


def _build_dashboard_layouts(
    spark: SparkSession, data: DataSource, *boards: Dashboard
) -> DataFrame:
    return build_layouts(_rows(spark, data, *boards), boards)


def dashboard_totals(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the accuracy and WAPE of both forecasts per BU and overall."""
    return _rows(spark, data, TOTALS).select(*TOTALS.columns)


def dashboard_family(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the accuracy and WAPE of both forecasts per product family."""
    return _rows(spark, data, FAMILY, FAMILY_WAPE).select(*FAMILY.columns)


def dashboard_manager(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the accuracy and WAPE of both forecasts per marketing manager."""
    return _rows(spark, data, MANAGER).select(*MANAGER.columns)


def dashboard_product(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the accuracy of both forecasts per product group and manager."""
    return _rows(spark, data, PRODUCT).select(*PRODUCT.columns)


def layout_totals(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the totals dashboard with display order, winners, labels and hidden flags."""
    layout_df = _build_dashboard_layouts(spark, data, TOTALS)
    return layout_df.select(
        *TOTALS.columns, "winner", "hidden", "bu_label", "units_label", "row_no"
    )


def layout_family(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return both family dashboards, each numbered with statistical model wins first."""
    return _build_dashboard_layouts(spark, data, FAMILY, FAMILY_WAPE).select(
        *FAMILY.columns, "winner", "row_no"
    )


def layout_manager(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return accuracy per manager, numbered with statistical model wins first."""
    layout_df = _build_dashboard_layouts(spark, data, MANAGER)
    return layout_df.select(*MANAGER.columns, "winner", "row_no").drop("metric")


def layout_product(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return one row per product, numbered by winner, with incomplete or all-zero rows flagged hidden."""
    layout_df = _build_dashboard_layouts(spark, data, PRODUCT)
    return layout_df.select(*PRODUCT.columns, "winner", "hidden", "row_no").drop(
        "metric"
    )
