"""Rolling trend queries. Each standalone view aggregates only the levels it returns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aftercast.operators import coverage, trend
from aftercast.operators.dashboards import BY_FAMILY
from aftercast.operators.fact import build_fact
from aftercast.periods import Period
from aftercast.plans.trend_report import TOP_N, run_trend_report
from aftercast.quality import gate
from aftercast.quality.trend_checks import check_trend
from aftercast.queries.common import (
    TREND_WINDOW,
    DataSource,
    open_tables,
    resolve_output_dir,
    stored,
)
from aftercast.session import run_concurrently
from aftercast.storage import materialize


def _build_trend_groups(
    spark: SparkSession, data: DataSource, window: Period, *levels: str
) -> DataFrame:
    inputs = stored(spark, data, window)
    fact_df = coverage.filter_by_months(
        build_fact(inputs), coverage.get_complete_months(inputs)
    )
    return trend.aggregate_trend_groups(fact_df, levels)


def trend_report(
    spark: SparkSession,
    data: DataSource,
    output_dir: str | None = None,
    window: Period = TREND_WINDOW,
) -> DataFrame:
    """Publish the trend with its views and quality checks, and return it in long format."""
    return run_trend_report(
        open_tables(spark, data),
        resolve_output_dir(spark, output_dir),
        window.last,
        len(window.months),
        quality_mode=gate.WARN,
    )


def source_coverage(
    spark: SparkSession, data: DataSource, window: Period = TREND_WINDOW
) -> DataFrame:
    """Return row counts per source for each month in the window, flagging scorable months."""
    return coverage.source_coverage(stored(spark, data), window)


def trend_executive(
    spark: SparkSession, data: DataSource, window: Period = TREND_WINDOW
) -> DataFrame:
    """Return the overall monthly accuracy of both forecasts in wide format."""
    return trend.build_level_view(
        _build_trend_groups(spark, data, window, "total"), "total"
    )


def trend_by_bu_and_family(
    spark: SparkSession, data: DataSource, window: Period = TREND_WINDOW
) -> DataFrame:
    """Return the monthly accuracy of both forecasts per BU and product family in wide format."""
    levels = ("bu", "prod_fam")
    view_df = trend.side_by_side(
        _build_trend_groups(spark, data, window, *levels), *levels
    )
    return view_df.select(
        "month_start", "units", "view_level", *BY_FAMILY, *trend.SIDE_BY_SIDE_COLUMNS
    )


def trend_top_products(
    spark: SparkSession,
    data: DataSource,
    window: Period = TREND_WINDOW,
    top_n: int = TOP_N,
) -> DataFrame:
    """Return the accuracy trend of the top N products by actuals in the window's last month."""
    products_df = materialize(
        _build_trend_groups(spark, data, window, "product"), "trend"
    )
    return trend.top_products(products_df, window.last, top_n)


def dq_trend_checks(
    spark: SparkSession,
    data: DataSource,
    window: Period = TREND_WINDOW,
    top_n: int = TOP_N,
) -> DataFrame:
    """Run the five trend quality checks and return the results with details as JSON strings."""
    inputs = stored(spark, data, window)
    coverage_df, fact_df = run_concurrently(
        spark,
        lambda: materialize(coverage.source_coverage(inputs, window), "coverage"),
        lambda: materialize(build_fact(inputs), "fact"),
    )
    covered_fact_df = coverage.filter_by_months(fact_df, coverage_df.filter("covered"))
    groups_df = materialize(trend.aggregate_trend_groups(covered_fact_df), "groups")
    trend_df = trend.unpivot_trend(groups_df)
    top_products_df = trend.top_products(groups_df, window.last, top_n)
    return check_trend(trend_df, coverage_df, top_products_df, window, top_n).select(
        *gate.CHECK_RESULT_COLUMNS, "details"
    )
