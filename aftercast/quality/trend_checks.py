"""Data quality checks for the trend output."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aftercast.operators.relational import union_all
from aftercast.operators.trend import TREND_KEY
from aftercast.periods import Period
from aftercast.quality.gate import CRITICAL, WARNING

_MAX_SAMPLE_MONTHS = 20
_MAX_SAMPLE_ROWS = 10


def _collect_sorted(column: Column) -> Column:
    return F.sort_array(F.collect_list(column))


def _check_window_completeness(trend_df: DataFrame, window: Period) -> DataFrame:
    expected_months = F.lit(window.months)
    missing_months = F.array_except(expected_months, "available_months")
    months_df = trend_df.select("month_start").distinct()
    return months_df.agg(
        _collect_sorted(F.col("month_start")).alias("available_months")
    ).select(
        F.size(missing_months).alias("observed"),
        expected_months.alias("expected_months"),
        "available_months",
        missing_months.alias("missing_months"),
    )


def _check_source_coverage(coverage_df: DataFrame) -> DataFrame:
    return coverage_df.filter("NOT covered").agg(
        F.count("*").alias("observed"),
        F.count("*").alias("issue_count"),
        F.slice(
            _collect_sorted(F.struct(*coverage_df.columns)), 1, _MAX_SAMPLE_MONTHS
        ).alias("issues"),
    )


def _check_grain_uniqueness(trend_df: DataFrame) -> DataFrame:
    duplicate_count = F.expr("coalesce(sum(count - 1), 0)")
    return (
        trend_df.groupBy(*TREND_KEY)
        .count()
        .agg(
            duplicate_count.alias("observed"), duplicate_count.alias("duplicate_count")
        )
    )


def _check_denominator_validity(trend_df: DataFrame) -> DataFrame:
    invalid_df = trend_df.filter("forecast_sum <= 0 AND metric_value IS NOT NULL")
    sample_df = (
        invalid_df.sort(*TREND_KEY)
        .limit(_MAX_SAMPLE_ROWS)
        .agg(_collect_sorted(F.struct(*trend_df.columns)))
    )
    return invalid_df.agg(F.count("*").alias("observed")).withColumns(
        {"invalid_count": F.col("observed"), "examples": sample_df.scalar()}
    )


def _check_top_n_size(top_products_df: DataFrame, top_n: int) -> DataFrame:
    count_struct = F.struct("units", "products")
    exceeds_limit = F.col("products") > top_n
    product_counts_df = top_products_df.groupBy("units").agg(
        F.count_distinct("product").alias("products")
    )
    return product_counts_df.agg(
        F.count_if(exceeds_limit).alias("observed"),
        F.lit(top_n).alias("top_n"),
        _collect_sorted(count_struct).alias("counts"),
        _collect_sorted(F.when(exceeds_limit, count_struct)).alias("over_limit"),
    )


def check_trend(
    trend_df: DataFrame,
    coverage_df: DataFrame,
    top_products_df: DataFrame,
    window: Period,
    top_n: int,
) -> DataFrame:
    """Return five check results labeled with the window's last month. Each passes at 0 violations.

    The details list only the first few violations, but ``observed`` counts them all.
    """
    checks = (
        (
            "rolling_window_completeness",
            WARNING,
            _check_window_completeness(trend_df, window),
        ),
        ("source_coverage_by_month", CRITICAL, _check_source_coverage(coverage_df)),
        ("trend_grain_uniqueness", CRITICAL, _check_grain_uniqueness(trend_df)),
        ("denominator_validity", CRITICAL, _check_denominator_validity(trend_df)),
        ("topn_rank_integrity", CRITICAL, _check_top_n_size(top_products_df, top_n)),
    )
    return union_all(
        result_df.select(
            F.lit(window.last).alias("month_start"),
            F.lit(position).alias("position"),
            F.lit(name).alias("check_name"),
            F.lit(severity).alias("severity"),
            F.expr("observed = 0 AS passed"),
            F.col("observed").cast("bigint"),
            F.to_json(F.struct(*result_df.columns[1:])).alias("details"),
        )
        for position, (name, severity, result_df) in enumerate(checks)
    )
