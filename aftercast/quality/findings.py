"""Diagnostics that list the rows and keys causing a check to fail, so they can be corrected."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aftercast.functions.dates import month_bit, format_month_bitmask, month_start
from aftercast.functions.metrics import zero_if_missing
from aftercast.functions.text import clean_key
from aftercast.operators.catalog import (
    GROUP,
    SCORED_UNITS,
    normalize_catalog,
    explode_sku_lists,
)
from aftercast.operators.mapping import in_region
from aftercast.operators.relational import union_all
from aftercast.rules import DEFAULT_RULES, Rules
from aftercast.sources.sheets import FORECAST_KEY, MONTHS_PER_SHEET, PLANNING_KEY

SAMPLE_SIZE = 15


@dataclass(frozen=True)
class FeedKey:
    """The natural key of a feed. The ``optional`` key columns are nullable."""

    feed: str
    product: str
    day: str
    amounts: tuple[str, ...]
    further: tuple[str, ...] = ()
    optional: tuple[str, ...] = ()

    @property
    def required(self) -> tuple[str, ...]:
        return ("bu_code", self.product, self.day, *self.further)

    @property
    def columns(self) -> tuple[str, ...]:
        return (*self.required, *self.optional)


MARKETING_KEY = FeedKey(
    "marketing",
    product="product_code_raw",
    day="forecast_month",
    amounts=("forecast_dollars", "forecast_quantity"),
    further=("location_code",),
    optional=("geography",),
)
ACTUALS_KEY = FeedKey(
    "actuals", product="product_code", day="month_start", amounts=("actuals",)
)
STATS_KEY = FeedKey(
    "stats",
    product="product_code",
    day="forecast_month",
    amounts=("forecast_value",),
    further=("model_type",),
    optional=("run_id",),
)
FEED_KEYS = (MARKETING_KEY, ACTUALS_KEY, STATS_KEY)


def is_out_of_region(rules: Rules) -> Column:
    """Return true where the normalized geography is null or differs from the reporting region."""
    return ~clean_key("geography").eqNullSafe(rules.region)


def _out_of_region_rows(marketing_df: DataFrame, rules: Rules) -> DataFrame:
    out_of_region_df = marketing_df.filter(
        F.isnotnull("forecast_month") & is_out_of_region(rules)
    )
    return out_of_region_df.select(
        month_start("forecast_month").alias("month_start"), *FORECAST_KEY
    )


def out_of_region_examples(
    marketing_df: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each month's first ``SAMPLE_SIZE`` out-of-region rows by key, with a ``sample_no``.

    Spark applies the limit per task first, so each window partition gets only a few rows per task.
    """
    row_number = F.row_number().over(
        Window.partitionBy("month_start").orderBy(*FORECAST_KEY)
    )
    ranked_df = _out_of_region_rows(marketing_df, rules).withColumn(
        "sample_no", row_number
    )
    return ranked_df.filter(F.col("sample_no") <= SAMPLE_SIZE)


def out_of_region_sample(
    marketing_df: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each month's out-of-region examples with its total count in ``offending_rows``."""
    grouped_by_month = _out_of_region_rows(marketing_df, rules).groupBy("month_start")
    return (
        out_of_region_examples(marketing_df, rules)
        .join(grouped_by_month.agg(F.count("*").alias("offending_rows")), "month_start")
        .select("month_start", "sample_no", "offending_rows", *FORECAST_KEY)
    )


def summarise_padded_regions(
    marketing_df: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Total the rows and dollars dropped solely for whitespace padding, by month and raw geography.

    The geography check trims the value but the report does not, so no check flags these rows.
    """
    is_padded_region = (
        F.isnotnull("forecast_month") & ~in_region(rules) & ~is_out_of_region(rules)
    )
    return (
        marketing_df.filter(is_padded_region)
        .groupBy(month_start("forecast_month").alias("month_start"), "geography")
        .agg(
            F.count("*").alias("dropped_rows"),
            F.sum(zero_if_missing("forecast_dollars")).alias("dropped_dollars"),
        )
    )


def incomplete_keys(forecast_df: DataFrame) -> DataFrame:
    """Return raw planning keys that do not cover all twelve months, with their missing months."""
    missing_months = format_month_bitmask(F.bitwise_not("covered"))
    return (
        forecast_df.groupBy(*PLANNING_KEY)
        .agg(F.bit_or(month_bit("month(forecast_month)")).alias("covered"))
        .withColumn("month_count", F.bit_count("covered"))
        .filter(F.col("month_count") != MONTHS_PER_SHEET)
        .select(*PLANNING_KEY, "month_count", missing_months.alias("missing_months"))
    )


def _find_feed_duplicates(df: DataFrame, key: FeedKey) -> DataFrame:
    conflict_sql = " OR ".join(
        f"NOT min({name}) <=> max({name}) OR count({name}) NOT IN (0, count(*))"
        for name in key.amounts
    )
    return (
        df.groupBy(*key.columns)
        .agg(F.count("*").alias("copies"), F.expr(conflict_sql).alias("conflicting"))
        .filter("copies > 1")
        .withColumnsRenamed({key.product: "product", key.day: "key_date"})
        .withColumn("feed", F.lit(key.feed))
    )


def find_duplicate_keys(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Return duplicate raw keys in each feed, flagged ``conflicting`` if their amounts differ."""
    duplicates_df = union_all(
        _find_feed_duplicates(feeds[key.feed], key) for key in FEED_KEYS
    )
    extra_key_columns = [
        name for key in FEED_KEYS for name in (*key.further, *key.optional)
    ]
    return duplicates_df.select(
        "feed",
        "bu_code",
        "product",
        "key_date",
        *extra_key_columns,
        "copies",
        "conflicting",
    )


def find_catalog_conflicts(
    catalog_df: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return catalog entries that cause the report to double-count or drop an amount.

    A duplicate SKU doubles its marketing forecast. Each variant of a group receives the
    group's full actuals. A group with unknown units is excluded from all dashboards.
    """
    duplicate_skus_df = (
        explode_sku_lists(catalog_df, rules)
        .filter("bu_key IS NOT NULL AND sku_key != ''")
        .groupBy("bu_key", F.col("sku_key").alias("subject"))
        .agg(F.count("*").alias("occurrences"))
        .filter("occurrences > 1")
        .withColumn("issue", F.lit("sku_listed_twice"))
    )
    variant_count = F.count("*")
    known_units_count = F.count_if(F.col("units").isin(*SCORED_UNITS))
    group_issues_df = (
        normalize_catalog(catalog_df, rules)
        .select("bu_key", F.col("product_key").alias("subject"), *GROUP)
        .dropna(subset=["bu_key", "subject"])
        .distinct()
        .groupBy("bu_key", "subject")
        .agg(
            F.when(variant_count > 1, variant_count).alias("group_variants"),
            F.when(
                variant_count > known_units_count, variant_count - known_units_count
            ).alias("unknown_units"),
        )
        .unpivot(["bu_key", "subject"], None, "issue", "occurrences")
        .filter(F.isnotnull("occurrences"))
    )
    return union_all([duplicate_skus_df, group_issues_df]).select(
        "issue", "bu_key", "subject", "occurrences"
    )
