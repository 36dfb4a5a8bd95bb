"""Reconciliation controls for data that the report excludes or overcounts."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aftercast.functions.metrics import zero_if_missing
from aftercast.functions.text import clean_key
from aftercast.operators.catalog import SKU_KEY, normalize_catalog, sku_map
from aftercast.operators.compare import ComparisonLabels, compare
from aftercast.operators.coverage import filter_by_months, get_distinct_months
from aftercast.operators.fact import FACT_KEY, with_product_key
from aftercast.operators.mapping import in_region, roll_up_marketing, with_match_keys
from aftercast.operators.rollups import PRODUCT_KEY, ROLLUP_KEY, roll_up_actuals
from aftercast.rules import DEFAULT_RULES, Rules


def compute_control_totals(
    marketing_df: DataFrame, catalog_df: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate marketing row counts and dollars by month and mapping outcome.

    Both sides are pre-aggregated by SKU, so the join never produces the individual mapped rows.
    """
    exclusion_reason = F.when(F.isnull("forecast_month"), "undated").when(
        ~in_region(rules).eqNullSafe(True), "out_of_region"
    )
    sku_totals_df = (
        with_match_keys(marketing_df, rules)
        .groupBy(
            "month_start", exclusion_reason.alias("left_out"), *SKU_KEY, "split_group"
        )
        .agg(
            F.count("*").alias("rows"),
            F.sum(zero_if_missing("forecast_dollars")).alias("dollars"),
        )
    )
    split_groups = sorted({group for split in rules.splits for group in split.groups})
    group_counts = F.array(
        *(F.count_if(F.col("product_key") == group) for group in split_groups)
    )
    match_counts_df = (
        sku_map(catalog_df, rules)
        .groupBy(*SKU_KEY)
        .agg(
            F.count("*").alias("matches"),
            group_counts.cast("array<bigint>").alias("per_group"),
        )
    )
    matches_by_group = F.map_from_arrays(
        F.lit(split_groups).cast("array<string>"), "per_group"
    )
    fan_out = F.coalesce(
        F.try_element_at(matches_by_group, "split_group"), "matches", F.lit(0)
    )
    outcome = (
        F.when(F.isnotnull("left_out"), F.col("left_out"))
        .when(F.isnull("matches"), "skipped")
        .when(fan_out == 0, "split_dropped")
        .when(fan_out == 1, "mapped_once")
        .otherwise("mapped_many")
    )
    multiplier = F.when(F.isnull("left_out"), fan_out).otherwise(0)
    return (
        sku_totals_df.join(match_counts_df, list(SKU_KEY), "left")
        .groupBy("month_start", outcome.alias("outcome"))
        .agg(
            F.sum("rows").alias("source_rows"),
            F.sum("dollars").alias("source_dollars"),
            F.sum(F.col("rows") * multiplier).alias("mapped_rows"),
            F.sum(F.col("dollars") * multiplier).alias("mapped_dollars"),
        )
    )


def compute_alias_overcount(
    marketing_df: DataFrame, catalog_df: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the overcount for groups whose forecast counts a combined product once per listed SKU.

    Only catalog rows in the split groups are mapped, since no other group can be affected.
    """
    split_groups = [group for split in rules.splits for group in split.groups]
    split_catalog_df = catalog_df.filter(clean_key("group_key").isin(split_groups))
    reported_df, deduplicated_df = (
        roll_up_marketing(
            marketing_df,
            split_catalog_df,
            replace(rules, one_alias_per_group=deduplicate),
        )
        for deduplicate in (False, True)
    )
    return (
        compare(
            reported_df,
            deduplicated_df,
            FACT_KEY,
            ["marketing_fcast", "mapped_rows"],
            ComparisonLabels("now", "once"),
        )
        .filter("mapped_rows_now > mapped_rows_once")
        .selectExpr(
            *FACT_KEY,
            "marketing_fcast_now AS marketing_fcast",
            "marketing_fcast_once AS counted_once_fcast",
            "marketing_fcast_now - marketing_fcast_once AS overcount",
        )
    )


def find_unforecast_actuals(
    marketing_df: DataFrame,
    catalog_df: DataFrame,
    actuals_df: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return actuals in planned months that match no marketing forecast and so are not scored."""
    forecast_keys_df = with_product_key(
        roll_up_marketing(marketing_df, catalog_df, rules)
    ).select(*ROLLUP_KEY)
    catalog_keys_df = (
        normalize_catalog(catalog_df, rules).select(*PRODUCT_KEY).distinct()
    )
    reason = (
        F.when(F.isnull("product_key") | F.isnull("bu_key"), "null_key")
        .when(F.isnull("listed"), "not_in_catalog")
        .otherwise("no_marketing_forecast")
    )
    return (
        filter_by_months(
            roll_up_actuals(actuals_df, rules),
            get_distinct_months(marketing_df, "forecast_month"),
        )
        .join(forecast_keys_df, list(ROLLUP_KEY), "left_anti")
        .join(
            catalog_keys_df.withColumn("listed", F.lit(True)), list(PRODUCT_KEY), "left"
        )
        .select(*ROLLUP_KEY, "actuals", reason.alias("reason"))
    )
