"""Map marketing rows to catalog groups.

The catalog grows with the business, so no join here forces a broadcast; Spark chooses one when
the catalog is small enough. For totals, both sides are pre-aggregated by SKU before the join,
which removes key skew. The two row-level outputs cannot be pre-aggregated: they salt the combined
products, which are hot keys by design, and leave other hot keys to Spark's skew join handling.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aftercast.functions.dates import month_start
from aftercast.functions.metrics import zero_if_missing
from aftercast.functions.text import clean_bu_key, clean_key
from aftercast.operators.catalog import GROUP, QUANTITY, SKU_KEY, sku_map
from aftercast.rules import DEFAULT_RULES, Rules, SplitRule

SKIP_REASON = "Not in product catalog master"
SKIPPED_ORDER = ("bu_code", "product_code_raw")

_SALTS = 256


def in_region(rules: Rules) -> Column:
    """Check whether a row is in the reporting region; null if its geography is null."""
    geography = clean_key("geography") if rules.strip_region else F.upper("geography")
    return geography == rules.region


def _is_combined_product(split: SplitRule) -> Column:
    return (F.col("sku_key") == split.product) & (F.col("bu_key") == split.bu)


def with_match_keys(marketing: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add the month, the normalized join keys and the ``split_group`` for the row's location."""
    split_group = F.lit(None).cast("string")
    location = clean_key("location_code")
    for split in rules.splits:
        is_combined = _is_combined_product(split)
        for code, group in split.groups_by_location.items():
            split_group = F.when(is_combined & (location == code), group).otherwise(
                split_group
            )
    keys = {
        "month_start": month_start("forecast_month"),
        "sku_key": clean_key("product_code_raw"),
        "bu_key": clean_bu_key(
            "bu_code", rules.bu_aliases if rules.recode_marketing_bu else {}
        ),
    }
    return marketing.withColumns(keys).withColumn("split_group", split_group)


def filter_reportable(marketing: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Filter to rows in the reporting region with a non-null date, and add their join keys."""
    return with_match_keys(
        marketing.filter(F.isnotnull("forecast_month") & in_region(rules)), rules
    )


def _matches_split_group() -> Column:
    return F.expr("split_group IS NULL OR split_group = product_key")


def _amount_in_group_units(prefix: str) -> Column:
    """Select quantity for groups planned in quantity, otherwise dollars (even for unknown units)."""
    quantity = F.col(f"{prefix}_quantity")
    dollars = F.col(f"{prefix}_dollars")
    return F.when(F.col("units") == QUANTITY, quantity).otherwise(dollars)


def _salted_join(rows: DataFrame, skus: DataFrame, rules: Rules, how: str) -> DataFrame:
    """Join on the salted SKU key. The salt is a row hash, so task retries are deterministic."""
    is_combined = reduce(or_, map(_is_combined_product, rules.splits), F.lit(False))
    num_salts = F.when(is_combined, _SALTS).otherwise(1)
    row_hash = F.hash("location_code", "forecast_month", "forecast_dollars")
    salted_rows = rows.withColumn("salt", F.pmod(row_hash, num_salts))
    replicated_skus = skus.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_rows.join(replicated_skus, [*SKU_KEY, "salt"], how)


def map_marketing(
    marketing: DataFrame, catalog: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per marketing row and matching catalog SKU, in the group's units."""
    reportable = filter_reportable(marketing, rules).withColumnsRenamed(
        {"bu_code": "source_bu", "product_code_raw": "source_product"}
    )
    forecast = zero_if_missing(_amount_in_group_units("forecast")).alias(
        "marketing_fcast"
    )
    return (
        _salted_join(reportable, sku_map(catalog, rules), rules, "inner")
        .filter(_matches_split_group())
        .select("month_start", "source_bu", "source_product", *GROUP, forecast)
    )


def count_sku_listings(catalog: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count how many times each group lists each SKU. The result is reusable across batches."""
    return sku_map(catalog, rules).groupBy(*SKU_KEY, "product_key", *GROUP).count()


def skipped_marketing(
    marketing: DataFrame, catalog: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the reportable rows with no catalog match on SKU and BU."""
    return find_unmapped_marketing(marketing, sku_map(catalog, rules), rules)


def find_unmapped_marketing(
    marketing: DataFrame, listings: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Like ``skipped_marketing``, but takes a catalog already exploded into SKUs."""
    skus = listings.select(*SKU_KEY).distinct()
    return _salted_join(
        filter_reportable(marketing, rules), skus, rules, "left_anti"
    ).select(
        "bu_code",
        "product_code_raw",
        "forecast_month",
        F.lit(SKIP_REASON).alias("reason"),
    )


def roll_up_marketing(
    marketing: DataFrame,
    catalog: DataFrame,
    rules: Rules = DEFAULT_RULES,
    measures: Mapping[str, str] | None = None,
) -> DataFrame:
    """Aggregate the mapped amounts and ``mapped_rows`` by month and catalog group.

    ``measures`` maps each output column to the prefix of a ``_quantity`` and ``_dollars`` pair
    of input columns. By default ``marketing_fcast`` is taken from the ``forecast`` pair.
    """
    return roll_up_with_listings(
        marketing, count_sku_listings(catalog, rules), rules, measures
    )


def roll_up_with_listings(
    marketing: DataFrame,
    listings: DataFrame,
    rules: Rules = DEFAULT_RULES,
    measures: Mapping[str, str] | None = None,
    keyed: bool = False,
) -> DataFrame:
    """Like ``roll_up_marketing``, but takes the output of ``count_sku_listings``.

    With ``keyed``, the output keeps the normalized join keys, and a group's months are shuffled
    contiguously in sort-merge join order, so its repeated strings compress very well.
    """
    measures = measures or {"marketing_fcast": "forecast"}
    inputs = [
        f"{prefix}_{units}"
        for prefix in measures.values()
        for units in ("quantity", "dollars")
    ]
    sku_totals = (
        filter_reportable(marketing, rules)
        .groupBy("month_start", *SKU_KEY, "split_group")
        .agg(
            *(F.sum(zero_if_missing(name)).alias(name) for name in inputs),
            F.count("*").alias("rows"),
        )
    )
    listing_count = F.col("count")
    group_keys = (*GROUP, "product_key", "bu_key") if keyed else GROUP
    mapped = sku_totals.join(
        listings.hint("merge") if keyed else listings, list(SKU_KEY)
    )
    mapped = mapped.filter(_matches_split_group())
    if keyed:
        mapped = mapped.repartition(*group_keys)
    return mapped.groupBy("month_start", *group_keys).agg(
        *(
            F.sum(_amount_in_group_units(prefix) * listing_count).alias(name)
            for name, prefix in measures.items()
        ),
        F.sum(F.col("rows") * listing_count).alias("mapped_rows"),
    )
