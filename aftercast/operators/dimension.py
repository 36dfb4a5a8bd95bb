"""Reconcile the product dimension, which has one BU per product, with the catalog file."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aftercast.functions.text import clean_key, clean_units, to_sorted_csv, strip
from aftercast.operators.catalog import (
    ENTRY_KEY,
    filter_valid_entries,
    get_latest_entries,
)
from aftercast.operators.relational import join_null_safe, max_columns, union_all
from aftercast.rules import DEFAULT_RULES, Rules


@dataclass(frozen=True)
class Attribute:
    """A dimension column governed by the catalog file, and how to normalize it for comparison."""

    column: str
    label: str
    clean: Callable[[str], Column]


BU = Attribute("business_unit_code", "bu_code", clean_key)
DESCRIPTIVE_ATTRIBUTES = (
    Attribute("sku_list", "sku_list", clean_key),
    Attribute("product_family", "family", strip),
    Attribute("marketing_manager", "manager", strip),
    Attribute("salesforce_feature_mode", "units", clean_units),
)
GOVERNED_ATTRIBUTES = (BU, *DESCRIPTIVE_ATTRIBUTES)

_ENTRY_COLUMNS = (
    *ENTRY_KEY,
    *(attribute.column for attribute in DESCRIPTIVE_ATTRIBUTES),
)


def _clean_attributes(attributes: Sequence[Attribute], suffix: str) -> list[Column]:
    return [
        attr.clean(attr.column).alias(f"{attr.label}_{suffix}") for attr in attributes
    ]


def _find_differences(
    entries: DataFrame, dimension: DataFrame, attributes: Sequence[Attribute]
) -> DataFrame:
    """Return mismatched dimension and catalog rows. BU is a join key unless it is compared."""
    join_keys = ["product_key"] if BU in attributes else ["product_key", "bu_code"]
    source = entries.withColumns(
        {"product_key": F.col("product_code"), BU.column: F.col("bu_code")}
    ).select(*join_keys, *_clean_attributes(attributes, "catalog"))
    target = dimension.withColumns(
        {"product_key": clean_key("product_code"), "bu_code": clean_key(BU.column)}
    ).select(*join_keys, "product_code", *_clean_attributes(attributes, "db"))
    all_equal = " AND ".join(
        f"{attr.label}_catalog <=> {attr.label}_db" for attr in attributes
    )
    values = [
        f"{attr.label}_{suffix}" for attr in attributes for suffix in ("catalog", "db")
    ]
    return (
        target.join(source, join_keys)
        .filter(f"NOT ({all_equal})")
        .select("product_code", *join_keys, *values)
    )


def _distinct_product_keys(
    df: DataFrame, output_column: str = "product_code"
) -> DataFrame:
    return df.select(clean_key("product_code").alias(output_column)).distinct()


def get_single_bu_entries(master: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the latest entry for each product listed under exactly one BU in the catalog file."""
    return (
        filter_valid_entries(master, rules)
        .groupBy("product_code")
        .agg(
            (F.min("bu_code") == F.max("bu_code")).alias("single"),
            F.max_by(F.struct(*_ENTRY_COLUMNS), "row_id").alias("entry"),
        )
        .filter("single")
        .select("entry.*")
    )


def multi_bu_products(master: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the BU count of each multi-BU product, which the dimension cannot fully represent."""
    bu_count = F.count_distinct("bu_code").cast("int").alias("bu_count")
    return (
        filter_valid_entries(master, rules)
        .groupBy("product_code")
        .agg(bu_count)
        .filter("bu_count > 1")
    )


def multi_bu_sort_order() -> list[Column]:
    """Return the sort order used to publish ``multi_bu_products``."""
    return [F.desc("bu_count"), F.asc("product_code")]


def find_missing_keys(
    master: DataFrame, dimension: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return entries whose product is missing from the dimension or stored under another BU."""
    existing_keys = dimension.select(
        clean_key("product_code"), clean_key(BU.column)
    ).toDF(*ENTRY_KEY)
    entries = get_latest_entries(master, rules)
    return entries.join(existing_keys, list(ENTRY_KEY), "left_anti").select(
        *_ENTRY_COLUMNS
    )


def find_attribute_mismatches(
    master: DataFrame, dimension: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return products with the same BU in both sources but different descriptive attributes."""
    return _find_differences(
        get_latest_entries(master, rules), dimension, DESCRIPTIVE_ATTRIBUTES
    ).drop("product_key")


def review_queue(
    master: DataFrame,
    dimension: DataFrame,
    exclusions: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the dimension rows the catalog file would update, ``approved`` unless excluded."""
    excluded = _distinct_product_keys(exclusions, "product_key").withColumn(
        "approved", F.lit(False)
    )
    return (
        _find_differences(
            get_single_bu_entries(master, rules), dimension, GOVERNED_ATTRIBUTES
        )
        .join(excluded, "product_key", "left")
        .fillna({"approved": True})
        .drop("product_key")
    )


def safe_additions(
    master: DataFrame, dimension: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return new single-BU products, which can be inserted into the dimension unambiguously."""
    existing_keys = dimension.select(clean_key("product_code").alias("product_code"))
    return get_single_bu_entries(master, rules).join(
        existing_keys, "product_code", "left_anti"
    )


def product_bu_additions(
    master: DataFrame,
    catalog: DataFrame,
    exclusions: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the file's (product, BU) pairs missing from the stored catalog, unless excluded.

    For an entirely new product, the lowest BU code is marked as primary.
    """
    pairs = (
        union_all(
            filter_valid_entries(df, rules).select(
                *ENTRY_KEY, F.lit(is_stored).alias("stored")
            )
            for df, is_stored in ((master, False), (catalog, True))
        )
        .groupBy(*ENTRY_KEY)
        .agg(F.bool_or("stored").alias("stored"))
    )
    primary = pairs.groupBy("product_code").agg(
        F.when(~F.bool_or("stored"), F.min("bu_code")).alias("primary_bu")
    )
    return (
        join_null_safe(pairs.filter("NOT stored"), primary, ["product_code"])
        .join(_distinct_product_keys(exclusions), "product_code", "left_anti")
        .selectExpr(*ENTRY_KEY, "bu_code <=> primary_bu AS is_primary")
    )


def apply_updates(
    dimension: DataFrame, queue: DataFrame, run_time: datetime
) -> DataFrame:
    """Apply approved queue rows to the dimension, timestamping and flagging them as ``updated``.

    ``run_time`` is a naive datetime in UTC.
    """
    is_approved = F.coalesce("approved", F.lit(False))
    new_values = {
        attr.column: F.col(f"{attr.label}_catalog") for attr in GOVERNED_ATTRIBUTES
    }
    new_values["updated_at_utc"] = F.lit(run_time.isoformat()).cast("timestamp_ntz")
    update_exprs = {
        name: F.when(is_approved, value).otherwise(F.col(name))
        for name, value in new_values.items()
    }
    return (
        dimension.join(queue.filter("approved"), "product_code", "left")
        .withColumns(update_exprs)
        .select(*dimension.columns, is_approved.alias("updated"))
    )


def diff_attributes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return one row per product and changed governed attribute, comparing raw stored values."""
    columns = [attr.column for attr in GOVERNED_ATTRIBUTES]
    old = before.select("product_code", F.struct(*columns).alias("old"))
    new = after.select("product_code", F.struct(*columns).alias("new"))
    stack_args = ", ".join(f"'{name}', old.{name}, new.{name}" for name in columns)
    unpivot_expr = (
        f"stack({len(columns)}, {stack_args}) AS (attribute, value_before, value_after)"
    )
    return (
        old.join(new, "product_code")
        .selectExpr("product_code", unpivot_expr)
        .filter("NOT value_before <=> value_after")
    )


class SyncProposal(NamedTuple):
    """The changes a sync would apply or leave for manual review."""

    review_queue: DataFrame
    safe_additions: DataFrame
    multi_bu_products: DataFrame
    product_bu_additions: DataFrame


def propose_sync(
    master: DataFrame,
    dimension: DataFrame,
    catalog: DataFrame,
    exclusions: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> SyncProposal:
    """Compare the catalog file with the dimension and stored catalog without modifying either."""
    return SyncProposal(
        review_queue(master, dimension, exclusions, rules),
        safe_additions(master, dimension, rules),
        multi_bu_products(master, rules),
        product_bu_additions(master, catalog, exclusions, rules),
    )


def summarise_sync(
    master: DataFrame, dimension: DataFrame, proposal: SyncProposal
) -> DataFrame:
    """Return a one-row summary for approval. Manual exclusions are listed only if queued."""
    row_count = F.count("*")
    excluded_products = F.collect_list(
        F.when(~F.col("approved"), F.col("product_code"))
    )
    counts = [
        master.agg(
            row_count.alias("catalog_rows"),
            F.count_distinct(clean_key("group_key")).alias("catalog_products"),
        ),
        dimension.agg(
            row_count.alias("dim_rows"),
            F.count_distinct(clean_key("product_code")).alias("dim_products"),
        ),
        proposal.safe_additions.agg(row_count.alias("safe_add_rows")),
        proposal.review_queue.agg(
            row_count.alias("review_rows"),
            F.count_if("approved").alias("approved_rows"),
            to_sorted_csv(excluded_products).alias("excluded_products"),
        ),
        proposal.multi_bu_products.agg(row_count.alias("multi_bu_codes")),
        proposal.product_bu_additions.agg(row_count.alias("bu_addition_rows")),
    ]
    unioned = union_all(counts)
    approval_columns = ["approved_rows", "excluded_products"]
    columns = [
        name for name in unioned.columns if name not in approval_columns
    ] + approval_columns
    return unioned.agg(*max_columns(*columns))
