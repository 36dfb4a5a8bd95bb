"""Catalog transformations that map SKUs planned by marketing to scored product groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aftercast.functions.text import clean_bu_key, clean_key, clean_units, recode
from aftercast.operators.relational import first_per_key, union_all
from aftercast.rules import DEFAULT_RULES, Rules

# Catalog columns that define the report grain. Grouping uses their exact values.
GROUP = (
    "product",
    "bu_code",
    "bu_name",
    "product_family",
    "marketing_manager",
    "units",
)
SKU_KEY = ("sku_key", "bu_key")
ENTRY_KEY = ("product_code", "bu_code")

QUANTITY = "quantity"
DOLLARS = "dollars"
SCORED_UNITS = (QUANTITY, DOLLARS)


def rename_legacy_bus(catalog: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Replace BU codes and names that exactly match a legacy name; leave other values unchanged."""
    bu_cols = ("business_unit_code", "business_unit_name")
    return catalog.withColumns(
        {name: recode(name, rules.bu_aliases) for name in bu_cols}
    )


def normalize_catalog(catalog: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Rename catalog columns to the report schema and add normalized keys."""
    return rename_legacy_bus(catalog, rules).select(
        clean_key("group_key").alias("product_key"),
        clean_key("business_unit_code").alias("bu_key"),
        F.col("group_key").alias("product"),
        F.col("business_unit_code").alias("bu_code"),
        F.col("business_unit_name").alias("bu_name"),
        "product_family",
        "marketing_manager",
        clean_units("salesforce_feature_mode").alias("units"),
        "sku_list",
    )


def explode_sku_lists(catalog: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Explode SKU lists, keeping empty and duplicate tokens. A null list gives a null SKU."""
    tokens = F.explode_outer(F.split("sku_list", r"\|")).alias("sku")
    return (
        normalize_catalog(catalog, rules)
        .select(tokens, "bu_key", "product_key", *GROUP)
        .select(clean_key("sku").alias("sku_key"), "bu_key", "product_key", *GROUP)
    )


def sku_map(catalog: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the listed SKUs, plus alias rows that map a combined product to each of its groups."""
    listed_skus = alias_source = explode_sku_lists(catalog, rules)
    if rules.one_alias_per_group:
        alias_source = normalize_catalog(catalog, rules).drop("sku_list")
    aliases = [
        alias_source.filter(
            (F.col("bu_key") == split.bu) & F.col("product_key").isin(split.groups)
        ).withColumns({"sku_key": F.lit(split.product), "is_alias": F.lit(True)})
        for split in rules.splits
    ]
    return union_all([listed_skus.withColumn("is_alias", F.lit(False)), *aliases])


def catalog_from_dimensions(
    dim_product: DataFrame, dim_business_unit: DataFrame
) -> DataFrame:
    """Build a fallback catalog with one BU per product. A missing BU name defaults to its code."""
    bu_names = dim_business_unit.withColumnRenamed("bu_code", "business_unit_code")
    return dim_product.join(bu_names, "business_unit_code", "left").select(
        F.col("product_code").alias("group_key"),
        "business_unit_code",
        F.coalesce("bu_name", "business_unit_code").alias("business_unit_name"),
        "sku_list",
        "product_family",
        "marketing_manager",
        "salesforce_feature_mode",
    )


def with_entry_key(catalog: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add the normalized ``product_code`` and ``bu_code`` that form the catalog's business key."""
    return catalog.withColumns(
        {
            "product_code": clean_key("group_key"),
            "bu_code": clean_bu_key("business_unit_code", rules.bu_aliases),
        }
    )


def filter_valid_entries(catalog: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Drop catalog rows with a null product or BU, and add the entry key."""
    return with_entry_key(
        catalog.dropna(subset=["group_key", "business_unit_code"]), rules
    )


def get_latest_entries(master: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Deduplicate the catalog file on product and BU, keeping the last row."""
    return first_per_key(
        filter_valid_entries(master, rules), ENTRY_KEY, [F.desc("row_id")]
    ).drop("row_id")
