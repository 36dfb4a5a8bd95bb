"""Upserts of incoming rows into the stored actuals and catalog tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aftercast.operators.catalog import ENTRY_KEY, rename_legacy_bus, with_entry_key
from aftercast.operators.relational import join_null_safe, union_all
from aftercast.rules import DEFAULT_RULES, Rules
from aftercast.sources.exports import ACTUALS_KEY, normalize_actuals_key
from aftercast.sources.schemas import get_column_names


def get_newer_actuals(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Filter ``incoming`` (one row per key) to rows that are new or newer than the stored ones.

    Rows are compared by load time, with ``row_id`` as the tiebreaker, so the result does not
    depend on how a feed is batched. Only rows loaded from a feed have a ``row_id``, and each of
    those is the only row for its key.
    """
    row_id = (
        F.col("row_id") if "row_id" in stored.columns else F.lit(None).cast("bigint")
    )
    normalized = stored.withColumns(normalize_actuals_key())
    latest_stored = (
        join_null_safe(
            normalized, incoming.select(*ACTUALS_KEY), ACTUALS_KEY, "left_semi"
        )
        .groupBy(*ACTUALS_KEY)
        .agg(F.max("load_dtm").alias("stored_dtm"), F.max(row_id).alias("stored_row"))
    )
    is_stale = (
        "stored_dtm > load_dtm OR (stored_dtm = load_dtm AND stored_row >= row_id)"
    )
    joined = incoming.join(latest_stored, list(ACTUALS_KEY), "left")
    return joined.filter(f"({is_stale}) IS NOT TRUE").select(*incoming.columns)


def replace_actuals(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Replace all stored rows for each key in ``updates``, leaving other keys unchanged."""
    key_exprs = {f"_{name}": expr for name, expr in normalize_actuals_key().items()}
    updated_keys = updates.select(*ACTUALS_KEY).toDF(*key_exprs)
    unchanged = join_null_safe(
        stored.withColumns(key_exprs), updated_keys, list(key_exprs), "left_anti"
    )
    return union_all([unchanged.drop(*key_exprs), updates])


def upsert_actuals(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the result of upserting ``incoming`` into the stored actuals."""
    return replace_actuals(stored, get_newer_actuals(stored, incoming))


def rejected_catalog_rows(master: DataFrame) -> DataFrame:
    """Return the catalog file rows with a null product or BU."""
    return master.filter("group_key IS NULL OR business_unit_code IS NULL")


def upsert_catalog(
    stored: DataFrame, entries: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Upsert one entry per product and BU into the catalog, adding ``load_action`` to each row."""
    keyed = with_entry_key(stored, rules)
    unchanged = join_null_safe(
        keyed, entries.select(*ENTRY_KEY), ENTRY_KEY, "left_anti"
    )
    existing_keys = (
        keyed.select(*ENTRY_KEY).distinct().withColumn("load_action", F.lit("updated"))
    )
    upserted = rename_legacy_bus(entries, rules).join(
        existing_keys, list(ENTRY_KEY), "left"
    )
    return union_all(
        [
            unchanged.withColumn("load_action", F.lit("kept")),
            upserted.fillna({"load_action": "inserted"}),
        ]
    ).select(*get_column_names("product_catalog"), "load_action")
