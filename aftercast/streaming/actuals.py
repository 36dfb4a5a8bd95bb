"""Streaming upserts and data quality metrics for deliveries of actuals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aftercast.operators.relational import sum_columns
from aftercast.plans.loads import REJECTED_ACTUALS, merge_actuals
from aftercast.plans.warehouse import Warehouse
from aftercast.session import run_concurrently
from aftercast.sources.exports import ACTUALS_KEY, rejected_actuals, parse_actuals_feed
from aftercast.storage import Store, Update
from aftercast.streaming.batches import start_idempotent_stream

DELIVERY_COUNTERS = "delivery_counters"

_COUNTER_COLUMNS = ("distinct_rows", "null_key_rows", "distinct_keys")


def start_actuals_upsert(
    feed: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a query that upserts actuals. A late record never overwrites a newer one."""

    def process_batch(update: Update, batch_df: DataFrame) -> None:
        run_concurrently(
            warehouse.spark,
            lambda: merge_actuals(update, warehouse.origin, batch_df),
            lambda: update.append(REJECTED_ACTUALS, rejected_actuals(batch_df)),
        )
        update.merge_appends(REJECTED_ACTUALS)

    return start_idempotent_stream(
        feed, warehouse.store, "actuals_upsert", process_batch, trigger_interval
    )


def _track_delivery_state(feed: DataFrame) -> DataFrame:
    """Emit each delivery's running row count and flag its first-seen row IDs and keys per batch.

    Spark's state store tracks previously seen values. A streaming ``dropDuplicates`` would send
    all rows of a skewed key to one task, whereas an aggregation combines them map-side. All rows
    in a batch share one timestamp, so a group is new if its min and max timestamps are equal.
    """
    has_null = " OR ".join(f"{name} IS NULL" for name in ACTUALS_KEY)
    delivery_key = ["load_batch_id"]
    row_key = ["row_id", "has_null"]
    is_new = F.min("arrived") == F.max("arrived")
    is_new_row = is_new & (F.grouping("row_id") == 0)
    is_new_key = is_new & (F.grouping("bu_code") == 0)
    grouping_sets = [
        delivery_key,
        [*delivery_key, *row_key],
        [*delivery_key, *ACTUALS_KEY],
    ]
    return (
        parse_actuals_feed(feed)
        .withColumns({"has_null": F.expr(has_null), "arrived": F.current_timestamp()})
        .groupingSets(grouping_sets, *delivery_key, *row_key, *ACTUALS_KEY)
        .agg(
            F.count("*").alias("received_rows"),
            is_new_row.cast("bigint").alias("distinct_rows"),
            (is_new_row & F.col("has_null")).cast("bigint").alias("null_key_rows"),
            is_new_key.cast("bigint").alias("distinct_keys"),
        )
        .select(*delivery_key, "received_rows", *_COUNTER_COLUMNS)
    )


def start_delivery_counters(
    feed: DataFrame, store: Store, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a query that updates per-delivery row counts. Read them with ``delivery_counters``."""

    def process_batch(update: Update, counts_df: DataFrame) -> None:
        if update.has(DELIVERY_COUNTERS):
            counts_df = counts_df.unionByName(update.read(DELIVERY_COUNTERS))
        received = F.max("received_rows").alias("received_rows")
        counters = counts_df.groupBy("load_batch_id").agg(
            received, *sum_columns(*_COUNTER_COLUMNS)
        )
        update.write(DELIVERY_COUNTERS, counters)

    return start_idempotent_stream(
        _track_delivery_state(feed),
        store,
        "delivery_counters",
        process_batch,
        trigger_interval,
    )


def delivery_counters(store: Store) -> DataFrame:
    """Return received, resent, null-key and duplicate-key row counts for each delivery.

    A delivery fails validation if any row has a null key.
    """
    return store.read(DELIVERY_COUNTERS).selectExpr(
        "load_batch_id",
        "received_rows",
        "received_rows - distinct_rows AS resent_rows",
        "null_key_rows",
        "distinct_rows - distinct_keys AS duplicate_key_rows",
        "null_key_rows = 0 AS passed",
    )
