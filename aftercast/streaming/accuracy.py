"""Incrementally update the totals dashboard from three feeds that can arrive in any order.

Absolute error is not additive, but its underlying sums are. Each micro-batch appends its sums
for all three feeds to a ledger and scores the affected products twice, before and after the new
entries. The delta is applied to a small set of aggregates per month and BU, from which the
dashboard is derived.

Entries for the affected products are shuffled once, by product. All aggregations and joins in
both scoring passes then run within those partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aftercast.functions.dates import month_partition
from aftercast.operators.dashboards import BY_BU, TOTALS, build_dashboards
from aftercast.operators.fact import FACT_AMOUNTS, FACT_KEY, FEED_DATES, Inputs, Rollups
from aftercast.operators.mapping import roll_up_with_listings, count_sku_listings
from aftercast.operators.relational import (
    sum_columns,
    compute_partition_count,
    union_all,
)
from aftercast.operators.rollups import (
    CANDIDATE_COLUMNS,
    PRODUCT_KEY,
    ROLLUP_KEY,
    select_forecast,
    roll_up_actuals,
    run_columns,
    sum_candidates,
)
from aftercast.rules import DEFAULT_RULES, Rules
from aftercast.session import COPARTITIONED_JOIN_SETTINGS, preferring
from aftercast.storage import Store, Update, cached, materialize
from aftercast.storage.store import COMPACTION_THRESHOLD, UNPARTITIONED
from aftercast.streaming.batches import start_idempotent_stream

LEDGER = "feed_totals"
BU_SUMS = "bu_sums"
LIVE_TOTALS = "dashboard_totals"

_AMOUNTS = ("marketing_fcast", *CANDIDATE_COLUMNS, "actuals")
_BU_KEY = ("month_start", "units", *BY_BU)
_UNSHOWN = ("product", "product_family", "marketing_manager")
# A product's monthly rows differ mainly in amount, so sorting them together improves compression.
_FILE_ORDER = ("bu_key", "product_key", "product", "month_start")

_KEY_BUCKETS = 1 << 16
_ENTRIES_PER_TASK = 500_000


def _without_texts(groups: DataFrame) -> DataFrame:
    """Replace string columns not shown in the totals with one 64-bit hash, stored in ``product``.

    The hash only needs to distinguish the few groups that share a product key, BU and units.
    """
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    hash_inputs = (col for name in _UNSHOWN for col in (F.isnull(name), name))
    return groups.withColumns(
        dict.fromkeys(_UNSHOWN, F.lit("")) | {"product": F.xxhash64(*hash_inputs)}
    )


def _build_ledger_entries(
    batch_df: DataFrame, listings: DataFrame, rules: Rules
) -> DataFrame:
    feeds = {
        feed: batch_df.filter(F.col("feed") == feed).select(f"{feed}.*")
        for feed in FEED_DATES
    }
    marketing_rollup = roll_up_with_listings(
        feeds["marketing"], listings, rules, keyed=True
    )
    rollups = {
        "marketing": marketing_rollup.drop("mapped_rows"),
        "stats": sum_candidates(feeds["stats"], rules, *run_columns(rules)),
        "actuals": roll_up_actuals(feeds["actuals"], rules),
    }
    return union_all(df.withColumn("feed", F.lit(feed)) for feed, df in rollups.items())


def _aggregate_entries(entries: DataFrame) -> DataFrame:
    amount_columns = [name for name in entries.columns if name in _AMOUNTS]
    return entries.groupBy(*entries.drop(*amount_columns).columns).agg(
        *sum_columns(*amount_columns)
    )


def _get_affected_entries(snapshot: Update, arrived: DataFrame) -> DataFrame:
    """Return the new entries, flagged ``is_new``, and the existing entries with matching keys.

    The set of key hash buckets is small enough to broadcast regardless of batch size. For a
    small batch, it filters out most of the ledger before the shuffle.
    """
    months = dict(
        arrived.select(month_partition("month_start"), "month_start")
        .distinct()
        .collect()
    )
    month_filter = F.col("month_start").isin(list(months.values()))
    existing_df = snapshot.read(LEDGER, [*months, UNPARTITIONED]).filter(month_filter)
    num_partitions = compute_partition_count(
        existing_df.unionByName(arrived), _ENTRIES_PER_TASK
    )

    bucket = F.pmod(F.xxhash64(*ROLLUP_KEY), F.lit(_KEY_BUCKETS))
    buckets = arrived.select(bucket.alias("bucket")).distinct()
    candidates_df = existing_df.join(
        F.broadcast(buckets), bucket == F.col("bucket"), "left_semi"
    )
    return (
        candidates_df.withColumn("is_new", F.lit(False))
        .unionByName(arrived.withColumn("is_new", F.lit(True)))
        .repartition(num_partitions, *PRODUCT_KEY)
        .withColumn("is_touched", F.max("is_new").over(Window.partitionBy(*ROLLUP_KEY)))
        .filter("is_touched")
    )


def _score(ledger: DataFrame, rules: Rules) -> DataFrame:
    def aggregate_feed(feed: str, *columns: str) -> DataFrame:
        return _aggregate_entries(ledger.filter(F.col("feed") == feed).select(*columns))

    rollups = Rollups(
        aggregate_feed("marketing", *FACT_KEY, *PRODUCT_KEY, "marketing_fcast"),
        select_forecast(
            aggregate_feed(
                "stats", *ROLLUP_KEY, *run_columns(rules), *CANDIDATE_COLUMNS
            ),
            rules,
        ),
        aggregate_feed("actuals", *ROLLUP_KEY, "actuals"),
    )
    return rollups.fact()


def _to_signed_deltas(fact: DataFrame, sign: int) -> DataFrame:
    """Convert fact rows to deltas for the BU sums: sign 1 adds them and -1 retracts them."""
    amounts = (f"{sign} * {name} AS {name}" for name in FACT_AMOUNTS)
    nonzero_counts = (
        f"{sign} * bigint({name} != 0) AS {name}_terms" for name in FACT_AMOUNTS
    )
    return fact.selectExpr(*_BU_KEY, *amounts, *nonzero_counts)


def _aggregate_bu_sums(deltas: DataFrame) -> DataFrame:
    """Sum deltas by BU key, resetting fully retracted sums to 0 to remove floating-point error."""
    sums_df = deltas.groupBy(*_BU_KEY).agg(*sum_columns(*deltas.drop(*_BU_KEY).columns))
    reset_exprs = {
        name: F.expr(f"if({name}_terms = 0, 0, {name})") for name in FACT_AMOUNTS
    }
    return sums_df.withColumns(reset_exprs)


def _update_bu_sums(
    update: Update, snapshot: Update, arrived: DataFrame, rules: Rules
) -> DataFrame:
    if not snapshot.has(BU_SUMS):
        entries = arrived.repartition(
            compute_partition_count(arrived, _ENTRIES_PER_TASK), *PRODUCT_KEY
        )
        return update.write(
            BU_SUMS, _aggregate_bu_sums(_to_signed_deltas(_score(entries, rules), 1))
        )
    with cached(_get_affected_entries(snapshot, arrived)) as affected_df:
        retractions = _to_signed_deltas(
            _score(affected_df.filter("NOT is_new"), rules), -1
        )
        additions = _to_signed_deltas(_score(affected_df, rules), 1)
        return update.write(
            BU_SUMS,
            _aggregate_bu_sums(
                union_all([snapshot.read(BU_SUMS), retractions, additions])
            ),
        )


def start_accuracy_totals(
    inputs: Inputs,
    store: Store,
    rules: Rules = DEFAULT_RULES,
    trigger_interval: str | None = None,
    merge_after: int = COMPACTION_THRESHOLD,
) -> StreamingQuery:
    """Start a query that updates the totals dashboard. All ``inputs`` but the catalog are streams.

    Ledger entries are compacted and partitioned by month after ``merge_after`` batch appends.
    """
    listings = materialize(_without_texts(count_sku_listings(inputs.catalog, rules)))
    partition_by = month_partition("month_start")

    def process_batch(update: Update, batch_df: DataFrame) -> None:
        # One-time migration for ledgers that still store the unhashed string columns.
        if (
            update.has(LEDGER)
            and ("product", "string") in update.read(LEDGER, ()).dtypes
        ):
            migrated_df = _without_texts(update.read(LEDGER))
            update.write_parts(LEDGER, migrated_df, partition_by, clear=[UNPARTITIONED])
        entries = _build_ledger_entries(batch_df, listings, rules)
        snapshot = update.snapshot()
        new_entries = update.append(LEDGER, entries.sortWithinPartitions(*_FILE_ORDER))
        with preferring(store.spark, COPARTITIONED_JOIN_SETTINGS):
            bu_sums = _update_bu_sums(update, snapshot, new_entries, rules)
        update.write(
            LIVE_TOTALS, build_dashboards(bu_sums, [TOTALS]).select(*TOTALS.columns)
        )
        update.merge_appends(LEDGER, partition_by, _aggregate_entries, merge_after)

    stream_df = union_all(
        inputs.feed(feed).select(F.lit(feed).alias("feed"), F.struct("*").alias(feed))
        for feed in FEED_DATES
    )
    return start_idempotent_stream(
        stream_df, store, "accuracy_totals", process_batch, trigger_interval
    )
