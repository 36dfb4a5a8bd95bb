"""Test streaming queries with out-of-order input and restarts between deliveries."""

from itertools import batched, count
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from aftercast.operators import mapping
from aftercast.operators.dashboards import TOTALS, build_dashboards
from aftercast.operators.fact import Inputs, build_fact
from aftercast.plans.fact_refresh import FACT, run_fact_refresh, store_fact
from aftercast.plans.loads import REJECTED_ACTUALS
from aftercast.plans.routes import read_stored_inputs
from aftercast.plans.warehouse import ACTUALS, Warehouse
from aftercast.session import ROCKSDB_STATE_SETTINGS
from aftercast.sources.schemas import get_schema_ddl
from aftercast.storage import Store
from aftercast.streaming import accuracy, actuals
from aftercast.streaming import marketing as marketing_streams
from aftercast.streaming.batches import read_landing_stream
from tests.support import (
    JUNE,
    MAY,
    NO_BROADCAST_SETTINGS,
    actual,
    assert_same_rows,
    fed,
    full_year,
    group,
    marketing,
    collect_sorted_rows,
    settings,
    sheet,
    count_shuffled_rows,
    stat,
    stop_at_commit,
)


class LandingZone:
    def __init__(self, build, root, table):
        self._build = build
        self._table = table
        self._names = count()
        self._folder = Path(root) / "landing" / table
        self._folder.mkdir(parents=True)
        self.stream = read_landing_stream(
            build.spark, self._folder, table, files_per_batch=1
        )

    def deliver(self, *rows):
        rows = self._build.arrow(get_schema_ddl(self._table), rows)
        pq.write_table(rows, self._folder / f"{next(self._names)}.parquet")


@pytest.fixture
def landing(build, tmp_path):
    return lambda table: LandingZone(build, tmp_path, table)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, tmp_path / "store")


def run_with_batch_replay(start_query):
    """Fail between the store commit and Spark's commit, then restart to replay the micro-batch."""
    with stop_at_commit(1, after=True), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        start_query().awaitTermination()
    start_query().awaitTermination()


def test_late_actuals_never_overwrite_newer_records(build, landing, tmp_path):
    feed = landing("actuals_feed")
    warehouse = Warehouse(
        build.tables(actuals_monthly=[actual("Kept", 1.0, day=9)] * 2), tmp_path / "w"
    )

    def start_query():
        return actuals.start_actuals_upsert(feed.stream, warehouse)

    feed.deliver(fed(5, "A", 5.0), fed(1, "B", 1.0), fed(7, None))
    run_with_batch_replay(start_query)
    feed.deliver(
        fed(4, "a", 4.0), fed(9, "A", 9.0, day=1), fed(2, "B", 2.0), fed(3, "Kept")
    )
    start_query().awaitTermination()
    assert collect_sorted_rows(warehouse.read(ACTUALS), "product_code", "actuals") == [
        ("A", 5.0),
        ("B", 2.0),
        ("Kept", 1.0),
        ("Kept", 1.0),
    ]
    assert collect_sorted_rows(warehouse.store.read(REJECTED_ACTUALS), "row_id") == [
        (7,)
    ]


def test_counts_duplicates_across_batches(landing, store):
    feed = landing("actuals_feed")

    def start_query():
        return actuals.start_delivery_counters(feed.stream, store)

    feed.deliver(fed(1), fed(2, None), fed(9, day=6))
    run_with_batch_replay(start_query)
    feed.deliver(fed(1), fed(1), fed(2, None), fed(3), fed(4, None), fed(5, "g1"))
    run_with_batch_replay(start_query)
    assert collect_sorted_rows(actuals.delivery_counters(store)) == [
        ("batch 5", 8, 3, 2, 2, False),
        ("batch 6", 1, 0, 0, 0, True),
    ]


def test_sheet_becomes_current_only_after_all_months_arrive(landing, store):
    feed = landing("marketing_sheet")

    def start_query():
        return marketing_streams.start_snapshot_ingest(feed.stream, store)

    def get_counts_and_statuses():
        counts_df = (
            marketing_streams.read_ingested_forecast(store).groupBy("sheet_id").count()
        )
        return collect_sorted_rows(counts_df), collect_sorted_rows(
            store.read(marketing_streams.SHEET_STATUSES), "status"
        )

    june_lines = sheet(2, full_year(), JUNE)
    feed.deliver(*june_lines[:9], *sheet(1, full_year(), MAY))
    run_with_batch_replay(start_query)
    assert get_counts_and_statuses() == ([(1, 12)], [("missing_months",), ("ok",)])
    feed.deliver(*june_lines[9:])
    start_query().awaitTermination()
    assert get_counts_and_statuses() == ([(2, 12)], [("ok",), ("ok",)])


def test_marketing_totals_count_duplicate_rows_but_not_replayed_batches(
    build, landing, store
):
    feed = landing("marketing_forecast")
    catalog_df = build.table("product_catalog", [group()])

    def start_query():
        return marketing_streams.start_marketing_rollup(feed.stream, catalog_df, store)

    feed.deliver(marketing(), marketing("New"), marketing(month=MAY))
    run_with_batch_replay(start_query)
    feed.deliver(marketing(), marketing("New"))
    with stop_at_commit(1), pytest.raises(StreamingQueryException):
        start_query().awaitTermination()
    start_query().awaitTermination()
    totals_df = marketing_streams.read_marketing_totals(store)
    assert collect_sorted_rows(
        totals_df, "month_start", "marketing_fcast", "mapped_rows"
    ) == [
        (MAY, 10, 1),
        (JUNE, 20, 2),
    ]
    assert store.read(marketing_streams.MARKETING_SKIPPED).count() == 2


def test_live_dashboard_updates_regardless_of_feed_order(build, landing, store):
    marketing_feed, stats_feed, actuals_feed = map(
        landing, ("marketing_forecast", "stats_forecast", "actuals_monthly")
    )
    inputs = Inputs(
        marketing_feed.stream,
        build.table("product_catalog", [group()]),
        stats_feed.stream,
        actuals_feed.stream,
    )

    def start_query():
        return accuracy.start_accuracy_totals(inputs, store, merge_after=2)

    def get_overall_accuracy():
        totals_df = store.read(accuracy.LIVE_TOTALS).filter(
            "scope = 'Total' AND metric = 'accuracy'"
        )
        return collect_sorted_rows(totals_df, "month_start", "stats_model", "marketing")

    actuals_feed.deliver(actual())
    stats_feed.deliver(stat(value=24.0, model="ETS", recommended_model=True))
    run_with_batch_replay(start_query)
    assert get_overall_accuracy() == []
    marketing_feed.deliver(marketing(), marketing(month=MAY))
    start_query().awaitTermination()
    assert get_overall_accuracy() == [(MAY, None, 0.0), (JUNE, 0.5, 1.2)]
    stats_feed.deliver(stat())
    start_query().awaitTermination()
    assert get_overall_accuracy() == [(MAY, None, 0.0), (JUNE, 1.5, 1.2)]


def test_late_row_rescores_only_affected_product(build, landing, store, monkeypatch):
    marketing_feed, stats_feed, actuals_feed = map(
        landing, ("marketing_forecast", "stats_forecast", "actuals_monthly")
    )
    product_keys = ["A", "B", "C", "D"]
    catalog_df = build.table(
        "product_catalog", [group(key, key) for key in product_keys]
    )
    inputs = Inputs(
        marketing_feed.stream, catalog_df, stats_feed.stream, actuals_feed.stream
    )
    original_score, scored_keys = accuracy._score, []

    def score_spy(ledger, rules):
        scored_keys.append({row.product_key for row in ledger.collect()})
        return original_score(ledger, rules)

    monkeypatch.setattr(accuracy, "_score", score_spy)
    marketing_feed.deliver(*map(marketing, product_keys))
    actuals_feed.deliver(*map(actual, product_keys))
    recommended = {"model": "ETS", "recommended_model": True}
    stats_feed.deliver(stat("A", 0.1, **recommended), stat("B", 0.2, **recommended))
    accuracy.start_accuracy_totals(inputs, store).awaitTermination()
    for key in "AB":
        stats_feed.deliver(stat(key, 0.0))
        accuracy.start_accuracy_totals(inputs, store).awaitTermination()

    assert scored_keys == [set(product_keys), {"A"}, {"A"}, {"B"}, {"B"}]
    # In floating point, 0.1 + 0.2 - 0.1 - 0.2 is not 0, but accuracy must still be null
    # for a zero forecast.
    totals_df = store.read(accuracy.LIVE_TOTALS).filter("scope = 'Total'")
    assert collect_sorted_rows(totals_df, "metric", "stats_model") == [
        ("accuracy", None),
        ("wape", 1.0),
    ]


def test_batch_shuffles_scored_entries_once(spark, build, landing, store):
    marketing_feed, stats_feed, actuals_feed = map(
        landing, ("marketing_forecast", "stats_forecast", "actuals_monthly")
    )
    product_keys = [f"G{n}" for n in range(500)]
    catalog_df = build.table(
        "product_catalog", [group(key, key) for key in product_keys]
    )
    inputs = Inputs(
        marketing_feed.stream, catalog_df, stats_feed.stream, actuals_feed.stream
    )

    def process_available():
        accuracy.start_accuracy_totals(inputs, store).awaitTermination()

    with settings(spark, NO_BROADCAST_SETTINGS):
        marketing_feed.deliver(*map(marketing, product_keys))
        stats_feed.deliver(*map(stat, product_keys))
        process_available()
        actuals_feed.deliver(*map(actual, product_keys))
        # Shuffled rows per product: its catalog row twice, the new aggregate, its bucket,
        # and its three ledger entries.
        assert (
            3 * len(product_keys)
            <= count_shuffled_rows(spark, process_available)
            < 8 * len(product_keys)
        )


@pytest.mark.parametrize("begun_with_texts", [False, True])
def test_groups_with_same_product_key_are_not_merged(
    build, landing, store, begun_with_texts
):
    marketing_feed, stats_feed, actuals_feed = map(
        landing, ("marketing_forecast", "stats_forecast", "actuals_monthly")
    )
    marketing_rows = [marketing(f"S{n}", 3.0 * n) for n in range(1, 5)]
    batch_inputs = build.inputs(
        product_catalog=[
            group("G1", "S1", product_family="X", marketing_manager=None),
            group("G1", "S2", product_family=None, marketing_manager="X"),
            group(" g1", "S3", product_family=None, marketing_manager="X"),
            group(None, "S4"),
        ],
        marketing_forecast=marketing_rows * 2,
    )
    inputs = Inputs(
        marketing_feed.stream,
        batch_inputs.catalog,
        stats_feed.stream,
        actuals_feed.stream,
    )
    initial_transform = (lambda df: df) if begun_with_texts else accuracy._without_texts

    marketing_feed.deliver(*marketing_rows)
    actuals_feed.deliver(actual())
    with mock.patch.object(accuracy, "_without_texts", initial_transform):
        accuracy.start_accuracy_totals(inputs, store).awaitTermination()
    marketing_feed.deliver(*marketing_rows)
    stats_feed.deliver(stat())
    accuracy.start_accuracy_totals(inputs, store).awaitTermination()
    expected_df = build_dashboards(build_fact(batch_inputs), [TOTALS]).select(
        *TOTALS.columns
    )
    assert_same_rows(store.read(accuracy.LIVE_TOTALS).collect(), expected_df.collect())


def test_streamed_actuals_update_fact_and_stale_rows_rewrite_no_files(
    build, landing, tmp_path
):
    feed = landing("actuals_feed")
    marketing_rows = [marketing(), marketing(month=MAY)]
    warehouse = Warehouse(
        build.tables(marketing_forecast=marketing_rows), tmp_path / "w"
    )
    store_fact(warehouse)
    restated_row = fed(5, value=77.0, text="2026-05-01")
    feed.deliver(restated_row)
    actuals.start_actuals_upsert(feed.stream, warehouse).awaitTermination()
    original_files = set(warehouse.read(ACTUALS).inputFiles())
    feed.deliver(restated_row, fed(6, day=1))
    actuals.start_actuals_upsert(feed.stream, warehouse).awaitTermination()
    assert set(warehouse.read(ACTUALS).inputFiles()) == original_files

    assert run_fact_refresh(warehouse) == ["2026-05", "2026-06"]
    assert collect_sorted_rows(warehouse.store.read(FACT)) == collect_sorted_rows(
        build_fact(read_stored_inputs(warehouse))
    )


def test_rollup_expands_catalog_once_and_compacts_output_across_batches(
    build, landing, store
):
    feed = landing("marketing_forecast")
    catalog_df = build.table("product_catalog", [group()])
    for _ in range(30):
        feed.deliver(marketing(), marketing("New"))
    with mock.patch.object(mapping, "sku_map", wraps=mapping.sku_map) as sku_map_spy:
        marketing_streams.start_marketing_rollup(
            feed.stream, catalog_df, store
        ).awaitTermination()

    assert (store.version(), sku_map_spy.call_count) == (30, 1)
    assert collect_sorted_rows(
        marketing_streams.read_marketing_totals(store), "marketing_fcast"
    ) == [(300.0,)]
    assert store.read(marketing_streams.MARKETING_SKIPPED).count() == 30
    for table in store.tables():
        assert len({Path(file).parent for file in store.read(table).inputFiles()}) <= 8


def test_sheet_batch_does_not_rewrite_other_snapshots(landing, store):
    feed = landing("marketing_sheet")
    status_table = marketing_streams.SHEET_STATUSES
    feed.deliver(*sheet(1, full_year(), MAY))
    marketing_streams.start_snapshot_ingest(feed.stream, store).awaitTermination()
    may_files = store.read(status_table, ["2026-05"]).inputFiles()
    for line_batch in batched(sheet(2, full_year()), 2):
        feed.deliver(*line_batch)
    marketing_streams.start_snapshot_ingest(feed.stream, store).awaitTermination()
    assert store.read(status_table, ["2026-05"]).inputFiles() == may_files
    assert (
        collect_sorted_rows(store.read(status_table), "status", "parsed_rows")
        == [("ok", 12)] * 2
    )


def test_state_store_defaults_to_rocksdb_when_unconfigured(spark, landing, store):
    feed = landing("actuals_feed")
    feed.deliver(fed(1))
    with settings(spark, ROCKSDB_STATE_SETTINGS):
        for key in ROCKSDB_STATE_SETTINGS:
            spark.conf.unset(key)
        query = actuals.start_delivery_counters(feed.stream, store)
        query.awaitTermination()
        assert all(spark.conf.get(key, None) is None for key in ROCKSDB_STATE_SETTINGS)
    assert "rocksdbPutCount" in query.lastProgress["stateOperators"][0]["customMetrics"]
