"""Streaming ingestion of marketing sheets into snapshots, and running forecast totals."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from aftercast.functions.dates import month_partition
from aftercast.operators.fact import FACT_KEY
from aftercast.operators.mapping import (
    roll_up_with_listings,
    count_sku_listings,
    find_unmapped_marketing,
)
from aftercast.operators.relational import sum_columns
from aftercast.rules import DEFAULT_RULES, Rules
from aftercast.session import run_concurrently
from aftercast.sources import sheets
from aftercast.storage import Store, Update, materialize
from aftercast.streaming.batches import start_idempotent_stream

SHEET_ROWS = "sheet_rows"
SHEET_PROFILES = "sheet_profiles"
SHEET_STATUSES = "sheet_statuses"
MARKETING_ROLLUP = "marketing_rollup"
MARKETING_SKIPPED = "marketing_skipped"


def start_snapshot_ingest(
    lines: DataFrame,
    store: Store,
    rules: Rules = DEFAULT_RULES,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that stores parsed sheet lines by snapshot month and updates sheet statuses.

    A sheet may span several batches and only become valid with the last one, so all rows are
    stored and ``read_ingested_forecast`` filters by status at read time. Each batch revalidates
    only the sheets in the affected snapshot months.
    """
    partition_by = month_partition("snapshot_month")

    def process_batch(update: Update, batch_df: DataFrame) -> None:
        def write_rows() -> None:
            update.write_parts(
                SHEET_ROWS,
                sheets.parse_sheets(batch_df, rules),
                partition_by,
                append=True,
            )
            update.merge_appends(SHEET_ROWS, partition_by)

        def write_statuses() -> None:
            new_profiles = sheets.profile_sheets(batch_df, rules)
            affected_months = update.write_parts(
                SHEET_PROFILES, new_profiles, partition_by, append=True
            )
            update.merge_appends(SHEET_PROFILES, partition_by, sheets.merge_profiles)
            profiles = sheets.merge_profiles(
                update.read(SHEET_PROFILES, affected_months)
            )
            update.write_parts(
                SHEET_STATUSES,
                sheets.assign_sheet_status(profiles, rules),
                partition_by,
            )

        run_concurrently(store.spark, write_rows, write_statuses)

    return start_idempotent_stream(
        lines, store, "snapshot_ingest", process_batch, trigger_interval
    )


def read_ingested_forecast(store: Store) -> DataFrame:
    """Read the current forecast from the sheets that are valid as of the latest batch."""
    version = store.version()
    rows, statuses = (
        store.read(table, version=version) for table in (SHEET_ROWS, SHEET_STATUSES)
    )
    return sheets.current_forecast(sheets.drop_rejected_sheets(rows, statuses))


def _aggregate_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy(*FACT_KEY).agg(*sum_columns("marketing_fcast", "mapped_rows"))


def start_marketing_rollup(
    marketing: DataFrame,
    catalog: DataFrame,
    store: Store,
    rules: Rules = DEFAULT_RULES,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that updates totals per month and catalog group, and a table of unmapped rows.

    The catalog is expanded once at startup. Each batch appends only its partial aggregates, which
    are compacted periodically. Read the totals with ``read_marketing_totals``.
    """
    listings = materialize(count_sku_listings(catalog, rules))
    partition_by = month_partition("month_start")

    def process_batch(update: Update, batch_df: DataFrame) -> None:
        def write_totals() -> None:
            totals = roll_up_with_listings(batch_df, listings, rules)
            update.write_parts(MARKETING_ROLLUP, totals, partition_by, append=True)
            update.merge_appends(MARKETING_ROLLUP, partition_by, _aggregate_totals)

        def write_unmapped() -> None:
            update.append(
                MARKETING_SKIPPED, find_unmapped_marketing(batch_df, listings, rules)
            )
            update.merge_appends(MARKETING_SKIPPED)

        run_concurrently(store.spark, write_totals, write_unmapped)

    return start_idempotent_stream(
        marketing, store, "marketing_rollup", process_batch, trigger_interval
    )


def read_marketing_totals(
    store: Store, months: Iterable[str] | None = None
) -> DataFrame:
    """Read the latest running totals, optionally limited to ``months`` given as ``YYYY-MM``."""
    return _aggregate_totals(store.read(MARKETING_ROLLUP, months))
