"""Load source files into the warehouse.

Each load is idempotent and runs as a single atomic commit, so an interrupted load leaves the
existing tables unchanged.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aftercast.errors import InputError
from aftercast.functions.dates import month_partition
from aftercast.operators import upsert
from aftercast.operators.catalog import get_latest_entries
from aftercast.operators.coverage import list_month_partitions
from aftercast.periods import MonthLike, Period, month_text, resolve_month
from aftercast.plans.warehouse import ACTUALS, CATALOG, MARKETING, Warehouse
from aftercast.rules import DEFAULT_RULES, Rules
from aftercast.session import run_concurrently
from aftercast.sources import Tables, sheets
from aftercast.sources.exports import get_latest_actuals, rejected_actuals
from aftercast.sources.schemas import get_column_names
from aftercast.storage import Update, materialized

logger = logging.getLogger(__name__)

REJECTED_ACTUALS = "rejected_actuals"
REJECTED_CATALOG_ROWS = "rejected_catalog_rows"
REJECTED_SHEETS = "rejected_sheets"
SNAPSHOTS = "marketing_snapshots"

# The year covered by the planners' sheets, regardless of the reporting month.
PLAN_YEAR = 2026


def load_actuals(warehouse: Warehouse) -> list[str]:
    """Upsert ``actuals_feed`` and return the months it covers. Invalid rows are quarantined."""
    feed = warehouse.read("actuals_feed")
    with warehouse.store.update() as update:
        months, _ = run_concurrently(
            warehouse.spark,
            lambda: merge_actuals(update, warehouse.origin, feed),
            lambda: update.write(REJECTED_ACTUALS, rejected_actuals(feed)),
        )
    logger.info("loaded actuals for %d month(s)", len(months))
    return months


def merge_actuals(update: Update, origin: Tables, feed: DataFrame) -> list[str]:
    """Upsert the feed within an open update and return the months it covers.

    The initial load seeds the table from ``origin``. Later loads read only the feed's month
    partitions and rewrite only those with rows that are new or newer than the stored ones.
    """
    with materialized(get_latest_actuals(feed)) as incoming:
        months = list_month_partitions(incoming, "month_start")
        if not update.has(ACTUALS):
            merged = upsert.upsert_actuals(origin.read_or_empty(ACTUALS), incoming)
            update.write_parts(ACTUALS, merged, month_partition("month_start"))
            return months
        with materialized(
            upsert.get_newer_actuals(update.read(ACTUALS, months), incoming)
        ) as newer_actuals:
            if changed_months := list_month_partitions(newer_actuals, "month_start"):
                merged = upsert.replace_actuals(
                    update.read(ACTUALS, changed_months), newer_actuals
                )
                update.write_parts(ACTUALS, merged, month_partition("month_start"))
    return months


def load_catalog(warehouse: Warehouse, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Upsert ``catalog_master`` by product and BU; return the catalog with ``load_action``."""
    master = warehouse.read("catalog_master")
    stored = warehouse.read_or_empty(CATALOG)
    merged = upsert.upsert_catalog(stored, get_latest_entries(master, rules), rules)
    with warehouse.store.update() as update:
        catalog, _ = run_concurrently(
            warehouse.spark,
            lambda: update.write(CATALOG, merged),
            lambda: update.write(
                REJECTED_CATALOG_ROWS, upsert.rejected_catalog_rows(master)
            ),
        )
    logger.info("loaded the catalog")
    return catalog


def read_sheet_lines(tables: Tables, snapshot_month: MonthLike = None) -> DataFrame:
    """Read the marketing sheets, overriding their submission month if ``snapshot_month`` is set.

    Sheets submitted in different months cannot share a snapshot: their revisions would be summed.
    """
    lines = tables.read("marketing_sheet")
    if snapshot_month is None:
        return lines
    submission_months = list_month_partitions(lines, "snapshot_month")
    if len(submission_months) > 1:
        raise InputError(
            f"one snapshot month cannot stand for sheets sent in {', '.join(submission_months)}"
        )
    return lines.withColumn("snapshot_month", F.lit(resolve_month(snapshot_month)))


def dry_run_sheets(
    lines: DataFrame, rules: Rules = DEFAULT_RULES, plan_year: int = PLAN_YEAR
) -> DataFrame:
    """Validate all sheets without loading them. Raises if no valid sheet covers the plan year."""
    statuses = sheets.sheet_statuses(lines, rules)
    status_counts = dict(statuses.groupBy("status").count().collect())
    logger.info("marketing sheets by status: %s", status_counts)
    if sheets.OK not in status_counts:
        raise InputError(f"no marketing sheet is valid: {status_counts}")
    _require_plan_year(
        sheets.drop_rejected_sheets(sheets.parse_sheets(lines, rules), statuses),
        plan_year,
    )
    return statuses


def _require_plan_year(df: DataFrame, year: int) -> None:
    """Raise if ``df`` has no rows for ``year``, since adopting it would erase its forecast."""
    if df.filter(Period.year(year).contains("forecast_month")).isEmpty():
        raise InputError(f"the valid marketing sheets hold no row of plan year {year}")


def load_snapshots(
    warehouse: Warehouse,
    lines: DataFrame,
    rules: Rules = DEFAULT_RULES,
    statuses: DataFrame | None = None,
) -> None:
    """Write rows from valid sheets, overwriting their snapshot month partitions.

    Rejected sheets are recorded with the reason. Pass ``statuses`` from a dry run to avoid
    validating the sheets again.
    """
    if statuses is None:
        statuses = sheets.sheet_statuses(lines, rules)
    valid_rows = sheets.drop_rejected_sheets(
        sheets.parse_sheets(lines, rules), statuses
    )
    partition_expr = month_partition("snapshot_month")
    with warehouse.store.update() as update:
        run_concurrently(
            warehouse.spark,
            lambda: update.write_parts(SNAPSHOTS, valid_rows, partition_expr),
            lambda: update.write_parts(
                REJECTED_SHEETS,
                sheets.rejected_sheets(statuses),
                partition_expr,
                clear=list_month_partitions(statuses, "snapshot_month"),
            ),
        )
    logger.info("loaded the marketing snapshots")


def get_current_forecast(
    warehouse: Warehouse, period: Period | None = None
) -> DataFrame:
    """Return the latest stored snapshot per forecast key, optionally filtered to ``period``."""
    snapshots = warehouse.store.read(SNAPSHOTS)
    return sheets.current_forecast(
        snapshots.filter(period.contains("forecast_month")) if period else snapshots
    )


def adopt_plan_year(warehouse: Warehouse, year: int = PLAN_YEAR) -> None:
    """Overwrite only the given year's marketing forecast with the latest snapshot rows."""
    _require_plan_year(warehouse.store.read(SNAPSHOTS), year)
    period = Period.year(year)
    forecast = get_current_forecast(warehouse, period).select(
        *get_column_names(MARKETING)
    )
    months = [month_text(month) for month in period.months]
    with warehouse.store.update() as update:
        update.write_parts(
            MARKETING, forecast, month_partition("forecast_month"), clear=months
        )
