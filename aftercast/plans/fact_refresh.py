"""Incremental refresh of the stored fact table for late-arriving and restated actuals.

Each fact commit records the source partition directories it was built from. A month is stale if
those directories have changed since, regardless of which job or stream changed them.
"""

from __future__ import annotations

import logging

from aftercast.functions.dates import UNDATED, month_partition
from aftercast.operators.fact import build_fact, with_actuals
from aftercast.operators.rollups import roll_up_actuals
from aftercast.plans.loads import load_actuals
from aftercast.plans.routes import read_stored_inputs
from aftercast.plans.warehouse import ACTUALS, CATALOG, MARKETING, Warehouse
from aftercast.rules import DEFAULT_RULES, Rules
from aftercast.storage import Update

logger = logging.getLogger(__name__)

FACT = "fact"

_FORECAST_SOURCES = (MARKETING, CATALOG)


def store_fact(warehouse: Warehouse, rules: Rules = DEFAULT_RULES) -> None:
    """Build the full fact table from the warehouse and write it partitioned by month."""
    store = warehouse.store
    if ACTUALS not in store.tables():
        with store.update() as update:
            update.write_parts(
                ACTUALS,
                warehouse.read_or_empty(ACTUALS),
                month_partition("month_start"),
            )
    with store.update() as update:
        _rebuild_fact(update, warehouse, rules)


def run_fact_refresh(warehouse: Warehouse, rules: Rules = DEFAULT_RULES) -> list[str]:
    """Load the actuals feed and incrementally refresh the stored fact table.

    Returns the months in the feed plus any others whose actuals changed. Only changed months are
    rescored, without reading either forecast feed. A marketing forecast or catalog load since the
    last refresh triggers a full rebuild. The next run completes an interrupted refresh.
    """
    store = warehouse.store
    if FACT not in store.tables():
        store_fact(warehouse, rules)
    feed_months = load_actuals(warehouse)
    with store.update() as update:
        stale_months = update.changed_parts(ACTUALS, since=FACT) - {UNDATED}
        if any(
            update.changed_parts(source, since=FACT) for source in _FORECAST_SOURCES
        ):
            _rebuild_fact(update, warehouse, rules)
        else:
            actuals = roll_up_actuals(update.read(ACTUALS, stale_months), rules)
            rescored = with_actuals(update.read(FACT, stale_months), actuals)
            update.write_parts(FACT, rescored, month_partition("month_start"))
            update.note_sources(FACT, ACTUALS, *_FORECAST_SOURCES)
    logger.info(
        "refreshed the fact for %d month(s) of changed actuals", len(stale_months)
    )
    return sorted(stale_months.union(feed_months))


def _rebuild_fact(update: Update, warehouse: Warehouse, rules: Rules) -> None:
    fact = build_fact(read_stored_inputs(warehouse), rules)
    update.write_parts(
        FACT, fact, month_partition("month_start"), clear=warehouse.store.parts(FACT)
    )
    update.note_sources(FACT, ACTUALS, *_FORECAST_SOURCES)
