"""Sync the product dimension with the catalog file and record an audit trail."""

from __future__ import annotations

import logging
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame

from aftercast.errors import TableNotFoundError
from aftercast.operators.dimension import (
    SyncProposal,
    apply_updates,
    multi_bu_sort_order,
    propose_sync,
    summarise_sync,
)
from aftercast.plans.warehouse import CATALOG, DIMENSION, Warehouse
from aftercast.rules import DEFAULT_RULES, Rules
from aftercast.session import run_concurrently

logger = logging.getLogger(__name__)


def run_dimension_sync(
    warehouse: Warehouse,
    run_time: datetime | None = None,
    apply: bool = True,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame | None:
    """Commit a sync proposal and its preview, then apply it and return the updated dimension.

    The audit trail is written to ``sync_*`` tables, in a partition named after ``run_time`` (UTC,
    defaults to now). If ``apply`` is False, only writes the proposal and returns None.
    """
    run_time = run_time or datetime.now(UTC)
    if run_time.tzinfo:
        run_time = run_time.astimezone(UTC).replace(tzinfo=None)
    partition = f"{run_time:%Y%m%dT%H%M%S}"
    dimension = warehouse.read(DIMENSION)

    approved = _write_proposal(warehouse, dimension, partition, rules)
    logger.info("proposed a dimension sync as %s", partition)
    if not apply:
        return None

    before_image = dimension.join(approved, "product_code", "left_semi")
    with warehouse.store.update() as update:
        synced, _ = run_concurrently(
            warehouse.spark,
            lambda: update.write(
                DIMENSION, apply_updates(dimension, approved, run_time)
            ),
            lambda: update.write("sync_before", before_image, partition),
        )
        update.write("sync_after", synced.filter("updated").drop("updated"), partition)
    logger.info("applied the dimension sync %s", partition)
    return synced


def _get_product_bu_pairs(warehouse: Warehouse, dimension: DataFrame) -> DataFrame:
    """Read the catalog, falling back to the dimension (one BU per product) if it is missing."""
    try:
        return warehouse.read(CATALOG)
    except TableNotFoundError:
        return dimension.withColumnRenamed("product_code", "group_key")


def _write_proposal(
    warehouse: Warehouse, dimension: DataFrame, partition: str, rules: Rules
) -> DataFrame:
    """Commit the proposal's tables and summary; return the preview of the approved updates."""
    master, exclusions = warehouse.read_each("catalog_master", "sync_exclusions")
    catalog = _get_product_bu_pairs(warehouse, dimension)
    proposal = propose_sync(master, dimension, catalog, exclusions, rules)
    sort_orders = {"multi_bu_products": multi_bu_sort_order()}
    with warehouse.store.update() as update:
        write_tasks = [
            partial(
                update.write, f"sync_{name}", df, partition, sort_orders.get(name, ())
            )
            for name, df in proposal._asdict().items()
        ]
        stored_proposal = SyncProposal(*run_concurrently(warehouse.spark, *write_tasks))
        approved, _ = run_concurrently(
            warehouse.spark,
            lambda: update.write(
                "sync_preview",
                stored_proposal.review_queue.filter("approved"),
                partition,
            ),
            lambda: update.write(
                "sync_summary",
                summarise_sync(master, dimension, stored_proposal),
                partition,
            ),
        )
    return approved
