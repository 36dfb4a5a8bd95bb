"""Reconcile model forecasts to the marketing totals per product family and per manager.

Uses iterative proportional fitting (IPF). Each combination of month, units and BU is an
independent block, and all blocks are solved together. A fitted value is the initial value times
a family factor and a manager factor, so scaling operates on cells: sums per family and manager.

Each block is hash-partitioned by manager into a number of tiles that depends on its size, and
cells keep that partitioning across all iterations (sweeps). Manager factors are computed locally.
Family factors only require shuffling one partial sum and one factor per tile and family.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aftercast.operators.fact import FACT_KEY, filter_scored_units
from aftercast.operators.relational import (
    join_null_safe,
    sum_columns,
    compute_partition_count,
)
from aftercast.session import COPARTITIONED_JOIN_SETTINGS, preferring
from aftercast.storage import cached, materialize

BLOCK = ("month_start", "units", "bu_code")
FAMILY, MANAGER = MARGINS = ("product_family", "marketing_manager")

_TILE = ("block", "tile")
_ROWS_PER_TILE = 200_000
_SWEEPS_PER_TABLE = 3


def _assign_tiles(rows: DataFrame) -> DataFrame:
    """Add a ``block`` ID and a ``tile``, the manager's hash bucket within the block."""
    tile_counts = rows.groupBy(*BLOCK).agg(
        F.ceil(F.count("*") / _ROWS_PER_TILE).alias("tiles")
    )
    blocks = materialize(
        tile_counts.withColumn("block", F.monotonically_increasing_id()), "blocks"
    )
    tile_id = F.pmod(F.xxhash64(MANAGER), "tiles")
    return join_null_safe(rows, blocks, BLOCK).withColumn("tile", tile_id)


def _compute_family_factors(scaled: DataFrame) -> DataFrame:
    """Compute family factors from the current manager factors, one row per tile and family."""
    fitted = F.expr("sum(stats_fcast * manager_factor) AS fitted")
    partial_sums = scaled.groupBy(*_TILE, FAMILY).agg(
        *sum_columns("marketing_fcast"), fitted
    )
    family_window = Window.partitionBy("block", FAMILY)
    factor = F.sum("marketing_fcast").over(family_window) / F.sum("fitted").over(
        family_window
    )
    return partial_sums.select(*_TILE, FAMILY, factor.alias("family_factor"))


def _with_factors(cells: DataFrame, family_factors: DataFrame) -> DataFrame:
    """Join the family factors to the cells and recompute the manager factors."""
    renamed_factors = family_factors.withColumnsRenamed(
        {"block": "to_block", "tile": "to_tile"}
    )
    # Spark only reuses the existing partitioning with plain (not null-safe) equality.
    same_tile = F.expr("block = to_block AND tile = to_tile")
    scaled = join_null_safe(cells, renamed_factors, [FAMILY], condition=same_tile).drop(
        "to_block", "to_tile"
    )
    manager_window = Window.partitionBy(*_TILE, MANAGER)
    fitted = F.sum(F.expr("stats_fcast * family_factor")).over(manager_window)
    return scaled.withColumn(
        "manager_factor", F.sum("marketing_fcast").over(manager_window) / fitted
    )


def _fit_factors(cells: DataFrame, sweeps: int) -> DataFrame:
    """Fit each cell's family and manager factors by alternating updates.

    Materializes the factors every few iterations to truncate the lineage.
    """
    scaled = cells.withColumns(
        {"family_factor": F.lit(1.0), "manager_factor": F.lit(1.0)}
    )
    for iteration in range(1, sweeps + 1):
        family_factors = _compute_family_factors(scaled)
        if iteration % _SWEEPS_PER_TABLE == 0:
            family_factors = materialize(family_factors, "factors")
        scaled = _with_factors(cells, family_factors)
    return materialize(scaled.drop("tile", "stats_fcast", "marketing_fcast"), "factors")


def reconcile_stats_to_plan(fact: DataFrame, sweeps: int = 10) -> DataFrame:
    """Add ``reconciled_fcast`` to the scored fact rows where both forecasts are positive.

    Each iteration scales by family and then by manager, so the manager totals match exactly.
    """
    eligible = filter_scored_units(fact).filter(
        "stats_fcast > 0 AND marketing_fcast > 0"
    )
    forecasts = materialize(
        eligible.select(*FACT_KEY, "stats_fcast", "marketing_fcast"), "forecasts"
    )
    tiled = _assign_tiles(forecasts)
    cell_totals = tiled.groupBy(*_TILE, *MARGINS).agg(
        *sum_columns("stats_fcast", "marketing_fcast")
    )
    partitioned = cell_totals.repartition(
        compute_partition_count(forecasts, _ROWS_PER_TILE), *_TILE
    )
    with cached(partitioned) as cells, preferring(
        fact.sparkSession, COPARTITIONED_JOIN_SETTINGS
    ):
        factors = _fit_factors(cells, sweeps)

    fitted = F.expr("stats_fcast * family_factor * manager_factor AS reconciled_fcast")
    return join_null_safe(tiled, factors, ["block", *MARGINS]).select(
        *forecasts.columns, fitted
    )
