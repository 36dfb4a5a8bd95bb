"""Generic relational operators, designed so that a single hot key cannot overload a task."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from math import ceil
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aftercast.storage.scratch import materialize


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def sum_columns(*columns: str) -> list[Column]:
    """Return a sum expression for each column, aliased to the column's name."""
    return [F.expr(f"sum({name}) AS {name}") for name in columns]


def max_columns(*columns: str) -> list[Column]:
    """Return a max expression per column; after ``union_all``, it picks the only non-null value."""
    return [F.expr(f"max({name}) AS {name}") for name in columns]


def compute_partition_count(df: DataFrame, rows_per_partition: int) -> int:
    """Compute a partition count from the row count, since AQE does not resize cached partitions."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return max(parallelism, ceil(df.count() / rows_per_partition))


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key. Spark deduplicates within each task before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def join_null_safe(
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
) -> DataFrame:
    """Join on ``join_keys`` with null-safe equality, keeping the left side's key columns.

    Also use this to join an aggregate back to its source rows. Null-safe keys force a separate
    shuffle on each side, which AQE requires in order to split a skewed partition.
    """
    right_aliases = {name: f"_right_{name}" for name in join_keys}
    predicates = [
        F.expr(f"{name} <=> {alias}") for name, alias in right_aliases.items()
    ]
    if condition is not None:
        predicates.append(condition)
    joined = left.join(
        right.withColumnsRenamed(right_aliases), reduce(and_, predicates), how
    )
    return joined.drop(*right_aliases.values())


def with_row_numbers(
    df: DataFrame,
    within: Sequence[str],
    order: Sequence[Column | str],
    accumulate: str | None = None,
    drop: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based ``row_no`` and a ``running_total`` of ``accumulate`` in groups of any size.

    A plain window sorts each group in a single task. Instead, the rows are range partitioned,
    numbered locally, then offset by the totals of the preceding partitions. Range boundaries are
    sampled, so the result is materialized before offsets are derived from it. ``order`` must be
    unique within each group; ``drop`` lists the columns needed only for ordering.
    """
    partitioned = df.repartitionByRange(*within, *order).withColumn(
        "_range", F.spark_partition_id()
    )
    range_keys = [*within, "_range"]
    local_window = (
        Window.partitionBy(*range_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    counters = {"row_no": F.row_number().over(local_window).cast("bigint")}
    if accumulate:
        counters["running_total"] = F.sum(accumulate).over(local_window)
    numbered = materialize(partitioned.withColumns(counters).drop(*drop), "numbered")

    offset_window = Window.partitionBy(*within).orderBy("_range")
    offset_window = offset_window.rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        numbered.groupBy(*range_keys)
        .agg(*(F.max_by(name, "row_no").alias(name) for name in counters))
        .select(
            *range_keys,
            *(
                F.sum(name).over(offset_window).alias(f"_carried_{name}")
                for name in counters
            ),
        )
        .dropna(subset="_carried_row_no")
    )
    # At most one group spans each range boundary, so this broadcasts at most one row per partition.
    joined = join_null_safe(numbered, F.broadcast(offsets), range_keys, "left")
    totals = {
        name: F.expr(f"{name} + coalesce(_carried_{name}, 0)") for name in counters
    }
    return joined.withColumns(totals).select(*numbered.drop("_range").columns)
