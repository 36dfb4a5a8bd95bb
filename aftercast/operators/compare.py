"""Side-by-side comparison of two runs, including unmatched rows from either."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aftercast.functions.metrics import SIDES
from aftercast.operators.dashboards import DASHBOARD_KEY
from aftercast.operators.fact import FACT_AMOUNTS, FACT_KEY
from aftercast.operators.relational import max_columns, union_all


@dataclass(frozen=True)
class ComparisonLabels:
    """Column suffixes for the two runs, and ``presence`` values for unmatched rows."""

    left: str
    right: str
    left_only: str = "left_only"
    right_only: str = "right_only"


SOURCE_VS_BASELINE = ComparisonLabels("source", "baseline")
AFTER_VS_BEFORE = ComparisonLabels("after", "before", "after_only", "before_only")


def compare(
    left: DataFrame,
    right: DataFrame,
    key_cols: Sequence[str],
    value_cols: Sequence[str],
    labels: ComparisonLabels = SOURCE_VS_BASELINE,
) -> DataFrame:
    """Match the rows of two DataFrames that are unique on ``key_cols``, using null-safe equality.

    Equivalent to a full outer join, but implemented as a union and aggregation to avoid a sort.
    """
    runs = {labels.left: left, labels.right: right}
    unioned = union_all(
        df.selectExpr(
            *key_cols,
            f"1 AS in_{run}",
            *(f"{name} AS {name}_{run}" for name in value_cols),
        )
        for run, df in runs.items()
    )
    presence = (
        F.when(F.count(f"in_{labels.right}") == 0, labels.left_only)
        .when(F.count(f"in_{labels.left}") == 0, labels.right_only)
        .otherwise("both")
    )
    suffixed_cols = [f"{name}_{run}" for run in runs for name in value_cols]
    return unioned.groupBy(*key_cols).agg(
        presence.alias("presence"), *max_columns(*suffixed_cols)
    )


def compare_dashboards(
    left: DataFrame, right: DataFrame, labels: ComparisonLabels = SOURCE_VS_BASELINE
) -> DataFrame:
    """Return both runs' dashboard values and the delta (left minus right) for each forecast."""
    renames = {side.name: side.prefix for side in SIDES}
    comparison = compare(
        left.withColumnsRenamed(renames),
        right.withColumnsRenamed(renames),
        ["month_start", *DASHBOARD_KEY],
        list(renames.values()),
        labels,
    )
    return comparison.withColumns(
        {
            f"{name}_delta": F.col(f"{name}_{labels.left}")
            - F.col(f"{name}_{labels.right}")
            for name in renames.values()
        }
    )


def compare_facts(source: DataFrame, baseline: DataFrame) -> DataFrame:
    """Compare two runs' fact rows to trace a dashboard difference to individual products."""
    return compare(source, baseline, FACT_KEY, FACT_AMOUNTS)
