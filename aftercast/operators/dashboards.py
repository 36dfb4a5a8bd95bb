"""The five dashboards: accuracy and error of both forecasts at several grains of the fact table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aftercast.functions.metrics import ACCURACY, SIDES, WAPE, accuracy, wape
from aftercast.operators.fact import FACT_AMOUNTS, filter_scored_units
from aftercast.operators.relational import sum_columns

Grain = tuple[str, ...]

OVERALL: Grain = ()
BY_BU: Grain = ("bu_code", "bu_name")
BY_FAMILY: Grain = (*BY_BU, "product_family")
BY_MANAGER: Grain = (*BY_BU, "marketing_manager")
BY_PRODUCT: Grain = (*BY_BU, "product", "marketing_manager")

# Placeholder BU values for grand total rows.
TOTAL_LABELS = {"bu_code": "ALL", "bu_name": "Total"}
TOTAL_SCOPE = "Total"
BU_SCOPE = "BU"

DIMENSIONS = (*BY_BU, "product_family", "marketing_manager", "product")
DASHBOARD_KEY = ("dashboard", "scope", "units", *DIMENSIONS, "metric")
VALUES = tuple(side.name for side in SIDES)


@dataclass(frozen=True)
class Dashboard:
    """A dashboard definition: its grain, its metrics and whether it includes a grand total."""

    name: str
    grain: Grain
    metrics: tuple[str, ...]
    grand_total: bool = False

    @property
    def grains(self) -> tuple[Grain, ...]:
        return (self.grain, OVERALL) if self.grand_total else (self.grain,)

    @property
    def key(self) -> tuple[str, ...]:
        """The columns that uniquely identify a row within this dashboard."""
        scope = ("scope",) if self.grand_total else ()
        return ("month_start", "units", *scope, *self.grain, "metric")

    @property
    def columns(self) -> tuple[str, ...]:
        return (*self.key, *VALUES)


TOTALS = Dashboard("totals", BY_BU, (ACCURACY, WAPE), grand_total=True)
FAMILY = Dashboard("family", BY_FAMILY, (ACCURACY,))
FAMILY_WAPE = Dashboard("family_wape", BY_FAMILY, (WAPE,))
MANAGER = Dashboard("manager", BY_MANAGER, (ACCURACY, WAPE))
PRODUCT = Dashboard("product", BY_PRODUCT, (ACCURACY,))
DASHBOARDS = (TOTALS, FAMILY, FAMILY_WAPE, MANAGER, PRODUCT)


def sum_by_grains(fact: DataFrame, grains: Sequence[Grain]) -> DataFrame:
    """Sum the fact table by month and units at several grains, in a single shuffle.

    The ``grain`` column is an index into ``grains``. Dimensions outside a grain are null, except
    that the overall grain gets the grand total labels.
    """
    dims = [name for name in DIMENSIONS if any(name in grain for grain in grains)]
    common_keys = ["month_start", "units"]
    # grouping_id() sets a bit for each column a grain omits; the last column is the lowest bit.
    grouping_ids = [
        sum(1 << bit for bit, name in enumerate(dims[::-1]) if name not in g)
        for g in grains
    ]
    grain_index = (
        F.array_position(F.lit(grouping_ids).cast("array<bigint>"), F.grouping_id()) - 1
    )
    aggregated = (
        filter_scored_units(fact)
        .groupingSets([[*common_keys, *grain] for grain in grains], *common_keys, *dims)
        .agg(grain_index.cast("int").alias("grain"), *sum_columns(*FACT_AMOUNTS))
    )
    fill_exprs = {
        name: F.lit(None).cast("string") for name in DIMENSIONS if name not in dims
    }
    if OVERALL in grains:
        is_total = F.col("grain") == grains.index(OVERALL)
        for name, label in TOTAL_LABELS.items():
            fill_exprs[name] = F.when(is_total, label).otherwise(
                fill_exprs.get(name, F.col(name))
            )
    return aggregated.withColumns(fill_exprs) if fill_exprs else aggregated


def build_dashboards(
    fact: DataFrame, dashboards: Sequence[Dashboard] = DASHBOARDS
) -> DataFrame:
    """Return one row per month, dashboard, group and metric, with a value for each forecast.

    Every value is a ratio of sums, never an average of ratios, and units are never mixed.
    """
    row_specs: dict[Grain, list[str]] = {}
    for dashboard in dashboards:
        for grain in dashboard.grains:
            scope = TOTAL_SCOPE if grain == OVERALL else BU_SCOPE
            row_specs.setdefault(grain, []).extend(
                f"struct('{dashboard.name}' AS dashboard, '{scope}' AS scope, '{metric}' AS metric)"
                for metric in dashboard.metrics
            )
    specs_by_grain = F.array(
        *(F.expr(f"array({', '.join(specs)})") for specs in row_specs.values())
    )
    is_accuracy = F.col("metric") == ACCURACY
    values = (
        F.when(is_accuracy, accuracy(s)).otherwise(wape(s)).alias(s.name) for s in SIDES
    )
    return (
        sum_by_grains(fact, list(row_specs))
        .select("*", F.inline(F.get(specs_by_grain, "grain")))
        .select("month_start", *DASHBOARD_KEY, *values)
    )
