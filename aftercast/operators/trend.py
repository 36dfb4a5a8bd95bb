"""Rolling forecast accuracy trend at four aggregation levels, and the views derived from it."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aftercast.functions.metrics import ACCURACY, SIDES, accuracy
from aftercast.operators.dashboards import (
    BY_BU,
    BY_FAMILY,
    BY_PRODUCT,
    OVERALL,
    sum_by_grains,
)
from aftercast.operators.fact import FACT_AMOUNTS, filter_scored_units
from aftercast.operators.relational import sum_columns, union_all

LEVELS = {"total": OVERALL, "bu": BY_BU, "prod_fam": BY_FAMILY, "product": BY_PRODUCT}

DETAIL_COLUMNS = ("product_family", "product", "marketing_manager")
TREND_GROUP = ("month_start", "units", "view_level", *BY_BU, *DETAIL_COLUMNS)
TREND_KEY = (*TREND_GROUP, "model_side")
SIDE_BY_SIDE_COLUMNS = (
    "stats_model_acc",
    "marketing_acc",
    "delta_stats_minus_marketing",
)


def _aggregate_summary_levels(fact: DataFrame, levels: Sequence[str]) -> DataFrame:
    """Aggregate the levels above product, setting unused detail columns to empty strings."""
    aggregated = sum_by_grains(fact, [LEVELS[level] for level in levels])
    level = F.get(F.lit(list(levels)), "grain")
    return aggregated.withColumns(
        {
            "view_level": level,
            "product_family": F.when(
                level == "prod_fam", F.col("product_family")
            ).otherwise(""),
            "product": F.lit(""),
            "marketing_manager": F.lit(""),
        }
    ).drop("grain")


def _aggregate_product_level(fact: DataFrame) -> DataFrame:
    """Aggregate the product level separately, since only its ``min`` on family needs a sort."""
    return (
        filter_scored_units(fact)
        .groupBy("month_start", "units", *BY_PRODUCT)
        .agg(
            F.min("product_family").alias("product_family"), *sum_columns(*FACT_AMOUNTS)
        )
        .withColumn("view_level", F.lit("product"))
    )


def aggregate_trend_groups(
    fact: DataFrame, levels: Sequence[str] = tuple(LEVELS)
) -> DataFrame:
    """Sum the fact table by month, units, level and group, as the base for all trend outputs."""
    summary_levels = [level for level in levels if level != "product"]
    groups = [_aggregate_summary_levels(fact, summary_levels)] if summary_levels else []
    if "product" in levels:
        groups.append(_aggregate_product_level(fact))
    return union_all(groups)


def unpivot_trend(groups: DataFrame) -> DataFrame:
    """Unpivot the aggregates to long format, with one row per group and forecast side."""
    side_structs = [
        F.struct(
            F.lit(side.name).alias("model_side"),
            F.lit(ACCURACY).alias("metric_name"),
            accuracy(side).alias("metric_value"),
            F.col("actuals").alias("actuals_sum"),
            F.col(side.forecast).alias("forecast_sum"),
            F.col(side.abs_error).alias("abs_error_sum"),
        )
        for side in SIDES
    ]
    return groups.select(*TREND_GROUP, F.inline(F.array(*side_structs)))


def build_trend(fact: DataFrame) -> DataFrame:
    """Build the long-format trend table for all levels."""
    return unpivot_trend(aggregate_trend_groups(fact))


def side_by_side(groups: DataFrame, *levels: str) -> DataFrame:
    """Return one row per group with both accuracies, dropping groups where both are null."""
    accuracies = {f"{side.name}_acc": accuracy(side) for side in SIDES}
    return (
        groups.filter(F.col("view_level").isin(*levels))
        .withColumns(accuracies)
        .filter(F.coalesce(*accuracies).isNotNull())
        .select(*TREND_GROUP, F.col("actuals").alias("actuals_sum"), *accuracies)
        .withColumn(
            "delta_stats_minus_marketing", F.expr("stats_model_acc - marketing_acc")
        )
    )


def build_level_view(groups: DataFrame, level: str) -> DataFrame:
    """Build the side-by-side view of one level, selecting only the columns that it uses."""
    return side_by_side(groups, level).select(
        "month_start", "units", *LEVELS[level], *SIDE_BY_SIDE_COLUMNS
    )


def top_products(groups: DataFrame, anchor_month: date, top_n: int) -> DataFrame:
    """Return the full trend for the products with the largest actuals in the anchor month.

    Ranking is over distinct (product, actuals) pairs, so a product with large actuals in two BUs
    can take two ranks. Each task shuffles only its local top N pairs, and the selected products,
    at most ``top_n`` for each of the two units, are broadcast.
    """
    products = groups.filter("view_level = 'product' AND product IS NOT NULL")
    rank_window = Window.partitionBy("units").orderBy(F.desc("actuals"), "product")
    top_ranked = (
        products.filter(F.col("month_start") == F.lit(anchor_month))
        .select("units", "product", "actuals")
        .distinct()
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .groupBy("units", "product")
        .agg(F.min("place").alias("best_rank"))
    )
    view = side_by_side(products, "product").join(
        F.broadcast(top_ranked), ["units", "product"]
    )
    columns = (
        *BY_PRODUCT,
        "product_family",
        "best_rank",
        "actuals_sum",
        *SIDE_BY_SIDE_COLUMNS,
    )
    return view.select("month_start", "units", *columns)
