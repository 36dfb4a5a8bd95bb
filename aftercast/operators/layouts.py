"""Dashboard presentation: row visibility, the winning forecast per row, and sort order."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import zip_longest

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aftercast.functions.metrics import (
    ACCURACY,
    SIDES,
    WAPE,
    metric_winner,
    priority_sort_key,
)
from aftercast.functions.text import as_column, is_blank, strip
from aftercast.operators.catalog import SCORED_UNITS
from aftercast.operators.dashboards import (
    BY_BU,
    DASHBOARDS,
    FAMILY,
    FAMILY_WAPE,
    MANAGER,
    PRODUCT,
    TOTAL_SCOPE,
    TOTALS,
    VALUES,
    Dashboard,
)
from aftercast.operators.relational import first_per_key, with_row_numbers, union_all
from aftercast.rules import DEFAULT_RULES, Rules

LAYOUT_COLUMNS = ("winner", "highlight", "hidden", "bu_label", "units_label", "row_no")

# Sentinel sort value for a blank product or manager.
_BLANK_SORT_VALUE = "ZZZZZZ"
_SORT_COLUMNS = ("_name_1", "_name_2", "_name_3")


def _with_layout_columns(
    rows: DataFrame, sort_keys: Sequence[Column | str], hidden: Column | bool = False
) -> DataFrame:
    """Add the layout-specific ``hidden`` flag and sort columns."""
    sort_columns = zip_longest(
        _SORT_COLUMNS, map(as_column, sort_keys), fillvalue=F.lit("")
    )
    return rows.withColumns({"hidden": F.lit(hidden), **dict(sort_columns)})


def _build_totals_layout(rows: DataFrame) -> DataFrame:
    return _with_layout_columns(rows, ["metric"], hidden=F.col("metric") == WAPE)


def _build_family_layout(rows: DataFrame) -> DataFrame:
    filtered = rows.filter(F.isnotnull("product_family"))
    return _with_layout_columns(
        filtered, [F.lower(strip("product_family")), "product_family"]
    )


def _build_family_wape_layout(rows: DataFrame) -> DataFrame:
    return _with_layout_columns(
        rows.filter(F.isnotnull("product_family")), ["product_family"]
    )


def _build_manager_layout(rows: DataFrame) -> DataFrame:
    filtered = rows.filter(
        F.isnotnull("marketing_manager") & (F.col("metric") == ACCURACY)
    )
    return _with_layout_columns(filtered, ["marketing_manager"])


def _build_product_layout(rows: DataFrame) -> DataFrame:
    """Deduplicate products, keeping the first manager, and hide incomplete or all-zero rows."""
    deduplicated = first_per_key(
        rows.filter(F.isnotnull("product")),
        ["month_start", "units", *BY_BU, "product"],
        [F.asc_nulls_last("marketing_manager")],
    )
    sort_keys = [
        F.when(is_blank(name), _BLANK_SORT_VALUE).otherwise(strip(name))
        for name in ("marketing_manager", "product")
    ]
    no_result = F.expr(
        "stats_model IS NULL OR marketing IS NULL OR (stats_model = 0 AND marketing = 0)"
    )
    hidden = is_blank("product") | is_blank("marketing_manager") | no_result
    return _with_layout_columns(deduplicated, [*sort_keys, "product"], hidden)


_LAYOUT_BUILDERS = {
    TOTALS: _build_totals_layout,
    FAMILY: _build_family_layout,
    FAMILY_WAPE: _build_family_wape_layout,
    MANAGER: _build_manager_layout,
    PRODUCT: _build_product_layout,
}


def build_layouts(
    rows: DataFrame,
    dashboards: Sequence[Dashboard] = DASHBOARDS,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Lay out the output of ``build_dashboards`` as numbered rows per month and dashboard.

    Sections are ordered with the grand total first, then by BU, with quantity before dollars.
    Within a section, rows where the model wins come first, then those where marketing wins.
    ``highlight`` names the value column to highlight on a visible row that has a winner.
    """
    filtered = rows.filter(F.isnotnull("bu_name"))
    dashboard_col = F.col("dashboard")
    layouts = union_all(
        _LAYOUT_BUILDERS[d](filtered.filter(dashboard_col == d.name))
        for d in dashboards
    )

    winner_rank = priority_sort_key("winner", tuple(side.label for side in SIDES))
    ranks = {
        "_scope": priority_sort_key("scope", (TOTAL_SCOPE,)),
        "_bu": priority_sort_key("bu_code", rules.bu_order),
        "_units": priority_sort_key("units", SCORED_UNITS),
        "_winner": F.when(dashboard_col != TOTALS.name, winner_rank),
    }
    numbered = with_row_numbers(
        layouts.withColumn("winner", metric_winner(*VALUES)).withColumns(ranks),
        within=["month_start", "dashboard"],
        order=["_scope", "_bu", *BY_BU, "_units", "_winner", *_SORT_COLUMNS],
        drop=[*ranks, *_SORT_COLUMNS],
    )
    labels = {
        "highlight": F.when(~F.col("hidden"), F.get(F.lit(list(VALUES)), winner_rank)),
        "bu_label": F.concat("bu_name", F.lit(" ("), "bu_code", F.lit(")")),
        "units_label": F.initcap("units"),
    }
    return numbered.withColumns(labels).select(*rows.columns, *LAYOUT_COLUMNS)
