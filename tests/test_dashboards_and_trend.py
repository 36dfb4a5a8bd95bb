"""Test the dashboards, layouts, trend and comparisons built from the accuracy fact table."""

import pytest

from aftercast.operators import dashboards, trend
from aftercast.operators.catalog import GROUP
from aftercast.operators.compare import compare_dashboards
from aftercast.operators.dashboards import VALUES, build_dashboards
from aftercast.operators.fact import with_errors
from aftercast.operators.layouts import build_layouts
from aftercast.quality.sign_off import material_variances, tie_out
from tests.support import JUNE, MAY, assert_same_rows, collect_sorted_rows


def line(product="P", actuals=10.0, stats=10.0, plan=20.0, **overrides):
    return {
        "month_start": JUNE,
        "product": product,
        "bu_code": "D100",
        "bu_name": "Unit",
        "product_family": "Family",
        "marketing_manager": "Manager",
        "units": "quantity",
        "actuals": actuals,
        "stats_fcast": stats,
        "marketing_fcast": plan,
        **overrides,
    }


@pytest.fixture
def fact(build):
    group_ddl = ", ".join(f"{name} string" for name in GROUP)
    ddl = f"month_start date, {group_ddl}, actuals double, stats_fcast double, marketing_fcast double"
    return lambda *rows: with_errors(build.frame(ddl, rows))


def collect_layout_rows(fact_df, dashboard, *columns):
    rows = (
        build_layouts(build_dashboards(fact_df, [dashboard]), [dashboard])
        .sort("row_no")
        .collect()
    )
    assert [row.row_no for row in rows] == list(range(1, len(rows) + 1))
    return [tuple(row[name] for name in columns) for row in rows]


def test_family_metrics_match_known_values(fact):
    # (actuals, stats forecast, marketing forecast) for eight products, grouped by family.
    family_amounts = {
        "A": [
            (76.0, 0.5162680126, 62.05),
            (9.0, 4.5987412497, 5.95),
            (8.0, 10.3888105678, 12.07),
            (18.0, 15.4247375037, 27.03),
        ],
        "B": [(25.0, 41.1998061972, 38.93), (37.0, 90.2626116663, 86.02)],
        "C": [(30.0, 0.0, 19.04), (44.0, 0.0, 39.95)],
    }
    fact_df = fact(
        *(
            line("P", *row, product_family=name)
            for name in family_amounts
            for row in family_amounts[name]
        )
    )
    dashboards_df = build_dashboards(
        fact_df, [dashboards.FAMILY, dashboards.FAMILY_WAPE]
    )
    assert_same_rows(
        collect_sorted_rows(dashboards_df, "product_family", "metric", *VALUES),
        [
            ("A", "accuracy", 3.588916185194795, 1.036414565826331),
            ("A", "wape", 0.7644059801963964, 0.2711711711711712),
            ("B", "accuracy", 0.4716176760446914, 0.4961984793917568),
            ("B", "wape", 1.1203615784435486, 1.0153225806451613),
            ("C", "accuracy", None, 1.254449906763858),
            ("C", "wape", 1.0, 0.20283783783783782),
        ],
    )


def test_grand_total_is_ratio_of_sums_and_excludes_unknown_units(fact):
    fact_df = fact(
        line(), line(actuals=90.0, stats=190.0, bu_code="D300"), line(units="boxes")
    )
    total_df = build_dashboards(fact_df).filter("scope = 'Total'")
    assert collect_sorted_rows(
        total_df, "units", "bu_code", "bu_name", "metric", *VALUES
    ) == [
        ("quantity", "ALL", "Total", "accuracy", 0.5, 2.5),
        ("quantity", "ALL", "Total", "wape", 1.0, 0.8),
    ]


def test_totals_layout_starts_with_grand_total_then_priority_bus(fact):
    fact_df = fact(
        line(bu_code="D050"), line(bu_code="D300"), line(bu_code="D200", bu_name=None)
    )
    assert collect_layout_rows(
        fact_df, dashboards.TOTALS, "bu_label", "metric", "hidden"
    ) == [
        (label, metric, metric == "wape")
        for label in ("Total (ALL)", "Unit (D300)", "Unit (D050)")
        for metric in ("accuracy", "wape")
    ]


def test_family_sort_is_case_insensitive_for_accuracy_only(fact):
    fact_df = fact(*(line(product_family=name) for name in ("B", "a", None)))
    assert collect_layout_rows(fact_df, dashboards.FAMILY, "product_family") == [
        ("a",),
        ("B",),
    ]
    assert collect_layout_rows(fact_df, dashboards.FAMILY_WAPE, "product_family") == [
        ("B",),
        ("a",),
    ]


def test_product_layout_deduplicates_and_sorts_winners_first(fact):
    fact_df = fact(
        line("No model", stats=0.0),
        line("Plan wins", plan=10.0, stats=20.0),
        line("Orphan", marketing_manager=" "),
        line("Shared", marketing_manager="Second"),
        line("Shared", marketing_manager="First"),
        line("Unsold", actuals=0.0),
    )
    assert collect_layout_rows(
        fact_df,
        dashboards.PRODUCT,
        "product",
        "marketing_manager",
        "highlight",
        "hidden",
    ) == [
        ("Shared", "First", "stats_model", False),
        ("Orphan", " ", None, True),
        ("Plan wins", "Manager", "marketing", False),
        ("No model", "Manager", None, True),
        ("Unsold", "Manager", None, True),
    ]


def test_every_trend_level_sums_to_total(fact):
    trend_df = trend.build_trend(
        fact(line(), line(None, bu_name=None), line(product_family=None))
    )
    level_totals_df = (
        trend_df.filter("model_side = 'marketing'")
        .groupBy("view_level")
        .sum("forecast_sum")
    )
    assert dict(collect_sorted_rows(level_totals_df)) == dict.fromkeys(
        trend.LEVELS, 60.0
    )


def test_level_view_drops_groups_with_all_null_accuracy_and_keeps_both_columns(fact):
    trend_df = trend.aggregate_trend_groups(
        fact(line(stats=0.0), line(stats=0.0, plan=0.0, month_start=MAY))
    )
    assert collect_sorted_rows(trend.build_level_view(trend_df, "total")) == [
        (JUNE, "quantity", None, 0.5, None)
    ]


def test_top_products_are_ranked_in_anchor_month(fact):
    trend_df = trend.aggregate_trend_groups(
        fact(
            line("Twice", 50.0),
            line("Twice", 40.0, bu_code="D300"),
            line("Tied B", 30.0),
            line("Tied A", 30.0),
            line("Tied A", 1.0, month_start=MAY),
            line("Faded", 99.0, month_start=MAY),
        )
    )
    assert collect_sorted_rows(
        trend.top_products(trend_df, JUNE, 3), "product", "month_start", "best_rank"
    ) == [
        ("Tied A", MAY, 3),
        ("Tied A", JUNE, 3),
        ("Twice", JUNE, 1),
        ("Twice", JUNE, 1),
    ]
    assert trend.top_products(trend_df, JUNE.replace(month=7), 3).isEmpty()


def test_comparison_matches_null_keys_and_reports_variance_reasons(fact):
    source_df = fact(
        line(None), line("New"), line("Moved"), line("Flipped"), line("Lost", stats=0.0)
    )
    baseline_df = fact(
        line(None),
        line("Old"),
        line("Moved", plan=40.0),
        line("Flipped", stats=40.0),
        line("Lost"),
    )
    comparison_df = compare_dashboards(
        *(build_dashboards(df, [dashboards.PRODUCT]) for df in (source_df, baseline_df))
    )
    assert collect_sorted_rows(
        comparison_df, "product", "presence", "marketing_delta"
    ) == [
        ("Flipped", "both", 0.0),
        ("Lost", "both", 0.0),
        ("Moved", "both", 0.25),
        ("New", "left_only", None),
        ("Old", "right_only", None),
        (None, "both", 0.0),
    ]
    assert dict(
        collect_sorted_rows(material_variances(comparison_df), "product", "reason")
    ) == {
        "Flipped": "winner_changed",
        "Lost": "missing_value",
        "Moved": "beyond_tolerance",
        "New": "missing_row",
        "Old": "missing_row",
    }


def test_tie_out_detects_changed_value_and_renamed_product(fact):
    published_df = trend.build_trend(fact(line()))

    def find_mismatches(*rows):
        result = tie_out(published_df, build_dashboards(fact(*rows))).collect()
        assert len(result) == 8
        return {(row.view_level, row.model_side) for row in result if not row.tied_out}

    assert find_mismatches(line()) == set()
    assert find_mismatches(line(plan=21.0)) == {
        (level, "marketing") for level in trend.LEVELS
    }
    assert find_mismatches(line("Q")) == {("product", side) for side in VALUES}
