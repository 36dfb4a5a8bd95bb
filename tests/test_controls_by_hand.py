"""Test controls, listings and dimension views on synthetic rows against hand-computed values."""

from datetime import date

from aftercast.queries import checks, controls, dashboards, dimensions
from tests.support import (
    JUNE,
    MAY,
    actual,
    cells,
    dimension_row,
    fed,
    full_year,
    group,
    marketing,
    numbered,
    marketing_pull_row,
    collect_sorted_rows,
    sheet,
    stat,
)


def test_variance_bridge_delta_is_null_after_empty_step(spark, build):
    tables = build.tables(
        marketing_pull=[marketing_pull_row("Old", 16.0)],
        catalog_master=numbered([group(skus="Old")]),
        actuals_feed=[fed(1, value=4.0)],
        marketing_forecast=[marketing(quantity=2.0)],
    )
    bridge_df = controls.variance_bridge(spark, tables).filter("metric = 'accuracy'")
    assert collect_sorted_rows(bridge_df.drop("units", "metric")) == [
        (0, "baseline", 0.5, 0.25, None, None),
        (2, "catalog", 0.5, 2, None, None),
        (3, "actuals", 1.5, 6, 1, 4),
    ]


def test_unforecast_actuals_are_listed_with_reason(spark, build):
    actuals = [
        actual(" g1"),
        actual("idle", -1.0),
        actual("Unknown", 0.0),
        actual(None, 3.0),
    ]
    tables = build.tables(
        product_catalog=[group(), group("Idle", "S2"), group("Unknown", bu="D300")],
        actuals_monthly=[*actuals, actual("Unknown", month=MAY)],
    )
    assert collect_sorted_rows(controls.unforecast_actuals(spark, tables)) == [
        (JUNE, "IDLE", "D100", -1, "no_marketing_forecast"),
        (JUNE, "UNKNOWN", "D100", 0, "not_in_catalog"),
        (JUNE, None, "D100", 3, "null_key"),
    ]


def test_fact_comparison_uses_null_safe_join_on_family(spark, build):
    null_attribute_group = group(units=None, product_family=None)
    tables = build.tables(
        product_catalog=[null_attribute_group, group("G2", "S2")],
        catalog_master=numbered(
            [null_attribute_group, group("G2", "S2", product_family="Moved")]
        ),
        marketing_forecast=[marketing(), marketing("S2", 3.0)],
        marketing_pull=[marketing_pull_row(), marketing_pull_row("S2", 4.0)],
    )
    comparison_df = controls.compare_fact_db_vs_files(spark, tables)
    forecast_columns = ("marketing_fcast_source", "marketing_fcast_baseline")
    assert collect_sorted_rows(
        comparison_df, "product", "product_family", "presence", *forecast_columns
    ) == [
        ("G1", None, "both", 1000, 1000),
        ("G2", "Family", "left_only", 3, None),
        ("G2", "Moved", "right_only", None, 4),
    ]


def test_duplicate_keys_match_exactly_and_null_amount_is_a_conflict(spark, build):
    tables = build.tables(
        marketing_forecast=[marketing(), marketing(quantity=None), marketing("s1")],
        actuals_monthly=[actual(None, day=day) for day in (1, 2, 3)]
        + [actual(), actual(month=date(2026, 6, 2))],
        stats_forecast=[stat(), stat(run_id=2)],
    )
    duplicates_df = checks.dq_duplicate_keys(spark, tables)
    assert collect_sorted_rows(
        duplicates_df, "feed", "product", "location_code", "copies", "conflicting"
    ) == [
        ("actuals", None, None, 3, False),
        ("marketing", "S1", "Loc1", 2, True),
    ]


def test_key_month_coverage_ignores_year_and_is_case_sensitive(spark, build):
    mixed_year_rows = [cells("Jan", "S2", "#Missing", "FY25"), *full_year(sku="S2")[1:]]
    lowercase_rows = [
        row for row in full_year(sku="s2") * 2 if row[5] not in ("Feb", "Oct")
    ]
    tables = build.tables(marketing_sheet=sheet(1, mixed_year_rows + lowercase_rows))
    assert collect_sorted_rows(checks.dq_incomplete_keys(spark, tables)) == [
        ("D100", "Loc1", "Americas", "s2", 10, "2,10")
    ]


def test_catalog_conflicts_are_counted_per_bu(spark, build):
    catalog = [group(skus="S1| s1||"), group("g1", "S2", units=None), group("G2", "S1")]
    catalog += [group("G3", "S2", "D300"), *[group("G4", "", units="boxes")] * 2]
    assert collect_sorted_rows(
        checks.dq_catalog_conflicts(spark, build.tables(product_catalog=catalog))
    ) == [
        ("group_variants", "D100", "G1", 2),
        ("sku_listed_twice", "D100", "S1", 3),
        ("unknown_units", "D100", "G1", 1),
        ("unknown_units", "D100", "G4", 1),
    ]


def test_padded_region_check_flags_only_whitespace_mismatches(spark, build):
    rows = [
        marketing(geography=name) for name in (" Americas", "AMERICAS", " EMEA", None)
    ]
    rows += [marketing(geography=" Americas", forecast_dollars=None)]
    rows += [marketing(geography=" Americas", month=None)]
    padded_df = checks.dq_padded_region_rows(
        spark, build.tables(marketing_forecast=rows)
    )
    assert collect_sorted_rows(padded_df) == [(JUNE, " Americas", 2, 1000)]


def test_missing_dimension_keys_include_additional_and_renamed_bus(spark, build):
    master = [
        group(" g1"),
        group(skus="first", bu="D300"),
        group(skus="last", bu="d300"),
    ]
    tables = build.tables(
        catalog_master=numbered([*master, group("G2", bu="Division"), group(None)]),
        dim_product=[dimension_row(), dimension_row("G2", bu="DIVISION")],
    )
    missing_df = dimensions.dim_missing_keys(spark, tables)
    assert collect_sorted_rows(missing_df, "product_code", "bu_code", "sku_list") == [
        ("G1", "D300", "last"),
        ("G2", "D200", "S1"),
    ]


def test_attribute_mismatches_include_sku_order_name_case_and_nulls(spark, build):
    master = [
        group("Same", " a|b ", units="QUANTITY", product_family="Family "),
        group("Order", "B|A"),
        group("Case", "A|B", product_family="family"),
        group("Null", "A|B", marketing_manager=None),
        group("Elsewhere", "C", bu="D300"),
    ]
    tables = build.tables(
        catalog_master=numbered(master),
        dim_product=[dimension_row(row["group_key"], "A|B") for row in master],
    )
    mismatches_df = dimensions.dim_attribute_mismatches(spark, tables)
    columns = (
        "product_code",
        "sku_list_catalog",
        "family_catalog",
        "manager_catalog",
        "manager_db",
    )
    assert collect_sorted_rows(mismatches_df, *columns) == [
        ("Case", "A|B", "family", "Manager", "Manager"),
        ("Null", "A|B", "Family", None, "Manager"),
        ("Order", "B|A", "Family", "Manager", "Manager"),
    ]


def test_bu_additions_assign_one_primary_bu_to_new_products_only(spark, build):
    master = [
        group(),
        group(bu="Division"),
        group("new"),
        group("New", bu="D300"),
        group("Held"),
    ]
    tables = build.tables(
        catalog_master=numbered(master), sync_exclusions=[(" held", None), (None, None)]
    )
    existing_product_row, *new_product_rows = collect_sorted_rows(
        dimensions.product_bu_additions(spark, tables)
    )
    assert existing_product_row == ("G1", "D200", False)
    assert [row[:2] for row in new_product_rows] == [("NEW", "D100"), ("NEW", "D300")]
    assert sorted(row[2] for row in new_product_rows) == [False, True]


def test_dimension_sync_reports_changed_values_and_family_impact(spark, build):
    tables = build.tables(
        catalog_master=numbered(
            [group(product_family=None), group("G2", "S2"), group("Held")]
        ),
        dim_product=[
            dimension_row(*row) for row in [("G1", "s1"), ("G2", "s2"), ("Held", "")]
        ],
        sync_exclusions=[("Held", None)],
        marketing_forecast=[marketing(quantity=6.0), marketing("S2", 10.0)],
    )
    assert collect_sorted_rows(dimensions.dim_sync_changes(spark, tables)) == [
        ("G1", "product_family", "Family", None),
        ("G1", "sku_list", "s1", "S1"),
    ]
    impact_df = dimensions.dim_sync_impact(spark, tables).drop(
        "units", "bu_code", "bu_name"
    )
    assert collect_sorted_rows(impact_df) == [
        ("Family", "both", 1.5, None, 0.75, 0, None, -0.75),
        (None, "after_only", None, 1.5, None, 2, None, None),
    ]


def test_managers_are_grouped_by_exact_name_with_stats_wins_first(spark, build):
    # Maps each manager to (stats forecast, marketing forecast); actuals are always 12.
    forecasts = {None: (12, 6), "": (6, 6), " ": (0, 6), "Ann": (6, 12)}
    forecasts |= {"bo": (12, 3), "Cy": (12, 3)}
    group_managers = {f"G{index}": manager for index, manager in enumerate(forecasts)}
    tables = build.tables(
        product_catalog=[
            group(name, name, marketing_manager=manager)
            for name, manager in group_managers.items()
        ],
        stats_forecast=[
            stat(name, forecasts[manager][0])
            for name, manager in group_managers.items()
        ],
        marketing_forecast=[
            marketing(name, forecasts[manager][1])
            for name, manager in group_managers.items()
        ],
        actuals_monthly=list(map(actual, group_managers)),
    )
    dashboard_df = dashboards.dashboard_manager(spark, tables).filter("metric = 'wape'")
    assert collect_sorted_rows(
        dashboard_df, "marketing_manager", "stats_model", "marketing"
    ) == [
        ("", 0.5, 0.5),
        (" ", 1, 0.5),
        ("Ann", 0.5, 0),
        ("Cy", 0, 0.75),
        ("bo", 0, 0.75),
        (None, 0, 0.5),
    ]
    layout_df = dashboards.layout_manager(spark, tables)
    assert collect_sorted_rows(
        layout_df, "row_no", "marketing_manager", "stats_model", "marketing", "winner"
    ) == [
        (1, "Cy", 1, 4, "Stats Model"),
        (2, "bo", 1, 4, "Stats Model"),
        (3, "Ann", 2, 1, "Marketing"),
        (4, "", 2, 2, "Tie"),
        (5, " ", None, 2, ""),
    ]
