"""Test building the accuracy fact table from source rows."""

import pytest

from aftercast import DEFAULT_RULES, Rules, SplitRule
from aftercast.operators import mapping
from aftercast.operators.fact import FACT_AMOUNTS, build_fact
from aftercast.operators.rollups import roll_up_stats
from aftercast.quality.controls import compute_alias_overcount, compute_control_totals
from tests.support import MAY, NAN, actual, group, marketing, collect_sorted_rows, stat

CASEWORK = [
    group("Artisan Casework", "A", "D200"),
    group("Synthesis Casework", "B|C", "Division"),
]


@pytest.fixture
def tables(build):
    return lambda rows, groups: (
        build.table("marketing_forecast", rows),
        build.table("product_catalog", groups),
    )


@pytest.fixture
def totals(tables):
    def roll_up(rows, groups, rules=DEFAULT_RULES):
        rollup_df = mapping.roll_up_marketing(*tables(rows, groups), rules)
        return dict(collect_sorted_rows(rollup_df, "product", "marketing_fcast"))

    return roll_up


def combined_casework_row(location, quantity=1.0):
    return marketing(" total casework", quantity, bu="D200", location_code=location)


def test_sku_maps_within_its_bu_and_uses_group_units(totals):
    groups = [
        group("Q", " s1"),
        group("D", "S1", units="Dollars "),
        group("Elsewhere", "S1", "D300"),
    ]
    assert totals([marketing()], [*groups, group("?", "S1", units=None)]) == {
        "Q": 10.0,
        "D": 1000.0,
        "?": 1000.0,
    }


def test_duplicates_on_either_join_side_fan_out(totals):
    assert totals([marketing()] * 2, [group(skus="S1|S1")] * 3) == {"G1": 120.0}


def test_combined_product_is_split_by_location(totals):
    rows = [
        combined_casework_row("loc1020", 1.0),
        combined_casework_row("Loc1080", 10.0),
        combined_casework_row("Elsewhere", 100.0),
    ]
    assert totals(rows, CASEWORK) == {
        "Artisan Casework": 101.0,
        "Synthesis Casework": 220.0,
    }
    single_alias_rules = Rules(one_alias_per_group=True)
    assert totals(rows, CASEWORK, single_alias_rules) == {
        "Artisan Casework": 101.0,
        "Synthesis Casework": 110.0,
    }


def test_reports_alias_overcount_for_multi_sku_group(tables):
    overcount_df = compute_alias_overcount(
        *tables([combined_casework_row(None, 5.0), marketing("B", bu="D200")], CASEWORK)
    )
    assert collect_sorted_rows(
        overcount_df, "product", "marketing_fcast", "overcount"
    ) == [("Synthesis Casework", 20.0, 5.0)]


def test_splits_are_configurable_through_rules(totals, tables):
    rows = [marketing("Set", location_code="north")]
    groups = [group("Desks"), group("Chairs")]
    rules = Rules(
        splits=(SplitRule("D100", "SET", {"NORTH": "DESKS", "SOUTH": "CHAIRS"}),)
    )
    assert totals(rows, groups, rules) == {"Desks": 10.0}
    no_splits = Rules(splits=())
    assert mapping.map_marketing(*tables(rows, groups), no_splits).isEmpty()
    assert collect_sorted_rows(
        compute_control_totals(*tables(rows, groups), no_splits), "outcome"
    ) == [("skipped",)]


@pytest.mark.parametrize(
    ("row", "rules"),
    [
        (marketing(bu="D200", geography=" Americas"), Rules(strip_region=True)),
        (marketing(bu="D200", geography="emea"), Rules(region="EMEA")),
        (marketing(bu="Division"), Rules(recode_marketing_bu=True)),
    ],
)
def test_rule_overrides_include_rows_excluded_by_default(totals, row, rules):
    assert totals([row], [group(bu="D200")]) == {}
    assert totals([row], [group(bu="D200")], rules) == {"G1": 10.0}


def test_null_keys_never_match_and_are_listed_as_skipped(tables):
    rows = [marketing(None), marketing(bu=None)]
    groups = [group(skus=None), group(bu=None)]
    assert mapping.map_marketing(*tables(rows, groups)).isEmpty()
    skipped_df = mapping.skipped_marketing(*tables(rows, groups))
    assert collect_sorted_rows(skipped_df, "bu_code", "product_code_raw") == [
        ("D100", None),
        (None, "S1"),
    ]


def test_every_row_has_one_outcome(tables):
    rows = [
        marketing(month=None),
        marketing(geography=None),
        marketing("New"),
        marketing(),
    ]
    inputs = tables(
        [*rows, combined_casework_row("Loc1020"), combined_casework_row("Loc1080")],
        [group(), CASEWORK[1]],
    )
    assert collect_sorted_rows(
        compute_control_totals(*inputs), "outcome", "source_rows", "mapped_rows"
    ) == [
        ("mapped_many", 1, 2),
        ("mapped_once", 1, 1),
        ("out_of_region", 1, 0),
        ("skipped", 1, 0),
        ("split_dropped", 1, 0),
        ("undated", 1, 0),
    ]
    assert mapping.map_marketing(*inputs).count() == 3


def test_blend_takes_precedence_over_recommended_model_even_when_nan(build):
    def make_ets_row(name, recommended):
        return stat(name, 5.0, model="ETS", recommended_model=recommended)

    rows = [
        stat("A", NAN, model=" blend"),
        make_ets_row("A", True),
        make_ets_row("B", True),
        make_ets_row("C", None),
    ]
    rollup_df = roll_up_stats(build.table("stats_forecast", rows))
    assert collect_sorted_rows(rollup_df, "product_key", "basis", "stats_fcast") == [
        ("A", "blend", 0.0),
        ("B", "recommended", 5.0),
    ]


def test_sums_all_runs_unless_latest_run_only_is_set(build):
    runs = [
        stat(value=1.0, run_id=None),
        stat(value=2.0, run_id=8),
        stat(value=4.0, run_id=7),
    ]
    stats_df = build.table("stats_forecast", runs)
    assert collect_sorted_rows(roll_up_stats(stats_df), "stats_fcast") == [(7.0,)]
    assert collect_sorted_rows(
        roll_up_stats(stats_df, Rules(latest_run_only=True)), "stats_fcast"
    ) == [(2.0,)]


def test_actuals_and_stats_join_on_group_not_sku(build):
    inputs = build.inputs(
        marketing_forecast=[marketing(bu="D200"), marketing(bu="D200", month=MAY)],
        product_catalog=[group(bu="D200"), group("Unplanned", "S9", "D200")],
        actuals_monthly=[
            actual(name, bu="division") for name in (" g1", "S1", "Unplanned")
        ],
        stats_forecast=[stat(bu="Division")],
    )
    may_row, june_row = collect_sorted_rows(
        build_fact(inputs), "month_start", *FACT_AMOUNTS
    )
    assert may_row[1:] == (0.0, 0.0, 10.0, 0.0, 10.0)
    assert june_row[1:] == (12.0, 8.0, 10.0, 4.0, 2.0)


def test_each_group_variant_gets_full_actuals(build):
    inputs = build.inputs(product_catalog=[group(), group(product_family=None)])
    assert collect_sorted_rows(build_fact(inputs), "product_family", "actuals") == [
        ("Family", 12.0),
        (None, 12.0),
    ]
