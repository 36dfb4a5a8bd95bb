"""Test the analyses on small synthetic datasets against hand-calculated values."""

from datetime import datetime

from aftercast.periods import shift_month
from aftercast.queries import analyses, learned
from tests.support import (
    APRIL,
    JUNE,
    MAY,
    NAN,
    actual,
    assert_same_rows,
    cells,
    fed,
    full_year,
    group,
    marketing,
    collect_sorted_rows,
    sheet,
    stat,
)

STATS_WINS = (10.0, 10.0, 20.0)
MARKETING_WINS = (10.0, 20.0, 10.0)
TIE = (10.0, 20.0, 20.0)


def months_ago(months):
    return shift_month(JUNE, -months)


def build_series_tables(build, others=(), **products):
    """Build tables from each product's ``{month: (actuals, stats forecast, marketing forecast)}``."""
    rows = [
        (name, month, *row)
        for name, series in products.items()
        for month, row in series.items()
    ]
    return build.tables(
        product_catalog=[group(name, name) for name in products],
        actuals_monthly=[
            actual(name, actuals, month) for name, month, actuals, _, _ in rows
        ],
        stats_forecast=[
            stat(name, stats_fcast, month) for name, month, _, stats_fcast, _ in rows
        ],
        marketing_forecast=[
            marketing(name, marketing_fcast, month)
            for name, month, _, _, marketing_fcast in rows
        ],
        **dict(others),
    )


def test_history_computes_errors_after_aggregation_for_complete_months_only(
    spark, build
):
    marketing_rows = [
        marketing(quantity=5.0),
        marketing("S2", 17.0),
        marketing(quantity=0.0, month=MAY),
    ]
    tables = build.tables(
        product_catalog=[group(), group(skus="S2", product_family="Other")],
        marketing_forecast=[*marketing_rows, marketing(month=APRIL)],
        stats_forecast=[stat(), stat(month=MAY)],
        actuals_monthly=[actual(month=month) for month in (APRIL, MAY, JUNE)],
    )
    assert collect_sorted_rows(
        analyses.product_history(spark, tables).drop("units", "bu_code")
    ) == [
        ("G1", MAY, 12, 8, 0, 4, 12, ""),
        ("G1", JUNE, 24, 16, 22, 8, 2, "Marketing"),
    ]


def test_rolling_window_counts_calendar_months_not_rows(spark, build):
    series = {
        months_ago(12): (0.0, 7.0, 7.0),
        months_ago(11): (10.0, 14.0, 5.0),
        JUNE: (30.0, 24.0, 35.0),
    }
    rolling_df = analyses.rolling_wape_bias(spark, build_series_tables(build, A=series))
    assert collect_sorted_rows(rolling_df.drop("units", "bu_code", "product")) == [
        (months_ago(12), 1, 0, None, None, None, None),
        (months_ago(11), 2, 10, 1.1, 1.2, 1.1, 0.2),
        (JUNE, 2, 40, 0.25, 0.25, -0.05, 0),
    ]


def test_gap_or_tie_ends_winner_streak(spark, build):
    gap_series = {months_ago(lag): STATS_WINS for lag in (0, 1, 3, 4, 5)}
    tie_series = {
        months_ago(lag): TIE if lag == 4 else MARKETING_WINS for lag in range(7)
    }
    streaks_df = analyses.winner_streaks(
        spark, build_series_tables(build, Gap=gap_series, Tie=tie_series)
    )
    assert collect_sorted_rows(streaks_df.drop("units", "bu_code")) == [
        ("Gap", months_ago(5), months_ago(3), "Stats Model", 3, False),
        ("Tie", months_ago(3), JUNE, "Marketing", 4, True),
    ]


def test_error_pareto_covers_window_and_breaks_ties_by_code_point(spark, build):
    tables = build_series_tables(
        build,
        a={JUNE: (10.0, 12.0, 10.0), months_ago(12): (10.0, 99.0, 99.0)},
        B={JUNE: (10.0, 8.0, 10.0)},
        C={JUNE: (10.0, 11.0, 10.0), months_ago(11): (10.0, 7.0, 10.0)},
    )
    assert collect_sorted_rows(
        analyses.error_pareto(spark, tables).drop("units", "bu_code")
    ) == [
        ("marketing", "B", 0, 1, None, None),
        ("marketing", "C", 0, 2, None, None),
        ("marketing", "a", 0, 3, None, None),
        ("stats_model", "B", 2, 2, 0.25, 0.75),
        ("stats_model", "C", 4, 1, 0.5, 0.5),
        ("stats_model", "a", 2, 3, 0.25, 1),
    ]


def test_forecast_value_added_excludes_products_without_prior_year_actuals(
    spark, build
):
    tables = build_series_tables(
        build,
        Old={JUNE: (8.0, 10.0, 2.0), months_ago(12): (4.0, 1.0, 1.0)},
        New={JUNE: TIE},
    )
    assert collect_sorted_rows(analyses.forecast_value_added(spark, tables)) == [
        (JUNE, "quantity", "D100", 1, 0.5, 0.25, 0.75, 0.25, -0.25)
    ]


def test_restatement_impact_returns_only_changed_rows(spark, build):
    feed_rows = [fed(1, "flipped", 20.0), fed(2, "Moved", 11.0), fed(3, "Same", 10.0)]
    feed_rows.append(fed(4, "Outdated", 99.0, day=1))
    names = ("Flipped", "Moved", "Same", "Outdated", "Undelivered")
    tables = build_series_tables(
        build, {"actuals_feed": feed_rows}, **dict.fromkeys(names, {JUNE: STATS_WINS})
    )
    assert collect_sorted_rows(
        analyses.restatement_impact(spark, tables).drop("units", "bu_code")
    ) == [
        ("Flipped", JUNE, 10, 20, "Stats Model", "Marketing", True),
        ("Moved", JUNE, 10, 11, "Stats Model", "Stats Model", False),
    ]


def test_leaderboard_uses_latest_run_per_model_with_null_run_ids_last(spark, build):
    stats_rows = [
        stat(value=12.0, model="ETS", run_id=None),
        stat(value=6.0, model=" ets"),
        stat(value=9.0, model="ETS"),
        stat(value=NAN, model="ETS", run_id=2),
        stat(value=15.0, model="ARIMA"),
        stat(value=18.0),
        stat(value=1.0, month=MAY),
    ]
    leaderboard_df = analyses.model_leaderboard(
        spark, build.tables(stats_forecast=stats_rows)
    )
    assert collect_sorted_rows(leaderboard_df.drop("product_key", "bu_key")) == [
        ("ARIMA", 1, 12, 3, 0.25, 1),
        ("BLEND", 1, 12, 6, 0.5, 3),
        ("ETS", 1, 12, 3, 0.25, 2),
    ]


def test_run_after_forecast_month_has_negative_horizon(spark, build):
    tables = build.tables(
        forecast_runs=[(1, datetime(2026, 3, 31, 23)), (2, datetime(2026, 7, 1))],
        stats_forecast=[stat(value=6.0), stat(value=18.0), stat(value=3.0, run_id=2)]
        + [stat(value=None), stat(run_id=9), stat(run_id=None)],
    )
    assert collect_sorted_rows(analyses.accuracy_by_horizon(spark, tables)) == [
        ("quantity", "BLEND", -1, 1, 4, 0.75),
        ("quantity", "BLEND", 3, 2, 1, 0.5),
    ]


def test_rerun_overcount_treats_null_run_as_oldest_and_selects_basis_across_runs(
    spark, build
):
    stats_rows = [
        stat(value=1.0, run_id=None),
        stat(value=2.0),
        *[stat(value=4.0, run_id=2)] * 2,
    ]
    stats_rows += [
        stat(value=50.0, model="ETS", recommended_model=True, run_id=3),
        stat("Once"),
    ]
    overcount_df = analyses.stats_rerun_overcount(
        spark, build.tables(stats_forecast=stats_rows)
    )
    assert collect_sorted_rows(overcount_df) == [
        (JUNE, "G1", "D100", "blend", 3, 2, 11, 8, 3)
    ]


def test_year_to_date_totals_reset_in_january(spark, build):
    december = months_ago(6)
    january = months_ago(5)
    february = months_ago(4)
    tables = build.tables(
        marketing_sheet=sheet(1, [*full_year(), cells("Dec", year="FY25")]),
        actuals_monthly=[
            actual(value=18.0, month=december),
            actual(value=9.0, month=january),
        ],
    )
    rows = collect_sorted_rows(
        analyses.budget_forecast_actual(spark, tables).drop("units", "bu_code")
    )
    assert rows[:3] == [
        (december, "Family", 9, 10, 18, 9, 10, 18, 2),
        (january, "Family", 9, 10, 9, 9, 10, 9, 1),
        (february, "Family", 9, 10, 0, 18, 20, 9, 0.5),
    ]


def test_revision_is_compared_with_previous_snapshot_containing_its_key(spark, build):
    extra_lines_by_month = {
        months_ago(3): [cells("Jun", "x", "5")],
        APRIL: [cells("Jun", "X", "5")],
        MAY: [],
        JUNE: [cells("Jun", " X", "3"), cells("Jun", "X", "4")],
    }
    lines = [
        line
        for snapshot_month, extra_lines in extra_lines_by_month.items()
        for line in sheet(
            snapshot_month.month, full_year() + extra_lines, snapshot_month
        )
    ]
    lines += sheet(9, [cells("Jun", "X", "99")], MAY)
    assert collect_sorted_rows(
        analyses.snapshot_revisions(spark, build.tables(marketing_sheet=lines))
    ) == [("D100", "LOC1", "AMERICAS", "X", JUNE, JUNE, APRIL, 1000, 2000, 5, 7)]


def test_blend_weight_is_fitted_on_training_months_only(spark, build):
    series = {
        months_ago(7): (11.0, 14.0, 10.0),
        months_ago(6): (50.0, 0.0, 10.0),
        months_ago(5): (20.0, 20.0, 12.0),
    }
    assert_same_rows(
        learned.learned_blend_weights(
            spark, build_series_tables(build, A=series)
        ).collect(),
        [("quantity", "D100", 0.25, 1, 1, 0.3, 0.0, 0.4)],
    )
