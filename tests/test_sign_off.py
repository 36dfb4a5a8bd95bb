"""Tests for monthly close sign-off and the cutover evidence for retiring the file route."""

import pytest

from aftercast import Rules
from aftercast.errors import InputError
from aftercast.plans.close_signoff import run_close_signoff
from aftercast.plans.cutover import run_cutover_evidence
from aftercast.plans.dual_run import run_comparison
from aftercast.plans.loads import load_actuals
from aftercast.plans.monthly_close import CloseOptions, run_monthly_close
from aftercast.plans.outputs import Outputs
from aftercast.plans.warehouse import Warehouse
from aftercast.sources.stats_library import StatsLibrary
from tests.support import (
    APRIL,
    JUNE,
    MAY,
    actual,
    fed,
    marketing,
    marketing_pull_row,
    collect_sorted_rows,
    stat,
)


@pytest.fixture
def library(spark, tmp_path):
    return StatsLibrary(spark, tmp_path / "library")


def test_signoff_evaluates_close_as_published(spark, build, tmp_path, library):
    tables = build.tables(
        marketing_pull=[marketing_pull_row(quantity=12.0, text="2026-05-01")],
        stats_forecast=[
            stat(value=99.0, month=MAY),
            stat(value=30.0, month=MAY, run_id=2),
        ],
        actuals_feed=[fed(1, value=30.0, text="2026-05-01")],
    )
    close_dir = tmp_path / "close"
    output_dir = tmp_path / "out"
    warehouse_dir = tmp_path / "warehouse"
    with pytest.raises(InputError, match="no finished close of 2026-05"):
        run_close_signoff(tables, close_dir, output_dir, library, MAY)
    options = CloseOptions(MAY, quality_mode="off", window_months=2)
    run_monthly_close(
        Warehouse(tables, warehouse_dir),
        close_dir,
        options,
        Rules(latest_run_only=True),
    )
    with pytest.raises(InputError, match="stats_model_forecasts_2026-May"):
        run_close_signoff(tables, close_dir, output_dir, library, MAY)
    library.write(tables.read("stats_forecast"))
    restated_tables = build.tables(
        actuals_feed=[fed(2, value=500.0, text="2026-05-01")]
    )
    load_actuals(Warehouse(restated_tables, warehouse_dir))
    paths_before = sorted([*close_dir.rglob("*"), *warehouse_dir.rglob("*")])

    strict_df = run_close_signoff(tables, close_dir, output_dir, library, MAY)
    assert collect_sorted_rows(strict_df.filter("status != 'passed'")) == [
        ("trend_check", "rolling_window_completeness", 1, "review"),
        ("trend_check", "source_coverage_by_month", 1, "blocking"),
        ("variance", "family", 1, "review"),
        ("variance", "family_wape", 1, "review"),
        ("variance", "manager", 2, "review"),
        ("variance", "product", 1, "review"),
        ("variance", "totals", 4, "review"),
    ]
    lenient_df = run_close_signoff(
        tables, close_dir, output_dir, library, MAY, tolerance=0.6
    )
    assert (
        collect_sorted_rows(lenient_df.filter("control = 'variance'"), "status")
        == [("passed",)] * 5
    )

    signoff_store = Outputs(spark, output_dir).sign_offs()
    assert {
        name: signoff_store.read(name).count() for name in signoff_store.tables()
    } == {
        "checklist": 28,
        "fact_comparison": 1,
        "material_variances": 0,
        "tie_out": 8,
        "variance_bridge": 8,
    }
    fact_comparison_df = signoff_store.read("fact_comparison")
    assert collect_sorted_rows(
        fact_comparison_df, "actuals_source", "stats_fcast_source"
    ) == [(30.0, 30.0)]
    assert sorted([*close_dir.rglob("*"), *warehouse_dir.rglob("*")]) == paths_before


def test_cutover_evidence_flags_months_without_stats_folder(
    spark, build, tmp_path, library
):
    months = (APRIL, MAY, JUNE)
    tables = build.tables(
        marketing_pull=[marketing_pull_row(text=month.isoformat()) for month in months],
        marketing_forecast=[marketing(quantity=11.0)],
        actuals_monthly=[actual(), actual(month=MAY)],
    )
    library.write(build.table("stats_forecast", [stat(month=APRIL), stat()]))
    evidence_df = run_cutover_evidence(tables, tmp_path, library)
    missing_stats_result = ("no_stats_file", None, None, None, None)
    assert collect_sorted_rows(
        evidence_df.filter("dashboard = 'totals'").drop("dashboard")
    ) == [
        (APRIL, "db", "compared", 0, 0, 4, 4),
        (APRIL, "sheet", "compared", 4, 0, 0, 0),
        (MAY, "db", *missing_stats_result),
        (MAY, "sheet", *missing_stats_result),
        (JUNE, "db", "compared", 4, 0, 0, 4),
        (JUNE, "sheet", "compared", 4, 0, 0, 0),
    ]
    outputs = Outputs(spark, tmp_path)
    store = outputs.cutover()
    assert (
        store.parts("dashboard_product")
        == store.parts("summary")
        == ["2026-04", "2026-06"]
    )
    run_comparison(tables, tmp_path, JUNE, stats_library=library)
    june_totals_df = (
        store.read("dashboard_totals", ["2026-06"])
        .filter("source = 'db'")
        .drop("source")
    )
    assert collect_sorted_rows(june_totals_df) == collect_sorted_rows(
        outputs.comparison("db", "files").read("dashboard_totals")
    )

    april_files = store.read("evidence", ["2026-04"]).inputFiles()
    rerun_df = run_cutover_evidence(
        tables, tmp_path, StatsLibrary(spark, tmp_path / "none"), [JUNE]
    )
    assert (
        collect_sorted_rows(rerun_df, "month_start", "status")
        == [(JUNE, "no_stats_file")] * 10
    )
    assert store.parts("dashboard_product") == store.parts("summary") == ["2026-04"]
    assert store.read("evidence").count() == 30
    assert store.read("evidence", ["2026-04"]).inputFiles() == april_files
