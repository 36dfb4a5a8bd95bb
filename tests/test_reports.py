"""Tests for the jobs that publish reports."""

import json
from datetime import date

import pytest

from aftercast.errors import InputError, QualityGateError
from aftercast.operators.dashboards import DASHBOARDS
from aftercast.plans.backfill import run_backfill
from aftercast.plans.dual_run import run_comparison
from aftercast.plans.monthly_close import CloseOptions, run_monthly_close
from aftercast.plans.monthly_report import run_file_report, run_monthly_report
from aftercast.plans.outputs import Outputs
from aftercast.plans.tie_out import run_tie_out
from aftercast.plans.trend_report import run_trend_report
from aftercast.plans.warehouse import Warehouse
from aftercast.sources.stats_library import StatsLibrary
from tests.support import (
    APRIL,
    JUNE,
    MAY,
    Stopped,
    actual,
    cells,
    fed,
    full_year,
    group,
    marketing,
    numbered,
    marketing_pull_row,
    collect_sorted_rows,
    sheet,
    stat,
    stop_at_commit,
)

DASHBOARD_TABLES = [f"dashboard_{dashboard.name}" for dashboard in DASHBOARDS]


@pytest.fixture
def outputs(spark, tmp_path):
    return Outputs(spark, tmp_path)


class TestMonthlyReport:
    def test_rerun_overwrites_only_target_month(self, build, tmp_path, outputs):
        tables = build.tables(
            marketing_forecast=[marketing(), marketing("New"), marketing(month=MAY)]
        )
        run_monthly_report(tables, tmp_path, "2026-05", quality_mode="off")
        run_monthly_report(tables, tmp_path, "2026-06")
        report_store = outputs.reports()
        assert report_store.read("marketing_skipped").count() == 1

        run_monthly_report(
            build.tables(marketing_forecast=[marketing(quantity=24.0)]), tmp_path, JUNE
        )
        assert collect_sorted_rows(
            report_store.read("fact"), "month_start", "marketing_fcast"
        ) == [(MAY, 10), (JUNE, 24)]
        assert collect_sorted_rows(
            report_store.read("layout_product", ["2026-06"]), "marketing", "row_no"
        ) == [(0.5, 1)]
        assert report_store.read("marketing_skipped").isEmpty()
        assert set(report_store.tables()) == {
            *DASHBOARD_TABLES,
            *(f"layout_{dashboard.name}" for dashboard in DASHBOARDS),
            *(f"{feed}_rollup" for feed in ("marketing", "actuals", "stats")),
            *("fact", "marketing_skipped", "marketing_mapped", "catalog_lookup"),
        }

    def test_quality_gate_failure_writes_log_but_no_report(
        self, build, tmp_path, outputs
    ):
        tables = build.tables(
            marketing_sheet=[*sheet(1, full_year()), *sheet(2, [])],
            actuals_feed=[fed(1, text="?")],
        )
        with pytest.raises(QualityGateError, match="actuals_key_nulls"):
            run_monthly_report(tables, tmp_path, JUNE, "sheet")
        quality_store = outputs.quality()
        assert collect_sorted_rows(
            quality_store.read("sheet_checks"), "checks_total", "critical_failed"
        ) == [(13, 1)]
        assert collect_sorted_rows(
            quality_store.read("rejected_sheets"), "sheet_id", "status"
        ) == [(2, "no_data")]
        assert not (tmp_path / "reports").exists()

    @pytest.mark.parametrize(
        "bad", [{"month": "June"}, {"source": "excel"}, {"quality_mode": "lax"}]
    )
    def test_rejects_invalid_parameters_before_writing(self, build, tmp_path, bad):
        with pytest.raises(ValueError, match="must be"):
            run_monthly_report(build.tables(), tmp_path, **bad)
        assert not any(tmp_path.iterdir())

    def test_file_route_requires_model_forecasts_for_month(
        self, spark, build, tmp_path
    ):
        with pytest.raises(InputError, match="no model forecasts for 2026-05"):
            run_file_report(build.tables(), tmp_path, MAY)
        with pytest.raises(InputError, match="stats_model_forecasts_2026-Jun"):
            run_file_report(
                build.tables(),
                tmp_path,
                JUNE,
                stats_library=StatsLibrary(spark, tmp_path),
            )

    def test_sheet_route_reads_monthly_stats_folder_or_raises(
        self, spark, build, tmp_path
    ):
        library = StatsLibrary(spark, tmp_path / "library")
        library.write(build.table("stats_forecast", [stat(value=48.0, month=MAY)]))
        tables = build.tables(actuals_feed=[fed(1, text="2026-05-01")])
        dashboards_df = run_monthly_report(
            tables, tmp_path, MAY, "sheet", stats_library=library
        )
        assert collect_sorted_rows(
            dashboards_df.filter("dashboard = 'product'"), "stats_model"
        ) == [(0.25,)]
        with pytest.raises(InputError, match="2026-Jun"):
            run_monthly_report(
                tables, tmp_path, JUNE, "sheet", "off", stats_library=library
            )

    def test_log_records_fallback_catalog(self, build, tmp_path, outputs):
        tables = build.tables(stats_forecast=[]).replacing(product_catalog=None)
        with pytest.raises(QualityGateError):
            run_monthly_report(tables, tmp_path, JUNE)
        assert collect_sorted_rows(outputs.quality().read("db_checks"), "catalog") == [
            ("dim_product",)
        ]


class TestComparison:
    def test_raises_when_baseline_has_no_model_forecasts(self, spark, build, tmp_path):
        with pytest.raises(InputError, match="no model forecasts for 2026-05"):
            run_comparison(build.tables(), tmp_path, MAY)
        empty_library = StatsLibrary(spark, tmp_path)
        with pytest.raises(InputError, match="stats_model_forecasts_2026-Jun"):
            run_comparison(build.tables(), tmp_path, JUNE, stats_library=empty_library)
        assert not any(tmp_path.iterdir())

    @pytest.mark.parametrize("baseline", ["none", "db"])
    def test_skipped_when_baseline_is_none_or_same_as_source(
        self, build, tmp_path, baseline
    ):
        assert run_comparison(build.tables(), tmp_path, JUNE, "db", baseline) is None
        assert not any(tmp_path.iterdir())

    def test_writes_one_table_per_dashboard(self, build, tmp_path, outputs):
        run_comparison(
            build.tables(marketing_pull=[marketing_pull_row(quantity=60.0)]),
            tmp_path,
            JUNE,
        )
        store = outputs.comparison("db", "files")
        assert set(store.tables()) == {*DASHBOARD_TABLES, "summary"}
        assert collect_sorted_rows(
            store.read("dashboard_product"), "product", "marketing_delta"
        ) == [("G1", 1.0)]
        assert collect_sorted_rows(store.read("summary")) == [
            (JUNE, "db", "files", 9, 0, 0.0, pytest.approx(23 / 6))
        ]


class TestTrendReport:
    def test_critical_check_failure_raises_after_writing_outputs(
        self, build, tmp_path, outputs
    ):
        tables = build.tables(marketing_forecast=[marketing(), marketing(month=MAY)])
        with pytest.raises(QualityGateError, match="source_coverage_by_month"):
            run_trend_report(tables, tmp_path, JUNE, window_months=2, top_n=3)
        trend_store = outputs.trend()
        assert {
            name: trend_store.read(name).count() for name in trend_store.tables()
        } == {
            "trend": 8,
            "executive": 1,
            "by_bu": 1,
            "by_family": 1,
            "top_products": 1,
            "source_coverage": 2,
            "checks": 5,
        }
        (log_file,) = tmp_path.glob("quality/trend_checks/*/*/*.json")
        log = json.loads(log_file.read_text())
        assert (log["window_start"], log["window_months"], log["top_n"]) == (
            "2026-05-01",
            2,
            3,
        )
        assert [month["stats_rows"] for month in log["source_counts"]] == [0, 1]

    def test_raises_when_window_has_no_complete_month(self, build, tmp_path, outputs):
        with pytest.raises(InputError, match="no month from 2025-07 to 2026-06"):
            run_trend_report(
                build.tables(stats_forecast=[]), tmp_path, JUNE, quality_mode="off"
            )
        assert outputs.trend().tables() == []


def test_backfill_resumes_and_blocks_months_failing_quality_checks(
    build, tmp_path, outputs
):
    def build_tables(invalid_month):
        months = (APRIL, MAY, JUNE)
        return build.tables(
            marketing_forecast=[
                marketing(sku, month=m) for m in months for sku in ("S1", "New")
            ],
            stats_forecast=[stat(month=m) for m in months],
            actuals_monthly=[
                actual(None if m == invalid_month else "G1", month=m) for m in months
            ],
        )

    published = ("published", 0, 1, 1, 9)
    blocked = ("blocked", 1, 0, 0, 0)
    with stop_at_commit(3), pytest.raises(Stopped):
        run_backfill(build_tables(invalid_month=MAY), tmp_path, months_per_commit=1)
    history_store = outputs.history()
    assert history_store.parts("fact") == ["2026-04"]
    april_files = history_store.read("fact").inputFiles()

    resumed_df = run_backfill(build_tables(invalid_month=MAY), tmp_path)
    assert collect_sorted_rows(resumed_df) == [
        (APRIL, *published),
        (MAY, *blocked),
        (JUNE, *published),
    ]
    assert history_store.read("fact", ["2026-04"]).inputFiles() == april_files
    assert len(outputs.quality().parts("history_checks")) == 3

    republished_df = run_backfill(
        build_tables(invalid_month=JUNE), tmp_path, republish=True
    )
    assert history_store.read("fact", ["2026-04"]).inputFiles() != april_files
    assert collect_sorted_rows(republished_df) == [
        (APRIL, *published),
        (MAY, *published),
        (JUNE, *blocked),
    ]


class TestMonthlyClose:
    def test_interrupted_close_completes_on_rerun(
        self, spark, build, tmp_path, outputs
    ):
        tables = build.tables(
            actuals_feed=[fed(1, value=30.0)],
            marketing_sheet=sheet(1, full_year(sku="S2", quantity="60")),
            catalog_master=numbered([group(skus="S2")]),
        )
        warehouse = Warehouse(tables, tmp_path / "w")
        options = CloseOptions(JUNE, window_months=1)
        with stop_at_commit(4), pytest.raises(Stopped):
            run_monthly_close(warehouse, tmp_path, options)
        assert outputs.reports().tables() == outputs.trend().tables() == []
        with pytest.raises(InputError, match="publish both"):
            run_tie_out(spark, tmp_path, JUNE)

        result = run_monthly_close(warehouse, tmp_path, options)
        total_df = result.trend.filter("view_level = 'total'")
        assert collect_sorted_rows(
            total_df, "model_side", "actuals_sum", "forecast_sum"
        ) == [
            ("marketing", 30.0, 60.0),
            ("stats_model", 30.0, 8.0),
        ]
        assert set(collect_sorted_rows(result.comparison, "presence")) == {
            ("left_only",)
        }
        assert (
            collect_sorted_rows(
                run_tie_out(spark, tmp_path, JUNE), "agreeing_rows", "tied_out"
            )
            == [(1, True)] * 8
        )

    def test_december_close_preserves_forecast_for_closed_year(self, build, tmp_path):
        prior_year_months = [date(2025, month, 1) for month in (3, 12)]
        tables = build.tables(
            marketing_forecast=[
                marketing(quantity=4.0, month=month) for month in prior_year_months
            ],
            marketing_sheet=sheet(
                1, [*full_year(), cells("Dec", "Stray", year="FY25")]
            ),
            actuals_monthly=[actual(month=prior_year_months[-1])],
        )
        warehouse = Warehouse(tables, tmp_path / "w")
        options = CloseOptions("2025-12", "none", "off", skip_trend=True)
        dashboards_df = run_monthly_close(warehouse, tmp_path, options).dashboards
        assert collect_sorted_rows(
            dashboards_df.filter("dashboard = 'product'"), "marketing"
        ) == [(3.0,)]
        prior_year_forecast_df = warehouse.read("marketing_forecast").filter(
            "year(forecast_month) = 2025"
        )
        assert collect_sorted_rows(prior_year_forecast_df) == collect_sorted_rows(
            tables.read("marketing_forecast")
        )

    def test_invalid_sheets_raise_before_any_load(self, build, tmp_path):
        warehouse = Warehouse(
            build.tables(marketing_sheet=sheet(1, [cells("Jun")])), tmp_path / "w"
        )
        with pytest.raises(InputError, match="missing_months"):
            run_monthly_close(warehouse, tmp_path, CloseOptions(JUNE))
        assert not any(tmp_path.iterdir())

    def test_quality_gate_failure_stops_downstream_steps(self, build, tmp_path):
        warehouse = Warehouse(build.tables(stats_forecast=[]), tmp_path / "w")
        skip_flags = {
            f"skip_{source}_load": True
            for source in ("actuals", "marketing", "catalog")
        }
        with pytest.raises(QualityGateError):
            run_monthly_close(warehouse, tmp_path, CloseOptions(JUNE, **skip_flags))
        assert [folder.name for folder in tmp_path.iterdir()] == ["quality"]

    @pytest.mark.parametrize(
        "bad",
        [
            {"baseline": "?"},
            {"window_months": 0},
            {"top_n": 0},
            {"snapshot_month": "now"},
        ],
    )
    def test_rejects_invalid_options(self, bad):
        with pytest.raises(ValueError):
            CloseOptions(**bad)
