import csv
import json

import pyarrow.parquet as pq
import pytest

from aftercast.cli import main
from aftercast.plans.outputs import Outputs
from aftercast.sources.schemas import SCHEMAS
from aftercast.sources.stats_library import StatsLibrary
from aftercast.storage import Store
from tests.support import MAY, fed, full_year, marketing, collect_sorted_rows, stat


def write_tables(tables, folder):
    for table in SCHEMAS:
        pq.write_table(tables.read(table).toArrow(), folder / f"{table}.parquet")
    return folder


@pytest.fixture(scope="module")
def data(build, tmp_path_factory):
    return write_tables(
        build.tables(forecast_runs=[]), tmp_path_factory.mktemp("tables")
    )


def run(*args):
    return main([str(arg) for arg in args])


def test_close_from_csv_sheets_is_signed_off_and_exported(spark, build, data, tmp_path):
    output_dir = tmp_path / "out"
    sheet_file = tmp_path / "plan.csv"
    with sheet_file.open("w", newline="") as file:
        csv.writer(file).writerows([["Title"], *full_year(quantity="48")])
    common_args = ("--output", output_dir, "--month", "2026-06")
    sheet_args = ("--sheet-files", sheet_file, "--start-line", 2)
    options = (
        "--warehouse",
        tmp_path / "warehouse",
        "--window-months",
        1,
        "--baseline",
        "none",
    )

    assert run("close", "--data", data, *common_args, *sheet_args, *options) == 0
    assert run("tie-out", *common_args) == 0
    library_args = ("--data", data, "--stats-library", tmp_path / "library")
    assert run("sign-off", *library_args, *common_args) == 1
    StatsLibrary(spark, tmp_path / "library").write(
        build.table("stats_forecast", [stat()])
    )
    assert run("sign-off", *library_args, *common_args) == 0
    assert run("cutover", *library_args, "--output", output_dir) == 0
    assert (
        run(
            "export",
            output_dir / "reports",
            "layout_product",
            "--output",
            tmp_path / "csv",
        )
        == 0
    )
    (exported_file,) = (tmp_path / "csv").glob("*.csv")
    (row,) = csv.DictReader(exported_file.read_text().splitlines())
    assert (row["product"], row["marketing"], row["winner"]) == (
        "G1",
        "0.25",
        "Stats Model",
    )


def test_failed_job_exits_with_code_one_and_uses_rules_file(
    spark, data, tmp_path, caplog
):
    rules_file = tmp_path / "rules.json"
    rules_file.write_text(json.dumps({"sheet_start_line": 7}))
    args = (
        "report",
        "--data",
        data,
        "--output",
        tmp_path,
        "--month",
        "2026-06",
        "--source",
        "sheet",
    )
    assert run(*args, "--rules", rules_file) == 1
    assert "critical checks failed for 2026-06: marketing_rows_present" in caplog.text
    rejected_df = Store(spark, tmp_path / "quality").read("rejected_sheets")
    assert collect_sorted_rows(rejected_df, "status") == [("missing_months",)]


def test_query_does_not_overwrite_existing_output(data, tmp_path):
    args = ("query", "actuals_rollup", "--data", data, "--output", tmp_path / "result")
    assert (run(*args), run(*args)) == (0, 1)
    assert pq.read_table(tmp_path / "result")["actuals"].to_pylist() == [12.0]


def test_query_uses_month_rules_and_warehouse_and_persists_tables(
    spark, build, tmp_path
):
    tables = build.tables(
        forecast_runs=[],
        marketing_forecast=[marketing(month=MAY, geography="EMEA")],
        stats_forecast=[stat(month=MAY)],
        actuals_feed=[fed(1, value=30.0, text="2026-05-01")],
    )
    (tmp_path / "rules.json").write_text(json.dumps({"region": "EMEA"}))
    input_args = (
        "--data",
        write_tables(tables, tmp_path),
        "--warehouse",
        tmp_path / "warehouse",
    )
    options = ("--month", "2026-05", "--rules", tmp_path / "rules.json")
    options += ("--output", tmp_path / "result")
    assert run("load-actuals", *input_args) == 0
    assert run("query", "winner_streaks", *input_args, *options) == 1
    assert run("query", "dual_run_db_vs_files", *input_args, *options) == 0
    published = Outputs(spark, tmp_path / "result_published").comparison("db", "files")
    comparison_df = published.read("dashboard_product")
    assert collect_sorted_rows(comparison_df, "month_start", "marketing_source") == [
        (MAY, 3.0)
    ]


def test_dry_run_writes_nothing(data, tmp_path):
    assert (
        run("load-marketing", "--data", data, "--warehouse", tmp_path, "--dry-run") == 0
    )
    assert not any(tmp_path.iterdir())


@pytest.mark.parametrize(
    "bad", [("--month", "June"), ("--window-months", 0), ("--quality-mode", "?")]
)
def test_rejects_invalid_arguments(data, tmp_path, bad):
    with pytest.raises(SystemExit) as exc_info:
        run("trend", "--data", data, "--output", tmp_path, *bad)
    assert exc_info.value.code == 2
