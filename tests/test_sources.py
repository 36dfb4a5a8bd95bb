from datetime import date
from unittest import mock

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrameReader

from aftercast import Period, Rules
from aftercast.errors import InputError, TableNotFoundError
from aftercast.periods import MONTH_NAMES
from aftercast.plans.routes import read_stored_catalog
from aftercast.sources import CatalogTables, FolderTables, JdbcTables, exports, sheets
from aftercast.sources.delimited import read_sheet_exports, read_csv, write_csv
from aftercast.sources.stats_library import StatsLibrary
from tests.support import (
    APRIL,
    JUNE,
    MAY,
    NBSP,
    cells,
    fed,
    full_year,
    group,
    numbered,
    collect_sorted_rows,
    sheet,
    stat,
)


class TestTables:
    def test_selects_and_casts_columns_to_declared_schema(self, spark, build, tmp_path):
        df = build.frame("extra int, BU_NAME string, bu_code int", [(0, "Unit", 7)])
        df.write.orc(str(tmp_path / "dim_business_unit.orc"))
        assert collect_sorted_rows(
            FolderTables(spark, tmp_path).read("dim_business_unit")
        ) == [("7", "Unit")]

    def test_missing_column_error_includes_column_name(self, spark, build, tmp_path):
        pull_df = build.tables().read("marketing_pull").drop("date_text")
        pull_df.write.parquet(str(tmp_path / "marketing_pull.parquet"))
        with pytest.raises(InputError, match="marketing_pull lacks .* date_text"):
            FolderTables(spark, tmp_path).read("marketing_pull")

    def test_missing_table_error_includes_table_name(self, spark, tmp_path):
        for tables in (FolderTables(spark, tmp_path), CatalogTables(spark)):
            with pytest.raises(TableNotFoundError, match="product_catalog"):
                tables.read("product_catalog")

    def test_filters_spark_catalog_views_by_period(self, spark, build):
        build.table(
            "stats_forecast", [stat(), stat(month=MAY)]
        ).createOrReplaceTempView("models")
        tables = CatalogTables(spark, names={"stats_forecast": "models"})
        assert collect_sorted_rows(
            tables.read("stats_forecast", Period.month(MAY)), "forecast_month"
        ) == [(MAY,)]

    def test_jdbc_read_uses_one_partition_per_month(self, spark):
        tables = JdbcTables(
            spark, {"url": "jdbc:example"}, {"actuals_monthly": {"dbtable": "sales"}}
        )
        assert tables.reader_options("actuals_monthly", Period.trailing(JUNE, 3)) == {
            "url": "jdbc:example",
            "dbtable": "sales",
            "partitionColumn": "month_start",
            "lowerBound": "2026-04-01",
            "upperBound": "2026-07-01",
            "numPartitions": "3",
        }

    @pytest.mark.parametrize(
        ("sql_state", "expected"),
        [("42S02", TableNotFoundError), ("08S01", Py4JJavaError)],
    )
    def test_distinguishes_connection_failure_from_missing_table(
        self, spark, sql_state, expected
    ):
        java = spark._jvm.java
        cause = java.lang.RuntimeException(
            "failed", java.sql.SQLException("made up", sql_state)
        )
        load_error = Py4JJavaError("load failed", cause)
        with mock.patch.object(DataFrameReader, "load", side_effect=load_error):
            with pytest.raises(expected):
                JdbcTables(spark, {"url": "jdbc:example"}).read("product_catalog")

    def test_falls_back_to_dimensions_only_when_catalog_is_missing(self, build):
        tables = build.tables(product_catalog=[group("Preferred")])
        assert collect_sorted_rows(read_stored_catalog(tables), "group_key") == [
            ("Preferred",)
        ]
        assert collect_sorted_rows(
            read_stored_catalog(tables.replacing(product_catalog=None)), "group_key"
        ) == [("G1",)]
        assert read_stored_catalog(build.tables(product_catalog=[])).isEmpty()
        invalid_tables = tables.replacing(
            product_catalog=tables.read("product_catalog").drop("sku_list")
        )
        with pytest.raises(InputError, match="sku_list"):
            read_stored_catalog(invalid_tables)


class TestDelimitedFiles:
    def test_csv_round_trip_preserves_edge_case_codes(self, spark, build, tmp_path):
        codes = [
            None,
            "",
            " ",
            "007",
            f" a{NBSP}",
            'a,"b"',
            "a\nb",
            "a\r\nb",
            "\\N",
            "S|" * 9000,
        ]
        master_df = build.table(
            "catalog_master", numbered([group(code, code) for code in codes])
        )
        write_csv(master_df.repartition(3), str(tmp_path / "catalog_master.csv"))
        assert collect_sorted_rows(
            FolderTables(spark, tmp_path).read("catalog_master")
        ) == collect_sorted_rows(master_df)

    def test_maps_csv_columns_by_header(self, spark, tmp_path):
        csv_path = tmp_path / "units.csv"
        csv_path.write_bytes(
            "bu_name,remark,bu_code\r\nUnit,new,050\r\n".encode("utf-8-sig")
        )
        assert collect_sorted_rows(
            read_csv(spark, str(csv_path), "dim_business_unit")
        ) == [("050", "Unit")]
        with pytest.raises(InputError, match="product_code, note"):
            read_csv(spark, str(csv_path), "sync_exclusions")

    def test_reads_sheet_exports_as_one_row_per_csv_record(self, spark, tmp_path):
        text = 'Plan\r\n\r\n"two\nlines",x\r\nFY25,D100,Loc1,Americas,"S,1",Feb,1,2,,3,4\r\n'
        for name in ("a.csv", "b.csv"):
            (tmp_path / name).write_bytes(text.encode("utf-8-sig"))
        lines_df = read_sheet_exports(spark, str(tmp_path), JUNE)
        line_summaries = collect_sorted_rows(
            lines_df.selectExpr("line_no", "get(cells, 0)", "size(cells)").distinct()
        )
        assert line_summaries == [
            (1, "Plan", 1),
            (2, None, 0),
            (3, "two\nlines", 2),
            (4, "FY25", 11),
        ]
        parsed_df = sheets.parse_sheets(lines_df, Rules(sheet_start_line=4))
        assert len({row.sheet_id for row in parsed_df.collect()}) == 2
        assert set(
            collect_sorted_rows(
                parsed_df, "product_code_raw", "forecast_month", *sheets.AMOUNT_COLUMNS
            )
        ) == {("S,1", date(2025, 2, 1), 2.0, 4.0, 1.0, 3.0)}

    @pytest.mark.parametrize(
        "ending, status", [(",,", "ok"), (",,,x", "ok"), (",", "too_narrow")]
    )
    def test_column_count_includes_trailing_empty_cells_and_ignores_quoted_commas(
        self, spark, tmp_path, ending, status
    ):
        lines = (
            f'FY26,D1,6" pipe,,"S"",1",{month},1,2,{ending}' for month in MONTH_NAMES
        )
        (tmp_path / "plan.csv").write_text("\n".join(lines))
        lines_df = read_sheet_exports(spark, str(tmp_path), JUNE)
        status_df = sheets.validate_sheets(lines_df, Rules(sheet_start_line=1))
        assert collect_sorted_rows(status_df, "status", "parsed_rows") == [(status, 12)]


class TestSheets:
    def test_parses_only_month_rows_from_start_line(self, build):
        # Synthetic bad data: a subtotal, an empty line, a truncated line and a non-numeric amount.
        bad_lines = [
            cells("Qtr1"),
            [],
            cells("feb")[:6],
            cells("Mar", " S1 ", "#Missing"),
        ]
        lines_df = build.table("marketing_sheet", sheet(1, [cells("Jan"), *bad_lines]))
        parsed_df = sheets.parse_sheets(lines_df, Rules(sheet_start_line=7))
        assert collect_sorted_rows(
            parsed_df, "forecast_month", "product_code_raw", *sheets.AMOUNT_COLUMNS[:2]
        ) == [
            (date(2026, 2, 1), "S1", None, None),
            (date(2026, 3, 1), "S1", 1000.0, None),
        ]

    def test_reports_first_validation_failure_per_sheet(self, build):
        contents = [
            [],
            [cells("Jan")[:10]],
            [cells("Year")],
            full_year()[1:],
            full_year(bu="d1"),
        ]
        lines = [
            line
            for sheet_id, content in enumerate(contents)
            for line in sheet(sheet_id, content)
        ]
        status_df = sheets.validate_sheets(build.table("marketing_sheet", lines))
        assert collect_sorted_rows(
            status_df, "sheet_id", "status", "parsed_rows", "months", "bu_codes"
        ) == [
            (0, "no_data", 0, "", ""),
            (1, "too_narrow", 1, "1", "D100"),
            (2, "no_month_rows", 0, "", ""),
            (3, "missing_months", 11, "2,3,4,5,6,7,8,9,10,11,12", "D100"),
            (4, "ok", 12, "1,2,3,4,5,6,7,8,9,10,11,12", "D1"),
        ]

    def test_selects_latest_valid_snapshot_per_key(self, build):
        lines = [
            *sheet(1, full_year(location=None) + full_year(sku="S2"), APRIL),
            *sheet(2, full_year(sku="s1", location=None, quantity=None) * 2, MAY),
            *sheet(3, [cells("Jun", location=None)], JUNE),
        ]
        forecast = sheets.read_forecast(
            build.table("marketing_sheet", lines), period=Period.month(JUNE)
        )
        assert collect_sorted_rows(forecast.rows, "sheet_id", "product_code_raw") == [
            (1, "S2"),
            (2, "s1"),
            (2, "s1"),
        ]


def test_deduplicates_actuals_to_last_row_of_latest_delivery(build):
    rows = [
        fed(9, value=1.0, day=1),
        fed(2, " g1", 2.0),
        fed(3, value=None, text="2026-06-20"),
    ]
    feed_df = build.table("actuals_feed", [*rows, fed(4, None), fed(5, text="soon")])
    latest_df = exports.get_latest_actuals(feed_df)
    assert collect_sorted_rows(latest_df, "product_code", "month_start", "actuals") == [
        ("G1", JUNE, None)
    ]
    rejected_df = exports.rejected_actuals(feed_df)
    assert collect_sorted_rows(rejected_df, "row_id", "reason") == [
        (4, "null_key"),
        (5, "unreadable_month"),
    ]


def test_stats_library_writes_and_reads_forecasts_by_month(spark, build, tmp_path):
    library = StatsLibrary(spark, tmp_path)
    stats_df = build.table(
        "stats_forecast", [stat(), stat(), stat(month=MAY), stat(month=None)]
    )
    library.write(stats_df)
    library.write(stats_df)
    assert collect_sorted_rows(library.inventory(), "folder_name", "row_count") == [
        ("stats_model_forecasts_2026-Jun", 2),
        ("stats_model_forecasts_2026-May", 1),
        ("undated", 1),
    ]
    assert ["2026-May" in file for file in library.read_month(MAY).inputFiles()] == [
        True
    ]
    with pytest.raises(InputError, match="2026-Apr"):
        library.read_month(APRIL)
    external_df = build.table("stats_forecast", [stat(month=APRIL)])
    external_df.write.parquet(str(tmp_path / "stats_model_forecasts_2026-Apr"))
    assert collect_sorted_rows(library.read_month(APRIL)) == collect_sorted_rows(
        external_df
    )
    library.write(external_df)
    with pytest.raises(InputError, match="also filed"):
        library.read_month(APRIL)
