"""Synthetic row factories and result comparison helpers for tests."""

import math
from contextlib import contextmanager
from datetime import date, datetime
from itertools import count
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from aftercast.periods import MONTH_NAMES
from aftercast.plans.routes import read_stored_inputs
from aftercast.sources import FrameTables
from aftercast.sources.schemas import get_schema_ddl
from aftercast.storage.folder import Folder

APRIL, MAY, JUNE = (date(2026, month, 1) for month in (4, 5, 6))
NBSP = "\N{NO-BREAK SPACE}"
NAN = float("nan")
NO_BROADCAST_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
}


def marketing(sku="S1", quantity=10.0, month=JUNE, bu="D100", **others):
    return {
        "bu_code": bu,
        "location_code": "Loc1",
        "geography": "Americas",
        "product_code_raw": sku,
        "forecast_month": month,
        "forecast_dollars": 1000.0,
        "forecast_quantity": quantity,
        **others,
    }


def marketing_pull_row(sku="S1", quantity=10.0, text="2026-06-01", bu="D100"):
    return marketing(quantity=quantity) | {"bu": bu, "product": sku, "date_text": text}


def group(name="G1", skus="S1", bu="D100", units="quantity", **others):
    return {
        "group_key": name,
        "business_unit_code": bu,
        "business_unit_name": "Unit",
        "sku_list": skus,
        "product_family": "Family",
        "marketing_manager": "Manager",
        "salesforce_feature_mode": units,
        **others,
    }


def dimension_row(name="G1", *args, **others):
    return group(name, *args, **others) | {"product_code": name}


def stat(name="G1", value=8.0, month=JUNE, bu="D100", model="BLEND", **others):
    return {
        "product_code": name,
        "bu_code": bu,
        "forecast_month": month,
        "model_type": model,
        "forecast_value": value,
        "recommended_model": False,
        "run_id": 1,
        **others,
    }


def actual(name="G1", value=12.0, month=JUNE, bu="D100", day=2, **others):
    return {
        "product_code": name,
        "bu_code": bu,
        "month_start": month,
        "actuals": value,
        "source_file": "ledger.csv",
        "load_batch_id": f"batch {day}",
        "load_dtm": datetime(2026, 7, day),
        **others,
    }


def fed(row_id, name="G1", value=12.0, text="2026-06-01", bu="D100", day=5):
    keys = {"row_id": row_id, "product": name, "division": bu, "month_text": text}
    return actual(value=value, day=day) | keys


def cells(period, sku="S1", quantity="10", year="FY26", bu="D100", location="Loc1"):
    return [
        year,
        bu,
        location,
        "Americas",
        sku,
        period,
        "900",
        "1000",
        None,
        "9",
        quantity,
    ]


def sheet(sheet_id, lines, snapshot_month=JUNE):
    """Return marketing sheet rows: five title lines followed by ``lines``."""
    return [
        {
            "sheet_id": sheet_id,
            "line_no": line_no,
            "snapshot_month": snapshot_month,
            "cells": line,
        }
        for line_no, line in enumerate([["Title"]] * 5 + lines, start=1)
    ]


def full_year(**overrides):
    return [cells(name, **overrides) for name in MONTH_NAMES]


def numbered(rows):
    return [row | {"row_id": row_id} for row_id, row in enumerate(rows, start=1)]


class DataFrameBuilder:
    """Build DataFrames from dictionaries or tuples."""

    def __init__(self, spark):
        self.spark = spark

    def arrow(self, ddl, rows):
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        records = [
            row if isinstance(row, dict) else dict(zip(schema.names, row))
            for row in rows
        ]
        return pa.Table.from_pylist(records, schema)

    def frame(self, ddl, rows):
        return self.spark.createDataFrame(
            self.arrow(ddl, rows), StructType.fromDDL(ddl)
        )

    def table(self, name, rows):
        return self.frame(get_schema_ddl(name), rows)

    def tables(self, **rows):
        """Build consistent source tables for one product, with per-table overrides from ``rows``."""
        default_rows = {
            "marketing_forecast": [marketing()],
            "marketing_pull": [marketing_pull_row()],
            "marketing_sheet": sheet(1, full_year()),
            "stats_forecast": [stat()],
            "actuals_monthly": [actual()],
            "actuals_feed": [fed(1)],
            "actuals_keyed": [fed(1)],
            "product_catalog": [group()],
            "catalog_master": numbered([group()]),
            "dim_product": [dimension_row()],
            "dim_business_unit": [("D100", "Unit")],
            "sync_exclusions": [],
        }
        dfs = {
            name: self.table(name, table_rows)
            for name, table_rows in (default_rows | rows).items()
        }
        return FrameTables(self.spark, dfs)

    def inputs(self, **rows):
        return read_stored_inputs(self.tables(**rows))


class Stopped(Exception):
    """Raised to simulate a killed job."""


def stop_at_commit(commit_number, after=False):
    """Return a patch that raises ``Stopped`` just before the nth store commit, or just after it."""
    original_create_text = Folder.create_text
    commit_counter = count(1)

    def create_text_or_fail(folder, name, text):
        if next(commit_counter) != commit_number:
            return original_create_text(folder, name, text)
        if after:
            original_create_text(folder, name, text)
        raise Stopped

    return mock.patch.object(Folder, "create_text", create_text_or_fail)


@contextmanager
def settings(spark, changed):
    original_conf = {name: spark.conf.get(name) for name in changed}
    try:
        for name, value in changed.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def count_shuffled_rows(spark, action):
    """Run ``action`` and return the number of shuffle records its jobs write."""
    jvm_context = spark.sparkContext._jsc.sc()

    def create_stage_id_rdd():
        return spark.sparkContext.range(1, numSlices=1).map(
            lambda _: TaskContext.get().stageId()
        )

    first_stage_id = create_stage_id_rdd().first()
    action()
    stage_ids = range(first_stage_id, create_stage_id_rdd().first())
    jvm_context.listenerBus().waitUntilEmpty()
    # Spark evicts skipped stages from the status store first, and those wrote no shuffle records.
    retained_stage_ids = filter(
        spark.sparkContext.statusTracker().getStageInfo, stage_ids
    )
    return sum(
        jvm_context.statusStore().lastStageAttempt(n).shuffleWriteRecords()
        for n in retained_stage_ids
    )


def _row_sort_key(row):
    non_float_key = [
        (value is None, str(value)) for value in row if not isinstance(value, float)
    ]
    return non_float_key, [
        (1, 0) if math.isnan(v) else (0, v) for v in row if isinstance(v, float)
    ]


def collect_sorted_rows(df, *columns):
    """Collect rows as tuples in a deterministic order, nulls last, selecting ``columns`` if given."""
    selected_df = df.select(*columns) if columns else df
    return sorted(map(tuple, selected_df.collect()), key=_row_sort_key)


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(result, expected):
    result, expected = (
        sorted(map(tuple, rows), key=_row_sort_key) for rows in (result, expected)
    )
    for left, right in zip(result, expected):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
    assert len(result) == len(expected)


def run_sql(statement, data_dir):
    """Run a DuckDB statement on the Parquet tables in ``data_dir``; return column names and rows."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.sql(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
        result = connection.sql(statement)
        return result.columns, result.fetchall()


def assert_matches_sql(df, statement, data_dir):
    columns, expected = run_sql(statement, data_dir)
    assert (
        expected
    ), "the statement returns nothing, so the comparison would prove nothing"
    assert df.columns == columns
    assert_same_rows(df.collect(), expected)
