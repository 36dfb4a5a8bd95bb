"""Schema definitions for all input tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from aftercast.errors import InputError

_CATALOG = {
    "group_key": "string",
    "business_unit_code": "string",
    "business_unit_name": "string",
    "sku_list": "string",
    "product_family": "string",
    "marketing_manager": "string",
    "salesforce_feature_mode": "string",
}
_ACTUALS_VALUES = {
    "actuals": "double",
    "bookings": "double",
    "source_file": "string",
    "load_batch_id": "string",
    "load_dtm": "timestamp_ntz",
}
_ACTUALS_FILE = {
    "row_id": "bigint",
    "product": "string",
    "division": "string",
    "month_text": "string",
    **_ACTUALS_VALUES,
}

SCHEMAS: dict[str, dict[str, str]] = {
    "marketing_forecast": {
        "bu_code": "string",
        "location_code": "string",
        "geography": "string",
        "product_code_raw": "string",
        "forecast_month": "date",
        "forecast_dollars": "double",
        "forecast_quantity": "double",
    },
    "marketing_sheet": {
        "sheet_id": "bigint",
        "line_no": "bigint",
        "snapshot_month": "date",
        "cells": "array<string>",
    },
    "marketing_pull": {
        "bu": "string",
        "location_code": "string",
        "geography": "string",
        "product": "string",
        "date_text": "string",
        "forecast_dollars": "double",
        "forecast_quantity": "double",
    },
    "stats_forecast": {
        "product_code": "string",
        "bu_code": "string",
        "forecast_month": "date",
        "model_type": "string",
        "forecast_value": "double",
        "recommended_model": "boolean",
        "run_id": "bigint",
    },
    "forecast_runs": {"run_id": "bigint", "run_dtm": "timestamp_ntz"},
    "actuals_monthly": {
        "product_code": "string",
        "bu_code": "string",
        "month_start": "date",
        **_ACTUALS_VALUES,
    },
    "actuals_feed": _ACTUALS_FILE,
    "actuals_keyed": _ACTUALS_FILE,
    "product_catalog": _CATALOG,
    "catalog_master": {"row_id": "bigint", **_CATALOG},
    "dim_product": {
        "product_code": "string",
        "business_unit_code": "string",
        "product_family": "string",
        "marketing_manager": "string",
        "salesforce_feature_mode": "string",
        "sku_list": "string",
        "updated_at_utc": "timestamp_ntz",
    },
    "dim_business_unit": {"bu_code": "string", "bu_name": "string"},
    "sync_exclusions": {"product_code": "string", "note": "string"},
}

# Maps each of the three monthly feeds to its stored table.
FEED_TABLES = {
    "marketing": "marketing_forecast",
    "stats": "stats_forecast",
    "actuals": "actuals_monthly",
}
# The date column used to filter each monthly table by period.
DATE_COLUMNS = {
    "marketing_forecast": "forecast_month",
    "stats_forecast": "forecast_month",
    "actuals_monthly": "month_start",
}


def get_column_names(table: str) -> list[str]:
    return list(SCHEMAS[table])


def get_schema_ddl(table: str) -> str:
    """Return the table's schema as a DDL string for ``spark.read.schema``."""
    return ", ".join(f"{name} {dtype}" for name, dtype in SCHEMAS[table].items())


def require_columns(table: str, columns: Iterable[str]) -> None:
    """Raise ``InputError`` listing any declared columns that are missing from ``columns``."""
    actual_columns = {name.lower() for name in columns}
    missing_columns = [name for name in SCHEMAS[table] if name not in actual_columns]
    if missing_columns:
        raise InputError(f"{table} lacks the column(s) {', '.join(missing_columns)}")


def enforce_schema(df: DataFrame, table: str) -> DataFrame:
    """Select the table's declared columns and cast them to their declared types.

    Passing the schema to a file reader would fill a missing column with nulls, which the report
    would silently score as zeros. To prevent this, column names are validated before casting.
    """
    require_columns(table, df.columns)
    expected_dtypes = list(SCHEMAS[table].items())
    if df.dtypes == expected_dtypes:
        return df
    return df.selectExpr(
        *(f"CAST({name} AS {dtype}) AS {name}" for name, dtype in expected_dtypes)
    )


def empty_table(spark: SparkSession, table: str) -> DataFrame:
    empty_df = spark.range(0).selectExpr(
        *(f"NULL AS {name}" for name in get_column_names(table))
    )
    return enforce_schema(empty_df, table)
