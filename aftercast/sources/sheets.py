"""Parse and validate planning sheets: headerless lines of cells, resent with each snapshot."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aftercast.functions.dates import (
    month_bit,
    format_month_bitmask,
    parse_fiscal_year,
    parse_month_name,
)
from aftercast.functions.text import clean_key, to_sorted_csv, parse_number, strip
from aftercast.operators.relational import join_null_safe
from aftercast.periods import Period
from aftercast.rules import DEFAULT_RULES, Rules
from aftercast.session import run_concurrently
from aftercast.storage import materialize

# Field names for the cells of a data line, from left to right.
CELL_NAMES = (
    "fiscal_year",
    "bu_code",
    "location_code",
    "geography",
    "product_code_raw",
    "period",
    "budget_dollars",
    "forecast_dollars",
    "spacer",
    "budget_quantity",
    "forecast_quantity",
)

SHEET_KEY = ("sheet_id", "snapshot_month")
PLANNING_KEY = ("bu_code", "location_code", "geography", "product_code_raw")
FORECAST_KEY = (*PLANNING_KEY, "forecast_month")
AMOUNT_COLUMNS = (
    "forecast_dollars",
    "forecast_quantity",
    "budget_dollars",
    "budget_quantity",
)
MONTHS_PER_SHEET = 12
OK = "ok"

_CODE_LISTS = {"bu_codes": "bu_code", "location_codes": "location_code"}


def _get_cell(name: str) -> str:
    return f"get(cells, {CELL_NAMES.index(name)})"


def _is_month_line(month: Column, rules: Rules) -> Column:
    """Return a predicate for monthly data lines, excluding titles, subtotals and invalid lines."""
    return (F.col("line_no") >= rules.sheet_start_line) & (month > 0)


def parse_sheets(lines_df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Parse each monthly line into a typed forecast row. Missing or invalid cells become null."""
    month = parse_month_name(_get_cell("period"))
    year = parse_fiscal_year(_get_cell("fiscal_year"), rules.default_fiscal_year)
    return lines_df.filter(_is_month_line(month, rules)).select(
        "sheet_id",
        "line_no",
        "snapshot_month",
        *(strip(_get_cell(name)).alias(name) for name in PLANNING_KEY),
        F.add_months(F.make_date(year, F.lit(1), F.lit(1)), month - 1).alias(
            "forecast_month"
        ),
        *(parse_number(_get_cell(name)).alias(name) for name in AMOUNT_COLUMNS),
    )


def profile_sheets(lines_df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Profile each sheet for validation: its size, and the months and codes in its data lines."""
    is_month_line = _is_month_line(F.col("month"), rules)
    return (
        lines_df.withColumn("month", parse_month_name(_get_cell("period")))
        .groupBy(*SHEET_KEY)
        .agg(
            F.max("line_no").alias("last_line"),
            F.max(F.size("cells")).alias("width"),
            F.count_if(is_month_line).alias("parsed_rows"),
            F.bit_or(F.when(is_month_line, month_bit("month")).otherwise(0)).alias(
                "months"
            ),
            *(
                F.collect_set(F.when(is_month_line, clean_key(_get_cell(cell)))).alias(
                    name
                )
                for name, cell in _CODE_LISTS.items()
            ),
        )
    )


def merge_profiles(profiles: DataFrame) -> DataFrame:
    """Merge partial profiles computed from different lines of the same sheets."""
    return profiles.groupBy(*SHEET_KEY).agg(
        F.max("last_line").alias("last_line"),
        F.max("width").alias("width"),
        F.sum("parsed_rows").alias("parsed_rows"),
        F.bit_or("months").alias("months"),
        *(
            F.array_distinct(F.flatten(F.collect_list(name))).alias(name)
            for name in _CODE_LISTS
        ),
    )


def assign_sheet_status(profiles: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Set each profiled sheet's ``status`` to its first validation failure, or ``ok``."""
    status = (
        F.when(F.col("last_line") < rules.sheet_start_line, "no_data")
        .when(F.col("width") < len(CELL_NAMES), "too_narrow")
        .when(F.col("parsed_rows") == 0, "no_month_rows")
        .when(F.bit_count("months") < MONTHS_PER_SHEET, "missing_months")
        .otherwise(OK)
    )
    return profiles.select(
        *SHEET_KEY,
        status.alias("status"),
        "parsed_rows",
        format_month_bitmask(F.col("months")).alias("months"),
        *(to_sorted_csv(name).alias(name) for name in _CODE_LISTS),
    )


def validate_sheets(lines_df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Dry-run a load and return one status row per sheet. Invalid sheets do not raise."""
    return assign_sheet_status(profile_sheets(lines_df, rules), rules)


def sheet_statuses(lines_df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Materialize the sheet statuses for a load, omitting the expensive code lists."""
    return materialize(validate_sheets(lines_df, rules).drop(*_CODE_LISTS), "sheets")


def rejected_sheets(statuses_df: DataFrame) -> DataFrame:
    """Return the sheets that failed validation, with the reason in ``status``."""
    return statuses_df.filter(F.col("status") != OK)


def drop_rejected_sheets(parsed_df: DataFrame, statuses_df: DataFrame) -> DataFrame:
    """Drop the rows of rejected sheets, using an anti join because valid sheets outnumber them."""
    rejected_df = rejected_sheets(statuses_df).select(*SHEET_KEY)
    return join_null_safe(parsed_df, rejected_df, SHEET_KEY, "left_anti")


def parse_valid_sheets(lines_df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the forecast rows of all valid sheets across all snapshots."""
    return drop_rejected_sheets(
        parse_sheets(lines_df, rules), validate_sheets(lines_df, rules)
    )


def current_forecast(df: DataFrame) -> DataFrame:
    """Return all rows from the latest snapshot of each forecast key (case-insensitive).

    A window function would send every row of a skewed key to one task. Instead, the latest
    snapshots are found by aggregation, and only keys with multiple snapshots are joined back.
    """
    uppercase_keys = {f"_{name}": F.upper(name) for name in PLANNING_KEY}
    join_keys = [*uppercase_keys, "forecast_month"]
    keyed_df = df.withColumns(uppercase_keys)
    revised_keys_df = (
        keyed_df.groupBy(*join_keys)
        .agg(
            F.min("snapshot_month").alias("_first"),
            F.max("snapshot_month").alias("_latest"),
        )
        .filter(F.col("_first") < F.col("_latest"))
    )
    is_superseded = F.col("snapshot_month") < F.col("_latest")
    return join_null_safe(
        keyed_df, revised_keys_df, join_keys, "left_anti", is_superseded
    ).drop(*uppercase_keys)


class SheetForecast(NamedTuple):
    """The current forecast from the valid sheets, and the validation status of every sheet."""

    rows: DataFrame
    statuses: DataFrame


def read_forecast(
    lines_df: DataFrame, rules: Rules = DEFAULT_RULES, period: Period | None = None
) -> SheetForecast:
    """Build the current forecast from raw sheet lines, optionally filtered to a period.

    Finding the latest snapshots takes two passes, so the parsed rows are materialized first.
    """
    parsed_df = parse_sheets(lines_df, rules)
    filtered_df = (
        parsed_df.filter(period.contains("forecast_month")) if period else parsed_df
    )
    forecast_df, statuses_df = run_concurrently(
        lines_df.sparkSession,
        lambda: materialize(filtered_df, "sheet_rows"),
        lambda: sheet_statuses(lines_df, rules),
    )
    return SheetForecast(
        current_forecast(drop_rejected_sheets(forecast_df, statuses_df)), statuses_df
    )
