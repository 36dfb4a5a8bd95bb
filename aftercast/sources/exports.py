"""Parsers for source files with named columns and string-formatted dates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aftercast.functions.dates import month_start, parse_date
from aftercast.functions.text import clean_key
from aftercast.operators.relational import first_per_key
from aftercast.sources.schemas import get_column_names

ACTUALS_KEY = ("product_code", "bu_code", "month_start")


def parse_marketing_pull(export_df: DataFrame) -> DataFrame:
    """Convert the legacy export to the ``marketing_forecast`` schema. Invalid dates become null."""
    return (
        export_df.withColumnsRenamed({"bu": "bu_code", "product": "product_code_raw"})
        .withColumn("forecast_month", parse_date("date_text"))
        .select(*get_column_names("marketing_forecast"))
    )


def parse_actuals_feed(feed_df: DataFrame) -> DataFrame:
    """Convert all feed rows to the ``actuals_monthly`` schema plus ``row_id``, keeping raw keys."""
    return (
        feed_df.withColumnsRenamed({"product": "product_code", "division": "bu_code"})
        .withColumn("month_start", parse_date("month_text"))
        .select(*get_column_names("actuals_monthly"), "row_id")
    )


def rejected_actuals(feed_df: DataFrame) -> DataFrame:
    """Return the raw feed rows that cannot be loaded, with a rejection ``reason``."""
    reason = F.when(F.isnull("product") | F.isnull("division"), "null_key").when(
        parse_date("month_text").isNull(), "unreadable_month"
    )
    return feed_df.withColumn("reason", reason).dropna(subset="reason")


def get_latest_actuals(feed_df: DataFrame) -> DataFrame:
    """Deduplicate by normalized key, keeping the last row of the latest load and its ``row_id``."""
    valid_df = (
        parse_actuals_feed(feed_df)
        .withColumns(normalize_actuals_key())
        .dropna(subset=ACTUALS_KEY)
    )
    return first_per_key(valid_df, ACTUALS_KEY, [F.desc("load_dtm"), F.desc("row_id")])


def normalize_actuals_key() -> dict[str, Column]:
    """Return the normalized upsert key columns. Legacy BU names stay distinct until the roll-up."""
    return {
        "product_code": clean_key("product_code"),
        "bu_code": clean_key("bu_code"),
        "month_start": month_start("month_start"),
    }
