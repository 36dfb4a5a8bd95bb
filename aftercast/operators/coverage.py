"""Monthly coverage of each feed. Only months covered by all three feeds can be scored fairly."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aftercast.functions.dates import month_label, month_start
from aftercast.operators.fact import FEED_DATES, Inputs
from aftercast.operators.relational import union_all
from aftercast.periods import Period, month_text

_COVERAGE_CONDITION = " AND ".join(f"{feed}_rows > 0" for feed in FEED_DATES)


def _count_rows_by_month(inputs: Inputs, *calendars: DataFrame) -> DataFrame:
    """Count each feed's rows per month, reading only the date columns."""
    tagged = [
        inputs.feed(feed).select(
            month_start(date_column).alias("month_start"), F.lit(1).alias(feed)
        )
        for feed, date_column in FEED_DATES.items()
    ]
    counts = (F.count(feed).alias(f"{feed}_rows") for feed in FEED_DATES)
    return union_all([*tagged, *calendars]).groupBy("month_start").agg(*counts)


def source_coverage(inputs: Inputs, period: Period) -> DataFrame:
    """Return each source's row count for every month of the period, including empty months."""
    calendar = period.calendar(inputs.catalog.sparkSession)
    return _count_rows_by_month(inputs.dated(period.contains), calendar).select(
        "month_start",
        month_label("month_start").alias("month_label"),
        "marketing_rows",
        inputs.catalog.select(F.count("*")).scalar().alias("catalog_rows"),
        "stats_rows",
        "actuals_rows",
        F.expr(_COVERAGE_CONDITION).alias("covered"),
    )


def get_complete_months(inputs: Inputs) -> DataFrame:
    """Return the months in which each of the three feeds has at least one row."""
    return (
        _count_rows_by_month(inputs).filter(_COVERAGE_CONDITION).select("month_start")
    )


def get_distinct_months(df: DataFrame, date_column: str) -> DataFrame:
    """Return the distinct months in ``date_column``, ignoring nulls."""
    dated = df.filter(F.isnotnull(date_column))
    return dated.select(month_start(date_column).alias("month_start")).distinct()


def filter_by_months(df: DataFrame, months: DataFrame) -> DataFrame:
    """Filter rows to the given distinct months, which are always few enough to broadcast."""
    broadcast_months = F.broadcast(months.select("month_start"))
    return df.join(broadcast_months, "month_start", "left_semi").select(*df.columns)


def list_month_partitions(df: DataFrame, date_column: str) -> list[str]:
    """Return the distinct non-null months in ``date_column`` as sorted partition names."""
    return sorted(
        month_text(row.month_start)
        for row in get_distinct_months(df, date_column).collect()
    )
