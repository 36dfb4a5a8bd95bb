"""Reporting months and month ranges used as job parameters."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Sheets, labels and folder names use English month names regardless of locale.
MONTH_NAMES = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)

MonthLike = str | date | None


def shift_month(month: date, offset: int) -> date:
    """Return the first day of the month ``offset`` months after ``month``."""
    year, month_index = divmod(month.year * 12 + month.month - 1 + offset, 12)
    return date(year, month_index + 1, 1)


def resolve_month(month: MonthLike = None, today: date | None = None) -> date:
    """Convert a ``YYYY-MM`` string or date to its month start. Defaults to the previous month."""
    if month is None:
        return shift_month(today or date.today(), -1)
    if isinstance(month, date):
        return shift_month(month, 0)
    try:
        return datetime.strptime(month, "%Y-%m").date()
    except ValueError:
        raise ValueError(f"month must be written YYYY-MM, got {month!r}") from None


def month_text(month: date) -> str:
    """Format a month as ``YYYY-MM``."""
    return f"{month.year:04d}-{month.month:02d}"


@dataclass(frozen=True)
class Period:
    """An inclusive range of calendar months. ``first`` and ``last`` are month start dates."""

    first: date
    last: date

    @classmethod
    def month(cls, month: MonthLike) -> Period:
        return cls.trailing(month, 1)

    @classmethod
    def year(cls, year: int) -> Period:
        return cls(date(year, 1, 1), date(year, 12, 1))

    @classmethod
    def trailing(cls, anchor_month: MonthLike, num_months: int) -> Period:
        """Return the period of ``num_months`` months ending with ``anchor_month``."""
        if num_months < 1:
            raise ValueError(f"a window needs at least 1 month, got {num_months}")
        last = resolve_month(anchor_month)
        return cls(shift_month(last, 1 - num_months), last)

    @property
    def months(self) -> list[date]:
        count = (
            (self.last.year - self.first.year) * 12
            + self.last.month
            - self.first.month
            + 1
        )
        return [shift_month(self.first, offset) for offset in range(count)]

    def contains(self, column: str) -> Column:
        """Build a half-open range filter on the raw column to allow predicate pushdown."""
        date_col = F.col(column)
        return (date_col >= F.lit(self.first)) & (
            date_col < F.lit(shift_month(self.last, 1))
        )

    def calendar(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one ``month_start`` row per month."""
        offsets = spark.range(len(self.months), numPartitions=1)
        month = F.add_months(F.lit(self.first), F.col("id").cast("int"))
        return offsets.select(month.alias("month_start"))
