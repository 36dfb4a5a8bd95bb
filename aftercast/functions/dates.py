"""Column expressions for dates and months."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from aftercast.functions.text import ColumnLike, to_sorted_csv, strip
from aftercast.periods import MONTH_NAMES

UNDATED = "undated"

_ISO_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_OF_DAY = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
# Fiscal year tag in a sheet row, e.g. FY26 for 2026.
_FISCAL_TAG = r"FY([0-9]{2})"


def month_start(date_col: ColumnLike) -> Column:
    return F.trunc(date_col, "month")


def month_index(date_col: ColumnLike) -> Column:
    """Return an index that increases by one per calendar month."""
    return F.year(date_col) * 12 + F.month(date_col)


def month_partition(date_col: ColumnLike) -> Column:
    """Return the ``YYYY-MM`` partition value, or ``undated`` for a null date."""
    return F.coalesce(F.date_format(date_col, "yyyy-MM"), F.lit(UNDATED))


def month_label(date_col: ColumnLike) -> Column:
    """Return the three-letter English month abbreviation."""
    return F.date_format(date_col, "MMM")


def month_bit(month_number: str) -> Column:
    """Encode a month number (1-12) as a single bit. Aggregate with ``bit_or`` to get a bitmask."""
    return F.expr(f"shiftleft(1, {month_number})")


def format_month_bitmask(bitmask: Column) -> Column:
    """Format a month bitmask as comma-separated month numbers, e.g. ``1,2,10``."""
    all_months = F.sequence(F.lit(1), F.lit(len(MONTH_NAMES)))
    return to_sorted_csv(
        F.filter(all_months, lambda month: F.bit_get(bitmask, month) == 1)
    )


def parse_date(text: str) -> Column:
    """Parse ``yyyy-MM-dd`` or ``yyyy-MM-dd HH:mm:ss`` as a date; return null if invalid."""
    date_str = F.regexp_extract(
        strip(text), rf"\A({_ISO_DATE})(?: {_TIME_OF_DAY})?\z", 1
    )
    return date_str.try_cast("date")


def parse_month_name(text: str) -> Column:
    """Map ``Jan``-``Dec`` to 1-12, ignoring case and padding; return 0 for any other text."""
    return F.find_in_set(F.upper(strip(text)), F.lit(",".join(MONTH_NAMES).upper()))


def parse_fiscal_year(text: str, default: int) -> Column:
    """Extract the year from the first fiscal year tag in the text, or return ``default``."""
    digits = F.regexp_extract(F.upper(F.expr(text)), _FISCAL_TAG, 1)
    return F.coalesce(digits.try_cast("int"), F.lit(default - 2000)) + 2000
