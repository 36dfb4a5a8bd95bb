"""Cleaning and parsing of manually entered text.

A ``text`` argument of type ``str`` can be a column name or any SQL expression.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str

# Captures the text without surrounding Unicode whitespace. Spark's trim() only removes spaces.
_TRIM_PATTERN = r"(?Us)\A\s*+(.*\S)"
_DECIMAL_NUMBER = r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def as_column(column: ColumnLike) -> Column:
    return F.col(column) if isinstance(column, str) else column


def _trim_sql(text: str) -> str:
    return f"regexp_extract({text}, r'{_TRIM_PATTERN}', 1)"


def _upper_trim_sql(text: str) -> str:
    """Build SQL to trim and uppercase. Unpadded ASCII, the common case, skips the regex."""
    is_ascii = f"octet_length({text}) = length({text})"
    is_trimmed_ascii = f"{text} >= '!' AND substring({text}, -1) >= '!' AND {is_ascii}"
    return f"upper(if({is_trimmed_ascii}, {text}, {_trim_sql(text)}))"


def _propagate_null(text: str, cleaned_sql: str) -> Column:
    """Make it explicit to the optimizer that the cleaned value is null only if the input is.

    Spark infers a not-null filter for every join key. This form lets it simplify the filter to
    one on the source column and push it down to the scan, instead of cleaning each row twice.
    """
    return F.expr(f"CASE WHEN {text} IS NOT NULL THEN coalesce({cleaned_sql}, '') END")


def strip(text: str) -> Column:
    """Trim leading and trailing whitespace, including tabs and non-breaking spaces."""
    return F.expr(_trim_sql(text))


def clean_key(text: str) -> Column:
    """Trim and uppercase a code for use as a join key. Nulls are preserved."""
    return _propagate_null(text, _upper_trim_sql(text))


def clean_units(text: str) -> Column:
    """Trim and lowercase a unit name."""
    return _propagate_null(text, f"lower({_trim_sql(text)})")


def clean_bu_key(text: str, aliases: Mapping[str, str]) -> Column:
    """Normalize a BU code and map legacy aliases to current codes, ignoring case and padding."""
    normalized_aliases = {
        old.strip().upper(): new.strip().upper() for old, new in aliases.items()
    }
    key = F.expr(f"coalesce({_upper_trim_sql(text)}, '')")
    return F.when(F.expr(f"{text} IS NOT NULL"), recode(key, normalized_aliases))


def recode(value: ColumnLike, replacements: Mapping[str, str]) -> Column:
    """Replace exact matches, leaving other values unchanged."""
    original = recoded = as_column(value)
    for old, new in replacements.items():
        recoded = F.when(original == old, new).otherwise(recoded)
    return recoded


def is_blank(text: str) -> Column:
    """Return true for null, empty or whitespace-only text."""
    return F.expr(f"coalesce({_trim_sql(text)}, '') = ''")


def parse_number(text: str) -> Column:
    """Parse a plain decimal as a double; anything else (``1,200``, ``$5``, ``NaN``) is null."""
    number_str = F.regexp_extract(
        F.expr(text), rf"(?U)\A\s*+({_DECIMAL_NUMBER})\s*+\z", 1
    )
    return number_str.try_cast("double")


def to_sorted_csv(values: ColumnLike) -> Column:
    """Sort an array in ascending order and join it with commas; return '' if it is empty."""
    return F.array_join(F.sort_array(values).cast("array<string>"), ",")
