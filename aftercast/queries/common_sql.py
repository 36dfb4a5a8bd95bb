"""Shared SQL fragments for the DuckDB reference queries used in tests."""

_WHITESPACE_PATTERN = r"[\t-\r\x85\pZ]"


def strip_whitespace(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def key(expr: str) -> str:
    return f"upper({strip_whitespace(expr)})"


def bu_key(expr: str) -> str:
    return f"if({key(expr)} = 'DIVISION', 'D200', {key(expr)})"


def bu_label(expr: str) -> str:
    return f"if({expr} = 'Division', 'D200', {expr})"


def month(date_expr: str) -> str:
    return f"date_trunc('month', {date_expr})::DATE"


def amount(expr: str) -> str:
    return f"if({expr} IS NULL OR isnan({expr}), 0, {expr})"


def ratio(numerator: str, denominator: str) -> str:
    return f"({numerator}) / nullif({denominator}, 0)"


def parse_date(expr: str) -> str:
    date_pattern = r"\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?"
    return f"""CASE WHEN regexp_full_match({strip_whitespace(expr)}, '{date_pattern}')
        THEN try_cast(left({strip_whitespace(expr)}, 10) AS DATE) END"""


def winner(stats_error: str, marketing_error: str) -> str:
    return f"""CASE WHEN {stats_error} IS NULL OR {marketing_error} IS NULL THEN ''
        WHEN {stats_error} < {marketing_error} THEN 'Stats Model'
        WHEN {stats_error} > {marketing_error} THEN 'Marketing' ELSE 'Tie' END"""


def null_safe_match(left: str, right: str, columns: str) -> str:
    """Build a null-safe join condition between two relations on comma-separated ``columns``."""
    join_keys = [name.strip() for name in columns.split(",")]
    return " AND ".join(
        f"{left}.{name} IS NOT DISTINCT FROM {right}.{name}" for name in join_keys
    )


def over(query: str, **tables: str) -> str:
    """Wrap ``query`` in CTEs that override the named input tables with the given subqueries."""
    replacement_ctes = ", ".join(
        f"new_{name} AS ({sql})" for name, sql in tables.items()
    )
    alias_ctes = ", ".join(f"{name} AS (FROM new_{name})" for name in tables)
    return f"WITH {replacement_ctes} FROM (WITH {alias_ctes} FROM ({query}))"


CLOSED_MONTH = "DATE '2026-06-01'"
IN_WINDOW = f"month_start BETWEEN DATE '2025-07-01' AND {CLOSED_MONTH}"
KNOWN_UNITS = "units IN ('quantity', 'dollars')"
GROUP = "product, bu_code, bu_name, product_family, marketing_manager, units"
