"""DuckDB reference queries for the source checks and the records that fail them."""

from aftercast.queries.common_sql import (
    CLOSED_MONTH,
    GROUP,
    KNOWN_UNITS,
    amount,
    key,
    month,
    parse_date,
)
from aftercast.queries.facts_sql import CATALOG_SKU_MAP
from aftercast.queries.loads_sql import MARKETING_SNAPSHOT_LOAD

_OUT_OF_REGION = f"{key('geography')} IS DISTINCT FROM 'AMERICAS'"
_MARKETING_KEY = "bu_code, location_code, product_code_raw, forecast_month"
_ACTUALS_KEY = "product_code, bu_code, month_start"
_STATS_KEY = "product_code, bu_code, forecast_month, model_type"


def _presence_check_sql(check_name: str, source: str) -> str:
    return f"""SELECT m, '{check_name}', 'critical', count(s.m) > 0, count(s.m)
        FROM months LEFT JOIN {source} s USING (m) GROUP BY m"""


def _violation_check_sql(
    check_name: str, severity: str, source: str, count_expr: str
) -> str:
    return f"SELECT m, '{check_name}', '{severity}', {count_expr} = 0, {count_expr} FROM {source} GROUP BY m"


def _null_key_check_sql(source: str, key_columns: str) -> str:
    has_null_key = " OR ".join(f"{name} IS NULL" for name in key_columns.split(", "))
    return _violation_check_sql(
        f"{source}_key_nulls", "critical", source, f"count(*) FILTER ({has_null_key})"
    )


def _duplicate_key_check_sql(source: str, key_columns: str) -> str:
    count_expr = f"count(*) - count(DISTINCT ({key_columns}))"
    return _violation_check_sql(
        f"{source}_duplicate_keys", "warning", source, count_expr
    )


# Requires the relations months, marketing, catalog, stats and actuals, each with a month column m.
_SOURCE_CHECKS = "\nUNION ALL ".join(
    [
        _presence_check_sql("marketing_rows_present", "marketing"),
        _presence_check_sql("catalog_rows_present", "catalog"),
        _presence_check_sql("stats_rows_present_for_month", "stats"),
        _presence_check_sql("actuals_rows_present_for_month", "actuals"),
        _null_key_check_sql("marketing", _MARKETING_KEY),
        _null_key_check_sql("actuals", _ACTUALS_KEY),
        _null_key_check_sql("stats", _STATS_KEY),
        _null_key_check_sql("catalog", "group_key, business_unit_code, sku_list"),
        _duplicate_key_check_sql("marketing", f"{_MARKETING_KEY}, geography"),
        _duplicate_key_check_sql("actuals", _ACTUALS_KEY),
        _duplicate_key_check_sql("stats", f"{_STATS_KEY}, run_id"),
        _violation_check_sql(
            "marketing_geography_filter_behavior",
            "warning",
            "marketing",
            f"count(*) FILTER ({_OUT_OF_REGION})",
        ),
    ]
)
_CHECK_RESULTS = (
    f"({_SOURCE_CHECKS}) verdicts(month_start, check_name, severity, passed, observed)"
)

DQ_MONTHLY_CHECKS = f"""
WITH marketing AS (
    SELECT *, {month("forecast_month")} AS m FROM marketing_forecast WHERE m IS NOT NULL
), stats AS (SELECT *, {month("forecast_month")} AS m FROM stats_forecast WHERE m IS NOT NULL
), actuals AS (SELECT *, {month("month_start")} AS m FROM actuals_monthly WHERE m IS NOT NULL
), months AS (SELECT m FROM marketing UNION SELECT m FROM stats UNION SELECT m FROM actuals
), catalog AS (SELECT *, unnest((SELECT list(m) FROM months)) AS m FROM product_catalog)
FROM {_CHECK_RESULTS}
"""

DQ_INCOMPLETE_KEYS = f"""
SELECT * EXCLUDE (covered), len(covered)::INT AS month_count,
    array_to_string([n FOR n IN range(1, 13) IF NOT list_contains(covered, n)], ',')
        AS missing_months
FROM (
    SELECT bu_code, location_code, geography, product_code_raw,
        list(DISTINCT month(forecast_month)) AS covered
    FROM ({MARKETING_SNAPSHOT_LOAD}) GROUP BY ALL
)
WHERE len(covered) != 12
"""

DQ_SHEET_CHECKS = f"""
WITH months AS (SELECT 1 AS m
), marketing AS (SELECT *, 1 AS m FROM ({MARKETING_SNAPSHOT_LOAD})
), catalog AS (SELECT *, 1 AS m FROM catalog_master
), stats AS (SELECT *, 1 AS m FROM stats_forecast WHERE {month("forecast_month")} = {CLOSED_MONTH}
), actuals AS (
    SELECT product AS product_code, division AS bu_code,
        {parse_date("month_text")} AS month_start, 1 AS m
    FROM actuals_feed
)
SELECT * EXCLUDE (month_start) FROM {_CHECK_RESULTS}
UNION ALL SELECT 'marketing_12_month_completeness_per_key', 'warning', count(*) = 0, count(*)
FROM ({DQ_INCOMPLETE_KEYS})
"""

DQ_GATE_LOG = f"""
SELECT month_start, dq_mode, count(*)::INT AS checks_total,
    count(*) FILTER (NOT passed)::INT AS checks_failed,
    count(*) FILTER (NOT passed AND severity = 'critical')::INT AS critical_failed,
    count(*) FILTER (NOT passed AND severity = 'warning')::INT AS warning_failed,
    if(dq_mode = 'off', 0, checks_failed) AS messages,
    NOT (dq_mode = 'fail' AND critical_failed > 0) AS proceeds
FROM (SELECT *, unnest(['off', 'warn', 'fail']) AS dq_mode FROM ({DQ_MONTHLY_CHECKS}))
GROUP BY month_start, dq_mode
"""

DQ_DUPLICATE_KEYS = """
SELECT feed, bu_code, product, key_date, location_code, geography, model_type, run_id,
    count(*) AS copies, count(DISTINCT amounts) > 1 AS conflicting
FROM (
    SELECT 'marketing' AS feed, bu_code, product_code_raw AS product, forecast_month AS key_date,
        location_code, geography, [forecast_dollars, forecast_quantity] AS amounts
    FROM marketing_forecast
    UNION ALL BY NAME
    SELECT 'actuals' AS feed, bu_code, product_code AS product, month_start AS key_date,
        [actuals] AS amounts
    FROM actuals_monthly
    UNION ALL BY NAME
    SELECT 'stats' AS feed, bu_code, product_code AS product, forecast_month AS key_date,
        model_type, run_id, [forecast_value] AS amounts
    FROM stats_forecast
)
GROUP BY ALL HAVING copies > 1
"""

DQ_OUT_OF_REGION_SAMPLE = f"""
SELECT {month("forecast_month")} AS month_start,
    row_number() OVER (PARTITION BY month_start ORDER BY bu_code NULLS FIRST,
        location_code NULLS FIRST, geography NULLS FIRST, product_code_raw NULLS FIRST,
        forecast_month)::INT AS sample_no,
    count(*) OVER (PARTITION BY month_start) AS offending_rows,
    bu_code, location_code, geography, product_code_raw, forecast_month
FROM marketing_forecast WHERE forecast_month IS NOT NULL AND {_OUT_OF_REGION}
QUALIFY sample_no <= 15
"""

DQ_PADDED_REGION_ROWS = f"""
SELECT {month("forecast_month")} AS month_start, geography, count(*) AS dropped_rows,
    sum({amount("forecast_dollars")}) AS dropped_dollars
FROM marketing_forecast
WHERE forecast_month IS NOT NULL AND upper(geography) != 'AMERICAS' AND NOT ({_OUT_OF_REGION})
GROUP BY ALL
"""

DQ_CATALOG_CONFLICTS = f"""
WITH listed AS (FROM ({CATALOG_SKU_MAP}) WHERE NOT is_alias AND bu_key IS NOT NULL
), variants AS (
    SELECT DISTINCT bu_key, {key("product")} AS subject, {GROUP} FROM listed
    WHERE product IS NOT NULL
)
SELECT 'sku_listed_twice' AS issue, bu_key, sku_key AS subject, count(*) AS occurrences
FROM listed WHERE sku_key != '' GROUP BY ALL HAVING count(*) > 1
UNION ALL SELECT 'group_variants', bu_key, subject, count(*)
FROM variants GROUP BY ALL HAVING count(*) > 1
UNION ALL SELECT 'unknown_units', bu_key, subject, count(*)
FROM variants WHERE units IS NULL OR NOT {KNOWN_UNITS} GROUP BY ALL
"""
