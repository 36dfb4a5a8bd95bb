"""DuckDB reference queries for the results of the report publishing jobs."""

from aftercast.queries import dashboards_sql as dashboards
from aftercast.queries import loads_sql as loads
from aftercast.queries.checks_sql import DQ_MONTHLY_CHECKS
from aftercast.queries.common_sql import CLOSED_MONTH, month, over, null_safe_match
from aftercast.queries.facts_sql import (
    ACCURACY_FACT,
    CATALOG_FROM_DIMENSIONS,
    MARKETING_SKIPPED,
)
from aftercast.queries.trends_sql import TREND_REPORT

_KEY = "dashboard, scope, units, bu_code, bu_name, product_family, marketing_manager, product, metric"

FILE_INPUTS = {
    "marketing_forecast": loads.MARKETING_PULL_READ,
    "product_catalog": "FROM catalog_master",
    "actuals_monthly": loads.ACTUALS_FEED_LATEST,
}
SHEET_INPUTS = {**FILE_INPUTS, "marketing_forecast": loads.MARKETING_SNAPSHOT_LOAD}
LOADED_TABLES = {
    "actuals_monthly": loads.ACTUALS_UPSERT_LOAD,
    "product_catalog": loads.CATALOG_BU_LOAD,
    "marketing_forecast": f"""
    SELECT * FROM ({loads.MARKETING_SNAPSHOT_LOAD}) WHERE year(forecast_month) = 2026
    UNION ALL BY NAME SELECT * FROM marketing_forecast WHERE year(forecast_month) != 2026
    """,
}

ALL_DASHBOARDS = f"""
SELECT month_start, {_KEY}, stats_model, marketing FROM (
    SELECT 'totals' AS dashboard, * FROM ({dashboards.DASHBOARD_TOTALS})
    UNION ALL BY NAME
    SELECT if(metric = 'wape', 'family_wape', 'family') AS dashboard, 'BU' AS scope, *
    FROM ({dashboards.DASHBOARD_FAMILY})
    UNION ALL BY NAME
    SELECT 'manager' AS dashboard, 'BU' AS scope, * FROM ({dashboards.DASHBOARD_MANAGER})
    UNION ALL BY NAME
    SELECT 'product' AS dashboard, 'BU' AS scope, * FROM ({dashboards.DASHBOARD_PRODUCT})
)
"""

MONTHLY_REPORT_DB = f"""
SELECT * EXCLUDE (month_start) FROM ({ALL_DASHBOARDS}) WHERE month_start = {CLOSED_MONTH}
"""
MONTHLY_REPORT_FILES = over(MONTHLY_REPORT_DB, **FILE_INPUTS)
MONTHLY_REPORT_SHEET = over(MONTHLY_REPORT_DB, **SHEET_INPUTS)
MONTHLY_REPORT_DIM_FALLBACK = over(
    MONTHLY_REPORT_DB, product_catalog=CATALOG_FROM_DIMENSIONS
)


def outer_join(left: str, right: str, join_keys: str, value_columns: str) -> str:
    """Build a null-safe full outer join of two queries (``l``, ``r``) with a ``presence`` column."""
    coalesced_keys = ", ".join(
        f"coalesce(l.{name}, r.{name}) AS {name}" for name in join_keys.split(", ")
    )
    return f"""
    SELECT {coalesced_keys},
        CASE WHEN l.here AND r.here THEN 'both' WHEN l.here THEN 'left_only' ELSE 'right_only'
        END AS presence, {value_columns}
    FROM (SELECT *, true AS here FROM ({left})) l
    FULL JOIN (SELECT *, true AS here FROM ({right})) r ON {null_safe_match("l", "r", join_keys)}
    """


_COMPARISON_COLUMNS = """l.stats_model AS stats_source, l.marketing AS marketing_source,
    r.stats_model AS stats_baseline, r.marketing AS marketing_baseline,
    l.stats_model - r.stats_model AS stats_delta, l.marketing - r.marketing AS marketing_delta"""

DUAL_RUN_DB_VS_FILES = outer_join(
    MONTHLY_REPORT_DB, MONTHLY_REPORT_FILES, _KEY, _COMPARISON_COLUMNS
)
DUAL_RUN_SHEET_VS_FILES = outer_join(
    MONTHLY_REPORT_SHEET, MONTHLY_REPORT_FILES, _KEY, _COMPARISON_COLUMNS
)
DB_VS_FILES_BY_MONTH, SHEET_VS_FILES_BY_MONTH = (
    outer_join(
        source,
        over(ALL_DASHBOARDS, **FILE_INPUTS),
        f"month_start, {_KEY}",
        _COMPARISON_COLUMNS,
    )
    for source in (ALL_DASHBOARDS, over(ALL_DASHBOARDS, **SHEET_INPUTS))
)

MONTHLY_CLOSE_RUN = over(
    f"""
    SELECT month_start, units, view_level, bu_code, bu_name, model_side,
        actuals_sum, forecast_sum, abs_error_sum, metric_value
    FROM ({TREND_REPORT}) WHERE view_level IN ('total', 'bu')
    """,
    **LOADED_TABLES,
)

REPORT_BACKFILL = f"""
WITH months AS (
    SELECT month_start,
        count(*) FILTER (severity = 'critical' AND NOT passed)::INT AS critical_failed
    FROM ({DQ_MONTHLY_CHECKS}) GROUP BY ALL
), published AS (
    SELECT month_start, 'fact' AS kind FROM ({ACCURACY_FACT})
    UNION ALL SELECT {month("forecast_month")}, 'skipped' FROM ({MARKETING_SKIPPED})
    UNION ALL SELECT month_start, 'dashboard' FROM ({ALL_DASHBOARDS})
)
SELECT m.month_start, if(critical_failed = 0, 'published', 'blocked') AS status, critical_failed,
    count(*) FILTER (kind = 'fact') AS fact_rows,
    count(*) FILTER (kind = 'skipped') AS skipped_rows,
    count(*) FILTER (kind = 'dashboard') AS dashboard_rows
FROM months m LEFT JOIN published p ON p.month_start = m.month_start AND critical_failed = 0
GROUP BY ALL
"""

FACT_INCREMENTAL_REFRESH = f"""
SELECT *, month_start IN (SELECT month_start FROM ({loads.ACTUALS_FEED_LATEST})) AS refreshed
FROM ({over(ACCURACY_FACT, actuals_monthly=loads.ACTUALS_UPSERT_LOAD)})
"""
