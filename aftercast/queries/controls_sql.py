"""DuckDB SQL for the reconciliation and sign-off controls."""

from aftercast.queries import facts_sql as facts
from aftercast.queries.checks_sql import DQ_MONTHLY_CHECKS
from aftercast.queries.common_sql import (
    CLOSED_MONTH,
    GROUP,
    amount,
    key,
    month,
    over,
    null_safe_match,
    winner,
)
from aftercast.queries.dashboards_sql import GRAND_TOTALS
from aftercast.queries.loads_sql import MARKETING_PULL_READ
from aftercast.queries.reports_sql import (
    DB_VS_FILES_BY_MONTH,
    DUAL_RUN_DB_VS_FILES,
    FILE_INPUTS,
    LOADED_TABLES,
    MONTHLY_REPORT_DB,
    SHEET_VS_FILES_BY_MONTH,
    outer_join,
)
from aftercast.queries.trends_sql import TREND_REPORT, TREND_VERDICTS

MARKETING_CONTROL_TOTALS = f"""
WITH numbered AS (SELECT *, row_number() OVER () AS id FROM marketing_forecast
), counted AS (
    SELECT id, forecast_month, geography, {amount("forecast_dollars")} AS dollars,
        count(c.sku_key) AS matches, count(c.sku_key) FILTER ({facts.SPLIT_RULE_FILTER}) AS kept
    FROM numbered m LEFT JOIN ({facts.CATALOG_SKU_MAP}) c ON {facts.SKU_JOIN_CONDITION} GROUP BY ALL
), judged AS (
    SELECT *, CASE WHEN forecast_month IS NULL THEN 'undated'
        WHEN upper(geography) IS DISTINCT FROM 'AMERICAS' THEN 'out_of_region'
        WHEN matches = 0 THEN 'skipped' WHEN kept = 0 THEN 'split_dropped'
        WHEN kept = 1 THEN 'mapped_once' ELSE 'mapped_many' END AS outcome,
        if(outcome LIKE 'mapped%', kept, 0) AS yielded
    FROM counted
)
SELECT {month("forecast_month")} AS month_start, outcome, count(*) AS source_rows,
    sum(dollars) AS source_dollars, sum(yielded)::BIGINT AS mapped_rows,
    sum(dollars * yielded) AS mapped_dollars
FROM judged GROUP BY ALL
"""

MARKETING_ALIAS_OVERCOUNT = f"""
WITH surplus_catalog AS (
    SELECT * REPLACE (repeat('|', len(string_split(sku_list, '|')) - 2) AS sku_list)
    FROM product_catalog WHERE contains(sku_list, '|')
), surplus AS (
    SELECT month_start, {GROUP}, sum(marketing_fcast) AS overcount
    FROM ({over(facts.MARKETING_MAPPED, product_catalog="FROM surplus_catalog")})
    WHERE {key("source_product")} = 'TOTAL CASEWORK' GROUP BY ALL
)
SELECT r.* EXCLUDE (mapped_rows), marketing_fcast - overcount AS counted_once_fcast, overcount
FROM ({facts.MARKETING_ROLLUP}) r JOIN surplus s ON {null_safe_match("r", "s", f"month_start, {GROUP}")}
"""


def _run_winner_sql(run: str) -> str:
    columns = (f"{side}_{run}" for side in ("stats", "marketing"))
    return winner(
        *(f"if(metric = 'wape', {column}, abs({column} - 1))" for column in columns)
    )


_VARIANCE_REASON = f"""CASE WHEN presence != 'both' THEN 'missing_row'
    WHEN (stats_source IS NULL) != (stats_baseline IS NULL)
        OR (marketing_source IS NULL) != (marketing_baseline IS NULL) THEN 'missing_value'
    WHEN {_run_winner_sql("source")} != {_run_winner_sql("baseline")} THEN 'winner_changed'
    WHEN abs(stats_delta) > 0.01 OR abs(marketing_delta) > 0.01 THEN 'beyond_tolerance'
    END"""

MATERIAL_VARIANCES = f"""
SELECT *, {_VARIANCE_REASON} AS reason FROM ({DUAL_RUN_DB_VS_FILES}) WHERE reason IS NOT NULL
"""

_PRODUCT_JOIN_CONDITION = (
    f"a.product_key = {key('g.product')} AND a.bu_key = {key('g.bu_code')}"
)

UNFORECAST_ACTUALS = f"""
SELECT *, CASE WHEN product_key IS NULL OR bu_key IS NULL THEN 'null_key'
    WHEN NOT EXISTS (FROM ({facts.CATALOG_SKU_MAP}) g WHERE {_PRODUCT_JOIN_CONDITION}) THEN 'not_in_catalog'
    ELSE 'no_marketing_forecast' END AS reason
FROM ({facts.ACTUALS_ROLLUP}) a
ANTI JOIN ({facts.MARKETING_ROLLUP}) g ON a.month_start = g.month_start AND {_PRODUCT_JOIN_CONDITION}
WHERE month_start IN (SELECT {month("forecast_month")} FROM marketing_forecast)
"""

_MONTH_FACT = f"FROM ({facts.ACCURACY_FACT}) WHERE month_start = {CLOSED_MONTH}"
_AMOUNTS = (
    "actuals",
    "stats_fcast",
    "marketing_fcast",
    "stats_abs_error",
    "marketing_abs_error",
)

COMPARE_FACT_DB_VS_FILES = outer_join(
    _MONTH_FACT,
    over(_MONTH_FACT, **FILE_INPUTS),
    f"month_start, {GROUP}",
    ", ".join(
        f"{alias}.{column} AS {column}_{run}"
        for alias, run in (("l", "source"), ("r", "baseline"))
        for column in _AMOUNTS
    ),
)


def _bridge_step_sql(step_no: int, step_name: str, *file_tables: str) -> str:
    overrides = {table: FILE_INPUTS[table] for table in file_tables}
    return f"""
    SELECT {step_no} AS step_no, units, metric, '{step_name}' AS step_name, stats_model, marketing
    FROM ({over(GRAND_TOTALS, **overrides) if overrides else GRAND_TOTALS})
    WHERE month_start = {CLOSED_MONTH}
    """


VARIANCE_BRIDGE = f"""
WITH steps AS (
    {_bridge_step_sql(0, "baseline", "marketing_forecast", "product_catalog", "actuals_monthly")}
    UNION ALL {_bridge_step_sql(1, "marketing", "product_catalog", "actuals_monthly")}
    UNION ALL {_bridge_step_sql(2, "catalog", "actuals_monthly")}
    UNION ALL {_bridge_step_sql(3, "actuals")}
)
SELECT s.*, s.stats_model - p.stats_model AS stats_change,
    s.marketing - p.marketing AS marketing_change
FROM steps s LEFT JOIN steps p ON p.step_no = s.step_no - 1 AND {null_safe_match("s", "p", "units, metric")}
"""

_PAIRS = outer_join(
    "FROM trend",
    "FROM report",
    "view_level, model_side, units, bu_code, bu_name, detail",
    "l.metric_value AS a, r.metric_value AS b",
)

TREND_MONTHLY_TIE_OUT = f"""
WITH trend AS (
    SELECT *, CASE view_level WHEN 'prod_fam' THEN [product_family]
        WHEN 'product' THEN [product, marketing_manager] END AS detail
    FROM ({TREND_REPORT}) WHERE month_start = {CLOSED_MONTH}
), report AS (
    SELECT *, unnest(['stats_model', 'marketing']) AS model_side,
        unnest([stats_model, marketing]) AS metric_value,
        CASE WHEN scope = 'Total' THEN 'total' WHEN dashboard = 'totals' THEN 'bu'
            WHEN dashboard = 'family' THEN 'prod_fam' ELSE 'product' END AS view_level,
        CASE dashboard WHEN 'family' THEN [product_family]
            WHEN 'product' THEN [product, marketing_manager] END AS detail
    FROM ({MONTHLY_REPORT_DB}) WHERE metric = 'accuracy' AND dashboard != 'manager'
), pairs AS ({_PAIRS}
), lines AS (
    SELECT *, unnest(['stats_model', 'marketing']) AS model_side
    FROM (SELECT unnest(['total', 'bu', 'prod_fam', 'product']) AS view_level)
)
SELECT view_level, model_side, count(*) FILTER (presence != 'right_only') AS trend_rows,
    count(*) FILTER (presence != 'left_only') AS report_rows,
    count(*) FILTER (presence = 'both'
        AND (a IS NULL AND b IS NULL OR abs(a - b) <= 1e-9 * abs(a))) AS agreeing_rows,
    count(*) FILTER (presence = 'both' AND a IS NULL AND b IS NULL) AS null_rows,
    trend_rows = report_rows AND report_rows = agreeing_rows AS tied_out
FROM lines LEFT JOIN pairs USING (view_level, model_side) GROUP BY view_level, model_side
"""

_DASHBOARD_NAMES = "unnest(['totals', 'family', 'family_wape', 'manager', 'product'])"

_CHECKLIST = f"""
WITH checks AS (
    SELECT 'source_check' AS control, check_name, observed, passed, severity
    FROM ({DQ_MONTHLY_CHECKS}) WHERE month_start = {CLOSED_MONTH}
    UNION ALL SELECT 'trend_check', check_name, observed, passed, severity FROM ({TREND_VERDICTS})
), counts AS (
    SELECT 'tie_out' AS control, view_level AS item, count(*) FILTER (NOT tied_out) AS observed
    FROM ({TREND_MONTHLY_TIE_OUT}) GROUP BY view_level
    UNION ALL SELECT 'variance', item, count(dashboard)
    FROM (SELECT {_DASHBOARD_NAMES} AS item)
    LEFT JOIN ({MATERIAL_VARIANCES}) ON dashboard = item GROUP BY item
    UNION ALL SELECT 'fact', item, count(presence)
    FROM (SELECT unnest(['left_only', 'right_only']) AS item)
    LEFT JOIN ({COMPARE_FACT_DB_VS_FILES}) ON presence = item GROUP BY item
)
SELECT control, check_name AS item, observed::BIGINT AS observed,
    if(passed, 'passed', if(severity = 'critical', 'blocking', 'review')) AS status
FROM checks
UNION ALL SELECT *, if(observed = 0, 'passed', if(control = 'tie_out', 'blocking', 'review'))
FROM counts
"""


def _shift_back_one_month(statement: str) -> str:
    return statement.replace("2026-06-01", "2026-05-01").replace(
        "2025-07-01", "2025-06-01"
    )


CLOSE_SIGNOFF = over(_shift_back_one_month(_CHECKLIST), **LOADED_TABLES)

CUTOVER_EVIDENCE = f"""
WITH months AS (
    SELECT *, month_start IN (
        SELECT {month("forecast_month")} FROM stats_forecast WHERE forecast_month IS NOT NULL
    ) AS filed, unnest(['db', 'sheet']) AS source
    FROM (SELECT DISTINCT {month("forecast_month")} AS month_start FROM ({MARKETING_PULL_READ}))
    WHERE month_start IS NOT NULL
), compared AS (
    SELECT 'db' AS source, * FROM ({DB_VS_FILES_BY_MONTH})
    UNION ALL SELECT 'sheet', * FROM ({SHEET_VS_FILES_BY_MONTH})
)
SELECT month_start, source, dashboard, if(filed, 'compared', 'no_stats_file') AS status,
    if(filed, count(*) FILTER (presence = 'both'), NULL) AS both_rows,
    if(filed, count(*) FILTER (presence = 'left_only'), NULL) AS source_only_rows,
    if(filed, count(*) FILTER (presence = 'right_only'), NULL) AS baseline_only_rows,
    if(filed, count({_VARIANCE_REASON}), NULL) AS material_rows
FROM (SELECT *, {_DASHBOARD_NAMES} AS dashboard FROM months)
LEFT JOIN compared USING (month_start, source, dashboard)
GROUP BY month_start, source, dashboard, filed
"""
