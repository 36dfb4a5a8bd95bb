"""DuckDB reference queries for the rolling trend, its views and its quality check results."""

from aftercast.queries.common_sql import (
    CLOSED_MONTH,
    IN_WINDOW,
    KNOWN_UNITS,
    month,
    ratio,
)
from aftercast.queries.facts_sql import ACCURACY_FACT, COMPLETE_MONTHS

_SUMS = f"""model_side, 'accuracy' AS metric_name,
    {ratio("sum(actuals)", "sum(forecast)")} AS metric_value,
    sum(actuals) AS actuals_sum, sum(forecast) AS forecast_sum, sum(abs_error) AS abs_error_sum"""

TREND_REPORT = f"""
WITH sides AS (
    SELECT *, if(model_side = 'marketing', marketing_fcast, stats_fcast) AS forecast,
        if(model_side = 'marketing', marketing_abs_error, stats_abs_error) AS abs_error
    FROM (SELECT *, unnest(['stats_model', 'marketing']) AS model_side FROM ({ACCURACY_FACT}))
    WHERE {KNOWN_UNITS} AND {IN_WINDOW} AND month_start IN ({COMPLETE_MONTHS})
)
SELECT month_start, units, 'product' AS view_level, bu_code, bu_name,
    min(product_family) AS product_family, product, marketing_manager, {_SUMS}
FROM sides GROUP BY ALL
UNION ALL SELECT month_start, units, 'prod_fam', bu_code, bu_name, product_family, '', '', {_SUMS}
FROM sides GROUP BY ALL
UNION ALL SELECT month_start, units, 'bu', bu_code, bu_name, '', '', '', {_SUMS}
FROM sides GROUP BY ALL
UNION ALL SELECT month_start, units, 'total', 'ALL', 'Total', '', '', '', {_SUMS}
FROM sides GROUP BY ALL
"""

SOURCE_COVERAGE = f"""
SELECT m AS month_start, strftime(m, '%b') AS month_label,
    (SELECT count(*) FROM marketing_forecast WHERE {month("forecast_month")} = m) AS marketing_rows,
    (SELECT count(*) FROM product_catalog) AS catalog_rows,
    (SELECT count(*) FROM stats_forecast WHERE {month("forecast_month")} = m) AS stats_rows,
    (SELECT count(*) FROM actuals_monthly a WHERE {month("a.month_start")} = m) AS actuals_rows,
    m IN (FROM ({COMPLETE_MONTHS}) complete(day) WHERE day IS NOT NULL) AS covered
FROM (SELECT ({CLOSED_MONTH} - to_months(range::INT))::DATE AS m FROM range(12))
"""

_ACCURACY_COLUMNS = "stats_model_acc, marketing_acc, delta_stats_minus_marketing"

_PIVOTED_ACCURACY = f"""
SELECT month_start, units, view_level, bu_code, bu_name, product_family, product, marketing_manager,
    max(actuals_sum) AS actuals_sum,
    max(metric_value) FILTER (model_side = 'stats_model') AS stats_model_acc,
    max(metric_value) FILTER (model_side = 'marketing') AS marketing_acc,
    stats_model_acc - marketing_acc AS delta_stats_minus_marketing
FROM ({TREND_REPORT}) GROUP BY ALL HAVING count(metric_value) > 0
"""

TREND_EXECUTIVE = f"""
SELECT month_start, units, {_ACCURACY_COLUMNS} FROM ({_PIVOTED_ACCURACY}) WHERE view_level = 'total'
"""

TREND_BY_BU_AND_FAMILY = f"""
SELECT month_start, units, view_level, bu_code, bu_name, product_family, {_ACCURACY_COLUMNS}
FROM ({_PIVOTED_ACCURACY}) WHERE view_level IN ('bu', 'prod_fam')
"""

TREND_TOP_PRODUCTS = f"""
WITH places AS (
    SELECT *, row_number() OVER (PARTITION BY units ORDER BY actuals_sum DESC, product) AS place
    FROM (
        SELECT DISTINCT units, product, actuals_sum FROM ({TREND_REPORT})
        WHERE view_level = 'product' AND product IS NOT NULL AND month_start = {CLOSED_MONTH}
    )
), chosen AS (
    SELECT units, product, min(place)::INT AS best_rank FROM places WHERE place <= 10 GROUP BY ALL
)
SELECT month_start, units, bu_code, bu_name, product, marketing_manager, product_family,
    best_rank, actuals_sum, {_ACCURACY_COLUMNS}
FROM ({_PIVOTED_ACCURACY}) JOIN chosen USING (units, product) WHERE view_level = 'product'
"""

TREND_VERDICTS = f"""
WITH trend AS ({TREND_REPORT}), found(check_name, severity, observed) AS (
    SELECT 'rolling_window_completeness', 'warning', 12 - count(DISTINCT month_start) FROM trend
    UNION ALL SELECT 'source_coverage_by_month', 'critical', count(*)
    FROM ({SOURCE_COVERAGE}) WHERE NOT covered
    UNION ALL SELECT 'trend_grain_uniqueness', 'critical', count(*) - count(DISTINCT (month_start,
        units, view_level, bu_code, bu_name, product_family, product, marketing_manager,
        model_side))
    FROM trend
    UNION ALL SELECT 'denominator_validity', 'critical', count(metric_value)
    FROM trend WHERE forecast_sum <= 0
    UNION ALL SELECT 'topn_rank_integrity', 'critical', count(*) FROM (
        SELECT units FROM ({TREND_TOP_PRODUCTS}) GROUP BY units HAVING count(DISTINCT product) > 10
    )
)
SELECT check_name, severity, observed = 0 AS passed, observed FROM found
"""
