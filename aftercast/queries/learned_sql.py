"""DuckDB SQL for the parts of the ML query results that do not depend on a fitted model."""

from aftercast.queries.analyses_sql import ERROR_MEASURES, PRODUCT_HISTORY
from aftercast.queries.common_sql import ratio
from aftercast.queries.facts_sql import ACTUALS_ROLLUP

_TEST_START_DATE = "DATE '2026-01-01'"


def _test_wape(forecast_expr: str) -> str:
    return ratio(
        f"sum(abs(actuals - ({forecast_expr}))) FILTER (tests)",
        "sum(actuals) FILTER (tests)",
    )


BLEND_WEIGHTS = f"""
WITH examples AS (
    SELECT *, month_start >= {_TEST_START_DATE} AS tests, stats_fcast - marketing_fcast AS gap
    FROM ({PRODUCT_HISTORY}) WHERE stats_fcast != 0 AND marketing_fcast != 0
), weights AS (
    SELECT units, bu_code, count(*) AS train_rows, if(bool_and(gap = 0), 0.5,
        least(1, greatest(0, sum(gap * (actuals - marketing_fcast)) / sum(gap * gap)))) AS w
    FROM examples WHERE NOT tests GROUP BY ALL
)
SELECT units, bu_code, w AS stats_weight, train_rows, count(*) FILTER (tests) AS test_rows,
    {_test_wape("w * stats_fcast + (1 - w) * marketing_fcast")} AS blend_wape,
    {_test_wape("stats_fcast")} AS stats_wape, {_test_wape("marketing_fcast")} AS marketing_wape
FROM examples JOIN weights USING (units, bu_code) GROUP BY ALL
"""

CHALLENGER_BENCHMARKS = f"""
WITH rolled AS ({ACTUALS_ROLLUP}), lines AS (
    SELECT *, ({_TEST_START_DATE} + to_months(unnest([0, 1, 2, 3, 4, 5])))::DATE AS month_start FROM (
        SELECT product_key, bu_key, avg(abs(actuals)) AS series_scale FROM rolled
        WHERE product_key IS NOT NULL AND bu_key IS NOT NULL AND month_start < {_TEST_START_DATE}
        GROUP BY ALL HAVING count(*) >= 12 AND series_scale > 0
    )
)
SELECT product_key, bu_key, month_start, series_scale, actuals, coalesce(naive, 0) AS naive_fcast
FROM lines LEFT JOIN rolled USING (product_key, bu_key, month_start)
LEFT JOIN (
    SELECT product_key, bu_key, (month_start + INTERVAL 1 YEAR)::DATE AS month_start,
        actuals AS naive
    FROM rolled
) USING (product_key, bu_key, month_start)
"""

DECIDED_TEST_ROWS = f"""
SELECT units, bu_code, product, month_start, winner = 'Stats Model' AS stats_won
FROM ({PRODUCT_HISTORY})
WHERE winner IN ('Stats Model', 'Marketing') AND month_start >= {_TEST_START_DATE}
"""

ERROR_PROFILES = f"""
SELECT units, bu_code, product, least(2, greatest(-2, COLUMNS('_wape|_bias'))) FROM (
    SELECT units, bu_code, product, {ERROR_MEASURES} FROM ({PRODUCT_HISTORY}) h
    GROUP BY ALL HAVING count(*) >= 6 AND sum(actuals) > 0
)
"""
