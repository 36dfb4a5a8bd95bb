"""DuckDB reference queries for the analyses that have an exact result."""

from aftercast.queries import facts_sql as facts
from aftercast.queries import loads_sql as loads
from aftercast.queries.common_sql import (
    GROUP,
    IN_WINDOW,
    KNOWN_UNITS,
    amount,
    key,
    month,
    over,
    ratio,
    null_safe_match,
    winner,
)

_WINNER = winner(
    *(
        f"abs({ratio('actuals', f'{side}_fcast')} - 1)"
        for side in ("stats", "marketing")
    )
)

PRODUCT_HISTORY = f"""
SELECT *, abs(actuals - stats_fcast) AS stats_abs_error,
    abs(actuals - marketing_fcast) AS marketing_abs_error, {_WINNER} AS winner
FROM (
    SELECT units, bu_code, product, month_start, sum(actuals) AS actuals,
        sum(stats_fcast) AS stats_fcast, sum(marketing_fcast) AS marketing_fcast
    FROM ({facts.ACCURACY_FACT})
    WHERE {KNOWN_UNITS} AND product IS NOT NULL AND month_start IN ({facts.COMPLETE_MONTHS})
    GROUP BY ALL
)
"""

ERROR_MEASURES = f"""{ratio("sum(h.stats_abs_error)", "sum(h.actuals)")} AS stats_wape,
    {ratio("sum(h.marketing_abs_error)", "sum(h.actuals)")} AS marketing_wape,
    {ratio("sum(h.stats_fcast) - sum(h.actuals)", "sum(h.actuals)")} AS stats_bias,
    {ratio("sum(h.marketing_fcast) - sum(h.actuals)", "sum(h.actuals)")} AS marketing_bias"""

ROLLING_WAPE_BIAS = f"""
WITH history AS ({PRODUCT_HISTORY})
SELECT units, bu_code, product, t.month_start, count(*)::INT AS months,
    sum(h.actuals) AS actuals_sum, {ERROR_MEASURES}
FROM history t JOIN history h USING (units, bu_code, product)
WHERE date_diff('month', h.month_start, t.month_start) BETWEEN 0 AND 11
GROUP BY ALL
"""

WINNER_STREAKS = f"""
WITH history AS ({PRODUCT_HISTORY}), marked AS (
    SELECT *, (winner, month_start - INTERVAL 1 MONTH)
        IS DISTINCT FROM lag((winner, month_start::TIMESTAMP)) OVER series AS starts
    FROM history WINDOW series AS (PARTITION BY units, bu_code, product ORDER BY month_start)
), runs AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY units, bu_code, product ORDER BY month_start)
        AS run
    FROM marked
)
SELECT units, bu_code, product, min(month_start) AS first_month, max(month_start) AS last_month,
    winner, count(*)::INT AS months, max(month_start) = (SELECT max(month_start) FROM history)
        AS ongoing
FROM runs WHERE winner IN ('Stats Model', 'Marketing')
GROUP BY units, bu_code, product, winner, run HAVING count(*) >= 3
"""

ERRORS_BY_SIDE = f"""
SELECT *, unnest(['stats_model', 'marketing']) AS model_side,
    unnest([stats_abs_error, marketing_abs_error]) AS abs_error
FROM ({PRODUCT_HISTORY})
"""

ERROR_PARETO = f"""
SELECT *, row_number() OVER ranked AS error_rank,
    {ratio("abs_error_sum", "sum(abs_error_sum) OVER side")} AS error_share,
    {ratio("sum(abs_error_sum) OVER ranked", "sum(abs_error_sum) OVER side")} AS cumulative_share
FROM (
    SELECT units, model_side, bu_code, product, sum(abs_error) AS abs_error_sum
    FROM ({ERRORS_BY_SIDE}) WHERE {IN_WINDOW} GROUP BY ALL
)
WINDOW side AS (PARTITION BY units, model_side),
    ranked AS (PARTITION BY units, model_side ORDER BY abs_error_sum DESC, bu_code, product)
"""

FORECAST_VALUE_ADDED = f"""
SELECT h.month_start, units, bu_code, count(*) AS products,
    {ratio("sum(abs(h.actuals - n.actuals))", "sum(h.actuals)")} AS naive_wape,
    {ratio("sum(stats_abs_error)", "sum(h.actuals)")} AS stats_wape,
    {ratio("sum(marketing_abs_error)", "sum(h.actuals)")} AS marketing_wape,
    naive_wape - stats_wape AS stats_value_added,
    naive_wape - marketing_wape AS marketing_value_added
FROM ({PRODUCT_HISTORY}) h JOIN ({facts.ACTUALS_ROLLUP}) n
    ON n.month_start = h.month_start - INTERVAL 12 MONTH
    AND product_key = {key("product")} AND bu_key = {key("bu_code")}
GROUP BY h.month_start, units, bu_code
"""

RESTATEMENT_IMPACT = f"""
SELECT units, bu_code, product, month_start, b.actuals AS actuals_before,
    a.actuals AS actuals_after, b.winner AS winner_before, a.winner AS winner_after,
    a.winner != b.winner AS winner_changed
FROM ({PRODUCT_HISTORY}) b
JOIN ({over(PRODUCT_HISTORY, actuals_monthly=loads.ACTUALS_UPSERT_LOAD)}) a
    USING (units, bu_code, product, month_start)
WHERE abs(a.actuals - b.actuals) > 1e-6
"""

_MODEL_ROWS = (
    f"FROM ({facts.KEYED_STATS}) WHERE model IS NOT NULL AND NOT isnan(forecast_value)"
)

MODEL_LEADERBOARD = f"""
WITH latest AS (
    FROM ({_MODEL_ROWS}) QUALIFY row_number() OVER (PARTITION BY month_start, product_key, bu_key,
        model ORDER BY run_id DESC NULLS LAST, forecast_value DESC) = 1
), scores AS (
    SELECT product_key, bu_key, model, count(*)::INT AS months, sum(actuals) AS actuals_sum,
        sum(abs(actuals - forecast_value)) AS abs_error_sum,
        if(actuals_sum > 0, abs_error_sum / actuals_sum, NULL) AS wape
    FROM latest JOIN ({facts.ACTUALS_ROLLUP}) USING (month_start, product_key, bu_key)
    GROUP BY product_key, bu_key, model
)
SELECT *, row_number() OVER (PARTITION BY product_key, bu_key ORDER BY wape NULLS LAST, model)::INT
    AS model_rank
FROM scores
"""

ACCURACY_BY_HORIZON = f"""
WITH outcomes AS (
    SELECT DISTINCT month_start, {key("product")} AS product_key, {key("bu_code")} AS bu_key,
        units, actuals
    FROM ({facts.ACCURACY_FACT})
    WHERE {KNOWN_UNITS} AND month_start IN (SELECT {month("a.month_start")} FROM actuals_monthly a)
)
SELECT units, model, date_diff('month', {month("run_dtm")}, month_start)::INT AS horizon,
    count(*) AS forecasts, {ratio("sum(actuals)", "sum(forecast_value)")} AS accuracy,
    {ratio("sum(abs(actuals - forecast_value))", "sum(actuals)")} AS wape
FROM ({_MODEL_ROWS}) JOIN forecast_runs USING (run_id)
JOIN outcomes USING (month_start, product_key, bu_key)
GROUP BY ALL
"""

STATS_RERUN_OVERCOUNT = f"""
SELECT month_start, product_key, bu_key, basis, max(age)::INT AS run_count,
    max(run_id) AS latest_run_id, sum(value) AS all_runs_fcast,
    sum(value) FILTER (age = 1) AS latest_run_fcast, sum(value) FILTER (age > 1) AS overcount
FROM (
    SELECT *, {amount("forecast_value")} AS value, dense_rank() OVER (
        PARTITION BY month_start, product_key, bu_key ORDER BY run_id DESC NULLS LAST) AS age
    FROM ({facts.CHOSEN_STATS})
)
GROUP BY ALL HAVING run_count > 1
"""


def _planned_fact_sql(measure: str) -> str:
    plan_sql = f"""
    SELECT * REPLACE ({measure}_dollars AS forecast_dollars,
        {measure}_quantity AS forecast_quantity)
    FROM ({loads.MARKETING_SNAPSHOT_LOAD})
    """
    return over(facts.ACCURACY_FACT, marketing_forecast=plan_sql)


BUDGET_FORECAST_ACTUAL = f"""
SELECT *, sum(budget) OVER so_far AS budget_ytd, sum(marketing_fcast) OVER so_far AS marketing_ytd,
    sum(actuals) OVER so_far AS actuals_ytd, {ratio("actuals_ytd", "budget_ytd")} AS attainment_ytd
FROM (
    SELECT f.month_start, f.units, f.bu_code, f.product_family, sum(b.marketing_fcast) AS budget,
        sum(f.marketing_fcast) AS marketing_fcast, sum(f.actuals) AS actuals
    FROM ({_planned_fact_sql("forecast")}) f JOIN ({_planned_fact_sql("budget")}) b
        ON {null_safe_match("f", "b", f"month_start, {GROUP}")}
    WHERE f.{KNOWN_UNITS} GROUP BY ALL
)
WINDOW so_far AS (
    PARTITION BY units, bu_code, product_family, year(month_start) ORDER BY month_start
)
"""

SNAPSHOT_REVISIONS = f"""
SELECT * EXCLUDE (dollars, quantity), lag(snapshot_month) OVER sent AS previous_snapshot,
    lag(dollars) OVER sent AS dollars_before, dollars AS dollars_after,
    lag(quantity) OVER sent AS quantity_before, quantity AS quantity_after
FROM (
    SELECT upper(bu_code) AS bu_code, upper(location_code) AS location_code,
        upper(geography) AS geography, upper(product_code_raw) AS product_code_raw,
        forecast_month, snapshot_month, sum(coalesce(forecast_dollars, 0)) AS dollars,
        sum(coalesce(forecast_quantity, 0)) AS quantity
    FROM ({loads.VALID_SHEET_ROWS}) GROUP BY ALL
)
WINDOW sent AS (PARTITION BY bu_code, location_code, geography, product_code_raw, forecast_month
    ORDER BY snapshot_month)
QUALIFY abs(dollars - dollars_before) > 1e-6 OR abs(quantity - quantity_before) > 1e-6
"""

SHARED_SKU_CLUSTERS = f"""
WITH RECURSIVE listed AS (
    SELECT DISTINCT bu_key, {key("product")} AS product_key, nullif(sku_key, '') AS sku_key
    FROM ({facts.CATALOG_SKU_MAP}) WHERE NOT is_alias AND bu_key IS NOT NULL AND product IS NOT NULL
), reached(bu_key, product_key, other) AS (
    SELECT bu_key, product_key, product_key FROM listed
    UNION
    SELECT r.bu_key, r.product_key, b.product_key FROM reached r
    JOIN listed a ON a.bu_key = r.bu_key AND a.product_key = r.other
    JOIN listed b ON b.bu_key = a.bu_key AND b.sku_key = a.sku_key
)
SELECT bu_key, product_key, min(other) AS cluster_key, count(*) AS cluster_size
FROM reached GROUP BY ALL
"""

# DuckDB computes edit distance on bytes, so first re-encode each pair as one byte per character.
_REENCODE_TEMPLATE = """array_to_string(
    [chr(list_position(letters, letter)) FOR letter IN string_split({}, '')], '')"""

SKIPPED_SKU_SUGGESTIONS = f"""
WITH codes AS (
    SELECT {key("bu_code")} AS bu_key, {key("product_code_raw")} AS product_key,
        count(*) AS skipped_rows
    FROM ({facts.MARKETING_SKIPPED}) WHERE bu_key != '' AND product_key != '' GROUP BY ALL
), candidates AS (
    SELECT *, list_distinct(string_split(product_key || sku_key, '')) AS letters
    FROM codes JOIN (SELECT DISTINCT bu_key, sku_key FROM ({facts.CATALOG_SKU_MAP})) USING (bu_key)
    WHERE sku_key != '' AND levenshtein(product_key, sku_key)
        <= if(strlen(product_key || sku_key) = length(product_key || sku_key), 2, 8)
), nearest AS (
    SELECT bu_key, product_key, sku_key AS suggested_sku,
        levenshtein({_REENCODE_TEMPLATE.format("product_key")}, {_REENCODE_TEMPLATE.format("sku_key")})::INT
            AS distance
    FROM candidates WHERE distance <= 2
    QUALIFY row_number() OVER (PARTITION BY bu_key, product_key ORDER BY distance, sku_key) = 1
)
FROM codes LEFT JOIN nearest USING (bu_key, product_key)
"""


def _proportional_fitting_sql(sweeps: int) -> str:
    base_sql = f"""
    SELECT month_start, {GROUP}, stats_fcast, marketing_fcast, stats_fcast AS reconciled_fcast
    FROM ({facts.ACCURACY_FACT}) WHERE {KNOWN_UNITS} AND stats_fcast > 0 AND marketing_fcast > 0
    """
    ctes = [f"step_0 AS ({base_sql})"]
    for step, margin in enumerate(("product_family", "marketing_manager") * sweeps):
        window_clause = f"OVER (PARTITION BY month_start, units, bu_code, {margin})"
        ctes.append(f"""step_{step + 1} AS (
            SELECT * REPLACE (reconciled_fcast * sum(marketing_fcast) {window_clause}
                / sum(reconciled_fcast) {window_clause} AS reconciled_fcast)
            FROM step_{step})""")
    return f"WITH {', '.join(ctes)} FROM step_{2 * sweeps}"


RECONCILE_STATS_TO_PLAN = _proportional_fitting_sql(sweeps=10)

FREQUENT_KEYS = f"""
SELECT field, key_value, sum(count(*)) OVER (PARTITION BY field)::BIGINT AS total_rows,
    count(*) AS approx_rows
FROM (
    SELECT unnest(['product', 'location']) AS field,
        unnest([{key("product_code_raw")}, {key("location_code")}]) AS key_value
    FROM marketing_forecast
)
WHERE key_value IS NOT NULL GROUP BY field, key_value QUALIFY approx_rows * 100 >= total_rows
"""
