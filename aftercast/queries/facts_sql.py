"""DuckDB SQL for each stage from the stored tables to the accuracy fact table."""

from aftercast.queries.common_sql import (
    GROUP,
    amount,
    bu_key,
    bu_label,
    key,
    month,
    strip_whitespace,
)

CATALOG_SKU_MAP = f"""
WITH tokens AS (
    SELECT *, unnest(coalesce(string_split(sku_list, '|'), [NULL])) AS token FROM product_catalog
), listed AS (
    SELECT {key("token")} AS sku_key, {key(bu_label("business_unit_code"))} AS bu_key,
        group_key AS product, {bu_label("business_unit_code")} AS bu_code,
        {bu_label("business_unit_name")} AS bu_name, product_family, marketing_manager,
        lower({strip_whitespace("salesforce_feature_mode")}) AS units
    FROM tokens
)
SELECT *, false AS is_alias FROM listed
UNION ALL
SELECT * REPLACE ('TOTAL CASEWORK' AS sku_key), true FROM listed
WHERE bu_key = 'D200' AND {key("product")} IN ('ARTISAN CASEWORK', 'SYNTHESIS CASEWORK')
"""

CATALOG_FROM_DIMENSIONS = """
SELECT product_code AS group_key, business_unit_code,
    coalesce((SELECT bu_name FROM dim_business_unit WHERE bu_code = business_unit_code),
        business_unit_code) AS business_unit_name,
    sku_list, product_family, marketing_manager, salesforce_feature_mode
FROM dim_product
"""

SKU_JOIN_CONDITION = (
    f"c.sku_key = {key('m.product_code_raw')} AND c.bu_key = {key('m.bu_code')}"
)

SPLIT_RULE_FILTER = f"""CASE WHEN c.sku_key != 'TOTAL CASEWORK' OR c.bu_key != 'D200' THEN true
    WHEN {key("m.location_code")} = 'LOC1020' THEN {key("c.product")} = 'ARTISAN CASEWORK'
    WHEN {key("m.location_code")} = 'LOC1080' THEN {key("c.product")} = 'SYNTHESIS CASEWORK'
    ELSE true END"""

MARKETING_MAPPED = f"""
SELECT {month("forecast_month")} AS month_start, m.bu_code AS source_bu,
    product_code_raw AS source_product, c.* EXCLUDE (sku_key, bu_key, is_alias),
    {amount("if(units = 'quantity', forecast_quantity, forecast_dollars)")} AS marketing_fcast
FROM marketing_forecast m JOIN ({CATALOG_SKU_MAP}) c ON {SKU_JOIN_CONDITION}
WHERE forecast_month IS NOT NULL AND upper(geography) = 'AMERICAS' AND {SPLIT_RULE_FILTER}
"""

MARKETING_SKIPPED = f"""
SELECT bu_code, product_code_raw, forecast_month, 'Not in product catalog master' AS reason
FROM marketing_forecast m ANTI JOIN ({CATALOG_SKU_MAP}) c ON {SKU_JOIN_CONDITION}
WHERE forecast_month IS NOT NULL AND upper(geography) = 'AMERICAS'
"""

MARKETING_ROLLUP = f"""
SELECT month_start, {GROUP}, sum(marketing_fcast) AS marketing_fcast, count(*) AS mapped_rows
FROM ({MARKETING_MAPPED}) GROUP BY ALL
"""

ACTUALS_ROLLUP = f"""
SELECT {month("month_start")} AS month_start, {key("product_code")} AS product_key,
    {bu_key("bu_code")} AS bu_key, sum({amount("actuals")}) AS actuals
FROM actuals_monthly WHERE month_start IS NOT NULL GROUP BY ALL
"""

KEYED_STATS = f"""
SELECT {month("forecast_month")} AS month_start, {key("product_code")} AS product_key,
    {bu_key("bu_code")} AS bu_key, {key("model_type")} AS model,
    forecast_value, recommended_model, run_id
FROM stats_forecast WHERE forecast_month IS NOT NULL
"""

CHOSEN_STATS = f"""
SELECT *, if(bool_or(model = 'BLEND') OVER (PARTITION BY month_start, product_key, bu_key),
    'blend', 'recommended') AS basis
FROM ({KEYED_STATS}) QUALIFY if(basis = 'blend', model = 'BLEND', recommended_model)
"""

STATS_ROLLUP = f"""
SELECT month_start, product_key, bu_key, basis, sum({amount("forecast_value")}) AS stats_fcast
FROM ({CHOSEN_STATS}) GROUP BY ALL
"""

ACCURACY_FACT = f"""
WITH planned AS (
    SELECT *, {key("product")} AS product_key, {key("bu_code")} AS bu_key FROM ({MARKETING_ROLLUP})
), joined AS (
    SELECT month_start, {GROUP}, coalesce(actuals, 0) AS actuals,
        coalesce(stats_fcast, 0) AS stats_fcast, marketing_fcast
    FROM planned
    LEFT JOIN ({ACTUALS_ROLLUP}) USING (month_start, product_key, bu_key)
    LEFT JOIN ({STATS_ROLLUP}) USING (month_start, product_key, bu_key)
)
SELECT *, abs(actuals - stats_fcast) AS stats_abs_error,
    abs(actuals - marketing_fcast) AS marketing_abs_error
FROM joined
"""

COMPLETE_MONTHS = f"""
SELECT {month("forecast_month")} FROM marketing_forecast
INTERSECT SELECT {month("forecast_month")} FROM stats_forecast
INTERSECT SELECT {month("month_start")} FROM actuals_monthly
"""
