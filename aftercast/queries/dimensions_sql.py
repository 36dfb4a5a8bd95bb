"""DuckDB SQL for comparing and syncing the product dimension with the catalog file."""

from aftercast.queries.common_sql import key, over, strip_whitespace
from aftercast.queries.loads_sql import CATALOG_ENTRIES, ENTRY_KEY
from aftercast.queries.reports_sql import MONTHLY_REPORT_DIM_FALLBACK, outer_join

_ENTRY_COLUMNS = """e.product_code, e.bu_code, e.sku_list, e.product_family, e.marketing_manager,
    e.salesforce_feature_mode"""
_PRODUCT_JOIN_CONDITION = f"e.product_code = {key('d.product_code')}"
_BU_JOIN_CONDITION = f"e.bu_code = {key('d.business_unit_code')}"
_SINGLE_BU_ENTRIES = (
    f"FROM ({CATALOG_ENTRIES}) QUALIFY count(*) OVER (PARTITION BY product_code) = 1"
)
_EXCLUDED_PRODUCTS = (
    f"SELECT {key('product_code')} FROM sync_exclusions WHERE product_code IS NOT NULL"
)

_NORMALIZED_ATTRIBUTES = f"""{key("e.sku_list")} AS sku_list_catalog, {key("d.sku_list")} AS sku_list_db,
    {strip_whitespace("e.product_family")} AS family_catalog, {strip_whitespace("d.product_family")} AS family_db,
    {strip_whitespace("e.marketing_manager")} AS manager_catalog,
    {strip_whitespace("d.marketing_manager")} AS manager_db,
    lower({strip_whitespace("e.salesforce_feature_mode")}) AS units_catalog,
    lower({strip_whitespace("d.salesforce_feature_mode")}) AS units_db"""
_MISMATCH_CONDITION = " OR ".join(
    f"{attribute}_catalog IS DISTINCT FROM {attribute}_db"
    for attribute in ("sku_list", "family", "manager", "units")
)

DIM_MISSING_KEYS = f"""
SELECT {_ENTRY_COLUMNS} FROM ({CATALOG_ENTRIES}) e ANTI JOIN dim_product d ON {_PRODUCT_JOIN_CONDITION} AND {_BU_JOIN_CONDITION}
"""

DIM_ATTRIBUTE_MISMATCHES = f"""
SELECT d.product_code, e.bu_code, {_NORMALIZED_ATTRIBUTES}
FROM ({CATALOG_ENTRIES}) e JOIN dim_product d ON {_PRODUCT_JOIN_CONDITION} AND {_BU_JOIN_CONDITION} WHERE {_MISMATCH_CONDITION}
"""

DIM_REVIEW_QUEUE = f"""
SELECT d.product_code, e.bu_code AS bu_code_catalog, {key("d.business_unit_code")} AS bu_code_db,
    {_NORMALIZED_ATTRIBUTES}, e.product_code NOT IN ({_EXCLUDED_PRODUCTS}) AS approved
FROM ({_SINGLE_BU_ENTRIES}) e JOIN dim_product d ON {_PRODUCT_JOIN_CONDITION}
WHERE bu_code_catalog IS DISTINCT FROM bu_code_db OR {_MISMATCH_CONDITION}
"""

DIM_SAFE_ADDITIONS = f"""
SELECT {_ENTRY_COLUMNS} FROM ({_SINGLE_BU_ENTRIES}) e ANTI JOIN dim_product d ON {_PRODUCT_JOIN_CONDITION}
"""

PRODUCT_BU_ADDITIONS = f"""
WITH held AS (
    SELECT {ENTRY_KEY} FROM product_catalog
    WHERE group_key IS NOT NULL AND business_unit_code IS NOT NULL
)
SELECT product_code, bu_code, product_code NOT IN (SELECT product_code FROM held)
    AND bu_code = min(bu_code) OVER (PARTITION BY product_code) AS is_primary
FROM ({CATALOG_ENTRIES}) ANTI JOIN held USING (product_code, bu_code)
WHERE product_code NOT IN ({_EXCLUDED_PRODUCTS})
"""

MULTI_BU_PRODUCTS = f"""
SELECT product_code, count(*)::INT AS bu_count FROM ({CATALOG_ENTRIES})
GROUP BY ALL HAVING bu_count > 1
"""

DIM_SYNC_SUMMARY = f"""
WITH queue AS ({DIM_REVIEW_QUEUE})
SELECT (SELECT count(*) FROM catalog_master) AS catalog_rows,
    (SELECT count(DISTINCT {key("group_key")}) FROM catalog_master) AS catalog_products,
    (SELECT count(*) FROM dim_product) AS dim_rows,
    (SELECT count(DISTINCT {key("product_code")}) FROM dim_product) AS dim_products,
    (SELECT count(*) FROM ({DIM_SAFE_ADDITIONS})) AS safe_add_rows,
    (SELECT count(*) FROM queue) AS review_rows,
    (SELECT count(*) FROM ({MULTI_BU_PRODUCTS})) AS multi_bu_codes,
    (SELECT count(*) FROM ({PRODUCT_BU_ADDITIONS})) AS bu_addition_rows,
    (SELECT count(*) FROM queue WHERE approved) AS approved_rows,
    (SELECT coalesce(string_agg(product_code, ',' ORDER BY product_code), '')
        FROM queue WHERE NOT approved) AS excluded_products
"""

DIM_PRODUCT_SYNC = f"""
WITH approved AS (FROM ({DIM_REVIEW_QUEUE}) WHERE approved)
SELECT *, false AS updated FROM dim_product ANTI JOIN approved USING (product_code)
UNION ALL
SELECT product_code, bu_code_catalog, family_catalog, manager_catalog, units_catalog,
    sku_list_catalog, TIMESTAMP '2026-07-10 00:00:00', true
FROM approved
"""

_CHANGES = " UNION ALL ".join(
    f"""
    SELECT product_code, '{column}' AS attribute, b.{column} AS value_before, a.{column} AS value_after
    FROM dim_product b JOIN synced a USING (product_code) WHERE b.{column} IS DISTINCT FROM a.{column}
    """
    for column in (
        "business_unit_code",
        "product_family",
        "marketing_manager",
        "salesforce_feature_mode",
        "sku_list",
    )
)

DIM_SYNC_CHANGES = f"WITH synced AS ({DIM_PRODUCT_SYNC}) {_CHANGES}"

_FAMILY_METRICS = f"FROM ({MONTHLY_REPORT_DIM_FALLBACK}) WHERE dashboard = 'family'"
_SYNC_COMPARISON = outer_join(
    _FAMILY_METRICS,
    over(_FAMILY_METRICS, dim_product=DIM_PRODUCT_SYNC),
    "units, bu_code, bu_name, product_family",
    """l.stats_model AS stats_before, r.stats_model AS stats_after,
    l.marketing AS marketing_before, r.marketing AS marketing_after,
    r.stats_model - l.stats_model AS stats_delta, r.marketing - l.marketing AS marketing_delta""",
)

DIM_SYNC_IMPACT = f"""
SELECT * REPLACE (replace(replace(presence, 'left', 'before'), 'right', 'after') AS presence)
FROM ({_SYNC_COMPARISON})
"""
