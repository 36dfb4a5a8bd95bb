"""DuckDB SQL for the source readers and table loads."""

from aftercast.queries.common_sql import (
    amount,
    bu_key,
    bu_label,
    key,
    month,
    parse_date,
    strip_whitespace,
)


def _parse_number(cell_index: int) -> str:
    text = strip_whitespace(f"cells[{cell_index}]")
    pattern = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN try_cast({text} AS DOUBLE) END"


def _concat_distinct(expr: str) -> str:
    return f"coalesce(array_to_string(list_sort(list_distinct(list({expr}))), ','), '')"


MARKETING_SHEET_PARSE = f"""
SELECT sheet_id, line_no, snapshot_month,
    {strip_whitespace("cells[2]")} AS bu_code, {strip_whitespace("cells[3]")} AS location_code,
    {strip_whitespace("cells[4]")} AS geography, {strip_whitespace("cells[5]")} AS product_code_raw,
    make_date(2000 + coalesce(try_cast(year_digits AS INT), 26), month_number, 1) AS forecast_month,
    {_parse_number(8)} AS forecast_dollars, {_parse_number(11)} AS forecast_quantity,
    {_parse_number(7)} AS budget_dollars, {_parse_number(10)} AS budget_quantity
FROM (
    SELECT *, regexp_extract(upper(cells[1]), 'FY([0-9][0-9])', 1) AS year_digits,
        list_position(string_split('JAN FEB MAR APR MAY JUN JUL AUG SEP OCT NOV DEC', ' '),
            {key("cells[6]")}) AS month_number
    FROM marketing_sheet
)
WHERE line_no >= 6 AND month_number IS NOT NULL
"""

MARKETING_LOAD_DRY_RUN = f"""
SELECT sheet_id, snapshot_month,
    CASE WHEN max(line_no) < 6 THEN 'no_data' WHEN max(len(cells)) < 11 THEN 'too_narrow'
        WHEN count(forecast_month) = 0 THEN 'no_month_rows'
        WHEN count(DISTINCT month(forecast_month)) < 12 THEN 'missing_months' ELSE 'ok'
    END AS status,
    count(forecast_month) AS parsed_rows, {_concat_distinct("month(forecast_month)")} AS months,
    {_concat_distinct("upper(bu_code)")} AS bu_codes, {_concat_distinct("upper(location_code)")} AS location_codes
FROM marketing_sheet LEFT JOIN ({MARKETING_SHEET_PARSE}) USING (sheet_id, line_no, snapshot_month)
GROUP BY ALL
"""

VALID_SHEET_ROWS = f"""
FROM ({MARKETING_SHEET_PARSE})
SEMI JOIN (FROM ({MARKETING_LOAD_DRY_RUN}) WHERE status = 'ok') USING (sheet_id, snapshot_month)
"""

MARKETING_SNAPSHOT_LOAD = f"""
FROM ({VALID_SHEET_ROWS})
QUALIFY snapshot_month = max(snapshot_month) OVER (PARTITION BY upper(bu_code),
    upper(location_code), upper(geography), upper(product_code_raw), forecast_month)
"""

MARKETING_PULL_READ = f"""
SELECT bu AS bu_code, location_code, geography, product AS product_code_raw,
    {parse_date("date_text")} AS forecast_month, forecast_dollars, forecast_quantity
FROM marketing_pull
"""

ACTUALS_FEED_LATEST = f"""
SELECT product_code, bu_code, month_start, actuals, bookings, source_file, load_batch_id, load_dtm
FROM (
    SELECT *, {key("product")} AS product_code, {key("division")} AS bu_code,
        {month(parse_date("month_text"))} AS month_start
    FROM actuals_feed
)
WHERE product IS NOT NULL AND division IS NOT NULL AND month_start IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY product_code, bu_code, month_start
    ORDER BY load_dtm DESC, row_id DESC) = 1
"""

_ACTUALS_JOIN_CONDITION = f"""i.product_code = {key("s.product_code")} AND i.bu_code = {key("s.bu_code")}
    AND i.month_start = {month("s.month_start")}"""

ACTUALS_UPSERT_LOAD = f"""
WITH winners AS (
    FROM ({ACTUALS_FEED_LATEST}) i
    ANTI JOIN actuals_monthly s ON {_ACTUALS_JOIN_CONDITION} AND s.load_dtm > i.load_dtm
)
SELECT * FROM actuals_monthly s ANTI JOIN winners i ON {_ACTUALS_JOIN_CONDITION}
UNION ALL SELECT * FROM winners
"""

STATS_MONTH_FOLDERS = f"""
SELECT coalesce('stats_model_forecasts_' || strftime(forecast_month, '%Y-%b'), 'undated')
        AS folder_name,
    {month("forecast_month")} AS month_start, count(*) AS row_count,
    count(DISTINCT run_id) AS run_count, sum({amount("forecast_value")}) AS forecast_sum
FROM stats_forecast GROUP BY ALL
"""

ENTRY_KEY = (
    f"{key('group_key')} AS product_code, {bu_key('business_unit_code')} AS bu_code"
)

CATALOG_ENTRIES = f"""
SELECT * EXCLUDE (row_id) FROM (SELECT {ENTRY_KEY}, * FROM catalog_master)
WHERE group_key IS NOT NULL AND business_unit_code IS NOT NULL
QUALIFY row_id = max(row_id) OVER (PARTITION BY product_code, bu_code)
"""

CATALOG_BU_LOAD = f"""
WITH entries AS ({CATALOG_ENTRIES}), held AS (SELECT {ENTRY_KEY}, * FROM product_catalog)
SELECT * EXCLUDE (product_code, bu_code), 'kept' AS load_action
FROM held ANTI JOIN entries USING (product_code, bu_code)
UNION ALL
SELECT group_key, {bu_label("business_unit_code")}, {bu_label("business_unit_name")}, sku_list,
    product_family, marketing_manager, salesforce_feature_mode,
    if(EXISTS (FROM held h WHERE h.product_code = e.product_code AND h.bu_code = e.bu_code),
        'updated', 'inserted')
FROM entries e
"""
