"""DuckDB SQL for the dashboards and their layouts."""

from aftercast.queries.common_sql import KNOWN_UNITS, ratio, strip_whitespace, winner
from aftercast.queries.facts_sql import ACCURACY_FACT


def _build_metrics_sql(group_fields: str) -> str:
    metric_exprs = (
        f"""unnest([{ratio("sum(actuals)", f"sum({side}_fcast)")},
            {ratio(f"sum({side}_abs_error)", "sum(actuals)")}]) AS {column}"""
        for side, column in (("stats", "stats_model"), ("marketing", "marketing"))
    )
    return f"""
    SELECT month_start, units, unnest(line), unnest(['accuracy', 'wape']) AS metric,
        {", ".join(metric_exprs)}
    FROM (SELECT *, struct_pack({group_fields}) AS line FROM ({ACCURACY_FACT}))
    WHERE {KNOWN_UNITS} GROUP BY month_start, units, line
    """


GRAND_TOTALS = _build_metrics_sql(
    "scope := 'Total', bu_code := 'ALL', bu_name := 'Total'"
)
BU_TOTALS = _build_metrics_sql("scope := 'BU', bu_code, bu_name")
DASHBOARD_TOTALS = f"({BU_TOTALS}) UNION ALL ({GRAND_TOTALS})"
DASHBOARD_FAMILY = _build_metrics_sql("bu_code, bu_name, product_family")
DASHBOARD_MANAGER = _build_metrics_sql("bu_code, bu_name, marketing_manager")
DASHBOARD_PRODUCT = f"""
FROM ({_build_metrics_sql("bu_code, bu_name, product, marketing_manager")}) WHERE metric = 'accuracy'
"""

_WINNER = winner(
    "if(metric = 'wape', stats_model, abs(stats_model - 1))",
    "if(metric = 'wape', marketing, abs(marketing - 1))",
)
_SECTION_ORDER = """list_position(['D100', 'D200', 'D300'], bu_code) NULLS LAST, bu_code, bu_name,
    units DESC"""
_WINNER_ORDER = (
    f"{_SECTION_ORDER}, list_position(['Stats Model', 'Marketing'], winner) NULLS LAST"
)

LAYOUT_TOTALS = f"""
SELECT *, {_WINNER} AS winner, metric = 'wape' AS hidden,
    bu_name || ' (' || bu_code || ')' AS bu_label,
    if(units = 'quantity', 'Quantity', 'Dollars') AS units_label,
    row_number() OVER (PARTITION BY month_start ORDER BY scope DESC, {_SECTION_ORDER}, metric) AS row_no
FROM ({DASHBOARD_TOTALS}) WHERE bu_name IS NOT NULL
"""

LAYOUT_FAMILY = f"""
SELECT *, {_WINNER} AS winner,
    row_number() OVER (PARTITION BY month_start, metric ORDER BY {_WINNER_ORDER},
        if(metric = 'accuracy', lower({strip_whitespace("product_family")}), ''), product_family) AS row_no
FROM ({DASHBOARD_FAMILY}) WHERE bu_name IS NOT NULL AND product_family IS NOT NULL
"""

LAYOUT_MANAGER = f"""
SELECT * EXCLUDE (metric), {_WINNER} AS winner,
    row_number() OVER (PARTITION BY month_start ORDER BY {_WINNER_ORDER}, marketing_manager)
        AS row_no
FROM ({DASHBOARD_MANAGER})
WHERE metric = 'accuracy' AND bu_name IS NOT NULL AND marketing_manager IS NOT NULL
"""

LAYOUT_PRODUCT = f"""
WITH lines AS (
    SELECT *, nullif({strip_whitespace("marketing_manager")}, '') AS manager_name,
        nullif({strip_whitespace("product")}, '') AS product_name
    FROM ({DASHBOARD_PRODUCT}) WHERE bu_name IS NOT NULL AND product IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY month_start, units, bu_code, bu_name, product
        ORDER BY marketing_manager NULLS LAST) = 1
)
SELECT * EXCLUDE (metric, manager_name, product_name), {_WINNER} AS winner,
    manager_name IS NULL OR product_name IS NULL OR stats_model IS NULL OR marketing IS NULL
        OR (stats_model = 0 AND marketing = 0) AS hidden,
    row_number() OVER (PARTITION BY month_start ORDER BY {_WINNER_ORDER},
        coalesce(manager_name, 'ZZZZZZ'), coalesce(product_name, 'ZZZZZZ'), product) AS row_no
FROM lines
"""
