"""Budget attainment and forecast revisions derived from the planning sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aftercast.analysis.history import FLOAT_TOLERANCE
from aftercast.functions.metrics import abs_error, zero_if_missing, safe_divide
from aftercast.operators.catalog import DOLLARS, QUANTITY
from aftercast.operators.fact import join_rollup, filter_scored_units, with_product_key
from aftercast.operators.mapping import roll_up_marketing
from aftercast.operators.relational import sum_columns
from aftercast.operators.rollups import roll_up_actuals
from aftercast.rules import DEFAULT_RULES, Rules
from aftercast.sources.sheets import FORECAST_KEY, PLANNING_KEY

_YTD_COLUMNS = {
    "budget": "budget_ytd",
    "marketing_fcast": "marketing_ytd",
    "actuals": "actuals_ytd",
}


def compare_budget_forecast_actuals(
    plan: DataFrame,
    catalog: DataFrame,
    actuals: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return monthly and year-to-date budget, forecast and actuals per product family."""
    measures = {"budget": "budget", "marketing_fcast": "forecast"}
    plan_rollup = with_product_key(
        filter_scored_units(roll_up_marketing(plan, catalog, rules, measures))
    )
    family_key = ("units", "bu_code", "product_family")
    ytd_window = Window.partitionBy(*family_key, F.year("month_start")).orderBy(
        "month_start"
    )
    return (
        join_rollup(plan_rollup, roll_up_actuals(actuals, rules), "actuals")
        .groupBy("month_start", *family_key)
        .agg(*sum_columns(*_YTD_COLUMNS))
        .withColumns(
            {
                ytd_name: F.sum(name).over(ytd_window)
                for name, ytd_name in _YTD_COLUMNS.items()
            }
        )
        .withColumn("attainment_ytd", safe_divide("actuals_ytd", "budget_ytd"))
    )


def find_snapshot_revisions(snapshots: DataFrame) -> DataFrame:
    """Return each key's forecast changes between successive snapshots that contain the key."""
    unit_types = (DOLLARS, QUANTITY)
    snapshot_window = Window.partitionBy(*FORECAST_KEY).orderBy("snapshot_month")
    lag_cols = {
        f"{unit}_before": F.lag(f"{unit}_after").over(snapshot_window)
        for unit in unit_types
    }
    max_change = F.greatest(
        *(abs_error(f"{unit}_after", f"{unit}_before") for unit in unit_types)
    )
    key_cols = [F.upper(name).alias(name) for name in PLANNING_KEY]
    return (
        snapshots.groupBy(*key_cols, "forecast_month", "snapshot_month")
        .agg(
            *(
                F.sum(zero_if_missing(f"forecast_{unit}")).alias(f"{unit}_after")
                for unit in unit_types
            )
        )
        .withColumns(
            {
                "previous_snapshot": F.lag("snapshot_month").over(snapshot_window),
                **lag_cols,
            }
        )
        .filter(max_change > FLOAT_TOLERANCE)
        .select(
            *FORECAST_KEY,
            "snapshot_month",
            "previous_snapshot",
            *(
                f"{unit}_{suffix}"
                for unit in unit_types
                for suffix in ("before", "after")
            ),
        )
    )
