"""The three ingestion routes for the monthly report inputs.

========= ========================= ==================== ===================
route     marketing                 catalog              actuals
========= ========================= ==================== ===================
``db``    ``marketing_forecast``    ``product_catalog``  ``actuals_monthly``
``files`` ``marketing_pull``        ``catalog_master``   ``actuals_feed``
``sheet`` ``marketing_sheet``       ``catalog_master``   ``actuals_feed``
========= ========================= ==================== ===================

All three read the month's model forecasts from ``stats_forecast``. If a stats library is provided,
the two file routes read them from its folder for the month instead.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame

from aftercast.errors import InputError, TableNotFoundError
from aftercast.operators.catalog import catalog_from_dimensions
from aftercast.operators.fact import Inputs
from aftercast.periods import Period, month_text
from aftercast.rules import DEFAULT_RULES, Rules
from aftercast.session import run_concurrently
from aftercast.sources import Tables, sheets
from aftercast.sources.exports import (
    get_latest_actuals,
    parse_actuals_feed,
    parse_marketing_pull,
)
from aftercast.sources.stats_library import StatsLibrary
from aftercast.storage import materialize

logger = logging.getLogger(__name__)

DB = "db"
FILES = "files"
SHEET = "sheet"
FILE_ROUTES = (FILES, SHEET)
ROUTES = (DB, *FILE_ROUTES)


@dataclass(frozen=True)
class RouteInputs:
    """One month's inputs and source metadata from an ingestion route.

    Attributes:
        inputs: The month's rows, ready for scoring.
        as_received: The same sources before filtering, used by the quality checks.
        catalog_table: Name of the catalog's source table.
        sheet_statuses: Validation status of each sheet (``sheet`` route only).
    """

    inputs: Inputs
    as_received: Inputs
    catalog_table: str
    sheet_statuses: DataFrame | None = None


def validate_route(route: str) -> None:
    if route not in ROUTES:
        raise ValueError(f"source must be one of {', '.join(ROUTES)}, got {route!r}")


def read_stored_catalog(tables: Tables) -> DataFrame:
    """Read the catalog by product and BU, falling back to the dimension tables if it is missing."""
    try:
        return tables.read("product_catalog")
    except TableNotFoundError as error:
        logger.warning("%s; using the product and BU dimensions instead", error)
        return catalog_from_dimensions(
            tables.read("dim_product"), tables.read("dim_business_unit")
        )


def read_stored_inputs(tables: Tables, period: Period | None = None) -> Inputs:
    """Read the stored tables, optionally filtered to a period. File listing runs concurrently."""
    return Inputs(
        *run_concurrently(
            tables.spark,
            lambda: tables.read("marketing_forecast", period),
            lambda: read_stored_catalog(tables),
            lambda: tables.read("stats_forecast", period),
            lambda: tables.read("actuals_monthly", period),
        )
    )


def read_period_inputs(
    tables: Tables,
    route: str,
    period: Period,
    rules: Rules = DEFAULT_RULES,
    file_stats_df: DataFrame | None = None,
) -> Inputs:
    """Read a period's inputs via ``route``. The file routes use ``file_stats_df`` if provided."""
    validate_route(route)
    if route == DB:
        return read_stored_inputs(tables, period)
    if route == FILES:
        marketing_df = parse_marketing_pull(tables.read("marketing_pull"))
    else:
        marketing_df = sheets.read_forecast(
            tables.read("marketing_sheet"), rules, period
        ).rows
    return _build_file_inputs(tables, marketing_df, period, file_stats_df).inputs


def read_month_inputs(
    tables: Tables,
    route: str,
    month: date,
    rules: Rules = DEFAULT_RULES,
    stats_library: StatsLibrary | None = None,
) -> Inputs:
    """Read a month's inputs via ``route`` for a single scoring pass without quality checks.

    The file routes raise ``InputError`` if the month has no model forecasts.
    """
    stats_df = _read_file_stats(route, month, stats_library)
    inputs = read_period_inputs(tables, route, Period.month(month), rules, stats_df)
    if route in FILE_ROUTES:
        require_stats(inputs, month)
    return inputs


def deliver(
    tables: Tables,
    route: str,
    month: date,
    rules: Rules = DEFAULT_RULES,
    stats_library: StatsLibrary | None = None,
) -> RouteInputs:
    """Read a month's inputs via ``route``, along with the data needed by the quality checks.

    The marketing rows are materialized because the checks and the report scan them six times.
    """
    validate_route(route)
    period = Period.month(month)
    stats_df = _read_file_stats(route, month, stats_library)
    if route == DB:
        inputs = with_marketing_extracted(read_stored_inputs(tables, period))
        catalog_table = (
            "product_catalog" if tables.has("product_catalog") else "dim_product"
        )
        return RouteInputs(inputs, inputs, catalog_table)
    if route == FILES:
        marketing_df = parse_marketing_pull(tables.read("marketing_pull"))
        statuses_df = None
    else:
        lines_df = tables.read("marketing_sheet")
        statuses_df = sheets.sheet_statuses(lines_df, rules)
        accepted_df = sheets.drop_rejected_sheets(
            sheets.parse_sheets(lines_df, rules), statuses_df
        )
        marketing_df = sheets.current_forecast(accepted_df)
    route_inputs = _build_file_inputs(
        tables, materialize(marketing_df, "marketing"), period, stats_df
    )
    return replace(route_inputs, sheet_statuses=statuses_df)


def with_marketing_extracted(inputs: Inputs) -> Inputs:
    """Return the inputs with marketing, the largest, materialized to scratch storage for reuse."""
    return replace(inputs, marketing=materialize(inputs.marketing, "marketing"))


def _read_file_stats(
    route: str, month: date, library: StatsLibrary | None
) -> DataFrame | None:
    return library.read_month(month) if library and route in FILE_ROUTES else None


def _build_file_inputs(
    tables: Tables,
    marketing_df: DataFrame,
    period: Period,
    file_stats_df: DataFrame | None,
) -> RouteInputs:
    if file_stats_df is not None:
        tables = tables.replacing(stats_forecast=file_stats_df)
    catalog_df, all_stats_df, feed_df = tables.read_each(
        "catalog_master", "stats_forecast", "actuals_feed"
    )
    stats_df = all_stats_df.filter(period.contains("forecast_month"))
    return RouteInputs(
        inputs=Inputs(
            marketing_df, catalog_df, stats_df, get_latest_actuals(feed_df)
        ).dated(period.contains),
        as_received=Inputs(
            marketing_df, catalog_df, stats_df, parse_actuals_feed(feed_df)
        ),
        catalog_table="catalog_master",
    )


def require_stats(inputs: Inputs, month: date) -> None:
    """Raise ``InputError`` if the inputs contain no model forecasts.

    Without a quality gate, such a month would otherwise be scored as all zeros.
    """
    if inputs.stats.isEmpty():
        raise InputError(f"there are no model forecasts for {month_text(month)}")
