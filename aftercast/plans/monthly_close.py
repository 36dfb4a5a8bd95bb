"""Monthly close: load the three sources, then publish the report, comparison and trend."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aftercast.errors import InputError
from aftercast.periods import MonthLike, Period, month_text, resolve_month
from aftercast.plans import loads, routes
from aftercast.plans.dual_run import validate_baseline, run_comparison
from aftercast.plans.monthly_report import run_monthly_report
from aftercast.plans.outputs import Outputs
from aftercast.plans.trend_report import (
    TOP_N,
    WINDOW_MONTHS,
    validate_top_n,
    run_trend_report,
)
from aftercast.plans.warehouse import Warehouse
from aftercast.quality import gate
from aftercast.rules import DEFAULT_RULES, Rules
from aftercast.sources import Tables
from aftercast.sources.stats_library import StatsLibrary

_CLOSE_TABLE = "close"


@dataclass(frozen=True)
class CloseOptions:
    """Options for a monthly close, validated on construction before any data is loaded.

    Attributes:
        month: The month to close. Defaults to the previous month.
        baseline: The route to compare the report with, or ``none``.
        plan_year: The year whose marketing forecast the sheets overwrite, regardless of ``month``.
        snapshot_month: Load the sheets under this month instead of their submission month.
    """

    month: MonthLike = None
    baseline: str = routes.FILES
    quality_mode: str = gate.FAIL
    window_months: int = WINDOW_MONTHS
    top_n: int = TOP_N
    plan_year: int = loads.PLAN_YEAR
    snapshot_month: MonthLike = None
    skip_actuals_load: bool = False
    skip_marketing_load: bool = False
    skip_catalog_load: bool = False
    skip_trend: bool = False

    def __post_init__(self) -> None:
        Period.trailing(self.month, self.window_months)
        resolve_month(self.snapshot_month)
        validate_baseline(self.baseline)
        validate_top_n(self.top_n)
        gate.validate_mode(self.quality_mode)


@dataclass(frozen=True)
class CloseResult:
    """The published output of each step, or None if the step was skipped."""

    dashboards: DataFrame
    comparison: DataFrame | None
    trend: DataFrame | None


def run_monthly_close(
    warehouse: Warehouse,
    output_dir: str,
    options: CloseOptions,
    rules: Rules = DEFAULT_RULES,
    stats_library: StatsLibrary | None = None,
) -> CloseResult:
    """Run the close steps in order, failing fast on the first error.

    Every step is atomic and idempotent, so an interrupted close is safe to rerun.
    ``stats_library`` provides the model forecasts for the baseline.
    """
    month = resolve_month(options.month)
    _load_sources(warehouse, options, rules)
    dashboards = run_monthly_report(
        warehouse, output_dir, month, routes.DB, options.quality_mode, rules
    )
    comparison = run_comparison(
        warehouse,
        output_dir,
        month,
        routes.DB,
        options.baseline,
        rules,
        dashboards,
        stats_library,
    )
    trend = None
    if not options.skip_trend:
        trend = run_trend_report(
            warehouse,
            output_dir,
            month,
            options.window_months,
            options.top_n,
            options.quality_mode,
            rules,
        )
    _record_close(warehouse, output_dir, month, rules)
    return CloseResult(dashboards, comparison, trend)


def open_close(origin: Tables, output_dir: str, month: date) -> tuple[Warehouse, Rules]:
    """Return the warehouse as of the end of a month's close, and the rules the close used."""
    closes = Outputs(origin.spark, output_dir).closes()
    partition = month_text(month)
    if partition not in closes.parts(_CLOSE_TABLE):
        raise InputError(f"{output_dir} holds no finished close of {partition}")
    record = closes.read(_CLOSE_TABLE, [partition]).first()
    warehouse = Warehouse(origin, record.warehouse, record.version)
    return warehouse, Rules.from_dict(json.loads(record.rules))


def _record_close(
    warehouse: Warehouse, output_dir: str, month: date, rules: Rules
) -> None:
    metadata = {
        "warehouse": F.lit(warehouse.store.folder.absolute()),
        "version": F.lit(warehouse.store.version()),
        "rules": F.lit(json.dumps(asdict(rules))),
    }
    record = Period.month(month).calendar(warehouse.spark).withColumns(metadata)
    with Outputs(warehouse.spark, output_dir).closes().update() as update:
        update.write(_CLOSE_TABLE, record, month_text(month))


def _load_sources(warehouse: Warehouse, options: CloseOptions, rules: Rules) -> None:
    """Load the sources, validating sheets first so a bad export fails before any table changes."""
    lines = statuses = None
    if not options.skip_marketing_load:
        lines = loads.read_sheet_lines(warehouse, options.snapshot_month)
        statuses = loads.dry_run_sheets(lines, rules, options.plan_year)
    if not options.skip_actuals_load:
        loads.load_actuals(warehouse)
    if not options.skip_marketing_load:
        loads.load_snapshots(warehouse, lines, rules, statuses)
        loads.adopt_plan_year(warehouse, options.plan_year)
    if not options.skip_catalog_load:
        loads.load_catalog(warehouse, rules)
