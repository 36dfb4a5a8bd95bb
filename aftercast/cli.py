"""The command line: one subcommand per job."""

from __future__ import annotations

import inspect
import json
import logging
from argparse import (
    ArgumentParser,
    ArgumentTypeError,
    Namespace,
    RawDescriptionHelpFormatter,
)
from collections.abc import Callable, Container, Sequence
from dataclasses import fields, replace
from datetime import date
from pathlib import Path
from typing import Any

from pyspark.sql import SparkSession

from aftercast.errors import AftercastError
from aftercast.periods import Period, month_text, resolve_month
from aftercast.plans import loads, routes
from aftercast.plans.backfill import run_backfill
from aftercast.plans.close_signoff import BLOCKING, run_close_signoff
from aftercast.plans.cutover import run_cutover_evidence
from aftercast.plans.dimension_sync import run_dimension_sync
from aftercast.plans.dual_run import BASELINES, run_comparison
from aftercast.plans.fact_refresh import run_fact_refresh
from aftercast.plans.monthly_close import CloseOptions, run_monthly_close
from aftercast.plans.monthly_report import run_file_report, run_monthly_report
from aftercast.plans.tie_out import run_tie_out
from aftercast.plans.trend_report import TOP_N, WINDOW_MONTHS, run_trend_report
from aftercast.plans.warehouse import Warehouse
from aftercast.quality import gate
from aftercast.quality.sign_off import TOLERANCE
from aftercast.queries.listing import discover_queries
from aftercast.rules import DEFAULT_RULES, Rules
from aftercast.session import build_session
from aftercast.sources import CatalogTables, FolderTables, JdbcTables, Tables
from aftercast.sources.delimited import read_sheet_exports, write_csv
from aftercast.sources.stats_library import StatsLibrary
from aftercast.storage import Store
from aftercast.storage.folder import Folder

logger = logging.getLogger("aftercast")


def _month(text: str) -> date:
    try:
        return resolve_month(text)
    except ValueError as error:
        raise ArgumentTypeError(str(error)) from None


def _positive(text: str) -> int:
    if not text.isdecimal() or int(text) < 1:
        raise ArgumentTypeError(f"expected a whole number from 1, got {text!r}")
    return int(text)


def _json_file(path: str) -> dict[str, Any]:
    try:
        return json.loads(Path(path).read_text(encoding="utf-8"))
    except (OSError, ValueError) as error:
        raise ArgumentTypeError(f"cannot read {path}: {error}") from None


def _rules_file(path: str) -> Rules:
    try:
        return Rules.from_dict(_json_file(path))
    except (TypeError, ValueError) as error:
        raise ArgumentTypeError(f"bad rules in {path}: {error}") from None


_FLAG = {"action": "store_true"}
_OPTIONS: dict[str, dict[str, Any]] = {
    "output": {"required": True, "help": "folder that results are written to"},
    "month": {"type": _month, "help": "YYYY-MM; by default the previous month"},
    "source": {
        "choices": routes.ROUTES,
        "default": routes.DB,
        "help": "route of the inputs",
    },
    "baseline": {
        "choices": BASELINES,
        "default": routes.FILES,
        "help": "route to compare with",
    },
    "quality-mode": {
        "choices": gate.MODES,
        "default": gate.FAIL,
        "help": "how checks are applied",
    },
    "window-months": {
        "type": _positive,
        "default": WINDOW_MONTHS,
        "help": "length of the trend",
    },
    "top-n": {
        "type": _positive,
        "default": TOP_N,
        "help": "length of the top product list",
    },
    "start-line": {"type": _positive, "help": "first data line of the sheets"},
    "sheet-files": {
        "help": "folder of CSV sheets to use in place of table marketing_sheet"
    },
    "snapshot-month": {
        "type": _month,
        "help": "YYYY-MM to load one month's sheets under",
    },
    "plan-year": {
        "type": _positive,
        "default": loads.PLAN_YEAR,
        "help": "year of the sheets",
    },
    "stats-library": {
        "help": "monthly folders that hold the file routes' model forecasts"
    },
    "tolerance": {
        "type": float,
        "default": TOLERANCE,
        "help": "largest immaterial variance",
    },
    "dry-run": {**_FLAG, "help": "change no stored table"},
    "republish": {**_FLAG, "help": "also redo the months that are already published"},
    "skip-actuals-load": {**_FLAG, "help": "keep the actuals as they are"},
    "skip-marketing-load": {**_FLAG, "help": "keep the marketing forecast as it is"},
    "skip-catalog-load": {**_FLAG, "help": "keep the catalog as it is"},
    "skip-trend": {**_FLAG, "help": "end after the comparison"},
}


def _resolve_rules(args: Namespace) -> Rules:
    start_line = getattr(args, "start_line", None)
    return (
        replace(args.rules, sheet_start_line=start_line) if start_line else args.rules
    )


def _origin(spark: SparkSession, args: Namespace) -> Tables:
    if args.jdbc:
        return JdbcTables(spark, args.jdbc["options"], args.jdbc.get("tables"))
    return (
        CatalogTables(spark, args.database)
        if args.database
        else FolderTables(spark, args.data)
    )


def _open_tables(spark: SparkSession, args: Namespace) -> Tables:
    tables = _origin(spark, args)
    if getattr(args, "sheet_files", None):
        sent = resolve_month(date.today())
        tables = tables.replacing(
            marketing_sheet=read_sheet_exports(spark, args.sheet_files, sent)
        )
    return Warehouse(tables, args.warehouse) if args.warehouse else tables


def _open_stats_library(spark: SparkSession, args: Namespace) -> StatsLibrary | None:
    return StatsLibrary(spark, args.stats_library) if args.stats_library else None


def _close(spark: SparkSession, args: Namespace) -> None:
    """Load the three sources, then publish the report, its comparison and the trend."""
    options = CloseOptions(
        **{each.name: getattr(args, each.name) for each in fields(CloseOptions)}
    )
    warehouse = _open_tables(spark, args)
    library = _open_stats_library(spark, args)
    run_monthly_close(warehouse, args.output, options, _resolve_rules(args), library)


def _report(spark: SparkSession, args: Namespace) -> None:
    """Check a month's sources, publish its report, and compare it with a baseline."""
    common = (_open_tables(spark, args), args.output, args.month, args.source)
    rules = _resolve_rules(args)
    dashboards = run_monthly_report(
        *common, args.quality_mode, rules, _open_stats_library(spark, args)
    )
    run_comparison(
        *common, args.baseline, rules, dashboards, _open_stats_library(spark, args)
    )


def _file_report(spark: SparkSession, args: Namespace) -> None:
    """Publish a month's report straight from the delivered files, without checks."""
    library = _open_stats_library(spark, args)
    run_file_report(
        _open_tables(spark, args),
        args.output,
        args.month,
        _resolve_rules(args),
        library,
    )


def _trend(spark: SparkSession, args: Namespace) -> None:
    """Publish the rolling trend that ends with a month."""
    settings = (args.window_months, args.top_n, args.quality_mode, _resolve_rules(args))
    run_trend_report(_open_tables(spark, args), args.output, args.month, *settings)


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Publish all months that pass their critical checks."""
    tables = _open_tables(spark, args)
    rules = _resolve_rules(args)
    months = run_backfill(tables, args.output, republish=args.republish, rules=rules)
    months.sort("month_start").show(months.count())


def _load_actuals(spark: SparkSession, args: Namespace) -> None:
    """Upsert the delivered actuals."""
    loads.load_actuals(_open_tables(spark, args))


def _load_marketing(spark: SparkSession, args: Namespace) -> None:
    """Load the planners' sheets, and make them the forecast of the plan year."""
    warehouse = _open_tables(spark, args)
    rules = _resolve_rules(args)
    lines = loads.read_sheet_lines(warehouse, args.snapshot_month)
    statuses = loads.dry_run_sheets(lines, rules, args.plan_year)
    if not args.dry_run:
        loads.load_snapshots(warehouse, lines, rules, statuses)
        loads.adopt_plan_year(warehouse, args.plan_year)


def _load_catalog(spark: SparkSession, args: Namespace) -> None:
    """Upsert the catalog file by product and BU."""
    loads.load_catalog(_open_tables(spark, args), _resolve_rules(args))


def _refresh_fact(spark: SparkSession, args: Namespace) -> None:
    """Load the delivered actuals, and score their months anew in the stored fact."""
    run_fact_refresh(_open_tables(spark, args), _resolve_rules(args))


def _sync_dimension(spark: SparkSession, args: Namespace) -> None:
    """Propose updates to the product dimension from the catalog file, and apply them."""
    run_dimension_sync(
        _open_tables(spark, args), apply=not args.dry_run, rules=_resolve_rules(args)
    )


def _tie_out(spark: SparkSession, args: Namespace) -> None:
    """Confirm that a month's published trend and report agree."""
    lines = run_tie_out(spark, args.output, args.month).collect()
    apart = sorted(
        f"{line.view_level}/{line.model_side}" for line in lines if not line.tied_out
    )
    if apart:
        raise AftercastError(f"trend and report disagree at {', '.join(apart)}")
    logger.info("trend and report agree at every level")


def _sign_off(spark: SparkSession, args: Namespace) -> None:
    """Run the controls on a published close, and keep the checklist with its evidence."""
    folders = (args.close or args.output, args.output)
    settings = (
        _open_stats_library(spark, args),
        args.month,
        args.baseline,
        args.tolerance,
    )
    checklist = run_close_signoff(_origin(spark, args), *folders, *settings)
    checklist.sort("status", "control", "item").show(checklist.count(), truncate=False)
    blocking = sorted(
        line.item for line in checklist.collect() if line.status == BLOCKING
    )
    if blocking:
        raise AftercastError(f"sign-off is blocked by {', '.join(blocking)}")


def _cutover(spark: SparkSession, args: Namespace) -> None:
    """Compare the stored tables and the sheets with the file route, month by month."""
    settings = (
        _open_stats_library(spark, args),
        args.months,
        args.tolerance,
        _resolve_rules(args),
    )
    evidence = run_cutover_evidence(_open_tables(spark, args), args.output, *settings)
    evidence.sort("month_start", "source", "dashboard").show(evidence.count())


def _require_new_path(spark: SparkSession, path: str) -> None:
    if Folder(spark, path).exists(""):
        raise AftercastError(f"{path} already exists; name a new folder")


def _query(spark: SparkSession, args: Namespace) -> None:
    """Write the result of a ready-made query as Parquet."""
    query = discover_queries()[args.name]
    settings = _resolve_query_options(args, inspect.signature(query).parameters)
    _require_new_path(spark, args.output)
    query(spark, _open_tables(spark, args), **settings).write.parquet(args.output)


def _resolve_query_options(args: Namespace, accepted: Container[str]) -> dict[str, Any]:
    """The options that were given. One that the query cannot honour is refused, not ignored."""
    given: dict[str, Any] = {}
    if args.month and "window" in accepted:
        given["window"] = Period.trailing(args.month, WINDOW_MONTHS)
    elif args.month:
        given["month"] = args.month
    if args.rules != DEFAULT_RULES:
        given["rules"] = args.rules
    if refused := [f"--{name}" for name in given if name not in accepted]:
        raise AftercastError(f"query {args.name} takes no {' or '.join(refused)}")
    if "output_dir" in accepted:
        given["output_dir"] = args.publish_to or f"{args.output.rstrip('/')}_published"
    return given


def _export(spark: SparkSession, args: Namespace) -> None:
    """Copy a published table to CSV files, for a spreadsheet."""
    _require_new_path(spark, args.output)
    parts = [month_text(args.part)] if args.part else None
    rows = Store(spark, args.store).read(args.table, parts)
    write_csv(
        rows.sort("month_start", "row_no") if "row_no" in rows.columns else rows,
        args.output,
    )


def _add_source_arguments(command: ArgumentParser) -> None:
    origin = command.add_mutually_exclusive_group(required=True)
    origin.add_argument(
        "--data", help="folder with one Parquet, ORC or CSV entry per table"
    )
    origin.add_argument(
        "--database", help="database of the Spark catalog that holds the tables"
    )
    origin.add_argument("--jdbc", type=_json_file, help="JSON file of JDBC options")


def _add_input_arguments(command: ArgumentParser, loads_tables: bool) -> None:
    _add_source_arguments(command)
    command.add_argument(
        "--warehouse", required=loads_tables, help="folder of the loaded tables"
    )
    command.add_argument(
        "--rules",
        type=_rules_file,
        default=DEFAULT_RULES,
        help="JSON file of reporting rules",
    )


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="aftercast", description="Score forecasts against actuals."
    )
    parser.add_argument(
        "--master", help="Spark master URL, unless spark-submit sets it"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        run: Callable, options: str = "", inputs: str | None = "read"
    ) -> ArgumentParser:
        name = run.__name__.lstrip("_").replace("_", "-")
        command = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        command.set_defaults(run=run)
        if inputs:
            _add_input_arguments(command, loads_tables=inputs == "loaded")
        for option in options.split():
            command.add_argument(f"--{option}", **_OPTIONS[option])
        return command

    sheets = "sheet-files start-line"
    trend = "window-months top-n quality-mode"
    skips = "skip-actuals-load skip-marketing-load skip-catalog-load skip-trend"
    plan = f"{sheets} snapshot-month plan-year"
    add(_close, f"output month baseline stats-library {trend} {plan} {skips}", "loaded")
    add(_report, f"output month source baseline stats-library quality-mode {sheets}")
    add(_file_report, "output month stats-library")
    add(_trend, f"output month {trend}")
    add(_backfill, "output republish")
    add(_load_actuals, inputs="loaded")
    add(_load_marketing, f"{plan} dry-run", "loaded")
    add(_load_catalog, inputs="loaded")
    add(_refresh_fact, inputs="loaded")
    add(_sync_dimension, "dry-run", "loaded")
    add(_tie_out, "output month", inputs=None)
    sign_off = add(_sign_off, "output month tolerance", inputs=None)
    _add_source_arguments(sign_off)
    sign_off.add_argument(
        "--close", help="output folder of the close; by default --output"
    )
    sign_off.add_argument(
        "--baseline", **_OPTIONS["baseline"] | {"choices": routes.FILE_ROUTES}
    )
    cutover = add(_cutover, f"output tolerance {sheets}")
    cutover.add_argument(
        "--months", type=_month, nargs="+", help="by default all delivered ones"
    )
    for command in (sign_off, cutover):
        command.add_argument(
            "--stats-library", required=True, **_OPTIONS["stats-library"]
        )
    export = add(_export, "output", inputs=None)
    export.add_argument("store", help="folder of a store, such as OUTPUT/reports")
    export.add_argument("table", help="one of its tables, such as layout_product")
    export.add_argument("--part", type=_month, help="YYYY-MM; by default all months")
    query = add(_query, "output")
    query.add_argument(
        "name", choices=discover_queries(), metavar="name", help="one of those below"
    )
    query.add_argument(
        "--month", type=_month, help="YYYY-MM to report, or to end the trend with"
    )
    query.add_argument(
        "--publish-to", help="folder for its tables; by default OUTPUT_published"
    )
    query.formatter_class = RawDescriptionHelpFormatter
    query.epilog = "\n".join(
        f"{name}\n    {run.__doc__.splitlines()[0]}"
        for name, run in discover_queries().items()
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Returns 1 if a job stops on purpose, for example at the quality gate."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    try:
        args.run(build_session(args.master), args)
    except AftercastError as error:
        logger.error("%s", error)
        return 1
    return 0
