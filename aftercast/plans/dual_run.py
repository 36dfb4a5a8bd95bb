"""Dual run: score one month through two routes and compare each dashboard for sign-off."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aftercast.functions.metrics import SIDES
from aftercast.operators.compare import compare_dashboards
from aftercast.operators.dashboards import DASHBOARDS, build_dashboards
from aftercast.operators.fact import build_fact
from aftercast.periods import MonthLike, month_text, resolve_month
from aftercast.plans import routes
from aftercast.plans.outputs import Outputs
from aftercast.rules import DEFAULT_RULES, Rules
from aftercast.sources import Tables
from aftercast.sources.stats_library import StatsLibrary

logger = logging.getLogger(__name__)

NO_BASELINE = "none"
BASELINES = (NO_BASELINE, *routes.ROUTES)


def validate_baseline(baseline: str) -> None:
    if baseline not in BASELINES:
        raise ValueError(
            f"baseline must be one of {', '.join(BASELINES)}, got {baseline!r}"
        )


def run_comparison(
    tables: Tables,
    output_dir: str,
    month: MonthLike = None,
    source: str = routes.DB,
    baseline: str = routes.FILES,
    rules: Rules = DEFAULT_RULES,
    source_dashboards: DataFrame | None = None,
    stats_library: StatsLibrary | None = None,
) -> DataFrame | None:
    """Publish one comparison table per dashboard and a summary row; return the compared rows.

    Does nothing and returns None if the baseline is ``none`` or the same as the source. Pass
    ``source_dashboards`` to reuse dashboards that were just published. Raises ``InputError`` if
    a file route has no model forecasts for the month (in ``stats_library``, if provided).
    """
    month = resolve_month(month)
    routes.validate_route(source)
    validate_baseline(baseline)
    if baseline in (NO_BASELINE, source):
        return None

    def build_route_dashboards(route: str) -> DataFrame:
        inputs = routes.read_month_inputs(tables, route, month, rules, stats_library)
        return build_dashboards(build_fact(inputs, rules))

    source_df = (
        build_route_dashboards(source)
        if source_dashboards is None
        else source_dashboards
    )
    comparison = compare_dashboards(source_df, build_route_dashboards(baseline))
    columns = comparison_columns(comparison)
    store = Outputs(tables.spark, output_dir).comparison(source, baseline)
    partition = month_text(month)
    with store.update() as update:
        stored_comparison = update.write_tables(
            "dashboard", comparison, "dashboard", columns, partition
        )
        update.write(
            "summary",
            _build_summary(stored_comparison, month, source, baseline),
            partition,
        )
    logger.info("published the comparison for %s to %s", partition, store.folder.root)
    return stored_comparison


def comparison_columns(comparison: DataFrame) -> dict[str, tuple[str, ...]]:
    """Return the output columns of each dashboard's comparison table."""
    result_columns = comparison.columns[comparison.columns.index("presence") :]
    return {
        dashboard.name: (*dashboard.key, *result_columns) for dashboard in DASHBOARDS
    }


def summary_measures() -> list[Column]:
    return [
        F.count("presence").alias("compared_rows"),
        F.count_if(F.col("presence") != "both").alias("unmatched_rows"),
        *(
            F.max(F.abs(f"{s.prefix}_delta")).alias(f"largest_{s.prefix}_delta")
            for s in SIDES
        ),
    ]


def _build_summary(
    comparison: DataFrame, month: date, source: str, baseline: str
) -> DataFrame:
    return comparison.agg(
        F.lit(month).alias("month_start"),
        F.lit(source).alias("source"),
        F.lit(baseline).alias("baseline"),
        *summary_measures(),
    )
