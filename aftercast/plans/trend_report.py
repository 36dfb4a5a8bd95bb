"""Rolling trend report job. All months in the window are scored in a single pass."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aftercast.errors import InputError
from aftercast.operators.coverage import source_coverage
from aftercast.operators.fact import build_fact
from aftercast.operators.trend import (
    TREND_KEY,
    build_level_view,
    unpivot_trend,
    top_products,
    aggregate_trend_groups,
)
from aftercast.periods import MonthLike, Period, month_text
from aftercast.plans.outputs import Outputs
from aftercast.plans.routes import read_stored_inputs
from aftercast.quality import gate
from aftercast.quality.trend_checks import check_trend
from aftercast.rules import DEFAULT_RULES, Rules
from aftercast.session import run_concurrently
from aftercast.sources import Tables
from aftercast.storage import materialize

logger = logging.getLogger(__name__)

WINDOW_MONTHS = 12
TOP_N = 10

# Maps each published side-by-side view to its trend level.
_VIEWS = {"executive": "total", "by_bu": "bu", "by_family": "prod_fam"}


def validate_top_n(top_n: int) -> None:
    if top_n < 1:
        raise ValueError(f"the top list needs at least 1 product, got {top_n}")


def run_trend_report(
    tables: Tables,
    output_dir: str,
    anchor: MonthLike = None,
    window_months: int = WINDOW_MONTHS,
    top_n: int = TOP_N,
    quality_mode: str = gate.FAIL,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Publish the trend ending in the ``anchor`` month and return it in long format.

    Months missing any of the three feeds are excluded and flagged by the quality checks. The
    checks run on the finished trend, so ``fail`` mode raises only after all output is written.
    """
    window = Period.trailing(anchor, window_months)
    validate_top_n(top_n)
    gate.validate_mode(quality_mode)
    spark = tables.spark
    partition = month_text(window.last)
    outputs = Outputs(spark, output_dir)
    inputs = read_stored_inputs(tables, window)

    with outputs.trend().update() as update:
        coverage_df, groups_df = run_concurrently(
            spark,
            lambda: update.write(
                "source_coverage", source_coverage(inputs, window), partition
            ),
            lambda: materialize(
                aggregate_trend_groups(materialize(build_fact(inputs, rules))), "groups"
            ),
        )
        covered_months = [
            row.month_start for row in coverage_df.collect() if row.covered
        ]
        groups_df = groups_df.filter(F.col("month_start").isin(covered_months))
        if groups_df.isEmpty():
            raise InputError(
                f"no month from {month_text(window.first)} to {partition} can be scored"
            )
        long_df = unpivot_trend(groups_df)

        def write_top_products_and_checks() -> DataFrame:
            top_df = update.write(
                "top_products", top_products(groups_df, window.last, top_n), partition
            )
            return update.write(
                "checks",
                check_trend(long_df, coverage_df, top_df, window, top_n),
                partition,
            )

        view_tasks = [
            partial(update.write, name, build_level_view(groups_df, level), partition)
            for name, level in _VIEWS.items()
        ]
        write_trend = partial(
            update.write, "trend", long_df, partition, order=TREND_KEY
        )
        results_df, trend_df, *_ = run_concurrently(
            spark, write_top_products_and_checks, write_trend, *view_tasks
        )
    logger.info("published the trend up to %s", partition)

    log_df = gate.build_log(
        results_df,
        window_start=window.first,
        window_end=window.last,
        window_months=window_months,
        top_n=top_n,
        quality_mode=quality_mode,
        output=outputs.trend().folder.root,
        source_counts=coverage_df.agg(
            F.sort_array(F.collect_list(F.struct("*")))
        ).scalar(),
    )
    gate.enforce_gate(
        gate.write_log(outputs.quality(), "trend_checks", log_df), quality_mode
    )
    return trend_df
