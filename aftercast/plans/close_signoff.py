"""Sign-off for a published close: a checklist of controls, stored with the audit evidence."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aftercast.operators.compare import compare_dashboards, compare_facts
from aftercast.operators.dashboards import DASHBOARDS, build_dashboards
from aftercast.operators.fact import build_fact
from aftercast.operators.relational import union_all
from aftercast.periods import MonthLike, month_text, resolve_month
from aftercast.plans import routes
from aftercast.plans.monthly_close import open_close
from aftercast.plans.outputs import Outputs
from aftercast.plans.tie_out import run_tie_out
from aftercast.quality import gate, sign_off
from aftercast.session import run_concurrently
from aftercast.sources import Tables
from aftercast.sources.stats_library import StatsLibrary
from aftercast.storage import materialize

logger = logging.getLogger(__name__)

PASSED = "passed"
REVIEW = "review"
BLOCKING = "blocking"


def run_close_signoff(
    origin: Tables,
    close_dir: str,
    output_dir: str,
    stats_library: StatsLibrary,
    month: MonthLike = None,
    baseline: str = routes.FILES,
    tolerance: float = sign_off.TOLERANCE,
) -> DataFrame:
    """Publish a month's evidence and checklist, even with blocking items; return the checklist.

    ``close_dir`` is the close's output directory and ``origin`` holds its source tables. The
    warehouse is read as of the end of the close, using the recorded rules, and the close is not
    modified. Raises ``InputError`` if the month has no completed close, or no directory in
    ``stats_library`` for the baseline. A rerun overwrites only that month's partition.
    """
    month, spark = resolve_month(month), origin.spark
    if baseline not in routes.FILE_ROUTES:
        raise ValueError(
            f"baseline must be {' or '.join(routes.FILE_ROUTES)}, got {baseline!r}"
        )
    partition = month_text(month)
    close_outputs = Outputs(spark, close_dir)
    warehouse, rules = open_close(origin, close_dir, month)
    tie_out = run_tie_out(spark, close_dir, month)
    source_inputs, baseline_inputs = (
        routes.read_month_inputs(warehouse, route, month, rules, stats_library)
        for route in (routes.DB, baseline)
    )
    source_inputs, baseline_inputs = map(
        routes.with_marketing_extracted, (source_inputs, baseline_inputs)
    )
    fact_tasks = (
        partial(materialize, build_fact(inputs, rules), "fact")
        for inputs in (source_inputs, baseline_inputs)
    )
    facts = run_concurrently(spark, *fact_tasks)

    comparison = compare_dashboards(*map(build_dashboards, facts))
    evidence = {
        "material_variances": sign_off.material_variances(comparison, tolerance),
        "fact_comparison": compare_facts(*facts),
        "tie_out": tie_out.withColumn("month_start", F.lit(month)),
        "variance_bridge": sign_off.variance_bridge(
            baseline_inputs, source_inputs, rules=rules
        ),
    }
    with Outputs(spark, output_dir).sign_offs().update() as update:
        write_tasks = (
            partial(update.write, name, df, partition) for name, df in evidence.items()
        )
        variances, fact_comparison, tie_out, _ = run_concurrently(spark, *write_tasks)
        mismatch_counts = tie_out.groupBy("view_level").agg(
            F.count_if(~F.col("tied_out"))
        )
        items = [
            _checklist_from_log(
                "source_check",
                close_outputs.quality().read(f"{routes.DB}_checks", [partition]),
            ),
            _checklist_from_log(
                "trend_check", close_outputs.quality().read("trend_checks", [partition])
            ),
            _checklist_from_counts("tie_out", mismatch_counts, BLOCKING),
            _checklist_from_counts(
                "variance",
                _count_by_value(variances, "dashboard", [d.name for d in DASHBOARDS]),
            ),
            _checklist_from_counts(
                "fact",
                _count_by_value(
                    fact_comparison, "presence", ["left_only", "right_only"]
                ),
            ),
        ]
        items_with_month = union_all(items).withColumn("month_start", F.lit(month))
        checklist = update.write("checklist", items_with_month, partition)
    logger.info("published the sign-off of %s", partition)
    return checklist.drop("month_start")


def _items(
    df: DataFrame, control: str, passed: Column, failure_status: Column | str
) -> DataFrame:
    status = F.when(passed, PASSED).otherwise(failure_status).alias("status")
    return df.select(F.lit(control).alias("control"), "item", "observed", status)


def _checklist_from_log(control: str, check_log: DataFrame) -> DataFrame:
    checks = check_log.select(F.inline("checks")).withColumnRenamed("name", "item")
    failure_status = F.when(F.col("severity") == gate.CRITICAL, BLOCKING).otherwise(
        REVIEW
    )
    return _items(checks, control, F.col("passed"), failure_status)


def _checklist_from_counts(
    control: str, counts: DataFrame, failure_status: str = REVIEW
) -> DataFrame:
    return _items(
        counts.toDF("item", "observed"), control, F.col("observed") == 0, failure_status
    )


def _count_by_value(df: DataFrame, column: str, values: list[str]) -> DataFrame:
    """Count the rows matching each of ``values``, including zero counts."""
    counts = df.agg(
        *(F.count_if(F.col(column) == value).alias(value) for value in values)
    )
    return counts.unpivot([], values, column, "rows")
