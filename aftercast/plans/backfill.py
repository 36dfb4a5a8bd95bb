"""Historical backfill, with the quality gate evaluated independently for each month."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aftercast.functions.dates import month_partition, month_start
from aftercast.operators.dashboards import build_dashboards
from aftercast.operators.fact import build_fact
from aftercast.operators.mapping import SKIPPED_ORDER, skipped_marketing
from aftercast.operators.relational import max_columns, union_all
from aftercast.periods import Period, month_text
from aftercast.plans import routes
from aftercast.plans.outputs import Outputs
from aftercast.quality import gate
from aftercast.quality.source_checks import check_by_month
from aftercast.rules import DEFAULT_RULES, Rules
from aftercast.session import run_concurrently
from aftercast.sources import Tables
from aftercast.storage import Store

logger = logging.getLogger(__name__)

# Maps each published table to its row count column in the backfill summary.
_ROW_COUNT_COLUMNS = {
    "fact": "fact_rows",
    "marketing_skipped": "skipped_rows",
    "dashboards": "dashboard_rows",
}


def run_backfill(
    tables: Tables,
    output_dir: str,
    months_per_commit: int = 36,
    republish: bool = False,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Publish every unpublished month that passes its critical checks.

    Months are scored and committed in batches, so a restart resumes with the uncommitted
    batches. Set ``republish`` to also recompute published months after the sources or rules
    change. A published month that now fails is dropped. Returns each month's status and
    stored row counts.
    """
    if months_per_commit < 1:
        raise ValueError(f"a commit needs at least 1 month, got {months_per_commit}")
    outputs = Outputs(tables.spark, output_dir)
    history = outputs.history()

    check_log = gate.build_log(
        check_by_month(routes.read_stored_inputs(tables), rules), source=routes.DB
    )
    gate_results = gate.evaluate_gate(
        gate.write_log(outputs.quality(), "history_checks", check_log), [gate.FAIL]
    )
    passed_by_month = dict(gate_results.select("month_start", "proceeds").collect())
    published = set(history.parts("fact"))

    partitions_to_drop = {
        month_text(month) for month, passed in passed_by_month.items() if not passed
    } & published
    if partitions_to_drop:
        with history.update() as update:
            for table in _ROW_COUNT_COLUMNS:
                update.drop_parts(table, partitions_to_drop)

    completed = set() if republish else published
    pending = sorted(
        m
        for m, passed in passed_by_month.items()
        if passed and month_text(m) not in completed
    )
    for offset in range(0, len(pending), months_per_commit):
        _publish_months(
            tables, history, pending[offset : offset + months_per_commit], rules
        )
    return _build_backfill_summary(gate_results, history)


def _publish_months(
    tables: Tables, history: Store, months: list[date], rules: Rules
) -> None:
    period_inputs = routes.read_stored_inputs(tables, Period(months[0], months[-1]))
    inputs = period_inputs.dated(lambda date_col: month_start(date_col).isin(months))
    partitions = [month_text(month) for month in months]
    partition_expr = month_partition("month_start")

    with history.update() as update:

        def write_fact_and_dashboards() -> None:
            update.write_parts(
                "fact", build_fact(inputs, rules), partition_expr, clear=partitions
            )
            dashboards = build_dashboards(update.read("fact", partitions))
            update.write_parts(
                "dashboards", dashboards, partition_expr, clear=partitions
            )

        def write_skipped_marketing() -> None:
            skipped = skipped_marketing(inputs.marketing, inputs.catalog, rules)
            df = skipped.withColumn("month_start", month_start("forecast_month"))
            update.write_parts(
                "marketing_skipped",
                df,
                partition_expr,
                clear=partitions,
                order=SKIPPED_ORDER,
            )

        run_concurrently(
            tables.spark, write_fact_and_dashboards, write_skipped_marketing
        )
    logger.info(
        "published %d month(s) from %s to %s",
        len(partitions),
        partitions[0],
        partitions[-1],
    )


def _build_backfill_summary(gate_results: DataFrame, history: Store) -> DataFrame:
    status = F.when(F.col("proceeds"), "published").otherwise("blocked").alias("status")
    zero_counts = (
        F.lit(0).cast("bigint").alias(name) for name in _ROW_COUNT_COLUMNS.values()
    )
    dfs = [gate_results.select("month_start", status, "critical_failed", *zero_counts)]
    dfs += [
        history.read(table)
        .groupBy("month_start")
        .agg(F.count("*").alias(_ROW_COUNT_COLUMNS[table]))
        for table in history.tables()
    ]
    return union_all(dfs).groupBy("month_start").agg(*max_columns(*dfs[0].columns[1:]))
