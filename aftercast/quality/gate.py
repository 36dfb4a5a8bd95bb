"""Quality gate: log check results and decide whether a job can proceed.

Check results have the columns ``month_start``, ``position``, ``check_name``, ``severity``,
``passed``, ``observed`` and ``details`` (a JSON object serialized as a string).
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aftercast.errors import QualityGateError
from aftercast.functions.dates import month_partition
from aftercast.storage import Store

logger = logging.getLogger(__name__)

CRITICAL = "critical"
WARNING = "warning"

OFF = "off"
WARN = "warn"
FAIL = "fail"
MODES = (OFF, WARN, FAIL)

CHECK_RESULT_COLUMNS = ("check_name", "severity", "passed", "observed")
COUNTER_COLUMNS = ("checks_total", "checks_failed", "critical_failed", "warning_failed")


def validate_mode(mode: str) -> None:
    if mode not in MODES:
        raise ValueError(
            f"quality mode must be one of {', '.join(MODES)}, got {mode!r}"
        )


def build_log(results_df: DataFrame, **context: Any) -> DataFrame:
    """Build one log row per month with the ``context`` values, counters and an array of checks."""
    check_struct = F.struct(
        "position",
        F.col("check_name").alias("name"),
        *CHECK_RESULT_COLUMNS[1:],
        "details",
    )
    failed = ~F.col("passed")
    counts = (
        F.count("*"),
        F.count_if(failed),
        F.count_if(failed & (F.col("severity") == CRITICAL)),
        F.count_if(failed & (F.col("severity") == WARNING)),
    )
    sorted_checks = F.transform(
        F.sort_array(F.collect_list(check_struct)), lambda c: c.dropFields("position")
    )
    return (
        results_df.groupBy("month_start")
        .agg(
            *(
                count.cast("int").alias(name)
                for name, count in zip(COUNTER_COLUMNS, counts)
            ),
            sorted_checks.alias("checks"),
        )
        .select(
            "month_start",
            *(F.lit(value).alias(name) for name, value in context.items()),
            *COUNTER_COLUMNS,
            "checks",
        )
    )


def write_log(store: Store, table: str, log_df: DataFrame) -> DataFrame:
    """Commit one JSON document per month and return the documents read back from the store.

    ``details`` is written as a nested object. Its schema varies by check, so it is read
    back as a string.
    """
    parsed_checks = F.transform(
        "checks", lambda c: c.withField("details", F.parse_json(c["details"]))
    )
    with store.update() as update:
        partitions = update.write_parts(
            table,
            log_df.withColumn("checks", parsed_checks),
            month_partition("month_start"),
            file_format="json",
            schema=log_df.schema,
        )
        return update.read(table, partitions)


def evaluate_gate(log_df: DataFrame, modes: Sequence[str] = MODES) -> DataFrame:
    """Compute the number of failures to log and whether the job proceeds, per month and mode."""
    mode = F.col("dq_mode")
    return log_df.withColumn("dq_mode", F.explode(F.lit(list(modes)))).withColumns(
        {
            "messages": F.when(mode == OFF, 0).otherwise(F.col("checks_failed")),
            "proceeds": (mode != FAIL) | (F.col("critical_failed") == 0),
        }
    )


def enforce_gate(log_df: DataFrame, mode: str) -> None:
    """Log one month's failed checks and raise on critical failures, as ``mode`` requires."""
    validate_mode(mode)
    outcome = evaluate_gate(log_df, [mode]).first()
    failures = [check for check in outcome.checks if not check.passed]
    if outcome.messages:
        for check in failures:
            level = logging.ERROR if check.severity == CRITICAL else logging.WARNING
            logger.log(
                level, "check %s failed, observed %d", check.name, check.observed
            )
    if not outcome.proceeds:
        names = ", ".join(
            check.name for check in failures if check.severity == CRITICAL
        )
        raise QualityGateError(
            f"critical checks failed for {outcome.month_start:%Y-%m}: {names}"
        )
