"""Data quality checks that a month's sources must pass before a report is built.

All checks for a feed are computed in a single pass, for any number of months.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aftercast.functions.dates import month_start
from aftercast.operators.fact import Inputs
from aftercast.operators.relational import max_columns, sum_columns, union_all
from aftercast.periods import Period
from aftercast.quality.findings import (
    FEED_KEYS,
    MARKETING_KEY,
    SAMPLE_SIZE,
    FeedKey,
    incomplete_keys,
    is_out_of_region,
    out_of_region_examples,
)
from aftercast.quality.gate import CRITICAL, WARNING
from aftercast.rules import DEFAULT_RULES, Rules
from aftercast.sources.sheets import FORECAST_KEY


@dataclass(frozen=True)
class Check:
    """A data quality check on one count metric of a source.

    A check on ``rows`` passes when the count is above 0. Any other metric counts violations and
    passes at 0; unless ``always`` is set, such a check is skipped when the source is empty.
    """

    name: str
    severity: str
    source: str
    count: str
    always: bool = False

    @property
    def column(self) -> str:
        return f"{self.source}_{self.count}"

    def result(self, position: int) -> Column:
        observed = f"coalesce({self.column}, 0)"
        is_presence_check = self.count == "rows"
        return F.expr(f"""
            struct(
                {position} AS position,
                '{self.name}' AS check_name,
                '{self.severity}' AS severity,
                {observed} {">" if is_presence_check else "="} 0 AS passed,
                {observed} AS observed,
                '{self.count}' AS counted,
                {"true" if is_presence_check or self.always else f"{self.source}_rows > 0"} AS applies
            )
        """)


REGION_CHECK = Check(
    "marketing_geography_filter_behavior", WARNING, "marketing", "out_of_region_rows"
)
SOURCE_CHECKS = (
    Check("marketing_rows_present", CRITICAL, "marketing", "rows"),
    Check("catalog_rows_present", CRITICAL, "catalog", "rows"),
    Check("stats_rows_present_for_month", CRITICAL, "stats", "rows"),
    Check("actuals_rows_present_for_month", CRITICAL, "actuals", "rows"),
    Check("marketing_key_nulls", CRITICAL, "marketing", "null_key_rows"),
    Check("marketing_duplicate_keys", WARNING, "marketing", "duplicate_rows"),
    REGION_CHECK,
    Check("actuals_key_nulls", CRITICAL, "actuals", "null_key_rows"),
    Check("actuals_duplicate_keys", WARNING, "actuals", "duplicate_rows"),
    Check("stats_key_nulls", CRITICAL, "stats", "null_key_rows"),
    Check("stats_duplicate_keys", WARNING, "stats", "duplicate_rows"),
    Check("catalog_key_nulls", CRITICAL, "catalog", "null_key_rows"),
)
FULL_YEAR_CHECK = Check(
    "marketing_12_month_completeness_per_key",
    WARNING,
    "marketing",
    "incomplete_keys",
    always=True,
)


def _feed_counts(
    df: DataFrame, feed_key: FeedKey, month_col: Column, rules: Rules
) -> DataFrame:
    has_null_key = F.expr(" OR ".join(f"{name} IS NULL" for name in feed_key.required))
    rows_per_key = F.col("count")
    metrics = {
        "rows": rows_per_key,
        "null_key_rows": F.when(has_null_key, rows_per_key),
        "duplicate_rows": rows_per_key - 1,
    }
    if feed_key is MARKETING_KEY:
        metrics["out_of_region_rows"] = F.when(is_out_of_region(rules), rows_per_key)
    return (
        df.groupBy(*feed_key.columns)
        .count()
        .groupBy(month_col.alias("month_start"))
        .agg(
            *(
                F.sum(value).alias(f"{feed_key.feed}_{name}")
                for name, value in metrics.items()
            )
        )
    )


def _apply_checks(
    count_dfs: list[DataFrame], catalog_df: DataFrame, checks: tuple[Check, ...]
) -> DataFrame:
    """Aggregate the counts to one row per month, add the catalog counts, and apply the checks."""
    unioned_df = union_all(count_dfs)
    sum_exprs = sum_columns(
        *(name for name in unioned_df.columns if name != "month_start")
    )
    has_null_key = F.expr(
        "group_key IS NULL OR business_unit_code IS NULL OR sku_list IS NULL"
    )
    catalog_counts = F.struct(
        F.count("*").alias("catalog_rows"),
        F.count_if(has_null_key).alias("catalog_null_key_rows"),
    )
    results = F.array(
        *(check.result(position) for position, check in enumerate(checks))
    )
    return (
        unioned_df.groupBy("month_start")
        .agg(*sum_exprs)
        .withColumn("catalog", catalog_df.agg(catalog_counts).scalar())
        .select("*", "catalog.*")
        .select("month_start", F.inline(results))
        .filter("applies")
        .drop("applies")
    )


def _with_details(results_df: DataFrame, samples: dict[Check, DataFrame]) -> DataFrame:
    """Add a JSON ``details`` column with each result's observed count and any sample rows."""
    key_columns = ["month_start", "check_name"]
    sample_json_dfs = [
        sample_df.groupBy("month_start", F.lit(check.name))
        .agg(F.to_json(F.sort_array(F.collect_list(F.struct(*sample_df.columns[1:])))))
        .toDF(*key_columns, "sample")
        for check, sample_df in samples.items()
    ]
    unioned_df = union_all([results_df, *sample_json_dfs])
    sample_field = F.coalesce(F.concat(F.lit(',"sample":'), "sample"), F.lit(""))
    return (
        unioned_df.groupBy(*key_columns)
        .agg(
            *max_columns(
                *(name for name in unioned_df.columns if name not in key_columns)
            )
        )
        .withColumn(
            "details",
            F.format_string('{"%s":%s%s}', "counted", "observed", sample_field),
        )
        .drop("counted", "sample")
    )


def _sample_rows(df: DataFrame, month_col: Column) -> DataFrame:
    return (
        df.sort(*df.columns)
        .limit(SAMPLE_SIZE)
        .select(month_col.alias("month_start"), "*")
    )


def evaluate_checks_by_month(inputs: Inputs, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return check results, without details, for each month in which any feed has a dated row."""
    dated_inputs = inputs.dated(F.isnotnull)
    count_dfs = [
        _feed_counts(dated_inputs.feed(key.feed), key, month_start(key.day), rules)
        for key in FEED_KEYS
    ]
    return _apply_checks(count_dfs, inputs.catalog, SOURCE_CHECKS)


def check_by_month(inputs: Inputs, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return check results, with details, for each month in which any feed has a dated row."""
    sample_df = out_of_region_examples(inputs.marketing, rules).drop("sample_no")
    return _with_details(
        evaluate_checks_by_month(inputs, rules), {REGION_CHECK: sample_df}
    )


def evaluate_checks(
    inputs: Inputs, month: date, rules: Rules = DEFAULT_RULES, full_year: bool = False
) -> DataFrame:
    """Return check results, without details, over all input rows, labeled with ``month``.

    With ``full_year``, also check that each planning key covers all twelve months.
    """
    month_col = F.lit(month)
    checks = SOURCE_CHECKS
    count_dfs = [
        _feed_counts(inputs.feed(key.feed), key, month_col, rules) for key in FEED_KEYS
    ]
    count_dfs.append(Period.month(month).calendar(inputs.catalog.sparkSession))
    if full_year:
        incomplete_df = incomplete_keys(inputs.marketing)
        checks = (*checks, FULL_YEAR_CHECK)
        count_dfs.append(
            incomplete_df.agg(month_col, F.count("*")).toDF(
                "month_start", FULL_YEAR_CHECK.column
            )
        )
    return _apply_checks(count_dfs, inputs.catalog, checks)


def check_inputs(
    inputs: Inputs, month: date, rules: Rules = DEFAULT_RULES, full_year: bool = False
) -> DataFrame:
    """Return the results of ``evaluate_checks`` with details, including sample rows."""
    out_of_region_df = inputs.marketing.filter(is_out_of_region(rules)).select(
        *FORECAST_KEY
    )
    samples = {REGION_CHECK: _sample_rows(out_of_region_df, F.lit(month))}
    if full_year:
        samples[FULL_YEAR_CHECK] = _sample_rows(
            incomplete_keys(inputs.marketing), F.lit(month)
        )
    return _with_details(evaluate_checks(inputs, month, rules, full_year), samples)
