"""Tests for the physical plan properties that let jobs scale to large, skewed input."""

import re

import pytest
from pyspark.sql import functions as F

from aftercast import Period
from aftercast.operators import mapping, upsert
from aftercast.operators.fact import build_fact
from aftercast.queries import checks, facts, loads, trends
from aftercast.queries.common import stored
from aftercast.sources import FolderTables, sheets
from aftercast.sources.exports import get_latest_actuals
from aftercast.storage import materialize
from tests.support import JUNE, MAY, actual, fed, group, marketing, settings

# Disable broadcast joins and lower the partition size thresholds so a few thousand rows count as skew.
CLUSTER_LIKE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}
# The JVM does not JIT-compile methods whose bytecode exceeds this many bytes.
JIT_LIMIT = 8000


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="formatted"):
        df.collect()
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def lopsided(spark):
    def build_skewed_df(template, key_col, hot_key, amount_col):
        """Generate 30,000 rows from the template, a third of which share the hot key."""
        constant_cols = {name: F.lit(value) for name, value in template.items()}
        generated_cols = {
            key_col: F.expr(f"if(id % 3 = 0, '{hot_key}', concat('K', id))"),
            amount_col: F.expr("double(xxhash64(id))"),
        }
        return materialize(
            spark.range(30_000, numPartitions=8).withColumns(
                constant_cols | generated_cols
            )
        )

    return build_skewed_df


def test_period_filter_is_pushed_down_and_columns_are_pruned(spark, data_dir, plan_of):
    plan = plan_of(build_fact(stored(spark, data_dir, Period.month(JUNE))))
    pushed_filters = [
        line for line in plan.splitlines() if line.startswith("PushedFilters")
    ]
    assert (
        sum("2026-06-01" in line and "2026-07-01" in line for line in pushed_filters)
        == 3
    )
    assert "bookings" not in plan and "run_id" not in plan
    assert not re.search("Python|Cartesian|NestedLoop", plan)


def test_period_filter_prunes_date_partitions(spark, build, tmp_path, plan_of):
    actuals_df = build.table("actuals_monthly", [actual(), actual(month=MAY)])
    actuals_df.write.partitionBy("month_start").parquet(
        str(tmp_path / "actuals_monthly.parquet")
    )
    june_df = FolderTables(spark, tmp_path).read("actuals_monthly", Period.month(JUNE))
    assert re.search(
        r"PartitionFilters: .*>= 2026-06-01.*< 2026-07-01", plan_of(june_df)
    )


@pytest.mark.parametrize(
    "query",
    [
        loads.actuals_feed_latest,
        checks.dq_out_of_region_sample,
        trends.trend_top_products,
    ],
)
def test_window_group_limit_is_applied_before_shuffle(spark, data_dir, plan_of, query):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(query(spark, data_dir)))


@pytest.mark.parametrize(
    "query", [loads.marketing_sheet_parse, facts.marketing_mapped, facts.accuracy_fact]
)
def test_codegen_for_large_scans_stays_below_jit_limit(spark, data_dir, plan_of, query):
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", plan_of(query(spark, data_dir), "codegen")
    )
    assert 0 < max(map(int, method_sizes)) < JIT_LIMIT


@pytest.mark.parametrize("listing", [mapping.map_marketing, mapping.skipped_marketing])
def test_hot_sku_triggers_skew_join(spark, build, lopsided, plan_of, listing):
    skewed_df = lopsided(marketing(), "product_code_raw", "S1", "forecast_quantity")
    skewed_df = skewed_df.withColumn(
        "forecast_month", F.expr("date_add(forecast_month, pmod(hash(id), 9999))")
    )
    with settings(spark, CLUSTER_LIKE_SETTINGS):
        assert "skew=true" in plan_of(
            listing(skewed_df, build.table("product_catalog", [group()]))
        )


def test_combined_product_avoids_partition_skew_without_aqe(spark, build, lopsided):
    skewed_df = lopsided(
        marketing(bu="D200"), "product_code_raw", "Total Casework", "forecast_dollars"
    )
    catalog_df = build.table("product_catalog", [group("Artisan Casework", bu="D200")])
    with settings(
        spark, CLUSTER_LIKE_SETTINGS | {"spark.sql.adaptive.enabled": "false"}
    ):
        mapped_df = mapping.map_marketing(skewed_df, catalog_df)
        partition_sizes = [
            row["count"]
            for row in mapped_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 10_000 and max(partition_sizes) < 1000


def test_hot_actuals_key_triggers_skew_join(spark, build, lopsided, plan_of):
    skewed_df = lopsided(actual(), "product_code", "G1", "actuals")
    incoming_df = get_latest_actuals(build.table("actuals_feed", [fed(1, "K1")]))
    with settings(spark, CLUSTER_LIKE_SETTINGS):
        assert "skew=true" in plan_of(upsert.upsert_actuals(skewed_df, incoming_df))


def test_hot_forecast_key_triggers_skew_join(spark, lopsided, plan_of):
    skewed_df = lopsided(marketing(), "product_code_raw", "S1", "forecast_dollars")
    skewed_df = skewed_df.withColumn(
        "snapshot_month", F.when(F.col("id") % 2 == 0, MAY).otherwise(JUNE)
    )
    with settings(spark, CLUSTER_LIKE_SETTINGS):
        assert "skew=true" in plan_of(sheets.current_forecast(skewed_df))
