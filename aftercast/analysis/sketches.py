"""Approximate aggregations using fixed-size sketches, which avoid shuffling the input rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aftercast.analysis.history import unpivot_errors_by_side
from aftercast.functions.dates import month_start
from aftercast.functions.text import clean_key
from aftercast.operators.relational import union_all
from aftercast.quality.findings import FEED_KEYS

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
FREQUENT_FIELDS = {"product": "product_code_raw", "location": "location_code"}

# HyperLogLog sketches with 2^14 registers have a standard error below 1%.
_HLL_LG_CONFIG_K = 14


def compute_error_quantiles(
    history: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate quantiles of the absolute percentage error per month, units and side."""
    errors = unpivot_errors_by_side(
        history.filter("actuals > 0"), ["month_start", "units", "actuals"], "error"
    )
    estimates = F.percentile_approx(
        F.expr("error / actuals"), list(QUANTILES.values()), int(1 / rank_error)
    )
    return errors.groupBy("month_start", "units", "model_side").agg(
        F.count("*").alias("products"),
        *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
    )


def estimate_feed_cardinality(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows and estimate distinct products and product-BU pairs per feed and month.

    Each feed also gets a total row, with a null ``month_start``, that merges its monthly sketches.
    """
    keys = union_all(
        feeds[key.feed]
        .filter(F.isnotnull(key.day))
        .select(
            F.lit(key.feed).alias("feed"),
            month_start(key.day).alias("month_start"),
            clean_key(key.product).alias("product"),
            clean_key("bu_code").alias("bu"),
        )
        for key in FEED_KEYS
    )
    # Hash the values because the sketch ignores empty strings.
    hash_exprs = {
        "approx_products": "if(product IS NULL, NULL, xxhash64(product))",
        "approx_product_bus": "if(product IS NULL OR bu IS NULL, NULL, xxhash64(product, bu))",
    }
    monthly_sketches = keys.groupBy("feed", "month_start").agg(
        F.count("*").alias("row_count"),
        *(
            F.hll_sketch_agg(F.expr(sql), _HLL_LG_CONFIG_K).alias(name)
            for name, sql in hash_exprs.items()
        ),
    )
    return monthly_sketches.groupingSets(
        [["feed", "month_start"], ["feed"]], "feed", "month_start"
    ).agg(
        F.sum("row_count").alias("row_count"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in hash_exprs
        ),
    )


def find_frequent_keys(marketing: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find normalized products and locations in at least ``min_share`` of their non-null rows.

    The first pass finds candidates with a fixed number of counters per field and has no false
    negatives. The second counts them, collapsing the long tail into one group to avoid shuffling it.
    """
    keys = marketing.select(
        *(clean_key(c).alias(field) for field, c in FREQUENT_FIELDS.items())
    )
    candidates = keys.freqItems(list(FREQUENT_FIELDS), min_share / 2).first()
    field_structs = [
        F.struct(
            F.lit(field).alias("field"),
            F.when(F.col(field).isin(values), F.col(field)).alias("key_value"),
            F.isnotnull(field).alias("filled"),
        )
        for field, values in zip(FREQUENT_FIELDS, candidates)
    ]
    return (
        keys.select(F.inline(F.array(*field_structs)))
        .filter("filled")
        .groupBy("field", "key_value")
        .agg(F.count("*").alias("approx_rows"))
        .withColumn("total_rows", F.expr("sum(approx_rows) OVER (PARTITION BY field)"))
        .filter(
            F.isnotnull("key_value") & (F.expr("approx_rows / total_rows") >= min_share)
        )
        .select("field", "key_value", "total_rows", "approx_rows")
    )
