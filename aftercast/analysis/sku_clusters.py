"""Cluster catalog products that share SKUs, directly or transitively.

Their marketing forecasts overlap, so they have to be cleaned up together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aftercast.operators.catalog import normalize_catalog, explode_sku_lists
from aftercast.operators.components import connected_components, relabel
from aftercast.operators.relational import join_null_safe
from aftercast.rules import DEFAULT_RULES, Rules


def cluster_products_by_shared_sku(
    catalog: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each product per BU with its cluster's minimum product key and size."""
    has_keys = "bu_key IS NOT NULL AND product_key IS NOT NULL"
    # The length prefix prevents node ID collisions across BUs, whatever the codes contain.
    node_id = F.expr("concat(length(bu_key), ':', bu_key, product_key)")
    edges = (
        explode_sku_lists(catalog, rules)
        .filter(f"{has_keys} AND sku_key != ''")
        .select(node_id.alias("member"), F.struct("bu_key", "sku_key").alias("tie"))
    )
    products = (
        normalize_catalog(catalog, rules)
        .filter(has_keys)
        .select("bu_key", "product_key")
    )
    labelled = relabel(
        products.distinct().withColumn("label", node_id), connected_components(edges)
    )
    clusters = labelled.groupBy("label").agg(
        F.min("product_key").alias("cluster_key"), F.count("*").alias("cluster_size")
    )
    return join_null_safe(labelled, clusters, ["label"]).drop("label")
