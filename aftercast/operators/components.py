"""Connected components of a graph of any size, using iterative graph contraction.

Each task computes the components of its local edges, and only components that still overlap are
passed to the next iteration. Every iteration picks component labels in a new random order, which
keeps the number of iterations logarithmic in the path length (Boegeholz, Brand and Todor,
"In-database connected component analysis").
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aftercast.operators.relational import join_null_safe
from aftercast.storage import materialize

Batches = Iterator[pa.RecordBatch]


def _build_edges(memberships: DataFrame) -> DataFrame:
    """Connect the members of each ``tie`` to a single hub member, avoiding all-pairs edges."""
    hubs = (
        memberships.groupBy("tie")
        .agg(F.min("member").alias("hub"), F.max("member").alias("last"))
        .filter("hub != last")
    )
    edges = join_null_safe(memberships, hubs, ["tie"]).filter("member != hub")
    return edges.select("hub", "member").distinct()


def _make_partition_labeler(edges_per_chunk: int) -> Callable[[Batches], Batches]:
    """Build a ``mapInArrow`` function that labels the components within each chunk of edges.

    A component's label is its lowest-ranked node. The functions are nested so that they are
    serialized with the job and the package need not be installed on the executors.
    """

    def label_chunk(chunk: list[pa.RecordBatch]) -> pa.RecordBatch:
        edges = pa.Table.from_batches(chunk)
        endpoints = pa.chunked_array(edges["hub"].chunks + edges["member"].chunks)
        encoded = endpoints.combine_chunks().dictionary_encode()
        nodes = encoded.dictionary
        node_ids = encoded.indices.to_numpy()
        rank = np.empty(len(nodes), np.int64)
        rank[node_ids] = np.concatenate([edges["hub_rank"], edges["member_rank"]])
        by_rank = np.argsort(rank)
        left, right = np.argsort(by_rank)[node_ids].reshape(2, -1)
        root = np.arange(len(nodes))
        while (left != right).any():
            np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
            while (root != root[root]).any():
                root = root[root]
            left, right = root[left], root[right]
        return pa.record_batch(
            [nodes.take(by_rank), nodes.take(by_rank[root])], ["node", "label"]
        )

    def label_partition(batches: Batches) -> Batches:
        chunk, edge_count = [], 0
        for batch in batches:
            chunk.append(batch)
            edge_count += batch.num_rows
            if edge_count >= edges_per_chunk:
                yield label_chunk(chunk)
                chunk, edge_count = [], 0
        if edge_count:
            yield label_chunk(chunk)

    return label_partition


def relabel(df: DataFrame, label_map: DataFrame) -> DataFrame:
    """Replace each ``label`` that matches a ``node`` in ``label_map`` with that node's label."""
    renamed = label_map.selectExpr("node AS label", "label AS merged")
    joined = join_null_safe(df, renamed, ["label"], "left")
    return joined.withColumn("label", F.coalesce("merged", "label")).drop("merged")


def connected_components(
    memberships: DataFrame, edges_per_chunk: int = 500_000
) -> DataFrame:
    """Return each ``node`` with a ``label`` that identifies its connected component.

    ``memberships`` has a string ``member`` and a ``tie``; members sharing a ``tie`` are connected.
    Isolated members are not returned. ``edges_per_chunk`` bounds the memory used per task.
    """
    label_maps = []
    for iteration in count():
        edges = materialize(_build_edges(memberships), "links")
        if edges.isEmpty():
            break
        ranks = {
            f"{end}_rank": F.xxhash64(F.lit(iteration), end)
            for end in ("hub", "member")
        }
        ranked = edges.hint("rebalance", "hub").withColumns(ranks)
        labeled = ranked.mapInArrow(
            _make_partition_labeler(edges_per_chunk), "node string, label string"
        )
        local_labels = materialize(labeled, "pieces")
        label_maps.append(
            local_labels.groupBy("node").agg(F.min("label").alias("label"))
        )
        memberships = local_labels.selectExpr("label AS member", "node AS tie")

    labels = label_maps.pop() if label_maps else edges.toDF("node", "label")
    while label_maps:
        labels = relabel(label_maps.pop(), labels)
    return labels
