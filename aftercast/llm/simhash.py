"""Near-duplicate detection using SimHash and Golay-coded blocking keys.

A 64-bit fingerprint is split into three segments. If two fingerprints differ in at most two bits,
one segment is identical and the next differs in at most two, which the Golay code tolerates. A
blocking key is therefore one raw segment plus a codeword near the next: at least 33 bits, and up
to 18 keys per fingerprint. At a Hamming distance of three or four, two segments differ in at most
two bits each, so the key uses a codeword for both.

Fingerprints that share a key are verified by Hamming distance. Fingerprints are deduplicated
first, so a group of exact duplicates costs no more than one document.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aftercast.llm.frames import (
    Batches,
    Rows,
    salted_left_join,
    map_batches,
    map_rows,
    settle,
    select_texts,
)
from aftercast.llm.golay import (
    INDEX_BITS,
    TOLERANCE,
    WORD_BITS,
    flip_masks,
    find_nearby_codewords,
)
from aftercast.operators.components import connected_components
from aftercast.operators.relational import join_null_safe

SEED = 42

# The bit offset and width of each segment.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))
_SHINGLES_PER_BATCH = 1 << 15


def fingerprint(text: bytes, shingle_size: int = 3) -> int:
    """Compute a signed 64-bit SimHash from the XXH64 hashes of ASCII-lowercased word shingles.

    A text with fewer than ``shingle_size`` words is a single shingle, and one with no words has
    fingerprint 0. A bit that is set in exactly half the hashes resolves to 0.
    """
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_size, len(words)))
    )
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(SEED))
    votes = np.zeros(64, np.int64)
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), np.uint64)):
        bits = np.unpackbits(batch.view(np.uint8)).reshape(-1, 64)
        votes += 2 * bits.sum(axis=0, dtype=np.int32) - len(batch)
    return np.packbits(votes > 0).view(np.int64).item()


def fingerprint_texts(docs: DataFrame, shingle_size: int = 3) -> DataFrame:
    """Return each document's ``doc_id`` and the ``fingerprint`` of its full text."""

    def compute_fingerprints(rows: Rows) -> Rows:
        return ((doc_id, fingerprint(text, shingle_size)) for doc_id, text in rows)

    texts = select_texts(docs).select("doc_id", F.col("text").cast("binary"))
    return map_rows(texts, compute_fingerprints, "doc_id long, fingerprint long")


def link_fingerprints(
    unique_fingerprints: DataFrame, max_distance: int = 2, max_bucket_size: int = 64
) -> DataFrame:
    """Return edges (``one``, ``other``) connecting all fingerprints within ``max_distance`` bits.

    No edge exceeds that Hamming distance. Buckets larger than ``max_bucket_size`` are linked via
    shared neighbours rather than pairwise, giving the same connected components at linear cost.
    """
    if not 0 <= max_distance <= 2 * TOLERANCE:
        raise ValueError(
            f"the distance must be 0 to {2 * TOLERANCE}, got {max_distance}"
        )

    def generate_keys(batches: Batches) -> Batches:
        for batch in batches:
            yield from _generate_blocking_keys(
                batch["fingerprint"].to_numpy(), max_distance
            )

    keyed = map_batches(
        unique_fingerprints.select("fingerprint"),
        generate_keys,
        "key long, fingerprint long",
    )
    bucket_sizes = (
        keyed.groupBy("key").agg(F.count("*").alias("size")).filter("size > 1")
    )
    buckets = settle(join_null_safe(keyed, bucket_sizes, ["key"]), "buckets")

    small_buckets = buckets.filter(F.col("size") <= max_bucket_size)
    left, right = (
        small_buckets.selectExpr("key", f"fingerprint AS {side}")
        for side in ("one", "other")
    )
    within_distance = F.expr(
        f"one < other AND bit_count(one ^ other) <= {max_distance}"
    )
    verified = left.join(right, "key").filter(within_distance).drop("key")
    hot_key_fingerprints = (
        buckets.filter(F.col("size") > max_bucket_size).select("fingerprint").distinct()
    )
    return verified.unionByName(
        _link_through_neighbours(hot_key_fingerprints, max_distance)
    ).distinct()


def group_near_duplicates(
    docs: DataFrame, shingle_size: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each document's ``fingerprint`` and ``component_id``, its cluster's minimum id.

    Texts without words all have fingerprint 0 and so form one cluster. Duplicate rows are
    preserved; empty input gives an empty result.
    """
    fingerprints = settle(fingerprint_texts(docs, shingle_size), "fingerprints")
    unique_fingerprints = fingerprints.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first_doc")
    )
    unique_fingerprints = settle(unique_fingerprints, "distinct")
    edges = settle(link_fingerprints(unique_fingerprints, max_distance), "links")

    memberships = edges.selectExpr(
        "explode(array(string(one), string(other))) AS member", "one AS tie"
    )
    labels = connected_components(memberships)
    labels = labels.selectExpr("bigint(node) AS fingerprint", "bigint(label) AS label")
    labelled = unique_fingerprints.join(labels, "fingerprint", "left")
    labelled = settle(
        labelled.withColumn("label", F.coalesce("label", "fingerprint")), "labels"
    )
    component_ids = labelled.groupBy("label").agg(
        F.min("first_doc").alias("component_id")
    )
    components = salted_left_join(
        labelled, component_ids, "label", "fingerprint"
    ).select("fingerprint", "component_id")
    return salted_left_join(fingerprints, components, "fingerprint", "doc_id").select(
        *fingerprints.columns, "component_id"
    )


def _generate_blocking_keys(
    fingerprints: np.ndarray, max_distance: int
) -> Iterator[pa.RecordBatch]:
    segments = [
        fingerprints >> offset & (1 << width) - 1 for offset, width in _SEGMENTS
    ]
    for segment_index, leading in enumerate(segments):
        source_rows = np.arange(len(fingerprints))
        if max_distance >= len(segments):
            source_rows, leading = find_nearby_codewords(leading)
        next_segment = segments[(segment_index + 1) % len(segments)]
        rows, codewords = find_nearby_codewords(next_segment[source_rows])
        keys = (segment_index << WORD_BITS | leading[rows]) << INDEX_BITS | codewords
        yield pa.record_batch(
            [keys, fingerprints[source_rows[rows]]], ["key", "fingerprint"]
        )


def _link_through_neighbours(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Link fingerprints that share a midpoint in Hamming space, using one hub per midpoint."""

    def explode_neighbours(radius: int) -> DataFrame:
        with_masks = fingerprints.withColumn(
            "flips", F.explode(F.lit(flip_masks(64, radius)))
        )
        return with_masks.selectExpr("fingerprint", "fingerprint ^ flips AS point")

    hubs = (
        explode_neighbours(max_distance // 2)
        .groupBy("point")
        .agg(F.min("fingerprint").alias("one"))
    )
    spokes = explode_neighbours(max_distance - max_distance // 2).withColumnRenamed(
        "fingerprint", "other"
    )
    return hubs.join(spokes, "point").filter("one != other").drop("point")
