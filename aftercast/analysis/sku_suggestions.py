"""Suggest catalog SKUs for unmapped marketing codes by fuzzy matching.

This is an exact edit-distance join that uses blocking to avoid a cross join. Each SKU is split
into segments. Two edits affect at most two of them, so the text outside some pair of segments
appears unchanged in the mistyped code, shifted by at most one position per edit. That remaining
text is the blocking key: SKUs are indexed by their keys, each code probes the keys it could
contain, and edit distance is computed only for the resulting candidate pairs.

Segments span the range in which a group's SKUs differ, so a long common prefix or suffix adds
no cost. Similar SKUs can still produce a skewed bucket. Instead of being joined, that bucket
becomes a new group and is searched again using only the two removed segments. The range shrinks
to a third on each iteration, and each string produces at most 15 rows per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aftercast.operators.catalog import SKU_KEY, sku_map
from aftercast.operators.mapping import filter_reportable
from aftercast.operators.relational import union_all
from aftercast.rules import DEFAULT_RULES, Rules
from aftercast.storage import materialize

MAX_DISTANCE = 2

_SEGMENTS = 6


def _common_prefix_length_sql(text_expr: str) -> str:
    """Build SQL for a group's common prefix length, found by comparing its min and max strings."""
    char_matches = f"zip_with(split(min({text_expr}), ''), split(max({text_expr}), ''), (a, b) -> a = b)"
    return f"int(greatest(array_position({char_matches}, false) - 1, 0))"


def _compute_group_bounds(skus: DataFrame) -> DataFrame:
    """Compute the offset and ``width`` of the range where ``core`` varies, per group and size."""
    prefix_len = _common_prefix_length_sql("core")
    suffix_len = _common_prefix_length_sql("reverse(core)")
    bounds = F.expr(f"{prefix_len} AS lead"), F.expr(
        f"size - {prefix_len} - {suffix_len} AS width"
    )
    return materialize(skus.groupBy("bucket", "size").agg(*bounds), "groups")


def _assign_buckets(df: DataFrame, groups: DataFrame, distance: int) -> DataFrame:
    """Assign a ``bucket`` per string and segment pair; the removed pair is the next ``core``.

    Segment boundaries are based on a SKU core of ``size`` characters. In the current row's core,
    the first segment is longer by ``first_gain`` and the second by the remaining length difference.
    A single edit only requires enough adjacent pairs to cover every segment.
    """

    def boundary_sql(segment: str) -> str:
        offset = f"lead + int(bigint(width) * ({segment}) DIV parts)"
        return f"CASE {segment} WHEN 0 THEN 0 WHEN parts THEN size ELSE {offset} END"

    is_covering_pair = "second = first + 1 AND (first % 2 = 0 OR second = parts - 1)"
    return (
        df.join(groups, ["bucket", "size"])
        .withColumn("parts", F.expr(f"greatest(least(width, {_SEGMENTS}), 2)"))
        .withColumn("first", F.expr("explode(sequence(0, parts - 2))"))
        .withColumn("second", F.expr("explode(sequence(first + 1, parts - 1))"))
        .filter("true" if distance > 1 else is_covering_pair)
        .withColumns(
            {
                "head_end": F.expr(boundary_sql("first")),
                "body_start": F.expr(f"{boundary_sql('first + 1')} + first_gain"),
                "body_end": F.expr(f"{boundary_sql('second')} + first_gain"),
                "tail_start": F.expr(
                    f"{boundary_sql('second + 1')} + length(core) - size"
                ),
            }
        )
        .filter("head_end <= body_start AND body_end <= tail_start")
        .selectExpr(
            "bu_key",
            "text",
            f"width > {_SEGMENTS} AS divisible",
            """xxhash64(
                bucket, size, first, second,
                left(core, head_end),
                substring(core, body_start + 1, body_end - body_start),
                substring(core, tail_start + 1)
            ) AS bucket""",
            """substring(core, head_end + 1, body_start - head_end)
                || substring(core, body_end + 1, tail_start - body_end) AS core""",
        )
    )


def _expand_candidate_lengths(codes: DataFrame, distance: int) -> DataFrame:
    """Explode each code into one row per combination of length changes the edits could cause."""
    first_gains = [-1, 0, 1] if distance > 1 else [0]
    return (
        codes.withColumn("first_gain", F.explode(F.lit(first_gains)))
        .withColumn("second_gain", F.explode(F.lit([-1, 0, 1])))
        .withColumn("size", F.expr("length(core) - first_gain - second_gain"))
    )


def find_fuzzy_matches(
    codes: DataFrame,
    skus: DataFrame,
    skew_threshold: int = 100,
    distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return all ``code`` and ``sku`` pairs in the same BU within ``distance`` (1 or 2) edits.

    Both inputs must have distinct rows of ``bu_key`` and a non-empty ``text``. The result may
    contain duplicates.
    """
    initial_cols = {"bucket": F.xxhash64("bu_key"), "core": F.col("text")}
    codes = codes.withColumns(initial_cols)
    skus = skus.withColumns(initial_cols)
    candidates = []
    while True:
        skus = skus.withColumns({"size": F.length("core"), "first_gain": F.lit(0)})
        groups = _compute_group_bounds(skus)
        sku_index = _assign_buckets(skus, groups, distance)
        probes = materialize(
            _assign_buckets(
                _expand_candidate_lengths(codes, distance), groups, distance
            ).distinct()
        )
        sku_index = materialize(sku_index.join(probes, "bucket", "left_semi"), "filed")
        skewed_buckets = (
            sku_index.filter("divisible")
            .groupBy("bucket")
            .count()
            .filter(F.col("count") > skew_threshold)
        )
        joinable_skus = sku_index.join(skewed_buckets, "bucket", "left_anti")
        candidates.append(
            probes.selectExpr("bucket", "bu_key", "text AS code").join(
                joinable_skus.selectExpr("bucket", "bu_key", "text AS sku"),
                ["bucket", "bu_key"],
            )
        )
        if skewed_buckets.isEmpty():
            break
        skus, codes = (
            df.join(skewed_buckets, "bucket", "left_semi") for df in (sku_index, probes)
        )
    edit_distance = F.levenshtein("code", "sku", distance).alias("distance")
    return (
        union_all(candidates)
        .select("bu_key", "code", "sku", edit_distance)
        .filter("distance >= 0")
    )


def find_nearest_skus(codes: DataFrame, skus: DataFrame) -> DataFrame:
    """Return the nearest ``sku`` within two edits of each ``code``, breaking ties by lowest SKU.

    The more expensive two-edit search only runs for codes with no match within one edit.
    """

    def find_best_matches(search_codes: DataFrame, distance: int) -> DataFrame:
        matches = find_fuzzy_matches(search_codes, skus, distance=distance).groupBy(
            "bu_key", "code"
        )
        best_matches = matches.agg(F.min(F.struct("distance", "sku")).alias("best"))
        return best_matches.select("bu_key", "code", "best.sku", "best.distance")

    one_edit_matches = materialize(find_best_matches(codes, 1), "nearest")
    matched_codes = one_edit_matches.selectExpr("bu_key", "code AS text")
    unmatched_codes = codes.join(matched_codes, ["bu_key", "text"], "left_anti")
    return one_edit_matches.unionByName(
        find_best_matches(unmatched_codes, MAX_DISTANCE)
    )


def suggest_skus(
    marketing: DataFrame, catalog: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each unmapped code with its row count and the best fuzzy SKU match in its BU, if any."""
    skus = sku_map(catalog, rules).filter("sku_key != ''").select(*SKU_KEY).distinct()
    skus = materialize(skus, "skus")
    unmapped = materialize(
        filter_reportable(marketing, rules)
        .groupBy(*SKU_KEY)
        .agg(F.count("*").alias("skipped_rows"))
        .join(skus.withColumn("listed", F.lit(True)), list(SKU_KEY), "left")
        .filter("listed IS NULL AND sku_key != '' AND bu_key != ''")
        .selectExpr("bu_key", "sku_key AS product_key", "skipped_rows"),
        "unmapped",
    )
    suggestions = find_nearest_skus(
        unmapped.selectExpr("bu_key", "product_key AS text"),
        skus.selectExpr("bu_key", "sku_key AS text"),
    ).withColumnsRenamed({"code": "product_key", "sku": "suggested_sku"})
    return unmapped.join(suggestions, ["bu_key", "product_key"], "left")
