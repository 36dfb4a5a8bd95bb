"""URL allowlists and blocklists, applied with a sort-merge range join.

Reversing a host's labels gives a key that is a prefix of all its subdomains' keys, and keys with
a given prefix form one interval. These intervals are either nested or disjoint, so a sweep over
sorted keys needs only a stack of open intervals. The first sweep finds the listed hosts that match
each URL, and the second finds the longest matching path for each of those hosts. Neither list has
to fit in memory, and only built-in Spark functions are used.
"""

from __future__ import annotations

import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from aftercast.llm.frames import settle
from aftercast.operators.relational import union_all

ALLOW = "allow"
BLOCK = "block"

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
# This byte never occurs in UTF-8, so appending it to a prefix gives its interval's upper bound.
_UPPER_BOUND_SENTINEL = b"\xff"


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a small list of (``verdict``, ``host``, ``path``) rules."""
    rows = F.array(*(F.struct(*map(F.lit, rule)) for rule in rules))
    return spark.tvf.inline(
        rows.cast("array<struct<verdict string, host string, path string>>")
    )


def host_key(host: Column) -> Column:
    """Map ``www.example.org`` to ``org.example.www.``; the last dot prevents partial label matches."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def sweep_prefixes(points: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return each ``point`` with the ``stack`` of prefixes matching its ``key``, shortest first.

    ``prefixes`` must be unique on ``prefix``; its ``entry`` is the value pushed onto the stack.
    The cost per row grows with the maximum stack height, so use ``find_longest_prefixes`` when
    only the longest match is needed.
    """
    events = _build_range_partitioned_events(points, prefixes)

    def get_entry_at(height: int) -> Column:
        pushed = F.when(
            (F.col("step") == 1) & (F.col("height") == height), F.col("entry")
        )
        return F.last(pushed, ignorenulls=True).over(_cumulative_window())

    max_height = (
        _with_stack_height(events.filter("step != 0")).agg(F.max("height")).first()[0]
        or 1
    )
    stack = F.slice(
        F.array(*map(get_entry_at, range(1, max_height + 1))),
        1,
        F.col("height").cast("int"),
    )
    with_stack = _with_stack_height(events).withColumn("stack", stack)
    return with_stack.filter("step = 0").select("point", "stack")


def find_longest_prefixes(points: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Like ``sweep_prefixes``, but return only the longest match (``top``), at any nesting depth.

    ``top`` is the entry last pushed at the current stack height, or null if the stack is empty.
    """
    pushed = F.when(F.col("step") == 1, F.col("entry"))
    top = F.last(pushed, ignorenulls=True).over(_cumulative_window("height"))
    with_top = _with_stack_height(
        _build_range_partitioned_events(points, prefixes)
    ).withColumn("top", top)
    return with_top.filter("step = 0").select("point", "top")


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return each page's ``host``, ``path``, best-matching ``rule`` and ``verdict``.

    A rule (``verdict``, ``host``, ``path``) matches its host and all subdomains if its path is a
    prefix of the URL's path. Hosts are ASCII-lowercased; paths are case-sensitive. The longest
    rule wins, then the longer host, then ``block``. Unmatched pages get the ``default`` verdict.

    A URL that is null or lacks ``://`` has an empty host and path. A rule without a host is
    ignored, a null path matches all paths, and any verdict other than ``allow`` blocks. Rows are
    deduplicated on id, host and path; empty input gives an empty result.
    """
    normalized_rules = (
        rules.select(
            _lower_ascii(F.col("host")).alias("host"),
            F.coalesce("path", F.lit("")).alias("path"),
            F.when(F.col("verdict") == ALLOW, ALLOW).otherwise(BLOCK).alias("verdict"),
        )
        .filter("host != ''")
        .groupBy("host", "path")
        .agg(F.max("verdict").alias("verdict"))
    )
    normalized_rules = settle(normalized_rules, "rules")
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    page = F.struct(
        F.col("page_id").cast("long").alias("page_id"),
        _lower_ascii(F.regexp_extract(url, _HOST_AND_PATH, 1)).alias("host"),
        F.regexp_extract(url, _HOST_AND_PATH, 2).alias("path"),
    )
    points = pages.dropna(subset="page_id").select(page.alias("point"))

    host_prefixes = normalized_rules.select(
        host_key(F.col("host")).alias("prefix"), F.col("host").alias("entry")
    )
    keyed = points.withColumn("key", host_key(F.col("point.host")))
    host_stacks = sweep_prefixes(keyed, host_prefixes.distinct())
    host_matches = host_stacks.select(
        "point", F.explode_outer("stack").alias("listed_host")
    )

    rule_name = F.concat("host", "path")
    ranked_rule = F.struct(
        F.length(rule_name).alias("length"),
        F.length("host").alias("host_length"),
        rule_name.alias("rule"),
        "verdict",
    )
    path_matches = find_longest_prefixes(
        host_matches.withColumn("key", _path_key("listed_host", "point.path")),
        normalized_rules.select(
            _path_key("host", "path").alias("prefix"), ranked_rule.alias("entry")
        ),
    )
    best_matches = path_matches.groupBy("point").agg(F.max("top").alias("best"))
    verdict = F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    return best_matches.select("point.*", "best.rule", verdict)


def _build_range_partitioned_events(
    points: DataFrame, prefixes: DataFrame
) -> DataFrame:
    """Build interval start (``step`` 1), end (-1) and point (0) events, partitioned by ``range``.

    Range partitioning can split even a single hot key. Intervals that span partitions get a new
    start event in each later one, so every partition can be swept independently.
    """
    lower_bound = F.col("prefix").cast("binary")
    start_columns = {"at": lower_bound, "step": F.lit(1)}
    end_columns = {
        "at": F.concat(lower_bound, F.lit(_UPPER_BOUND_SENTINEL)),
        "step": F.lit(-1),
    }
    point_events = points.selectExpr("binary(key) AS at", "0 AS step", "point")
    events = union_all(
        [
            prefixes.withColumns(start_columns),
            point_events,
            prefixes.withColumns(end_columns),
        ]
    )
    # Range boundaries come from sampling, so materialize the partitions before any downstream use.
    partitioned = events.repartitionByRange("at", F.desc("step"), F.xxhash64("point"))
    partitioned = settle(
        partitioned.withColumn("range", F.spark_partition_id()), "events"
    )
    reopened = (
        partitioned.filter("step != 0")
        .groupBy("prefix", "entry")
        .agg(F.min("range").alias("first"), F.max("range").alias("last"))
        .filter("first < last")
        .selectExpr("prefix", "entry", "explode(sequence(first + 1, last)) AS range")
        .withColumns(start_columns)
    )
    return union_all([partitioned, reopened])


def _cumulative_window(*partition_cols: str) -> WindowSpec:
    window = Window.partitionBy("range", *partition_cols).orderBy("at", F.desc("step"))
    return window.rowsBetween(Window.unboundedPreceding, 0)


def _with_stack_height(events: DataFrame) -> DataFrame:
    return events.withColumn("height", F.sum("step").over(_cumulative_window()))


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _path_key(host_col: str, path_col: str) -> Column:
    """Concatenate host and path with ``?``, a delimiter that cannot occur in a URL's host."""
    return F.concat(F.coalesce(host_col, F.lit("")), F.lit("?"), path_col)
