"""DataFrame helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from aftercast.session import apply_default_settings, preferring
from aftercast.storage import materialize

Batches = Iterator[pa.RecordBatch]
Rows = Iterator[tuple]

BATCH_BYTES = 4 << 20
NUM_SALTS = 1024


def select_texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``doc_id``, ``text`` (empty if null) and ``extra_cols``, dropping null ids."""
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    return docs.select(F.col("doc_id").cast("long"), text, *extra_cols).dropna(
        subset="doc_id"
    )


def select_pages(pages: DataFrame) -> DataFrame:
    """Select ``page_id``, ``url`` and ``html`` (empty if null), dropping null ids."""
    html = F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html")
    selected_df = pages.select(
        F.col("page_id").cast("long"), F.col("url").cast("string"), html
    )
    return selected_df.dropna(subset="page_id")


def evaluate_once(col: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``col``, evaluating ``col`` once per row even if used per array element."""
    return F.transform(F.array(col), func)[0]


def settle(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` to shared scratch storage and clean up its upstream shuffle files."""
    cleanup_conf = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    with preferring(df.sparkSession, cleanup_conf):
        return materialize(df, label)


def salted_left_join(
    df: DataFrame, lookup_df: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Left-join ``lookup_df`` (one row per key), salting the join key to mitigate skew.

    Each lookup row is replicated only for the salts its key uses, which scans ``df`` twice.
    """
    salted_df = df.withColumn("_salt", F.pmod(F.xxhash64(spread_by), F.lit(NUM_SALTS)))
    replicated_df = salted_df.select(key, "_salt").distinct().join(lookup_df, key)
    return salted_df.join(replicated_df, [key, "_salt"], "left").drop("_salt")


def chunked[T](
    items: Iterable[T], size_fn: Callable[[T], int], limit: int
) -> Iterator[list[T]]:
    """Group consecutive items into chunks, yielding each once its total size reaches ``limit``."""
    chunk, chunk_size = [], 0
    for item in items:
        chunk.append(item)
        chunk_size += size_fn(item)
        if chunk_size >= limit:
            yield chunk
            chunk, chunk_size = [], 0
    if chunk:
        yield chunk


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` with a byte limit per batch, since a row limit does not bound memory."""
    batch_conf = {"spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES)}
    apply_default_settings(df.sparkSession, batch_conf)
    return df.mapInArrow(func, schema)


def map_rows(
    df: DataFrame, func: Callable[[Rows], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition through ``func`` as tuples, using Arrow for input and output.

    Spark strings can contain arbitrary bytes but Python strings cannot, so invalid UTF-8 is
    converted to replacement characters.
    """
    row_type = pa.struct(to_arrow_schema(StructType.fromDDL(schema)))
    utf8_cols = {
        name: F.make_valid_utf8(name) for name, dtype in df.dtypes if dtype == "string"
    }

    def stream_rows(batches: Batches) -> Batches:
        for rows in chunked(func(iter_rows(batches)), _estimate_row_bytes, BATCH_BYTES):
            yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

    return map_batches(df.withColumns(utf8_cols), stream_rows, schema)


def iter_rows(batches: Batches) -> Rows:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _estimate_row_bytes(row: tuple) -> int:
    """Estimate the memory footprint of a row as Python objects."""
    return 512 + sum(len(value) for value in row if isinstance(value, (str, bytes)))
