"""Cache intermediate results or materialize them in the shared checkpoint directory."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from aftercast.errors import AftercastError
from aftercast.storage.folder import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_application_folders: dict[str, str] = {}


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path that all executors can access, cleaned up on application exit."""
    base_dir = get_checkpoint_dir(spark)
    if base_dir not in _application_folders:
        _application_folders[base_dir] = Folder(spark, base_dir).create_temporary(
            "aftercast"
        )
    return f"{_application_folders[base_dir]}/{label}-{uuid4().hex}"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local mode falls back to the system temp directory."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] == "local":
        return tempfile.gettempdir()
    raise AftercastError(
        f"set {CHECKPOINT_SETTING} to a folder that all executors share"
    )


def materialize(rows: DataFrame, label: str = "rows") -> DataFrame:
    """Write ``rows`` to scratch space as Parquet and read the result back.

    Unlike a cache, the files survive executor loss, use no memory, and give the
    optimizer accurate size statistics.
    """
    return _materialize_to_parquet(scratch_folder(rows.sparkSession, label), rows)


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but clean up on context exit so streams do not accumulate files."""
    spark = rows.sparkSession
    with Folder(spark, get_checkpoint_dir(spark)).borrow("aftercast") as temp_dir:
        yield _materialize_to_parquet(f"{temp_dir}/rows", rows)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` until the context exits. Unlike ``materialize``, this preserves partitioning.

    The cache is populated eagerly, because only then does the planner use that partitioning.
    """
    rows.persist()
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()


def _materialize_to_parquet(path: str, rows: DataFrame) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
