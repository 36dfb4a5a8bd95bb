"""Versioned, file-based tables with atomic commits.

Overwriting Parquet in place leaves a mix of old and new files when a job fails midway. Instead,
every write goes to a new directory, and a small JSON commit file then records which directories
make up each table::

    <root>/_commits/00000002.json
    <root>/fact/v1-5f0c2e1a/part=2026-05/...    still current
    <root>/fact/v1-5f0c2e1a/part=2026-06/...    replaced by commit 2
    <root>/fact/v2-9b7d44c0/part=2026-06/...

Tables are partitioned, usually by month, so an update rewrites only the affected partitions.
Files are never deleted, so earlier versions stay readable. A store supports one writer at a time.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from copy import deepcopy
from itertools import pairwise
from typing import Any
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aftercast.errors import ConcurrentUpdateError, TableNotFoundError
from aftercast.storage.folder import Folder

UNPARTITIONED = "all"
COMPACTION_THRESHOLD = 8

_COMMITS_DIR = "_commits"
_PARTITION_COLUMN = "part"

Order = Sequence[Column | str]


class Store:
    """A transactional store of versioned tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, root)

    def version(self) -> int:
        """Return the latest commit version, or 0 for an empty store."""

        def is_missing(version: int) -> bool:
            return not self.folder.exists(_get_commit_path(version))

        # Versions are contiguous, so binary search avoids listing a stream's thousands of commits.
        bound = 1
        while not is_missing(bound):
            bound *= 2
        return bisect_left(range(bound), True, lo=bound // 2 + 1, key=is_missing) - 1

    def tables(self, version: int | None = None) -> list[str]:
        return sorted(self._state(version)["tables"])

    def parts(self, table: str, version: int | None = None) -> list[str]:
        """Return a table's partition names, or an empty list if the table does not exist."""
        return sorted(self._state(version)["tables"].get(table, {}).get("parts", ()))

    def last_batch(self, stream: str) -> int:
        """Return the ID of the stream's last committed micro-batch, or -1 if there is none."""
        return self._state()["batches"].get(stream, -1)

    def read(
        self,
        table: str,
        partitions: Iterable[str] | None = None,
        version: int | None = None,
    ) -> DataFrame:
        """Read a table or selected partitions as of ``version``, which defaults to the latest."""
        metadata = self._state(version)["tables"].get(table)
        if metadata is None:
            raise TableNotFoundError(f"{self.folder.root} holds no table {table}")
        return _scan(self, metadata, partitions)

    def replaced_folders(self) -> list[str]:
        """List directories referenced only by earlier versions, for retention cleanup."""

        def get_referenced_dirs(version: int) -> set[str]:
            tables = self._state(version)["tables"].values()
            return {
                name
                for table in tables
                for dirs in table["parts"].values()
                for name in dirs
            }

        latest = self.version()
        stale = set().union(
            *map(get_referenced_dirs, range(1, latest))
        ) - get_referenced_dirs(latest)
        return [self.folder.path(name) for name in sorted(stale)]

    @contextmanager
    def update(self) -> Iterator[Update]:
        """Open a transaction that commits atomically if the context exits without an error."""
        version = self.version() + 1
        update = Update(self, self._state(version - 1), version)
        yield update
        if not self.folder.create_text(
            _get_commit_path(version), json.dumps(update.state, indent=1)
        ):
            raise ConcurrentUpdateError(
                f"another job changed {self.folder.root}; run again"
            )

    def _state(self, version: int | None = None) -> dict[str, Any]:
        version = self.version() if version is None else version
        if version == 0:
            return {"tables": {}, "batches": {}}
        return json.loads(self.folder.read_text(_get_commit_path(version)))


class Update:
    """A transaction, invisible to readers until committed. Threads may write different tables."""

    def __init__(self, store: Store, state: dict[str, Any], version: int) -> None:
        self.state = state
        self._store = store
        self._version = version

    def has(self, table: str) -> bool:
        return table in self.state["tables"]

    def snapshot(self) -> Update:
        """Return a snapshot for reading that is isolated from later writes and never committed."""
        return Update(self._store, deepcopy(self.state), self._version)

    def note_sources(self, table: str, *sources: str) -> None:
        """Record that ``table`` is up to date with the current partitions of ``sources``."""
        self.state["tables"][table]["sources"] = {
            name: self._parts(name) for name in sources
        }

    def changed_parts(self, source: str, since: str) -> set[str]:
        """Return the ``source`` partitions written or dropped after table ``since`` recorded it."""
        old = self.state["tables"][since].get("sources", {}).get(source, {})
        new = self._parts(source)
        return {
            name for name in old.keys() | new.keys() if old.get(name) != new.get(name)
        }

    def read(self, table: str, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read a table, including this transaction's uncommitted writes."""
        return _scan(self._store, self.state["tables"][table], partitions)

    def write(
        self,
        table: str,
        rows: DataFrame,
        partition: str = UNPARTITIONED,
        order: Order = (),
    ) -> DataFrame:
        """Overwrite one partition, ``UNPARTITIONED`` by default, and read it back."""
        folder = self._write_whole(
            table, _sort_with_tiebreaker(rows, order) if order else rows
        )
        self._entry(table, rows.schema)["parts"][partition] = [folder]
        return self.read(table, [partition])

    def append(self, table: str, rows: DataFrame) -> DataFrame:
        """Append rows to the ``UNPARTITIONED`` partition without a shuffle, and read them back."""
        folder = self._write_whole(table, rows)
        self._entry(table, rows.schema)["parts"].setdefault(UNPARTITIONED, []).append(
            folder
        )
        return _load(self._store, "parquet", rows.schema, [folder])

    def write_parts(
        self,
        table: str,
        rows: DataFrame,
        partition_by: Column,
        *,
        clear: Iterable[str] = (),
        append: bool = False,
        order: Order = (),
        file_format: str = "parquet",
        schema: StructType | None = None,
    ) -> list[str]:
        """Overwrite or append to the partitions given by ``partition_by`` and return their names.

        Partitions in ``clear`` are truncated even if they receive no rows. ``schema`` sets the
        table's read schema when it differs from that of ``rows``.
        """
        written_dirs = self._write_split(table, rows, partition_by, order, file_format)
        partitions = self._entry(table, schema or rows.schema, file_format)["parts"]
        partitions.update({name: [] for name in clear})
        for name, folder in written_dirs.items():
            partitions[name] = (
                [*partitions.get(name, ()), folder] if append else [folder]
            )
        return list(written_dirs)

    def write_tables(
        self,
        prefix: str,
        rows: DataFrame,
        split_by: str,
        columns: Mapping[str, Sequence[str]],
        partition: str,
    ) -> DataFrame:
        """Overwrite one partition of several tables in a single Spark job, and read all rows back.

        Rows with value ``v`` in column ``split_by`` go to table ``<prefix>_<v>``, whose schema is
        limited to ``columns[v]``.
        """
        written_dirs = self._write_split(prefix, rows, F.col(split_by), (), "parquet")
        for value, cols in columns.items():
            metadata = self._entry(
                f"{prefix}_{value}", StructType([rows.schema[c] for c in cols])
            )
            metadata["parts"][partition] = (
                [written_dirs[value]] if value in written_dirs else []
            )
        return _load(self._store, "parquet", rows.schema, list(written_dirs.values()))

    def merge_appends(
        self,
        table: str,
        partition_by: Column | None = None,
        combine: Callable[[DataFrame], DataFrame] | None = None,
        threshold: int = COMPACTION_THRESHOLD,
    ) -> None:
        """Compact the newest directories of each partition that has at least ``threshold`` of them.

        ``partition_by`` works as in ``write_parts``, and ``combine`` optionally aggregates the
        rows. An older directory is skipped if it spans more commits than all newer ones combined.
        Directory count and write amplification thus grow about logarithmically with commit count.
        """
        metadata = self.state["tables"][table]
        to_compact = []
        for folders in metadata["parts"].values():
            if len(folders) >= threshold:
                versions = [0, *map(_parse_version, folders)]
                spans = enumerate(pairwise(versions))
                candidates = (
                    i for i, (start, end) in spans if end - start <= versions[-1] - end
                )
                first_index = next(candidates, len(folders))
                to_compact += folders[first_index:]
                del folders[first_index:]
        if to_compact:
            df = _load(
                self._store,
                metadata["format"],
                StructType.fromJson(metadata["schema"]),
                to_compact,
            )
            partition_by = (
                F.lit(UNPARTITIONED) if partition_by is None else partition_by
            )
            self.write_parts(
                table, combine(df) if combine else df, partition_by, append=True
            )

    def drop_parts(self, table: str, partitions: Iterable[str]) -> None:
        """Drop partitions from a table, retaining their files for readers of earlier versions."""
        for partition in partitions:
            self.state["tables"][table]["parts"].pop(partition, None)

    def mark_batch(self, stream: str, batch_id: int) -> None:
        """Record a micro-batch ID in the same commit as its writes."""
        self.state["batches"][stream] = batch_id

    def _parts(self, table: str) -> dict[str, list[str]]:
        return deepcopy(self.state["tables"].get(table, {}).get("parts", {}))

    def _write_whole(self, table: str, rows: DataFrame) -> str:
        folder = self._fresh_folder(table)
        rows.write.parquet(self._store.folder.path(folder))
        return folder

    def _write_split(
        self,
        table: str,
        rows: DataFrame,
        partition_by: Column,
        order: Order,
        file_format: str,
    ) -> dict[str, str]:
        """Write one directory per partition value. Large partitions are split across tasks."""
        root = self._store.folder
        folder = self._fresh_folder(table)
        keyed_df = rows.withColumn(_PARTITION_COLUMN, partition_by)
        balanced_df = (
            _sort_with_tiebreaker(keyed_df, [_PARTITION_COLUMN, *order])
            if order
            else keyed_df.hint("rebalance", _PARTITION_COLUMN)
        )
        balanced_df.write.partitionBy(_PARTITION_COLUMN).format(file_format).save(
            root.path(folder)
        )
        return {
            unquote(child.removeprefix(f"{_PARTITION_COLUMN}=")): f"{folder}/{child}"
            for child in root.children(folder)
            if child.startswith(f"{_PARTITION_COLUMN}=")
        }

    def _entry(
        self, table: str, schema: StructType, file_format: str = "parquet"
    ) -> dict:
        metadata = self.state["tables"].setdefault(table, {"parts": {}})
        metadata.update(format=file_format, schema=schema.jsonValue())
        return metadata

    def _fresh_folder(self, table: str) -> str:
        return f"{table}/v{self._version}-{uuid4().hex[:8]}"


def _parse_version(folder: str) -> int:
    return int(folder.split("/")[1].removeprefix("v").partition("-")[0])


def _get_commit_path(version: int) -> str:
    return f"{_COMMITS_DIR}/{version:08d}.json"


def _sort_with_tiebreaker(rows: DataFrame, order: Order) -> DataFrame:
    """Sort globally, breaking ties by input partition ID so a skewed key can span tasks."""
    tagged_df = rows.withColumn("_origin", F.spark_partition_id())
    return tagged_df.sort(*order, "_origin").drop("_origin")


def _scan(
    store: Store, metadata: dict[str, Any], partitions: Iterable[str] | None
) -> DataFrame:
    selected = metadata["parts"] if partitions is None else set(partitions)
    folders = [
        folder
        for name in sorted(selected)
        for folder in metadata["parts"].get(name, ())
    ]
    return _load(
        store, metadata["format"], StructType.fromJson(metadata["schema"]), folders
    )


def _load(
    store: Store, file_format: str, schema: StructType, folders: list[str]
) -> DataFrame:
    if not folders:
        null_columns = [
            F.lit(None).cast(field.dataType).alias(field.name) for field in schema
        ]
        return store.spark.range(0).select(*null_columns)
    paths = [store.folder.path(folder) for folder in folders]
    return store.spark.read.schema(schema).format(file_format).load(paths)
