"""Input table sources. Jobs read tables by name, independently of the storage backend."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from aftercast.errors import TableNotFoundError
from aftercast.periods import Period, shift_month
from aftercast.session import run_concurrently
from aftercast.sources.delimited import read_csv
from aftercast.sources.schemas import DATE_COLUMNS, enforce_schema, empty_table
from aftercast.storage.folder import Folder


class Tables(ABC):
    """Base class for a source of input tables."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark

    def read(self, table: str, period: Period | None = None) -> DataFrame:
        """Read a table with its declared schema. Monthly tables can be filtered by ``period``.

        Raises ``TableNotFoundError`` if it does not exist and ``InputError`` if it lacks a column.
        """
        df = enforce_schema(self._open(table, period), table)
        return df.filter(period.contains(DATE_COLUMNS[table])) if period else df

    def has(self, table: str) -> bool:
        try:
            self._open(table, None)
        except TableNotFoundError:
            return False
        return True

    def read_or_empty(self, table: str, period: Period | None = None) -> DataFrame:
        """Like ``read``, but return an empty DataFrame if the table does not exist."""
        try:
            return self.read(table, period)
        except TableNotFoundError:
            return empty_table(self.spark, table)

    def read_each(self, *tables: str) -> list[DataFrame]:
        """Read several full tables concurrently, since file listing is slow for large tables."""
        return run_concurrently(
            self.spark, *(partial(self.read, table) for table in tables)
        )

    def replacing(self, **overrides: DataFrame | None) -> Tables:
        """Return a source with some tables overridden by DataFrames. Pass None to hide a table."""
        return FrameTables(self.spark, overrides, others=self)

    @abstractmethod
    def _open(self, table: str, period: Period | None) -> DataFrame:
        """Load the raw table. ``period`` is only a hint, so implementations need not filter."""


class FolderTables(Tables):
    """Tables stored as ``<folder>/<table>.parquet``, ``.orc`` or ``.csv`` files or directories."""

    _FORMATS = ("parquet", "orc", "csv")

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark)
        self._folder = Folder(spark, folder)
        self._opened: dict[str, DataFrame] = {}

    def _open(self, table: str, period: Period | None) -> DataFrame:
        # List files only once, so all steps of a job read the same set of files.
        if table not in self._opened:
            self._opened[table] = self._load(table)
        return self._opened[table]

    def _load(self, table: str) -> DataFrame:
        for file_format in self._FORMATS:
            name = f"{table}.{file_format}"
            if not self._folder.exists(name):
                continue
            if file_format == "csv":
                return read_csv(self.spark, self._folder.path(name), table)
            return self.spark.read.load(self._folder.path(name), file_format)
        raise TableNotFoundError(f"table {table} is not in {self._folder.root}")


class CatalogTables(Tables):
    """Tables and views in the Spark catalog. ``names`` maps logical names to catalog names."""

    def __init__(
        self,
        spark: SparkSession,
        database: str = "",
        names: Mapping[str, str] | None = None,
    ) -> None:
        super().__init__(spark)
        self._prefix = f"{database}." if database else ""
        self._names = names or {}

    def _open(self, table: str, period: Period | None) -> DataFrame:
        name = self._prefix + self._names.get(table, table)
        if not self.spark.catalog.tableExists(name):
            raise TableNotFoundError(f"table {name} is not in the Spark catalog")
        return self.spark.table(name)


class JdbcTables(Tables):
    """Tables and views read over JDBC, with column pruning and month-range predicate pushdown.

    ``options`` holds the Spark JDBC options shared by all tables, including ``url``.
    ``table_options`` holds per-table overrides, such as ``dbtable`` or a ``partitionColumn`` with
    bounds. Without a partition column, a period is read over one connection per month.
    """

    # SQLSTATE codes that common databases return for a missing table or view.
    _UNKNOWN_TABLE = ("42S02", "S0002", "42P01", "42X05", "42704")

    def __init__(
        self,
        spark: SparkSession,
        options: Mapping[str, str],
        table_options: Mapping[str, Mapping[str, str]] | None = None,
    ) -> None:
        super().__init__(spark)
        self._options = options
        self._table_options = table_options or {}

    def reader_options(
        self, table: str, period: Period | None = None
    ) -> dict[str, str]:
        options = {
            **self._options,
            "dbtable": table,
            **self._table_options.get(table, {}),
        }
        if period and "partitionColumn" not in options:
            options.update(
                partitionColumn=DATE_COLUMNS[table],
                lowerBound=period.first.isoformat(),
                upperBound=shift_month(period.last, 1).isoformat(),
            )
            options.setdefault("numPartitions", str(len(period.months)))
        return options

    def _open(self, table: str, period: Period | None) -> DataFrame:
        options = self.reader_options(table, period)
        try:
            return self.spark.read.format("jdbc").options(**options).load()
        except Py4JJavaError as error:
            if self._sql_state(error.java_exception) not in self._UNKNOWN_TABLE:
                raise
            raise TableNotFoundError(
                f"the database has no table {options['dbtable']}"
            ) from error

    def _sql_state(self, cause) -> str | None:
        sql_exception_class = self.spark._jvm.java.lang.Class.forName(
            "java.sql.SQLException"
        )
        while cause is not None and not sql_exception_class.isInstance(cause):
            cause = cause.getCause()
        return None if cause is None else cause.getSQLState()


class FrameTables(Tables):
    """Tables backed by DataFrames, with ``others`` as an optional fallback source."""

    def __init__(
        self,
        spark: SparkSession,
        frames: Mapping[str, DataFrame | None],
        others: Tables | None = None,
    ) -> None:
        super().__init__(spark)
        self._frames = frames
        self._others = others

    def _open(self, table: str, period: Period | None) -> DataFrame:
        if table not in self._frames and self._others:
            return self._others.read(table, period)
        df = self._frames.get(table)
        if df is None:
            raise TableNotFoundError(f"table {table} was not supplied")
        return df
