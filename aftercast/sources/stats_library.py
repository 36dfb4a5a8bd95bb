"""Model forecasts partitioned by month, so a report reads only the months it needs."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aftercast.errors import InputError
from aftercast.functions.dates import UNDATED, month_start
from aftercast.functions.metrics import zero_if_missing
from aftercast.operators.relational import union_all
from aftercast.periods import MONTH_NAMES, Period
from aftercast.sources.schemas import enforce_schema, empty_table
from aftercast.storage import Store

_TABLE = "stats_forecast"
_PREFIX = "stats_model_forecasts_"


def folder_name(month: date) -> str:
    return f"{_PREFIX}{month.year:04d}-{MONTH_NAMES[month.month - 1]}"


class StatsLibrary:
    """The monthly folders under ``root``, named like ``stats_model_forecasts_2026-Jun``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._store = Store(spark, root)

    def write(self, stats_df: DataFrame) -> list[str]:
        """Write rows partitioned by month, overwriting only the months present in the input."""
        month_folder = F.concat(
            F.lit(_PREFIX), F.date_format("forecast_month", "yyyy-MMM")
        )
        partition = F.coalesce(month_folder, F.lit(UNDATED))
        with self._store.update() as update:
            return update.write_parts(
                _TABLE, enforce_schema(stats_df, _TABLE), partition
            )

    def has_month(self, month: date) -> bool:
        name = folder_name(month)
        return name in self._store.parts(_TABLE) or self._store.folder.exists(name)

    def read_month(self, month: date) -> DataFrame:
        """Read a month from its managed partition or an external Parquet folder of model output.

        Raises ``InputError`` if neither exists, or if both do, since either could be stale.
        """
        name = folder_name(month)
        root_folder = self._store.folder
        has_partition = name in self._store.parts(_TABLE)
        has_external_folder = root_folder.exists(name)
        if has_partition and has_external_folder:
            raise InputError(
                f"{root_folder.path(name)} is also filed; file it anew and move it away"
            )
        if has_partition:
            return self._store.read(_TABLE, [name])
        if has_external_folder:
            return enforce_schema(
                self._store.spark.read.parquet(root_folder.path(name)), _TABLE
            )
        raise InputError(f"{root_folder.root} has no model forecasts in {name}")

    def read_months(self, months: Iterable[date]) -> DataFrame:
        """Read and union several months, taking each month's rows only from its own folder."""
        monthly_dfs = (
            self.read_month(month).filter(
                Period.month(month).contains("forecast_month")
            )
            for month in months
        )
        return union_all([empty_table(self._store.spark, _TABLE), *monthly_dfs])

    def inventory(self) -> DataFrame:
        """Return row count, run count and forecast total per folder, based on input file paths."""
        folder = F.substring_index(
            F.substring_index(F.input_file_name(), "=", -1), "/", 1
        )
        return (
            self._store.read(_TABLE)
            .withColumn("folder_name", folder)
            .groupBy("folder_name")
            .agg(
                month_start(F.min("forecast_month")).alias("month_start"),
                F.count("*").alias("row_count"),
                F.count_distinct("run_id").alias("run_count"),
                F.sum(zero_if_missing("forecast_value")).alias("forecast_sum"),
            )
        )
