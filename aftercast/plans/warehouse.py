"""Warehouse holding loaded copies of the stored tables. The origin tables are never modified."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aftercast.periods import Period, month_text, resolve_month
from aftercast.sources import Tables
from aftercast.storage import Store

ACTUALS = "actuals_monthly"
CATALOG = "product_catalog"
DIMENSION = "dim_product"
MARKETING = "marketing_forecast"


class Warehouse(Tables):
    """Reads tables from the store under ``root``, falling back to ``origin`` if not yet loaded.

    The marketing forecast, by far the largest table, is not copied in full. The store holds
    the years loaded from sheets, and all other years are read from the origin.
    If ``version`` is provided, loaded tables are read as of that store version.
    """

    def __init__(self, origin: Tables, root: str, version: int | None = None) -> None:
        super().__init__(origin.spark)
        self.origin = origin
        self.store = Store(origin.spark, root)
        self._version = version

    def _open(self, table: str, period: Period | None) -> DataFrame:
        if table not in self.store.tables(self._version):
            return self.origin.read(table, period)
        partitions = [month_text(month) for month in period.months] if period else None
        loaded_df = self.store.read(table, partitions, self._version)
        return (
            self._with_other_years(loaded_df, period)
            if table == MARKETING
            else loaded_df
        )

    def _with_other_years(
        self, loaded_df: DataFrame, period: Period | None
    ) -> DataFrame:
        loaded_years = {
            resolve_month(partition).year
            for partition in self.store.parts(MARKETING, self._version)
        }
        if period and all(month.year in loaded_years for month in period.months):
            return loaded_df
        in_loaded_year = reduce(
            or_, (Period.year(year).contains("forecast_month") for year in loaded_years)
        )
        origin_df = self.origin.read_or_empty(MARKETING, period)
        return loaded_df.unionByName(
            origin_df.filter(~in_loaded_year | F.isnull("forecast_month"))
        )
