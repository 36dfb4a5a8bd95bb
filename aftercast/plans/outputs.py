"""Layout of the output directory shared by the jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

from aftercast.storage import Store


class Outputs:
    """Accessors for the stores under one output directory. Tables are partitioned by month."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self._root = str(root).rstrip("/")

    def reports(self) -> Store:
        """Return the store for monthly dashboards, their layouts and supporting tables."""
        return self._store("reports")

    def trend(self) -> Store:
        """Return the store for rolling trends, partitioned by anchor month."""
        return self._store("trend")

    def history(self) -> Store:
        """Return the store for facts, skipped rows and dashboards of months that passed the gate."""
        return self._store("history")

    def quality(self) -> Store:
        """Return the store for the JSON quality check logs."""
        return self._store("quality")

    def closes(self) -> Store:
        """Return the store recording the loaded tables and rules used by each completed close."""
        return self._store("closes")

    def sign_offs(self) -> Store:
        """Return the store for the checklist and evidence of each close submitted for sign-off."""
        return self._store("sign_off")

    def cutover(self) -> Store:
        """Return the store for comparisons of the two newer routes against the file route."""
        return self._store("cutover")

    def comparison(self, source: str, baseline: str) -> Store:
        return self._store(f"comparisons/{source}_vs_{baseline}")

    def _store(self, name: str) -> Store:
        return Store(self._spark, f"{self._root}/{name}")
