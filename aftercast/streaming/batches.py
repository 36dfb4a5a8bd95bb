"""Stream files from a landing directory and commit each micro-batch to a store exactly once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from aftercast.session import ROCKSDB_STATE_SETTINGS, preferring
from aftercast.sources.schemas import get_schema_ddl
from aftercast.storage import Store, Update


def read_landing_stream(
    spark: SparkSession,
    landing_dir: str,
    table: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a landing directory using the table's declared schema."""
    reader = spark.readStream.schema(get_schema_ddl(table))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(str(landing_dir))


def start_idempotent_stream(
    stream_df: DataFrame,
    store: Store,
    name: str,
    process_batch: Callable[[Update, DataFrame], None],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` on each micro-batch in its own transaction.

    The batch ID is committed atomically with its writes, so a batch that Spark replays after a
    restart is detected and skipped. The checkpoint is kept inside the store, since neither is
    valid without the other. The query stops after processing all available data, unless
    ``trigger_interval`` sets a processing-time trigger such as ``"5 minutes"``. State is stored
    in RocksDB, unless the session already configures a state store provider.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= store.last_batch(name):
            # Upstream stateful operators only commit their state if the batch is computed.
            batch_df.write.format("noop").mode("append").save()
            return
        with store.update() as update:
            process_batch(update, batch_df)
            update.mark_batch(name, batch_id)

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    with preferring(stream_df.sparkSession, ROCKSDB_STATE_SETTINGS):
        return (
            stream_df.writeStream.foreachBatch(commit_batch)
            .outputMode("update")
            .option("checkpointLocation", store.folder.path(f"_streams/{name}"))
            .trigger(**trigger)
            .start()
        )
