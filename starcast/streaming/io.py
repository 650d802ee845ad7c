"""Read a landing directory as a stream and write micro-batches with exactly-once semantics."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starcast.session import defaults
from starcast.sources.tables import SCHEMAS
from starcast.storage import files
from starcast.storage.versioned import Batch, VersionedTable

FILES_PER_BATCH = 1_000

# Use RocksDB unless the session overrides it: one state row per key is too much for the JVM heap.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    table_name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files recursively from a directory, using the table's declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table_name]).option(
        "recursiveFileLookup", True
    )
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(folder)


def start_foreach_batch(
    stream: DataFrame,
    folder: str,
    process_batch: Callable[[DataFrame, Batch], None],
    *,
    mode: str = "append",
    every: str | None = None,
) -> StreamingQuery:
    """Call `process_batch` on each micro-batch, resuming from the checkpoint under `folder`.

    If `every` is a trigger interval, such as "1 minute", the query runs until stopped. Otherwise it
    processes all available data and terminates. On restart, the last micro-batch may be replayed
    with the same `Batch` identifier.
    """
    writer = (
        stream.writeStream.outputMode(mode)
        .option("checkpointLocation", files.join(folder, "progress"))
        .foreachBatch(
            lambda batch_df, batch_id: process_batch(
                batch_df, Batch("stream", batch_id)
            )
        )
    )
    trigger = {"processingTime": every} if every else {"availableNow": True}
    # A streaming query keeps its own copy of the session config from when it started.
    with defaults(stream.sparkSession, STATE_DEFAULTS):
        return writer.trigger(**trigger).start()


def start_table_sink(
    stream: DataFrame,
    table: VersionedTable,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Write each transformed batch exactly once: upsert if the table has keys, otherwise append."""

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        if not table.write(transform(batch_df), batch):
            # Spark commits a batch's state only after all its rows are consumed, even on replay.
            batch_df.write.format("noop").mode("append").save()

    mode = "update" if table.keys else "append"
    return start_foreach_batch(
        stream, table.folder, write_batch, mode=mode, every=every
    )
