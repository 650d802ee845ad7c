"""Streaming ingestion and validation of raw JSON lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starcast.operators.stacking import stack_tables
from starcast.session import cached, map_concurrently
from starcast.sources import outcomes
from starcast.sources.delivery import JSON_FILES, QUARANTINE, Delivery, parse_delivery
from starcast.sources.json_lines import JsonFile
from starcast.storage import files
from starcast.storage.versioned import Batch, VersionedTable
from starcast.streaming.io import start_foreach_batch


def open_ingested_table(
    spark: SparkSession, folder: str, table_name: str
) -> VersionedTable:
    """Open an `ingest_json` output by name: either a typed table or `QUARANTINE`."""
    return VersionedTable(spark, files.join(folder, table_name))


def ingest_json(
    lines: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Append valid lines to one typed table per file, and invalid lines to a quarantine table.

    Each table tracks its own committed batches, so a batch that was written to only some of the
    tables is completed on restart.
    """
    spark = lines.sparkSession

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        with cached(parse_delivery(batch_df, JSON_FILES).lines) as parsed:
            outputs = Delivery(parsed, JSON_FILES).tables()

            def write_table(table_name: str) -> None:
                open_ingested_table(spark, folder, table_name).write(
                    outputs[table_name], batch
                )

            map_concurrently(spark, write_table, outputs)

    return start_foreach_batch(lines, folder, process_batch, every=every)


def count_ingested_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ingested line count and `line_no` range per file and outcome."""

    def read_loaded_lines(file: JsonFile) -> DataFrame:
        metadata_cols = {
            "file_name": F.lit(file.name),
            "outcome": F.lit(outcomes.LOADED),
        }
        return (
            open_ingested_table(spark, folder, file.table)
            .read()
            .select("line_no")
            .withColumns(metadata_cols)
        )

    bad_lines = (
        open_ingested_table(spark, folder, QUARANTINE)
        .read()
        .withColumnRenamed("reason", "outcome")
    )
    return (
        stack_tables([*map(read_loaded_lines, JSON_FILES), bad_lines])
        .groupBy("file_name", "outcome")
        .agg(
            F.count("*").alias("line_cnt"),
            F.min("line_no").alias("first_line_no"),
            F.max("line_no").alias("last_line_no"),
        )
    )
