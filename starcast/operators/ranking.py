"""Deduplication, top-N and row numbering that avoid shuffling a whole group to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starcast.session import estimated_bytes
from starcast.storage.scratch import write_scratch_table

# Chunk offsets up to this size (a few million chunks) are broadcast to avoid shuffling the rows.
MAX_OFFSET_BYTES = 64 * 2**20


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: str = "line_no"
) -> DataFrame:
    """Deduplicate by key, keeping the entire row with the highest `order_by`, including its nulls.

    `order_by` must be unique within a key. This is an aggregation, so duplicates are reduced before
    the shuffle, and it also works on streaming DataFrames.
    """
    value_cols = [name for name in df.columns if name not in keys]
    return df.groupBy(*keys).agg(
        *(F.max_by(name, order_by).alias(name) for name in value_cols)
    )


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the top `limit` rows of each group, numbered from 1 in `rank_no`.

    Spark also applies the rank limit before the shuffle, so a task sends `limit` rows per group.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank_no", rank).filter(F.col("rank_no") <= limit)


def top_overall(
    df: DataFrame, order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the top `limit` rows overall, numbered from 1 in `rank_no`."""
    rank = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(limit).withColumn("rank_no", rank)


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Assign consecutive row numbers from 1 using a distributed sort."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    chunked_df = sorted_df.withColumn("_range_no", F.spark_partition_id())
    return number_chunked_rows(chunked_df, ["_range_no"], output_col).drop("_range_no")


def number_chunked_rows(
    df: DataFrame,
    chunk_cols: Sequence[str],
    output_col: str,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Assign consecutive row numbers from 1, assuming each chunk is read in order by one task.

    `chunk_cols` defines the chunk order, and numbering restarts for each value of `partition_by`.
    Only one summary row per chunk is shuffled. The rows are materialized first, because their
    positions within tasks must not change between the two passes.
    """
    keys = [*partition_by, *chunk_cols]
    # A compact surrogate key. The hash only needs to be unique among the chunks of one task.
    id_cols = {"_task": F.spark_partition_id(), "_chunk": F.xxhash64(*keys)}
    indexed_df = df.withColumns({**id_cols, "_place": F.monotonically_increasing_id()})
    materialized_df = write_scratch_table(indexed_df, "rows", partition_by=partition_by)
    chunks_df = materialized_df.groupBy(*keys, *id_cols).agg(
        F.count("*").alias("size"), F.max("_place").alias("last")
    )
    last_row_number = F.sum("size").over(
        Window.partitionBy(*partition_by).orderBy(*chunk_cols)
    )
    offset = (last_row_number - F.col("last")).alias("_shift")
    stored_offsets_df = write_scratch_table(
        chunks_df.select(*id_cols, offset), "shifts"
    )
    # Aggregating proves the join keys unique, so Spark skips the join if the row number is unused.
    offsets_df = stored_offsets_df.groupBy(*id_cols).agg(
        F.max("_shift").alias("_shift")
    )
    if estimated_bytes(stored_offsets_df) <= MAX_OFFSET_BYTES:
        offsets_df = F.broadcast(offsets_df)
    return materialized_df.join(offsets_df, list(id_cols), "left").select(
        *df.columns, (F.col("_place") + F.col("_shift")).alias(output_col)
    )
