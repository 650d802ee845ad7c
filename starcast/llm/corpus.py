"""Helpers for working with corpus tables and locating tokenizer files."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.session import estimated_bytes
from starcast.sources.tables import table_path

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
MIN_TASK_BYTES = 2**20
# Broadcast id lists up to this length to avoid shuffling the documents they are joined to.
MAX_BROADCAST_IDS = 2_000_000


def read_corpus(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the `documents`, `embeddings` or `pages` table.

    Small tables with few files are repartitioned across cores, since processing is CPU-intensive.
    """
    df = spark.read.parquet(table_path(data_dir, table))
    num_cores = spark.sparkContext.defaultParallelism
    max_tasks = estimated_bytes(df) // MIN_TASK_BYTES
    if max_tasks <= 4 * num_cores and len(df.inputFiles()) < min(max_tasks, num_cores):
        return df.repartition(min(max_tasks, num_cores))
    return df


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a vocabulary file. The directory defaults to `$TOKENIZER_DIR`."""
    tokenizer_dir = tokenizer_dir or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not tokenizer_dir:
        raise ValueError(
            f"Give the folder that holds {name}, or set {TOKENIZER_DIR_ENV_VAR}."
        )
    return os.path.join(tokenizer_dir, name)


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def broadcast_if_few(ids_df: DataFrame, id_count: int | None = None) -> DataFrame:
    """Add a broadcast hint to a materialized table with at most `MAX_BROADCAST_IDS` ids.

    Larger tables are left to a shuffle join. Pass `id_count` if it differs from the row count.
    """
    should_broadcast = (
        ids_df.count() if id_count is None else id_count
    ) <= MAX_BROADCAST_IDS
    return F.broadcast(ids_df) if should_broadcast else ids_df


def is_in_hash_sample(key: Column | str, fraction: float) -> Column:
    """Return a filter sampling `fraction` of rows by hash of `key`, so it is stable on retry."""
    return F.pmod(F.xxhash64(key), F.lit(2**40)) < min(fraction, 1.0) * 2**40
