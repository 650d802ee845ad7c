"""Materialise intermediate results on shared storage so they survive executor loss."""

import tempfile
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from starcast.storage import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def ensure_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named in `spark.checkpoint.dir`, made ready for checkpoints.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        checkpoint_dir = files.make_temporary_folder(
            spark, f"file:{tempfile.gettempdir()}", "starcast"
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty directory on shared storage that is deleted on application exit."""
    return files.make_temporary_folder(
        spark, ensure_checkpoint_folder(spark), f"starcast-{purpose}"
    )


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame and truncate its lineage, preserving partitioning and row order."""
    ensure_checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def write_scratch_table(
    df: DataFrame, purpose: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Materialise a DataFrame as a temporary Parquet table and read it back.

    Unlike a checkpoint, this gives downstream plans column pruning and size statistics for join
    selection. Filters on the `partition_by` columns benefit from partition pruning.
    """
    spark = df.sparkSession
    path = files.join(create_scratch_folder(spark, purpose), "rows")
    df.write.parquet(path, partitionBy=list(partition_by) or None)
    return spark.read.schema(df.schema).parquet(path)
