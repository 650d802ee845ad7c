"""Safely overwrite the output of a previous job run."""

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from starcast.storage import files

# Name prefixes of the files and directories created by a Spark write.
_OUTPUT_PREFIXES = ("part-", "_SUCCESS", "_temporary")


def require_empty(spark: SparkSession, folder: str) -> None:
    """Raise `FileExistsError` unless the directory is missing or empty."""
    if files.list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty.")


def safe_overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Return an overwrite-mode writer, raising if the path contains anything but Spark output.

    Overwrite mode clears the whole directory, so a mistyped path could otherwise delete input data.
    """
    for name in files.list_names(df.sparkSession, path):
        if not name.startswith(_OUTPUT_PREFIXES):
            raise FileExistsError(
                f"Not replacing {path}: {name} is not a part of earlier output."
            )
    return df.write.mode("overwrite")


def overwrite_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at `path` with `df` and return the written table."""
    safe_overwrite_writer(df, path).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
