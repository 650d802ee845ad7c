"""Read text files in parallel while preserving line order."""

from collections.abc import Sequence
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.operators.ranking import number_chunked_rows

SPLIT_COLUMNS = ("split_file", "split_start")
SCAN_SCHEMA = "split_file string, split_start bigint, raw_line string"


def scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file or a directory of part files as `raw_line` plus input split metadata.

    Line endings (LF or CRLF) are stripped.
    """
    line = F.col("value")
    stripped_line = F.when(
        line.endswith("\r"), F.left(line, F.length(line) - 1)
    ).otherwise(line)
    return spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("split_file"),
        F.col("_metadata.file_block_start").alias("split_start"),
        stripped_line.alias("raw_line"),
    )


def first_line(lines: DataFrame) -> str | None:
    """Return the first line of a `scan_lines` result using only its first split; None if empty."""
    for uri in sorted(lines.inputFiles()):
        in_file = F.col("split_file").endswith(urlsplit(uri).path)
        if first_row := lines.filter(in_file & (F.col("split_start") == 0)).first():
            return first_row.raw_line
    return None


def number_lines(
    lines: DataFrame, output_col: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Replace the split columns with 1-based line numbers, ordering part files by name.

    The rows may have been parsed since the scan, but must not have been shuffled.
    """
    return number_chunked_rows(lines, SPLIT_COLUMNS, output_col, partition_by).drop(
        *SPLIT_COLUMNS
    )
