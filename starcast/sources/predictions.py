"""Read and write the predictions CSV: a header, then one unquoted row per pair in request order."""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.sources import text
from starcast.storage import files
from starcast.storage.outputs import safe_overwrite_writer

COLUMNS = ("user_id", "business_id", "prediction")

# Ids are written exactly as they were read, even with quotes, spaces or a leading #.
_CSV_OPTIONS = {
    "header": True,
    "quote": "",
    "comment": "\0",
    "escapeQuotes": False,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_predictions_csv(
    predictions: DataFrame, path: str, *, single_file: bool = False
) -> None:
    """Write scored pairs in `line_no` order, replacing earlier output.

    The path becomes a folder of parts, written in parallel, each with the header and in order by
    name. With `single_file` it becomes one plain file; one task writes that, so ask for it only
    when the output suits a single machine.
    """
    ordered = predictions.orderBy("line_no").select(*COLUMNS)
    if not single_file:
        safe_overwrite_writer(ordered, path).options(**_CSV_OPTIONS).csv(path)
        return
    spark = predictions.sparkSession
    if files.is_folder(spark, path):
        raise FileExistsError(f"Not replacing the folder {path} with a file.")
    staging_dir = files.make_temporary_folder(
        spark, posixpath.dirname(path) or ".", "_draft"
    )
    ordered.coalesce(1).write.mode("append").options(**_CSV_OPTIONS).csv(staging_dir)
    (part_file,) = (
        name
        for name in files.list_names(spark, staging_dir)
        if name.startswith("part-")
    )
    files.replace_file(spark, files.join(staging_dir, part_file), path)


def read_predictions_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a predictions CSV, skipping headers and adding a 1-based `row_no` in file order."""
    lines = text.scan_lines(spark, path).filter(F.col("raw_line") != ",".join(COLUMNS))
    fields = F.split("raw_line", ",")
    predictions = lines.select(
        *text.SPLIT_COLUMNS,
        fields[0].alias("user_id"),
        fields[1].alias("business_id"),
        fields[2].cast("double").alias("prediction"),
    )
    return text.number_lines(predictions, "row_no").select("row_no", *COLUMNS)
