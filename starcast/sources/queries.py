"""Queries over the raw input lines in a data directory's `delivery_lines` table.

Readers drop invalid lines by default, or raise `BadLineError` when `strict=True`. Blank lines are
always skipped.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from starcast.features import sides
from starcast.sources import delivery, outcomes
from starcast.sources.delivery import DeliveredFile, open_delivery
from starcast.sources.tables import as_pairs
from starcast.storage.outputs import overwrite_table
from starcast.storage.scratch import create_scratch_folder


def scan_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parse outcome and IDs of every non-blank JSON line."""
    lines = open_delivery(spark, data_dir, delivery.JSON_FILES).lines
    non_blank_lines = lines.filter(lines["outcome"] != outcomes.BLANK)
    return non_blank_lines.select(
        "line_no", "file_name", "outcome", "user_id", "business_id"
    )


def scan_pairs_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parse outcome and fields per line of both pair files, except headers and blanks."""
    lines = open_delivery(spark, data_dir, delivery.PAIR_FILES).lines
    data_lines = lines.filter(~lines["outcome"].isin(outcomes.HEADER, outcomes.BLANK))
    return data_lines.select(
        "line_no", "file_name", "outcome", "user_id", "business_id", "stars"
    )


def read_user_file(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return six features per user, taken from the user's latest valid line."""
    return sides.get_latest_users(
        _read_records(spark, data_dir, delivery.USER_FILE, strict)
    ).drop("line_no")


def read_business_file(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return stars, review count and `good_for_kids` from each business's latest valid line."""
    profiles = _read_records(spark, data_dir, delivery.BUSINESS_FILE, strict)
    return sides.get_latest_businesses(profiles).drop("line_no")


def read_tip_file(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return the tip count per user and business."""
    return sides.count_tips(_read_records(spark, data_dir, delivery.TIP_FILE, strict))


def read_photo_file(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return the photo count per business."""
    return sides.count_photos(
        _read_records(spark, data_dir, delivery.PHOTO_FILE, strict)
    )


def read_checkin_file(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return the check-in total from each business's latest valid snapshot."""
    return sides.count_checkins(
        _read_records(spark, data_dir, delivery.CHECKIN_FILE, strict)
    )


def read_training_pairs(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Read the training ratings. Lines without stars are invalid."""
    return as_pairs(_read_records(spark, data_dir, delivery.TRAINING_FILE, strict))


def read_scoring_pairs(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Read the pairs to score. Lines without stars get a null label."""
    return as_pairs(_read_records(spark, data_dir, delivery.REQUEST_FILE, strict))


def quarantine_json_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write invalid JSON lines and their rejection reasons to a quarantine table and return it."""
    return _write_quarantine(spark, data_dir, delivery.JSON_FILES, output)


def quarantine_csv_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write both pair files' invalid lines, with reasons, to a quarantine table and return it."""
    return _write_quarantine(spark, data_dir, delivery.PAIR_FILES, output)


def _read_records(
    spark: SparkSession, data_dir: str, file: DeliveredFile, strict: bool
) -> DataFrame:
    parsed = open_delivery(spark, data_dir, [file])
    return (parsed.strict() if strict else parsed).records(file)


def _write_quarantine(
    spark: SparkSession,
    data_dir: str,
    contents: Sequence[DeliveredFile],
    output: str | None,
) -> DataFrame:
    bad_lines = open_delivery(spark, data_dir, contents).bad_lines()
    return overwrite_table(
        bad_lines, output or create_scratch_folder(spark, "quarantine")
    )
