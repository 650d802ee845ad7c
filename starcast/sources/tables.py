"""Typed input tables, each stored as a Parquet file or directory named `<table>.parquet`."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from starcast.storage import files

USER_KEYS = ("user_id",)
BUSINESS_KEYS = ("business_id",)
PAIR_KEYS = ("user_id", "business_id")

# `line_no` is unique within each table and records the delivery order.
SCHEMAS = {
    "ratings": "line_no bigint, user_id string, business_id string, stars double",
    "score_requests": "line_no bigint, user_id string, business_id string, stars double",
    "user_profiles": (
        "line_no bigint, user_id string, average_stars double, review_count double,"
        " fans double, useful double, funny double, cool double"
    ),
    "business_profiles": (
        "line_no bigint, business_id string, stars double, review_count double,"
        " good_for_kids boolean, city string"
    ),
    "tips": "user_id string, business_id string, tipped_at timestamp_ntz",
    "checkins": "line_no bigint, business_id string, slot_counts map<string,string>",
    "photos": "business_id string",
    "delivery_lines": "line_no bigint, file_name string, raw_line string",
    "dated_ratings": (
        "line_no bigint, user_id string, business_id string, stars double, rated_at timestamp_ntz"
    ),
    "user_snapshots": (
        "line_no bigint, user_id string, taken_at timestamp_ntz, average_stars double,"
        " review_count double, fans double, useful double, funny double, cool double"
    ),
    "business_snapshots": (
        "line_no bigint, business_id string, taken_at timestamp_ntz, stars double,"
        " review_count double"
    ),
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table within a data directory."""
    return files.join(data_dir, f"{table_name}.parquet")


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema, ignoring any extra columns."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def as_pairs(df: DataFrame) -> DataFrame:
    """Convert ratings or requests to the `line_no, user_id, business_id, label` schema."""
    return df.withColumnRenamed("stars", "label")


@dataclass(frozen=True)
class Dataset:
    """Source-agnostic access to a job's input tables. Each table is opened on demand."""

    table: Callable[[str], DataFrame]

    @property
    def ratings(self) -> DataFrame:
        """The training pairs, all of which are labelled."""
        return as_pairs(self.table("ratings"))

    @property
    def requests(self) -> DataFrame:
        """The pairs to score. The label is null when the true rating is unknown."""
        return as_pairs(self.table("score_requests"))

    @property
    def labelled_requests(self) -> DataFrame:
        """The held-out pairs used for model evaluation."""
        return self.requests.filter("label IS NOT NULL")


def open_dataset(spark: SparkSession, data_dir: str) -> Dataset:
    """Return a `Dataset` backed by the typed tables in a data directory."""
    return Dataset(lambda table_name: read_table(spark, data_dir, table_name))
