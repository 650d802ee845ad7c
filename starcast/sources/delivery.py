"""Parse a delivery of seven raw text files, recording an outcome for every line."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.operators.stacking import stack_tables
from starcast.session import map_concurrently, create_local_df
from starcast.sources import outcomes, text
from starcast.sources.json_lines import JsonFile
from starcast.sources.pair_lines import PairFile
from starcast.sources.tables import (
    BUSINESS_KEYS,
    PAIR_KEYS,
    USER_KEYS,
    Dataset,
    read_table,
)
from starcast.storage import files
from starcast.storage.scratch import write_scratch_table

DeliveredFile = JsonFile | PairFile

# The files in a delivery and the fields read from each.
USER_FILE = JsonFile(
    "user.json",
    table="user_profiles",
    ids=USER_KEYS,
    numbers=("average_stars", "review_count", "fans", "useful", "funny", "cool"),
)
BUSINESS_FILE = JsonFile(
    "business.json",
    table="business_profiles",
    ids=BUSINESS_KEYS,
    numbers=("stars", "review_count"),
    flags={"GoodForKids": "good_for_kids"},
    texts=("city",),
)
TIP_FILE = JsonFile(
    "tip.json", table="tips", ids=PAIR_KEYS, times={"date": "tipped_at"}
)
CHECKIN_FILE = JsonFile(
    "checkin.json",
    table="checkins",
    ids=BUSINESS_KEYS,
    count_maps={"time": "slot_counts"},
)
PHOTO_FILE = JsonFile("photo.json", table="photos", ids=BUSINESS_KEYS)
TRAINING_FILE = PairFile("train.csv", table="ratings", label_required=True)
REQUEST_FILE = PairFile("pairs.csv", table="score_requests", label_required=False)

JSON_FILES = (USER_FILE, BUSINESS_FILE, TIP_FILE, CHECKIN_FILE, PHOTO_FILE)
PAIR_FILES = (TRAINING_FILE, REQUEST_FILE)
ALL_FILES = (*JSON_FILES, *PAIR_FILES)

QUARANTINE = "quarantine"


class BadLineError(ValueError):
    """Raised when a strict load encounters an invalid line."""


@dataclass(frozen=True)
class Delivery:
    """Parsed lines with `file_name, line_no, outcome`, typed columns, and `raw_line` if invalid."""

    lines: DataFrame
    contents: Sequence[DeliveredFile]

    def records(self, file: DeliveredFile) -> DataFrame:
        """Return one file's valid lines as typed rows with `line_no`, including duplicates."""
        condition = (F.col("file_name") == file.name) & (
            F.col("outcome") == outcomes.LOADED
        )
        return self.lines.filter(condition).select("line_no", *file.columns)

    def dataset(self) -> Dataset:
        """Return the valid records as a `Dataset` of job input tables."""
        files_by_table = {file.table: file for file in self.contents}
        return Dataset(lambda table: self.records(files_by_table[table]))

    def bad_lines(self) -> DataFrame:
        """Return the raw lines that would fail a strict load, each with its rejection reason."""
        invalid_lines = self.lines.filter(F.col("outcome").isin(*outcomes.BAD_OUTCOMES))
        return invalid_lines.select(
            "line_no", "file_name", F.col("outcome").alias("reason"), "raw_line"
        )

    def tables(self) -> dict[str, DataFrame]:
        """Return each file's `records` by table name, plus `bad_lines` under `QUARANTINE`."""
        typed_tables = {file.table: self.records(file) for file in self.contents}
        return {**typed_tables, QUARANTINE: self.bad_lines()}

    def strict(self) -> "Delivery":
        """Raise `BadLineError` for the first invalid line, if any; otherwise return `self`."""
        bad_line = self.bad_lines().orderBy("file_name", "line_no").first()
        if bad_line:
            location = f"{bad_line.file_name}, line {bad_line.line_no}"
            raise BadLineError(
                f"{location}: {bad_line.reason}: {bad_line.raw_line!r:.200}"
            )
        return self

    def parsed_once(self) -> "Delivery":
        """Return a copy backed by a scratch table, so repeated reads do not reparse the text."""
        return Delivery(write_scratch_table(self.lines, "delivery"), self.contents)

    def line_counts(self) -> DataFrame:
        """Count the total, header, blank, bad and loaded lines in each file."""
        outcome = F.col("outcome")
        counts = self.lines.groupBy("file_name").agg(
            F.count("*").alias("line_cnt"),
            F.count_if(outcome == outcomes.HEADER).alias("header_cnt"),
            F.count_if(outcome == outcomes.BLANK).alias("blank_cnt"),
            F.count_if(outcome.isin(*outcomes.BAD_OUTCOMES)).alias("bad_cnt"),
            F.count_if(outcome == outcomes.LOADED).alias("loaded_cnt"),
        )
        file_names = [(file.name,) for file in self.contents]
        expected_files = create_local_df(
            self.lines.sparkSession, file_names, "file_name string"
        )
        return expected_files.join(counts, "file_name", "left").fillna(0)


def parse_delivery(
    lines: DataFrame, contents: Sequence[DeliveredFile] = ALL_FILES
) -> Delivery:
    """Parse rows of `line_no, file_name, raw_line`, ignoring files not listed in `contents`."""

    def parse_file(file: DeliveredFile) -> DataFrame:
        file_lines = lines.filter(F.col("file_name") == file.name)
        if isinstance(file, JsonFile):
            return _tag_with_file_name(file, file.parse(file_lines))
        first_line_no = file_lines.agg(F.min("line_no")).first()[0]
        first_row = file_lines.filter(F.col("line_no") == first_line_no).first()
        return _tag_with_file_name(
            file,
            file.parse(file_lines, header=first_row.raw_line if first_row else None),
        )

    return Delivery(
        stack_tables(map_concurrently(lines.sparkSession, parse_file, contents)),
        contents,
    )


def open_delivery(
    spark: SparkSession, data_dir: str, contents: Sequence[DeliveredFile] = ALL_FILES
) -> Delivery:
    """Read and parse the `delivery_lines` table in `data_dir`."""
    return parse_delivery(read_table(spark, data_dir, "delivery_lines"), contents)


def locate_files(
    folder: str, name_overrides: Mapping[str, str] | None = None
) -> dict[str, str]:
    """Return each file's path in `folder`. `name_overrides` maps default names to actual names."""
    default_names = {file.name: file.name for file in ALL_FILES}
    if unknown := sorted(set(name_overrides or ()) - set(default_names)):
        raise ValueError(
            f"Cannot rename {unknown}: a delivery holds {sorted(default_names)}."
        )
    return {
        name: files.join(folder, actual_name)
        for name, actual_name in {**default_names, **(name_overrides or {})}.items()
    }


def read_delivery(
    spark: SparkSession, paths: Mapping[str, str], *, missing_ok: bool = False
) -> Delivery:
    """Parse the text files in `paths`, keyed by default file name. `line_no` starts at 1 per file.

    A path may be a file or a directory of part files. With `missing_ok`, missing files are treated
    as empty. The text is parsed once, and only typed columns and invalid lines are retained. Each
    file is materialized separately, which avoids sorting its lines or storing other files' columns.
    """
    contents = [file for file in ALL_FILES if file.name in paths]

    def parse_file(file: DeliveredFile) -> DataFrame:
        if files.exists(spark, paths[file.name]):
            lines = text.scan_lines(spark, paths[file.name])
        elif missing_ok:
            lines = create_local_df(spark, [], text.SCAN_SCHEMA)
        else:
            raise FileNotFoundError(f"No {file.name} at {paths[file.name]}.")
        if isinstance(file, JsonFile):
            parsed = file.parse(lines)
        else:
            parsed = file.parse(lines, header=text.first_line(lines))
        numbered = text.number_lines(_clear_valid_raw_lines(parsed), "line_no")
        return numbered.withColumn("file_name", F.lit(file.name))

    return Delivery(
        stack_tables(map_concurrently(spark, parse_file, contents)), contents
    )


def _tag_with_file_name(file: DeliveredFile, parsed: DataFrame) -> DataFrame:
    return _clear_valid_raw_lines(parsed).withColumn("file_name", F.lit(file.name))


def _clear_valid_raw_lines(parsed: DataFrame) -> DataFrame:
    invalid_raw_line = F.when(
        F.col("outcome").isin(*outcomes.BAD_OUTCOMES), F.col("raw_line")
    )
    return parsed.withColumn("raw_line", invalid_raw_line)
