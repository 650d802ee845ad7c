"""Test that raw input is read in file order and predictions are written in request order."""

import gzip
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from starcast.features.sides import SideTables
from starcast.plans.load import load_tables
from starcast.session import create_local_df
from starcast.sources.delivery import (
    REQUEST_FILE,
    TRAINING_FILE,
    locate_files,
    read_delivery,
)
from starcast.sources.predictions import read_predictions_csv, write_predictions_csv
from starcast.sources.tables import open_dataset, read_table
from tests.samples import RAW_PAIR_FEATURES
from tests.support import executed_plan, collect_sorted, session_settings

SMALL_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": "4096",
    "spark.sql.files.openCostInBytes": "1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
SCORED_SCHEMA = "line_no bigint, user_id string, business_id string, prediction double"


def test_raw_folder_produces_expected_features(spark, raw_folder):
    dataset = read_delivery(spark, locate_files(str(raw_folder))).strict().dataset()
    side_tables = SideTables.of(dataset)
    assert collect_sorted(side_tables.attach(dataset.requests)) == RAW_PAIR_FEATURES
    without_photos = [(*row[:-2], 0, row[-1]) for row in RAW_PAIR_FEATURES]
    assert (
        collect_sorted(side_tables.without_photos().attach(dataset.requests))
        == without_photos
    )


def test_line_numbers_are_preserved_across_splits_part_files_and_compression(
    spark, tmp_path
):
    def build_csv(start, end):
        return "h\r\n" + "".join(f"u{n},b,1\r\n" for n in range(start + 1, end))

    (tmp_path / "part-0").write_text("")
    (tmp_path / "part-1 é%").write_text(build_csv(1, 20))
    (tmp_path / "part-2").write_text(build_csv(20, 5_000))
    (tmp_path / "part-3.gz").write_bytes(
        gzip.compress(build_csv(5_000, 5_010).encode())
    )
    with session_settings(spark, SMALL_SPLITS_CONF):
        records_df = (
            read_delivery(spark, {"pairs.csv": str(tmp_path)})
            .strict()
            .records(REQUEST_FILE)
        )
    expected = [
        (n, f"u{n}", "b", 1.0) for n in range(1, 5_010) if n not in (1, 20, 5_000)
    ]
    assert collect_sorted(records_df) == expected


def test_stored_schema_excludes_columns_from_other_files(spark, raw_folder):
    ratings_df = read_delivery(spark, locate_files(str(raw_folder))).records(
        TRAINING_FILE
    )
    stored_columns = spark.read.parquet(
        *ratings_df.inputFiles(), mergeSchema=True
    ).columns
    assert "stars" in stored_columns and not {"fans", "city", "slot_counts"} & set(
        stored_columns
    )
    assert "Union" not in executed_plan(ratings_df)
    assert ratings_df.count() == 20


def test_line_number_join_is_pruned_when_unused(spark, raw_folder):
    ratings_df = (
        read_delivery(spark, {"train.csv": str(raw_folder / "train.csv")})
        .dataset()
        .ratings
    )
    assert "Join" in executed_plan(ratings_df)
    assert "Join" not in executed_plan(ratings_df.drop("line_no"))
    assert "Join" not in executed_plan(ratings_df.groupBy().count())


def test_files_can_be_renamed_or_missing(spark, raw_folder):
    (raw_folder / "train.csv").rename(raw_folder / "history.csv")
    with pytest.raises(FileNotFoundError, match="train.csv"):
        read_delivery(spark, locate_files(str(raw_folder)))
    partial = read_delivery(spark, locate_files(str(raw_folder)), missing_ok=True)
    assert ("train.csv", 0, 0, 0, 0, 0) in collect_sorted(partial.line_counts())
    renamed = read_delivery(
        spark, locate_files(str(raw_folder), {"train.csv": "history.csv"})
    )
    assert renamed.records(TRAINING_FILE).count() == 20
    with pytest.raises(ValueError, match="review.json"):
        locate_files(str(raw_folder), {"review.json": "other.json"})


def test_load_reconciles_line_counts_and_is_idempotent(spark, raw_folder, tmp_path):
    with open(raw_folder / "pairs.csv", "a") as pairs_file:
        pairs_file.write("\nu1,b1,five\n")
    data_dir = str(tmp_path / "tables")
    for _ in range(2):
        counts_df = load_tables(
            read_delivery(spark, locate_files(str(raw_folder))), data_dir
        )
    assert ("pairs.csv", 10, 2, 1, 1, 6) in collect_sorted(counts_df)
    quarantine_df = spark.read.parquet(f"{data_dir}/quarantine.parquet")
    assert collect_sorted(quarantine_df) == [
        (10, "pairs.csv", "bad_number", "u1,b1,five")
    ]
    dataset = open_dataset(spark, data_dir)
    assert (
        collect_sorted(SideTables.of(dataset).attach(dataset.requests))
        == RAW_PAIR_FEATURES
    )
    assert collect_sorted(read_table(spark, data_dir, "tips"))[0][2] == datetime(
        2024, 1, 31, 23, 59, 59
    )


def test_predictions_preserve_request_order_across_part_files(spark, tmp_path):
    scored_df = spark.range(3_000).select(
        (-F.col("id")).alias("line_no"),
        F.col("id").cast("string").alias("user_id"),
        F.lit("b").alias("business_id"),
        (F.col("id") / 7e9).alias("prediction"),
    )
    with session_settings(spark, SMALL_SPLITS_CONF):
        for df in (scored_df.limit(5), scored_df):
            write_predictions_csv(df, str(tmp_path))
        actual = collect_sorted(read_predictions_csv(spark, str(tmp_path)))
    assert len(list(tmp_path.glob("part-*"))) > 1
    assert actual == [(3_000 - n, str(n), "b", n / 7e9) for n in reversed(range(3_000))]


def test_single_file_output_is_plain_unquoted_text(spark, tmp_path):
    rows = [(3, "u", "b", -0.25), (1, '"u"', " b ", 5.5), (2, "#u\\", "é'", 4.0)]
    path = tmp_path / "out.csv"
    path.write_text("earlier output")
    write_predictions_csv(
        create_local_df(spark, rows, SCORED_SCHEMA), str(path), single_file=True
    )
    assert path.read_text().splitlines() == [
        "user_id,business_id,prediction",
        '"u", b ,5.5',
        "#u\\,é',4.0",
        "u,b,-0.25",
    ]


def test_single_file_output_preserves_order_across_partitions(spark, tmp_path):
    scored_df = create_local_df(
        spark, [(-n, "u", "b", float(n)) for n in range(500)], SCORED_SCHEMA
    )
    path = tmp_path / "out.csv"
    with session_settings(spark, SMALL_SPLITS_CONF):
        write_predictions_csv(scored_df.repartition(5), str(path), single_file=True)
    assert path.read_text().splitlines()[1:] == [
        f"u,b,{n}.0" for n in reversed(range(500))
    ]


def test_empty_predictions_write_header_only(spark, tmp_path):
    path = tmp_path / "out.csv"
    write_predictions_csv(
        create_local_df(spark, [], SCORED_SCHEMA), str(path), single_file=True
    )
    assert path.read_text() == "user_id,business_id,prediction\n"


@pytest.mark.parametrize("single_file", [False, True])
def test_refuses_to_overwrite_directory_with_unrelated_files(
    spark, raw_folder, single_file
):
    scored_df = create_local_df(spark, [(1, "u", "b", 3.0)], SCORED_SCHEMA)
    with pytest.raises(FileExistsError):
        write_predictions_csv(scored_df, str(raw_folder), single_file=single_file)
    assert (raw_folder / "user.json").exists()
