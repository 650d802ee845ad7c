"""Tests for boosted model accuracy, reproducibility and persistence."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from starcast.features.sides import SideTables
from starcast.functions.errors import rmse
from starcast.models import queries
from starcast.models.boosting import (
    MAX_ROWS_PER_TASK,
    ROWS_PER_TASK_SETTING,
    BoostedModel,
    prepare_training_data,
    get_training_task_count,
)
from starcast.models.settings import FULL, BlendSettings, BoostingSettings
from starcast.session import create_local_df
from starcast.sources.tables import open_dataset
from tests.support import (
    TINY_SETTINGS,
    assert_predicts_all_requests,
    assert_same_rows,
    session_settings,
)


def make_training_df(spark, rows):
    numbered_rows = [
        (line_no, f"u{line_no}", "b", *row) for line_no, row in enumerate(rows * 10)
    ]
    schema = "line_no bigint, user_id string, business_id string, x double, y double, label double"
    return prepare_training_data(create_local_df(spark, numbered_rows, schema))


@pytest.fixture(scope="module")
def features(spark, awkward_tables):
    dataset = open_dataset(spark, awkward_tables)
    return SideTables.of(dataset).attach(dataset.ratings)


@pytest.mark.parametrize("query", [queries.train_model_a, queries.train_model_b])
def test_each_model_beats_mean_rating_baseline(spark, medium_tables, query, caplog):
    with caplog.at_level("INFO", "starcast"):
        assert_predicts_all_requests(
            query(spark, medium_tables), medium_tables, gain=0.15
        )
    assert "BoostingSettings(rounds=10" in caplog.text


@pytest.mark.parametrize("unknown_label", [1.0, 5.0])
def test_single_split_learns_direction_for_missing_values(spark, unknown_label):
    train_df = make_training_df(
        spark, [(0.0, 0.0, 1.0), (1.0, 0.0, 5.0), (None, 0.0, unknown_label)]
    )
    model = BoostedModel.fit(train_df, BoostingSettings(1, 1, 1.0), ["x"])
    assert model.predict(train_df).agg(rmse()).first()[0] == 0


def test_subsequent_trees_add_residual_scaled_by_learning_rate(spark):
    train_df = make_training_df(
        spark, [(x, y, 4 * x + 2 * y) for x in (0.0, 1.0) for y in (0.0, 1.0)]
    )
    model = BoostedModel.fit(
        train_df, BoostingSettings(3, 1, learning_rate=0.25), ["x", "y"]
    )
    assert model.rmse_by_round(train_df) == pytest.approx([1, 0.75, 0.75**2])


def test_subsampled_fit_is_independent_of_row_order(features):
    def fit_and_predict(df):
        model = BoostedModel.fit(prepare_training_data(df), TINY_SETTINGS.model_a)
        return model.predict(features).select("line_no", "prediction").collect()

    reordered_df = features.withColumn("line_no", -F.col("line_no")).repartition(5)
    assert_same_rows(fit_and_predict(features), fit_and_predict(reordered_df))


def test_duplicate_ratings_do_not_skew_training_partitions(spark):
    ratings_df = spark.range(90_000).selectExpr(
        "id AS line_no",
        "string(if(id % 3 = 0, 0, id)) AS user_id",
        "'b' AS business_id",
        "4D AS label",
    )
    partition_sizes = (
        prepare_training_data(ratings_df)
        .groupBy(F.spark_partition_id())
        .count()
        .toPandas()["count"]
    )
    assert sum(partition_sizes) == 90_000 and max(partition_sizes) < 30_000


def test_truncated_model_matches_model_fit_with_fewer_rounds(spark, features, tmp_path):
    train_df = prepare_training_data(features)
    full_model = BoostedModel.fit(train_df, replace(TINY_SETTINGS.model_a, rounds=5))
    full_model.first_rounds(spark, TINY_SETTINGS.model_a.rounds).save(
        spark, str(tmp_path)
    )
    truncated_model = BoostedModel.load(spark, str(tmp_path))
    expected_model = BoostedModel.fit(train_df, TINY_SETTINGS.model_a)
    assert truncated_model.settings == expected_model.settings
    assert_same_rows(
        truncated_model.predict(train_df).collect(),
        expected_model.predict(train_df).collect(),
    )


def test_training_rejects_empty_ratings(spark, empty_tables):
    with pytest.raises(ValueError, match="no ratings"):
        queries.train_model_a(spark, empty_tables)


def test_default_model_b_splits_on_small_training_set(features):
    assert FULL.model_b == BoostingSettings(
        rounds=1000, max_depth=10, learning_rate=0.05
    )
    train_df = prepare_training_data(features.limit(990))
    model = BoostedModel.fit(train_df, replace(FULL.model_b, rounds=2))
    assert model.predict(train_df).select("prediction").distinct().count() > 10


def test_rows_per_training_task_are_bounded_and_configurable(spark):
    assert get_training_task_count(spark, 250_000) == 8
    assert 10**12 / get_training_task_count(spark, 10**12) <= MAX_ROWS_PER_TASK
    with session_settings(spark, {ROWS_PER_TASK_SETTING: "1000"}):
        assert (
            get_training_task_count(spark, 2_500),
            get_training_task_count(spark, 2_500, 500),
        ) == (3, 5)


def test_settings_round_trip_through_json():
    assert BlendSettings.from_json(FULL.to_json()) == FULL
