"""Test that packed training, used for large datasets, produces the same models as MLlib."""

import random
from dataclasses import replace
from types import SimpleNamespace

import pytest
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F
from starcast.evaluation.validation import cross_validate
from starcast.features.sides import COUNT_FEATURES, FEATURES
from starcast.models import boosting, histograms, staged
from starcast.models.boosting import BoostedModel, prepare_training_data
from starcast.models.staged import StagedModel
from starcast.session import create_local_df
from tests.support import TINY_SETTINGS, assert_same_rows


@pytest.fixture(scope="module")
def training(spark):
    rng = random.Random(4)

    def generate_row(line_no):
        values = [float(int(rng.expovariate(1) * 2**n)) for n in range(len(FEATURES))]
        label = sum(
            min(value / 2**n, 1) for n, value in enumerate(values)
        ) + rng.gauss(0, 0.3)
        present = [name in COUNT_FEATURES or rng.random() < 0.9 for name in FEATURES]
        return (
            line_no,
            f"u{line_no}",
            "b",
            label,
            *(v if p else None for v, p in zip(values, present)),
        )

    schema = "line_no bigint, user_id string, business_id string, label double, "
    schema += ", ".join(f"{name} double" for name in FEATURES)
    return prepare_training_data(
        create_local_df(spark, map(generate_row, range(16_000)), schema)
    )


def force_packing(monkeypatch):
    monkeypatch.setattr(boosting, "MAX_UNPACKED_ROWS", 0)
    monkeypatch.setattr(
        GBTRegressor, "fit", lambda *_: pytest.fail("The rows were not packed.")
    )


def assert_same_trees(spark, actual, expected):
    assert actual.settings == expected.settings
    assert_same_rows(
        *(model.nodes(spark).fillna(0).to_numpy() for model in (actual, expected))
    )


def assert_packed_matches_mllib(monkeypatch, training_df, *args):
    spark = training_df.sparkSession
    expected = BoostedModel.fit(training_df, *args)
    force_packing(monkeypatch)
    cached_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())
    actual = BoostedModel.fit(training_df, *args)
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_rdd_ids
    assert actual.rmse_by_round(training_df) == pytest.approx(
        expected.rmse_by_round(training_df)
    )
    assert_same_trees(spark, actual, expected)
    assert_same_rows(
        *(model.predict(training_df).take(200) for model in (actual, expected))
    )


@pytest.mark.parametrize(
    "settings", [replace(TINY_SETTINGS.model_a, max_depth=5), TINY_SETTINGS.model_b]
)
def test_packed_fit_matches_mllib(training, monkeypatch, settings):
    monkeypatch.setattr("starcast.session.MIN_TASK_ROWS", 1_000)
    monkeypatch.setattr(histograms, "MAX_COLLECTED_BYTES", 100_000)
    assert_packed_matches_mllib(monkeypatch, training, settings)


def test_packed_fit_supports_custom_features_and_many_rounds(training, monkeypatch):
    flagged_df = training.withColumn("flag", F.col("useful") > 0)
    settings = replace(
        TINY_SETTINGS.model_a, rounds=10, max_depth=1, checkpoint_interval=4
    )
    assert_packed_matches_mllib(
        monkeypatch, flagged_df, settings, ("cool", "tip_cnt", "flag")
    )


def test_packed_fit_respects_input_filter(training, monkeypatch):
    assert_packed_matches_mllib(
        monkeypatch, training.filter("tip_cnt % 3 > 0"), TINY_SETTINGS.model_a
    )


def test_stage_reuses_packed_rows_across_rounds(spark, training, monkeypatch):
    settings = replace(TINY_SETTINGS.model_b, rounds=3)
    base_model = StagedModel(6.0)
    (expected,) = base_model.extended(training, settings).stages
    force_packing(monkeypatch)
    monkeypatch.setattr(staged, "ROUNDS_PER_PACKING", 2)
    pack_calls, pack = [], histograms.pack
    monkeypatch.setattr(
        histograms, "pack", lambda *args: pack_calls.append(args) or pack(*args)
    )
    (actual,) = base_model.extended(training, settings).stages
    assert_same_trees(spark, actual, expected)
    assert len(pack_calls) == 2


def record_calls(monkeypatch, name):
    calls, original = [], getattr(histograms, name)
    monkeypatch.setattr(
        histograms, name, lambda *args: calls.append(name) or original(*args)
    )
    return calls


def test_packed_fit_matches_mllib_with_deep_trees_and_many_bins(training, monkeypatch):
    settings = replace(
        TINY_SETTINGS.model_b, max_depth=7, min_leaf_rows=40, max_bins=300
    )
    assert_packed_matches_mllib(monkeypatch, training, settings)


def test_each_fold_is_packed_once_for_both_models(training, monkeypatch):
    line_no = F.xxhash64("label")
    id_columns = {
        "line_no": line_no,
        "user_id": line_no.cast("string"),
        "business_id": F.lit("b"),
    }
    settings = replace(
        TINY_SETTINGS, model_b=replace(TINY_SETTINGS.model_b, rounds=3, max_depth=2)
    )
    args = (
        training.withColumns(id_columns),
        SimpleNamespace(attach=lambda df: df),
        settings,
        2,
    )
    expected = cross_validate(*args).collect()
    force_packing(monkeypatch)
    pack_calls = record_calls(monkeypatch, "pack")
    assert_same_rows(cross_validate(*args).collect(), expected)
    assert len(pack_calls) == 2
