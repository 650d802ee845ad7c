"""Test validation, tuning and feature importance against individually fitted models."""

import hashlib
from dataclasses import replace

import pytest

from starcast.evaluation import importance, queries
from starcast.features.sides import FEATURES
from starcast.functions.errors import rmse
from starcast.models.sql import ITEM_BASED_PREDICTIONS
from starcast.sources.tables import open_dataset
from tests.support import TINY_SETTINGS, collect_sorted, write_tables


def approx_rmse(model, df):
    return pytest.approx(model.predict(df).agg(rmse()).first()[0])


def test_folds_are_assigned_by_id_hash_and_blend_beats_baseline(spark, small_tables):
    ratings = open_dataset(spark, small_tables).ratings.toPandas()
    keys = ratings.user_id + "," + ratings.business_id
    folds = keys.map(lambda key: int(hashlib.md5(key.encode()).hexdigest()[:8], 16) % 3)
    rows = collect_sorted(
        queries.cross_validate_blend(spark, small_tables, TINY_SETTINGS)
    )
    assert [row[0] for row in rows] == [0, 1, 2]
    for fold_no, train_cnt, test_cnt, baseline_rmse, blend_rmse in rows:
        train = ratings.label[folds != fold_no]
        test = ratings.label[folds == fold_no]
        assert (train_cnt, test_cnt) == (len(train), len(test))
        assert baseline_rmse == pytest.approx(
            ((test - train.mean()) ** 2).mean() ** 0.5
        )
        assert blend_rmse < 0.95 * baseline_rmse


def test_fold_with_no_training_rows_has_null_rmse(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, {"ratings": [(1, "u", "b", 4.0), (2, "u", "b", 2.0)]}
    )
    (row,) = collect_sorted(
        queries.cross_validate_blend(spark, data_dir, TINY_SETTINGS)
    )
    assert row[1:] == (0, 2, None, None)
