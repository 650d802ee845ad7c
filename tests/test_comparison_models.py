"""Test stump, neighbour and factor models against brute-force results or synthetic data."""

import random

import numpy as np
import pytest

from starcast.features.distributions import measure_drift
from starcast.features.sides import FEATURES, SideTables
from starcast.features.sql import FEATURE_DRIFT
from starcast.functions.errors import rmse
from starcast.models import crowds, neighbours, queries, sql
from starcast.models.neighbours import NeighbourModel, NeighbourSettings
from starcast.models.stumps import StumpModel, screen_features
from starcast.sources.tables import open_dataset
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    count_shuffled_rows,
    write_tables,
)


def build_feature_tables(spark, data_dir):
    dataset = open_dataset(spark, data_dir)
    side_tables = SideTables.of(dataset)
    return side_tables.attach(dataset.ratings), side_tables.attach(dataset.requests)


def brute_force_stumps(training_pdf, scoring_pdf, rounds):
    """Fit boosted stumps by exhaustive split search and return (line_no, prediction) pairs."""
    x_train, x_score = (
        pdf[list(FEATURES)].to_numpy(float) for pdf in (training_pdf, scoring_pdf)
    )
    residual = training_pdf.label.to_numpy() - training_pdf.label.mean()
    prediction = np.full(len(x_score), training_pdf.label.mean())

    def left_mask(rows, feature, threshold, nulls_left):
        return np.where(
            np.isnan(rows[:, feature]), nulls_left, rows[:, feature] <= threshold
        )

    def sse(values):
        return ((values - values.mean()) ** 2).sum()

    splits = [
        (feature, threshold, nulls_left)
        for feature, values in enumerate(x_train.T)
        for threshold in np.unique(values[~np.isnan(values)])
        for nulls_left in (True, False)
    ]
    masks = {
        split: left
        for split in splits
        if not (left := left_mask(x_train, *split)).all()
    }
    for _ in range(rounds):
        total_sse = sse(residual)
        gains = {
            s: total_sse - sse(residual[m]) - sse(residual[~m])
            for s, m in masks.items()
        }
        best = next(
            split for split in gains if gains[split] >= (1 - 1e-9) * max(gains.values())
        )
        leaf_means = residual[masks[best]].mean(), residual[~masks[best]].mean()
        prediction += 0.3 * np.where(left_mask(x_score, *best), *leaf_means)
        residual -= 0.3 * np.where(masks[best], *leaf_means)
    return zip(scoring_pdf.line_no, prediction, strict=True)


def write_ratings_dataset(tmp_path, ratings):
    return write_tables(
        tmp_path, {"ratings": [(n, *row) for n, row in enumerate(ratings)]}
    )


def test_boosted_stumps_match_brute_force(spark, awkward_tables):
    training_pdf, scoring_pdf = (
        df.toPandas() for df in build_feature_tables(spark, awkward_tables)
    )
    scored_df = queries.boosted_stumps(spark, awkward_tables).select(
        "line_no", "prediction"
    )
    assert_same_rows(
        scored_df.collect(), brute_force_stumps(training_pdf, scoring_pdf, rounds=20)
    )


def test_results_are_exact_when_feature_values_span_multiple_slices(
    spark, small_tables
):
    training_df, scoring_df = build_feature_tables(spark, small_tables)
    assert_matches_sql(
        screen_features(training_df, slice_rows=20), sql.BEST_SPLITS, small_tables
    )
    assert_matches_sql(
        measure_drift(training_df, scoring_df, slice_rows=20),
        FEATURE_DRIFT,
        small_tables,
    )
    scored_df = StumpModel.fit(training_df, rounds=3, slice_rows=20).predict(scoring_df)
    expected = brute_force_stumps(
        training_df.toPandas(), scoring_df.toPandas(), rounds=3
    )
    assert_same_rows(scored_df.select("line_no", "prediction").collect(), expected)


def test_split_ties_prefer_earlier_feature_lower_threshold_and_nulls_left(
    spark, tmp_path
):
    stars = {"u0": 1.0, "u1": 4.0, "u2": 1.0}
    rows = {
        "ratings": [(n, user, "b", stars[user]) for n, user in enumerate(stars)],
        "user_profiles": [(n, user, *[float(n)] * 6) for n, user in enumerate(stars)],
    }
    training_df, _ = build_feature_tables(spark, write_tables(tmp_path, rows))
    for slice_rows in (1, 100):
        (split,) = StumpModel.fit(training_df, rounds=1, slice_rows=slice_rows).splits
        assert (split.feature_no, split.threshold, split.nulls_left) == (0, 0.0, True)


def test_stumps_without_any_split_predict_the_mean(spark, tmp_path):
    training_df, _ = build_feature_tables(
        spark, write_ratings_dataset(tmp_path, [("u", "b", 1.0), ("v", "c", 4.0)])
    )
    assert screen_features(training_df).isEmpty()
    assert {
        row.prediction
        for row in StumpModel.fit(training_df).predict(training_df).collect()
    } == {2.5}


@pytest.mark.parametrize(
    ("chunk_ratings", "block_size"), [(3, 512), (12, 512), (3, 7), (12, 4)]
)
def test_neighbours_are_exact_with_many_heavy_users(
    spark, tmp_path, no_broadcast, monkeypatch, chunk_ratings, block_size
):
    # At this threshold, about half of the tiles are dense for the small block sizes.
    monkeypatch.setattr(crowds, "DENSE_SHARE", 1.0)
    rng = random.Random(1)
    ratings = [
        (f"u{user}", f"b{business}", 3.7 if business == 0 else float(rng.randint(1, 5)))
        for user, count in enumerate(
            [40, 40, 30, 30, 25, 20, 20, 15, 13, *[8] * 12, *[2] * 30]
        )
        for business in rng.sample(range(40), count)
    ]
    data_dir = write_ratings_dataset(tmp_path, ratings)
    settings = NeighbourSettings(chunk_ratings=chunk_ratings, block_size=block_size)
    model = NeighbourModel.fit(open_dataset(spark, data_dir).ratings, settings)
    assert model.neighbours.count() > 100
    assert_matches_sql(model.neighbours, sql.SIMILAR_BUSINESSES, data_dir)


def test_heavy_users_count_towards_similarity_without_generating_pairs(
    spark, tmp_path, monkeypatch
):
    bot_ratings = [
        (f"bot{n}", f"b{b}", float(n + 1)) for n in range(4) for b in range(3_000)
    ]
    data_dir = write_ratings_dataset(
        tmp_path, [*bot_ratings, ("u", "b1", 5.0), ("u", "b2", 5.0)]
    )
    pair_counts = []
    original_co_ratings = neighbours._co_ratings

    def spy_co_ratings(*args):
        pair_counts.append(original_co_ratings(*args).count())
        return original_co_ratings(*args)

    monkeypatch.setattr(neighbours, "_co_ratings", spy_co_ratings)
    actual = queries.business_similarity(spark, data_dir).collect()
    assert_same_rows(actual, [("b1", 1, "b2", 5, 1.0), ("b2", 1, "b1", 5, 1.0)])
    assert pair_counts == [1]


def test_dense_rating_matrix_avoids_shuffling_a_row_per_pair(spark, tmp_path):
    stars = np.random.default_rng(3).integers(1, 6, size=(2_000, 10)).astype(float)
    ratings = [
        (f"u{user}", f"b{item:04}", value)
        for (item, user), value in np.ndenumerate(stars)
    ]
    data_dir = write_ratings_dataset(tmp_path, ratings)
    actual, shuffled_cnt = count_shuffled_rows(
        spark, lambda: queries.business_similarity(spark, data_dir).collect()
    )
    assert 0 < shuffled_cnt < 2_000 * 1_999 / 2 / 5

    similarity = np.corrcoef(stars) - 2 * np.eye(len(stars))
    nearest_neighbours = np.argsort(-similarity.round(9), axis=1, kind="stable")[:, :20]
    expected = [
        (f"b{item:04}", rank + 1, f"b{neighbour:04}", 10, similarity[item, neighbour])
        for (item, rank), neighbour in np.ndenumerate(nearest_neighbours)
    ]
    assert_same_rows(actual, expected)


@pytest.fixture
def planted_tastes(spark, tmp_path):
    """Return ratings with two preference clusters, skewed so one business has a third of them."""
    rng = random.Random(2)

    def generate_rating():
        user = rng.randrange(100)
        business = 0 if rng.random() < 1 / 3 else rng.randrange(60)
        return f"u{user}", f"b{business}", 5.0 if user % 2 == business % 2 else 1.0

    return open_dataset(
        spark,
        write_ratings_dataset(tmp_path, [generate_rating() for _ in range(6_000)]),
    ).ratings
