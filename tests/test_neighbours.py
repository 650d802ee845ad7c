"""Test that neighbours and predictions are exact without shuffling a row per business pair."""

import random

from starcast.models import neighbours, queries, sql
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    count_shuffled_rows,
    write_tables,
)


def test_pairs_with_too_few_raters_are_never_shuffled(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(neighbours, "RATERS_PER_TASK", 40)
    rng = random.Random(3)
    ratings = [
        (f"u{user}", f"b{business}", float(rng.randint(1, 5)))
        for user in range(100)
        for business in [0, 1, 2, *rng.sample(range(3, 2_000), 150)]
    ]
    data_dir = write_tables(
        tmp_path, {"ratings": [(n, *row) for n, row in enumerate(ratings)]}
    )
    actual, shuffled_cnt = count_shuffled_rows(
        spark, lambda: queries.business_similarity(spark, data_dir).collect()
    )
    assert shuffled_cnt < 100 * 153 * 152 / 2 / 5
    assert_same_rows(
        actual, connect_duckdb(data_dir).sql(sql.SIMILAR_BUSINESSES).fetchall()
    )


def test_requests_are_not_shuffled_once_per_neighbour(spark, tmp_path, no_broadcast):
    rng = random.Random(5)
    pairs = [(user, business) for user in range(150) for business in range(40)]
    rated_pairs = [
        *rng.sample(pairs, 3_000),
        *((0, business) for business in range(300)),
    ]
    requests = [(f"u{user}", f"b{business}") for user, business in pairs]
    rows = {
        "ratings": [
            (n, f"u{user}", f"b{business}", float(user % 4 + rng.randint(1, 2)))
            for n, (user, business) in enumerate(rated_pairs)
        ],
        "score_requests": [(n, *pair, None) for n, pair in enumerate(requests)],
    }
    data_dir = write_tables(tmp_path, rows)
    actual, shuffled_cnt = count_shuffled_rows(
        spark, lambda: queries.item_based_predictions(spark, data_dir).collect()
    )
    assert shuffled_cnt < len(requests) * 20 * 0.6
    assert_same_rows(
        actual, connect_duckdb(data_dir).sql(sql.ITEM_BASED_PREDICTIONS).fetchall()
    )


def test_dissimilar_pairs_are_pruned_during_aggregation(spark, tmp_path, monkeypatch):
    stars = {
        "rising": [1, 2, 3, 4, 5],
        "alike": [2, 2, 3, 4, 5],
        "falling": [5, 4, 3, 2, 1],
    }
    ratings = [
        (f"u{n}", name, float(values[n]))
        for name, values in stars.items()
        for n in range(5)
    ]
    data_dir = write_tables(
        tmp_path, {"ratings": [(n, *row) for n, row in enumerate(ratings)]}
    )
    candidate_pairs = []
    original_possible_pairs = neighbours._possible_pairs

    def spy_possible_pairs(*args):
        moments_df = original_possible_pairs(*args)
        candidate_pairs.extend(moments_df.select("first", "second").collect())
        return moments_df

    monkeypatch.setattr(neighbours, "_possible_pairs", spy_possible_pairs)
    assert_matches_sql(
        queries.business_similarity(spark, data_dir), sql.SIMILAR_BUSINESSES, data_dir
    )
    assert candidate_pairs == [("alike", "rising")]
