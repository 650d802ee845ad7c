"""Test Hilbert curve nearest-neighbour search and embedding deduplication against brute force."""

import math
from itertools import product

import numpy as np
import pytest

from starcast.llm import nearest, queries
from starcast.llm.corpus import read_corpus
from starcast.llm.curves import hilbert_index
from starcast.llm.nearest import SearchSettings, nearest_neighbours
from starcast.llm.semantic_dedup import (
    CellSettings,
    find_near_duplicates,
    spherical_k_means,
)
from starcast.llm.vectors import normalise_rows
from starcast.session import create_local_df
from tests.llm.support import find_connected_components, with_clashing_columns
from tests.support import collect_sorted, count_shuffled_rows

INVALID_EMBEDDINGS = [
    None,
    [],
    [0.0, 0.0],
    [1.0, None],
    [math.nan, 1.0],
    [math.inf, 1.0],
]


def make_embeddings_df(spark, rows):
    df = create_local_df(spark, rows, "vec_id long, embedding array<float>, label int")
    return with_clashing_columns(df)


def matrix_to_df(spark, matrix: np.ndarray):
    return make_embeddings_df(
        spark, [(n, row, n % 2) for n, row in enumerate(matrix.tolist())]
    )


def make_clustered_vectors(
    num_vectors: int, num_clusters: int, noise: float
) -> np.ndarray:
    rng = np.random.default_rng(num_vectors)
    centres = rng.normal(size=(num_clusters, 24))[
        rng.integers(num_clusters, size=num_vectors)
    ]
    return (
        (centres + noise * rng.normal(size=centres.shape))
        .astype(np.float32)
        .astype(float)
    )


def recall_at_k(results: list, matrix: np.ndarray, k: int) -> float:
    hits = []
    for query_id in {row.query_id for row in results}:
        scores = matrix @ matrix[query_id]
        scores[query_id] = -np.inf
        neighbours = sorted(
            (row for row in results if row.query_id == query_id),
            key=lambda row: row.rank,
        )
        assert [row.rank for row in neighbours] == list(range(1, k + 1))
        assert neighbours == sorted(
            neighbours, key=lambda row: (-row.score, row.vec_id)
        )
        assert [row.score for row in neighbours] == pytest.approx(
            scores[[r.vec_id for r in neighbours]], 1e-12
        )
        hits += list(
            np.isin([row.vec_id for row in neighbours], np.argsort(-scores)[:k])
        )
    return np.mean(hits)


@pytest.mark.parametrize(("axes", "bits"), [(2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(2**bits), repeat=axes)))
    index = hilbert_index(cells, bits)
    assert sorted(index) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def test_search_meets_recall_target_with_small_window_on_clustered_vectors(
    spark, monkeypatch
):
    monkeypatch.setattr(nearest, "QUERIES_PER_TILE", 8)
    matrix = (
        normalise_rows(make_clustered_vectors(8_000, 200, 0.2))
        .astype(np.float32)
        .astype(float)
    )
    df = matrix_to_df(spark, matrix)
    settings = SearchSettings(neighbours=10, calibration_queries=100)
    results = nearest_neighbours(df, df.filter("vec_id % 20 = 0"), settings).collect()
    assert len(results) == 4_000 and recall_at_k(results, matrix, 10) >= 0.9
    assert 2 * results[0].window * settings.curves < 0.2 * len(matrix)


def test_search_finds_higher_norm_vectors_in_other_clusters(spark):
    matrix = (
        make_clustered_vectors(2_000, 200, 0.2) * 2.0 ** (np.arange(2_000) % 3)[:, None]
    )
    df = matrix_to_df(spark, matrix)
    results = nearest_neighbours(
        df, df.filter("vec_id < 300"), SearchSettings(calibration_queries=100)
    )
    assert recall_at_k(results.collect(), matrix, 20) >= 0.9


def test_search_meets_recall_target_on_unclustered_vectors(spark, medium_tables):
    rows = read_corpus(spark, medium_tables, "embeddings").orderBy("vec_id").collect()
    results = queries.curve_neighbours(spark, medium_tables).collect()
    assert {row.query_id for row in results} == set(range(0, len(rows), 20))
    assert recall_at_k(results, np.array([row.embedding for row in rows]), 20) >= 0.9


def test_search_on_exact_duplicates_returns_smallest_ids_with_small_window(spark):
    matrix = normalise_rows(make_clustered_vectors(2_000, 100, 0.1))
    df = matrix_to_df(spark, np.vstack([matrix[:1].repeat(1_000, axis=0), matrix]))
    results = nearest_neighbours(
        df, df.filter("vec_id < 1000"), SearchSettings(neighbours=3)
    )
    expected_ids = [(n, [i for i in range(4) if i != n][:3]) for n in range(1_000)]
    expected_rows = [
        (n, rank, vec_id)
        for n, ids in expected_ids
        for rank, vec_id in enumerate(ids, 1)
    ]
    assert collect_sorted(results.select("query_id", "rank", "vec_id")) == expected_rows
    assert results.first().window < 10


def test_search_handles_edge_cases(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (3, [2.0, 5.0]),
        (2, [2.0]),
        (1, [-1.0, 0.0, 7.0]),
        (3, [0.0, 1.0]),
    ]
    rows = [
        *valid_rows,
        valid_rows[0],
        (None, [9.0, 9.0]),
        *enumerate(INVALID_EMBEDDINGS, 10),
    ]
    df = make_embeddings_df(spark, [(*row, None) for row in rows])
    results = nearest_neighbours(df, df.filter("vec_id = 0 OR vec_id >= 10")).drop(
        "window"
    )
    assert collect_sorted(results) == [(0, 1, 2, 2.0), (0, 2, 3, 2.0), (0, 3, 1, -1.0)]
    single_vector_df = df.filter("vec_id = 0")
    assert nearest_neighbours(single_vector_df, single_vector_df).isEmpty()
    assert nearest_neighbours(df.limit(0), df).isEmpty()


@pytest.mark.parametrize("margin", [math.inf, CellSettings().margin])
def test_deduplication_matches_brute_force(spark, margin, no_broadcast):
    matrix = np.vstack(
        [make_clustered_vectors(900, 90, 0.27), make_clustered_vectors(300, 1, 0.05)]
    )
    matrix = np.vstack([matrix, matrix[:5].repeat(40, axis=0)])
    similarities = normalise_rows(matrix) @ normalise_rows(matrix).T
    ids = np.arange(len(matrix))
    adjacency = (
        (similarities >= 0.93) & (ids[:, None] % 2 == ids % 2) & (ids[:, None] != ids)
    )
    roots = find_connected_components(ids, np.argwhere(adjacency))
    settings = CellSettings(rows_per_cell=30, block_rows=32, margin=margin)
    results = find_near_duplicates(
        matrix_to_df(spark, matrix), 0.93, settings, label="label"
    )
    assert collect_sorted(results) == [
        (n, adjacency[n].sum(), roots[n], roots[n] == n) for n in ids
    ]


def test_deduplication_handles_edge_cases(spark):
    rows = [(5, [1.0, 0.0], 1), (4, [3.0], 1), (4, [3.0], 1), (6, [1.0, 0.0], 2)]
    rows += [(7, [1.0, 0.0], None), (8, [1.0, 0.0], None), (None, [1.0, 0.0], 1)]
    rows += [
        (vec_id, vector, 1) for vec_id, vector in enumerate(2 * INVALID_EMBEDDINGS, 10)
    ]
    df = make_embeddings_df(spark, rows)
    singletons = [(vec_id, 0, vec_id, True) for vec_id in (6, 7, 8, *range(10, 22))]
    results = find_near_duplicates(df, label="label")
    assert collect_sorted(results) == [(4, 1, 4, True), (5, 1, 4, False), *singletons]
    assert (
        find_near_duplicates(df).filter("component_id = 4 AND n_links = 4").count() == 5
    )
    assert find_near_duplicates(df.filter("vec_id >= 10")).filter("kept").count() == 12
    assert find_near_duplicates(df.limit(0)).isEmpty()


def test_large_near_duplicate_cluster_is_counted_without_row_explosion(spark):
    df = matrix_to_df(spark, make_clustered_vectors(6_000, 1, 0.05))
    settings = CellSettings(rows_per_cell=30, block_rows=32)
    results, shuffled_rows = count_shuffled_rows(
        spark, lambda: collect_sorted(find_near_duplicates(df, 0.93, settings))
    )
    assert results == [(vec_id, 5_999, 0, vec_id == 0) for vec_id in range(6_000)]
    assert shuffled_rows < 15 * 6_000


def test_k_means_converges_to_cluster_means_and_merges_similar_centroids():
    vectors = normalise_rows(np.array([[1, 0.1], [0.1, 1], [1, -0.1], [-0.1, 1]]))
    assert spherical_k_means(vectors, 3, 3, 0.9) == pytest.approx(np.eye(2))
