"""Tests that recommendations match brute-force scoring of every candidate."""

import random
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from starcast.features.sides import SideTables
from starcast.recommend import search, tiles
from starcast.recommend.forest import split_into_tree_groups
from starcast.recommend.search import recommend
from starcast.sources.tables import open_dataset
from tests.support import assert_same_rows, connect_duckdb

ALL_CANDIDATES_SQL = """
WITH places AS (
    SELECT business_id, nullif(lower(trim(city)), '') AS city FROM business_profiles
    QUALIFY line_no = max(line_no) OVER (PARTITION BY business_id)
), homes AS (
    SELECT user_id, city FROM ratings JOIN places USING (business_id) WHERE city IS NOT NULL
    GROUP BY user_id, city
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, city) = 1
)
SELECT row_number() OVER () AS line_no, user_id, city, business_id
FROM homes JOIN places USING (city) ANTI JOIN ratings USING (user_id, business_id)
"""

RANKED_SQL = """
SELECT user_id,
    row_number() OVER (PARTITION BY user_id ORDER BY prediction DESC, business_id) AS rank_no,
    city, count(*) OVER (PARTITION BY user_id), business_id, prediction
FROM scored QUALIFY rank_no <= {top}
"""


def brute_force_recommendations(spark, data_dir, model, top_k):
    candidates = spark.createDataFrame(
        connect_duckdb(data_dir).sql(ALL_CANDIDATES_SQL).df()
    )
    scored = model.predict(
        SideTables.of(open_dataset(spark, data_dir)).attach(candidates)
    )
    return (
        connect_duckdb(data_dir, scored=scored)
        .sql(RANKED_SQL.format(top=top_k))
        .fetchall()
    )


def make_tree_groups(trees):
    """Build tree groups from nested tree definitions.

    Each tree is either a leaf value or a (tests_business, slot, threshold, left, right) tuple.
    """

    def flatten_tree(tree, tree_nodes):
        tree_nodes.append(
            row := {
                "node": len(tree_nodes),
                "left": -1,
                "right": -1,
                "slot": -1,
                "value": 0.0,
            }
        )
        if isinstance(tree, tuple):
            row |= zip(("tests_business", "slot", "threshold"), tree)
            row |= {
                "left": flatten_tree(tree[3], tree_nodes),
                "right": flatten_tree(tree[4], tree_nodes),
            }
        else:
            row |= {"value": tree, "tests_business": False, "threshold": 0}
        return row["node"]

    nodes_by_tree = [[] for _ in trees]
    for tree, tree_nodes in zip(trees, nodes_by_tree, strict=True):
        flatten_tree(tree, tree_nodes)
    nodes = [
        {**row, "tree": tree_id}
        for tree_id, tree_nodes in enumerate(nodes_by_tree)
        for row in tree_nodes
    ]
    return split_into_tree_groups(pd.DataFrame(nodes))


@pytest.fixture
def meetings(monkeypatch):
    """Record the user ID, block tier and block size for each block a user is scored against."""
    scored_blocks = []
    original_best_of_blocks = search._best_of_blocks

    def best_of_blocks_spy(forest, catalogue, visits, settings, rows):
        block_sizes = catalogue.groupBy("block", "tier").count()
        scored_blocks.extend(
            rows.join(block_sizes, "block").select("user_id", "tier", "count").collect()
        )
        return original_best_of_blocks(forest, catalogue, visits, settings, rows)

    monkeypatch.setattr(search, "_best_of_blocks", best_of_blocks_spy)
    return scored_blocks


def test_top_k_matches_tree_traversal_on_random_tiles_with_ties(monkeypatch):
    monkeypatch.setattr("starcast.recommend.forest.NODES_PER_GROVE", 20)
    rng = random.Random(6)

    def make_random_tree(depth):
        if depth == 0 or rng.random() < 0.2:
            return float(rng.randint(-1, 1))
        split = rng.random() < 0.5, rng.randrange(2), rng.randrange(3)
        return *split, make_random_tree(depth - 1), make_random_tree(depth - 1)

    def traverse_tree(node, *feature_vectors):
        while isinstance(node, tuple):
            splits_on_business, slot, threshold, left, right = node
            node = (
                left
                if feature_vectors[splits_on_business][slot] <= threshold
                else right
            )
        return node

    def make_random_features(id_column, count):
        ids = [str(number) for number in rng.sample(range(100), count)]
        return pd.DataFrame(
            {id_column: ids, "slots": [np.array(rng.sample(range(4), 2)) for _ in ids]}
        )

    for _ in range(200):
        forest, top_k = [make_random_tree(3) for _ in range(3)], rng.randint(1, 4)
        users = make_random_features("user_id", rng.randint(1, 4))
        businesses = make_random_features("business_id", rng.randint(3, 30))
        businesses["kind"] = tiles.compute_leaf_signatures(
            make_tree_groups(forest), businesses.slots
        )
        business_ids = list(businesses.business_id)
        users["skip"] = [
            rng.sample(business_ids, rng.randint(0, 3)) or None for _ in users.index
        ]
        expected = []
        for user_id, user_features, excluded_ids in users.itertuples(index=False):
            candidates = [
                (
                    user_id,
                    business_id,
                    sum(
                        traverse_tree(root, user_features, business_features)
                        for root in forest
                    ),
                )
                for business_id, business_features, _ in businesses.itertuples(
                    index=False
                )
                if business_id not in (excluded_ids or ())
            ]
            expected += sorted(candidates, key=lambda row: (-row[2], row[1]))[:top_k]
        actual = tiles.top_k_in_tile(make_tree_groups(forest), users, businesses, top_k)
        assert_same_rows(actual.to_numpy(), expected)

        feature_bounds = {
            "low": [np.stack(businesses.slots).min(0)],
            "high": [np.stack(businesses.slots).max(0)],
        }
        users_with_threshold = users.merge(
            actual.groupby("user_id").score.max().rename("floor"), on="user_id"
        )
        blocks = pd.DataFrame({"block": 0, **feature_bounds})
        retained = tiles.prune_blocks(
            make_tree_groups(forest), users_with_threshold, blocks
        )
        assert list(retained.user_id) == list(users_with_threshold.user_id)
