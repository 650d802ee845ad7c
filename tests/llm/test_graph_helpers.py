"""Tests for connected components and all-pairs tiling."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise, product

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starcast.llm import tiles
from starcast.llm.components import connected_components, local_connected_components
from starcast.session import create_local_df
from tests.llm.support import find_connected_components


def test_connected_components_handles_long_path_hub_and_edge_cases(spark):
    path = random.Random(1).sample(range(-50, 50), 100)
    edges = [
        *pairwise(path),
        *((9_999, leaf) for leaf in range(100, 3_000)),
        (60, 60),
        (61, 62),
    ]
    edges_df = create_local_df(spark, [*edges, (62, 61), (None, 70)], "a long, b long")
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = connected_components(edges_df).collect()
    assert sorted(actual) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )
    assert connected_components(edges_df.limit(0)).isEmpty()


@given(st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29)), max_size=40))
def test_local_connected_components_matches_reference(edges):
    left, right = np.array(edges, int).reshape(-1, 2).T
    assert dict(
        enumerate(local_connected_components(30, left, right))
    ) == find_connected_components(range(30), edges)


def test_all_pairs_tiles_covers_each_required_pair_exactly_once(spark):
    df = spark.range(90).withColumn("group", F.least(F.col("id") % 9, F.lit(2)))
    blocks_df = tiles.with_blocks(df, ["group"], "id", F.lit(1 / 8), F.col("id") < 30)
    blocks_by_tile = defaultdict(lambda: defaultdict(list))
    pair_counts = Counter()
    for row in tiles.all_pairs_tiles(blocks_df).collect():
        blocks_by_tile[row.group, row.left_block, row.right_block][row.block].append(
            row.id
        )
    for (_, left, right), blocks in blocks_by_tile.items():
        pairs = (
            combinations(blocks[left], 2)
            if left == right
            else product(blocks[left], blocks[right])
        )
        pair_counts.update(tuple(sorted(pair)) for pair in pairs)
    group_pairs = [
        (a, b) for a, b in combinations(range(90), 2) if min(a % 9, 2) == min(b % 9, 2)
    ]
    assert pair_counts == Counter(pair for pair in group_pairs if pair[0] < 30)
