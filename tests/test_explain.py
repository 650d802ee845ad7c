"""Test feature effects against brute-force Shapley values over all feature coalitions."""

import math

import numpy as np
import pandas as pd
import pytest

from starcast.evaluation.explain import shapley_values
from starcast.features.encoding import slots
from starcast.features.queries import scoring_features
from starcast.features.sides import FEATURES

EFFECT_COLUMNS = [f"{name}_effect" for name in FEATURES]
COALITION_MASKS = np.arange(2 ** len(FEATURES))


def compute_coalition_values(
    tree: list, vector: list[float], node_index: int = 0
) -> np.ndarray:
    node = tree[node_index]
    if node.left < 0:
        return np.full(len(COALITION_MASKS), node.value)
    left, right = (
        compute_coalition_values(tree, vector, child)
        for child in (node.left, node.right)
    )
    weighted_mean = (
        tree[node.left].rows * left + tree[node.right].rows * right
    ) / node.rows
    in_coalition = COALITION_MASKS >> FEATURES.index(slots()[node.slot].feature) & 1
    return np.where(
        in_coalition,
        left if vector[node.slot] <= node.threshold else right,
        weighted_mean,
    )


def shapley_value(coalition_values: np.ndarray, feature: int) -> float:
    subsets = COALITION_MASKS[COALITION_MASKS >> feature & 1 == 0]
    divisors = [
        len(FEATURES) * math.comb(len(FEATURES) - 1, int(s).bit_count())
        for s in subsets
    ]
    return (
        (coalition_values[subsets | 1 << feature] - coalition_values[subsets])
        / divisors
    ).sum()


def test_shapley_values_deduplicate_rows_with_identical_split_decisions(monkeypatch):
    split_cnt, rows = 40, []
    for n in range(split_cnt):
        rows.append((2 * n + 1, 2 * n + 2, n % 2, n, split_cnt + 1 - n, 0.0))
        rows.append((-1, -1, -1, math.nan, 1, math.sin(n)))
    columns = ["left", "right", "slot", "threshold", "rows", "value"]
    nodes = pd.DataFrame([*rows, (-1, -1, -1, math.nan, 1, 2.0)], columns=columns)
    nodes = nodes.assign(tree=0, feature=nodes.slot)
    vectors = np.random.default_rng(3).uniform(-1, split_cnt, (30, 2))
    expected = np.vstack([shapley_values(nodes, vector[None], 2) for vector in vectors])
    sizes, factorize = [], pd.factorize
    monkeypatch.setattr(
        pd, "factorize", lambda keys: sizes.append(len(keys)) or factorize(keys)
    )
    actual = shapley_values(nodes, np.tile(vectors, (100, 1)), 2)
    assert (actual == np.tile(expected, (100, 1))).all()
    assert sum(sizes) < 3 * len(actual)
