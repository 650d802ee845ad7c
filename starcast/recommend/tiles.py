"""Per-task scoring and pruning on a bounded tile of users and businesses.

A tile's scores are the matrix product of the user and business leaf reachability masks, weighted
by leaf value. Only the top-k pairs are materialized as rows.
"""

import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle

from starcast.recommend.forest import TreeGroup, find_reachable_leaves

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def compute_leaf_signatures(forest: Sequence[TreeGroup], slots: pd.Series) -> pd.Series:
    """Compute a 64-bit hash of the leaves that each business can reach with any user."""
    rng = np.random.default_rng(0)
    features = _to_columnar(slots)
    signatures = np.zeros(len(slots), np.uint64)
    for tree_group in forest:
        packed = np.packbits(
            find_reachable_leaves(tree_group, True, features, features), axis=0
        )
        signatures += rng.integers(2**64, size=len(packed), dtype=np.uint64) @ packed
    return pd.Series(signatures.view(np.int64))


def prune_blocks(
    forest: Sequence[TreeGroup], users: pd.DataFrame, blocks: pd.DataFrame
) -> pd.DataFrame:
    """Return `user_id, block` pairs whose upper bound meets the user's threshold (`floor`).

    `low` and `high` hold each block's feature range. The upper bound on its scores is the sum,
    over all trees, of the highest leaf value reachable by both the user and that range.
    """
    if users.empty or blocks.empty:
        return pd.DataFrame(columns=["user_id", "block"])
    user_features = _to_columnar(users["slots"])
    low = _to_columnar(blocks["low"])
    high = _to_columnar(blocks["high"])
    upper_bounds = np.zeros((len(blocks), len(users)))
    for tree_group in forest:
        leaf_values = np.where(
            find_reachable_leaves(tree_group, False, user_features, user_features),
            tree_group["leaf_value"][:, None],
            -np.inf,
        )
        for bound, is_reachable in zip(
            upper_bounds,
            find_reachable_leaves(tree_group, True, low, high).T,
            strict=True,
        ):
            tree_offsets = (
                np.flatnonzero(np.diff(tree_group["leaf_tree"][is_reachable])) + 1
            )
            bound += sum(
                leaves.max(axis=0)
                for leaves in np.split(leaf_values[is_reachable], tree_offsets)
            )
    block_indices, user_indices = np.nonzero(upper_bounds >= users["floor"].to_numpy())
    return pd.DataFrame(
        {
            "user_id": users["user_id"].to_numpy()[user_indices],
            "block": blocks["block"].to_numpy()[block_indices],
        }
    )


def top_k_in_tile(
    forest: Sequence[TreeGroup],
    users: pd.DataFrame,
    businesses: pd.DataFrame,
    top_k: int,
) -> pd.DataFrame:
    """Return up to `top_k` `user_id, business_id, score` rows per user; ties go to the smaller id.

    Both inputs hold encoded features in `slots`. Businesses also have a leaf signature in `kind`,
    and users have the business ids to exclude in `skip`.
    """
    if users.empty or businesses.empty:
        return pd.DataFrame(columns=["user_id", "business_id", "score"])
    businesses = businesses.sort_values("business_id")
    signature_codes, _ = pd.factorize(businesses["kind"])
    representatives = businesses.drop_duplicates("kind")
    signature_scores = _score_pairs(
        forest, _to_columnar(users["slots"]), _to_columnar(representatives["slots"])
    )

    # Each excluded business can eliminate one signature, so keep that many extra signatures.
    excluded = users["skip"].reset_index(drop=True).explode().dropna()
    _, top_signatures = _top_k_indices(
        signature_scores, top_k + np.bincount(excluded.index, minlength=1).max()
    )
    is_candidate = np.isin(signature_codes, top_signatures)
    ids = businesses["business_id"].to_numpy()[is_candidate]
    scores = signature_scores[:, signature_codes[is_candidate]]

    excluded = excluded[excluded.isin(ids)]
    scores[excluded.index, pd.Index(ids).get_indexer(excluded)] = -np.inf
    rows, columns = _top_k_indices(scores, top_k)
    results = users["user_id"].to_numpy()[rows], ids[columns], scores[rows, columns]
    return pd.DataFrame(
        dict(zip(("user_id", "business_id", "score"), results, strict=True))
    )


def _score_pairs(
    forest: Sequence[TreeGroup], users: np.ndarray, businesses: np.ndarray
) -> np.ndarray:
    scores = np.zeros((users.shape[1], businesses.shape[1]))
    for tree_group in forest:
        user_mask = find_reachable_leaves(tree_group, False, users, users)
        business_mask = find_reachable_leaves(tree_group, True, businesses, businesses)
        is_reachable = user_mask.any(axis=1) & business_mask.any(axis=1)
        scores += (
            user_mask[is_reachable].T * tree_group["leaf_value"][is_reachable]
        ) @ business_mask[is_reachable].astype(float)
    return scores


def _top_k_indices(scores: np.ndarray, top_k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each row's `top_k` highest finite scores; ties go to the leftmost."""
    top_k = min(top_k, scores.shape[1])
    kth_score = np.partition(scores, -top_k, axis=1)[:, [-top_k]]
    is_above = scores > kth_score
    is_tied = (scores == kth_score) & np.isfinite(kth_score)
    max_ties = top_k - is_above.sum(axis=1, keepdims=True)
    return np.nonzero(
        is_above | (is_tied & (is_tied.cumsum(axis=1, dtype=np.int32) <= max_ties))
    )


def _to_columnar(slots: pd.Series) -> np.ndarray:
    """Stack feature vectors into a matrix with one contiguous row per slot."""
    return np.stack(slots, axis=1)
