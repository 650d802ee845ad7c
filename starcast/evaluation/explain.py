"""Exact per-feature SHAP values for each prediction (Lundberg et al., 2020).

The value of a feature subset is the prediction obtained by following the row at splits on those
features and averaging the branches of all other splits, weighted by training row count. For one
leaf, that value is a product with one factor per feature, so the leaf's Shapley values are
polynomial integrals, which Gauss-Legendre quadrature computes exactly with a few points. They
depend only on which features' split conditions the row satisfies along the path to the leaf.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.features.encoding import encoded_array, slots
from starcast.models.blended import BlendedModel

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Larger batches let more rows reuse the same per-tree SHAP values.
BATCH_ROWS = 100_000
# One bit per split in a chunk, plus the row's group ID, must fit in an int64.
_SPLITS_PER_CHUNK = 32


def with_shap_values(model: BlendedModel, df: DataFrame) -> DataFrame:
    """Add `base_value` and `<feature>_effect` columns, which sum to the blended prediction."""
    spark = df.sparkSession
    features = model.model_a.features
    nodes = model.nodes(spark)
    slot_to_feature = np.array(
        [features.index(slot.feature) for slot in slots(features)]
    )
    nodes = nodes.assign(feature=slot_to_feature[nodes.slot])
    leaf_fractions = (
        (nodes.left < 0) * nodes.rows / nodes.groupby("tree").rows.transform("first")
    )
    broadcast_nodes = spark.sparkContext.broadcast(nodes)
    num_features = len(features)

    @F.arrow_udf("array<double>")
    def explain(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in _iter_matrices(batches):
            flat_values = shapley_values(
                broadcast_nodes.value, vectors, num_features
            ).ravel()
            yield pa.ListArray.from_arrays(
                np.arange(0, len(flat_values) + 1, num_features), flat_values
            )

    shap_values = explain(encoded_array(features))
    return df.select(
        "*",
        F.lit(float((leaf_fractions * nodes.value).sum())).alias("base_value"),
        *(shap_values[i].alias(f"{name}_effect") for i, name in enumerate(features)),
    )


def shapley_values(
    nodes: pd.DataFrame, vectors: np.ndarray, num_features: int
) -> np.ndarray:
    """Return per-feature SHAP values for each encoded vector. `nodes` needs a `feature` column.

    Rows with identical split outcomes in a tree get the same SHAP values from it, so only one
    representative row per group is evaluated.
    """
    shap_values = np.zeros((len(vectors), num_features))
    columns = np.ascontiguousarray(vectors.T)
    for _, tree in nodes.groupby("tree"):
        group_ids = _split_outcome_group_ids(tree, columns)
        representatives = np.zeros(group_ids.max(initial=-1) + 1, int)
        representatives[group_ids] = np.arange(len(group_ids))
        shap_values += _tree_shap_values(
            tree, columns[:, representatives], num_features
        ).take(group_ids, axis=0)
    return shap_values


def _split_outcome_group_ids(tree: pd.DataFrame, columns: np.ndarray) -> np.ndarray:
    """Group rows by their outcomes at all of the tree's splits and return zero-based group IDs."""
    splits = tree[tree.left >= 0]
    group_ids = np.zeros(columns.shape[1], np.int64)
    conditions = sorted(set(zip(splits.slot, splits.threshold, strict=True)))
    for start in range(0, len(conditions), _SPLITS_PER_CHUNK):
        for slot, threshold in conditions[start : start + _SPLITS_PER_CHUNK]:
            group_ids += group_ids
            group_ids += columns[slot] <= threshold
        group_ids = pd.factorize(group_ids)[0]
    return group_ids


def _tree_shap_values(
    tree: pd.DataFrame, columns: np.ndarray, num_features: int
) -> np.ndarray:
    nodes = list(tree.itertuples())
    shap_values = np.zeros((columns.shape[1], num_features))
    points, weights = np.polynomial.legendre.leggauss(num_features // 2 + 1)
    points = (points[:, None, None] + 1) / 2
    feature_bits = 1 << np.arange(num_features)
    # Each entry holds a node, a per-row bitmask of features with a failed split condition on the
    # path, and the fraction of training rows that each feature's splits retain (cover fraction).
    stack = [(nodes[0], np.zeros(len(shap_values), np.int64), np.ones(num_features))]
    while stack:
        node, failed_masks, cover_fractions = stack.pop()
        if node.left < 0:
            mask_ids, unique_masks = pd.factorize(failed_masks)
            delta = (unique_masks[:, None] & feature_bits == 0) - cover_fractions
            factors = cover_fractions + points * delta
            leave_one_out_products = factors.prod(axis=2, keepdims=True) / factors
            integral = (weights[:, None, None] / 2 * leave_one_out_products).sum(axis=0)
            shap_values += (node.value * delta * integral).take(mask_ids, axis=0)
            continue
        goes_left = columns[node.slot] <= node.threshold
        for child, fails_split in (
            (nodes[node.left], ~goes_left),
            (nodes[node.right], goes_left),
        ):
            child_fractions = cover_fractions.copy()
            child_fractions[node.feature] *= child.rows / node.rows
            stack.append(
                (
                    child,
                    failed_masks | fails_split * feature_bits[node.feature],
                    child_fractions,
                )
            )
    return shap_values


def _iter_matrices(batches: Iterator[pa.Array]) -> Iterator[np.ndarray]:
    """Combine Arrow batches of equal-length lists into matrices of about `BATCH_ROWS` rows."""
    buffer = []
    for batch in filter(len, batches):
        buffer.append(batch.flatten().to_numpy().reshape(len(batch), -1))
        if sum(map(len, buffer)) >= BATCH_ROWS:
            yield np.concatenate(buffer)
            buffer = []
    if buffer:
        yield np.concatenate(buffer)
