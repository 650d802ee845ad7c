"""Blended predictions for each row, unchanged and with one feature permuted at a time.

All variants of a batch are scored together as compact bin indices, so Spark processes a single
row instead of building two vectors per variant.
"""

import sys

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from starcast.features.encoding import slots
from starcast.models.blended import BlendedModel
from starcast.models.histograms import TreeArrays, predict_forest

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def permuted_predictions(
    spark: SparkSession, model: BlendedModel, replacements: dict[str, Column]
) -> Column:
    """Return an array of the baseline prediction, then one prediction per replaced feature."""
    submodels = [(model.model_a, 1 - model.alpha), (model.model_b, model.alpha)]
    features = list(
        dict.fromkeys(name for submodel, _ in submodels for name in submodel.features)
    )
    layout, node_tables = slots(features), []
    for submodel, weight in submodels:
        nodes = submodel.nodes(spark, bounded=False)
        slot_indices = np.take(
            [layout.index(slot) for slot in slots(submodel.features)], nodes.slot
        )
        node_tables.append(nodes.assign(slot=slot_indices, value=weight * nodes.value))
    splits = pd.concat(node_tables).query("left >= 0")
    edges = [np.unique(splits.threshold[splits.slot == n]) for n in range(len(layout))]
    forest = spark.sparkContext.broadcast(
        [
            _build_tree_paths(tree, edges)
            for nodes in node_tables
            for _, tree in nodes.groupby("tree")
        ]
    )
    sources = [
        (
            features.index(name),
            list(replacements).index(name) if name in replacements else None,
            when_null,
        )
        for name, when_null in layout
    ]
    feature_cnt = len(features)
    variant_cnt = len(replacements) + 1
    bin_type = np.min_scalar_type(max(map(len, edges)) + 1)

    @F.arrow_udf("array<double>")
    def predict(*columns: pa.Array) -> pa.Array:
        bins = np.empty((len(edges), variant_cnt, len(columns[0])), bin_type)
        for variants, slot_edges, (feature_idx, swap_idx, when_null) in zip(
            bins, edges, sources, strict=True
        ):
            variants[:] = slot_edges.searchsorted(
                columns[feature_idx].fill_null(when_null).to_numpy()
            )
            if swap_idx is not None:
                values = columns[feature_cnt + swap_idx].fill_null(when_null).to_numpy()
                variants[swap_idx + 1] = slot_edges.searchsorted(values)
        predictions = predict_forest(forest.value, bins.reshape(len(edges), -1))
        offsets = np.arange(0, len(predictions) + 1, variant_cnt)
        return pa.ListArray.from_arrays(
            offsets, predictions.reshape(variant_cnt, -1).T.ravel()
        )

    return predict(
        *(col.cast("double") for col in (*map(F.col, features), *replacements.values()))
    )


def _build_tree_paths(tree: pd.DataFrame, edges: list[np.ndarray]) -> TreeArrays:
    """Convert saved nodes to level-order arrays, with thresholds as indices into slot `edges`."""
    children = tree[["left", "right"]].to_numpy()
    levels = [np.zeros(1, int)]
    while len(next_level := children[levels[-1]][children[levels[-1]] >= 0]):
        levels.append(next_level)
    order = np.concatenate(levels)
    left, slot, threshold, value = (
        tree[name].to_numpy()[order] for name in ("left", "slot", "threshold", "value")
    )
    last_left = np.full(len(order), -1)
    for slot_idx, slot_edges in enumerate(edges):
        splits_on_slot = (left >= 0) & (slot == slot_idx)
        last_left[splits_on_slot] = slot_edges.searchsorted(threshold[splits_on_slot])
    return {
        "feature": slot,
        "last_left": last_left,
        "nulls_right": np.zeros(len(order), bool),
        "left": np.where(left >= 0, np.argsort(order)[left], np.arange(len(order))),
        "value": value,
        "depth": np.repeat(np.arange(len(levels)), list(map(len, levels))),
    }
