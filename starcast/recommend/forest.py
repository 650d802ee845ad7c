"""A blended model's trees as arrays, with each split assigned to the user or business side.

A pair reaches a leaf when the user satisfies the path's user splits and the business satisfies its
business splits. Reachable leaves can therefore be computed per side, vectorized over many rows.
"""

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import SparkSession

from starcast.features.encoding import slots
from starcast.features.sides import BUSINESS_FEATURES, USER_FEATURES
from starcast.models.blended import BlendedModel

# Pickle by value so executors can run `find_reachable_leaves` without the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Tiles only score pairs without tips, so they treat `tip_cnt` as a user feature that is always 0.
USER_SIDE_FEATURES = (*USER_FEATURES, "tip_cnt")

NODES_PER_GROVE = 2048
# Leaf values are rounded to this step so that sums are exact in any order, which preserves ties.
_SCORE_STEP = 2.0**-42

# A batch of complete trees: one array per node table column, plus the splits by depth in `levels`.
TreeGroup = dict[str, np.ndarray | list[np.ndarray]]


def read_forest(spark: SparkSession, model: BlendedModel) -> list[TreeGroup]:
    """Load the model as tree groups whose leaf values sum to the blended prediction."""
    model_slots = slots(model.model_a.features)
    slots_by_side = {False: slots(USER_SIDE_FEATURES), True: slots(BUSINESS_FEATURES)}
    is_business_slot = [slot.feature in BUSINESS_FEATURES for slot in model_slots]
    slot_indices = [
        slots_by_side[side].index(slot)
        for side, slot in zip(is_business_slot, model_slots, strict=True)
    ]
    nodes = model.nodes(spark)
    side = np.take(is_business_slot, nodes.slot)
    slot_index = np.take(slot_indices, nodes.slot)
    return split_into_tree_groups(nodes.assign(tests_business=side, slot=slot_index))


def split_into_tree_groups(nodes: pd.DataFrame) -> list[TreeGroup]:
    """Split a node table into tree groups. `tests_business` marks which side `slot` indexes."""
    root_indices = np.arange(len(nodes)) - nodes.node
    return [
        _build_tree_group(group)
        for _, group in nodes.groupby(root_indices // NODES_PER_GROVE)
    ]


def find_reachable_leaves(
    tree_group: TreeGroup, is_business: bool, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    """Return a mask of the leaves (rows) reachable from one side's feature ranges (columns).

    `low` and `high` have one row per slot. They are equal for individual users or businesses.
    """
    reachable = np.ones((len(tree_group["left"]), low.shape[1]), bool)
    for splits in tree_group["levels"]:
        reachable[tree_group["left"][splits]] = reachable[
            tree_group["right"][splits]
        ] = reachable[splits]
        side_splits = splits[tree_group["tests_business"][splits] == is_business]
        slot = tree_group["slot"][side_splits]
        threshold = tree_group["threshold"][side_splits, None]
        reachable[tree_group["left"][side_splits]] &= low[slot] <= threshold
        reachable[tree_group["right"][side_splits]] &= high[slot] > threshold
    return reachable[tree_group["leaves"]]


def _build_tree_group(nodes: pd.DataFrame) -> TreeGroup:
    root_indices = np.arange(len(nodes)) - nodes.node.to_numpy()
    is_split = nodes.left.to_numpy() >= 0
    left, right = (
        root_indices + nodes[child].to_numpy() for child in ("left", "right")
    )
    levels, level = [], np.unique(root_indices)
    while len(splits := level[is_split[level]]):
        levels.append(splits)
        level = np.concatenate([left[splits], right[splits]])
    leaves = nodes[~is_split]
    return {
        **{
            name: nodes[name].to_numpy()
            for name in ("tests_business", "slot", "threshold")
        },
        "left": left,
        "right": right,
        "levels": levels,
        "leaves": np.flatnonzero(~is_split),
        "leaf_tree": leaves.tree.to_numpy(),
        "leaf_value": np.round(leaves.value.to_numpy() / _SCORE_STEP) * _SCORE_STEP,
    }
