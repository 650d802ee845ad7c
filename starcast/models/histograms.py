"""Pack training rows into blocks of bin indices and aggregate the histograms used to grow trees.

Each rating is stored as one byte per feature, one subsample bit per round and one residual per
model. Spark caches the blocks and merges the per-task histograms.
"""

import math
import operator
import pickle
import sys
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.session import defaults

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Sized so that a block's intermediate arrays fit in the CPU cache.
BLOCK_ROWS = 30_000
# Above this total size, per-task histograms are merged on the executors before being collected.
MAX_COLLECTED_BYTES = 64 * 2**20
# Maximum number of joint bins, across all nodes, for a group of features aggregated together.
MAX_JOINT_BINS = 2**16
# For this many top levels, comparing all rows at every node is cheaper than a per-row node lookup.
COMPARED_LEVELS = 5
# The row limit already bounds numeric batches; a byte limit makes Spark check the size on each row.
ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1)}

# Bin indices by feature and row (0 is null), subsample masks (8 per byte), and residuals by model.
Block = tuple[np.ndarray, np.ndarray, dict[int, np.ndarray]]
# Arrays indexed by node: `depth`, `feature`, `last_left` bin, `nulls_right`, `left` and `value`.
# The right child is at `left + 1`, and a leaf's `left` points to itself.
TreeArrays = dict[str, np.ndarray]


class TreeLevel(NamedTuple):
    """The tree `nodes` to build histograms for, and the row subsample (`draw`) to use.

    `cells` maps each feature's bins to its histogram cells, which are stored in feature order.
    """

    tree: TreeArrays
    nodes: Sequence[int]
    cells: Sequence[np.ndarray]
    draw: int | None


def pack(
    training: DataFrame,
    edges: dict[str, np.ndarray],
    draws: Sequence[Column],
    tasks: int,
) -> RDD:
    """Bin each feature by its `edges` and pack rows into blocks, with labels instead of residuals."""
    bin_dtype = np.min_scalar_type(max(map(len, edges.values())) + 2)
    bits = [
        F.shiftleft(is_sampled.cast("int"), i % 8) for i, is_sampled in enumerate(draws)
    ]
    mask_cols = {
        f"_draw_{n}": reduce(operator.add, bits[n : n + 8])
        for n in range(0, len(bits), 8)
    }
    mask_names = list(mask_cols)

    def serialize_block(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(batches)
        bins = np.empty((len(edges), len(table)), bin_dtype)
        labels = table["label"].to_numpy()
        for feature_bins, (name, bin_edges) in zip(bins, edges.items(), strict=True):
            is_finite = np.isfinite(values := table[name].to_numpy())
            if is_finite.sum() + table[name].null_count < len(table):
                raise ValueError(f"Feature {name} must be null or finite.")
            feature_bins[:] = (np.searchsorted(bin_edges, values) + 1) * is_finite
        if not np.isfinite(labels).all():
            raise ValueError("Every training row needs a finite label.")
        sample_masks = np.array(
            [table[name].to_numpy() for name in mask_names], np.uint8
        )
        return pa.record_batch(
            [[pickle.dumps((bins, sample_masks, labels))]], ["block"]
        )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= BLOCK_ROWS:
                yield serialize_block(buffer)
                buffer = []
        if buffer:
            yield serialize_block(buffer)

    numeric_df = training.select(
        *(F.col(name).cast("double") for name in (*edges, "label"))
    )
    with defaults(training.sparkSession, ARROW_BATCH_CONF):
        blocks = (
            numeric_df.withColumns(mask_cols)
            .mapInArrow(pack_partition, "block binary")
            .rdd
        )
    return blocks.coalesce(tasks).map(lambda row: pickle.loads(row.block))


def init_residuals(blocks: RDD, models: Sequence[int]) -> RDD:
    """Initialize each model's residuals to the labels in the blocks returned by `pack`."""
    return blocks.map(lambda b: (b[0], b[1], dict.fromkeys(models, b[2])))


def update_residuals(blocks: RDD, trees: Mapping[int, tuple[TreeArrays, float]]) -> RDD:
    """Subtract each tree's scaled predictions from its model's residuals; drop all other models."""

    def update_block(block: Block) -> Block:
        bins, sample_masks, residuals = block
        new_residuals = {
            model: residuals[model]
            - (rate * tree["value"]).take(_find_leaves(tree, bins))
            for model, (tree, rate) in trees.items()
        }
        return bins, sample_masks, new_residuals

    return blocks.map(update_block)


def predict_forest(trees: Sequence[TreeArrays], bins: np.ndarray) -> np.ndarray:
    """Return the sum of each row's leaf values across all trees."""
    predictions = np.zeros(bins.shape[1])
    for tree in trees:
        predictions += tree["value"].take(_find_leaves(tree, bins))
    return predictions


def node_sums(blocks: RDD, levels: Mapping[int, TreeLevel]) -> dict[int, np.ndarray]:
    """Aggregate cell counts, cell residuals and the sum of squares by model and node in one pass."""

    def aggregate_partition(
        partition: Iterator[Block],
    ) -> Iterator[dict[int, np.ndarray]]:
        accumulators = {
            model: _HistogramAccumulator(level) for model, level in levels.items()
        }
        for bins, sample_masks, residuals in partition:
            for model, acc in accumulators.items():
                acc.add(bins, sample_masks, residuals[model])
        yield {model: acc.by_cell() for model, acc in accumulators.items()}

    def merge(left: dict, right: dict) -> dict:
        return {model: sums + right[model] for model, sums in left.items()}

    partial_sums = blocks.mapPartitions(aggregate_partition)
    cell_cnt = sum(
        len(level.nodes) * (c[-1] + 1) for level in levels.values() for c in level.cells
    )
    fits_on_driver = 16 * cell_cnt * blocks.getNumPartitions() <= MAX_COLLECTED_BYTES
    return (
        partial_sums.reduce(merge) if fits_on_driver else partial_sums.treeReduce(merge)
    )


class _HistogramAccumulator:
    """Accumulates a task's histograms for one tree level, by feature group, node and joint bin.

    Counts are stored in the real part and residuals in the imaginary part, so one add updates both.
    """

    def __init__(self, level: TreeLevel) -> None:
        self.level, node_cnt = level, len(level.nodes)
        self.place_of = np.full(len(level.tree["left"]), -1, np.int32)
        self.place_of[level.nodes] = np.arange(node_cnt)
        self.groups = _group_features(level.cells, MAX_JOINT_BINS // node_cnt)
        self.width = max(math.prod(group.values()) for group in self.groups)
        self.sums = np.zeros((len(self.groups), node_cnt * self.width), complex)
        self.squares = np.zeros(node_cnt)

    def add(
        self, bins: np.ndarray, sample_masks: np.ndarray, residuals: np.ndarray
    ) -> None:
        node_indices = self.place_of.take(_find_leaves(self.level.tree, bins))
        is_selected = node_indices >= 0
        if (sample_idx := self.level.draw) is not None:
            is_selected &= (sample_masks[sample_idx // 8] & (1 << sample_idx % 8)) > 0
        rows = np.flatnonzero(is_selected)
        node_indices = node_indices.take(rows).astype(np.intp)
        row_residuals = residuals.take(rows)
        self.squares += np.bincount(
            node_indices, row_residuals * row_residuals, len(self.squares)
        )
        offsets = node_indices * self.width
        increments = np.ones(len(rows), complex)
        increments.imag = row_residuals
        for (first_feature, *other_features), sums in zip(
            self.groups, self.sums, strict=True
        ):
            joint_bins = bins[first_feature]
            for feature in other_features:
                joint_bins = np.multiply(
                    joint_bins, len(self.level.cells[feature]), dtype=np.uint16
                )
                joint_bins += bins[feature]
            np.add.at(sums, offsets + joint_bins.take(rows), increments)

    def by_cell(self) -> np.ndarray:
        node_cnt = len(self.squares)
        cell_maps = self.level.cells
        histograms = [
            np.zeros((node_cnt, cell_map[-1] + 1), complex) for cell_map in cell_maps
        ]
        for group, sums in zip(self.groups, self.sums, strict=True):
            joint_hist = sums.reshape(node_cnt, -1)[:, : math.prod(group.values())]
            for feature, bin_cnt in group.items():
                joint_hist = joint_hist.reshape(node_cnt, bin_cnt, -1)
                cell_starts = np.unique(cell_maps[feature], return_index=True)[1]
                histograms[feature] = np.add.reduceat(
                    joint_hist.sum(axis=2), cell_starts, axis=1
                )
                joint_hist = joint_hist.sum(axis=1)
        stacked = np.hstack(histograms)
        return np.column_stack([stacked.real, stacked.imag, self.squares])


def _group_features(
    cell_maps: Sequence[np.ndarray], limit: int
) -> list[dict[int, int]]:
    """Group features into `{feature: bin count}` dicts with up to `limit` joint bins each.

    Features with no candidate split are skipped, except the first, which provides the node totals.
    """
    bin_counts = {
        i: len(cell_map)
        for i, cell_map in enumerate(cell_maps)
        if i == 0 or cell_map[-1] > 1
    }
    groups = []
    for feature, bin_cnt in sorted(bin_counts.items(), key=lambda item: -item[1]):
        candidates = (
            group for group in groups if math.prod(group.values()) * bin_cnt <= limit
        )
        if (group := next(candidates, None)) is None:
            groups.append(group := {})
        group[feature] = bin_cnt
    return groups


def _find_leaves(tree: TreeArrays, bins: np.ndarray) -> np.ndarray:
    """Return the leaf node index for each row."""
    row_cnt = bins.shape[1]
    left_offsets = tree["left"] - np.arange(len(tree["left"]))
    # Bins are unsigned, so subtracting 1 wraps the null bin from the lowest value to the highest.
    shift = tree["nulls_right"].astype(bins.dtype)
    last_left = tree["last_left"].astype(bins.dtype) - shift
    nodes = np.zeros(row_cnt, np.uint8)
    for i in np.flatnonzero(
        (left_offsets > 0) & (tree["depth"] < COMPARED_LEVELS)
    ).tolist():
        goes_right = bins[tree["feature"][i]] - shift[i] > last_left[i]
        nodes += (nodes == i).view(np.uint8) * (
            goes_right.view(np.uint8) + np.uint8(left_offsets[i])
        )
    for _ in range(COMPARED_LEVELS, tree["depth"].max()):
        row_bins = bins.take(
            (tree["feature"] * row_cnt).take(nodes) + np.arange(row_cnt)
        )
        nodes = tree["left"].take(nodes) + (
            row_bins - shift.take(nodes) > last_left.take(nodes)
        )
    return nodes
