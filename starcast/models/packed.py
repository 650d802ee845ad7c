"""Gradient boosting for datasets too large for MLlib's trainer, which caches objects per row.

Each tree level is one Spark aggregation over the packed rows (see `histograms`). Models trained on
the same data share both the packed rows and these passes. Thresholds, rows and features are sampled
as in MLlib, so the trees match MLlib's except where floating-point error breaks a tie between
equally good splits. The results are MLlib models.
"""

import json
import math
from collections.abc import Callable, Generator, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise, repeat
from threading import BoundedSemaphore
from typing import NamedTuple

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.features.encoding import FeatureSlot, slots
from starcast.models import histograms
from starcast.models.settings import BoostingSettings
from starcast.session import map_concurrently, create_local_df, get_balanced_task_count
from starcast.storage import files
from starcast.storage.scratch import create_scratch_folder

ROWS_PER_TASK = 4_000_000
MIN_QUANTILE_ROWS = 10_000
# Relative differences below this are treated as floating-point error.
TOLERANCE = 1e-10
# Each model in a pass adds eight bytes to every cached row.
MODELS_PER_PASS = 3
# Two concurrent fits saturate the executors. More would only increase cache usage.
_FIT_SEMAPHORE = BoundedSemaphore(2)
_NODE_SCHEMA = (
    "treeID int, nodeData struct<id: int, prediction: double, impurity: double,"
    " impurityStats: array<double>, rawCount: bigint, gain: double, leftChild: int,"
    " rightChild: int,"
    " split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>,"
    " numCategories: int>>"
)


class FitSpec(NamedTuple):
    """The settings and feature names of a model to fit."""

    settings: BoostingSettings
    features: Sequence[str]


class _Split(NamedTuple):
    slot: int
    feature: int
    threshold: float
    nulls_right: bool


class _Round(NamedTuple):
    fit: FitSpec
    seed: int
    rate: float
    draw: int | None
    splits: Sequence[_Split]


@dataclass
class _Node:
    rows: float
    total: float
    squares: float = math.nan
    gain: float = -1.0
    split: _Split | None = None
    left: int = -1

    @property
    def value(self) -> float:
        return self.total / max(self.rows, 1)

    @property
    def spread(self) -> float:
        return self.squares - self.total * self.value


def fit_packed(
    training: DataFrame,
    row_cnt: int,
    specs: Sequence[FitSpec],
    separate_rounds: bool = False,
) -> list[GBTRegressionModel]:
    """Fit one model per spec on all `row_cnt` rows.

    By default, a model's trees share candidate thresholds and its first tree has no shrinkage. With
    `separate_rounds`, each round is treated as a separate fit, with shrinkage and its own seed.
    """
    spark = training.sparkSession
    features = list(dict.fromkeys(name for spec in specs for name in spec.features))
    with _FIT_SEMAPHORE:
        plans, sample_masks = _plan_rounds(
            training, row_cnt, specs, features, separate_rounds
        )
        splits = {
            split
            for plan in plans
            for round_plan in plan
            for split in round_plan.splits
        }
        edges = _get_bin_edges(list(splits), len(features))
        task_cnt = get_balanced_task_count(spark, row_cnt, ROWS_PER_TASK)
        packed_rdd = histograms.pack(
            training, dict(zip(features, edges, strict=True)), sample_masks, task_cnt
        )
        packed_rdd.persist(StorageLevel.MEMORY_AND_DISK_DESER)
        try:
            ensembles = []
            while batch := plans[len(ensembles) : len(ensembles) + MODELS_PER_PASS]:
                is_last = len(ensembles) + len(batch) == len(plans)
                ensembles += _boost(spark, packed_rdd, edges, batch, release=is_last)
        finally:
            packed_rdd.unpersist()

    def build_model(model_idx: int) -> GBTRegressionModel:
        tree_weights = [round_plan.rate for round_plan in plans[model_idx]]
        return _to_mllib_model(
            spark,
            ensembles[model_idx],
            tree_weights,
            len(slots(specs[model_idx].features)),
        )

    return map_concurrently(spark, build_model, range(len(specs)))


def _plan_rounds(
    training: DataFrame,
    row_cnt: int,
    specs: Sequence[FitSpec],
    features: Sequence[str],
    separate_rounds: bool,
) -> tuple[list[list[_Round]], list[Column]]:
    """Return each model's boosting rounds and the deduplicated row sampling masks they use."""

    def get_sample_keys(settings: BoostingSettings) -> list[tuple[int, int]]:
        seed_offsets = range(settings.rounds if separate_rounds else 1)
        return [(settings.max_bins, settings.seed + offset) for offset in seed_offsets]

    sample_keys = list(
        {sample_key for spec in specs for sample_key in get_sample_keys(spec.settings)}
    )
    sample_thresholds = map_concurrently(
        training.sparkSession,
        lambda sample_key: _candidate_thresholds(
            training, row_cnt, features, *sample_key
        ),
        sample_keys,
    )
    thresholds = dict(zip(sample_keys, sample_thresholds, strict=True))
    mask_indices = {}

    def build_splits(spec: FitSpec, sample_key: tuple[int, int]) -> list[_Split]:
        return [
            _Split(
                slot_idx,
                features.index(slot.feature),
                threshold,
                slot.when_null > threshold,
            )
            for slot_idx, slot in enumerate(slots(spec.features))
            for threshold in thresholds[sample_key][slot]
        ]

    def generate_rounds(spec: FitSpec) -> Iterator[_Round]:
        settings = spec.settings
        candidate_splits = [
            build_splits(spec, sample_key) for sample_key in get_sample_keys(settings)
        ]
        for round_idx in range(settings.rounds):
            seed = settings.seed + round_idx
            fraction = settings.row_share
            rate = settings.learning_rate if round_idx or separate_rounds else 1
            mask_idx = (
                mask_indices.setdefault((seed, fraction), len(mask_indices))
                if fraction < 1
                else None
            )
            yield _Round(
                spec,
                seed,
                rate,
                mask_idx,
                candidate_splits[round_idx if separate_rounds else 0],
            )

    plans = [list(generate_rounds(spec)) for spec in specs]
    return plans, [F.rand(seed + 1) < fraction for seed, fraction in mask_indices]


def _boost(
    spark: SparkSession,
    packed_rdd: RDD,
    edges: Sequence[np.ndarray],
    plans: Sequence[list[_Round]],
    release: bool,
) -> list[list[list[_Node]]]:
    """Train several models round by round in shared passes and return their trees.

    Each round's blocks are unpersisted as soon as the next round's are cached. `packed_rdd` is
    unpersisted only if `release` is set.
    """
    ensembles = [[] for _ in plans]
    cached_rdds = [packed_rdd] if release else []
    blocks = histograms.init_residuals(packed_rdd, range(len(plans)))

    def compute_node_sums(
        levels: Mapping[int, histograms.TreeLevel],
    ) -> dict[int, np.ndarray]:
        sums = histograms.node_sums(blocks, levels)
        if len(cached_rdds) > 1:
            cached_rdds.pop(0).unpersist()
        return sums

    try:
        for round_idx in range(max(map(len, plans))):
            active_rounds = {
                model_idx: plan[round_idx]
                for model_idx, plan in enumerate(plans)
                if round_idx < len(plan)
            }
            if round_idx:
                previous_trees = {
                    model_idx: (
                        _to_tree_arrays(ensembles[model_idx][-1], edges),
                        plans[model_idx][round_idx - 1].rate,
                    )
                    for model_idx in active_rounds
                }
                blocks = histograms.update_residuals(blocks, previous_trees)
                cached_rdds.append(blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER))
                intervals = (
                    round_plan.fit.settings.checkpoint_interval
                    for round_plan in active_rounds.values()
                )
                if any(
                    interval > 0 and round_idx % interval == 0 for interval in intervals
                ):
                    blocks.checkpoint()
            builders = {
                model_idx: _grow_tree(spark, edges, round_plan)
                for model_idx, round_plan in active_rounds.items()
            }
            for model_idx, tree in _grow_trees(compute_node_sums, builders).items():
                ensembles[model_idx].append(tree)
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()
    return ensembles


def _grow_trees(
    compute_node_sums: Callable, builders: Mapping[int, Generator]
) -> dict[int, list[_Node]]:
    """Grow one tree per model, sharing a single pass per level among all unfinished trees."""
    levels = {model_idx: next(builder) for model_idx, builder in builders.items()}
    trees = {}
    while levels:
        for model_idx, sums in compute_node_sums(levels).items():
            try:
                levels[model_idx] = builders[model_idx].send(sums)
            except StopIteration as stop:
                trees[model_idx] = stop.value
                del levels[model_idx]
    return trees


def _create_rng(spark: SparkSession, seed: int):
    return spark._jvm.org.apache.spark.util.random.XORShiftRandom(seed)


def _candidate_thresholds(
    training: DataFrame, row_cnt: int, features: Sequence[str], max_bins: int, seed: int
) -> dict[FeatureSlot, list[float]]:
    """Compute candidate thresholds from quantiles of the same bounded sample that MLlib uses."""
    spark = training.sparkSession
    feature_slots = slots(features)
    bin_cnt = min(max_bins, row_cnt)
    feature_df = training.select(*features)
    fraction = min(max(bin_cnt**2, MIN_QUANTILE_ROWS) / row_cnt, 1.0)
    if fraction < 1:
        sampled_rdd = feature_df._jdf.javaRDD().sample(
            False, fraction, _create_rng(spark, seed).nextInt()
        )
        feature_df = DataFrame(
            spark._jsparkSession.createDataFrame(sampled_rdd, feature_df._jdf.schema()),
            spark,
        )
    slot_values = feature_df.select(
        *(slot.value().alias(f"slot_{i}") for i, slot in enumerate(feature_slots))
    )
    return {
        slot: _quantile_thresholds(column.to_numpy(), fraction * row_cnt, bin_cnt)
        for slot, column in zip(
            feature_slots, slot_values.toArrow().columns, strict=True
        )
    }


def _quantile_thresholds(
    values: np.ndarray, expected_cnt: float, bin_cnt: int
) -> list[float]:
    """Return midpoints between equal-frequency bins, padding with zeros up to `expected_cnt`."""
    distinct, counts = np.unique(values[values != 0], return_counts=True)
    value_counts = dict(zip(distinct.tolist(), counts.tolist(), strict=True))
    if (zero_cnt := expected_cnt - counts.sum()) > TOLERANCE * expected_cnt:
        value_counts[0.0] = zero_cnt
    thresholds = []
    running_cnt = 0
    target = expected_cnt / bin_cnt
    for (low, count), (high, next_cnt) in pairwise(sorted(value_counts.items())):
        running_cnt += count
        if len(value_counts) <= bin_cnt or abs(running_cnt - target) < abs(
            running_cnt + next_cnt - target
        ):
            thresholds.append((low + high) / 2)
            target += expected_cnt / bin_cnt
    return thresholds


def _get_bin_edges(splits: Sequence[_Split], feature_cnt: int) -> list[np.ndarray]:
    """Return the sorted, distinct thresholds of each feature."""
    return [
        np.unique([s.threshold for s in splits if s.feature == i])
        for i in range(feature_cnt)
    ]


def _sample_feature_subsets(
    spark: SparkSession, slot_cnt: int, fraction: float, seed: int
) -> Iterator[np.ndarray]:
    """Yield, per node, each slot's position in a reservoir sample, or infinity if not sampled."""
    sample_size = math.ceil(fraction * slot_cnt)
    if sample_size == slot_cnt:
        yield from repeat(np.arange(slot_cnt))
    seed_rng = spark._jvm.java.util.Random(seed)
    rng = _create_rng(spark, seed)
    while True:
        rng.setSeed(seed_rng.nextLong())
        reservoir = list(range(sample_size))
        ranks = np.full(slot_cnt, np.inf)
        for slot in range(sample_size, slot_cnt):
            if (position := int(rng.nextDouble() * (slot + 1))) < sample_size:
                reservoir[position] = slot
        ranks[reservoir] = np.arange(sample_size)
        yield ranks


def _map_bins_to_cells(
    edges: Sequence[np.ndarray], splits: Sequence[_Split]
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return each feature's bin-to-cell mapping and a cell-by-split mask of cells that go left."""
    split_edges = _get_bin_edges(splits, len(edges))
    offsets = np.cumsum([0, *(len(used_edges) + 2 for used_edges in split_edges)])
    goes_left = np.zeros((offsets[-1], len(splits)))
    for column, split in zip(goes_left.T, splits, strict=True):
        start = offsets[split.feature]
        edge_idx = np.searchsorted(split_edges[split.feature], split.threshold)
        column[start + split.nulls_right : start + edge_idx + 2] = 1
    edge_pairs = zip(split_edges, edges, strict=True)
    cells = [
        np.r_[0, np.searchsorted(used_edges, all_edges) + 1, len(used_edges) + 1]
        for used_edges, all_edges in edge_pairs
    ]
    return cells, goes_left


def _grow_tree(
    spark: SparkSession, edges: Sequence[np.ndarray], planned: _Round
) -> Generator[histograms.TreeLevel, np.ndarray, list[_Node]]:
    """Grow one tree, yielding each level and receiving its histograms through `send`.

    Only the smaller sibling is aggregated; the larger is derived by histogram subtraction.
    """
    (settings, features), splits = planned.fit, planned.splits
    feature_subsets = _sample_feature_subsets(
        spark, len(slots(features)), settings.feature_share, planned.seed
    )
    cells, goes_left = _map_bins_to_cells(edges, splits)
    cell_cnt = len(goes_left)
    split_slots = np.array([split.slot for split in splits], int)
    sums = yield histograms.TreeLevel(
        _to_tree_arrays([_Node(0, 0)], edges), [0], cells, planned.draw
    )
    nodes = [_Node(*sums[0, :-1].reshape(2, -1)[:, : cells[0][-1] + 1].sum(axis=1))]
    level = [0]
    for depth in range(1, settings.max_depth + 1):
        left_stats = sums[:, :cell_cnt] @ goes_left, sums[:, cell_cnt:-1] @ goes_left
        parent_sums = {}
        for node_idx, node_sums, left_counts, left_totals in zip(
            level, sums, *left_stats, strict=True
        ):
            node = nodes[node_idx]
            node.squares = node_sums[-1]
            if node.spread <= TOLERANCE * node.squares:
                continue
            ranks = next(feature_subsets)[split_slots]
            right_counts = node.rows - left_counts
            is_valid = np.isfinite(ranks) & (
                np.minimum(left_counts, right_counts) >= settings.min_leaf_rows
            )
            gains = (
                is_valid
                * (left_totals - left_counts * node.value) ** 2
                / np.maximum(left_counts * right_counts, 1)
            )
            if gains.max(initial=0) <= TOLERANCE**2 * node.squares / node.rows:
                continue
            best_idx = np.where(
                gains >= (1 - TOLERANCE) * gains.max(), ranks, np.inf
            ).argmin()
            node.gain, node.split, node.left = (
                gains[best_idx],
                splits[best_idx],
                len(nodes),
            )
            parent_sums[node.left] = node_sums
            nodes.append(_Node(left_counts[best_idx], left_totals[best_idx]))
            nodes.append(
                _Node(right_counts[best_idx], node.total - left_totals[best_idx])
            )
        if not parent_sums or depth == settings.max_depth:
            break
        siblings = [
            sorted((left, left + 1), key=lambda i: nodes[i].rows)
            for left in parent_sums
        ]
        smaller, larger = map(list, zip(*siblings, strict=True))
        smaller_sums = yield histograms.TreeLevel(
            _to_tree_arrays(nodes, edges), smaller, cells, planned.draw
        )
        child_sums = np.concatenate(
            [smaller_sums, np.stack(list(parent_sums.values())) - smaller_sums]
        )
        order = np.argsort(smaller + larger)[::-1]
        level = np.take(smaller + larger, order)
        sums = child_sums[order]
    return nodes


def _to_tree_arrays(
    nodes: Sequence[_Node], edges: Sequence[np.ndarray]
) -> histograms.TreeArrays:
    depths, rows = [0] * len(nodes), []
    for node_idx, node in enumerate(nodes):
        if split := node.split:
            depths[node.left] = depths[node.left + 1] = depths[node_idx] + 1
            last_left_bin = edges[split.feature].searchsorted(split.threshold) + 1
            rows.append(
                (split.feature, last_left_bin, split.nulls_right, node.left, node.value)
            )
        else:
            rows.append((0, -1, False, node_idx, node.value))
    names = ("feature", "last_left", "nulls_right", "left", "value")
    columns = map(np.array, zip(*rows, strict=True))
    return {**dict(zip(names, columns, strict=True)), "depth": np.array(depths)}


def _to_mllib_model(
    spark: SparkSession,
    trees: Sequence[list[_Node]],
    tree_weights: Sequence[float],
    slot_cnt: int,
) -> GBTRegressionModel:
    """Write the trees in MLlib's persistence format and load them as a model."""

    def build_metadata(class_name: str, **fields: int) -> str:
        identifiers = {
            "class": f"org.apache.spark.ml.regression.{class_name}",
            "uid": files.unique_name(class_name),
        }
        defaults = {
            "timestamp": 0,
            "paramMap": {"impurity": "variance"},
            "defaultParamMap": {},
        }
        return json.dumps(
            {**identifiers, "sparkVersion": spark.version, **defaults, **fields}
        )

    model_dir = create_scratch_folder(spark, "trees")
    model_metadata = build_metadata(
        "GBTRegressionModel", numFeatures=slot_cnt, numTrees=len(trees)
    )
    tree_metadata = [
        (i, build_metadata("DecisionTreeRegressionModel"), float(w))
        for i, w in enumerate(tree_weights)
    ]
    node_rows = [
        (tree_id, row)
        for tree_id, tree in enumerate(trees)
        for row in _serialize_subtree(tree)
    ]
    for subdir, file_format, rows, schema in (
        ("metadata", "text", [(model_metadata,)], "value string"),
        ("treesMetadata", "parquet", tree_metadata, "_1 int, _2 string, _3 double"),
        ("data", "parquet", node_rows, _NODE_SCHEMA),
    ):
        create_local_df(spark, rows, schema).coalesce(1).write.save(
            files.join(model_dir, subdir), file_format
        )
    return GBTRegressionModel.read().session(spark).load(model_dir)


def _serialize_subtree(
    tree: Sequence[_Node], node_idx: int = 0, preorder_id: int = 0
) -> list[dict]:
    """Serialize a subtree to MLlib node rows in preorder.

    The sum of squares is never computed for the deepest leaves and remains NaN.
    """
    node = tree[node_idx]
    left = _serialize_subtree(tree, node.left, preorder_id + 1) if node.split else []
    right = (
        _serialize_subtree(tree, node.left + 1, preorder_id + 1 + len(left))
        if node.split
        else []
    )
    node_data = {
        "id": preorder_id,
        "prediction": node.value,
        "impurity": node.spread / max(node.rows, 1),
        "impurityStats": [node.rows, node.total, node.squares],
        "rawCount": int(node.rows),
        "gain": node.gain,
        "leftChild": left[0]["id"] if left else -1,
        "rightChild": right[0]["id"] if right else -1,
        "split": {
            "featureIndex": node.split.slot if node.split else -1,
            "leftCategoriesOrThreshold": [node.split.threshold] if node.split else [],
            "numCategories": -1,
        },
    }
    return [node_data, *left, *right]
