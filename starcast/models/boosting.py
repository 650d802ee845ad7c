"""Distributed training, scoring and persistence of a gradient-boosted tree regressor."""

import logging
import math
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial

import pandas as pd
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.features.encoding import encoded_vector
from starcast.features.sides import FEATURES
from starcast.models.packed import FitSpec, fit_packed
from starcast.models.settings import BoostingSettings
from starcast.operators.lookup import SALT, plan_salting
from starcast.session import run_concurrently
from starcast.sources.tables import PAIR_KEYS
from starcast.storage import files
from starcast.storage.scratch import (
    checkpoint,
    create_scratch_folder,
    ensure_checkpoint_folder,
)

log = logging.getLogger(__name__)

MANIFEST = "model.json"
TREES = "trees"
ROWS_PER_TASK_SETTING = "spark.starcast.training.rowsPerTask"
MAX_ROWS_PER_TASK = 2_000_000
# MLlib starts faster, but each fit caches several objects per row, so larger datasets are packed.
MAX_UNPACKED_ROWS = 1_000_000
# About 250 MB as arrays; the default settings produce at most 2.7 million nodes.
MAX_BROADCAST_NODES = 5_000_000
_VECTOR = "_vector"
_OUTPUT = "_output"


def prepare_training_data(
    ratings: DataFrame,
    add_features: Callable[[DataFrame], DataFrame] = lambda df: df,
    rows_per_task: int | None = None,
) -> DataFrame:
    """Add features to the ratings, then repartition, sort and checkpoint for reuse across fits.

    Training samples rows by position and zips the results of separate passes, so partitioning and
    sort order are derived from the data. This makes sampling reproducible on any cluster and keeps
    rows aligned when a partition is reread after executor loss. Only duplicates of a hot pair are
    salted by `line_no`. `add_features` must preserve its input columns.
    """
    row_cnt = ratings.count()
    if row_cnt == 0:
        raise ValueError("There are no ratings to train on.")
    num_partitions = get_training_task_count(
        ratings.sparkSession, row_cnt, rows_per_task
    )
    (salting,) = plan_salting(ratings, PAIR_KEYS, partitions=num_partitions)
    # Compute the partition key up front so each ID column can be pruned after its last join.
    keyed_df = salting.scatter(ratings, "line_no").withColumn(
        "place", F.xxhash64(*salting.join_keys)
    )
    partitioned_df = (
        add_features(keyed_df.drop(SALT))
        .drop("line_no", *PAIR_KEYS)
        .repartition(num_partitions, "place")
    )
    return checkpoint(
        partitioned_df.sortWithinPartitions("place", "label").drop("place")
    )


def get_training_task_count(
    spark: SparkSession, row_cnt: int, rows_per_task: int | None = None
) -> int:
    """Return the task count for a fit, from `rows_per_task` or else `ROWS_PER_TASK_SETTING`.

    At each tree level, every task scans its rows and sends a histogram. If neither value is set,
    rows per task scale with the square root of the row count to balance scan and network cost, up
    to `MAX_ROWS_PER_TASK`: 8 tasks for 250,000 ratings, 500 for a billion, and linear beyond that.
    """
    default_task_rows = min(64 * math.sqrt(row_cnt), MAX_ROWS_PER_TASK)
    task_rows = (
        rows_per_task
        or spark.conf.get(ROWS_PER_TASK_SETTING, None)
        or default_task_rows
    )
    return math.ceil(row_cnt / float(task_rows))


def needs_packing(row_cnt: int) -> bool:
    """Return whether the dataset is large enough to train on packed blocks (see `packed`)."""
    return row_cnt > MAX_UNPACKED_ROWS


@dataclass(frozen=True)
class BoostedModel:
    """A fitted tree ensemble with its input features and training settings."""

    trees: GBTRegressionModel
    features: tuple[str, ...]
    settings: BoostingSettings

    @classmethod
    def fit(
        cls,
        training: DataFrame,
        settings: BoostingSettings,
        features: Sequence[str] = FEATURES,
        row_cnt: int | None = None,
    ) -> "BoostedModel":
        """Fit on the output of `prepare_training_data`, including rows with null features."""
        return cls.fit_many(training, [FitSpec(settings, features)], row_cnt)[0]

    @classmethod
    def fit_many(
        cls, training: DataFrame, specs: Sequence[FitSpec], row_cnt: int | None = None
    ) -> list["BoostedModel"]:
        """Fit one model per spec on the same data. Triggers a count unless `row_cnt` is given."""
        spark = training.sparkSession
        regressors = [_build_regressor(spec.settings) for spec in specs]
        for settings, features in specs:
            log.info("Fitting %s to %d features", settings, len(features))
        # Without a checkpoint directory, the RDD lineage would grow with every tree.
        ensure_checkpoint_folder(spark)
        if specs and needs_packing(row_cnt := row_cnt or training.count()):
            fitted = fit_packed(training, row_cnt, specs)
            for regressor, trees in zip(regressors, fitted, strict=True):
                regressor._copyValues(trees)._transfer_params_to_java()
        else:
            inputs = (_assemble_vectors(training, spec.features) for spec in specs)
            jobs = (
                partial(regressor.fit, df)
                for regressor, df in zip(regressors, inputs, strict=True)
            )
            fitted = run_concurrently(spark, *jobs)
        return [
            cls(trees, tuple(spec.features), spec.settings)
            for trees, spec in zip(fitted, specs, strict=True)
        ]

    @classmethod
    def fit_shrunk(
        cls, training: DataFrame, row_cnt: int, settings: BoostingSettings
    ) -> "BoostedModel":
        """Fit rounds separately with consecutive seeds, applying shrinkage to the first tree too."""
        spark = training.sparkSession
        if settings.rounds == 1:
            fitted = cls.fit(training, settings)
        else:
            ensure_checkpoint_folder(spark)
            specs = [FitSpec(settings, FEATURES)]
            (trees,) = fit_packed(training, row_cnt, specs, separate_rounds=True)
            fitted = cls(trees, FEATURES, settings)
        return cls.summed(spark, [fitted], settings.learning_rate)

    def predict(self, df: DataFrame, output_col: str = "prediction") -> DataFrame:
        """Add a prediction column to a DataFrame that contains the model's features."""
        scored_df = self.trees.transform(
            df.withColumn(_VECTOR, encoded_vector(self.features))
        )
        return scored_df.drop(_VECTOR).withColumnRenamed(_OUTPUT, output_col)

    def rmse_by_round(self, labelled_df: DataFrame) -> list[float]:
        """Return the RMSE after each boosting round, computed in a single pass over the data."""
        losses = self.trees.evaluateEachIteration(
            _assemble_vectors(labelled_df, self.features), "squared"
        )
        return [math.sqrt(loss) for loss in losses]

    def first_rounds(self, spark: SparkSession, rounds: int) -> "BoostedModel":
        """Return the model truncated to its first `rounds` trees."""
        java_model = self.trees._java_obj
        return self._with_trees(
            spark, java_model.trees()[:rounds], java_model.treeWeights()[:rounds]
        )

    @staticmethod
    def summed(
        spark: SparkSession, models: Sequence["BoostedModel"], rate: float
    ) -> "BoostedModel":
        """Combine the trees of several models into one ensemble, weighting each tree by `rate`."""
        trees = [tree for model in models for tree in model.trees._java_obj.trees()]
        base_model = replace(
            models[0], settings=replace(models[0].settings, learning_rate=rate)
        )
        return base_model._with_trees(spark, trees, [float(rate)] * len(trees))

    def nodes(self, spark: SparkSession, bounded: bool = True) -> pd.DataFrame:
        """Return MLlib's saved node table, sorted by tree and in preorder within each tree.

        Columns are `tree, node, left, right, slot, threshold`, `rows` (the node's training row
        count) and `value` (its prediction times the tree weight). Leaves have -1 for children and
        slot. If `bounded`, raise ValueError when the model exceeds `MAX_BROADCAST_NODES`.
        """
        if bounded and self.trees.totalNumNodes > MAX_BROADCAST_NODES:
            raise ValueError(
                f"A model of over {MAX_BROADCAST_NODES:,} nodes is too large to share."
            )
        folder = files.join(create_scratch_folder(spark, "nodes"), TREES)
        self.trees.write().session(spark).save(folder)
        nodes_df = spark.read.parquet(files.join(folder, "data")).selectExpr(
            "treeID AS tree",
            "nodeData.id AS node",
            "nodeData.leftChild AS left",
            "nodeData.rightChild AS right",
            "nodeData.split.featureIndex AS slot",
            "get(nodeData.split.leftCategoriesOrThreshold, 0) AS threshold",
            "nodeData.impurityStats[0] AS rows",
            "nodeData.prediction AS value",
        )
        nodes = (
            nodes_df.toArrow()
            .to_pandas()
            .sort_values(["tree", "node"], ignore_index=True)
        )
        return nodes.assign(
            value=nodes.value * nodes.tree.map(pd.Series(self.trees.treeWeights))
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the trees and manifest to `folder`, which must not already contain a model."""
        self.trees.write().session(spark).save(files.join(folder, TREES))
        manifest = {"features": self.features, "settings": asdict(self.settings)}
        files.publish_json(spark, folder, MANIFEST, manifest)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "BoostedModel":
        """Load a model written by `save`."""
        manifest = files.read_json(spark, files.join(folder, MANIFEST))
        trees = GBTRegressionModel.read().session(spark).load(files.join(folder, TREES))
        return cls(
            trees, tuple(manifest["features"]), BoostingSettings(**manifest["settings"])
        )

    def _with_trees(
        self, spark: SparkSession, trees: Sequence, weights: Sequence[float]
    ) -> "BoostedModel":
        # Only the JVM class has a constructor that takes trees.
        package = spark._jvm.org.apache.spark.ml.regression
        gateway = spark.sparkContext._gateway
        java_trees = gateway.new_array(package.DecisionTreeRegressionModel, len(trees))
        java_weights = gateway.new_array(gateway.jvm.double, len(trees))
        for i, (tree, weight) in enumerate(zip(trees, weights, strict=True)):
            java_trees[i], java_weights[i] = tree, weight
        model = GBTRegressionModel(
            package.GBTRegressionModel(self.trees.uid, java_trees, java_weights)
        )
        model = model.setFeaturesCol(_VECTOR).setPredictionCol(_OUTPUT)
        return BoostedModel(
            model, self.features, replace(self.settings, rounds=len(trees))
        )


def _build_regressor(settings: BoostingSettings) -> GBTRegressor:
    return GBTRegressor(
        featuresCol=_VECTOR,
        predictionCol=_OUTPUT,
        lossType="squared",
        maxIter=settings.rounds,
        maxDepth=settings.max_depth,
        # Halve the learning rate because MLlib fits each tree to twice the residual.
        stepSize=settings.learning_rate / 2,
        minInstancesPerNode=settings.min_leaf_rows,
        subsamplingRate=settings.row_share,
        featureSubsetStrategy=str(float(settings.feature_share)),
        maxBins=settings.max_bins,
        seed=settings.seed,
        cacheNodeIds=settings.cache_node_ids,
        maxMemoryInMB=settings.histogram_mb,
        checkpointInterval=settings.checkpoint_interval,
    )


def _assemble_vectors(labelled_df: DataFrame, features: Sequence[str]) -> DataFrame:
    return labelled_df.select("label", encoded_vector(features).alias(_VECTOR))
