"""Queries that fit each model on a data directory's ratings and score its requests.

Boosted model queries use the `QUICK` preset unless other `settings` are passed.
"""

from pyspark.sql import DataFrame, SparkSession

from starcast.features.sides import SideTables
from starcast.models.boosting import BoostedModel, prepare_training_data
from starcast.models.neighbours import NeighbourModel
from starcast.models.settings import QUICK, BlendSettings, BoostingSettings
from starcast.models.stumps import StumpModel, screen_features
from starcast.sources.tables import PAIR_KEYS, open_dataset


def train_model_a(
    spark: SparkSession, data_dir: str, settings: BlendSettings = QUICK
) -> DataFrame:
    """Score every request with the boosted model that subsamples rows and features."""
    return _fit_and_predict(spark, data_dir, settings.model_a)


def train_model_b(
    spark: SparkSession, data_dir: str, settings: BlendSettings = QUICK
) -> DataFrame:
    """Score every request with the boosted model trained on all rows and features."""
    return _fit_and_predict(spark, data_dir, settings.model_b)


def best_feature_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the threshold for each feature that best separates low from high ratings."""
    dataset = open_dataset(spark, data_dir)
    return screen_features(SideTables.of(dataset).attach(dataset.ratings))


def boosted_stumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every request with twenty boosted decision stumps using exact splits."""
    dataset = open_dataset(spark, data_dir)
    side_tables = SideTables.of(dataset).computed_once()
    model = StumpModel.fit(prepare_training_data(dataset.ratings, side_tables.attach))
    return model.predict(side_tables.attach(dataset.requests)).select(
        "line_no", *PAIR_KEYS, "prediction"
    )


def business_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each business's twenty nearest neighbours by Pearson correlation over co-raters."""
    return NeighbourModel.fit(open_dataset(spark, data_dir).ratings).neighbours


def item_based_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every request from the user's ratings of similar businesses."""
    dataset = open_dataset(spark, data_dir)
    return NeighbourModel.fit(dataset.ratings).predict(dataset.requests.drop("label"))


def _fit_and_predict(
    spark: SparkSession, data_dir: str, settings: BoostingSettings
) -> DataFrame:
    dataset = open_dataset(spark, data_dir)
    side_tables = SideTables.of(dataset).computed_once()
    model = BoostedModel.fit(
        prepare_training_data(dataset.ratings, side_tables.attach), settings
    )
    scored = model.predict(side_tables.attach(dataset.requests))
    return scored.select("line_no", *PAIR_KEYS, "label", "prediction")
