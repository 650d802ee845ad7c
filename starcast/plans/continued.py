"""Incremental training that extends a saved model with new ratings without rereading old ones."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.features.sides import SideTables
from starcast.models.baselines import NEUTRAL_STARS
from starcast.models.boosting import prepare_training_data
from starcast.models.settings import BoostingSettings
from starcast.models.staged import StagedModel
from starcast.session import create_local_df
from starcast.storage.outputs import require_empty

log = logging.getLogger(__name__)


def train_stage(
    ratings_df: DataFrame,
    side_tables: SideTables,
    holdout_df: DataFrame,
    settings: BoostingSettings,
    model_dir: str,
    start_from: str | None = None,
) -> DataFrame:
    """Continue training the `start_from` model on `ratings_df`, saving all stages to `model_dir`.

    Without `start_from`, the model starts at the mean rating, or at `NEUTRAL_STARS` if there is
    none. No rounds are added if `ratings_df` is empty. Returns the RMSE on the ratings and on the
    `holdout_df` features before training and after each new round, or null for an empty dataset.
    """
    spark = ratings_df.sparkSession
    require_empty(spark, model_dir)
    train_cnt, mean = ratings_df.agg(F.count("*"), F.avg("label")).first()
    if start_from:
        base_model = StagedModel.load(spark, start_from)
    else:
        base_model = StagedModel(NEUTRAL_STARS if mean is None else mean)
    log.info(
        "Adding %s on %d ratings to %s", settings, train_cnt, start_from or "the mean"
    )
    training_df = (
        prepare_training_data(ratings_df, side_tables.attach)
        if train_cnt
        else holdout_df.limit(0)
    )
    model = base_model.extended(training_df, settings) if train_cnt else base_model
    model.save(spark, model_dir)

    counts = train_cnt, holdout_df.count()
    curves = zip(
        model.rmse_from(base_model, training_df),
        model.rmse_from(base_model, holdout_df),
        strict=True,
    )
    return create_local_df(
        spark,
        [(round_cnt, *counts, *errors) for round_cnt, errors in enumerate(curves)],
        "round_cnt int, train_cnt bigint, labelled_cnt bigint, train_rmse double,"
        " valid_rmse double",
    )
