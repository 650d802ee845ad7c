"""Holdout validation and cross-validation of the blended model."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.evaluation.holdout import Holdout
from starcast.evaluation.reports import compare_predictors
from starcast.features.sides import SideTables
from starcast.functions import errors
from starcast.models.baselines import mean_label
from starcast.models.blended import BlendedModel
from starcast.models.boosting import prepare_training_data
from starcast.models.settings import BlendSettings
from starcast.session import map_concurrently, create_local_df
from starcast.sources.tables import PAIR_KEYS


def validate_blend(holdout: Holdout, settings: BlendSettings) -> DataFrame:
    """Return holdout errors for models `a` and `b`, their `blend` and the `mean` baseline."""
    model = BlendedModel.fit(holdout.training, settings, holdout.train_cnt)
    scored = model.predict(holdout.held_out)
    mean = F.lit(mean_label(holdout.training))
    predictors = {"a": "pred_a", "b": "pred_b", "blend": "prediction", "mean": mean}
    report = compare_predictors(scored, predictors)
    return report.drop("mae").withColumnRenamed("predictor", "model_name")


def fold_number(fold_cnt: int) -> Column:
    """Assign a fold from the MD5 of the pair's ids, so duplicates cannot leak across folds."""
    digest = F.md5(F.concat_ws(",", *PAIR_KEYS))
    return (F.conv(F.left(digest, F.lit(8)), 16, 10).cast("bigint") % fold_cnt).cast(
        "int"
    )


def cross_validate(
    ratings: DataFrame,
    side_tables: SideTables,
    settings: BlendSettings,
    fold_cnt: int = 3,
) -> DataFrame:
    """Return each fold's RMSE for the blend and the mean baseline, both fitted on the other folds.

    Both metrics are null if a single fold contains every rating.
    """
    spark = ratings.sparkSession
    features = prepare_training_data(
        ratings.withColumn("fold_no", fold_number(fold_cnt)), side_tables.attach
    )
    aggregates = F.count("*").alias("size"), F.sum("label").alias("total")
    folds = features.groupBy("fold_no").agg(*aggregates).collect()
    fold_sizes = {fold.fold_no: fold.size for fold in folds}

    def evaluate_fold(fold_no: int) -> tuple:
        train_cnt = sum(fold_sizes.values()) - fold_sizes[fold_no]
        counts = fold_no, train_cnt, fold_sizes[fold_no]
        if len(fold_sizes) == 1:
            return *counts, None, None
        in_fold = F.col("fold_no") == fold_no
        model = BlendedModel.fit(features.filter(~in_fold), settings, train_cnt)
        mean = (
            math.fsum(fold.total for fold in folds if fold.fold_no != fold_no)
            / train_cnt
        )
        scored = model.predict(features.filter(in_fold))
        return *counts, *scored.agg(errors.rmse(F.lit(mean)), errors.rmse()).first()

    return create_local_df(
        spark,
        map_concurrently(spark, evaluate_fold, sorted(fold_sizes)),
        "fold_no int, train_cnt bigint, test_cnt bigint, baseline_rmse double, blend_rmse double",
    )
