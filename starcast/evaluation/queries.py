"""Error reports, hyperparameter searches and experiments for a directory of typed tables.

The first group of queries evaluates the profile predictor (a blend of the user's and the business's
average stars), which needs no training. The second group trains boosted models, using the quick
preset unless `settings` is provided.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.evaluation import backtest, importance, reports, validation, weights
from starcast.evaluation.bootstrap import rmse_intervals
from starcast.evaluation.explain import with_shap_values
from starcast.features.sides import FEATURES, SideTables, get_latest_businesses
from starcast.functions.errors import labelled_count
from starcast.models import baselines
from starcast.models.boosting import BoostedModel, prepare_training_data
from starcast.models.neighbours import NeighbourModel
from starcast.models.settings import QUICK, BlendSettings
from starcast.session import run_concurrently
from starcast.sources.tables import BUSINESS_KEYS, open_dataset
from starcast.storage.scratch import create_scratch_folder

MIN_ROUND_LIMIT = 20
LEAKAGE_CUTOFF = date(2024, 7, 1)
BACKTEST_CUTOFFS = (date(2023, 7, 1), date(2024, 1, 1), date(2024, 7, 1))


def label_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether any request has a label, which is required to evaluate a run."""
    requests_df = open_dataset(spark, data_dir).requests
    counts_df = requests_df.agg(F.count("*").alias("request_cnt"), labelled_count())
    return counts_df.withColumn("has_labels", F.col("labelled_cnt") > 0)


def mean_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holdout RMSE and MAE of four mean-rating baselines."""
    dataset = open_dataset(spark, data_dir)
    scored_df = baselines.predict_from_means(dataset.ratings, dataset.labelled_requests)
    report_df = reports.compare_predictors(
        scored_df, {name: name for name in baselines.MEAN_PREDICTORS}
    )
    return report_df.select("predictor", "labelled_cnt", "rmse", "mae")


def blend_predictions(
    spark: SparkSession, data_dir: str, alpha: float = 0.5
) -> DataFrame:
    """Return both profile predictions and their `alpha`-weighted blend for each request."""
    return _predict_from_profiles(spark, data_dir, alpha).drop("label", "segment")


def evaluation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the profile predictor's RMSE and five error bucket counts."""
    return reports.error_summary(_predict_from_profiles(spark, data_dir))


def error_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a five-bucket histogram of the profile predictor's absolute errors."""
    return reports.error_histogram(_predict_from_profiles(spark, data_dir))


def error_by_history_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the profile predictor's errors by user and business rating counts."""
    ratings_df = open_dataset(spark, data_dir).ratings
    return reports.errors_by_history(
        _predict_from_profiles(spark, data_dir), ratings_df
    )


def prediction_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the profile predictor's mean prediction with the mean label per half-star band."""
    return reports.calibration(_predict_from_profiles(spark, data_dir))


def worst_predicted_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 businesses for which the profile predictor has the highest RMSE."""
    return reports.worst_businesses(_predict_from_profiles(spark, data_dir))


def ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return NDCG@5 of the profile predictor's business ranking for each user."""
    return reports.ndcg_per_user(_predict_from_profiles(spark, data_dir))


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the profile predictor's absolute error per cold-start segment."""
    return reports.error_quantiles(_predict_from_profiles(spark, data_dir))


def rmse_confidence_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 95% bootstrap intervals for the RMSE of both profile predictions and their blend."""
    predictors = {"a": "pred_a", "b": "pred_b", "blend": "prediction"}
    return rmse_intervals(_predict_from_profiles(spark, data_dir), predictors)


def blend_weight_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid search the profile predictor's blend weight in 5% steps, returning each RMSE."""
    scored_df = _predict_from_profiles(spark, data_dir)
    return weights.search_weights(scored_df, decimals=reports.RANK_DECIMALS).drop(
        "labelled_cnt"
    )


def blend_weights_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the optimal blend weight of the two profile predictions per cold-start segment."""
    return weights.fit_segment_weights(_predict_from_profiles(spark, data_dir))


def cross_validate_blend(
    spark: SparkSession, data_dir: str, settings: BlendSettings = QUICK
) -> DataFrame:
    """Evaluate the blended model with three-fold cross-validation on the ratings alone."""
    dataset = open_dataset(spark, data_dir)
    return validation.cross_validate(dataset.ratings, SideTables.of(dataset), settings)


def profile_leakage(
    spark: SparkSession,
    data_dir: str,
    settings: BlendSettings = QUICK,
    cutoff: date = LEAKAGE_CUTOFF,
) -> DataFrame:
    """Measure how much of the blend's holdout improvement is due to target leakage in profiles."""
    return backtest.measure_leakage(open_dataset(spark, data_dir), cutoff, settings)


def backtest_blend(
    spark: SparkSession,
    data_dir: str,
    settings: BlendSettings = QUICK,
    cutoffs: Sequence[date] = BACKTEST_CUTOFFS,
) -> DataFrame:
    """Backtest the blend: train on ratings before each cutoff and evaluate on the next period."""
    return backtest.backtest_retraining(
        open_dataset(spark, data_dir), cutoffs, settings
    )


def _predict_from_profiles(
    spark: SparkSession, data_dir: str, alpha: float = 0.5
) -> DataFrame:
    dataset = open_dataset(spark, data_dir)
    return baselines.ProfileModel.of(dataset, alpha).predict(dataset.requests)
