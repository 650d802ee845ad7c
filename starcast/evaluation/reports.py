"""Error reports for scored pairs: rows with a `prediction` and a nullable `label`."""

from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.features.distributions import QUANTILE_ACCURACY
from starcast.functions import errors
from starcast.operators.lookup import lookup
from starcast.operators.ranking import top_overall, top_per_group
from starcast.operators.stacking import stack_aggregates, stack_tables
from starcast.sources.tables import BUSINESS_KEYS, USER_KEYS
from starcast.storage.scratch import checkpoint

# Inclusive lower bound of each history band, in number of training ratings.
HISTORY_BANDS = (1, 5, 20, 100)
ERROR_PERCENTILES = (50, 75, 90, 95, 99)
# Round errors before ranking so that floating-point summation order does not affect the ranks.
RANK_DECIMALS = 9


def error_summary(scored_df: DataFrame) -> DataFrame:
    """Return one row with total and labelled pair counts, RMSE and error bucket counts."""
    return scored_df.agg(
        F.count("*").alias("request_cnt"),
        errors.labelled_count(),
        errors.rmse().alias("rmse"),
        *errors.bucket_counts(),
    )


def format_error_summary(summary: Mapping[str, float]) -> str:
    """Format the `error_summary` row as human-readable text."""
    if summary["labelled_cnt"] == 0:
        return f"Scored {summary['request_cnt']} pairs; none has a label to measure against."
    buckets = zip(errors.ERROR_BUCKETS, errors.BUCKET_COLUMNS, strict=True)
    return "\n".join(
        [
            f"Scored {summary['request_cnt']} pairs, {summary['labelled_cnt']} with a label.",
            f"RMSE: {summary['rmse']:.5f}",
            "Error distribution:",
            *(f"  {label}: {summary[column]}" for label, column in buckets),
        ]
    )


def error_histogram(scored_df: DataFrame) -> DataFrame:
    """Return the count and fraction of labelled pairs per error bucket, including empty buckets."""
    labelled_cnt = F.count("label")
    buckets = {
        label: [
            count.alias("error_cnt"),
            F.try_divide(count, labelled_cnt).alias("error_share"),
        ]
        for label, count in zip(
            errors.ERROR_BUCKETS, errors.bucket_counts(), strict=True
        )
    }
    return stack_aggregates(scored_df, "bucket", buckets)


def compare_predictors(
    scored_df: DataFrame, predictors: Mapping[str, Column | str]
) -> DataFrame:
    """Return one row per predictor with its RMSE, MAE and error bucket counts."""
    metrics = {
        name: [
            errors.labelled_count(),
            errors.rmse(prediction).alias("rmse"),
            errors.mae(prediction).alias("mae"),
            *errors.bucket_counts(prediction),
        ]
        for name, prediction in predictors.items()
    }
    return stack_aggregates(_filter_labelled(scored_df), "predictor", metrics)


def errors_by_history(scored_df: DataFrame, ratings_df: DataFrame) -> DataFrame:
    """Return RMSE and MAE grouped by bands of user and business training rating counts."""
    user_counts_df = ratings_df.groupBy(*USER_KEYS).agg(
        F.count("*").alias("user_depth")
    )
    business_counts_df = ratings_df.groupBy(*BUSINESS_KEYS).agg(
        F.count("*").alias("business_depth")
    )
    return (
        lookup(
            _filter_labelled(scored_df),
            (user_counts_df, USER_KEYS),
            (business_counts_df, BUSINESS_KEYS),
        )
        .withColumns(
            {"user_band": _band("user_depth"), "business_band": _band("business_depth")}
        )
        .groupBy("user_band", "business_band")
        .agg(
            errors.labelled_count(),
            errors.rmse().alias("rmse"),
            errors.mae().alias("mae"),
        )
    )


def calibration(scored_df: DataFrame) -> DataFrame:
    """Compare predicted and actual stars per half-star prediction band; band 7 is [3.5, 4)."""
    band = F.floor(F.col("prediction") * 2).alias("band_no")
    return (
        _filter_labelled(scored_df)
        .groupBy(band)
        .agg(errors.labelled_count(), *_mean_aggregates(), errors.rmse().alias("rmse"))
    )


def worst_businesses(
    scored_df: DataFrame, limit: int = 100, min_labelled: int = 5
) -> DataFrame:
    """Return the highest-RMSE businesses that have at least `min_labelled` labelled pairs."""
    metrics_df = (
        _filter_labelled(scored_df)
        .groupBy(*BUSINESS_KEYS)
        .agg(errors.labelled_count(), errors.rmse().alias("rmse"), *_mean_aggregates())
        .filter(F.col("labelled_cnt") >= min_labelled)
    )
    sort_keys = [F.round("rmse", RANK_DECIMALS).desc(), "business_id"]
    return top_overall(metrics_df, sort_keys, limit).select(
        "rank_no", *metrics_df.columns
    )


def ndcg_per_user(scored_df: DataFrame, k: int = 5) -> DataFrame:
    """Return NDCG@k for each user with at least two labelled pairs; 1 means an ideal ranking.

    Only a user's top `k` pairs are ranked in a single task, however many pairs the user has.
    """
    labelled_df = checkpoint(
        _filter_labelled(scored_df).select(*USER_KEYS, "line_no", "label", "prediction")
    )

    def compute_discounted_gains(name: str, *sort_keys: Column | str) -> DataFrame:
        gain = F.col("label") / F.log2(F.col("rank_no") + 1)
        return top_per_group(labelled_df, USER_KEYS, sort_keys, k).select(
            *USER_KEYS, gain.alias(name)
        )

    dfs = [
        labelled_df.select(*USER_KEYS, "label"),
        compute_discounted_gains("dcg", F.desc("prediction"), "line_no"),
        compute_discounted_gains("ideal_dcg", F.desc("label")),
    ]
    return (
        stack_tables(dfs)
        .groupBy(*USER_KEYS)
        .agg(
            errors.labelled_count(),
            *(F.sum(name).alias(name) for name in ("dcg", "ideal_dcg")),
        )
        .filter("labelled_cnt >= 2")
        .withColumn("ndcg", F.expr("if(ideal_dcg > 0, dcg / ideal_dcg, NULL)"))
    )


def error_quantiles(
    scored_df: DataFrame, percentiles: Sequence[int] = ERROR_PERCENTILES
) -> DataFrame:
    """Return approximate percentiles of absolute error per `segment`.

    The relative rank error is at most 1 / `QUANTILE_ACCURACY`.
    """
    probabilities = [pct / 100 for pct in percentiles]
    quantiles = F.percentile_approx(
        F.abs(errors.error()), probabilities, QUANTILE_ACCURACY
    )
    return (
        _filter_labelled(scored_df)
        .groupBy("segment")
        .agg(errors.labelled_count(), quantiles.alias("abs_error"))
        .withColumn("pct", F.lit(list(percentiles)))
        .select("segment", "labelled_cnt", F.inline(F.arrays_zip("pct", "abs_error")))
        .select("segment", "pct", "labelled_cnt", "abs_error")
    )


def _filter_labelled(scored_df: DataFrame) -> DataFrame:
    return scored_df.filter("label IS NOT NULL")


def _mean_aggregates() -> list[Column]:
    return [
        F.avg("prediction").alias("mean_prediction"),
        F.avg("label").alias("mean_label"),
    ]


def _band(count_col: str) -> Column:
    band = F.when(F.isnull(count_col), "0")
    for start, end in pairwise(HISTORY_BANDS):
        band = band.when(F.col(count_col) < end, f"{start}-{end - 1}")
    return band.otherwise(f"{HISTORY_BANDS[-1]}+")
