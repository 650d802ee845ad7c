"""Feature distributions: summary statistics, quantiles and drift between two sets of pairs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.features.encoding import feature_array
from starcast.features.sides import FEATURES
from starcast.operators.running import SLICE_ROWS, Slicing
from starcast.session import create_local_df
from starcast.storage.scratch import checkpoint

# Sketch size grows with accuracy, and a single task merges all sketches for a feature.
QUANTILE_ACCURACY = 2_500


def unpivot_features(features: DataFrame, *id_cols: Column | str) -> DataFrame:
    """Unpivot to one row per pair and feature: `feature_no` (index in `FEATURES`) and `value`."""
    return features.select(
        *id_cols, F.posexplode(feature_array()).alias("feature_no", "value")
    )


def summarise_features(features: DataFrame) -> DataFrame:
    """Compute each feature's counts, range, mean, standard deviation and label correlation."""
    value = F.col("value")
    label = F.when(value.isNotNull(), F.col("label"))
    both_vary = (F.min(value) < F.max(value)) & (F.min(label) < F.max(label))
    correlation = F.try_divide(
        F.covar_pop(value, label), F.stddev_pop(value) * F.stddev_pop(label)
    )
    stats = (
        unpivot_features(features, "label")
        .groupBy("feature_no")
        .agg(
            F.count(value).alias("value_cnt"),
            F.count_if(value.isNull()).alias("null_cnt"),
            F.count_if(value == 0).alias("zero_cnt"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            F.avg(value).alias("mean_value"),
            F.stddev_pop(value).alias("std_value"),
            F.when(both_vary, correlation).alias("label_corr"),
        )
    )
    return _join_feature_names(stats).fillna(0, ["value_cnt", "null_cnt", "zero_cnt"])


def quantile_cuts(features: DataFrame, bin_cnt: int = 32) -> DataFrame:
    """Compute the cut points that divide each feature into `bin_cnt` equal-frequency bins.

    The rank error is at most 1 / `QUANTILE_ACCURACY` of the feature's non-null count.
    """
    probabilities = [cut_no / bin_cnt for cut_no in range(1, bin_cnt)]
    quantiles = (
        unpivot_features(features)
        .groupBy("feature_no")
        .agg(
            F.count("value").alias("value_cnt"),
            F.percentile_approx("value", probabilities, QUANTILE_ACCURACY).alias(
                "cuts"
            ),
        )
    )
    return (
        _join_feature_names(quantiles)
        .withColumn("cut_no", F.explode(F.sequence(F.lit(1), F.lit(bin_cnt - 1))))
        .select(
            "feature",
            "cut_no",
            F.zeroifnull("value_cnt").alias("value_cnt"),
            F.get("cuts", F.col("cut_no") - 1).alias("cut_value"),
        )
    )


def measure_drift(
    training: DataFrame, scoring: DataFrame, slice_rows: int = SLICE_ROWS
) -> DataFrame:
    """Compare each feature across both sets by null rate and exact Kolmogorov-Smirnov distance."""
    splits = ("train", "score")
    tagged = unpivot_features(
        training, F.lit(1).alias("train"), F.lit(0).alias("score")
    ).union(unpivot_features(scoring, F.lit(0), F.lit(1)))
    sums = [F.sum(split).alias(split) for split in splits]
    counts = checkpoint(tagged.groupBy("feature_no", "value").agg(*sums))

    def null_share(split: str) -> Column:
        null_cnt = F.sum(F.when(F.isnull("value"), F.col(split)).otherwise(0))
        return F.try_divide(null_cnt, F.sum(split)).alias(f"{split}_null_share")

    non_null = counts.filter("value IS NOT NULL")
    cumulative = Slicing.plan(non_null, "feature_no", "value", slice_rows).with_totals(
        non_null, splits
    )
    cdf_diff = F.try_divide("train_upto", "train_total") - F.try_divide(
        "score_upto", "score_total"
    )
    distances = cumulative.groupBy("feature_no").agg(
        F.max(F.abs(cdf_diff)).alias("ks_distance")
    )
    null_shares = counts.groupBy("feature_no").agg(*map(null_share, splits))
    return _join_feature_names(null_shares.join(distances, "feature_no", "left"))


def _join_feature_names(stats: DataFrame) -> DataFrame:
    """Replace `feature_no` with the feature name, keeping every feature even for empty input."""
    schema = "feature_no int, feature string"
    names = create_local_df(stats.sparkSession, enumerate(FEATURES), schema)
    return names.join(stats, "feature_no", "left").drop("feature_no")
