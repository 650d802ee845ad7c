"""Feature tables and data-quality reports for a directory of typed tables.

Queries that write a table take an optional `output` path, which defaults to scratch storage.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.features import audit, distributions, history, sides
from starcast.features.encoding import encoded_array, feature_array
from starcast.features.sides import SideTables
from starcast.operators.lookup import lookup
from starcast.operators.stacking import stack_tables
from starcast.sources.tables import (
    BUSINESS_KEYS,
    PAIR_KEYS,
    USER_KEYS,
    as_pairs,
    open_dataset,
    read_table,
)
from starcast.storage.outputs import overwrite_table
from starcast.storage.scratch import create_scratch_folder


def user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return six features from each user's latest profile, filling nulls with defaults."""
    return sides.get_latest_users(read_table(spark, data_dir, "user_profiles")).drop(
        "line_no"
    )


def business_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each business's latest stars, review count and kids flag, with defaults for nulls."""
    return sides.get_latest_businesses(
        read_table(spark, data_dir, "business_profiles")
    ).drop("line_no")


def tip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tips per user-business pair."""
    return sides.count_tips(read_table(spark, data_dir, "tips"))


def photo_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count photos per business."""
    return sides.count_photos(read_table(spark, data_dir, "photos"))


def checkin_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the check-in total from each business's latest snapshot."""
    return sides.count_checkins(read_table(spark, data_dir, "checkins"))


def join_user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join the six user features to ratings; all are null for users without a profile."""
    return _join_side_table(spark, data_dir, user_features(spark, data_dir), USER_KEYS)


def join_business_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join business stars, review count and kids flag to ratings; null without a profile."""
    return _join_side_table(
        spark, data_dir, business_features(spark, data_dir), BUSINESS_KEYS
    )


def join_tip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join tip counts to ratings on user and business."""
    return _join_side_table(
        spark, data_dir, tip_counts(spark, data_dir), PAIR_KEYS
    ).fillna(0)


def join_photo_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join business photo counts to ratings."""
    return _join_side_table(
        spark, data_dir, photo_counts(spark, data_dir), BUSINESS_KEYS
    ).fillna(0)


def join_checkin_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join business check-in totals to ratings."""
    return _join_side_table(
        spark, data_dir, checkin_totals(spark, data_dir), BUSINESS_KEYS
    ).fillna(0)


def business_feature_store(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all four business features to a single table shared by training and scoring."""
    businesses = sides.build_business_side_table(open_dataset(spark, data_dir))
    return overwrite_table(
        businesses, output or create_scratch_folder(spark, "businesses")
    )


def training_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write every rating with its eleven features."""
    return overwrite_table(
        _load_training_features(spark, data_dir),
        output or create_scratch_folder(spark, "features"),
    )


def scoring_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write every request with its eleven features, using the training table's schema."""
    return overwrite_table(
        _load_scoring_features(spark, data_dir),
        output or create_scratch_folder(spark, "features"),
    )


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every dated rating with its feature values from just before the rating time."""
    return history.features_as_of(open_dataset(spark, data_dir)).drop("rated_at")


def feature_table(
    spark: SparkSession, data_dir: str, use_photos: bool = True
) -> DataFrame:
    """Build one feature table for ratings and requests, with `pair_set` identifying the source.

    The two are unioned before the joins. If `use_photos` is false, `photo_cnt` is always 0.
    """
    dataset = open_dataset(spark, data_dir)
    pairs = stack_tables(
        as_pairs(dataset.table(name)).select(F.lit(name).alias("pair_set"), "*")
        for name in audit.PAIR_TABLES
    )
    tables = SideTables.of(dataset)
    return (tables if use_photos else tables.without_photos()).attach(pairs)


def encode_missing_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rating's features as both a raw array and a null-free encoded array."""
    return _load_training_features(spark, data_dir).select(
        "line_no",
        "label",
        feature_array().alias("features"),
        encoded_array().alias("encoded"),
    )


def superseded_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return profiles and check-in snapshots superseded by a later record with the same id."""
    return audit.find_superseded_versions(open_dataset(spark, data_dir))


def lookup_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many ratings and requests have a match in each side table."""
    return audit.side_table_coverage(open_dataset(spark, data_dir))


def approx_distinct_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct users who rated each business."""
    return audit.estimate_distinct_raters(open_dataset(spark, data_dir).ratings)


def approx_dominant_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users and businesses that account for roughly 0.1% or more of all ratings."""
    return audit.find_dominant_ids(open_dataset(spark, data_dir).ratings)


def feature_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics and label correlation for each training feature."""
    return distributions.summarise_features(_load_training_features(spark, data_dir))


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cut points that divide each training feature into 32 equal-frequency bins."""
    return distributions.quantile_cuts(_load_training_features(spark, data_dir))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's distribution drift between ratings and requests."""
    return distributions.measure_drift(
        _load_training_features(spark, data_dir),
        _load_scoring_features(spark, data_dir),
    )


def _join_side_table(
    spark: SparkSession, data_dir: str, side: DataFrame, keys: Sequence[str]
) -> DataFrame:
    ratings = open_dataset(spark, data_dir).ratings
    return lookup(ratings, (side, keys)).select(
        *ratings.columns, *side.drop(*keys).columns
    )


def _load_training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    dataset = open_dataset(spark, data_dir)
    return SideTables.of(dataset).attach(dataset.ratings)


def _load_scoring_features(spark: SparkSession, data_dir: str) -> DataFrame:
    dataset = open_dataset(spark, data_dir)
    return SideTables.of(dataset).attach(dataset.requests)
