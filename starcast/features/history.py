"""Point-in-time features, computed as of each rating to prevent data leakage in training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.features import sides
from starcast.operators.as_of import as_of_join
from starcast.operators.lookup import lookup
from starcast.sources.tables import (
    BUSINESS_KEYS,
    PAIR_KEYS,
    USER_KEYS,
    Dataset,
    as_pairs,
)
from starcast.storage.scratch import write_scratch_table

# Entity type -> (snapshot table, join key, fields that become features).
SNAPSHOTS = {
    "user": ("user_snapshots", USER_KEYS, sides.USER_FIELDS),
    "business": (
        "business_snapshots",
        BUSINESS_KEYS,
        {name: sides.BUSINESS_FIELDS[name] for name in sides.BUSINESS_PROFILE_FEATURES},
    ),
}


def features_as_of(dataset: Dataset) -> DataFrame:
    """Return each dated rating with a non-null `rated_at`, and its `FEATURES` just before then.

    All of an entity's profile features come from its latest prior snapshot, or are null if there
    is none. Only prior tips are counted. Photos and check-ins are undated and use current counts.
    """
    df = as_pairs(dataset.table("dated_ratings")).filter("rated_at IS NOT NULL")
    tips = dataset.table("tips").select(
        *PAIR_KEYS, "tipped_at", F.lit(1).cast("long").alias("tip_cnt")
    )
    rating_cols = df.columns
    df = as_of_join(df, tips, PAIR_KEYS, "rated_at", F.sum)
    for entity, (_, key, _) in SNAPSHOTS.items():
        df = as_of_join(
            write_scratch_table(df, "history"),
            _select_snapshots(dataset, entity),
            key,
            "rated_at",
        )
    activity = sides.count_photos(dataset.table("photos")).join(
        sides.count_checkins(dataset.table("checkins")), "business_id", "full"
    )
    df = lookup(
        write_scratch_table(_flatten_profiles(df), "history"), (activity, BUSINESS_KEYS)
    )
    return df.fillna(0, list(sides.COUNT_FEATURES)).select(
        *rating_cols, *sides.FEATURES
    )


def with_latest_profiles(dataset: Dataset, ratings: DataFrame) -> DataFrame:
    """Replace the profiles from `features_as_of` with the latest snapshots, as a naive job would.

    `is_exposed` flags leakage: rows where either snapshot was taken at or after the rating.
    """
    latest = [
        (
            _select_snapshots(dataset, entity)
            .groupBy(*key)
            .agg(F.max(entity).alias(entity)),
            key,
        )
        for entity, (_, key, _) in SNAPSHOTS.items()
    ]
    taken_at = F.greatest(*(F.col(entity)["taken_at"] for entity in SNAPSHOTS))
    is_exposed = F.coalesce(taken_at >= F.col("rated_at"), F.lit(False))
    return _flatten_profiles(
        lookup(ratings, *latest).withColumn("is_exposed", is_exposed)
    )


def _select_snapshots(dataset: Dataset, entity: str) -> DataFrame:
    """Select the join key, `taken_at` and a profile struct that sorts by time, then `line_no`."""
    table, key, fields = SNAPSHOTS[entity]
    profile = F.struct("taken_at", "line_no", *sides.profile_values(fields)).alias(
        entity
    )
    return (
        dataset.table(table)
        .filter("taken_at IS NOT NULL")
        .select(*key, "taken_at", profile)
    )


def _flatten_profiles(df: DataFrame) -> DataFrame:
    features = {
        name: F.col(entity)[name]
        for entity, (_, _, fields) in SNAPSHOTS.items()
        for name in fields
    }
    return df.withColumns(features).drop(*SNAPSHOTS)
