"""Side tables: profiles and activity reduced to one row per key and joined to pairs as features."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.functions.numbers import sum_map_counts
from starcast.operators.lookup import lookup
from starcast.operators.ranking import latest_per_key
from starcast.operators.stacking import stack_tables
from starcast.session import map_concurrently
from starcast.sources.tables import BUSINESS_KEYS, PAIR_KEYS, USER_KEYS, Dataset
from starcast.storage.scratch import write_scratch_table

# Profile feature -> (source column, default for nulls).
USER_FIELDS = {
    "useful": ("useful", 0.0),
    "funny": ("funny", 0.0),
    "cool": ("cool", 0.0),
    "user_avg_star": ("average_stars", 3.0),
    "user_review_cnt": ("review_count", 1.0),
    "user_fans": ("fans", 0.0),
}
BUSINESS_FIELDS = {
    "bus_avg_star": ("stars", 3.0),
    "bus_review_cnt": ("review_count", 1.0),
    "good_for_kids": ("good_for_kids", True),
}

USER_FEATURES = tuple(USER_FIELDS)
BUSINESS_PROFILE_FEATURES = ("bus_avg_star", "bus_review_cnt")
BUSINESS_FEATURES = (*BUSINESS_PROFILE_FEATURES, "photo_cnt", "checkin_cnt")
COUNT_FEATURES = ("tip_cnt", "photo_cnt", "checkin_cnt")
FEATURES = (*USER_FEATURES, *BUSINESS_PROFILE_FEATURES, *COUNT_FEATURES)


def profile_values(fields: Mapping) -> list[Column]:
    """Return the profile feature columns, filling nulls with defaults."""
    return [
        F.coalesce(column, F.lit(default)).alias(name)
        for name, (column, default) in fields.items()
    ]


def get_latest_users(profiles: DataFrame) -> DataFrame:
    """Return `line_no` and six features of each user's latest profile, with defaults for nulls."""
    return _get_latest_profiles(profiles, USER_KEYS, USER_FIELDS)


def get_latest_businesses(profiles: DataFrame) -> DataFrame:
    """Return `line_no`, stars, review count and kids flag of each business's latest profile."""
    return _get_latest_profiles(profiles, BUSINESS_KEYS, BUSINESS_FIELDS)


def count_tips(tips: DataFrame) -> DataFrame:
    """Count tips per user-business pair, including duplicates."""
    return tips.groupBy(*PAIR_KEYS).agg(F.count("*").alias("tip_cnt"))


def count_photos(photos: DataFrame) -> DataFrame:
    """Count photos per business, including duplicates."""
    return photos.groupBy(*BUSINESS_KEYS).agg(F.count("*").alias("photo_cnt"))


def snapshot_totals(checkins: DataFrame) -> DataFrame:
    """Sum the check-ins in each snapshot to avoid shuffling the map column."""
    total = sum_map_counts(F.col("slot_counts"))
    return checkins.select(*BUSINESS_KEYS, "line_no", total.alias("checkin_cnt"))


def count_checkins(checkins: DataFrame) -> DataFrame:
    """Count check-ins in each business's latest snapshot, which supersedes all earlier ones."""
    return latest_per_key(snapshot_totals(checkins), BUSINESS_KEYS).drop("line_no")


def aggregate_business_sources(dataset: Dataset) -> DataFrame:
    """Aggregate profiles, photos and check-ins per business, with nulls for missing sources.

    A union of the three sources needs one shuffle; outer joins of their aggregates need three.
    """
    profiles = _with_defaults(
        dataset.table("business_profiles"), BUSINESS_KEYS, BUSINESS_FIELDS
    )
    records = stack_tables(
        [
            profiles.withColumnRenamed("line_no", "profile_no"),
            snapshot_totals(dataset.table("checkins")).withColumnRenamed(
                "line_no", "snapshot_no"
            ),
            dataset.table("photos").select(*BUSINESS_KEYS, F.lit(1).alias("photo_cnt")),
        ]
    )
    return records.groupBy(*BUSINESS_KEYS).agg(
        *(
            F.max_by(name, "profile_no").alias(name)
            for name in BUSINESS_PROFILE_FEATURES
        ),
        F.sum("photo_cnt").alias("photo_cnt"),
        F.max_by("checkin_cnt", "snapshot_no").alias("checkin_cnt"),
    )


def build_business_side_table(dataset: Dataset) -> DataFrame:
    """Build all four business features. Missing profiles stay null; missing counts become 0."""
    return aggregate_business_sources(dataset).fillna(0, ["photo_cnt", "checkin_cnt"])


@dataclass(frozen=True)
class SideTables:
    """Feature lookup tables for users, businesses and pairs, each with one row per key."""

    users: DataFrame
    businesses: DataFrame
    tips: DataFrame

    @classmethod
    def of(cls, dataset: Dataset) -> "SideTables":
        """Derive the side tables from the five profile and activity tables."""
        return cls(
            users=get_latest_users(dataset.table("user_profiles")).drop("line_no"),
            businesses=build_business_side_table(dataset),
            tips=count_tips(dataset.table("tips")),
        )

    def computed_once(self) -> "SideTables":
        """Materialise the tables in scratch storage, for jobs that join them repeatedly."""
        tables = (self.users, self.businesses, self.tips)
        spark = self.users.sparkSession
        return SideTables(
            *map_concurrently(spark, lambda df: write_scratch_table(df, "side"), tables)
        )

    def without_photos(self) -> "SideTables":
        """Return a copy with `photo_cnt` set to 0, which disables the photo feature."""
        businesses = self.businesses.withColumn("photo_cnt", F.lit(0).cast("bigint"))
        return SideTables(self.users, businesses, self.tips)

    def keyed(self) -> list[tuple[DataFrame, tuple[str, ...]]]:
        """Return the tables and join keys, narrowest first, as later joins carry added columns."""
        return [
            (self.tips, PAIR_KEYS),
            (self.businesses, BUSINESS_KEYS),
            (self.users, USER_KEYS),
        ]

    def attach(
        self,
        pairs: DataFrame,
        *extras: tuple[DataFrame, Sequence[str]],
        row_id: str = "line_no"
    ) -> DataFrame:
        """Join `FEATURES` and any `extras` tables to `pairs` without dropping or duplicating rows.

        A user or business without a profile gets nulls rather than defaults, so that a model can
        distinguish missing values from typical ones. Missing counts are filled with 0.
        """
        tables = [*self.keyed(), *extras]
        key_sets = [tuple(keys) for _, keys in tables]
        tables.sort(key=lambda entry: key_sets.index(tuple(entry[1])))
        joined = lookup(pairs, *tables, row_id=row_id, hashed=True)
        extra_cols = [
            name for table, keys in extras for name in table.columns if name not in keys
        ]
        return joined.fillna(0, list(COUNT_FEATURES)).select(
            *pairs.columns, *extra_cols, *FEATURES
        )


def _get_latest_profiles(
    profiles: DataFrame, key: tuple[str], fields: Mapping
) -> DataFrame:
    return latest_per_key(_with_defaults(profiles, key, fields), key)


def _with_defaults(profiles: DataFrame, key: tuple[str], fields: Mapping) -> DataFrame:
    return profiles.select(*key, "line_no", *profile_values(fields))
