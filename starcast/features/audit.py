"""Data-quality checks on feature inputs: superseded versions, join coverage and key skew."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.operators.frequent import frequent_items
from starcast.operators.lookup import lookup
from starcast.operators.stacking import stack_tables
from starcast.sources.tables import BUSINESS_KEYS, PAIR_KEYS, USER_KEYS, Dataset

VERSIONED_TABLES = {
    "user_profiles": USER_KEYS,
    "business_profiles": BUSINESS_KEYS,
    "checkins": BUSINESS_KEYS,
}
PAIR_TABLES = ("ratings", "score_requests")
SIDE_TABLES_BY_KEY = {
    USER_KEYS: ("user_profiles",),
    BUSINESS_KEYS: ("business_profiles", "photos", "checkins"),
    PAIR_KEYS: ("tips",),
}

DOMINANT_SHARE = 0.001
RATER_SKETCH_LG_ENTRIES = 13


def find_superseded_versions(dataset: Dataset) -> DataFrame:
    """Return each superseded profile or snapshot with the line number of its latest version."""

    def find_superseded(table: str, key: str) -> DataFrame:
        versions = dataset.table(table).select("line_no", F.col(key).alias("entity_id"))
        latest = versions.groupBy("entity_id").agg(
            F.max("line_no").alias("winner_line_no"), F.count("*").alias("version_cnt")
        )
        return (
            lookup(versions, (latest.filter("version_cnt > 1"), ["entity_id"]))
            .filter("line_no < winner_line_no")
            .select(F.lit(table).alias("table_name"), "line_no", *latest.columns)
        )

    return stack_tables(
        find_superseded(table, key) for table, (key,) in VERSIONED_TABLES.items()
    )


def side_table_coverage(dataset: Dataset) -> DataFrame:
    """Count matched pairs and unmatched keys per side table, for both ratings and requests.

    A low match rate indicates cold starts; a rate of 0 means a feature is accidentally constant.
    """
    counts = stack_tables(
        _compute_coverage(dataset, *entry) for entry in SIDE_TABLES_BY_KEY.items()
    )
    return counts.withColumn("matched_share", F.try_divide("matched_cnt", "pair_cnt"))


def _compute_coverage(
    dataset: Dataset, keys: Sequence[str], side_tables: Sequence[str]
) -> DataFrame:
    """Compute coverage from per-key row counts, aggregating all tables at once to avoid joins."""
    tables = (*PAIR_TABLES, *side_tables)
    tagged = stack_tables(
        dataset.table(name).select(*keys, F.lit(1).alias(name)) for name in tables
    )
    key_counts = tagged.groupBy(*keys).agg(
        *(F.count(name).alias(name) for name in tables)
    )
    metrics = [
        F.struct(
            F.lit(pair_table).alias("pair_set"),
            F.lit(side_table).alias("side_table"),
            F.zeroifnull(F.sum(pair_table)).alias("pair_cnt"),
            F.zeroifnull(F.sum(F.when(F.col(side_table) > 0, F.col(pair_table)))).alias(
                "matched_cnt"
            ),
            F.count_if((F.col(pair_table) > 0) & (F.col(side_table) == 0)).alias(
                "unmatched_key_cnt"
            ),
        )
        for pair_table in PAIR_TABLES
        for side_table in side_tables
    ]
    return key_counts.agg(F.array(*metrics).alias("figures")).select(
        F.inline("figures")
    )


def estimate_distinct_raters(ratings: DataFrame) -> DataFrame:
    """Return the rating count and approximate distinct user count for each business.

    A theta sketch keeps the smallest hashes of the user ids. It is exact below 8,192 users, has
    about 1% error above that, and is unaffected by duplicates or row order.
    """
    sketch = F.theta_sketch_agg("user_id", RATER_SKETCH_LG_ENTRIES)
    return ratings.groupBy(*BUSINESS_KEYS).agg(
        F.count("*").alias("rating_cnt"),
        F.theta_sketch_estimate(sketch).alias("rater_estimate"),
    )


def find_dominant_ids(ratings: DataFrame) -> DataFrame:
    """Find users and businesses with at least `DOMINANT_SHARE` of all ratings, in one pass.

    The sketch never undercounts, so there are no false negatives, but ids just below the
    threshold may be included.
    """
    ids = {"user": F.col("user_id"), "business": F.col("business_id")}
    return (
        frequent_items(ratings, ids, limit=round(2 / DOMINANT_SHARE))
        .unpivot("row_cnt", list(ids), "id_kind", "items")
        .select(
            "id_kind", "row_cnt", F.inline("items").alias("entity_id", "row_estimate")
        )
        .filter(F.col("row_estimate") / F.col("row_cnt") >= DOMINANT_SHARE)
        .drop("row_cnt")
    )
