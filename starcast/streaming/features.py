"""Feature tables updated incrementally from profile and activity streams.

No watermarks are used, because late records must always be included. The state store holds one
small row per key, and each micro-batch upserts only the keys that changed.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starcast.features.sides import count_tips, get_latest_users, snapshot_totals
from starcast.operators.stacking import stack_tables
from starcast.sources.tables import BUSINESS_KEYS, PAIR_KEYS, USER_KEYS
from starcast.storage.versioned import VersionedTable
from starcast.streaming.io import start_table_sink

BUSINESS_MONTH_KEYS = ("business_id", "month_start")


def keep_user_features(
    profiles: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Maintain each user's features from the highest `line_no`, regardless of arrival order."""
    table = VersionedTable(profiles.sparkSession, folder, USER_KEYS)
    return start_table_sink(get_latest_users(profiles), table, every=every)


def keep_tip_counts(
    tips: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Maintain a running tip count per user and business."""
    table = VersionedTable(tips.sparkSession, folder, PAIR_KEYS)
    return start_table_sink(count_tips(tips), table, every=every)


def keep_business_activity(
    photos: DataFrame, checkins: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Maintain each business's running photo count and latest check-in snapshot total."""
    events = stack_tables(
        [
            photos.select(*BUSINESS_KEYS, F.lit(1).alias("photo")),
            snapshot_totals(checkins),
        ]
    )
    activity = events.groupBy(*BUSINESS_KEYS).agg(
        F.count("photo").alias("photo_cnt"),
        F.zeroifnull(F.max_by("checkin_cnt", "line_no")).alias("checkin_cnt"),
    )
    table = VersionedTable(photos.sparkSession, folder, BUSINESS_KEYS)
    return start_table_sink(activity, table, every=every)


def keep_monthly_tips(
    tips: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Maintain tip and distinct tipper counts per business and event-time month.

    Each (user, business, month) has its own state key and is counted on first occurrence, so a
    popular business never accumulates one huge set of users in state.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(batch.schema.names).aggregate(
                []
            ).to_batches()

    dated_tips = tips.filter("tipped_at IS NOT NULL").select(
        *PAIR_KEYS,
        F.trunc(F.col("tipped_at").cast("date"), "month").alias("month_start")
    )
    # Deduplicate map-side first: streaming dropDuplicates shuffles all copies of a row to one task.
    pre_deduplicated = dated_tips.mapInArrow(deduplicate_batches, dated_tips.schema)
    distinct_tippers = pre_deduplicated.dropDuplicates().withColumn("tipper", F.lit(1))
    monthly_counts = (
        stack_tables([dated_tips.withColumn("tip", F.lit(1)), distinct_tippers])
        .groupBy(*BUSINESS_MONTH_KEYS)
        .agg(F.count("tip").alias("tip_cnt"), F.count("tipper").alias("tipper_cnt"))
    )
    table = VersionedTable(tips.sparkSession, folder, BUSINESS_MONTH_KEYS)
    return start_table_sink(monthly_counts, table, every=every)
