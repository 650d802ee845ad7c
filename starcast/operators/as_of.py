"""A point-in-time (as-of) join that avoids a many-to-many join between facts and events."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starcast.operators.lookup import plan_salting
from starcast.operators.stacking import stack_tables
from starcast.storage.scratch import write_scratch_table


def as_of_join(
    facts: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    agg_func: Callable[[str], Column] = F.max,
    row_id: str = "line_no",
) -> DataFrame:
    """Add to each fact the aggregate of its key's events strictly before `time_col`, or null.

    `events` has the key columns, then a time column and a value column, which names the output
    column. Events with a null time are ignored. `agg_func` must be able to merge its own partial
    results, as `max` and `sum` can.

    Facts and events are unioned and sorted to compute a running aggregate. A hot key's timeline is
    split into equal-sized range partitions, each seeded with the aggregate of the preceding ones.
    """
    event_time_col, value_col = events.columns[len(keys) :]
    timeline_df = stack_tables(
        [
            facts.select(
                *keys, F.col(time_col).alias("at"), F.struct("*").alias("fact")
            ),
            events.withColumnRenamed(event_time_col, "at").filter("at IS NOT NULL"),
        ]
    )
    # Facts sort first on ties, which excludes events with the same timestamp.
    order_by = [F.col("at"), F.col("fact").isNull()]
    ranges_df = timeline_df.withColumn("range_no", F.lit(0))
    (plan,) = plan_salting(timeline_df, keys)
    if plan.hot:
        hot_df = timeline_df.filter(plan.is_hot()).repartitionByRange(
            *keys, *order_by, f"fact.{row_id}"
        )
        hot_df = write_scratch_table(
            hot_df.withColumn("range_no", F.spark_partition_id()), "timeline"
        )
        totals_df = hot_df.groupBy(*keys, "range_no").agg(
            agg_func(value_col).alias(value_col)
        )
        preceding_window = Window.partitionBy(*keys).orderBy("range_no")
        preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
        # Seed rows have a null timestamp, so they sort first in their range.
        seed_df = totals_df.withColumn(
            value_col, agg_func(value_col).over(preceding_window)
        )
        ranges_df = stack_tables([ranges_df.filter(~plan.is_hot()), hot_df, seed_df])
    range_window = Window.partitionBy(*keys, "range_no").orderBy(*order_by)
    running_agg = agg_func(value_col).over(
        range_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        ranges_df.withColumn(value_col, running_agg)
        .filter("fact IS NOT NULL")
        .select("fact.*", value_col)
    )
