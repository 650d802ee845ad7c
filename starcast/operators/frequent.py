"""Approximate top-k frequent items, computed in a single pass with bounded memory."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_SKETCH_ITEMS = 10_000
# The maximum number of items that Spark's sketch can track.
MAX_SKETCH_ITEMS = 1_000_000
MERGE_GROUPS = 256


def frequent_items(
    df: DataFrame, columns: Mapping[str, Column], limit: int
) -> DataFrame:
    """Return one row with `row_cnt` and, per column, an array of its top `limit` values and counts.

    The sketch tracks four times `limit` values, and at least `MIN_SKETCH_ITEMS`. Counts are never
    underestimated, and are overestimated by at most 3.5 * `row_cnt` / sketch size. Per-task
    sketches are merged in two levels, since a large table has too many for one task to read. Empty
    input returns no rows.
    """
    limit = min(limit, MAX_SKETCH_ITEMS // 4)
    sketch_size = F.lit(max(4 * limit, MIN_SKETCH_ITEMS))

    def build_sketch(name: str) -> Column:
        return F.call_function(
            "approx_top_k_accumulate", columns[name], sketch_size
        ).alias(name)

    def estimate_top_k(name: str) -> Column:
        merged = F.call_function("approx_top_k_combine", name, sketch_size)
        return F.call_function("approx_top_k_estimate", merged, F.lit(limit)).alias(
            name
        )

    return (
        df.withColumn("_merge_group", F.spark_partition_id() % MERGE_GROUPS)
        .groupBy("_merge_group")
        .agg(F.count("*").alias("row_cnt"), *map(build_sketch, columns))
        # Group by a constant: as a global aggregate, the merge fails on partitions with no sketch.
        .groupBy(F.lit(True).alias("_all"))
        .agg(F.sum("row_cnt").alias("row_cnt"), *map(estimate_top_k, columns))
        .drop("_all")
    )
