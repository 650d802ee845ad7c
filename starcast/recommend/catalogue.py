"""Group each city's businesses into tiers and blocks so that the search can prune them."""

import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.features.encoding import encoded_array, slots
from starcast.features.sides import BUSINESS_FEATURES
from starcast.operators.lookup import lookup
from starcast.operators.ranking import latest_per_key, number_rows
from starcast.recommend import tiles
from starcast.sources.tables import BUSINESS_KEYS
from starcast.storage.scratch import checkpoint, write_scratch_table


def get_business_cities(profiles: DataFrame) -> DataFrame:
    """Return the trimmed, lowercase `city` of each business whose latest profile has one."""
    latest = latest_per_key(
        profiles.select(*BUSINESS_KEYS, "line_no", "city"), BUSINESS_KEYS
    )
    return latest.select(*BUSINESS_KEYS, F.lower(F.trim("city")).alias("city")).where(
        "city <> ''"
    )


def assign_tier(rank_in_signature: Column, top_k: int) -> Column:
    """Map a rank to a tier. Tier 0 ends at rank `2 * top_k`; each later tier doubles the cutoff."""
    return F.greatest(F.ceil(F.log2(rank_in_signature / (2 * top_k))), F.lit(0)).cast(
        "int"
    )


def part_count(target_size: int) -> Column:
    """Return an aggregate for the number of parts of about `target_size` rows a group needs."""
    return F.ceil(F.count("*") / target_size).cast("int")


def build_catalogue(
    businesses: DataFrame, forest: Broadcast, top_k: int, block_size: int
) -> DataFrame:
    """Add encoded `slots`, leaf signature (`kind`), `tier` and `block` to businesses with a `city`.

    A block is a contiguous range of one tier with similar slots, identified by its first global
    row number. `block_no` numbers the blocks within a tier, highest star rating first.
    """

    @F.pandas_udf("bigint")
    def leaf_signature_udf(encoded: pd.Series) -> pd.Series:
        return tiles.compute_leaf_signatures(forest.value, encoded)

    features = businesses.select(*BUSINESS_KEYS, "city", *BUSINESS_FEATURES)
    encoded = features.withColumn("slots", encoded_array(BUSINESS_FEATURES))
    signature_keys = ("city", "kind")
    with_signatures = checkpoint(
        encoded.withColumn("kind", leaf_signature_udf("slots"))
    )
    numbered = number_rows(with_signatures, [*signature_keys, *BUSINESS_KEYS], "place")
    offsets = numbered.groupBy(*signature_keys).agg(F.min("place").alias("start"))
    tiered = lookup(numbered, (offsets, signature_keys), row_id="place").withColumn(
        "tier", assign_tier(F.col("place") - F.col("start") + 1, top_k)
    )
    tier_keys = ("city", "tier")
    tiered = write_scratch_table(tiered.drop("place", "start"), "tiers")
    ranked = number_rows(tiered, [*tier_keys, F.desc("slots"), *BUSINESS_KEYS], "place")
    offsets = ranked.groupBy(*tier_keys).agg(F.min("place").alias("start"))
    with_blocks = lookup(
        ranked, (write_scratch_table(offsets, "starts"), tier_keys), row_id="place"
    ).selectExpr(
        *tiered.columns,
        f"(place - start) div {block_size} AS block_no",
        f"start + block_no * {block_size} AS block",
    )
    return write_scratch_table(with_blocks, "catalogue")


def compute_block_ranges(catalogue: DataFrame) -> DataFrame:
    """Compute the per-slot minimum (`low`) and maximum (`high`) of each block."""
    slot_columns = [
        F.col("slots")[index] for index in range(len(slots(BUSINESS_FEATURES)))
    ]
    return catalogue.groupBy("city", "tier", "block_no", "block").agg(
        F.array(*map(F.min, slot_columns)).alias("low"),
        F.array(*map(F.max, slot_columns)).alias("high"),
    )
