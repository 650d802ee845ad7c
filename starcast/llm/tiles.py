"""Bounded-size tiles for comparing rows within groups of any size without materialising pairs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.operators.lookup import lookup
from starcast.storage.scratch import write_scratch_table

TILE_KEY = ("left_block", "right_block")


def with_blocks(
    df: DataFrame,
    group_cols: Sequence[str],
    row_id: str,
    weight: Column,
    is_active: Column,
) -> DataFrame:
    """Hash-partition each group's rows into blocks with a total `weight` of about 1.

    Blocks of active rows are numbered first. Adds `block`, `active_blocks` and `all_blocks`.
    `df` is scanned more than once, so it should be materialised.
    """

    def count_blocks(condition: Column) -> Column:
        # Sum integers so that the result does not depend on row order.
        return F.ceil(
            F.sum(F.when(condition, F.ceil(weight * 2**20)).otherwise(0)) / 2**20
        )

    counts = df.groupBy(*group_cols).agg(
        count_blocks(is_active).alias("active_blocks"),
        (count_blocks(is_active) + count_blocks(~is_active)).alias("all_blocks"),
    )
    with_counts = lookup(
        df, (write_scratch_table(counts, "blocks"), group_cols), row_id=row_id
    )
    n_active = F.col("active_blocks")
    n_total = F.col("all_blocks")
    id_hash = F.xxhash64(row_id)
    block = F.when(is_active, F.pmod(id_hash, n_active)).otherwise(
        n_active + F.pmod(id_hash, n_total - n_active)
    )
    return with_counts.withColumn("block", block)


def all_pairs_tiles(blocks: DataFrame) -> DataFrame:
    """Replicate rows to tiles, pairing each active block once with itself and every other block."""
    block = F.col("block")
    n_active = F.col("active_blocks")
    n_partners = F.when(block < n_active, F.col("all_blocks")).otherwise(n_active)
    return _explode_to_tiles(
        blocks.filter(n_active > 0), F.sequence(F.lit(0), n_partners - 1)
    )


def binary_tree_tiles(blocks: DataFrame) -> DataFrame:
    """Replicate each row to at most three tiles, connecting a group's blocks as a binary tree."""
    block = F.col("block")
    n_total = F.col("all_blocks")
    neighbours = F.array(F.floor((block - 1) / 2), 2 * block + 1, 2 * block + 2)
    partners = F.filter(
        neighbours, lambda neighbour: (neighbour >= 0) & (neighbour < n_total)
    )
    return _explode_to_tiles(
        blocks, F.when(n_total > 1, partners).otherwise(F.array(block))
    )


def _explode_to_tiles(blocks: DataFrame, partners: Column) -> DataFrame:
    block_pair = (F.least("block", "partner"), F.greatest("block", "partner"))
    return (
        blocks.withColumn("partner", F.explode(partners))
        .withColumns(dict(zip(TILE_KEY, block_pair, strict=True)))
        .drop("partner", "active_blocks", "all_blocks")
    )
