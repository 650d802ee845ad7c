"""Blockwise correlations for businesses co-rated by many heavy users, avoiding a row per pair.

These businesses are sorted by a heavy user who rated them and split into blocks. A pair of blocks
forms a tile. For each dense tile, a single task receives the ratings, computes the moments of all
pairs by matrix multiplication, and returns only each business's top-k neighbours in that tile.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starcast.operators.lookup import lookup
from starcast.operators.ranking import number_rows
from starcast.operators.stacking import stack_tables
from starcast.session import shuffle_partitions
from starcast.sources.tables import BUSINESS_KEYS, USER_KEYS
from starcast.storage.scratch import write_scratch_table

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TILE_KEYS = ["left_block", "right_block"]
SUMS = ("n", "sum_x", "sum_y", "sum_xx", "sum_yy", "sum_xy")
# Minimum ratio of pairs to cells in a dense tile; a shuffled row costs far more than a matrix cell.
DENSE_SHARE = 1 / 64
USERS_PER_MATMUL = 256
USERS_PER_PRODUCT = 1024


@dataclass(frozen=True)
class Crowds:
    """Tiling plan: each business's `block` and `slot`, the dense tiles and the sparse-tile pairs."""

    block_size: int
    places: DataFrame
    dense_tiles: DataFrame
    loose_pairs: DataFrame

    @classmethod
    def plan(
        cls, businesses: DataFrame, ratings: DataFrame, block_size: int
    ) -> "Crowds":
        """Assign businesses to blocks in `rater` order and plan the tiles for pairing `ratings`."""
        numbered = number_rows(
            businesses.select(*BUSINESS_KEYS, "rater"),
            ["rater", *BUSINESS_KEYS],
            "place",
        )
        # Assign slots in ID order so tasks can break ties without needing the IDs.
        slot = (
            F.row_number().over(Window.partitionBy("block").orderBy(*BUSINESS_KEYS)) - 1
        )
        blocks = numbered.selectExpr(
            *BUSINESS_KEYS, f"(place - 1) div {block_size} AS block"
        )
        positions = write_scratch_table(blocks.withColumn("slot", slot), "places")

        segments = _build_segments(ratings, positions)
        user_tiles = write_scratch_table(_join_segments_by_tile(segments), "meetings")
        is_dense = (F.sum("pair_cnt") >= DENSE_SHARE * block_size**2).alias("is_dense")
        dense_tiles = write_scratch_table(
            user_tiles.groupBy(*TILE_KEYS).agg(is_dense).filter("is_dense"), "tiles"
        )
        sparse_tiles = lookup(
            user_tiles, (dense_tiles, TILE_KEYS), row_id="user_id"
        ).filter("is_dense IS NULL")
        segment_lookups = [
            (_alias_segments(segments, side), [*USER_KEYS, f"{side}_block"])
            for side in ("left", "right")
        ]
        sparse_pairs = (
            lookup(
                sparse_tiles.withColumn("tile", F.xxhash64(*TILE_KEYS)),
                *segment_lookups,
                row_id="tile",
            )
            .selectExpr(*TILE_KEYS, "explode(left) AS a", "right")
            .selectExpr(*TILE_KEYS, "a", "explode(right) AS b")
            .filter("left_block < right_block OR a.id < b.id")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .selectExpr(
                "a.id AS first", "b.id AS second", "a.label AS x", "b.label AS y"
            )
        )
        return cls(block_size, positions, dense_tiles, sparse_pairs)

    def locate(self, moments: DataFrame) -> DataFrame:
        """Add the tile keys, `is_dense`, and both blocks and slots to each `first, second` pair."""
        position_lookups = [
            (self.places.toDF(side, f"{side}_block", f"{side}_slot"), [side])
            for side in ("first", "second")
        ]
        pairs = moments.withColumn("pair", F.xxhash64("first", "second"))
        df = lookup(pairs, *position_lookups, row_id="pair")
        min_block, max_block = (
            F.array_sort(F.array("first_block", "second_block"))[i] for i in (0, 1)
        )
        df = write_scratch_table(
            df.withColumns({"left_block": min_block, "right_block": max_block}),
            "moments",
        )
        return lookup(df, (self.dense_tiles, TILE_KEYS), row_id="pair")

    def best_neighbours(
        self,
        ratings: DataFrame,
        moments: DataFrame,
        limit: int,
        min_raters: int,
        decimals: int,
    ) -> DataFrame:
        """Return each business's top `limit` neighbours within each dense tile.

        `ratings` holds all heavy users' ratings, and `moments` the output of `locate` for all other
        users. Output columns are `business_id, neighbour_id, co_rater_cnt, similarity`.
        """
        segments = _build_segments(ratings, self.places)
        size = self.block_size
        segment_pairs = self.dense_tiles.join(
            _alias_segments(segments, "left"), "left_block"
        ).join(_alias_segments(segments, "right"), [*USER_KEYS, "right_block"])
        symmetric_moments = moments.filter("is_dense").selectExpr(f"""stack(2,
                first_block, second_block, first_slot, second_slot, {", ".join(SUMS)},
                second_block, first_block, second_slot, first_slot,
                n, sum_y, sum_x, sum_yy, sum_xx, sum_xy
            ) AS (left_block, right_block, left_slot, right_slot, {", ".join(SUMS)})""")

        def find_tile_neighbours(
            tile: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            left_offset, right_offset = (block.as_py() * size for block in tile)
            counts, similarity = _compute_correlations(
                _compute_tile_sums(batches, size), min_raters
            )
            yield _top_k_per_row(
                left_offset, right_offset, counts, similarity, limit, decimals
            )
            if left_offset != right_offset:
                yield _top_k_per_row(
                    right_offset, left_offset, counts.T, similarity.T, limit, decimals
                )

        tile_inputs = [
            segment_pairs.select(*TILE_KEYS, "left", "right"),
            symmetric_moments,
        ]
        # Fix the partition count: AQE would coalesce these tasks because their input is small.
        neighbours = (
            stack_tables(tile_inputs)
            .filter("left_block <= right_block")
            .repartition(shuffle_partitions(ratings.sparkSession), *TILE_KEYS)
            .groupBy(*TILE_KEYS)
            .applyInArrow(
                find_tile_neighbours,
                "own long, other long, co_rater_cnt long, similarity double",
            )
        )
        id_mapping = self.places.selectExpr(*BUSINESS_KEYS, f"block * {size} + slot")
        neighbours = write_scratch_table(
            neighbours.withColumn("pair", F.xxhash64("own", "other")), "neighbours"
        )
        id_cols = {"own": "business_id", "other": "neighbour_id"}
        id_lookups = [
            (id_mapping.toDF(id_col, join_key), [join_key])
            for join_key, id_col in id_cols.items()
        ]
        return lookup(neighbours, *id_lookups, row_id="pair").drop(
            "own", "other", "pair"
        )


def _build_segments(ratings: DataFrame, positions: DataFrame) -> DataFrame:
    """Group ratings into segments: one `rated` array per user and block."""
    rated = F.collect_list(F.struct(F.col("business_id").alias("id"), "slot", "label"))
    block_ratings = lookup(
        ratings, (positions, BUSINESS_KEYS), row_id="user_id"
    ).filter("block IS NOT NULL")
    return write_scratch_table(
        block_ratings.groupBy(*USER_KEYS, "block").agg(rated.alias("rated")), "segments"
    )


def _alias_segments(segments: DataFrame, side: str) -> DataFrame:
    return segments.toDF(*USER_KEYS, f"{side}_block", side)


def _join_segments_by_tile(segments: DataFrame) -> DataFrame:
    """Return the `pair_cnt` per user and tile, for tiles where the user has ratings in both blocks.

    Each user's segments are hashed into chunks, so every pair of chunks has its own self-join key.
    """
    chunk_counts = segments.groupBy(*USER_KEYS).agg(
        F.ceil(F.count("*") / USERS_PER_MATMUL).alias("chunks")
    )
    chunked = lookup(
        segments,
        (write_scratch_table(chunk_counts, "chunks"), USER_KEYS),
        row_id="block",
    ).selectExpr(
        *USER_KEYS,
        "struct(block, size(rated) AS size)",
        "pmod(hash(block), chunks)",
        "explode(sequence(0, chunks - 1))",
    )
    join_keys = [*USER_KEYS, "row", "col"]
    return (
        chunked.toDF(*USER_KEYS, "a", "row", "col")
        .repartition(shuffle_partitions(segments.sparkSession), *join_keys)
        .join(chunked.toDF(*USER_KEYS, "b", "col", "row"), join_keys)
        .filter("a.block <= b.block")
        .selectExpr(*USER_KEYS, "a.block", "b.block", "a.size * b.size")
        .toDF(*USER_KEYS, *TILE_KEYS, "pair_cnt")
    )


def _compute_tile_sums(batches: Iterator[pa.RecordBatch], size: int) -> np.ndarray:
    """Compute `SUMS` for every pair in a tile from user segments and pre-aggregated moments."""
    sums = np.zeros((len(SUMS), size, size))
    for batch in batches:
        moments = batch.filter(batch["n"].is_valid())
        for total, name in zip(sums, SUMS, strict=True):
            total[
                moments["left_slot"].to_numpy(), moments["right_slot"].to_numpy()
            ] += moments[name]
        users = batch.filter(batch["n"].is_null())
        for start in range(0, len(users), USERS_PER_PRODUCT):
            user_batch = users[start : start + USERS_PER_PRODUCT]
            (has_x, x), (has_y, y) = (
                _stars(user_batch[side], size) for side in ("left", "right")
            )
            factors = (
                (has_x, has_y),
                (x, has_y),
                (has_x, y),
                (x * x, has_y),
                (has_x, y * y),
                (x, y),
            )
            for total, (left, right) in zip(sums, factors, strict=True):
                total += left.T @ right
    return sums


def _stars(segments: pa.ListArray, size: int) -> np.ndarray:
    """Build two user-by-slot matrices: a has-rating indicator and the star ratings."""
    matrices = np.zeros((2, len(segments), size))
    ratings = segments.flatten()
    indices = np.repeat(
        np.arange(len(segments)), segments.value_lengths()
    ), ratings.field("slot")
    matrices[0][indices], matrices[1][indices] = 1, ratings.field("label")
    return matrices


def _compute_correlations(
    sums: np.ndarray, min_raters: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return co-rater counts and Pearson correlations, using 0 for undefined correlations."""
    n, x, y, xx, yy, xy = sums
    scaled_var_x = n * xx - x * x
    scaled_var_y = n * yy - y * y
    # Use a tolerance: rounding error can leave constant ratings with a nonzero variance.
    is_defined = (
        (n >= min_raters)
        & (scaled_var_x > 1e-12 * n * xx)
        & (scaled_var_y > 1e-12 * n * yy)
    )
    return n, (n * xy - x * y) / np.sqrt(
        np.where(is_defined, scaled_var_x * scaled_var_y, np.inf)
    )


def _top_k_per_row(
    own: int,
    other: int,
    counts: np.ndarray,
    similarity: np.ndarray,
    limit: int,
    decimals: int,
) -> pa.RecordBatch:
    rounded = np.round(similarity, decimals)
    if own == other:
        np.fill_diagonal(rounded, 0)
    top_cols = np.argsort(-rounded, axis=1, kind="stable")[:, :limit]
    rows, ranks = np.nonzero(np.take_along_axis(rounded, top_cols, axis=1) > 0)
    indices = rows, top_cols[rows, ranks]
    columns = [
        own + indices[0],
        other + indices[1],
        counts[indices].astype(np.int64),
        similarity[indices],
    ]
    return pa.record_batch(columns, ["own", "other", "co_rater_cnt", "similarity"])
