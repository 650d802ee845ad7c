"""Approximate nearest neighbour search by inner product, using shifted space-filling curves.

All vectors are sorted along several Hilbert curves by range partitioning (after Liao, Lopez and
Leutenegger, 2001). A query's candidates are the vectors within a window of its position on any
curve. Candidates are scored exactly, and the top-k results from all windows are merged.

The required window size depends on the data, so it is calibrated: a brute-force search gives the
ground truth for a sample of queries, and the smallest window that reaches the target recall is
used. Clustered vectors get narrow windows. For unstructured vectors the window grows with the
table, since no ordering can preserve their locality.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starcast.llm.batches import lengths_to_offsets, configure_workers
from starcast.llm.curves import Curves
from starcast.llm.tiles import all_pairs_tiles, with_blocks
from starcast.llm.vectors import as_matrix, is_valid_vector, sample_rows
from starcast.operators.ranking import top_per_group
from starcast.session import create_local_df
from starcast.storage.scratch import write_scratch_table

MIN_SEGMENT_ROWS = 256
MAX_SEGMENT_ROWS = 8_192
QUERIES_PER_TILE = 4_096
QUERIES_PER_MATMUL = 64
PAIRS_PER_RESCORE = 16_384
_MATCH_DDL = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class SearchSettings:
    """Result and index size settings. The two sample sizes bound what the driver collects."""

    neighbours: int = 20
    curves: int = 8
    target_recall: float = 0.96
    fit_rows: int = 10_000
    calibration_queries: int = 400
    seed: int = 11


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    settings: SearchSettings = SearchSettings(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return each query's nearest neighbours: `query_id, rank, vec_id, score` and `window` size.

    `score` is the double-precision inner product, with ties broken by ascending id. A query never
    matches its own id, and gets all other rows if there are too few. Rows with a null id or a null,
    zero or non-finite vector are skipped. Rows are deduplicated by id, keeping the largest vector
    in array order. Shorter vectors are zero-padded. Other columns are ignored.
    """
    configure_workers(vectors.sparkSession)
    # Duplicate vectors tie for every query, so keeping their k + 1 lowest ids loses no results.
    corpus = _prepare_points(vectors, id_col, vector_col, False)
    corpus = top_per_group(corpus, ["vector"], ["id"], settings.neighbours + 1).drop(
        "rank_no"
    )
    points = write_scratch_table(
        corpus.union(_prepare_points(queries, id_col, vector_col, True)), "points"
    )
    aggregates = (
        F.count_if(~F.col("is_query")),
        F.count_if("is_query"),
        F.max(F.size("vector")),
    )
    row_cnt, query_cnt, dim = points.agg(*aggregates).first()
    if not row_cnt or not query_cnt:
        matches = create_local_df(vectors.sparkSession, [], _MATCH_DDL)
        window = 0
    else:
        _, sample = sample_rows(points.filter("NOT is_query"), settings.fit_rows, dim)
        positions = _compute_curve_positions(
            points, Curves.fit(sample, settings.curves, settings.seed), dim, row_cnt
        )
        window = _calibrate_window(points, positions, dim, settings)
        matches = _search_windows(points, positions, dim, window, settings.neighbours)
    top_k = _merge_top_k(matches, settings.neighbours)
    return top_k.select(
        "query_id", "rank", "vec_id", "score", F.lit(window).alias("window")
    )


def _prepare_points(
    df: DataFrame, id_col: str, vector_col: str, is_query: bool
) -> DataFrame:
    return (
        df.filter(F.col(id_col).isNotNull() & is_valid_vector(vector_col))
        .groupBy(F.col(id_col).cast("long").alias("id"))
        .agg(F.max(vector_col).alias("vector"), F.lit(is_query).alias("is_query"))
    )


def _compute_curve_positions(
    points: DataFrame, curves: Curves, dim: int, row_cnt: int
) -> DataFrame:
    """Return `id, is_query, curve, place`, where `place` counts the preceding corpus vectors."""

    @F.arrow_udf("array<long>")
    def compute_keys(vectors: pa.Array, is_query: pa.Array) -> pa.Array:
        keys = curves.keys(as_matrix(vectors, dim), np.asarray(is_query))
        return pa.ListArray.from_arrays(
            np.arange(len(keys) + 1) * keys.shape[1], keys.ravel()
        )

    def add_running_count(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        running_cnt = 0
        for batch in batches:
            offsets = running_cnt + lengths_to_offsets(~np.asarray(batch["is_query"]))
            running_cnt = offsets[-1]
            yield batch.append_column("before", pa.array(offsets[:-1]))

    sort_cols = ("curve", "key", "id", "is_query")
    curve_keys = F.posexplode(compute_keys("vector", "is_query")).alias("curve", "key")
    partitioned = (
        points.select("id", "is_query", curve_keys)
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .select("id", "is_query", "curve", F.spark_partition_id().alias("range_no"))
        .mapInArrow(
            add_running_count,
            "id long, is_query boolean, curve int, range_no int, before long",
        )
    )
    partitioned = write_scratch_table(partitioned, "curves")
    sizes = dict(
        partitioned.groupBy("range_no").agg(F.count_if(~F.col("is_query"))).collect()
    )
    starts = F.lit(
        lengths_to_offsets([sizes.get(range_no, 0) for range_no in range(max(sizes))])
    )
    position = (
        starts[F.col("range_no")]
        + F.col("before")
        - F.col("curve").cast("long") * row_cnt
    )
    return partitioned.select("id", "is_query", "curve", position.alias("place"))


def _calibrate_window(
    points: DataFrame, positions: DataFrame, dim: int, settings: SearchSettings
) -> int:
    """Return the window radius needed to reach `target_recall` on a sample of queries."""
    sample_ids, sample = sample_rows(
        points.filter("is_query"), settings.calibration_queries, dim
    )

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["id"].to_numpy()
            matrix = as_matrix(batch["vector"], dim)
            for start in range(0, len(sample), QUERIES_PER_MATMUL):
                chunk = slice(start, start + QUERIES_PER_MATMUL)
                yield _top_k_matches(
                    sample_ids[chunk],
                    sample[chunk],
                    ids,
                    matrix,
                    True,
                    settings.neighbours,
                )

    scored = points.filter("NOT is_query").mapInArrow(brute_force_search, _MATCH_DDL)
    ground_truth = write_scratch_table(
        _merge_top_k(scored, settings.neighbours), "truth"
    )
    queries = positions.filter("is_query").selectExpr(
        "id AS query_id", "curve", "place AS origin"
    )
    corpus = positions.filter("NOT is_query").selectExpr(
        "id AS vec_id", "curve", "place"
    )
    # Both broadcasts are bounded by one row per sampled query, neighbour and curve.
    distances = (
        corpus.join(
            F.broadcast(queries.join(F.broadcast(ground_truth), "query_id")),
            ["vec_id", "curve"],
        )
        .groupBy("query_id", "vec_id")
        .agg(F.min(F.abs(F.col("place") - F.col("origin"))).alias("distance"))
    )
    radius = distances.agg(
        F.ceil(F.percentile("distance", settings.target_recall))
    ).first()[0]
    return max(radius or 0, 2 * settings.neighbours)


def _search_windows(
    points: DataFrame, positions: DataFrame, dim: int, window: int, limit: int
) -> DataFrame:
    """Split the curves into segments and search those that overlap each query's window."""
    segment_size = min(max(2 * window, MIN_SEGMENT_ROWS), MAX_SEGMENT_ROWS)
    is_query = F.col("is_query")
    radius = F.when(is_query, window).otherwise(0)
    first, last = (
        F.floor((F.col("place") + sign * radius) / segment_size) for sign in (-1, 1)
    )
    segmented = positions.withColumn("stretch", F.explode(F.sequence(first, last)))
    load = F.when(is_query, 1 / QUERIES_PER_TILE).otherwise(1 / MAX_SEGMENT_ROWS)
    tiles = all_pairs_tiles(
        with_blocks(segmented, ["curve", "stretch"], "id", load, ~is_query)
    )

    def rerank(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("is_query", "ascending"), ("place", "ascending")])
        ids = tile["id"].to_numpy()
        pos = tile["place"].to_numpy()
        matrix = as_matrix(tile["vector"], dim)
        corpus_cnt = (~tile["is_query"].to_numpy()).sum()
        matches = []
        for start in range(corpus_cnt, len(tile), QUERIES_PER_MATMUL):
            chunk = slice(start, start + QUERIES_PER_MATMUL)
            bounds = pos[chunk][0] - window, pos[chunk][-1] + window + 1
            candidates = slice(*np.searchsorted(pos[:corpus_cnt], bounds))
            mask = np.abs(pos[chunk, None] - pos[candidates]) <= window
            matches.append(
                _top_k_matches(
                    ids[chunk],
                    matrix[chunk],
                    ids[candidates],
                    matrix[candidates],
                    mask,
                    limit,
                )
            )
        return pa.Table.from_batches(matches, _MATCH_SCHEMA)

    return (
        tiles.filter("left_block < right_block")
        .select("curve", "stretch", "right_block", "id", "is_query", "place")
        .join(points, ["id", "is_query"])
        .groupBy("curve", "stretch", "right_block")
        .applyInArrow(rerank, _MATCH_DDL)
    )


_MATCH_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def _top_k_matches(
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    matrix: np.ndarray,
    mask: np.ndarray | bool,
    limit: int,
) -> pa.RecordBatch:
    """Return each query's top `limit` matches among the rows of `matrix` selected by `mask`.

    Matrix multiplication rounding varies by position, so it is only used to shortlist candidates.
    Final scores are summed in a fixed order, so equal vectors tie and all tasks score a pair alike.
    """
    mask = mask & (query_ids[:, None] != ids)
    if len(ids) > limit:
        approx_scores = np.where(mask, queries @ matrix.T, -np.inf)
        tolerance = (
            1e-12
            * np.linalg.norm(queries, axis=1)
            * np.linalg.norm(matrix, axis=1).max()
        )
        mask &= (
            approx_scores
            >= (np.partition(approx_scores, -limit, axis=1)[:, -limit] - tolerance)[
                :, None
            ]
        )
    query_idx, match_idx = np.nonzero(mask)
    score = np.empty(len(query_idx))
    for start in range(0, len(query_idx), PAIRS_PER_RESCORE):
        chunk = slice(start, start + PAIRS_PER_RESCORE)
        score[chunk] = (queries[query_idx[chunk]] * matrix[match_idx[chunk]]).cumsum(
            axis=1
        )[:, -1]
    order = np.lexsort((ids[match_idx], -score, query_idx))
    order = order[np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < limit]
    columns = [query_ids[query_idx[order]], ids[match_idx[order]], score[order]]
    return pa.record_batch(columns, _MATCH_SCHEMA)


def _merge_top_k(matches: DataFrame, limit: int) -> DataFrame:
    """Return each query's top distinct matches. Duplicates across curves share a dense rank."""
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = matches.withColumn("rank", F.dense_rank().over(rank_window))
    return ranked.filter(F.col("rank") <= limit).distinct()
