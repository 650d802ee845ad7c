"""Semantic deduplication of embeddings within spherical k-means cells (Abbas et al., 2023).

Each vector is assigned to the cell of its nearest centroid, its home cell. To find pairs that span
a cell boundary, it is also replicated to every cell with a nearby boundary. Within a cell, blocks
of home vectors are multiplied with each other and with blocks of replicas. Tasks return link
counts and a spanning forest rather than the matching pairs.

Cost is linear in the size of large duplicate groups. Identical vectors are deduplicated before
comparison. Vectors within half the threshold angle of their centroid form the cell's core. They
are guaranteed to match each other, so they are counted and compared only with the rest of the cell.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.llm.batches import lengths_to_offsets, configure_workers
from starcast.llm.components import (
    connected_components,
    local_connected_components,
    with_component,
)
from starcast.llm.tiles import TILE_KEY, all_pairs_tiles, with_blocks
from starcast.llm.vectors import as_matrix, is_valid_vector, sample_rows, normalise_rows
from starcast.operators.lookup import lookup
from starcast.storage.scratch import write_scratch_table

ROWS_PER_MATMUL = 512
ROUNDING_TOLERANCE = 1e-9
_CELL_KEY = ["label", "cell"]
_DIGEST_KEY = ["digest", "second_digest"]


@dataclass(frozen=True)
class CellSettings:
    """Settings for k-means partitioning. Centroids are fitted on at most `fit_rows` vectors."""

    rows_per_cell: int = 512
    max_cells: int = 8_192
    fit_rows: int = 65_536
    iterations: int = 10
    block_rows: int = 512
    # Replication distance from a cell boundary, as a multiple of the typical per-axis distance
    # between two vectors at the similarity threshold. Infinity makes the search exact.
    margin: float = 2.0


def find_near_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.93,
    settings: CellSettings = CellSettings(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label: str | None = None,
) -> DataFrame:
    """Return `n_links`, `component_id` (the smallest connected id) and a `kept` flag for each id.

    Two vectors are linked if their double-precision cosine similarity is at least `threshold` and,
    when a `label` column is given, their labels are equal and non-null. Null, zero and non-finite
    vectors are never linked. Rows with a null id are dropped, and duplicate ids resolve to the
    largest valid vector in sort order. Shorter vectors are zero-padded. Other columns are ignored.
    """
    configure_workers(embeddings.sparkSession)
    points = write_scratch_table(
        _prepare_points(embeddings, id_col, vector_col, label), "points"
    )
    unique_points = (
        points.filter("vector IS NOT NULL")
        .groupBy(*_DIGEST_KEY, "label")
        .agg(F.min("id"), F.count("*"), F.first("vector"))
        .toDF(*_DIGEST_KEY, "label", "id", "copies", "vector")
    )
    unique_points = write_scratch_table(unique_points, "distinct")
    links = write_scratch_table(
        _find_similarity_links(unique_points, threshold, settings), "links"
    )

    counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    n_links = F.coalesce("links", F.lit(0)) + F.col("copies") - 1
    results = unique_points.join(counts, "id", "left").select(
        *_DIGEST_KEY, "id", n_links.alias("n_links")
    )
    components = connected_components(links.select("id", "root"))
    results = with_component(
        write_scratch_table(results, "counts"), components, "id", "id"
    ).drop("id")
    output_df = points.select("id", *_DIGEST_KEY)
    output_df = lookup(
        output_df, (write_scratch_table(results, "outcomes"), _DIGEST_KEY), row_id="id"
    )
    component_id = F.coalesce("component_id", "id")
    return output_df.select(
        F.col("id").alias(id_col),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        (component_id == F.col("id")).alias("kept"),
    )


def spherical_k_means(
    sample: np.ndarray, k: int, iterations: int, threshold: float
) -> np.ndarray:
    """Fit up to `k` unit centroids to a shuffled sample of unit vectors.

    A centroid is dropped if its cosine similarity to an earlier one is at least `threshold`, which
    avoids splitting a dense cluster across many cells.
    """
    centroids = sample[:k]
    for _ in range(iterations):
        is_distinct = [
            not (centroids[:i] @ c >= threshold).any() for i, c in enumerate(centroids)
        ]
        centroids = centroids[np.array(is_distinct, bool)]
        sums = np.zeros_like(centroids)
        for start in range(0, len(sample), ROWS_PER_MATMUL):
            batch = sample[start : start + ROWS_PER_MATMUL]
            np.add.at(sums, (batch @ centroids.T).argmax(axis=1), batch)
        is_nonzero = sums.any(axis=1)
        centroids[is_nonzero] = normalise_rows(sums[is_nonzero])
    return centroids


def _prepare_points(
    df: DataFrame, id_col: str, vector_col: str, label: str | None
) -> DataFrame:
    """Deduplicate by id, null out vectors that cannot be linked, and add a 128-bit digest."""
    group_key = F.lit(0) if label is None else F.col(label)
    row = F.struct(F.col(vector_col).alias("vector"), group_key.alias("label"))
    digests = {name: F.xxhash64(F.lit(name), "label", "vector") for name in _DIGEST_KEY}
    return (
        df.filter(F.col(id_col).isNotNull())
        .groupBy(F.col(id_col).cast("long").alias("id"))
        .agg(
            F.max(
                F.when(is_valid_vector(vector_col) & group_key.isNotNull(), row)
            ).alias("row")
        )
        .select("id", "row.*")
        .withColumns(digests)
    )


def _find_similarity_links(
    points: DataFrame, threshold: float, settings: CellSettings
) -> DataFrame:
    """Return `id, links, root` rows for unique points, counting each link once per endpoint."""
    sizes = points.groupBy("label").agg(
        F.count("*").alias("rows"), F.max(F.size("vector")).alias("width")
    )
    max_rows, dim = (
        value or 1 for value in sizes.agg(F.max("rows"), F.max("width")).first()
    )
    _, sample = sample_rows(points, settings.fit_rows, dim)
    n_cells = min(math.ceil(max_rows / settings.rows_per_cell), settings.max_cells)
    centroids = spherical_k_means(
        normalise_rows(sample), n_cells, settings.iterations, threshold
    )
    assignment = _assign_cells(
        points.sparkSession, centroids, threshold, settings.margin
    )
    cols = ("id", "label", "copies", "vector")
    assigned = write_scratch_table(
        points.withColumn("place", assignment).select(*cols, "place.*"), "cells"
    )

    cores = assigned.filter("is_core").groupBy("label", F.col("home").alias("cell"))
    cores = cores.agg(F.sum("copies").alias("core_size"), F.min("id").alias("root"))
    members = assigned.withColumn("cell", F.explode("cells")).drop("vector", "cells")
    members = lookup(
        members, (write_scratch_table(cores, "cores"), _CELL_KEY), row_id="id"
    )
    is_home_cell = F.col("cell") == F.col("home")
    in_core = is_home_cell & F.col("is_core")
    is_active = F.when(F.col("core_size").isNull(), is_home_cell).otherwise(~in_core)
    blocks = with_blocks(
        members, _CELL_KEY, "id", F.lit(1 / settings.block_rows), is_active
    )

    def find_links(tile: pa.Table) -> pa.Table:
        return _link_tile(tile.sort_by("id"), dim, threshold)

    return (
        all_pairs_tiles(blocks)
        .select("id", "cell", "block", *TILE_KEY)
        .join(assigned, "id")
        .groupBy(*_CELL_KEY, *TILE_KEY)
        .applyInArrow(find_links, "id long, links long, root long")
        .union(members.filter(in_core).selectExpr("id", "core_size - copies", "root"))
    )


def _assign_cells(
    spark: SparkSession, centroids: np.ndarray, threshold: float, margin: float
) -> Column:
    """Return a struct of each vector's `home` cell, `is_core` flag and all assigned `cells`."""
    broadcast_centroids = spark.sparkContext.broadcast(centroids)
    dim = centroids.shape[1]
    # If a boundary separates two vectors, one of them is within half their distance of it.
    radius = math.sqrt(max(2 - 2 * threshold, 0)) * min(margin / math.sqrt(dim), 0.5)
    core_cosine = math.sqrt((1 + threshold) / 2) + ROUNDING_TOLERANCE

    @F.arrow_udf("home int, is_core boolean, cells array<int>")
    def assign_batch(vectors: pa.Array) -> pa.Array:
        centres, results = broadcast_centroids.value, []
        for start in range(0, len(vectors), ROWS_PER_MATMUL):
            batch = as_matrix(vectors[start : start + ROWS_PER_MATMUL], dim)
            cosines = normalise_rows(batch) @ centres.T
            home = cosines.argmax(axis=1)
            max_cosine = cosines.max(axis=1)
            centre_dists = np.sqrt(np.maximum(2 - 2 * centres[home] @ centres.T, 0))
            is_near = (
                max_cosine[:, None] - cosines
                <= radius * centre_dists + ROUNDING_TOLERANCE
            )
            cell_ids = np.nonzero(is_near)[1].astype(np.int32)
            cells = pa.ListArray.from_arrays(
                lengths_to_offsets(is_near.sum(axis=1)), cell_ids
            )
            columns = [
                pa.array(home, pa.int32()),
                pa.array(max_cosine >= core_cosine),
                cells,
            ]
            results.append(
                pa.StructArray.from_arrays(columns, ["home", "is_core", "cells"])
            )
        return pa.concat_arrays(results)

    return assign_batch("vector")


def _link_tile(tile: pa.Table, dim: int, threshold: float) -> pa.Table:
    cell, left_block, right_block = (
        tile[name][0].as_py() for name in ("cell", *TILE_KEY)
    )
    ids, copies, block, home = (
        tile[c].to_numpy() for c in ("id", "copies", "block", "home")
    )
    left = np.flatnonzero(block == left_block)
    right = np.flatnonzero(block == right_block)
    unit_vectors = normalise_rows(as_matrix(tile["vector"], dim))
    is_linked = unit_vectors[left] @ unit_vectors[right].T >= threshold
    src, dst = np.nonzero(
        np.triu(is_linked, 1) if left_block == right_block else is_linked
    )
    pairs = np.array([left[src], right[dst]])
    src, dst = np.where(home[pairs[0]] == cell, pairs, pairs[::-1])

    # Count each link once, in an endpoint's home cell. If it appears in both, use the lower cell.
    cells = tile["cells"].combine_chunks()
    membership_keys = np.asarray(pc.list_parent_indices(cells)) << 32 | np.asarray(
        cells.flatten()
    )
    counted_elsewhere = (home[dst] < cell) & np.isin(
        src << 32 | home[dst], membership_keys
    )
    should_count = (home[src] == cell) & ~counted_elsewhere
    src, dst = src[should_count], dst[should_count]

    links = np.bincount(src, copies[dst], len(ids)) + np.bincount(
        dst, copies[src], len(ids)
    )
    roots = ids[local_connected_components(len(ids), src, dst)]
    return pa.table({"id": ids, "links": links.astype(np.int64), "root": roots}).filter(
        links > 0
    )
