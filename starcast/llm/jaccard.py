"""Exact self-join of documents on the Jaccard similarity of their word shingles.

1. Deduplicate documents with identical shingle sets, keeping one representative.
2. Bucket documents by PartEnum signature, so that every similar pair shares a bucket.
3. Group candidates by the smallest id they share a bucket with, and compare each against a few
   blocks of its group. This connects a near-duplicate cluster of any size with linear work.
4. Compare all pairs in buckets that still span components, except within the largest component.

Pairs are only materialized inside a task, which returns their spanning forest. Shingles are
compared by their 64-bit hashes.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from starcast.llm.batches import bounded_slices, configure_workers
from starcast.llm.components import (
    connected_components,
    local_connected_components,
    with_component,
)
from starcast.llm.corpus import broadcast_if_few, is_in_hash_sample
from starcast.llm.partenum import PartEnum, build_common_feature_table, shingle_set
from starcast.llm.tiles import TILE_KEY, binary_tree_tiles, all_pairs_tiles, with_blocks
from starcast.operators.lookup import lookup
from starcast.storage.scratch import write_scratch_table

BLOCK_DOCUMENTS = 128
BLOCK_SHINGLES = 400_000
FEATURES_PER_MATMUL = 8_192
# Common shingles are estimated from a sample. They affect the signatures but never the result.
SAMPLE_SHINGLES = 4_000_000
MIN_COMMON_DOCUMENTS = 8
MAX_COMMON_SHINGLES = 250_000
# Composite key of the id and a short text hash, which distinguishes texts with a duplicate id.
_TEXT_KEY = ["id", "version"]


def cluster_near_duplicates(
    docs_df: DataFrame,
    shingle_size: int = 5,
    threshold: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return `id_col`, `n_shingles` and `component_id` (the cluster's smallest id) for each row.

    Two documents are connected when the Jaccard similarity of their `shingle_size`-word shingle
    sets is at least `threshold`, which is treated as an exact decimal. Texts that are null or have
    no words match nothing. Rows with a null id are dropped. Rows that share an id form one node:
    all are returned, and the node has the edges of all their texts. Other columns are ignored.
    """
    scheme = PartEnum(Fraction(str(threshold)))
    configure_workers(docs_df.sparkSession)
    texts_df = _prepare_texts(docs_df, id_col, text_col)
    summaries_df = write_scratch_table(
        _summarise_shingle_sets(texts_df, shingle_size), "sets"
    )
    components_df = _find_components(texts_df, summaries_df, shingle_size, scheme)
    counts_df = summaries_df.select(
        F.col("id").alias(id_col), F.col("size").alias("n_shingles")
    )
    return with_component(counts_df, components_df, id_col, id_col)


def drop_near_duplicates(
    docs_df: DataFrame,
    shingle_size: int = 5,
    threshold: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, from each `cluster_near_duplicates` cluster.

    Ties on id are broken by the text that sorts first. Rows with a null id are always kept.
    """
    id_counts_df = (
        cluster_near_duplicates(docs_df, shingle_size, threshold, id_col, text_col)
        .groupBy(
            F.col(id_col).alias("id"),
            (F.col(id_col) == F.col("component_id")).alias("first"),
        )
        .count()
    )
    duplicate_ids_df = write_scratch_table(
        id_counts_df.where("NOT first OR count > 1").drop("count"), "copies"
    )
    unique_df = docs_df.join(
        broadcast_if_few(duplicate_ids_df),
        docs_df[id_col] == duplicate_ids_df["id"],
        "left_anti",
    )
    tied_ids_df = duplicate_ids_df.where("first")
    if tied_ids_df.isEmpty():
        return unique_df
    tied_df = docs_df.join(
        broadcast_if_few(tied_ids_df), docs_df[id_col] == tied_ids_df["id"], "left_semi"
    )
    tied_df = tied_df.select(id_col, F.struct(text_col), F.struct("*")).toDF(
        "id", "order", "row"
    )
    deduped_df = tied_df.groupBy("id").agg(F.min_by("row", "order").alias("row"))
    return unique_df.unionByName(deduped_df.select("row.*"))


def _prepare_texts(docs_df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs_df.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"),
        F.hash(text_col).alias("version"),
        F.col(text_col).cast("binary").alias("text"),
    )


def _summarise_shingle_sets(texts_df: DataFrame, shingle_size: int) -> DataFrame:
    @F.arrow_udf("size long, digest binary")
    def summarise(texts: pa.Array) -> pa.Array:
        shingle_sets = (shingle_set(text.as_py(), shingle_size) for text in texts)
        rows = [(len(shingles), xxh3_128_digest(shingles)) for shingles in shingle_sets]
        return pa.array(rows, pa.struct({"size": pa.int64(), "digest": pa.binary()}))

    return texts_df.select(*_TEXT_KEY, summarise("text").alias("set")).select(
        *_TEXT_KEY, "set.*"
    )


def _find_components(
    texts_df: DataFrame, summaries_df: DataFrame, shingle_size: int, scheme: PartEnum
) -> DataFrame:
    duplicates_df = write_scratch_table(_find_exact_duplicates(summaries_df), "copies")
    deduped_df = texts_df.join(
        broadcast_if_few(duplicates_df.select(*_TEXT_KEY)), _TEXT_KEY, "left_anti"
    )
    shingle_count = summaries_df.agg(F.sum("size")).first()[0] or 1
    common_shingles = _find_common_shingles(
        deduped_df, shingle_size, SAMPLE_SHINGLES / shingle_count
    )
    buckets_df = write_scratch_table(
        _find_shared_signatures(deduped_df, shingle_size, scheme, common_shingles),
        "buckets",
    )

    groups_df = (
        buckets_df.groupBy("id").agg(F.min("mate").alias("home")).where("home < id")
    )
    members_df = groups_df.select(
        "home", F.explode(F.array("id", "home")).alias("id")
    ).distinct()
    candidate_ids_df = broadcast_if_few(
        write_scratch_table(buckets_df.select("id").distinct(), "candidates")
    )
    candidates_df = deduped_df.join(candidate_ids_df, "id", "left_semi")
    features_df = candidates_df.select(
        "id", _pack_shingle_set("text", shingle_size).alias("features")
    )
    set_size = (F.octet_length("features") / 8).cast("long")
    features_df = write_scratch_table(
        features_df.withColumn("size", set_size), "features"
    )

    initial_blocks_df = _assign_blocks(
        members_df.withColumn("active", F.lit(True)), features_df
    )
    components_df = connected_components(
        _verify_candidate_pairs(
            binary_tree_tiles(initial_blocks_df), features_df, scheme.threshold
        )
    )
    remaining_blocks_df = _assign_blocks(
        _find_cross_component_members(buckets_df, components_df), features_df
    )
    remaining_edges_df = _verify_candidate_pairs(
        all_pairs_tiles(remaining_blocks_df), features_df, scheme.threshold
    )
    return connected_components(
        components_df.union(remaining_edges_df).union(
            duplicates_df.select("id", "first")
        )
    )


def _find_exact_duplicates(summaries_df: DataFrame) -> DataFrame:
    """Return texts with the same shingle set as a smaller id; `first` is the smallest such id."""
    canonical_ids_df = (
        summaries_df.where("size > 0")
        .groupBy("digest")
        .agg(F.min("id").alias("first"), F.max("id").alias("last"))
        .where("first < last")
        .drop("last")
    )
    joined_df = lookup(
        summaries_df,
        (write_scratch_table(canonical_ids_df, "firsts"), ["digest"]),
        row_id="id",
    )
    return joined_df.where("first < id").select(*_TEXT_KEY, "first")


def _pack_shingle_set(text_col: str, shingle_size: int) -> Column:
    @F.arrow_udf("binary")
    def pack_shingles(texts: pa.Array) -> pa.Array:
        return pa.array(
            [shingle_set(text.as_py(), shingle_size).tobytes() for text in texts],
            pa.binary(),
        )

    return pack_shingles(text_col)


def _find_common_shingles(
    texts_df: DataFrame, shingle_size: int, sample_fraction: float
) -> np.ndarray:
    @F.arrow_udf("array<long>")
    def extract_shingles(texts: pa.Array) -> pa.Array:
        shingle_sets = [
            shingle_set(text.as_py(), shingle_size).view(np.int64) for text in texts
        ]
        return pa.array(shingle_sets, pa.list_(pa.int64()))

    top_shingles_df = (
        texts_df.where(is_in_hash_sample("id", sample_fraction))
        .select(F.explode(extract_shingles("text")).alias("shingle"))
        .groupBy("shingle")
        .count()
        .where(F.col("count") >= MIN_COMMON_DOCUMENTS)
        .orderBy(F.desc("count"), "shingle")
        .limit(MAX_COMMON_SHINGLES)
    )
    return (
        write_scratch_table(top_shingles_df, "common")
        .toArrow()["shingle"]
        .to_numpy()
        .view(np.uint64)
    )


def _find_shared_signatures(
    texts_df: DataFrame,
    shingle_size: int,
    scheme: PartEnum,
    common_shingles: np.ndarray,
) -> DataFrame:
    """Return `signature, id, mate` for signatures shared by multiple texts.

    `mate` is a low id with the same signature, not necessarily the global minimum. Only the
    smallest id per signature in each batch is matched against other batches, so a hot signature
    does not skew a single task.
    """
    common_shingles_bc = texts_df.sparkSession.sparkContext.broadcast(common_shingles)

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        common_table = build_common_feature_table(common_shingles_bc.value)
        for batch in (
            b[row_slice]
            for b in batches
            for row_slice in bounded_slices(b["text"])
            if len(b)
        ):
            shingle_sets = (
                shingle_set(text.as_py(), shingle_size) for text in batch["text"]
            )
            signatures_per_doc = [
                scheme.signatures(shingles, common_table) for shingles in shingle_sets
            ]
            signatures = np.concatenate(signatures_per_doc).view(np.int64)
            ids = np.repeat(
                batch["id"].to_numpy(), [len(sigs) for sigs in signatures_per_doc]
            )
            bucket_indices, unique_signatures = pd.factorize(signatures)
            min_ids = np.full(len(unique_signatures), np.iinfo(np.int64).max)
            np.minimum.at(min_ids, bucket_indices, ids)
            leader_ids = pa.array(
                min_ids[bucket_indices],
                mask=np.bincount(bucket_indices)[bucket_indices] == 1,
            )
            yield pa.record_batch(
                [signatures, ids, leader_ids], ["signature", "id", "leader"]
            )

    # Sort so that a retried task builds the same batches and partitions its rows identically.
    sorted_df = texts_df.sortWithinPartitions(*_TEXT_KEY).select("id", "text")
    signatures_df = sorted_df.mapInArrow(
        compute_signatures, "signature long, id long, leader long"
    )
    salt = F.when(F.col("id") != F.col("leader"), F.col("id"))
    bucket_window = Window.partitionBy("signature", salt)
    min_bucket_member = F.least(F.min("id").over(bucket_window), "leader")
    is_shared = F.col("leader").isNotNull() | (F.count("*").over(bucket_window) > 1)
    flagged_df = signatures_df.select(
        "signature", "id", min_bucket_member.alias("mate"), is_shared.alias("is_shared")
    )
    return flagged_df.where("is_shared").drop("is_shared")


def _find_cross_component_members(
    buckets_df: DataFrame, components_df: DataFrame
) -> DataFrame:
    """Return members of buckets that span components, grouped by the smallest component id.

    Members of a group's largest component are marked inactive, since they do not need to be
    compared with each other.
    """
    labelled_df = with_component(
        buckets_df.select("signature", "id"), components_df, "id", "signature"
    )
    spanning_buckets_df = (
        labelled_df.groupBy("signature")
        .agg(F.min("component_id").alias("home"), F.max("component_id").alias("last"))
        .where("home < last")
        .drop("last")
    )
    members_df = lookup(
        labelled_df,
        (write_scratch_table(spanning_buckets_df, "spanning"), ["signature"]),
        row_id="id",
    )
    members_df = (
        members_df.where("home IS NOT NULL")
        .select("home", "id", "component_id")
        .distinct()
    )
    members_df = write_scratch_table(members_df, "members")
    largest_components_df = (
        members_df.groupBy("home", "component_id")
        .count()
        .groupBy("home")
        .agg(
            F.max_by("component_id", F.struct("count", "component_id")).alias("largest")
        )
    )
    joined_df = lookup(
        members_df,
        (write_scratch_table(largest_components_df, "largest"), ["home"]),
        row_id="id",
    )
    return joined_df.select(
        "home", "id", (F.col("component_id") != F.col("largest")).alias("active")
    )


def _assign_blocks(members_df: DataFrame, features_df: DataFrame) -> DataFrame:
    member_sizes_df = write_scratch_table(
        members_df.join(features_df.select("id", "size"), "id"), "members"
    )
    weight = F.greatest(F.col("size") / BLOCK_SHINGLES, F.lit(1 / BLOCK_DOCUMENTS))
    return with_blocks(
        member_sizes_df, ["home"], "id", F.least(weight, F.lit(1.0)), F.col("active")
    )


def _verify_candidate_pairs(
    tiles_df: DataFrame, features_df: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return a spanning forest of the pairs in each tile that meet the Jaccard threshold."""
    numerator, denominator = threshold.as_integer_ratio()

    def build_spanning_forest(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("id")
        shingle_sets = [
            np.frombuffer(packed, np.uint64) for packed in tile["features"].to_pylist()
        ]
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        intersection_sizes = _pairwise_intersection_sizes(shingle_sets)
        is_similar = (
            intersection_sizes * denominator
            >= (sizes[:, None] + sizes - intersection_sizes) * numerator
        )
        ids = tile["id"].to_numpy()
        roots = ids[
            local_connected_components(len(ids), *np.nonzero(np.triu(is_similar, 1)))
        ]
        return pa.table({"id": ids[ids != roots], "root": roots[ids != roots]})

    tile_features_df = tiles_df.select("home", *TILE_KEY, "id").join(
        features_df.drop("size"), "id"
    )
    return tile_features_df.groupBy("home", *TILE_KEY).applyInArrow(
        build_spanning_forest, "id long, root long"
    )


def _pairwise_intersection_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying incidence matrices.

    Only the off-diagonal entries are meaningful.
    """
    row_idx = np.repeat(np.arange(len(sets)), [len(features) for features in sets])
    col_idx, _ = pd.factorize(np.concatenate(sets))
    is_shared = np.bincount(col_idx) > 1
    row_idx = row_idx[is_shared[col_idx]]
    col_idx = (is_shared.cumsum() - 1)[col_idx[is_shared[col_idx]]]
    counts = np.zeros((len(sets), len(sets)), np.int64)
    for start in range(0, is_shared.sum(), FEATURES_PER_MATMUL):
        in_chunk = (col_idx >= start) & (col_idx < start + FEATURES_PER_MATMUL)
        incidence = np.zeros(
            (len(sets), col_idx[in_chunk].max() - start + 1), np.float32
        )
        incidence[row_idx[in_chunk], col_idx[in_chunk] - start] = 1
        counts += (incidence @ incidence.T).astype(np.int64)
    return counts
