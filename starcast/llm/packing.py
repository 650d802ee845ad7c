"""Sequence packing for training examples, modelled as vector bin packing.

Each sequence has three limits: tokens, segments and loss tokens (tokens that contribute to the
loss). The last keeps training steps evenly weighted when only responses are trained on, as in
instruction tuning. Sequences are filled one at a time with the dot-product heuristic (Panigrahy et
al., 2011), which picks the example whose demand vector best aligns with the remaining capacity.
"""

import math
from collections.abc import Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starcast.llm.batches import TOKEN_TYPE, lengths_to_offsets, configure_workers
from starcast.storage.scratch import write_scratch_table

PLACEMENT_COLUMNS = ("sequence_id", "offset")
CHUNK_FIELDS = ("start", "length", "loss_tokens")
CHUNKS_PER_RUN = 64
MAX_POOL_SIZE = 2**16
# A pool is skewed if it exceeds twice its target size plus this margin for random variation.
POOL_SLACK = 64
IDS_PER_POOL = 2**24


@dataclass(frozen=True)
class SequenceLimits:
    """Capacity limits for one packed sequence."""

    tokens: int = 2048
    segments: int = 256
    loss_tokens: int = 2048

    def __post_init__(self) -> None:
        if min(astuple(self)) < 1:
            raise ValueError(f"Every limit must be at least 1: {self}.")


def chunk_examples(
    examples: DataFrame,
    token_ids: Column,
    limits: SequenceLimits = SequenceLimits(),
    loss_mask: Column | None = None,
    id_col: str = "doc_id",
) -> DataFrame:
    """Split examples into chunks, only where needed to fit the sequence limits.

    `loss_mask` has one byte per token, with 0 excluding the token from the loss. Tokens past its
    end, or with no mask, are loss tokens. Returns one row per chunk with `id_col, start, length,
    loss_tokens, token_ids, loss_mask` and `doc_tokens`, the full example length. Rows are chunked
    independently, regardless of id. Examples with null or empty token ids produce no chunks.
    """
    configure_workers(examples.sparkSession)
    token_cnt = (F.octet_length("token_ids") / TOKEN_TYPE.itemsize).cast("long")
    if loss_mask is None:
        loss_mask = F.lit(None).cast("binary")
        chunks = _fixed_size_chunks(token_cnt, limits)
    else:
        chunks = _chunks_by_loss_limit(token_cnt, F.col("loss_mask"), limits)

    # Explode copies the token ids to each output row, so split long examples into runs first.
    run_starts = F.sequence(F.lit(1), F.size("cuts") + 1, F.lit(CHUNKS_PER_RUN))
    run = F.slice("cuts", F.col("run_start"), CHUNKS_PER_RUN)
    return (
        examples.select(
            id_col, token_ids.alias("token_ids"), loss_mask.alias("loss_mask")
        )
        .withColumns({"doc_tokens": token_cnt, "cuts": chunks})
        .withColumn("run_start", F.explode(run_starts))
        .withColumns({"cuts": run, "skipped": F.get(run, 0)["start"]})
        .withColumns(
            _slice_tokens(F.col("skipped"), F.lit(CHUNKS_PER_RUN * limits.tokens))
        )
        .select("*", F.inline_outer("cuts"))
        .filter("length > 0")
        .withColumns(_slice_tokens(F.col("start") - F.col("skipped"), F.col("length")))
        .select(id_col, *CHUNK_FIELDS, "token_ids", "loss_mask", "doc_tokens")
    )


def pack_examples(
    chunks: DataFrame,
    limits: SequenceLimits = SequenceLimits(),
    keys: tuple[str, ...] = ("doc_id", "start"),
    pool_size: int = 4096,
) -> DataFrame:
    """Assign each row a `sequence_id` and `offset` based on its `length` and `loss_tokens`.

    Rows are hash-partitioned by `keys` and length into pools of about `pool_size`, each packed by
    one task. Ties are broken by ascending key, so the result is independent of input partitioning.
    Rows with duplicate or null keys are all packed; if they would skew a pool, rows are partitioned
    by input position instead. Null sizes count as 0, and existing `sequence_id` and `offset`
    columns are replaced. The job fails if a single row exceeds a limit.
    """
    if not 1 <= pool_size <= MAX_POOL_SIZE:
        raise ValueError(
            f"pool_size must be between 1 and {MAX_POOL_SIZE}, not {pool_size}."
        )
    configure_workers(chunks.sparkSession)
    # Give each row a unique initial sequence id, and materialize it so it is stable across retries.
    with_ids = chunks.drop(*PLACEMENT_COLUMNS).withColumn(
        "sequence_id", F.monotonically_increasing_id()
    )
    staged = write_scratch_table(with_ids, "pieces")
    schema = StructType(list(staged.schema)).add("offset", "long")

    def pack_pool(pool_key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        rows = pa.Table.from_struct_array(rows["row"]).sort_by(
            [(k, "ascending") for k in keys]
        )
        tokens, loss_tokens = (
            rows[c].fill_null(0).to_numpy() for c in ("length", "loss_tokens")
        )
        sequence_ids, offsets = place_by_dot_product(tokens, loss_tokens, limits)
        sequence_ids += pool_key[0].as_py() * IDS_PER_POOL
        return pa.table(
            [*rows.columns, sequence_ids, offsets],
            [*rows.column_names, *PLACEMENT_COLUMNS],
        )

    row = F.struct("*").dropFields("sequence_id")
    pooled = staged.select(
        _assign_pool(staged, keys, pool_size).alias("pool"), row.alias("row")
    )
    return pooled.groupBy("pool").applyInArrow(pack_pool, schema)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate chunks into one row per sequence: `token_ids, loss_mask, segment_lengths`."""
    mask = F.rpad(
        F.coalesce("loss_mask", F.lit(b"")), F.col("length").cast("int"), F.lit(b"\x01")
    )
    segment = F.struct("offset", "length", "token_ids", mask.alias("loss_mask"))
    segments = F.array_sort(F.collect_list(segment))

    def concat_field(name: str) -> Column:
        return F.aggregate(
            segments[name], F.lit(b""), lambda acc, x: F.concat(acc, x)
        ).alias(name)

    return packed.groupBy("sequence_id").agg(
        concat_field("token_ids"),
        concat_field("loss_mask"),
        segments["length"].alias("segment_lengths"),
    )


def place_by_dot_product(
    tokens: np.ndarray, loss_tokens: np.ndarray, limits: SequenceLimits
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sequence id and offset of each example in a pool, breaking ties by input order."""
    if len(tokens) and (
        tokens.max() > limits.tokens or loss_tokens.max() > limits.loss_tokens
    ):
        raise ValueError(f"An example is over {limits} by itself; cut it first.")
    sequence_ids, offsets = np.zeros((2, len(tokens)), np.int64)
    # Demand and remaining capacity are both normalized by their limit. Every example uses one
    # segment, so that term of the dot product is the same for all and is omitted.
    token_weights = tokens / limits.tokens**2
    loss_weights = loss_tokens / limits.loss_tokens**2
    pending = np.ones(len(tokens), bool)
    current_id = 0
    while pending.any():
        token_capacity, segment_capacity, loss_capacity = astuple(limits)
        candidates = np.flatnonzero(pending)
        while segment_capacity and len(candidates):
            scores = (
                token_weights[candidates] * token_capacity
                + loss_weights[candidates] * loss_capacity
            )
            best = candidates[scores.argmax()]
            sequence_ids[best], offsets[best], pending[best] = (
                current_id,
                limits.tokens - token_capacity,
                False,
            )
            token_capacity -= tokens[best]
            loss_capacity -= loss_tokens[best]
            segment_capacity -= 1
            fits = (tokens[candidates] <= token_capacity) & (
                loss_tokens[candidates] <= loss_capacity
            )
            candidates = candidates[fits & (candidates != best)]
        current_id += 1
    return sequence_ids, offsets


def _assign_pool(df: DataFrame, keys: tuple[str, ...], pool_size: int) -> Column:
    """Hash each row to a pool by keys and length, falling back to its unique id on skew."""
    pool_cnt = F.lit(max(math.ceil(df.count() / pool_size), 1))
    pool_by_keys = F.pmod(F.xxhash64(*keys, "length"), pool_cnt)
    max_pool_rows = df.groupBy(pool_by_keys).count().agg(F.max("count")).first()[0] or 0
    is_skewed = max_pool_rows > 2 * pool_size + POOL_SLACK
    return F.pmod(F.xxhash64("sequence_id"), pool_cnt) if is_skewed else pool_by_keys


def _slice_tokens(start: Column, length: Column) -> dict[str, Column]:
    start = start.cast("int")
    length = length.cast("int")
    itemsize = TOKEN_TYPE.itemsize
    return {
        "token_ids": F.substring("token_ids", start * itemsize + 1, length * itemsize),
        "loss_mask": F.substring("loss_mask", start + 1, length),
    }


def _fixed_size_chunks(token_cnt: Column, limits: SequenceLimits) -> Column:
    chunk_size = F.lit(min(limits.tokens, limits.loss_tokens))

    def build_chunk(start: Column) -> Column:
        length = F.least(token_cnt - start, chunk_size)
        return F.struct(
            start.alias("start"), length.alias("length"), length.alias("loss_tokens")
        )

    return F.transform(F.sequence(F.lit(0), token_cnt, chunk_size), build_chunk)


def _chunks_by_loss_limit(
    token_cnt: Column, mask: Column, limits: SequenceLimits
) -> Column:
    def iter_chunks(token_cnt: int, mask: bytes) -> Iterator[tuple]:
        is_loss_token = (
            np.frombuffer(mask[:token_cnt].ljust(token_cnt, b"\x01"), np.uint8) != 0
        )
        prefix_sums = lengths_to_offsets(is_loss_token)
        start = 0
        while start < token_cnt:
            end = (
                np.searchsorted(
                    prefix_sums, prefix_sums[start] + limits.loss_tokens, side="right"
                )
                - 1
            )
            end = min(end, start + limits.tokens)
            yield start, end - start, prefix_sums[end] - prefix_sums[start]
            start = end

    @F.arrow_udf("array<struct<start long, length long, loss_tokens long>>")
    def compute_chunks(token_cnts: pa.Array, masks: pa.Array) -> pa.Array:
        rows = zip(
            token_cnts.fill_null(0).to_pylist(),
            masks.fill_null(b"").to_pylist(),
            strict=True,
        )
        chunk_type = pa.struct(dict.fromkeys(CHUNK_FIELDS, pa.int64()))
        return pa.array([list(iter_chunks(*row)) for row in rows], pa.list_(chunk_type))

    return compute_chunks(token_cnt, mask)
