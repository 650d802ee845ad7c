"""Tests for tokenization, chunking and sequence packing: round trips, limits and padding."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starcast.llm import packing, queries, tokenizing
from starcast.llm.batches import pack_ids
from starcast.llm.corpus import read_corpus, resolve_tokenizer_path
from starcast.llm.packing import SequenceLimits
from starcast.session import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_clashing_columns,
)
from tests.support import collect_sorted


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(queries.WORD_VOCABULARY))


def reference_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def assert_gapless(rows: list, max_tokens: int) -> None:
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= max_tokens


def test_token_ids_match_reference_tokenizer(spark, tokenizer):
    texts = [
        *EDGE_CASE_TEXTS,
        "It's ÉCOLE é ́x\x1cy ΟΔΟΣ a<|endoftext|>b",
        generate_text(9000, 1),
    ]
    ids_col = tokenizing.word_token_ids(
        spark, "text", resolve_tokenizer_path(queries.WORD_VOCABULARY), 1
    )
    actual = [
        row[0]
        for row in make_documents_df(spark, enumerate(texts)).select(ids_col).collect()
    ]
    assert actual == [
        pack_ids([*reference_token_ids(tokenizer, text), 1]) for text in texts
    ]


def test_word_cache_eviction_does_not_change_encoding(tokenizer, monkeypatch):
    monkeypatch.setattr(tokenizing, "MAX_REMEMBERED_BYTES", 5_000)
    encoder = tokenizing._WordEncoder(tokenizer.to_str())
    for text in (generate_text(200, seed, "ka lo mi") for seed in range(12)):
        assert encoder.encode(pa.array([text]))[0].as_py() == pack_ids(
            reference_token_ids(tokenizer, text)
        )


def test_encodes_words_containing_the_separator(tokenizer):
    texts = [
        f"ring{tokenizing._SEPARATOR} the {tokenizing._SEPARATOR} bell",
        " the  end ",
    ]
    actual = tokenizing._WordEncoder(tokenizer.to_str()).encode(pa.array(texts))
    assert actual.to_pylist() == [
        pack_ids(reference_token_ids(tokenizer, text)) for text in texts
    ]


def test_rejects_whitespace_preserving_tokenizer(spark):
    with pytest.raises(ValueError, match="each word on its own"):
        tokenizing.word_token_ids(
            spark, "text", resolve_tokenizer_path("byte_bpe_50k.json")
        )


def test_dot_product_packing_pairs_complementary_examples():
    # Packing by length alone would put both examples with one loss token in the first sequence.
    lengths = np.array([5, 5, 5, 5])
    loss_tokens = np.array([1, 1, 5, 5])
    sequence_ids, offsets = packing.place_by_dot_product(
        lengths, loss_tokens, SequenceLimits(10, 4, 6)
    )
    assert (sequence_ids.tolist(), offsets.tolist()) == ([0, 1, 0, 1], [5, 5, 0, 0])


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(1, 32), st.integers(0, 12)), max_size=60))
def test_packing_respects_token_example_and_loss_limits(examples):
    lengths, loss_tokens = np.array(examples, int).reshape(-1, 2).T
    sequence_ids, offsets = packing.place_by_dot_product(
        lengths, loss_tokens, SequenceLimits(32, 3, 12)
    )
    for sequence_id in set(sequence_ids):
        indices = np.flatnonzero(sequence_ids == sequence_id)
        indices = indices[np.argsort(offsets[indices])]
        assert (
            lengths[indices].sum() <= 32
            and len(indices) <= 3
            and loss_tokens[indices].sum() <= 12
        )
        assert offsets[indices].tolist() == [0, *lengths[indices].cumsum()[:-1]]


def test_rejects_example_exceeding_a_limit():
    with pytest.raises(ValueError, match="cut it first"):
        packing.place_by_dot_product(
            np.array([4]), np.array([4]), SequenceLimits(8, 8, 3)
        )


def test_instruction_examples_round_trip_through_packing(spark):
    # Synthetic prompts and responses: only response tokens contribute to the loss.
    rng = random.Random(3)
    limits = SequenceLimits(64, 4, 24)
    masks = [
        bytes(rng.randrange(90)) + b"\x01" * rng.randint(1, 40) for _ in range(150)
    ]
    ids = [pack_ids([rng.randrange(50_000) for _ in mask]) for mask in masks]
    examples_df = create_local_df(
        spark, zip(range(150), ids, masks), "doc_id long, ids binary, mask binary"
    )
    chunks_df = packing.chunk_examples(examples_df, F.col("ids"), limits, F.col("mask"))
    packed_df = packing.pack_examples(chunks_df, limits, pool_size=100)
    sequences = {
        row.sequence_id: row for row in packing.assemble_sequences(packed_df).collect()
    }
    for row in sequences.values():
        assert len(row.loss_mask) == sum(row.segment_lengths) <= 64
        assert len(row.segment_lengths) <= 4 and sum(row.loss_mask) <= 24
    actual_ids = [b""] * 150
    actual_masks = [b""] * 150
    for chunk in packed_df.orderBy("start").collect():
        sequence = sequences[chunk.sequence_id]
        end = chunk.offset + chunk.length
        actual_ids[chunk.doc_id] += sequence.token_ids[4 * chunk.offset : 4 * end]
        actual_masks[chunk.doc_id] += sequence.loss_mask[chunk.offset : end]
    assert (actual_ids, actual_masks) == (ids, masks)
    repacked_df = packing.pack_examples(chunks_df.repartition(7), limits, pool_size=100)
    assert collect_sorted(repacked_df) == collect_sorted(packed_df)


def test_chunking_long_example_preserves_all_tokens(spark):
    ids = pack_ids(range(5 * packing.CHUNKS_PER_RUN * 2048 + 7))
    example_df = create_local_df(spark, [(1, ids)], "doc_id long, ids binary")
    chunks = packing.chunk_examples(example_df, F.col("ids")).orderBy("start").collect()
    assert b"".join(chunk.token_ids for chunk in chunks) == ids
    assert [chunk.length for chunk in chunks] == [2048] * 5 * packing.CHUNKS_PER_RUN + [
        7
    ]


def test_packing_handles_duplicate_null_and_empty_rows(spark):
    ids = pack_ids([7, 8, 9])
    rows = [(1, ids), (1, ids), (None, ids), (2, None), (3, b"")]
    examples_df = with_clashing_columns(
        create_local_df(spark, rows, "doc_id long, ids binary")
    )
    chunks_df = packing.chunk_examples(
        examples_df, F.col("ids"), SequenceLimits(4, 4, 2)
    )
    packed_df = packing.pack_examples(
        chunks_df.withColumns({"offset": F.lit(""), "pool": F.lit(9)})
    )
    assert sorted(row.length for row in packed_df.collect()) == [1, 1, 1, 2, 2, 2]
    assert_gapless(packed_df.filter("pool = 9").collect(), 9)
    assert packing.pack_examples(chunks_df.limit(0)).isEmpty()


def test_hot_key_does_not_skew_pool_sizes(spark):
    rows = [(i if i % 3 else None, 0, 100, 100) for i in range(3_000)]
    chunks_df = create_local_df(
        spark, rows, "doc_id long, start long, length long, loss_tokens long"
    )
    packed_rows = packing.pack_examples(chunks_df, pool_size=100).collect()
    assert Counter(row[:4] for row in packed_rows) == Counter(rows)
    assert (
        max(
            Counter(
                row.sequence_id // packing.IDS_PER_POOL for row in packed_rows
            ).values()
        )
        < 200
    )
    assert_gapless(packed_rows, 2048)


def test_sequence_packing_preserves_all_tokens_with_low_padding(
    spark, small_tables, tokenizer
):
    docs = read_corpus(spark, small_tables, "documents").collect()
    ids_by_doc = {
        doc.doc_id: [*reference_token_ids(tokenizer, doc.text), 1] for doc in docs
    }
    rows = queries.sequence_packing(spark, small_tables).collect()
    packed_tokens = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.start):
        ids = ids_by_doc[row.doc_id]
        assert (row.start, row.doc_tokens) == (packed_tokens[row.doc_id], len(ids))
        assert row.ids_crc32 == zlib.crc32(
            pack_ids(ids[row.start : row.start + row.length])
        )
        packed_tokens[row.doc_id] += row.length
    assert packed_tokens == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}
    assert_gapless(rows, 2048)
    assert sum(packed_tokens.values()) >= 0.97 * 2048 * len(
        {row.sequence_id for row in rows}
    )
