"""Tests for BPE encoding, decoding and incremental token counts against full-text encoding."""

import hashlib
from functools import cache
from pathlib import Path

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starcast.llm import bpe, queries, token_counts
from starcast.llm.batches import pack_ids
from starcast.llm.corpus import read_corpus, resolve_tokenizer_path
from starcast.llm.token_counts import TokenTree
from starcast.llm.vocabulary import SPLIT_PATTERN, BroadcastVocabulary, Vocabulary
from starcast.session import create_local_df
from starcast.storage.scratch import write_scratch_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, count_shuffled_rows

EDGE_CASE_TEXT = "I'll  go\n\n  'S don't'd 3.14\x1c\x85  x　 中文，。 ²½ é \r\n"


@cache
def vocabulary() -> Vocabulary:
    return Vocabulary(
        Path(resolve_tokenizer_path(queries.BYTE_VOCABULARY)).read_bytes()
    )


@cache
def library() -> tiktoken.Encoding:
    ranks = vocabulary().ranks
    return tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def reference_token_ids(text: str | None) -> list[int]:
    return library().encode_ordinary(text or "")


@pytest.fixture(scope="module")
def shared(spark) -> BroadcastVocabulary:
    return BroadcastVocabulary(spark, resolve_tokenizer_path(queries.BYTE_VOCABULARY))


@pytest.mark.parametrize("frequent_words", [0, 50, bpe.MAX_FREQUENT_WORDS])
def test_ids_match_reference_and_round_trip_for_any_frequent_word_limit(
    spark, shared, frequent_words
):
    unicode_chars = "".join(map(chr, [*range(0x3000), *range(0x1F600, 0x1F640)]))
    texts = [
        *EDGE_CASE_TEXTS,
        EDGE_CASE_TEXT,
        unicode_chars,
        generate_text(100_000, 1),
        "y" * 40,
        "y" * 40,
    ]
    rows = [
        *enumerate(texts),
        (9, EDGE_CASE_TEXT),
        (9, "another text"),
        (None, "no id"),
        (None, "nor"),
    ]
    docs_df = with_clashing_columns(make_documents_df(spark, rows)).repartition(3)
    encoded_df = bpe.encode_documents(
        docs_df, shared, max_frequent_words=frequent_words
    )
    decoded_df = encoded_df.withColumn(
        "decoded", bpe.decoded_bytes("token_ids", shared)
    )
    expected = [
        (doc_id, reference_token_ids(text), (text or "").encode())
        for doc_id, text in rows
    ]
    assert_same_rows(
        decoded_df.collect(),
        [(doc_id, len(ids), pack_ids(ids), data) for doc_id, ids, data in expected],
    )


def test_duplicate_rows_shuffle_their_words_once_per_batch(spark, shared):
    text = generate_text(500, 2)
    docs_df = (
        spark.range(2_000, numPartitions=4)
        .select(F.lit(7), F.lit(text))
        .toDF("doc_id", "text")
    )
    encoded_df = bpe.encode_documents(docs_df, shared, max_frequent_words=0)
    actual, shuffled_row_count = count_shuffled_rows(spark, encoded_df.collect)
    assert [row.token_ids for row in actual] == [
        pack_ids(reference_token_ids(text))
    ] * 2_000
    assert shuffled_row_count < 10_000


def test_decoding_handles_unknown_ids_and_partial_utf8(spark, shared):
    lead_byte_id = vocabulary().ranks[b"\xc3"]
    rows = [(None,), (b"",), (pack_ids([10**6]),), (pack_ids([lead_byte_id]),)]
    decoded_df = create_local_df(spark, rows, "ids binary").select(
        bpe.decoded_bytes("ids", shared)
    )
    assert [row[0] for row in decoded_df.collect()] == [None, b"", None, b"\xc3"]


def test_empty_input_returns_empty_output(spark, shared):
    empty_df = make_documents_df(spark, [])
    assert bpe.encode_documents(empty_df, shared).isEmpty()
    edits_df = create_local_df(
        spark, [], "doc_id long, start int, end int, replacement string"
    )
    trees_df = token_counts.with_edits(
        token_counts.with_token_trees(empty_df, shared), edits_df
    )
    assert token_counts.apply_edits(trees_df, "edits", shared).isEmpty()


parts = st.sampled_from([*EDGE_CASE_TEXT, "'s", "the", " and", "  ", "kalo" * 40])
fragments = st.lists(parts, max_size=60).map("".join)
places = st.integers(-5, 1_500)
edit_lists = st.lists(
    st.fixed_dictionaries(dict(start=places, end=places, replacement=fragments))
)


@settings(deadline=None, max_examples=300)
@given(fragments, st.integers(1, 12), st.lists(edit_lists, max_size=3))
def test_token_tree_invariants_hold_after_arbitrary_edits(
    fragment, repeats, edit_batches
):
    text = fragment * repeats
    count_tokens = vocabulary().count
    tree = vars(TokenTree.of(text, count_tokens))
    for edits in edit_batches:
        text, (chars, tokens), _ = token_counts._edit_text_and_tree(
            count_tokens, text, tree, edits
        )
        tree = {"chars": chars, "tokens": tokens}
        assert (chars[1], tokens[1]) == (len(text), len(reference_token_ids(text)))
        for sums in tree.values():
            assert all(
                sums[n] == sums[2 * n] + sums[2 * n + 1]
                for n in range(1, len(sums) // 2)
            )


def test_token_count_matches_reference_after_edit_at_every_offset():
    text = (generate_text(12, 3) + EDGE_CASE_TEXT) * 5
    count_tokens = vocabulary().count
    for start in range(len(text) + 1):
        for length, replacement in [(0, "s"), (1, ""), (0, " "), (1, "'")]:
            edit = {"start": start, "end": start + length, "replacement": replacement}
            result = token_counts._edit_text_and_tree(
                count_tokens, text, vars(TokenTree.of(text, count_tokens)), [edit]
            )
            assert result[0] == text[:start] + replacement + text[start + length :]
            assert result[1][1][1] == len(reference_token_ids(result[0]))


def test_applies_edits_table_to_stored_token_trees(spark, shared):
    long_text = generate_text(100_000, 4)
    rows = [
        (1, long_text),
        (2, None),
        (3, "abcdef"),
        (3, "abcdef"),
        (4, "kept"),
        (None, None),
    ]
    docs_df = with_clashing_columns(make_documents_df(spark, rows))
    stored_df = write_scratch_table(
        token_counts.with_token_trees(docs_df, shared), "trees"
    )
    edits = [
        (1, 500_000, 500_003, "!"),
        (1, 7, 7, "x"),
        (1, 7, 7, "x"),
        (2, 5, 9, "new"),
    ]
    edits += [(3, 2, 5, "Y"), (3, 1, 3, None), (3, None, 2, "Z"), (99, 0, 1, "lost")]
    edits = create_local_df(
        spark, edits, "doc_id long, start int, end int, replacement string"
    )
    edited_df = token_counts.apply_edits(
        token_counts.with_edits(stored_df, edits), "edits", shared
    )
    expected_texts = [
        f"{long_text[:7]}x{long_text[7:500_000]}!{long_text[500_003:]}",
        "new",
        "aYf",
        "aYf",
        "kept",
        None,
    ]
    assert_same_rows(
        edited_df.select("doc_id", "text", "n_tokens", "score").collect(),
        [
            (row[0], text, len(reference_token_ids(text)), "extra")
            for row, text in zip(rows, expected_texts)
        ],
    )
    assert (
        edited_df.agg(F.max("reencoded_chars")).first()[0] < 5 * token_counts.LEAF_CHARS
    )


def test_queries_match_tiktoken(spark, small_tables):
    def sha256_hex(data: bytes) -> str:
        return hashlib.sha256(data).hexdigest()

    docs = read_corpus(spark, small_tables, "documents").collect()
    encoded = [
        (doc.doc_id, reference_token_ids(doc.text), doc.text.encode()) for doc in docs
    ]
    expected = [
        (doc_id, len(ids), sha256_hex(pack_ids(ids)), sha256_hex(data))
        for doc_id, ids, data in encoded
    ]
    assert_same_rows(queries.bpe_round_trip(spark, small_tables).collect(), expected)
    counts = queries.edited_token_counts(spark, small_tables).collect()
    assert_same_rows([row[:2] for row in counts], [row[:2] for row in expected])
    assert all(row.n_tokens == row.n_tokens_edited for row in counts if not row.n_edits)
    assert any(row.n_tokens > row.n_tokens_edited for row in counts)
