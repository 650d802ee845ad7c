"""Tests for language identification against a reference PPM coder and on held-out documents."""

import math
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from starcast.llm import language, queries
from starcast.llm.corpus import read_corpus
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_clashing_columns,
)

SYLLABLES = {"north": "sk or hv ø ng et", "south": "la ci ón ma ri ta"}
TRAINING_ROWS = [
    (n, generate_text(60, n, syllables), lang)
    for n in range(6)
    for lang, syllables in SYLLABLES.items()
]


def reference_ppm_bits(training_texts: list[str], text: str, order: int) -> float:
    """Return the code length in bits using a naive byte-level PPM (method C with exclusion)."""
    context_counts = defaultdict(Counter)
    for data in (b"\xff" * order + sample.encode() for sample in training_texts):
        for pos in range(order, len(data)):
            for depth in range(order + 1):
                context_counts[data[pos - depth : pos]][data[pos]] += 1
    data, bits = b"\xff" * order + text.encode(), 0.0
    for pos in range(order, len(data)):
        excluded = set()
        for depth in range(order, -1, -1):
            counts = context_counts[data[pos - depth : pos]]
            remaining_counts = {
                byte: n for byte, n in counts.items() if byte not in excluded
            }
            total = sum(remaining_counts.values()) + len(remaining_counts)
            if data[pos] in remaining_counts:
                bits -= math.log2(remaining_counts[data[pos]] / total)
                break
            if remaining_counts:
                bits -= math.log2(len(remaining_counts) / total)
            excluded |= set(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def model(spark) -> language.LanguageModel:
    return language.fit_language_model(
        with_clashing_columns(make_documents_df(spark, TRAINING_ROWS))
    )


@pytest.mark.parametrize("order", [0, 2, 6])
def test_code_lengths_match_reference_ppm(spark, order, monkeypatch):
    fitted_model = language.fit_language_model(
        make_documents_df(spark, TRAINING_ROWS), order=order
    )
    texts = [generate_text(30, 99, syllables) for syllables in SYLLABLES.values()] + [
        "Zebra, 7!",
        "s",
    ]
    monkeypatch.setattr(language, "CHUNK_BYTES", 37)
    actual = fitted_model.code_lengths([text.encode() for text in texts])
    for column, name in enumerate(fitted_model.trees):
        training_texts = [text for _, text, lang in TRAINING_ROWS if lang == name]
        assert actual[:, column] == pytest.approx(
            [reference_ppm_bits(training_texts, t, order) for t in texts]
        )


def test_prediction_uses_full_text_not_just_prefix(spark, model):
    text = (
        generate_text(50, 1, SYLLABLES["north"])
        + " "
        + generate_text(300_000, 2, SYLLABLES["south"])
    )
    assert (
        language.with_language(make_documents_df(spark, [(1, text)]), model)
        .first()
        .lang_pred
        == "south"
    )


def test_every_edge_case_row_gets_a_prediction(spark, model):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "laciónma"), (None, "laciónma")]
    actual = language.with_language(
        with_clashing_columns(make_documents_df(spark, rows)), model
    ).collect()
    assert [row.lang_pred == "und" for row in actual] == [True] * 5 + [False] * 6
    assert all(row.score == 0 and row.bits_per_byte is None for row in actual[:5])
    assert all(0.5 <= row.score <= 1 and row.id == "extra" for row in actual[5:])


def test_ties_resolve_alphabetically_and_are_filtered_out(spark):
    docs_df = make_documents_df(
        spark, [(1, "same words", "b"), (2, "same words", "a"), (3, None, "c")]
    )
    tied_model = language.fit_language_model(docs_df)
    first_row = language.with_language(docs_df, tied_model).first()
    assert (list(tied_model.trees), first_row.lang_pred, first_row.score) == (
        ["a", "b"],
        "a",
        0.5,
    )
    assert language.filter_by_language(docs_df, tied_model).count() == 0


def test_filter_keeps_rows_in_requested_languages_unchanged(spark, model):
    docs_df = with_clashing_columns(
        make_documents_df(spark, [*TRAINING_ROWS[:2], (9, "1 + 1"), (10, None)])
    )
    assert (
        language.filter_by_language(docs_df, model).collect() == docs_df.collect()[:2]
    )
    south_df = language.filter_by_language(docs_df, model, languages=["south"])
    assert [row.lang for row in south_df.collect()] == ["south"]


def test_filter_drops_documents_in_unseen_scripts(spark, model):
    texts = [
        "слова на другом языке " * 20,
        "别的文字" * 20,
        generate_text(80, 7, SYLLABLES["north"]) + " Ж",
    ]
    docs_df = make_documents_df(spark, enumerate(texts))
    assert all(
        row.score > 0.99 for row in language.with_language(docs_df, model).collect()
    )
    assert [
        row.doc_id for row in language.filter_by_language(docs_df, model).collect()
    ] == [2]


def test_filter_keeps_all_texts_with_letters_without_training_labels(spark):
    docs_df = make_documents_df(spark, [(1, "some words"), (2, "1 + 1"), (3, None)])
    empty_model = language.fit_language_model(docs_df)
    assert [
        row.doc_id
        for row in language.filter_by_language(docs_df, empty_model).collect()
    ] == [1]
    assert language.filter_by_language(
        docs_df, empty_model, languages=["north"]
    ).isEmpty()


def test_language_is_undetermined_without_training_labels(spark):
    docs_df = make_documents_df(spark, [(1, "some words")])
    empty_model = language.fit_language_model(docs_df)
    assert language.with_language(docs_df, empty_model).first().lang_pred == "und"
    assert language.with_language(
        docs_df.limit(0), language.fit_language_model(docs_df.limit(0))
    ).isEmpty()


def test_pruned_model_respects_max_nodes_and_classifies_correctly(spark):
    docs_df = make_documents_df(spark, TRAINING_ROWS)
    pruned_model = language.fit_language_model(docs_df, max_nodes=200)
    assert (
        sum(len(level.grams) for t in pruned_model.trees.values() for level in t.levels)
        <= 200
    )
    assert (
        language.with_language(docs_df, pruned_model)
        .filter("lang != lang_pred")
        .isEmpty()
    )


def test_language_id_is_accurate_on_held_out_documents(spark, small_tables):
    docs_df = read_corpus(spark, small_tables, "documents")
    rows = queries.language_id(spark, small_tables).join(docs_df, "doc_id")
    rows = rows.select(
        "doc_id", "held_out", (F.col("lang") == F.col("lang_pred"))
    ).collect()
    assert all(
        held_out == (zlib.crc32(b"%d" % doc_id) % 4 == 2)
        for doc_id, held_out, _ in rows
    )
    correct_flags = [is_correct for _, held_out, is_correct in rows if held_out]
    assert len(rows) == docs_df.count() and sum(correct_flags) >= 0.95 * len(
        correct_flags
    )
