"""Language identification by prediction by partial matching (PPM).

Each language has a tree of byte contexts of every length up to `order`, with next-byte counts.
A byte is encoded in its longest known context. If it was never observed in that context, an escape
is encoded and the model backs off to the next shorter one, excluding the bytes already ruled out
(method C with exclusion; Moffat, 1990). Counts are not updated during scoring, and the predicted
language is the one that encodes the text in the fewest bits.

Each tree node is stored as an n-gram (`gram`): its context and next byte packed into one integer.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starcast.llm.batches import lengths_to_offsets, configure_workers
from starcast.operators.lookup import lookup
from starcast.storage.scratch import write_scratch_table

UNDETERMINED = "und"
LETTER = r"\p{L}"
MAX_ORDER = 6
# Start-of-text padding byte. It never occurs in valid UTF-8.
TEXT_START = b"\xff"
CHUNK_BYTES = 2**21
# Approximate distinct n-grams per chunk. Used to presize hash tables instead of the chunk length.
MAX_FREQUENT_NGRAMS = 2**16


@dataclass(frozen=True)
class _ContextTreeLevel:
    """N-gram counts and per-context coding statistics for one context length."""

    grams: pd.Index
    counts: np.ndarray
    contexts: pd.Index
    totals: np.ndarray
    followers: np.ndarray
    # Total count of each context's successor bytes in the next shorter context.
    excluded: np.ndarray


@dataclass(frozen=True)
class ContextTree:
    """Immutable PPM statistics for one language, ordered from the empty context to the longest."""

    levels: tuple[_ContextTreeLevel, ...]

    @classmethod
    def from_nodes(cls, nodes: pd.DataFrame) -> "ContextTree":
        """Build a tree from `depth, gram, count` rows, which must include every node's suffix."""
        levels: list[_ContextTreeLevel] = []
        for depth, level in nodes.groupby("depth"):
            ngrams, counts = level["gram"].to_numpy(), level["count"].to_numpy(float)
            context_idx, contexts = pd.factorize(ngrams >> 8)
            suffix_counts = np.zeros(len(ngrams))
            if depth:
                suffix_counts = levels[-1].counts[
                    levels[-1].grams.get_indexer(_ngram_suffix(ngrams, depth - 1))
                ]
            sums = (
                np.bincount(context_idx, weights)
                for weights in (counts, None, suffix_counts)
            )
            levels.append(
                _ContextTreeLevel(pd.Index(ngrams), counts, pd.Index(contexts), *sums)
            )
        return cls(tuple(levels))

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given its context."""
        bits, excluded_count, excluded_symbols = np.zeros((3, len(ngrams)))
        pending = np.ones(len(ngrams), bool)
        for depth, level in reversed(list(enumerate(self.levels))):
            rows = np.flatnonzero(pending)
            context = level.contexts.get_indexer(
                _ngram_suffix(ngrams[rows], depth) >> 8
            )
            rows = rows[context >= 0]
            context = context[context >= 0]
            node = level.grams.get_indexer(_ngram_suffix(ngrams[rows], depth))
            escapes = level.followers[context] - excluded_symbols[rows]
            weight = np.where(node >= 0, level.counts[node], escapes)
            total = level.totals[context] - excluded_count[rows] + escapes
            # Escaping costs zero bits when all of a context's successors are excluded.
            bits[rows] += np.log2(np.maximum(total, 1) / np.maximum(weight, 1))
            excluded_count[rows], excluded_symbols[rows] = (
                level.excluded[context],
                level.followers[context],
            )
            pending[rows[node >= 0]] = False
        bits[pending] += np.log2(256 - excluded_symbols[pending])
        return bits


@dataclass(frozen=True)
class LanguageModel:
    """A PPM classifier with one context tree per language, in alphabetical order."""

    order: int
    trees: dict[str, ContextTree]

    def code_lengths(self, texts: list[bytes | None]) -> np.ndarray:
        """Return the code length in bits of each text (rows) under each language (columns)."""
        bits = np.zeros((len(texts), len(self.trees)))
        for rows, starts, ngrams in _iter_ngram_chunks(texts, self.order):
            codes, uniques = pd.factorize(ngrams, size_hint=MAX_FREQUENT_NGRAMS)
            for column, tree in enumerate(self.trees.values()):
                sums = np.add.reduceat(tree.code_lengths(uniques)[codes], starts)
                np.add.at(bits[:, column], rows, sums)
        return bits

    def identify(self, spark: SparkSession, text: Column) -> Column:
        """Predict each text's language as a struct of `lang_pred`, `score` and `bits_per_byte`.

        `score` is the predicted language's probability among the trained languages. Ties are broken
        alphabetically. Texts that are null or contain no letters get `und`, score 0 and a null
        `bits_per_byte`, as do all texts if the model is empty.
        """
        configure_workers(spark)
        broadcast_model = spark.sparkContext.broadcast(self)

        @F.arrow_udf("lang_pred string, score double, bits_per_byte double")
        def predict_language(texts: pa.Array) -> pa.Array:
            return broadcast_model.value._judge(texts.to_pylist())

        return predict_language(F.when(text.rlike(LETTER), text.cast("binary")))

    def _judge(self, texts: list[bytes | None]) -> pa.StructArray:
        sizes = np.array([len(text) if text and self.trees else 0 for text in texts])
        labels = np.array([*self.trees, UNDETERMINED])
        undetermined_bits = np.where(sizes > 0, np.inf, -1.0)
        bits = np.column_stack([self.code_lengths(texts), undetermined_bits])
        min_bits = bits.min(axis=1)
        score = (sizes > 0) / np.exp2(min_bits[:, None] - bits).sum(axis=1)
        bits_per_byte = pa.array(min_bits / np.maximum(sizes, 1), mask=sizes == 0)
        columns = [
            pa.array(labels[bits.argmin(axis=1)]),
            pa.array(score),
            bits_per_byte,
        ]
        return pa.StructArray.from_arrays(
            columns, ["lang_pred", "score", "bits_per_byte"]
        )


def fit_language_model(
    docs: DataFrame,
    text: str = "text",
    label: str = "lang",
    order: int = 4,
    max_nodes: int = 1_000_000,
) -> LanguageModel:
    """Fit a PPM model on labelled texts, ignoring rows with a null text or label.

    The `max_nodes` budget is split evenly across languages. A language over its budget has its
    least frequent nodes pruned, so their bytes back off to shorter contexts.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must be between 0 and {MAX_ORDER}, not {order}.")
    configure_workers(docs.sparkSession)
    labelled = docs.select(
        F.col(label).cast("string").alias("lang"),
        F.col(text).cast("binary").alias("text"),
    ).dropna()
    nodes = write_scratch_table(_count_nodes(labelled, order), "contexts")
    thresholds = write_scratch_table(_min_count_thresholds(nodes, max_nodes), "floors")
    frequent_nodes = (
        lookup(nodes, (thresholds, ["lang"]), row_id="gram")
        .where("count >= floor")
        .drop("floor")
    )
    nodes_pdf = frequent_nodes.toArrow().to_pandas(use_threads=False)
    return LanguageModel(
        order, {k: ContextTree.from_nodes(v) for k, v in nodes_pdf.groupby("lang")}
    )


def with_language(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add the fields of `LanguageModel.identify` as columns, replacing any with the same name."""
    prediction = model.identify(docs.sparkSession, F.col(text))
    return docs.withColumns(
        {c: prediction[c] for c in ("lang_pred", "score", "bits_per_byte")}
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    text: str = "text",
    min_score: float = 0.65,
    languages: Iterable[str] | None = None,
    max_excess_bits: float = 64.0,
) -> DataFrame:
    """Filter to rows confidently classified as one of `languages` (default: all trained ones).

    The score is relative to the trained languages, so text in an unseen script still gets a
    prediction. A row is dropped if its code length exceeds its raw size by over `max_excess_bits`.
    If the model is empty and `languages` is None, every text containing a letter is kept.
    """
    if languages is None and not model.trees:
        return docs.where(F.col(text).rlike(LETTER))
    prediction = model.identify(docs.sparkSession, F.col(text))
    target_languages = set(model.trees if languages is None else languages) - {
        UNDETERMINED
    }
    excess_bits = (prediction["bits_per_byte"] - 8) * F.octet_length(text)
    is_confident = (prediction["score"] >= min_score) & (excess_bits <= max_excess_bits)
    return docs.where(
        prediction["lang_pred"].isin(sorted(target_languages)) & is_confident
    )


def _count_nodes(labelled: DataFrame, order: int) -> DataFrame:
    def count_ngrams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                for _, _, ngrams in _iter_ngram_chunks(texts, order):
                    codes, uniques = pd.factorize(ngrams, size_hint=MAX_FREQUENT_NGRAMS)
                    yield pd.DataFrame(
                        {"lang": lang, "gram": uniques, "n": np.bincount(codes)}
                    )

    max_order_counts = (
        labelled.mapInPandas(count_ngrams, "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
    )
    suffixes = [
        F.col("gram").bitwiseAND(_ngram_suffix(-1, depth)) for depth in range(order + 1)
    ]
    return (
        max_order_counts.select(
            "lang", "n", F.posexplode(F.array(*suffixes)).alias("depth", "gram")
        )
        .groupBy("lang", "depth", "gram")
        .agg(F.sum("n").alias("count"))
    )


def _min_count_thresholds(nodes: DataFrame, max_nodes: int) -> DataFrame:
    """Return each language's lowest power-of-two count threshold that meets its node budget."""
    node_budget = max_nodes // max(nodes.select("lang").distinct().count(), 1)
    threshold = F.pow(2, F.length(F.bin("count")) - 1).alias("floor")
    cumulative_cnt = F.sum("node_cnt").over(
        Window.partitionBy("lang").orderBy(F.desc("floor"))
    )
    return (
        nodes.groupBy("lang", threshold)
        .agg(F.count("*").alias("node_cnt"))
        .withColumn("at_least", cumulative_cnt)
        .where(F.col("at_least") <= node_budget)
        .groupBy("lang")
        .agg(F.min("floor").alias("floor"))
    )


def _ngram_suffix(ngrams: np.ndarray | int, depth: int) -> np.ndarray | int:
    return ngrams & (256 ** (depth + 1) - 1)


def _iter_ngram_chunks(texts: Iterable[bytes | None], order: int) -> Iterator[tuple]:
    """Yield bounded chunks of (text indices, start offsets, n-grams), with one n-gram per byte."""
    rows, segments, size = [], [], 0
    for row, text in enumerate(texts):
        padded = TEXT_START * order + (text or b"")
        for start in range(0, len(padded) - order, CHUNK_BYTES):
            rows.append(row)
            segments.append(padded[start : start + CHUNK_BYTES + order])
            size += len(segments[-1])
            if size >= CHUNK_BYTES:
                yield rows, *_extract_ngrams(segments, order)
                rows, segments, size = [], [], 0
    if rows:
        yield rows, *_extract_ngrams(segments, order)


def _extract_ngrams(segments: list[bytes], order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return start offsets and n-grams. Each segment's first `order` bytes are context only."""
    data = b"".join([bytes(7), *segments])
    # View the buffer as overlapping big-endian words, one ending at each byte.
    words = _ngram_suffix(np.ndarray(len(data) - 7, ">i8", data, strides=1), order)
    starts = lengths_to_offsets(np.array([len(segment) for segment in segments]))[:-1]
    ngrams = np.delete(words, (starts[:, None] + np.arange(order)).ravel())
    return starts - order * np.arange(len(segments)), ngrams
