"""Cached word-by-word tokenization for vocabularies whose tokens never span whitespace."""

import os
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starcast.llm.batches import (
    TOKEN_TYPE,
    bounded_slices,
    concat_by_offsets,
    pack_ids,
    configure_workers,
)
from starcast.llm.corpus import null_to_empty

MAX_REMEMBERED_BYTES = 48 * 2**20
WORDS_PER_CALL = 128
_SEPARATOR = "\x07"
_PROBE_TEXT = "One two,  three.\nIt's\t4 "


def word_token_ids(
    spark: SparkSession,
    text: Column | str,
    tokenizer_path: str,
    end_id: int | None = None,
) -> Column:
    """Return each text's token ids, followed by `end_id` if given, packed as little-endian uint32.

    Texts are encoded with the `tokenizers` file without adding special tokens, and null is treated
    as empty. Each worker caches token ids per word, so a tokenizer that keeps whitespace in its
    tokens raises `ValueError`.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    encoder = _WordEncoder(tokenizer_json)
    expected_ids = encoder.tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
    if encoder.encode(pa.array([_PROBE_TEXT]))[0].as_py() != pack_ids(expected_ids):
        raise ValueError(f"{tokenizer_path} does not encode each word on its own.")
    configure_workers(spark)
    # Workers reuse a broadcast value across tasks and release it when a task does not need it.
    broadcast_encoder = spark.sparkContext.broadcast(_WordEncoder(tokenizer_json))

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        # Disable parallelism: a task has one core, and each tokenizer thread holds its own memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        local_encoder = broadcast_encoder.value
        return pa.concat_arrays(
            [local_encoder.encode(texts[s]) for s in bounded_slices(texts)]
        )

    return F.concat(
        encode(null_to_empty(text)), F.lit(pack_ids([] if end_id is None else [end_id]))
    )


class _WordEncoder:
    """A tokenizer with a size-bounded cache of token ids per word."""

    def __init__(self, definition: str) -> None:
        self.definition = definition
        self.words = pa.array([], pa.string())
        self.ids = pa.array([], pa.binary())

    @cached_property
    def tokenizer(self) -> Tokenizer:
        return Tokenizer.from_str(self.definition)

    def encode(self, texts: pa.Array) -> pa.Array:
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        batch_words = word_lists.values.dictionary_encode()
        positions = pc.index_in(self.words, batch_words.dictionary)
        is_hit = pc.is_valid(positions)
        hit_indices = positions.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(batch_words.dictionary)), hit_indices)
        new_words = batch_words.dictionary.take(miss_indices)
        new_ids = self._encode_words(new_words.to_pylist())
        ids = pa.concat_arrays([self.ids.filter(is_hit), new_ids])
        ids = ids.take(np.argsort(np.concatenate([hit_indices, miss_indices])))
        self._remember(new_words, new_ids)
        return concat_by_offsets(ids.take(batch_words.indices), word_lists.offsets)

    def _encode_words(self, words: list[str]) -> pa.Array:
        batches = (
            words[i : i + WORDS_PER_CALL] for i in range(0, len(words), WORDS_PER_CALL)
        )
        return pa.array(
            chain.from_iterable(map(self._encode_run, batches)), pa.binary()
        )

    def _encode_run(self, words: list[str]) -> list[bytes]:
        """Encode words as a single delimited string to avoid one tokenizer call per word."""
        separator_ids, joined_ids = self._packed(
            [_SEPARATOR, f" {_SEPARATOR} ".join(words)]
        )
        parts = joined_ids.split(separator_ids) if separator_ids else []
        is_valid = len(parts) == len(words) and not any(
            len(p) % TOKEN_TYPE.itemsize for p in parts
        )
        return parts if is_valid else self._packed(words)

    def _packed(self, texts: list[str]) -> list[bytes]:
        encodings = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [pack_ids(encoding.ids) for encoding in encodings]

    def _remember(self, words: pa.Array, ids: pa.Array) -> None:
        # Frequent words tend to appear early, so evict the newer half when the cache is full.
        is_full = self.words.nbytes + self.ids.nbytes > MAX_REMEMBERED_BYTES
        n_retained = len(self.words) // 2 if is_full else len(self.words)
        self.words = pa.concat_arrays([self.words[:n_retained], words])
        self.ids = pa.concat_arrays([self.ids[:n_retained], ids])
