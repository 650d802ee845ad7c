"""A byte-level BPE vocabulary, loaded from a rank file and broadcast to the executors."""

import base64
from functools import cached_property, lru_cache
from pathlib import Path

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import SparkSession

from starcast.llm.batches import configure_workers

# Splits text into pre-tokens: contractions, letters, numbers, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# tiktoken's splitter fails on very long character runs, so longer texts are pre-tokenized here.
MAX_DIRECT_CHARS = 10_000

pre_tokenize = regex.compile(SPLIT_PATTERN).findall


class Vocabulary:
    """A vocabulary parsed from a rank file, with one base64-encoded token and its id per line."""

    def __init__(self, definition: bytes) -> None:
        lines = map(bytes.split, definition.strip().splitlines())
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in lines}

    def encode_word(self, word: str) -> list[int]:
        """Return the token ids of a single pre-token."""
        return self._unsplit.encode_ordinary(word)

    def count(self, text: str) -> int:
        """Count the tokens in `text`, treating special tokens as ordinary text."""
        if len(text) <= MAX_DIRECT_CHARS:
            return len(self._splitting.encode_ordinary(text))
        return sum(len(self.encode_word(word)) for word in pre_tokenize(text))

    @cached_property
    def token_bytes(self) -> pa.Array:
        """Lookup table of token bytes indexed by token id, with null for unused ids."""
        tokens_by_id = {rank: token for token, rank in self.ranks.items()}
        return pa.array(
            map(tokens_by_id.get, range(max(tokens_by_id) + 1)), pa.binary()
        )

    @cached_property
    def _unsplit(self) -> tiktoken.Encoding:
        return self._encoding(r"(?s).+")

    @cached_property
    def _splitting(self) -> tiktoken.Encoding:
        return self._encoding(SPLIT_PATTERN)

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "", pat_str=pattern, mergeable_ranks=self.ranks, special_tokens={}
        )


class BroadcastVocabulary:
    """A broadcast rank file, parsed once per worker. Executors do not need access to its path."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        configure_workers(spark)
        self._definition = spark.sparkContext.broadcast(Path(path).read_bytes())

    @property
    def value(self) -> Vocabulary:
        """The parsed vocabulary, cached per process."""
        return _parse_vocabulary(self._definition.value)


_parse_vocabulary = lru_cache(maxsize=1)(Vocabulary)
