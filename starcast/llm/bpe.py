"""Corpus-wide byte-level BPE tokenization that encodes each distinct word once.

Documents are split into pre-tokens ("words"). The words are exploded with their positions,
repartitioned by word and encoded once. Their token ids are then joined back and reassembled by
position.

Word frequencies are heavily skewed, so the join is split in two. A bounded table of the most
frequent words is encoded first and broadcast, and their occurrences are dictionary-encoded within
each document. Only the remaining words are exploded and shuffled. The frequent words are estimated
from a sample, which does not affect the resulting token ids.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.llm.batches import (
    TOKEN_TYPE,
    bounded_slices,
    concat_by_offsets,
    lengths_to_offsets,
    pack_ids,
)
from starcast.llm.corpus import is_in_hash_sample, null_to_empty
from starcast.llm.vocabulary import BroadcastVocabulary, pre_tokenize
from starcast.storage.scratch import write_scratch_table

SAMPLE_BYTES = 128 * 2**20
MAX_FREQUENT_WORDS = 2**19
MAX_FREQUENT_WORD_BYTES = 32
# A word too long to broadcast can still be a hot key, so salt it across this many buckets.
LONG_WORD_SALTS = 256
CODE_BYTES = 3
_TEXT_KEY = ["number", "version"]


def encode_documents(
    docs_df: DataFrame,
    vocabulary: BroadcastVocabulary,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_frequent_words: int = MAX_FREQUENT_WORDS,
) -> DataFrame:
    """Tokenize each document, returning `id_col`, `n_tokens` and `token_ids`.

    `token_ids` is packed as little-endian unsigned 32-bit integers. Special tokens are treated as
    ordinary text, and null text as an empty string. Every row gets the tokens of its own text,
    even if its id is null or duplicated. Other columns are ignored.
    """
    if not 0 <= max_frequent_words < 256**CODE_BYTES:
        raise ValueError(f"max_frequent_words must be below {256**CODE_BYTES}.")
    # Every shuffled word carries this join key. It is never null, and is compact for numeric ids.
    doc_key = F.coalesce(
        F.col(id_col).cast("string").try_cast("long"), F.xxhash64(text_col)
    )
    texts_df = docs_df.select(
        id_col, doc_key, F.hash(text_col), null_to_empty(text_col)
    ).toDF("id", *_TEXT_KEY, "text")
    frequent_words = _build_frequent_word_table(
        texts_df, vocabulary, max_frequent_words
    )
    frequent_bc = docs_df.sparkSession.sparkContext.broadcast(frequent_words)

    codes_df = texts_df.select(
        "id", *_TEXT_KEY, _dictionary_encode_words("text", frequent_bc).alias("codes")
    )
    rare_words_df = _encode_rare_words(texts_df.drop("id"), vocabulary, frequent_bc)
    token_ids = _assemble_token_ids("codes", "rare", frequent_bc)
    token_count = (F.octet_length(token_ids) / TOKEN_TYPE.itemsize).cast("long")
    return codes_df.join(rare_words_df, _TEXT_KEY, "left").select(
        F.col("id").alias(id_col),
        token_count.alias("n_tokens"),
        token_ids.alias("token_ids"),
    )


def decoded_bytes(token_ids: Column | str, vocabulary: BroadcastVocabulary) -> Column:
    """Decode packed token ids to bytes, or null if the input is null or has an unknown id.

    Ids are looked up in the broadcast token-to-bytes table, so no shuffle is needed.
    """

    @F.arrow_udf("binary")
    def decode(packed_ids: pa.Array) -> pa.Array:
        token_bytes = vocabulary.value.token_bytes
        chunks = []
        for row_slice in bounded_slices(packed_ids):
            rows = packed_ids[row_slice].fill_null(b"").to_pylist()
            ids = np.frombuffer(b"".join(rows), TOKEN_TYPE)
            offsets = lengths_to_offsets(
                [len(row) // TOKEN_TYPE.itemsize for row in rows]
            )
            chunks.append(
                concat_by_offsets(
                    token_bytes.take(pa.array(ids, mask=ids >= len(token_bytes))),
                    offsets,
                )
            )
        return pc.if_else(packed_ids.is_valid(), pa.concat_arrays(chunks), None)

    return decode(token_ids)


def _build_frequent_word_table(
    texts_df: DataFrame, vocabulary: BroadcastVocabulary, limit: int
) -> pa.RecordBatch:
    """Return `word, ids` by descending frequency. A word's code is its row index plus 1."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in (
            words for batch in batches for words in _pre_tokenize_slices(batch["text"])
        ):
            yield pa.record_batch(words.values.value_counts().flatten(), ["word", "n"])

    total_bytes = texts_df.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    top_words_df = (
        texts_df.filter(
            is_in_hash_sample(F.struct(*_TEXT_KEY), SAMPLE_BYTES / total_bytes)
        )
        .select("text")
        .mapInArrow(count_words, "word string, n long")
        .filter(F.octet_length("word") <= MAX_FREQUENT_WORD_BYTES)
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
        .filter("n > 1")
        .orderBy(F.desc("n"), "word")
        .limit(limit)
    )
    table = write_scratch_table(
        top_words_df.withColumn("ids", _encode_word("word", vocabulary)), "words"
    ).toArrow()
    table = table.sort_by([("n", "descending"), ("word", "ascending")])
    return pa.record_batch(
        {name: table[name].combine_chunks() for name in ("word", "ids")}
    )


def _dictionary_encode_words(text_col: str, frequent_bc: Broadcast) -> Column:
    """Dictionary-encode each text's words (0 if rare) and compress them in byte-plane order."""

    @F.arrow_udf("binary")
    def dictionary_encode(texts: pa.Array) -> pa.Array:
        compress = zstandard.ZstdCompressor(level=1).compress
        rows = []
        for words in _pre_tokenize_slices(texts):
            codes = (
                pc.index_in(words.values, frequent_bc.value["word"])
                .fill_null(-1)
                .to_numpy()
                + 1
            )
            byte_planes = (
                codes.astype("<u4").view(np.uint8).reshape(-1, 4).T[:CODE_BYTES]
            )
            boundaries = words.offsets.to_numpy()[1:-1]
            rows += [
                compress(row.tobytes())
                for row in np.split(byte_planes, boundaries, axis=1)
            ]
        return pa.array(rows, pa.binary())

    return dictionary_encode(text_col)


def _encode_rare_words(
    texts_df: DataFrame, vocabulary: BroadcastVocabulary, frequent_bc: Broadcast
) -> DataFrame:
    """Encode words missing from the frequent word table and collect `position, ids` per text.

    Texts with no rare words are omitted. Duplicate rows emit their words once per batch, and each
    position appears only once in the result.
    """

    def explode_rare_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in (
            b[row_slice] for b in batches for row_slice in bounded_slices(b["text"])
        ):
            keys = np.column_stack([batch[name] for name in _TEXT_KEY])
            deduped_batch = batch.take(
                np.sort(np.unique(keys, axis=0, return_index=True)[1])
            )
            words = _pre_tokenize_batch(deduped_batch["text"])
            rare_indices = pc.indices_nonzero(
                pc.invert(pc.is_in(words.values, frequent_bc.value["word"]))
            )
            row_indices = words.value_parent_indices().take(rare_indices)
            positions = pc.subtract(
                rare_indices.cast(pa.int32()), words.offsets.take(row_indices)
            )
            text_keys = deduped_batch.select(_TEXT_KEY).take(row_indices)
            yield text_keys.append_column("position", positions).append_column(
                "word", words.values.take(rare_indices)
            )

    is_long = F.octet_length("word") > MAX_FREQUENT_WORD_BYTES
    return (
        texts_df.mapInArrow(
            explode_rare_words, "number long, version int, position int, word string"
        )
        .repartition("word", F.when(is_long, F.pmod(F.hash("number"), LONG_WORD_SALTS)))
        .sortWithinPartitions("word")
        .select(*_TEXT_KEY, "position", _encode_word("word", vocabulary).alias("ids"))
        # A text's words are spread across all partitions, so map-side aggregation would not help.
        .repartition(*_TEXT_KEY)
        .groupBy(*_TEXT_KEY)
        .agg(F.collect_set(F.struct("position", "ids")).alias("rare"))
    )


def _encode_word(word_col: str, vocabulary: BroadcastVocabulary) -> Column:
    @F.arrow_udf("binary")
    def encode(words: pa.Array) -> pa.Array:
        dict_array = words.dictionary_encode()
        encode_word = vocabulary.value.encode_word
        packed_ids = [
            pack_ids(encode_word(word)) for word in dict_array.dictionary.to_pylist()
        ]
        return pa.array(packed_ids, pa.binary()).take(dict_array.indices)

    return encode(word_col)


def _assemble_token_ids(
    codes_col: str, rare_col: str, frequent_bc: Broadcast
) -> Column:
    @F.arrow_udf("binary")
    def assemble(compressed_codes: pa.Array, rare_words: pa.Array) -> pa.Array:
        decompress = zstandard.ZstdDecompressor().decompress
        chunks = []
        for row_slice in bounded_slices(compressed_codes, 2**20):
            rows = [
                np.frombuffer(decompress(row), np.uint8)
                for row in compressed_codes[row_slice].to_pylist()
            ]
            byte_planes = np.hstack([row.reshape(CODE_BYTES, -1) for row in rows])
            lookup_indices = 256 ** np.arange(CODE_BYTES) @ byte_planes - 1
            offsets = lengths_to_offsets([len(row) // CODE_BYTES for row in rows])
            positions, rare_ids = rare_words[row_slice].flatten().flatten()
            starts = np.repeat(
                offsets[:-1], rare_words[row_slice].value_lengths().fill_null(0)
            )
            lookup_indices[starts + positions.to_numpy()] = len(
                frequent_bc.value
            ) + np.arange(len(rare_ids))
            lookup_table = pa.concat_arrays([frequent_bc.value["ids"], rare_ids])
            chunks.append(concat_by_offsets(lookup_table.take(lookup_indices), offsets))
        return pa.concat_arrays(chunks)

    return assemble(codes_col, rare_col)


def _pre_tokenize_slices(texts: pa.Array) -> Iterator[pa.ListArray]:
    return (
        _pre_tokenize_batch(texts[row_slice]) for row_slice in bounded_slices(texts)
    )


def _pre_tokenize_batch(texts: pa.Array) -> pa.ListArray:
    return pa.array(
        [pre_tokenize(text) for text in texts.to_pylist()], pa.list_(pa.string())
    )
