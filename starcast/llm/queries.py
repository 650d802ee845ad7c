"""Queries that run the corpus operators on the tables in a data directory with default settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.llm import (
    bpe,
    credentials,
    jaccard,
    language,
    packing,
    pii,
    token_counts,
    urls,
)
from starcast.llm.corpus import read_corpus, resolve_tokenizer_path
from starcast.llm.nearest import nearest_neighbours
from starcast.llm.semantic_dedup import find_near_duplicates
from starcast.llm.tokenizing import word_token_ids
from starcast.llm.vocabulary import BroadcastVocabulary

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.tiktoken"
END_OF_DOCUMENT_ID = 1
URL_RULES = (
    urls.Rule(urls.ALLOW, "com"),
    urls.Rule(urls.BLOCK, "example.com", "/en/"),
    urls.Rule(urls.ALLOW, "www.example.com", "/en/"),
    urls.Rule(urls.BLOCK, "net", "/es/"),
    urls.Rule(urls.BLOCK, "net", "/fr/"),
)


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on 75% and flagging the rest as `held_out`."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = read_corpus(spark, data_dir, "documents").withColumn("held_out", is_held_out)
    model = language.fit_language_model(docs.filter(~F.col("held_out")))
    return language.with_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "bits_per_byte"
    )


def curve_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for every twentieth embedding."""
    embeddings = read_corpus(spark, data_dir, "embeddings")
    return nearest_neighbours(embeddings, embeddings.filter(F.col("vec_id") % 20 == 0))


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 2,048-token sequences and return their positions and checksums."""
    chunks = chunk_documents(read_corpus(spark, data_dir, "documents"))
    return packing.pack_examples(chunks.drop("token_ids", "loss_mask")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def chunk_documents(docs: DataFrame) -> DataFrame:
    """Tokenize documents, append an end token, chunk to the sequence length and add `ids_crc32`."""
    tokenizer_path = resolve_tokenizer_path(WORD_VOCABULARY)
    token_ids = word_token_ids(
        docs.sparkSession, "text", tokenizer_path, END_OF_DOCUMENT_ID
    )
    return packing.chunk_examples(docs, token_ids).withColumn(
        "ids_crc32", F.crc32("token_ids")
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose 4-word shingles have a Jaccard similarity of at least 0.85."""
    return jaccard.cluster_near_duplicates(
        read_corpus(spark, data_dir, "documents"), 4, 0.85
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise PII per document: counts by kind, a hash of the seed spans, and all spans."""
    docs = read_corpus(spark, data_dir, "documents")
    kind = F.col("kind")

    def format_spans(condition: Column) -> Column:
        kind_order = F.array_position(F.lit(list(pii.PII_KINDS)), kind)
        entry = F.struct(
            kind_order, "start", F.concat_ws(":", kind, "start", "end").alias("span")
        )
        return F.array_join(
            F.array_sort(F.collect_list(F.when(condition, entry)))["span"], ","
        )

    counts = {f"n_{name}": F.count_if(kind == name) for name in pii.PII_FORMATS}
    aggs = {
        **counts,
        "seeds": format_spans(kind != pii.DISCOVERED_KIND),
        "spans": format_spans(F.lit(True)),
    }
    pii_by_doc = pii.find_personal_data(docs).groupBy("doc_id")
    pii_by_doc = pii_by_doc.agg(*(expr.alias(name) for name, expr in aggs.items()))
    return (
        docs.select("doc_id")
        .join(pii_by_doc, "doc_id", "left")
        .fillna({**dict.fromkeys(counts, 0), "seeds": "", "spans": ""})
        .select("doc_id", *counts, F.sha2("seeds", 256).alias("base_sha256"), "spans")
    )


def edited_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens before and after masking its PII seed spans."""
    vocabulary = BroadcastVocabulary(spark, resolve_tokenizer_path(BYTE_VOCABULARY))
    masks = F.transform(
        pii.seed_spans(F.col("text")),
        lambda span: F.struct(
            span["start"].alias("start"),
            span["end"].alias("end"),
            F.format_string("<%s>", span["kind"]).alias("replacement"),
        ),
    )
    docs = read_corpus(spark, data_dir, "documents").select(
        "doc_id", "text", masks.alias("edits")
    )
    docs_with_trees = token_counts.with_token_trees(docs, vocabulary)
    edited_docs = token_counts.apply_edits(
        docs_with_trees.withColumn("unedited", F.col("n_tokens")), "edits", vocabulary
    )
    return edited_docs.select(
        "doc_id",
        F.col("unedited").alias("n_tokens"),
        F.size("edits").cast("long").alias("n_edits"),
        F.col("n_tokens").alias("n_tokens_edited"),
        "reencoded_chars",
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings per label at cosine similarity >= 0.93, flagging one in each to keep."""
    return find_near_duplicates(
        read_corpus(spark, data_dir, "embeddings"), 0.93, label="label"
    )


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by `URL_RULES`, falling back to host trust and distrust scores."""
    return urls.classify_pages(read_corpus(spark, data_dir, "pages"), URL_RULES)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the hashes of its token ids and decoded bytes."""
    vocabulary = BroadcastVocabulary(spark, resolve_tokenizer_path(BYTE_VOCABULARY))
    return bpe.encode_documents(
        read_corpus(spark, data_dir, "documents"), vocabulary
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(bpe.decoded_bytes("token_ids", vocabulary), 256).alias("decoded_sha256"),
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's candidate count and the spans classified as secrets."""
    docs = read_corpus(spark, data_dir, "documents")
    span = F.when(F.col("is_secret"), F.struct("start", "end", "score"))
    findings_by_doc = (
        credentials.scan_for_secrets(docs)
        .groupBy("doc_id")
        .agg(
            F.count("*").alias("n_candidates"),
            F.array_sort(F.collect_set(span)).alias("found"),
        )
    )
    secrets = F.coalesce("found", F.array())
    return (
        docs.select("doc_id")
        .join(findings_by_doc, "doc_id", "left")
        .select(
            "doc_id",
            F.coalesce("n_candidates", F.lit(0)).alias("n_candidates"),
            F.size(secrets).cast("long").alias("n_secrets"),
            secrets.alias("secrets"),
        )
    )
