"""Finding leaked credentials: a broad search, then a random forest that removes false positives.

Any long token or assigned value is a candidate. The forest judges it by its length, its character
transitions, how much of it the dictionary covers, the path of its document and the words around
it. It learns from labelled findings: those that people have triaged or, to begin with, those that
`label_by_rules` can call with certainty. Features are built-in functions and the forest is
MLlib's, so no Python runs on the executors.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.llm.corpus import broadcast_if_few, null_to_empty
from starcast.llm.spans import find_matches, replace_matches
from starcast.storage.scratch import write_scratch_table

PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[\w+/=\s]*+(?:-----END [A-Z ]{0,40}-----)?"
)
WEB_TOKEN = r"eyJ[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}+"
ASSIGNED_VALUE = r"""(?<=[:=]\x20?["']?)(?!//)[^\s"',;:=]{6,}+(?:=++(?![^\s"',;]))?"""
LONG_TOKEN = r"[\w+/-]{16,}+(?:={1,2}(?![\w\"']))?"
CANDIDATE = rf"(?<![\w+/-])(?:{PRIVATE_KEY}|{WEB_TOKEN}|{ASSIGNED_VALUE}|{LONG_TOKEN})"

# The published prefixes of widely used cloud, code-hosting, chat and payment keys.
PROVIDER_KEY = (
    r"(?:AKIA|ASIA)[A-Z0-9]{16}|AIza[\w-]{35}|gh[oprsu]_\w{36,}|glpat-[\w-]{20,}"
    r"|xox[abpr]-[\w-]{20,}|[rs]k_live_\w{20,}"
)
# Words that announce a credential, words that announce a harmless code, and marks of a stand-in.
CREDENTIAL_WORDS = (
    "password|passwd|passphrase|pwd|secret|token|key|credential|bearer|auth"
)
NON_SECRET_WORDS = "sha|md5|hash|digest|checksum|commit|revision|uuid|etag|version"
PLACEHOLDER = (
    r"example|changeme|placeholder|redacted|dummy|your[_-]|xxxx|\*\*\*|^[$<{%]"
)
# Parts of the paths of files with made-up values, and of files that tend to hold real ones.
SAMPLE_PATHS = "test|spec|fixture|mock|example|sample|doc|readme"
CONFIG_PATHS = (
    r"\.env|conf|settings|secret|credential|deploy|\.ya?ml|\.ini|\.properties|\.pem"
)

NGRAM_CHARS = 4
REDACTED = "[REDACTED]"


def find_candidates(
    docs: DataFrame, id_col: str = "doc_id", text: str = "text", path: str = "source"
) -> DataFrame:
    """One row per candidate: `id_col, version, path, number, start, end, value, before, after`.

    `version` is a short hash of the text. Each row is searched on its own, whatever its id. Null
    and empty texts have no candidates, and a null path is the empty one. Other columns are ignored.
    """
    kept = [id_col, "version", "path"]
    rows = docs.select(id_col, F.hash(text), null_to_empty(path), text).toDF(
        *kept, "text"
    )
    return rows.select(*kept, F.inline(find_matches(F.col("text"), CANDIDATE)))


def label_by_rules(candidates: DataFrame) -> DataFrame:
    """The candidates that are plainly secret (`label` 1) or plainly not (0)."""
    return candidates.withColumn("label", _rule_label()).filter("label IS NOT NULL")


def frequent_words(docs: DataFrame, text: str = "text", size: int = 5_000) -> list[str]:
    """A dictionary: the `size` most frequent words of 4 to 15 ASCII letters in all texts."""
    pattern = F.lit(
        rf"(?<![A-Za-z0-9])[A-Za-z][a-z]{{{NGRAM_CHARS - 1},14}}+(?![A-Za-z0-9])"
    )
    words = docs.select(F.explode(F.regexp_extract_all(text, pattern, 0)).alias("word"))
    counts = words.groupBy(F.lower("word").alias("word")).count()
    top = write_scratch_table(
        counts.orderBy(F.desc("count"), "word").limit(size), "dictionary"
    )
    return [row.word for row in top.collect()]


@dataclass(frozen=True)
class SecretFilter:
    """A fitted forest with the dictionary that its features were computed with."""

    dictionary: Sequence[str]
    forest: RandomForestClassificationModel | None

    @classmethod
    def fit(
        cls,
        findings: DataFrame,
        dictionary: Sequence[str],
        max_per_label: int = 10_000,
        trees: int = 50,
        depth: int = 8,
        seed: int = 7,
    ) -> "SecretFilter":
        """Learn from candidates with a `label` of 1 (secret) or 0; others are ignored.

        Repeats count once. At most `max_per_label` findings of each label are used, chosen by a
        hash, and both labels weigh the same. Without both labels there is no forest.
        """
        fields = ["value", "before", "after", "path"]
        distinct = (
            findings.select(*fields, F.col("label").cast("int")).fillna("").distinct()
        )
        harmless, secret = (
            distinct.filter(f"label = {label}")
            .orderBy(F.xxhash64(*fields))
            .limit(max_per_label)
            for label in (0, 1)
        )
        sample = write_scratch_table(harmless.union(secret), "findings")
        sizes = dict(sample.groupBy("label").count().collect())
        if len(sizes) < 2:
            return cls(dictionary, None)
        weight = F.when(F.col("label") == 1, sizes[0] / sizes[1]).otherwise(1.0)
        # One ordered partition of bounded size, so that the bootstrap draws are the same anywhere.
        ordered = sample.coalesce(1).sortWithinPartitions("label", *fields)
        rows = ordered.select(
            "label", weight.alias("weight"), _feature_vector(dictionary)
        )
        learner = RandomForestClassifier(
            numTrees=trees, maxDepth=depth, weightCol="weight", seed=seed
        )
        return cls(dictionary, learner.fit(write_scratch_table(rows, "features")))

    def judge(self, candidates: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add each candidate's `score` from 0 to 1, and `is_secret` where it reaches `threshold`.

        Without a forest, the plain secrets of `label_by_rules` score 1 and all others 0.
        """
        kept = [
            name for name in candidates.columns if name not in ("score", "is_secret")
        ]
        if self.forest is None:
            scored = candidates.select(
                *kept, F.coalesce(_rule_label(), F.lit(0.0)).alias("score")
            )
        else:
            rows = candidates.select(
                F.struct(*kept).alias("row"), _feature_vector(self.dictionary)
            )
            score = vector_to_array(F.col("probability"))[1].alias("score")
            scored = self.forest.transform(rows).select("row.*", score)
        return scored.withColumn("is_secret", F.col("score") >= threshold)


def scan_for_secrets(
    docs: DataFrame, id_col: str = "doc_id", text: str = "text", path: str = "source"
) -> DataFrame:
    """Judge every candidate by a forest that learns from the corpus's own plain cases."""
    candidates = write_scratch_table(
        find_candidates(docs, id_col, text, path), "candidates"
    )
    model = SecretFilter.fit(label_by_rules(candidates), frequent_words(docs, text))
    return model.judge(candidates)


def redact(
    docs: DataFrame,
    findings: DataFrame,
    id_col: str = "doc_id",
    text: str = "text",
    length: str | None = None,
) -> DataFrame:
    """All rows and columns of `docs`, with the secrets among their findings blanked out.

    If `length` names a column, it gets the new number of characters where the text changes.
    """
    secrets = findings.filter("is_secret").select(
        F.col(id_col).alias("id"), "version", "number"
    )
    secrets = write_scratch_table(secrets, "secrets")
    lists = secrets.groupBy("id", "version").agg(
        F.array_sort(F.collect_set("number")).alias("at")
    )
    row = F.col("row")
    is_own = row[id_col].eqNullSafe(F.col("id")) & (
        F.hash(row[text]) == F.col("version")
    )
    blanked = replace_matches(row[text], CANDIDATE, F.col("at"), REDACTED)
    changes = {text: F.col("new"), length: F.length("new")}
    return (
        docs.select(F.struct("*").alias("row"))
        .join(broadcast_if_few(lists, secrets.count()), is_own, "left")
        .select(row, F.when(F.col("at").isNotNull(), blanked).alias("new"))
        .select(
            *(F.coalesce(changes.get(c, row[c]), row[c]).alias(c) for c in docs.columns)
        )
    )


def _rule_label() -> Column:
    value, before = F.col("value"), F.lower("before")
    announced = before.rlike(
        rf"""(?:{CREDENTIAL_WORDS})["']?\s*[:=]\s*["']?\z|bearer \z"""
    )
    is_mixed = value.rlike("[0-9]") & value.rlike("[A-Za-z]") & ~value.rlike(r"[(\[]")
    is_words = ~value.rlike("[0-9]|[a-z][A-Z][a-z]?[A-Z]")
    is_uuid = value.rlike(r"^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}\z")
    is_digest = before.rlike(rf"\b(?:{NON_SECRET_WORDS})[0-9]*\W+\z")
    return (
        F.when(F.lower(value).rlike(PLACEHOLDER), 0)
        .when(value.rlike(rf"^(?:{PROVIDER_KEY}|{PRIVATE_KEY}|{WEB_TOKEN})\z"), 1)
        .when(announced & is_mixed, 1)
        .when(is_words | ~value.rlike("[A-Za-z]") | is_uuid | is_digest, 0)
    )


def _feature_vector(dictionary: Sequence[str]) -> Column:
    value, path = F.col("value"), F.lower("path")
    before = F.lower("before")
    after = F.lower("after")
    length = F.greatest(F.length(value), F.lit(1))

    def share(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern)) / length

    features = [
        length,
        # Character classes, and the transitions between them.
        *map(share, ("[0-9]", "[A-Z]", "[^A-Za-z0-9]")),
        share("[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])"),
        share("[a-z](?=[A-Z])|[A-Z](?=[a-z])"),
        share("(?i)[b-df-hj-np-tv-z](?=[b-df-hj-np-tv-z]{2})"),
        share(r"(.)(?=\1)"),
        _dictionary_coverage(dictionary),
        path.rlike(SAMPLE_PATHS),
        path.rlike(CONFIG_PATHS),
        before.rlike(rf"(?:{CREDENTIAL_WORDS})\W*(?:\w+\W+)?\z"),
        before.rlike(rf"\b(?:{NON_SECRET_WORDS})[0-9]*\W+(?:\w+\W+)?\z"),
        before.rlike(r"""[:=]\s*["']?\z"""),
        after.rlike(r"""^["']"""),
        F.concat_ws(" ", before, after).rlike(
            r"\b(?:example|sample|dummy|fake|test)\b"
        ),
    ]
    return array_to_vector(F.array(*(f.cast("double") for f in features))).alias(
        "features"
    )


def _dictionary_coverage(dictionary: Sequence[str]) -> Column:
    """The share of `value`'s windows of four characters that occur within dictionary words."""
    known = {
        word[start : start + NGRAM_CHARS].lower()
        for word in dictionary
        if word.isascii() and word.isalpha()
        for start in range(len(word) - NGRAM_CHARS + 1)
    }
    # As text, because a call into the JVM for each of thousands of literals is slow.
    listed = "', '".join(sorted(known))
    windows = f"regexp_extract_all(lower(value), '(?=([a-z]{{{NGRAM_CHARS}}}))', 1)"
    covered = F.expr(f"size(filter({windows}, letters -> letters IN ('{listed}')))")
    return covered / F.greatest(F.length("value") - NGRAM_CHARS + 1, F.lit(1))
