"""PII detection using regex matches as seeds for context pattern bootstrapping.

Email addresses, IP addresses, card numbers and phone numbers are the seeds. The words around each
identifier form lexical patterns, and patterns and distinct identifiers form a bipartite graph. Each
iteration scores patterns by how many of their identifiers are labelled as one kind, then scores
identifiers by the trusted patterns they occur in (after Agichtein and Gravano, 2000). For example,
if "call me on" often precedes a number with a country code, local numbers after it are detected too.

Uses only built-in DataFrame functions.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starcast.llm.spans import find_matches
from starcast.operators.lookup import plan_salting
from starcast.storage.scratch import write_scratch_table

DISCOVERED_KIND = "identifier"
MIN_IDENTIFIER_CHARS = 6
# A token with a digit, `@` or `_`, including inner punctuation and space-separated digit groups.
IDENTIFIER = (
    r"(?<![\w@%+./-])(?=[A-Za-z%+./-]*+[0-9@_])"
    r"[\w@%+]++(?:[./-][\w@%+]++|(?<=[0-9]) [0-9]++)*+"
)
# Every seed and identifier contains one of these characters, while most prose does not.
PREFILTER_PATTERN = "[0-9@_]"


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ipv4_address(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_card_number(value: Column) -> Column:
    """Check that the value has 13 to 19 digits and a valid Luhn checksum."""
    reversed_digits = F.split(F.reverse(_extract_digits(value)), "")
    doubled = F.transform(
        reversed_digits,
        lambda d, i: F.when(
            i % 2 == 1, F.translate(d, "0123456789", "0246813579")
        ).otherwise(d),
    )
    checksum = F.aggregate(
        doubled, F.lit(0), lambda acc, digit: acc + digit.cast("int")
    )
    return F.length(_extract_digits(value)).between(13, 19) & (checksum % 10 == 0)


# Regex and validator for each PII kind. Quantifiers are possessive and matches begin only at the
# start of a character run, so long runs take linear time and cannot overflow the stack.
PII_FORMATS: dict[str, tuple[str, Callable[[Column], Column]]] = {
    "email": (
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
    ),
    "ip": (r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++", _is_ipv4_address),
    "card": (r"[0-9](?:[\x20-]?[0-9])++", _is_card_number),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(9, 15),
    ),
}
PII_KINDS = (*PII_FORMATS, DISCOVERED_KIND)


@dataclass(frozen=True)
class BootstrapSettings:
    """Thresholds and weights that determine when a pattern is trusted.

    A pattern's confidence is the support for its top kind, divided by the support for all kinds
    plus `unknown_weight` per unlabelled identifier plus `prior`. That support must also be
    `min_surprise` standard deviations above the expectation for a random sample of the same size.
    Otherwise any common word would be trusted in a corpus whose identifiers are mostly seeds.
    """

    passes: int = 4
    min_confidence: float = 0.8
    unknown_weight: float = 0.25
    prior: float = 2.0
    min_surprise: float = 4.5
    # Down-weights discovered identifiers relative to seeds to limit semantic drift.
    decay: float = 0.9


def seed_spans(text: Column) -> Column:
    """Return an array of valid `PII_FORMATS` matches tagged with `kind`, empty for null text."""

    def match_kind(kind: str) -> Column:
        pattern, is_valid = PII_FORMATS[kind]
        valid = F.filter(
            find_matches(text, pattern), lambda match: is_valid(match["value"])
        )
        return F.transform(valid, lambda match: match.withField("kind", F.lit(kind)))

    return F.when(
        text.rlike(PREFILTER_PATTERN), F.concat(*map(match_kind, PII_FORMATS))
    ).otherwise(F.array())


def find_personal_data(
    docs: DataFrame,
    settings: BootstrapSettings = BootstrapSettings(),
    id_col: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per PII span: `id_col, kind, start, end, value, confidence, resembles`.

    Offsets are in code points, end exclusive. Seeds have confidence 1 and may overlap across kinds.
    Discovered spans have kind `identifier` and never overlap a seed; `resembles` is the kind
    inferred from their contexts. Null and empty texts produce no spans, null ids are preserved, and
    rows are deduplicated by id and text. Other columns are ignored.
    """
    mentions = write_scratch_table(_extract_mentions(docs, id_col, text), "mentions")
    seeds = mentions.filter("kind IS NOT NULL")
    edges = mentions.select(
        "instance", "slot", F.explode(_context_patterns()).alias("pattern")
    ).distinct()
    labels = _bootstrap_instances(write_scratch_table(edges, "graph"), seeds, settings)

    candidates = mentions.filter("kind IS NULL")
    (salting,) = plan_salting(candidates, ["instance"])
    discovered = salting.join(salting.scatter(candidates, "id"), labels).filter(
        "confidence IS NOT NULL"
    )
    spans = seeds.withColumns(
        {"resembles": F.col("kind"), "confidence": F.lit(1.0)}
    ).unionByName(discovered.withColumn("kind", F.lit(DISCOVERED_KIND)))
    return spans.select(
        F.col("id").alias(id_col),
        "kind",
        "start",
        "end",
        "value",
        "confidence",
        "resembles",
    )


def _extract_mentions(docs: DataFrame, id_col: str, text: str) -> DataFrame:
    """Extract seeds, plus candidate identifiers (null `kind`) that do not overlap a seed."""
    doc_text = F.col("text")
    candidates = F.filter(
        find_matches(doc_text, IDENTIFIER),
        lambda m: F.length(m["value"]) >= MIN_IDENTIFIER_CHARS,
    )
    unlabelled = F.transform(
        candidates, lambda m: m.withField("kind", F.lit(None).cast("string"))
    )
    mentions = (
        docs.select(id_col, F.hash(text), text)
        .toDF("id", "version", "text")
        .filter(doc_text.rlike(PREFILTER_PATTERN))
        .select("id", "version", F.inline(F.concat(seed_spans(doc_text), unlabelled)))
    )
    is_seed = F.col("kind").isNotNull()
    doc_window = Window.partitionBy("id", "version")
    last_end = F.max(F.when(is_seed, F.col("end"))).over(doc_window.orderBy("start"))
    next_start = F.min(F.when(is_seed, F.col("start"))).over(
        doc_window.orderBy(F.desc("start"))
    )
    overlaps_seed = (last_end > F.col("start")) | (next_start < F.col("end"))
    slot = F.when(F.col("value").rlike("[A-Za-z]"), " <token> ").otherwise(" <number> ")
    return (
        mentions.distinct()
        .withColumn("is_free", is_seed | ~F.coalesce(overlaps_seed, F.lit(False)))
        .filter("is_free")
        .withColumns({"instance": F.xxhash64("value"), "slot": slot})
        .drop("is_free", "version", "number")
    )


def _context_patterns() -> Column:
    """Build a mention's patterns: one or two context words around a number or token slot."""
    left, right = (
        F.regexp_extract_all(F.lower(side), F.lit(r"\p{L}+"), 0)
        for side in ("before", "after")
    )
    second_last, last = (F.try_element_at(left, F.lit(index)) for index in (-2, -1))
    first, second = (F.get(right, index) for index in (0, 1))
    slot, space = F.col("slot"), F.lit(" ")
    return F.array_compact(
        F.array(
            F.concat(last, slot),
            F.concat(second_last, space, last, slot),
            F.concat(last, slot, first),
            F.concat(slot, first, space, second),
        )
    )


def _bootstrap_instances(
    edges: DataFrame, seeds: DataFrame, settings: BootstrapSettings
) -> DataFrame:
    """Propagate labels to get `instance, resembles, confidence` for seeds and new identifiers."""
    by_instance, by_pattern = plan_salting(edges, ["instance"], ["pattern"])
    seed_labels = seeds.groupBy("instance").agg(
        F.min("kind").alias("resembles"), F.lit(1.0).alias("confidence")
    )
    labels = write_scratch_table(seed_labels, "beliefs")
    labelled_cnt = labels.count()
    for _ in range(settings.passes):
        labelled_edges = by_instance.join(by_instance.scatter(edges, "pattern"), labels)
        trusted = write_scratch_table(
            _trusted_patterns(labelled_edges, settings), "patterns"
        )
        votes = by_pattern.join(by_pattern.scatter(edges, "instance"), trusted).dropna()
        error_prob = F.product(1 - F.col("confidence"))
        inferred_labels = votes.groupBy("instance", "resembles").agg(
            F.round(settings.decay * (1 - error_prob), 9).alias("confidence")
        )
        best = F.max(F.struct("confidence", "resembles")).alias("best")
        merged = labels.unionByName(inferred_labels).groupBy("instance").agg(best)
        labels = write_scratch_table(merged.select("instance", "best.*"), "beliefs")
        previous_cnt = labelled_cnt
        labelled_cnt = labels.count()
        if labelled_cnt == previous_cnt:
            break
    return labels


def _trusted_patterns(
    labelled_edges: DataFrame, settings: BootstrapSettings
) -> DataFrame:
    """Return `pattern, resembles, confidence` for the patterns that meet the trust thresholds."""
    support, size = F.col("support"), F.col("size")
    by_kind = labelled_edges.groupBy("slot", "pattern", "resembles").agg(
        F.round(F.sum("confidence"), 9).alias("support"), F.count("*").alias("size")
    )
    by_kind = write_scratch_table(by_kind, "support")
    # One row per slot and kind, with the mean support per identifier as the base rate.
    base_rate = F.sum(support) / F.sum(F.sum(size)).over(Window.partitionBy("slot"))
    base_rates = by_kind.groupBy("slot", "resembles").agg(base_rate.alias("chance"))

    weight = F.coalesce(support, settings.unknown_weight * size)
    patterns = by_kind.groupBy("slot", "pattern").agg(
        F.max_by("resembles", F.struct(support, "resembles")).alias("resembles"),
        F.round(F.max(support) / (F.sum(weight) + settings.prior), 9).alias(
            "confidence"
        ),
        F.max(support).alias("support"),
        F.sum(size).alias("size"),
    )
    expected = size * F.col("chance")
    stddev = F.sqrt(expected * (1 - F.col("chance")))
    return (
        patterns.filter(F.col("confidence") >= settings.min_confidence)
        .join(F.broadcast(base_rates), ["slot", "resembles"])
        .filter(support > expected + settings.min_surprise * stddev)
        .select("pattern", "resembles", "confidence")
    )
