"""URL filtering with allow and block rules, falling back to link-based host reputation.

Hosts that the rules mostly allow are trusted seeds, and hosts they mostly block are distrusted
seeds. Trust is personalised PageRank from the trusted seeds over the host link graph (Gyöngyi et
al., 2004). Distrust propagates from the distrusted seeds over the reversed graph, because linking
to a bad host is a negative signal while being linked from one is not (Krishnan and Raj, 2006).

This module uses only built-in DataFrame functions.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.llm.corpus import null_to_empty
from starcast.operators.lookup import lookup, plan_salting
from starcast.operators.stacking import stack_tables
from starcast.storage.scratch import write_scratch_table

ALLOW, BLOCK = "allow", "block"
URL_PARTS = r"://([^/?#]*)([^?#]*)"
# Captures an anchor's href from the `//` onwards. Only matches links that include a host.
LINK = r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?\s*(?:https?:)?(//[^\s"'<>]*+)"""


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for a host and its subdomains, limited to the prefix `path`."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"A verdict is {ALLOW!r} or {BLOCK!r}, not {self.verdict!r}."
            )

    @property
    def name(self) -> str:
        """Host and path, as in `example.com/en/`."""
        return self.host + self.path


@dataclass(frozen=True)
class PropagationSettings:
    """Score propagation parameters and thresholds. Scores are relative to a seed weight of 1."""

    damping: float = 0.85
    max_steps: int = 20
    # Propagation stops early once no host has more than this mass to distribute.
    tolerance: float = 1e-3
    # A host is blocked if its distrust is at least this value and exceeds its trust.
    min_distrust: float = 0.05


def classify_pages(
    pages: DataFrame,
    rules: Sequence[Rule],
    settings: PropagationSettings = PropagationSettings(),
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Return `id_col, host, path, rule, verdict` and the host's `trust` and `distrust` per page.

    The longest matching rule applies, with block rules taking precedence on ties. A URL that is
    null or lacks `://` gets an empty host and path, is excluded from the graph and is allowed. Null
    HTML has no links. Every row is returned regardless of its id. Other columns are ignored.
    """
    hrefs = F.regexp_extract_all(null_to_empty(html_col), F.lit(LINK), 1)
    links = F.transform(
        F.array_distinct(hrefs), lambda href: _parse_url(F.concat(F.lit(":"), href))
    )
    page_url = _parse_url(null_to_empty(url_col))
    parsed = pages.select(
        F.col(id_col).alias("id"), page_url.alias("own"), links.alias("links")
    )
    parsed = write_scratch_table(parsed.select("id", "own.*", "links"), "pages")

    urls = parsed.select(F.inline(F.array_append("links", F.struct("host", "path"))))
    edges = parsed.select("host", F.explode("links.host"))
    scores = write_scratch_table(
        propagate_host_scores(edges, _find_seed_hosts(urls, rules), settings), "hosts"
    )

    scored_pages = lookup(parsed.drop("links"), (scores, ["host"]), row_id="id")
    trust, distrust = (F.coalesce(name, F.lit(0.0)) for name in ("trust", "distrust"))
    is_distrusted = (distrust >= settings.min_distrust) & (distrust > trust)
    rule = _longest_matching_rule(rules)
    return scored_pages.select(
        F.col("id").alias(id_col),
        "host",
        "path",
        rule["name"].alias("rule"),
        F.coalesce(
            rule["verdict"], F.when(is_distrusted, BLOCK).otherwise(ALLOW)
        ).alias("verdict"),
        trust.alias("trust"),
        distrust.alias("distrust"),
    )


def propagate_host_scores(
    links: DataFrame, seeds: DataFrame, settings: PropagationSettings
) -> DataFrame:
    """Compute `host, trust, distrust` from host links (source, target) and seeds (`host, verdict`).

    Each seed starts with a mass of 1. In each iteration, a host scales the mass it just received by
    `damping` and splits it evenly across its outgoing edges. Repeated links are deduplicated into a
    single edge. Hosts that receive no mass are omitted.
    """
    edges = write_scratch_table(
        _build_propagation_edges(links.toDF("source", "target")), "arcs"
    )
    out_degrees = write_scratch_table(
        edges.groupBy("host", "verdict").count(), "degrees"
    )
    (salting,) = plan_salting(edges, ["host", "verdict"])
    initial_mass = (
        seeds.select("host", "verdict").distinct().withColumn("mass", F.lit(1.0))
    )
    frontiers = [write_scratch_table(initial_mass, "wave")]
    for _ in range(settings.max_steps):
        senders = frontiers[-1].join(out_degrees, ["host", "verdict"])
        if senders.filter(F.col("mass") > settings.tolerance).isEmpty():
            break
        messages = salting.join(salting.scatter(edges, "receiver"), senders).dropna()
        received_mass = messages.groupBy(
            F.col("receiver").alias("host"), "verdict"
        ).agg(F.sum(settings.damping * F.col("mass") / F.col("count")).alias("mass"))
        frontiers.append(write_scratch_table(received_mass, "wave"))

    def sum_mass(verdict: str) -> Column:
        return F.round(
            F.sum(F.when(F.col("verdict") == verdict, F.col("mass")).otherwise(0.0)), 9
        )

    totals = sum_mass(ALLOW).alias("trust"), sum_mass(BLOCK).alias("distrust")
    return stack_tables(frontiers).groupBy("host").agg(*totals)


def _parse_url(url: Column) -> Column:
    raw_host = F.regexp_extract(url, URL_PARTS, 1)
    host = F.translate(raw_host, string.ascii_uppercase, string.ascii_lowercase)
    return F.struct(
        host.alias("host"), F.regexp_extract(url, URL_PARTS, 2).alias("path")
    )


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    """Return `name, verdict` of the longest rule matching the row's `host` and `path`, or null."""
    host, path = F.col("host"), F.col("path")
    rule_matches = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK)
        )
    ]
    return F.coalesce(
        *rule_matches, F.lit(None).cast("struct<name string, verdict string>")
    )


def _find_seed_hosts(urls: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return hosts where a majority of pages and inbound links get the same rule verdict."""
    verdicts = urls.filter("host != ''").select(
        "host", _longest_matching_rule(rules)["verdict"].alias("said")
    )

    def when_majority(verdict: str) -> Column:
        return F.when(2 * F.count_if(F.col("said") == verdict) > F.count("*"), verdict)

    verdict = F.coalesce(when_majority(ALLOW), when_majority(BLOCK)).alias("verdict")
    return verdicts.groupBy("host").agg(verdict).dropna()


def _build_propagation_edges(links: DataFrame) -> DataFrame:
    """Build `host, verdict, receiver` edges: forward for trust and reversed for distrust."""

    def build_edge(host_col: str, verdict: str, receiver_col: str) -> Column:
        endpoints = F.col(host_col).alias("host"), F.col(receiver_col).alias("receiver")
        return F.struct(endpoints[0], F.lit(verdict).alias("verdict"), endpoints[1])

    external_links = links.filter(
        "source != target AND source != '' AND target != ''"
    ).distinct()
    return external_links.select(
        F.inline(
            F.array(
                build_edge("source", ALLOW, "target"),
                build_edge("target", BLOCK, "source"),
            )
        )
    )
