"""Tests for URL rules on hand-written cases and for score propagation against exact PageRank."""

import random

import numpy as np
import pytest

from starcast.llm import queries, urls
from starcast.llm.corpus import read_corpus
from starcast.llm.urls import ALLOW, BLOCK, PropagationSettings, Rule
from starcast.session import create_local_df
from tests.llm.support import assert_no_python_udfs, with_clashing_columns
from tests.support import assert_same_rows


def make_pages_df(spark, rows):
    return with_clashing_columns(
        create_local_df(spark, rows, "page_id long, url string, html string")
    )


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        (
            "https://A.Example.COM/en/x?q=/",
            "a.example.com",
            "/en/x",
            "example.com/en/",
            BLOCK,
        ),
        (
            "a://m.www.example.com/en/#a",
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            ALLOW,
        ),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", ALLOW),
        ("http://example.com/EN/\nx", "example.com", "/EN/\nx", "com/", ALLOW),
        ("http://b.com?x=http://c.net/es/", "b.com", "", None, ALLOW),
        ("ftp://É.net/fr/1", "É.net", "/fr/1", "net/fr/", BLOCK),
        ("http://net/es", "net", "/es", None, ALLOW),
        ("example.com/en/", "", "", None, ALLOW),
        ("", "", "", None, ALLOW),
        (None, "", "", None, ALLOW),
    ]
    rows = [*enumerate(cases), (0, cases[0]), (None, cases[0])]
    pages_df = make_pages_df(
        spark, [(page_id, case[0], None) for page_id, case in rows]
    )
    classified_df = urls.classify_pages(pages_df, queries.URL_RULES)
    assert_same_rows(
        [row[:5] for row in classified_df.collect()],
        [(page_id, *case[1:]) for page_id, case in rows],
    )
    assert_no_python_udfs(classified_df)
    assert urls.classify_pages(pages_df.limit(0), []).isEmpty()


def test_unmatched_hosts_are_classified_by_link_graph(spark):
    rules = [Rule(ALLOW, "good.test"), Rule(ALLOW, "bad.test"), Rule(BLOCK, "bad.test")]
    html_by_host = {
        "good.test": "<a href='https://friend.test/'>",
        "friend.test": '<A class="x" HREF="//BAD.test/p">',
        "feeder.test": "x" * 500_000 + "<a href=http://bad.test/>" * 5_000,
        "second.test": '<a href="http://feeder.test">',
        "victim.test": '<a href="/bad.test/"> http://bad.test/ <a data-href="//bad.test/">',
        "sub.bad.test": '<a href="http://victim.test/">',
    }
    rows = [
        (page_id, f"http://{host}/", html_by_host[host])
        for page_id, host in enumerate(html_by_host)
    ]
    actual = (
        urls.classify_pages(make_pages_df(spark, rows), rules)
        .orderBy("page_id")
        .collect()
    )
    assert [row.verdict for row in actual] == [ALLOW, ALLOW, BLOCK, BLOCK, ALLOW, BLOCK]
    assert (actual[1].trust, actual[1].distrust, actual[3].distrust) == (
        0.85,
        0.425,
        0.36125,
    )


def test_propagated_scores_match_exact_pagerank(spark, no_broadcast):
    rng, num_hosts = random.Random(2), 1_500
    edges = {
        (rng.randrange(num_hosts), rng.randrange(num_hosts))
        for _ in range(3 * num_hosts)
    }
    edges |= {(host, 0) for host in range(num_hosts)}
    seeds = {ALLOW: [1, 2, 3], BLOCK: [0, 4]}
    edges_df = create_local_df(
        spark, [map(str, edge) for edge in edges], "a string, b string"
    )
    seed_rows = [
        (str(host), verdict) for verdict, hosts in seeds.items() for host in hosts
    ]
    seeds_df = create_local_df(spark, seed_rows, "host string, verdict string")
    actual = np.zeros((num_hosts, 2))
    settings = PropagationSettings(damping=0.25, tolerance=1e-6)
    for host, *scores in urls.propagate_host_scores(
        edges_df.union(edges_df), seeds_df, settings
    ).collect():
        actual[int(host)] = scores

    adjacency = np.zeros((num_hosts, num_hosts))
    adjacency[tuple(zip(*edges))] = 1
    np.fill_diagonal(adjacency, 0)
    for column, (matrix, hosts) in enumerate(
        zip((adjacency, adjacency.T), seeds.values())
    ):
        transition = 0.25 * matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)
        expected = np.linalg.solve(
            np.eye(num_hosts) - transition.T, np.isin(np.arange(num_hosts), hosts)
        )
        assert actual[:, column] == pytest.approx(expected, abs=1e-4)


def test_url_filter_classifies_every_page(spark, small_tables):
    classified_df = queries.url_filter(spark, small_tables)
    assert classified_df.count() == read_corpus(spark, small_tables, "pages").count()
    assert {row.verdict for row in classified_df.collect()} == {ALLOW, BLOCK}
