"""Test URL rules on examples and trust propagation against power iteration. All hosts are fake."""

from random import Random

import numpy as np
import pytest

from assayer.llm import url_filter
from assayer.llm.queries import URL_RULES
from assayer.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    build_host_edges,
    classify_urls,
    propagate_trust,
)
from tests.compare import assert_rows_equal
from tests.llm.texts import make_dataframe, with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        (
            "http://A.Example.COM/en/1?x=/#y",
            "a.example.com",
            "/en/1",
            "example.com/en/",
            BLOCK,
        ),
        (
            "http://m.www.example.com/en/",
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            ALLOW,
        ),
        ("https://notexample.com/en/", "notexample.com", "/en/", "com/", ALLOW),
        ("https://example.com/EN/", "example.com", "/EN/", "com/", ALLOW),
        ("ftp://net/fr/a://b", "net", "/fr/a://b", "net/fr/", BLOCK),
        ("https://bare.com?/", "bare.com", "", None, ALLOW),
        ("https://É.net:80/es/\n#", "É.net:80", "/es/\n", None, ALLOW),
        (
            "http://long.com/" + "x" * 10**6,
            "long.com",
            "/" + "x" * 10**6,
            "com/",
            ALLOW,
        ),
        ("example.com/en/", "", "", None, ALLOW),
        ("", "", "", None, ALLOW),
        *[(None, "", "", None, ALLOW)] * 2,
    ]
    pages_df = with_conflicting_columns(
        make_dataframe(spark, [(None, case[0], None) for case in cases], PAGES_SCHEMA)
    )
    classified_df = classify_urls(pages_df, URL_RULES, n_steps=1)
    assert_rows_equal(
        classified_df.select("url", "host", "path", "rule", "verdict"), cases
    )
    assert "Python" not in classified_df._jdf.queryExecution().executedPlan().toString()


def test_unmatched_hosts_are_classified_by_link_graph(spark, no_broadcasts):
    links = {
        "good": ["cited", "both"],
        "bad": ["victim"],
        "feeder": ["bad"],
        "farm": ["feeder"],
        "both": ["feeder"],
        "cited": [],
        "victim": [],
    }
    rows = [
        (
            n,
            f"http://{host}.test/",
            "".join(f'<A class=x HREF="//{t}.TEST/">' for t in targets),
        )
        for n, (host, targets) in enumerate(links.items())
    ]
    rules = [Rule(ALLOW, "good.test"), Rule(BLOCK, "bad.test")]
    blocked_df = classify_urls(
        make_dataframe(spark, rows, PAGES_SCHEMA), rules, n_steps=3
    ).where("verdict = 'block'")
    assert_rows_equal(
        blocked_df.select("host"), [("bad.test",), ("feeder.test",), ("farm.test",)]
    )


def test_duplicate_article_adds_edge_to_original_host(spark):
    rows = [
        (2, "http://copy.test/", "<nav>b</nav><article>same</article><a href='/own'>"),
        (
            1,
            "http://first.test/",
            "<article>same</article><a href=https://first.test/x>",
        ),
        (3, "http://other.test/", "<article>other</article><a data-href='//no.test'>"),
        (4, None, "<a href='//first.test'>"),
    ]
    assert_rows_equal(
        build_host_edges(make_dataframe(spark, rows, PAGES_SCHEMA)),
        [("copy.test", "first.test")],
    )


def test_scores_match_power_iteration_when_hub_edges_are_split(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "_EDGES_PER_SLICE", 4)
    rng, n = Random(0), 30
    edges = [(rng.randrange(n), rng.randrange(n)) for _ in range(70)]
    edges += [(host, 1) for host in range(n)]
    adjacency = np.zeros((n, n))
    adjacency[*zip(*edges)] = 1
    np.fill_diagonal(adjacency, 0)

    def compute_pagerank(matrix: np.ndarray, seed: np.ndarray) -> list[float]:
        scores = 0.15 * seed
        transitions = matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)
        for _ in range(7):
            scores = 0.15 * seed + 0.85 * scores @ transitions
        return scores.tolist()

    edges_df = make_dataframe(
        spark,
        [*((str(a), str(b)) for a, b in edges), (None, "0")],
        "a string, b string",
    )
    seeds_df = make_dataframe(
        spark,
        [("0", 1.0, 0.0), ("1", 0.0, 0.5)],
        "host string, trust double, distrust double",
    )
    expected = zip(
        map(str, range(n)),
        compute_pagerank(adjacency, np.eye(n)[0]),
        compute_pagerank(adjacency.T, np.eye(n)[1] / 2),
    )
    assert_rows_equal(propagate_trust(edges_df, seeds_df, n_steps=7), list(expected))


def test_handles_empty_input_and_rejects_invalid_verdict(spark):
    assert classify_urls(
        make_dataframe(spark, [], PAGES_SCHEMA), [], n_steps=1
    ).isEmpty()
    with pytest.raises(ValueError, match="verdict"):
        Rule("maybe", "com")
