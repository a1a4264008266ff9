"""Test URL rules against brute-force matching and score propagation against a linear solver."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from liftline.llm import jobs, url_filter
from liftline.llm.url_filter import PropagationConfig
from liftline.runtime import create_local_df
from tests.llm.corpus import PAGE_SCHEMA, get_executed_plan
from tests.support import settings, query_duckdb

RULE_SCHEMA = "host string, path string, verdict string"
SEED_SCHEMA = "host string, verdict string"
NO_BROADCAST_OR_COALESCING = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
EDGE_CASE_URLS = [
    None,
    "",
    "a.example.net/en/",
    "://",
    "http://NET/",
    "http://a.net",
    "http://a.net?/en/",
    "http://internet/",
    "http://a.net:80/",
    "HTTP://A.Example.NET/en/x?y#z",
    "http://badexample.net/en/",
    "http://example.net/EN/",
    "http://É.example.com/de/\n😀",
    "http://x.org/fr#/",
    "http://x.org/fr/?to=http://y.net/",
    f"http://{'a.' * 20_000}org/fr/",
]


def by_hand(url):
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = re.sub("[A-Z]", lambda match: match[0].lower(), host)
    matching_rules = [
        (domain + prefix, verdict)
        for domain, prefix, verdict in jobs.URL_RULES
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return (
        host,
        path,
        *max(matching_rules, key=lambda rule: len(rule[0]), default=(None, None)),
    )


def create_linked_pages(spark, links):
    """Create one synthetic page per host, containing links to its target hosts."""
    rows = [
        (
            i,
            f"https://{host}/",
            "".join(f'<a href="https://{target}/x">x</a>' for target in targets),
        )
        for i, (host, targets) in enumerate(links.items())
    ]
    return create_local_df(spark, rows, PAGE_SCHEMA)


@pytest.mark.parametrize("most_broadcast", [0, 1_000])
def test_longest_matching_rule_takes_precedence(spark, monkeypatch, most_broadcast):
    monkeypatch.setattr("liftline.llm.frames.MAX_BROADCAST_ROWS", most_broadcast)
    pages = create_local_df(
        spark, [(i, url, None) for i, url in enumerate(EDGE_CASE_URLS)], PAGE_SCHEMA
    )
    rules = [*jobs.URL_RULES * 2, ("net", "/", "allow"), (None, "/", "block")]
    matched_df = url_filter.with_url_rule(
        pages, create_local_df(spark, rules, RULE_SCHEMA)
    )
    assert [row[3:] for row in sorted(matched_df.collect())] == list(
        map(by_hand, EDGE_CASE_URLS)
    )


def test_rejects_unknown_verdict(spark):
    with pytest.raises(ValueError, match="allow or block"):
        url_filter.with_url_rule(
            create_linked_pages(spark, {}),
            create_local_df(spark, [("net", "/", "deny")], RULE_SCHEMA),
        )


def test_extracts_distinct_external_host_links(spark):
    html = (
        "<a href=/local><A class='x' HREF = 'HTTP://B.test/p'><a\nhref=//c.test?q>"
        '<a href="https://a.test/"><a href="https://b.test#x"><a href="mailto:x@d.test">'
        '<link href="https://e.test/"><a data-href="https://f.test/">'
    )
    pages = create_local_df(
        spark, [(1, "http://A.test", html), (2, None, html)], PAGE_SCHEMA
    )
    links = sorted(url_filter.extract_host_links(pages).collect())
    assert links == [("a.test", "b.test"), ("a.test", "c.test")]


@pytest.mark.parametrize(
    "propagation", [PropagationConfig(), PropagationConfig(0.4, 1e-4)]
)
def test_scores_match_personalised_pagerank(spark, propagation):
    rng = random.Random(0)
    links = {tuple(rng.sample(range(30), 2)) for _ in range(70)} | {
        (n, 0) for n in range(1, 30, 2)
    }
    seeds = [
        ("1", "allow"),
        ("2", "allow"),
        ("2", "allow"),
        ("0", "block"),
        (None, "block"),
    ]
    links_df = create_local_df(
        spark, [map(str, link) for link in links], "source string, target string"
    )
    scores = url_filter.propagate_host_scores(
        links_df, create_local_df(spark, seeds, SEED_SCHEMA), propagation
    )
    scores_by_host = {int(row.host): row for row in scores.collect()}
    adjacency = np.array(
        [[(a, b) in links for b in range(30)] for a in range(30)], float
    )
    for name, edges, seed_hosts in (
        ("trust", adjacency, [1, 2]),
        ("distrust", adjacency.T, [0]),
    ):
        transition = edges / np.maximum(edges.sum(axis=1, keepdims=True), 1)
        system = np.eye(30) - propagation.damping * transition.T
        expected = np.linalg.solve(system, np.isin(range(30), seed_hosts))
        actual = [
            scores_by_host[host][name] if host in scores_by_host else 0
            for host in range(30)
        ]
        assert np.abs(expected - actual).sum() <= propagation.tolerance


@pytest.mark.parametrize("n_feeders", [800, 900, 5_000])
def test_small_distrust_contributions_accumulate_at_hub(spark, n_feeders):
    feeders = {f"feeder{i}.test": ["spam.net"] for i in range(n_feeders)}
    pages = create_linked_pages(spark, {"spam.net": [], "hub.test": feeders, **feeders})
    verdicts_df = url_filter.with_url_verdict(
        pages, create_local_df(spark, jobs.URL_RULES, RULE_SCHEMA)
    )
    blocked = dict(
        verdicts_df.filter("verdict = 'block'").select("host", "distrust").collect()
    )
    assert blocked == pytest.approx({"spam.net": 1, "hub.test": 0.85**2})


def test_distrust_blocks_linking_hosts_unless_overridden_by_trust_or_rule(spark):
    links = {
        "spam.net": ["victim.test"],
        "farm.test": ["spam.net"],
        "feeder.test": ["farm.test"],
        "victim.test": [],
        "library.test": ["reporter.test"],
        "reporter.test": ["spam.net"],
        "listed.test": ["spam.net"],
        "alone.test": [],
    }
    rules = create_local_df(
        spark, [("net", "/", "block"), ("listed.test", "/", "allow")], RULE_SCHEMA
    )
    seeds = create_local_df(spark, [("library.test", "allow")], SEED_SCHEMA)
    verdicts = url_filter.with_url_verdict(
        create_linked_pages(spark, links), rules, seeds
    ).collect()
    blocked = {row.host for row in verdicts if row.verdict == "block"}
    assert blocked == {"spam.net", "farm.test", "feeder.test"} and len(verdicts) == len(
        links
    )


@pytest.mark.parametrize("busy_url", ["'https://busy.net/'", "NULL"])
def test_hot_host_does_not_skew_partitions_above_broadcast_limit(
    spark, monkeypatch, busy_url
):
    url = f"IF(id % 3 = 0, {busy_url}, concat('https://h', id, IF(id % 2 = 0, '.net/', '.org/')))"
    pages = spark.range(0, 24_000, 1, 24).selectExpr(
        "id", f"{url} AS url", "'' AS html"
    )
    rules = create_local_df(spark, jobs.URL_RULES, RULE_SCHEMA)
    expected = url_filter.with_url_verdict(pages, rules).collect()
    monkeypatch.setattr("liftline.llm.frames.MAX_BROADCAST_ROWS", 100)
    with settings(
        spark, {**NO_BROADCAST_OR_COALESCING, "spark.sql.shuffle.partitions": "24"}
    ):
        verdicts_df = url_filter.with_url_verdict(pages, rules)
        actual = verdicts_df.selectExpr("*", "spark_partition_id() AS task").collect()
    assert sorted(row[:-1] for row in actual) == sorted(expected)
    assert max(Counter(row.task for row in actual).values()) < len(actual) / 8


def test_url_verdicts_on_sample_data(spark, sample_dir):
    verdicts_df = jobs.url_verdicts(spark, sample_dir)
    assert not re.search("Python|Arrow|Exchange hash", get_executed_plan(verdicts_df))
    pages = query_duckdb(sample_dir, "SELECT url FROM pages ORDER BY page_id")
    for row, page in zip(sorted(verdicts_df.collect()), pages, strict=True):
        *match_fields, rule_verdict = by_hand(page["url"])
        link_verdict = (
            "block" if row.distrust >= 0.1 and row.distrust > row.trust else "allow"
        )
        assert row[1:5] == (*match_fields, rule_verdict or link_verdict)
