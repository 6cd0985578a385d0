"""Tests for URL rules and trust/distrust propagation over the link graph. All hosts are fictional."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tests.helpers import assert_tables_equal, make_df, collect_tuples
from tests.llm.corpus import run_sql, with_conflicting_columns
from windrow.llm import Propagation, UrlRule, judge_urls, rule_table, score_hosts
from windrow.llm.jobs import URL_RULES, url_verdicts
from windrow.llm.sql import URL_RULE_MATCHES_SQL


def _make_pages_df(spark, rows):
    return with_conflicting_columns(
        make_df(spark, "page_id bigint, url string, html string", rows)
    )


def test_job_rule_matches_agree_with_reference_sql(spark, sample_dir):
    pages_df = spark.read.parquet(f"{sample_dir}/pages.parquet")
    matches_df = url_verdicts(spark, sample_dir).selectExpr(
        "page_id", "host", "path", "rule", "nvl2(rule, verdict, NULL) AS verdict"
    )
    assert_tables_equal(matches_df, run_sql(URL_RULE_MATCHES_SQL, pages=pages_df))


def test_parses_edge_case_urls_and_matches_whole_domain_labels(spark):
    expected = {
        None: ("", "", None, "allow"),
        "example.net/en/": ("", "", None, "allow"),
        "HTTP://WWW.Example.NET/en/A?x#y": (
            "www.example.net",
            "/en/A",
            "example.net/en/",
            "allow",
        ),
        "x://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
        "x://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "x://É.net?/en/": ("É.net", "", None, "allow"),
        "x://a.net:80/": ("a.net:80", "/", None, "allow"),
        "\n://org/fr/\n://net/": ("org", "/fr/\n://net/", "org/fr/", "allow"),
        f"x://{'a.' * 50_000}net/": ("a." * 50_000 + "net", "/", "net/", "block"),
        "x://casino.org/fr/": ("casino.org", "/fr/", "org/fr/", "allow"),
        "x://casino.org/": ("casino.org", "/", None, "block"),
        "x://roads.org/"
        + "a" * 99_999: ("roads.org", "/" + "a" * 99_999, None, "allow"),
    }
    rows = [(n or None, url, None) for n, url in enumerate(expected)] * 2
    verdicts = collect_tuples(
        judge_urls(_make_pages_df(spark, rows), rule_table(spark, URL_RULES))
    )
    assert [row[1:5] for row in verdicts] == [
        row for row in expected.values() for _ in range(2)
    ]


def test_distrust_propagates_to_linking_hosts_unless_outweighed_by_trust(spark):
    html_by_host = {
        "good.test": '<A class="x" HREF="https://News.test/a"><a href="/own">',
        "news.test": "<a href='//bad.test'>",
        "farm.test": "<a href=http://bad.test/buy>" + "<a " * 50_000,
        "feeder.test": '<a href="http://farm.test"><a href="http://feeder.test">',
        "victim.test": '<img src="http://bad.test/x.png"><a data-href="http://bad.test">',
    }
    pages_df = _make_pages_df(
        spark, [(1, f"http://{host}/", html) for host, html in html_by_host.items()]
    )
    rules_df = rule_table(spark, [UrlRule("allow", "good.test")])
    verdicts_df = judge_urls(
        pages_df, rules_df, Propagation(blocked_hosts=("bad.test",))
    )
    assert collect_tuples(verdicts_df.filter("verdict = 'block'"), "host") == [
        ("farm.test",),
        ("feeder.test",),
    ]


def test_scores_match_personalized_pagerank_in_both_directions(spark):
    rng, num_hosts, steps = random.Random(4), 30, 4
    edges = {
        (rng.randrange(num_hosts), rng.choice([0, rng.randrange(num_hosts)]))
        for _ in range(120)
    }
    links_df = make_df(
        spark, "host string, target string", [tuple(map(str, e)) for e in edges] * 2
    )
    seeds_df = make_df(
        spark, "host string, verdict string", [("1", "allow"), ("0", "block")]
    )
    scores = score_hosts(links_df, seeds_df, Propagation(steps=steps)).collect()

    matrix = np.zeros((num_hosts, num_hosts))
    for source, target in edges:
        matrix[source, target] = source != target
    for column, adjacency, seed_host in (
        ("trust", matrix, 1),
        ("distrust", matrix.T, 0),
    ):
        transition = (
            0.85 * adjacency / np.maximum(adjacency.sum(axis=1, keepdims=True), 1)
        )
        expected = sum(
            np.linalg.matrix_power(transition, n)[seed_host] for n in range(steps + 1)
        )
        actual = {int(row.host): row[column] for row in scores}
        assert [actual.get(host, 0) for host in range(num_hosts)] == pytest.approx(
            expected
        )


def test_empty_pages_and_rules_return_no_rows(spark):
    assert judge_urls(_make_pages_df(spark, []), rule_table(spark, [])).isEmpty()
