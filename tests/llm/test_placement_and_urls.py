"""Shards, URL rules and connected components on small rows made up for these tests."""

from __future__ import annotations

from collections import Counter

from growthlens.llm import sharding, url_filter
from growthlens.llm.graph import connected_components


def test_a_new_shard_only_takes_rows(spark):
    rows = spark.createDataFrame([(i, "é" * (i % 5)) for i in range(3000)] + [(None, None), (5, None), (5, None)],
                                 "doc_id long, text string").repartition(4)
    placed = sharding.shard_documents(rows, [1.0] * 9 + [3.0]).collect()
    assert len(placed) == 3003
    assert all(r.grown_shard in (r.shard, 10) for r in placed)
    sizes = Counter(r.shard for r in placed)
    assert 600 < sizes[9] < 900 and all(170 < sizes[s] < 330 for s in range(9))
    for shard, n in sizes.items():
        assert sorted(r.slot for r in placed if r.shard == shard) == list(range(n))
    assert len({r.shard for r in placed if r.doc_id == 5}) == 1


def test_components_of_chains_stars_and_loops(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(300, 340)]
    edges = spark.createDataFrame([*chain, *star, (1, 1), (2, None), (160, 99), (7, 300)], "src long, dst long")
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert found == {**{i: 99 for i in range(99, 161)}, **{i: 7 for i in (7, *range(300, 340))}}
    assert connected_components(edges.limit(0)).count() == 0


def test_rules_reach_other_addresses(spark):
    rules = [url_filter.Rule("block", "bad.org/"), url_filter.Rule("allow", "ok.org/a/"),
             url_filter.Rule("block", "org/a/x")]
    pages = spark.createDataFrame([
        (1, "http://WWW.bad.org/1?x#y", None), (2, "https://other.net/1", '<link rel="canonical" href="http://bad.org/1">'),
        (3, "https://other.net/2", '<link href="http://bad.org/2" rel=canonical>'), (4, "http://other.net/2/", None),
        (5, "https://other.net/3", '<link rel="canonical" href="http://ok.org/a/3">'),
        (6, "http://other.net/3#top", '<link rel="canonical" href="http://bad.org/3">'),
        (7, None, None), (8, "no address", ""), (9, "http://ok.org/a/x1", None), (4, "http://other.net/2/", None),
    ], "page_id long, url string, html string")
    found = url_filter.judge_urls(pages, url_filter.page_links(pages), rules).collect()
    assert len(found) == 10
    verdicts = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in found}
    assert verdicts[1] == ("www.bad.org", "/1", "bad.org/", "block")
    assert verdicts[2][3] == verdicts[3][3] == verdicts[4][3] == "block"
    assert verdicts[5][3] == verdicts[6][3] == "allow"
    assert verdicts[7] == ("", "", None, "allow") and verdicts[8] == ("", "", None, "allow")
    assert verdicts[9][2:] == ("ok.org/a/", "allow")


def test_every_link_of_a_page_counts(spark):
    refresh = '<meta http-equiv="refresh" content="0; url=%s">'
    pages = spark.createDataFrame([
        (1, "https://a.net/1", '<link rel="canonical" href="https://a.net/one">' + refresh % "http://bad.org/1"),
        (2, "https://a.net/x/2", refresh % "page2.html"), (3, "https://a.net/x/page2.html", refresh % "//bad.org/2"),
        (4, "https://a.net/x/y/4", refresh % "../page2.html?ref=4"), (5, "https://a.net", refresh % "x/./page2"),
        (6, "https://a.net/x/6", refresh % "mailto:someone"), (7, "https://a.net/one", None),
    ], "page_id long, url string, html string")
    found = url_filter.judge_urls(pages, url_filter.page_links(pages), [url_filter.Rule("block", "bad.org/")])
    assert {r.page_id for r in found.collect() if r.verdict == "block"} == {1, 2, 3, 4, 5, 7}
