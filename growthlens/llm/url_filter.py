"""URL block and allow rules that also hold for a page's other addresses.

A page is often reachable under several addresses: redirects and canonical
links name them.  Addresses that such links connect form one group, and a
decision on one member holds for the whole group.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from growthlens.llm.common import ascii_lower
from growthlens.llm.graph import connected_components


class Rule(NamedTuple):
    """``verdict`` is ``allow`` or ``block``; ``target`` is a host with a path prefix."""

    verdict: str
    target: str


def url_host(url: Column) -> Column:
    """The host with A-Z lower-cased, or the empty text without ``://``."""
    return F.coalesce(ascii_lower(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def url_path(url: Column) -> Column:
    """The path up to a query or fragment, or the empty text."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct of its target and verdict, or null.

    A rule fits its own host and every subdomain of it, for paths that start
    with the rule's path.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.target)):
        name, slash, rest = rule.target.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest)
        value = F.struct(F.lit(rule.target).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        found = F.when(fits, value).otherwise(found)
    return found


def canonical_address(url: Column) -> Column:
    """The address under which a site serves the same page for small spelling changes.

    Sites redirect between http and https, to a path without its last slash
    or ``.html`` ending, and ignore fragments and tracking parameters.  Null
    without a host.
    """
    query = F.regexp_extract(url, r"(?s)\?([^#]*)", 1)
    kept = F.array_sort(F.filter(F.split(query, "&"), lambda x: (x != "") & ~x.rlike(
        "^(utm_[a-z]+|ref|gclid|fbclid)(=|$)")))
    page = F.regexp_replace(url_path(url), r"(/|/index\.html?|\.html?)$", "")
    address = F.concat(url_host(url), page, F.when(
        F.size(kept) > 0, F.concat(F.lit("?"), F.array_join(kept, "&"))).otherwise(F.lit("")))
    return F.when(url_host(url) != "", F.concat(F.lit("https://"), address))


def resolved(href: Column, url: Column) -> Column:
    """The address that a link on the page ``url`` leads to, or null if it is not on the web."""
    target = F.regexp_extract(href, r"(?s)^[^?#]*", 0)
    folder = F.concat(F.regexp_extract(url_path(url), r"(?s)^(.*)/", 1), F.lit("/"))
    path = (F.when(target == "", url_path(url)).when(target.startswith("/"), target)
            .otherwise(F.concat(folder, target)))
    steps = F.aggregate(
        F.split(path, "/"), F.array().cast("array<string>"),
        lambda done, step: F.when(step == ".", done)
        .when(step == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1))))
        .otherwise(F.concat(done, F.array(step))))
    return (F.when(href.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), F.when(href.contains("://"), href))
            .when(href.startswith("//"), F.concat(F.lit("https:"), href))
            .when(url_host(url) != "", F.concat(
                F.lit("https://"), url_host(url), F.array_join(steps, "/"),
                F.regexp_extract(href, r"(?s)^[^?#]*(.*)$", 1))))


def page_links(pages: DataFrame) -> DataFrame:
    """Links ``src, dst`` between addresses of the same page.

    They come from the canonical link and the refresh redirect in the page's
    HTML, and from the redirects that :func:`canonical_address` describes.
    Relative targets are resolved against the page's own address.
    """
    html, url = F.col("html"), F.col("url")
    hrefs = F.array(
        F.regexp_extract(html, r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)""", 1),
        F.regexp_extract(html, r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^"'\s>]+)""", 1))
    own = pages.select(url.alias("src"), canonical_address(url).alias("dst"))
    named = (pages.select("url", F.explode(hrefs).alias("href")).where("href != ''")
             .select(url.alias("src"), resolved(F.col("href"), url).alias("dst")).where("dst is not null"))
    return own.union(named).union(named.select("dst", canonical_address(F.col("dst"))))


def judge_urls(pages: DataFrame, links: DataFrame, rules: Sequence[Rule],
               default: str = "allow") -> DataFrame:
    """Decide for every page whether its address is allowed.

    ``pages`` needs ``page_id`` and ``url``, ``links`` has ``src`` and ``dst``
    addresses of the same page.  Returns ``page_id, host, path, rule,
    verdict``, one row per input row.

    A page's own rule decides.  Without one, the rules of its other
    addresses do: an allowed address wins over any number of blocked ones.
    Pages without any rule get ``default``; so do null addresses and those
    without ``://``.
    """
    table = pages.select("page_id", "url")
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    match = matching_rule(F.col("host"), F.col("path"), rules)
    judged = table.withColumns({"host": host, "path": path}).withColumn("own", match)

    groups = connected_components(links)
    members = groups.select("component", matching_rule(
        url_host(F.col("node")), url_path(F.col("node")), rules)["verdict"].alias("verdict"))
    # "allow" sorts before "block", so the least verdict is the one that wins.
    verdicts = (members.where("verdict is not null").groupBy("component")
                .agg(F.min("verdict").alias("group_verdict")))
    inherited = groups.join(verdicts, "component").select(
        F.col("node").alias("url"), "group_verdict")
    open_pages = judged.where("own is null").join(inherited, "url", "left")
    columns = ["page_id", "host", "path"]
    return judged.where("own is not null").select(*columns, "own.rule", "own.verdict").union(
        open_pages.select(*columns, F.lit(None).cast("string").alias("rule"),
                          F.coalesce("group_verdict", F.lit(default)).alias("verdict")))
