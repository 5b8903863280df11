"""Block and allow rules for pages that also reach a page's other addresses.

A rule such as ``example.net/en/`` covers a host, its subdomains and all paths
that start with the rule's. Pages without a rule may still be known under an
address that has one: redirects, canonical links and spellings of the same
address tie addresses together, and a block spreads over such a group unless an
allow rule covers one of its members.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stancelens.llm.common import read_table, saved
from stancelens.llm.graph import components

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Rules of the page filter: host and path, with the verdict.
PAGE_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, A-Z lower-cased."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical_address(url: Column) -> Column:
    """One spelling for addresses that servers commonly treat as the same.

    Leaves out the scheme, a ``www.`` or ``m.`` before the host, the query's
    tracking parameters, the fragment, and ``.html`` or ``/`` at the end.
    """
    path = F.regexp_replace(url_path(url), r"(\.html?|/)$", "")
    query = F.regexp_extract(url, r"(?s)^.*?://[^?#]*\?([^#]*)", 1)
    query = F.regexp_replace(query, r"(^|&)(utm_[a-z]+|ref|fbclid|gclid)=[^&]*", "")
    return F.concat(F.regexp_replace(url_host(url), r"^(www|m)\.", ""), path, F.lit("?"), F.regexp_replace(query, "^&", ""))


def resolved_url(base: Column, target: Column) -> Column:
    """The address that a link to ``target`` leads to from the page ``base``.

    Follows RFC 3986. Null for targets such as ``mailto:``, and for relative ones
    if ``base`` has no ``://``.
    """
    origin = F.regexp_extract(base, r"(?s)^.*?://[^/?#]*", 0)
    path, rest = F.regexp_extract(target, r"(?s)^[^?#]*", 0), F.regexp_extract(target, r"(?s)^[^?#]*(.*)$", 1)
    query = F.regexp_extract(base, r"(?s)^[^?#]*(\?[^#]*)", 1)
    folder = F.concat(F.lit("/"), F.regexp_extract(url_path(base), r"(?s)^/(.*/)?", 1))
    full = F.when(path.startswith("/"), path).otherwise(F.concat(folder, path))
    steps = F.split(F.regexp_replace(full, r"/(\.\.?)$", "/$1/"), "/")
    walked = F.aggregate(
        F.slice(steps, 2, F.size(steps)),
        F.array().cast("array<string>"),
        lambda s, x: F.when(x == ".", s).when(x == "..", F.slice(s, 1, F.greatest(F.size(s) - 1, F.lit(0)))).otherwise(F.array_append(s, x)),
    )
    return (
        F.when(target.rlike("^[A-Za-z][A-Za-z0-9+.-]*://"), target)
        .when(target.rlike("^[A-Za-z][A-Za-z0-9+.-]*:") | (origin == ""), None)
        .when(target.startswith("//"), F.concat(F.regexp_extract(base, "(?s)^(.*?:)//", 1), target))
        .when(path == "", F.concat(origin, url_path(base), F.when(rest.startswith("?"), "").otherwise(query), rest))
        .otherwise(F.concat(origin, F.lit("/"), F.array_join(walked, "/"), rest))
    )


def page_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Edges (``a``, ``b``) from pages to their canonical address and redirect.

    Read from ``<link rel="canonical">`` and ``<meta http-equiv="refresh">`` in
    the page. Relative targets start from its ``<base>``, or else its own address.
    """
    tag = r"(?is)<link\b(?=[^>]*\brel=[\"']?canonical\b)[^>]*\bhref=[\"']?([^\"'\s>]+)"
    refresh = r"(?is)<meta\b(?=[^>]*\bhttp-equiv=[\"']?refresh\b)[^>]*\burl=[\"']?([^\"'\s>]+)"
    start = r"(?is)<base\b[^>]*\bhref=[\"']?([^\"'\s>]+)"
    targets = F.array(F.regexp_extract(html, tag, 1), F.regexp_extract(html, refresh, 1))
    found = pages.select(F.col(url).alias("a"), F.regexp_extract(html, start, 1).alias("start"), F.explode(targets).alias("target")).where("target != ''")
    found = found.withColumn("base", resolved_url(F.col("a"), F.col("start")))
    return found.select("a", resolved_url(F.col("base"), F.col("target")).alias("b")).where("b is not null")


def rule_for(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest fitting rule for each distinct (``host``, ``path``).

    ``rules`` has ``rule`` and ``verdict``. Of equally long rules an allow rule
    wins. Addresses that no rule fits are left out.
    """
    table = rules.select("rule", "verdict", F.regexp_extract("rule", "^[^/]*", 0).alias("zone"), F.regexp_extract("rule", "^[^/]*(.*)$", 1).alias("start"))
    zones = F.expr("transform(sequence(1, size(split(host, '[.]'))), i -> substring_index(host, '.', -i))")
    fitting = addresses.select("host", "path").distinct().withColumn("zone", F.explode(zones)).join(table, "zone").where("startswith(path, start)")
    best = F.max(F.struct(F.length("rule").alias("size"), (F.col("verdict") == "allow").alias("allowed"), "rule", "verdict"))
    return fitting.groupBy("host", "path").agg(best.alias("best")).select("host", "path", "best.rule", "best.verdict")


def judge_pages(pages: DataFrame, rules: DataFrame, links: DataFrame, page_id: str = "page_id", url: str = "url") -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for every page.

    ``links`` has pairs of addresses (``a``, ``b``) that lead to the same page.
    A page that a rule fits gets its verdict. Others are blocked if their group
    of addresses has a blocked one and no allowed one, and allowed otherwise. A
    null url, or one without ``://``, has an empty host and path and is allowed.
    """
    pages = pages.select(page_id, F.col(url).alias("url")).withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    own = rule_for(pages.where("host != ''"), rules)

    known = links.select("a", "b")
    addresses = pages.where("host != ''").select("url").union(known.select("a")).union(known.select("b")).distinct()
    node = lambda c: F.xxhash64(F.lit("address"), c)
    same = addresses.select(node(F.col("url")).alias("a"), F.xxhash64(F.lit("canonical"), canonical_address(F.col("url"))).alias("b"))
    groups = components(same.union(known.select(node(F.col("a")), node(F.col("b")))))

    named = addresses.withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    ruled = named.join(rule_for(named, rules), ["host", "path"]).select(node(F.col("url")).alias("node"), "verdict")
    spread = ruled.join(groups, "node").groupBy("component").agg(F.min("verdict").alias("inherited"))  # "allow" sorts first
    inherited = groups.join(spread.where("inherited = 'block'"), "component").select("node", "inherited")

    return (
        pages.join(own, ["host", "path"], "left")
        .withColumn("node", node(F.col("url")))
        .join(inherited, "node", "left")
        .select(page_id, "host", "path", "rule", F.coalesce("verdict", "inherited", F.lit("allow")).alias("verdict"))
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict of the page filter for every page."""
    pages = read_table(spark, folder, "pages")
    rules = spark.createDataFrame(list(PAGE_RULES.items()), "rule string, verdict string")
    return judge_pages(pages, rules, saved(page_links(pages)))
