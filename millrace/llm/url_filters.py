"""Allow and block rules for web pages that hold for all addresses of a page.

A rule names a host and the beginning of a path. It fits the host and its
subdomains; of several fitting rules the longest decides. Pages that no rule
fits take over the decision on their aliases: addresses that redirect to each
other, declare each other as canonical, or differ only in parts that do not
select a page. Aliases are the connected components of those links. If any
alias is allowed by a rule, the page is allowed; otherwise a blocked alias
blocks it. Everything is built from DataFrame functions.

Null addresses and those without ``://`` have an empty host and path, fit no
rule and have no aliases: they are allowed. Repeated rows get equal verdicts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.common import stored
from millrace.llm.components import connected_components

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

CANONICAL_LINK = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^"'\s>]+)"""
#: Query parameters that tell where a visitor came from.
TRACKING = r"(?i)(?<=[?&])(?:utm_[a-z]+|ref|gclid|fbclid)=[^&]*&?"


def url_host(url: Column) -> Column:
    after = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(after, UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def plain_url(url: Column) -> Column:
    """The address without scheme, www, fragment, tracking parameters and closing slash."""
    query = F.regexp_replace(F.regexp_extract(url, r"(?s)^[^?#]*(\?[^#]*)", 1), TRACKING, "")
    return F.concat(F.regexp_replace(url_host(url), r"^www\.", ""), F.regexp_replace(url_path(url), "/+$", ""),
                    F.regexp_replace(query, r"[?&]+$", ""))


def without_dots(path: Column) -> Column:
    """The path with its ``.`` and ``..`` steps carried out."""
    take = lambda done, step: (F.when(step == ".", done).when(step != "..", F.concat(done, F.array(step)))
                               .otherwise(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1)))))
    return F.array_join(F.aggregate(F.split(path, "/"), F.array().cast("array<string>"), take), "/")


def full_url(to: Column, url: Column) -> Column:
    """The address that a link on the page ``url`` leads to; null if it leads to no other page."""
    scheme = F.regexp_extract(url, r"(?s)^(.*?:)//", 1)
    own, path = url_path(url), F.regexp_extract(to, r"(?s)^([^?#]*)", 1)
    place = (F.when(to.startswith("/"), path).when(path == "", own)
             .otherwise(F.concat(F.when(own == "", "/").otherwise(F.regexp_replace(own, "[^/]*$", "")), path)))
    return (F.when((to == "") | to.startswith("#"), None).when(to.rlike("^[A-Za-z][A-Za-z0-9+.-]*://"), to)
            .when(to.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), None).when(to.startswith("//"), F.concat(scheme, to))
            .otherwise(F.concat(scheme, F.lit("//"), url_host(url), without_dots(place),
                                F.regexp_extract(to, r"(?s)^[^?#]*(.*)$", 1))))


def rule_matches(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """The deciding rule of each distinct (host, path) that a rule fits: columns host, path, rule, verdict.

    Each host is looked up under itself and its parent domains. Of equally
    long rules, an allowing one wins.
    """
    labels = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    places = pages.select("host", "path").distinct().select("host", "path", F.explode(parents).alias("rule_host"))
    named = rules.select(F.col("host").alias("rule_host"), F.col("path").alias("rule_path"), "verdict")
    rule = F.concat("rule_host", "rule_path")
    best = F.max(F.struct(F.length(rule).alias("size"), (F.col("verdict") == "allow").alias("allows"),
                          rule.alias("rule"), "verdict"))
    return (places.join(named, "rule_host").where(F.col("path").startswith(F.col("rule_path")))
            .groupBy("host", "path").agg(best.alias("best")).select("host", "path", "best.rule", "best.verdict"))


def alias_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Links (a, b) between plain addresses: from a page to its canonical address and to its redirect target."""
    url = F.col(url_col)
    links = pages.where(url.contains("://")).select(
        plain_url(url).alias("a"), url.alias("url"),
        F.explode(F.array(F.regexp_extract(html_col, CANONICAL_LINK, 1), F.regexp_extract(html_col, REFRESH, 1))).alias("to"))
    found = links.where("to != ''").withColumn("to", full_url(F.col("to"), F.col("url")))
    return found.where("to is not null").select("a", plain_url(F.col("to")).alias("b"))


def filter_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url",
                html_col: str = "html") -> DataFrame:
    """One row per page: id, host, path, rule (null if none fits) and verdict (allow or block)."""
    url = F.col(url_col)
    split = stored(pages.select(F.col(id_col).alias("id"), url_host(url).alias("host"), url_path(url).alias("path"),
                                F.coalesce(plain_url(url), F.lit("")).alias("plain")), "page-addresses")
    links = stored(alias_links(pages, url_col, html_col).distinct(), "page-links")
    target = F.concat(F.lit("://"), F.col("b"))
    targets = links.select(url_host(target).alias("host"), url_path(target).alias("path"), F.col("b").alias("plain"))
    addresses = split.select("host", "path", "plain").where("host != ''").unionByName(targets).distinct()
    matches = stored(rule_matches(addresses, rules), "rule-matches")
    groups = connected_components(links)
    group_of = F.coalesce("component", "plain")
    inherited = (addresses.join(matches, ["host", "path"]).join(groups, F.col("plain") == F.col("node"), "left")
                 .groupBy(group_of.alias("alias")).agg(F.min("verdict").alias("inherited")))  # allow sorts before block
    return (split.join(matches, ["host", "path"], "left").join(groups, F.col("plain") == F.col("node"), "left")
            .withColumn("alias", group_of).join(inherited, "alias", "left")
            .select(F.col("id").alias(id_col), "host", "path", "rule",
                    F.coalesce("verdict", "inherited", F.lit("allow")).alias("verdict")))
