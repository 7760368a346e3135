"""Block and allow web addresses by rules, and carry blocks over to their redirect aliases.

A rule names a host (with all its subdomains) and the beginning of a path; the longest rule that
fits an address decides.  An address without a rule of its own is judged by its aliases: addresses
tied to it by redirects, canonical links and the rewrites that web servers make (scheme, ``www.`` and
``m.`` hosts, tracking parameters, fragments, closing slashes).  If any alias is blocked, so is the
address; an explicit allow rule always keeps its address.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .components import connected_components

CANONICAL_LINK = r"""(?is)<link\b[^>]*\brel\s*=\s*["']?canonical\b[^>]*>"""
REFRESH_TAG = r"""(?is)<meta\b[^>]*\bhttp-equiv\s*=\s*["']?refresh\b[^>]*>"""
HREF = r"""(?is)\bhref\s*=\s*["']?([^"'\s>]+)"""
REFRESH_URL = r"""(?is)\burl\s*=\s*["']?([^"'\s>]+)"""


def lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(lower_ascii(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def served_as(url: Column) -> Column:
    """The address that a typical server would redirect to: https, bare host, no tracking, fragment or last slash."""
    query = F.regexp_replace(F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1), r"(^|&)(utm_\w+|ref|fbclid|gclid)=[^&]*", "")
    query = F.regexp_replace(query, r"^&", "")
    return F.concat(F.lit("https://"), F.regexp_replace(host_of(url), r"^(www|m)\.", ""),
                    F.regexp_replace(path_of(url), r"(?<=.)/$", ""),
                    F.when(query != "", F.concat(F.lit("?"), query)).otherwise(F.lit("")))


def resolved(target: Column, page: Column) -> Column:
    """An absolute address for a link found on ``page``; null for an empty link."""
    scheme = F.regexp_extract(page, r"(?s)^(.*?):", 1)
    site = F.concat(scheme, F.lit("://"), host_of(page))
    return (F.when(target == "", None)
            .when(target.contains("://"), target)
            .when(target.startswith("//"), F.concat(scheme, F.lit(":"), target))
            .when(target.startswith("/"), F.concat(site, target))
            .otherwise(F.concat(site, F.regexp_replace(path_of(page), r"[^/]*$", ""), target)))


def page_links(pages: DataFrame) -> DataFrame:
    """Edges ``a``, ``b`` from each page's address to its canonical link and to its refresh target."""
    targets = F.array(F.regexp_extract(F.regexp_extract("html", CANONICAL_LINK, 0), HREF, 1),
                      F.regexp_extract(F.regexp_extract("html", REFRESH_TAG, 0), REFRESH_URL, 1))
    found = pages.where("url IS NOT NULL AND html IS NOT NULL").select("url", F.explode(targets).alias("target"))
    return found.where("target <> ''").select(F.col("url").alias("a"), resolved(F.col("target"), F.col("url")).alias("b"))


def matched_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """For distinct ``url`` rows, the longest fitting rule: ``url``, ``rule``, ``verdict``; no row without one.

    Each address is looked up under its host and every parent domain, so the join is on equal hosts.
    Of equally long rules an allow comes first.
    """
    labels = F.split(F.col("host"), r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    keyed = (urls.select("url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
             .where("host <> ''").select("url", "path", F.explode(parents).alias("rule_host")))
    rules = rules.select(F.col("host").alias("rule_host"), F.col("path").alias("rule_path"), "verdict")
    rule = F.concat("rule_host", "rule_path")
    best = F.struct(F.length(rule).alias("n"), (F.col("verdict") == "allow").alias("allow"),
                    rule.alias("rule"), "verdict")
    return (keyed.join(rules, "rule_host").where(F.col("path").startswith(F.col("rule_path")))
            .groupBy("url").agg(F.max(best).alias("best")).select("url", "best.rule", "best.verdict"))


def rules_table(pages: DataFrame, rules: Iterable[tuple[str, str, str]]) -> DataFrame:
    """Rules given as (host, path, 'allow' or 'block') as a table."""
    return pages.sparkSession.createDataFrame(list(rules), "host string, path string, verdict string")


def filter_urls(pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None) -> DataFrame:
    """Judge every row of ``pages`` (``page_id``, ``url``, ``html``) by ``rules`` (``host``, ``path``, ``verdict``).

    ``redirects`` may add known redirects as columns ``source`` and ``target``.  Returns ``page_id``,
    ``host``, ``path``, ``rule`` (null without one), ``verdict`` and ``alias_blocked``, one row per page
    row, repeated ones included.  A null address, or one without ``://``, has empty host and path and is
    allowed.  Other columns of ``pages`` are ignored.
    """
    urls = pages.where("url IS NOT NULL").select("url").distinct()
    edges = urls.select(F.col("url").alias("a"), served_as(F.col("url")).alias("b")).where("a LIKE '%://%'")
    links = page_links(pages)
    if redirects is not None:
        links = links.union(redirects.select(F.col("source").alias("a"), F.col("target").alias("b")))
    links = links.where("a IS NOT NULL AND b IS NOT NULL")
    edges = edges.union(links).union(links.select("b", served_as(F.col("b"))))
    members = connected_components(edges).withColumnRenamed("node", "url")
    judged = members.join(matched_rules(members.select("url"), rules), "url", "left")
    blocked = judged.where("verdict = 'block'").select("component").distinct().withColumn("alias_blocked", F.lit(True))
    judged = judged.join(blocked, "component", "left").select("url", "rule", "verdict", "alias_blocked")
    verdict = F.coalesce("verdict", F.when(F.col("alias_blocked"), "block"), F.lit("allow"))
    return (pages.select("page_id", "url").join(judged, "url", "left")
            .select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), "rule",
                    verdict.alias("verdict"), F.coalesce("alias_blocked", F.lit(False)).alias("alias_blocked")))
