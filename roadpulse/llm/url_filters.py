"""URL filters: allow and block rules on hosts and paths, carried over to the aliases of a page.

A rule covers its host, all subdomains and all paths that begin with its own.
URLs that redirect to each other, or name another one as canonical, are one
page: where none of a URL's rules speaks, the rules of its aliases do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from roadpulse.operators.components import connected_components

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\bcontent\s*=\s*["']?[^"'>]*\burl\s*=\s*["']?([^"'\s>]+)"""
# Character references of signs that have a meaning in URLs.
REFERENCES = {"&": "amp|#38|#x26", "/": "sol|#47|#x2f", ":": "colon|#58|#x3a", "?": "quest|#63|#x3f", "=": "equals|#61|#x3d"}


def host_of(url: Column) -> Column:
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), URL, 1), CAPITALS, SMALL)


def path_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), URL, 2)


def address(url: Column) -> Column:
    """What servers treat as one address: host, path without a final slash, and query; null without ``://``."""
    query = F.regexp_extract(url, r"^[^?#]*(\?[^#]*)", 1)
    return F.when(F.instr(url, "://") > 0, F.concat(host_of(url), F.regexp_replace(path_of(url), "/+$", ""), query))


def without_dots(path: Column) -> Column:
    """A path whose segments ``.`` and ``..`` are carried out."""
    last = F.element_at(F.split(path, "/"), -1)
    kept = F.aggregate(F.split(path, "/"), F.array().cast("array<string>"), lambda kept, part: F.when(part == ".", kept).when(
        part == "..", F.slice(kept, 1, F.greatest(F.size(kept) - 1, F.lit(1)))).otherwise(F.concat(kept, F.array(part))))
    return F.concat(F.array_join(kept, "/"), F.when(last.isin(".", ".."), "/").otherwise(""))


def resolved(link: Column, page: Column) -> Column:
    """The full URL of a link as it stands in the html of the page with the URL ``page``."""
    for sign, names in REFERENCES.items():
        link = F.regexp_replace(link, f"(?i)&(?:{names});", sign)
    scheme, site = F.regexp_extract(page, r"^([^:/?#]+:)//", 1), F.regexp_extract(page, r"^([^:/?#]+://[^/?#]*)", 1)
    folder = F.regexp_extract(path_of(page), "^(.*/)", 1)
    folder = F.when(folder == "", "/").otherwise(folder)
    path, rest = F.regexp_extract(link, r"^([^?#]*)", 1), F.regexp_extract(link, r"^[^?#]*(.*)$", 1)
    return (F.when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), link).when(link.startswith("//"), F.concat(scheme, link))
            .when(link.startswith("/"), F.concat(site, without_dots(path), rest))
            .when(path == "", F.concat(site, path_of(page), rest))
            .otherwise(F.concat(site, without_dots(F.concat(folder, path)), rest)))


def page_links(pages: DataFrame) -> DataFrame:
    """(a, b): the address of each page and the one it redirects to or names as canonical."""
    found = pages.select("url", F.explode(F.array(F.regexp_extract("html", CANONICAL, 1), F.regexp_extract("html", REFRESH, 1))).alias("to"))
    full = found.where("to != ''").select(address(F.col("url")).alias("a"), address(resolved(F.col("to"), F.col("url"))).alias("b"))
    return full.where("a is not null and b is not null and a != b")


def rule_table(spark, rules: list[tuple[str, str, str]]) -> DataFrame:
    """Rules given as (verdict, host, path) as a table."""
    rows = F.array(*(F.struct(F.lit(v).alias("rule_verdict"), F.lit(h).alias("rule_host"), F.lit(p).alias("rule_path")) for v, h, p in rules))
    return spark.range(1).select(F.inline(rows))


def filter_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """One row per page: page_id, host, path, rule, verdict, and ``reason`` (rule, alias or default).

    The longest fitting rule decides; among equally long ones an allowing one.
    Without a fitting rule, a page is allowed if an alias is allowed by a rule,
    else blocked if an alias is blocked, else gets ``default``. Without
    ``://``, or for a null url, host and path are empty and only the default
    speaks. ``rules`` has rule_verdict, rule_host and rule_path; other columns of
    both tables are ignored. Repeated rows are judged each, and repeated rules
    change nothing.
    """
    rules = rules.select("rule_verdict", "rule_host", "rule_path")
    urls = pages.select("page_id", "url", address(F.col("url")).alias("address"), host_of(F.col("url")).alias("host"),
                        path_of(F.col("url")).alias("path"))
    # Every suffix of a host is looked up, so the rules may be as many as the pages.
    labels = F.split("host", r"\.")
    places = urls.select("host", "path").where("host != ''").distinct()
    fitting = (places.withColumn("rule_host", F.explode(F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(
        F.slice(labels, k, F.size(labels)), ".")))).join(rules, "rule_host").where(F.col("path").startswith(F.col("rule_path")))
               .select("host", "path", F.concat("rule_host", "rule_path").alias("rule"), "rule_verdict"))
    best = fitting.groupBy("host", "path").agg(F.max(F.struct(
        F.length("rule").alias("size"), (F.col("rule_verdict") == "allow").alias("allows"), "rule", "rule_verdict")).alias("best"))
    judged = urls.join(best, ["host", "path"], "left").select(
        "page_id", "address", "host", "path", "best.rule", "best.rule_verdict")
    groups = connected_components(page_links(pages), "a", "b")
    judged = judged.join(groups, judged.address == groups.vertex, "left").withColumn("page", F.coalesce("component", "address"))
    aliases = judged.where("rule is not null").groupBy("page").agg(F.min("rule_verdict").alias("alias_verdict"))  # allow < block
    return judged.join(aliases, "page", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("rule_verdict", "alias_verdict", F.lit(default)).alias("verdict"),
        F.when(F.col("rule").isNotNull(), "rule").when(F.col("alias_verdict").isNotNull(), "alias").otherwise("default").alias("reason"))
