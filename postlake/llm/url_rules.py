"""URL filter lists: judge each URL by the longest rule that fits its host and path.

A URL is expanded into the expressions a rule could have for it (suffixes of its host, beginnings of its
path). These meet the rules in an equi-join on the first bytes of a digest; the whole digest then confirms a
match, and the longest rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LOWER = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty for null and for text without ``://``."""
    rest = F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"(?s)^[^/?#]*", 0), *LOWER)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def expression(host: Column, path: Column) -> Column:
    return F.concat(host, F.lit("\n"), path)


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", prefix_bytes: int = 4) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has host, path and verdict. A rule fits its host and all subdomains if the URL's path starts with
    the rule's; of those that fit, the one with the longest host and then path wins, and blocking wins between
    equal rules. Without a fitting rule ``rule`` is null and ``verdict`` the default. Every distinct URL is judged
    once, however many pages have it.
    """
    host, path = url_parts(F.col("url"))
    lengths = F.length("path")
    shape = rules.agg(F.max(F.size(F.split("host", r"\."))).alias("labels"), F.array_sort(F.collect_set(lengths)).alias("lengths")).first()
    labels, path_lengths = shape["labels"] or 1, shape["lengths"] or [0]  # as many lengths as the longest path has characters, at most
    urls = pages.select("url").distinct().filter(F.col("url").isNotNull()).select("url", host.alias("host"), path.alias("path"))
    parts = F.split("host", r"\.", -1)
    suffix = F.explode(F.sequence(F.lit(1), F.least(F.size(parts), F.lit(labels))))
    hosts = urls.filter("host <> ''").withColumn("_n", suffix).select("url", "path", F.expr("substring_index(host, '.', -_n)").alias("h"))
    begin = F.explode(F.filter(F.array(*map(F.lit, path_lengths)), lambda n: n <= F.length("path")))
    wanted = hosts.withColumn("_l", begin).select("url", F.sha2(expression(F.col("h"), F.expr("substring(path, 1, _l)")), 256).alias("digest"))
    short = lambda c: F.substring(c, 1, 2 * prefix_bytes)
    known = rules.select(
        F.sha2(expression(F.col("host"), F.col("path")), 256).alias("rule_digest"),
        F.struct(F.length("host").alias("a"), lengths.alias("b"), F.col("verdict").alias("verdict"), F.concat("host", "path").alias("rule")).alias("_found"),
    )
    fits = wanted.join(known, (short("digest") == short("rule_digest")) & (F.col("digest") == F.col("rule_digest")))
    best = fits.groupBy(F.col("url").alias("_url")).agg(F.max("_found").alias("_found"))
    out = pages.withColumns({"host": host, "path": path}).join(best, F.col("url") == F.col("_url"), "left")
    return out.withColumns({"rule": F.col("_found.rule"), "verdict": F.coalesce("_found.verdict", F.lit(default))}).drop("_url", "_found")
