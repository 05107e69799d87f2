"""Judge URLs by prefix rules and by a list of blocked URLs.

The list may be far larger than the pages that hit it.  A blocked Bloom filter of it, small enough to
send to every executor, lets nearly all other pages pass without a shuffle; the few possible hits are
then joined with the list itself, which removes the filter's false positives.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repotrove.llm.bloom import mark_possible

# (verdict, host and path prefix); a rule also holds for the host's subdomains.
RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: str | Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased."""
    return F.translate(F.coalesce(F.regexp_extract(url, PARTS, 1), F.lit("")), UPPER, LOWER)


def path_of(url: str | Column) -> Column:
    """The path of a URL up to its query or fragment; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, PARTS, 2), F.lit(""))


def canonical(url: str | Column) -> Column:
    """Host and path without scheme, ``www.``, query, fragment and closing slashes; null if there is no host."""
    host = F.regexp_replace(host_of(url), r"^www\.", "")
    return F.when(host != "", F.concat(host, F.regexp_replace(path_of(url), "/+$", "")))


def matching_rule(host: str, path: str, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest fitting rule as a struct (rule, verdict), or null."""
    fitting = []
    for verdict, rule in sorted(rules, key=lambda r: (-len(r[1]), r[1])):
        domain, slash, rest = rule.partition("/")
        fits = ((F.col(host) == domain) | F.col(host).endswith(f".{domain}")) & F.col(path).startswith(slash + rest)
        fitting.append(F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*fitting) if fitting else F.lit(None).cast("struct<rule: string, verdict: string>")


def judge_urls(pages: DataFrame, listed: DataFrame, *, key: str = "page_id", url: str = "url",
               listed_url: str = "url", rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """One row per page: key, host, path, rule, verdict, listed.

    The longest fitting rule decides; without one, a page is blocked if its canonical URL is on the
    list and allowed otherwise.  A null URL, or one without ``://``, has an empty host and path and is
    allowed.  Repeated pages all return; repeated or null list entries change nothing.
    """
    entries = listed.select(canonical(listed_url).alias("_entry")).where("_entry is not null").distinct()
    parts = pages.select(
        key, host_of(url).alias("host"), path_of(url).alias("path"), canonical(url).alias("_url"))
    tested = mark_possible(parts, "_url", entries, "_entry")
    hits = (
        tested.where("_possible").join(entries, F.col("_url") == F.col("_entry"), "left")
        .select(key, "host", "path", F.col("_entry").isNotNull().alias("listed"))
    )
    judged = tested.where("not _possible").select(key, "host", "path", F.lit(False).alias("listed")).unionByName(hits)
    return judged.withColumn("_rule", matching_rule("host", "path", rules)).select(
        key, "host", "path", F.col("_rule.rule").alias("rule"),
        F.coalesce("_rule.verdict", F.when(F.col("listed"), F.lit("block")).otherwise(F.lit("allow"))).alias("verdict"),
        "listed")
