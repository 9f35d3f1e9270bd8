"""URL filtering with host and path rules, indexed by their rarest literal token.

A rule such as ``example.com/en/`` fits the host and all its subdomains, if the
path starts with the rule's path; ``*`` in a path stands for any characters.
Every URL that a rule fits must contain the rule's complete tokens, so each rule
is filed under the one that the URLs contain least often.  A URL looks up its own
tokens, and only the rules found that way run their regular expression.  All
steps are joins and aggregations on distinct (host, path) pairs, so a frequent
host costs no more than its distinct paths.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_table(spark: SparkSession, rules: Iterable[tuple[str, str]]) -> DataFrame:
    """Rules from (``host/path``, verdict) pairs, as columns rule, verdict."""
    return spark.createDataFrame(list(rules), "rule string, verdict string")


def _compiled(rules: DataFrame) -> DataFrame:
    """Rules with their regular expression over ``host + path`` and their complete tokens."""
    text = F.col("rule")
    host = F.translate(F.regexp_extract(text, r"(?s)^([^/]*)", 1), UPPER, LOWER)
    path = F.regexp_extract(text, r"(?s)^[^/]*(.*)$", 1)
    quoted = lambda part: F.concat(F.lit(r"\Q"), F.replace(part, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
    end = F.when(path == "", F.lit("(?:/|$)")).otherwise(F.replace(quoted(path), F.lit("*"), F.lit(r"\E.*\Q")))
    # a token beside a wildcard or at the end of a path may be part of a longer one in the URL
    whole = F.regexp_extract_all(
        F.concat(host, F.when(path == "", F.lit("/")).otherwise(path)),
        F.lit(r"(?<![A-Za-z0-9*])([A-Za-z0-9]+)(?![A-Za-z0-9*]|$)"),
        F.lit(1),
    )
    return rules.filter(text.isNotNull()).select(
        "rule",
        "verdict",
        F.concat(F.lit(r"(?s)^(?:[^/]*\.)?"), quoted(host), end).alias("pattern"),
        F.when(F.size(whole) > 0, whole).otherwise(F.array(F.lit(""))).alias("tokens"),
    )


def filter_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Add host, path, rule and verdict to each row of ``pages``.

    The longest fitting rule decides (of equally long ones the last in text
    order); without one, ``rule`` is null and the verdict is ``default``.  Null
    URLs and URLs without ``://`` have an empty host and path, which no rule fits.
    Columns of ``pages`` named like an added one are replaced; every row is kept.
    """
    parsed = pages.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))}).drop("rule", "verdict")
    places = parsed.select("host", "path").distinct()
    tokens = places.select(
        "host",
        "path",
        F.explode(
            F.array_distinct(F.array_append(F.split(F.concat("host", "path"), "[^A-Za-z0-9]+"), F.lit("")))
        ).alias("token"),
    )
    compiled = _compiled(rules).select("rule", "verdict", "pattern", F.explode("tokens").alias("token"))
    wanted = compiled.select("token").distinct()
    uses = tokens.join(wanted, "token", "left_semi").groupBy("token").agg(F.count(F.lit(1)).alias("uses"))
    index = (
        compiled.join(uses, "token", "left")
        .groupBy("rule", "verdict", "pattern")
        .agg(F.min(F.struct(F.coalesce("uses", F.lit(0)).alias("uses"), "token"))["token"].alias("token"))
    )
    best = (
        tokens.join(index, "token")
        .filter(F.expr("concat(host, path) rlike pattern"))
        .groupBy("host", "path")
        .agg(F.max(F.struct(F.length("rule").alias("size"), "rule", "verdict")).alias("best"))
        .select(F.col("host").alias("__host"), F.col("path").alias("__path"), "best")
    )
    joined = parsed.join(best, (F.col("host") == F.col("__host")) & (F.col("path") == F.col("__path")), "left")
    return joined.withColumns(
        {"rule": F.col("best.rule"), "verdict": F.coalesce(F.col("best.verdict"), F.lit(default))}
    ).drop("__host", "__path", "best")
