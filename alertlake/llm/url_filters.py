"""URL filtering by pattern rules that are indexed by their rarest literal token.

A rule is ``host`` plus ``path``: it covers the host and all its subdomains, and every
path that starts with its own.  ``*`` in a path stands for any text.  Each rule is filed
under one of its literal tokens, the one that the fewest rules hold, so a URL's own tokens
fetch the few rules that can match and only those run as regular expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alertlake.sources.tables import read_table

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
#: A run of letters and digits that the rule delimits on both sides, so that it is a whole token of the URL too.
_RULE_TOKENS = r"(?<![A-Za-z0-9*])[A-Za-z0-9]+(?=[^A-Za-z0-9*])"

#: The rules of ``page_verdicts``: verdict, host, path.
PAGE_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def index_rules(rules: DataFrame) -> DataFrame:
    """One row per rule (verdict, host, path): ``token`` to file it under, ``rule``, ``pattern``, ``verdict``.

    A rule without a literal token gets the empty token, which every URL looks up.
    """
    text = F.concat("host", "path")
    literal = F.regexp_replace(text, r"([^A-Za-z0-9/*_-])", r"\\$1")
    rules = rules.where(text.isNotNull()).select(
        text.alias("rule"), "verdict",
        F.concat(F.when(F.col("host") == "", F.lit(r"(?s)^[^/]*")).otherwise(F.lit(r"(?s)^(?:[^/]*\.)?")),
                 F.regexp_replace(literal, r"\*", ".*")).alias("pattern"),
    ).distinct()
    tokens = rules.select(
        "rule", F.explode(F.array_distinct(F.regexp_extract_all("rule", F.lit(_RULE_TOKENS), F.lit(0)))).alias("token"))
    use = tokens.groupBy("token").agg(F.count("*").alias("n"))
    rarest = tokens.join(use, "token").groupBy("rule").agg(
        F.min(F.struct("n", (-F.length("token")).alias("shorter"), "token")).alias("best"))
    return rules.join(rarest, "rule", "left").select(
        F.coalesce("best.token", F.lit("")).alias("token"), "rule", "pattern", "verdict")


def judge_urls(pages: DataFrame, rules: DataFrame, key: str = "page_id", url: str = "url",
               default: str = "allow") -> DataFrame:
    """``key``, url, host, path, rule and verdict of every row of ``pages``.

    The longest matching rule decides (ties: the greatest in text order, then the greatest
    verdict); without one, ``rule`` is null and the verdict is ``default``.  A null URL or one
    without ``://`` has an empty host and path and no rule.  Repeated rows are judged one by
    one; other columns of ``pages`` are ignored.
    """
    rows = pages.select(F.col(key).alias("id"), F.col(url).alias("url")).select(
        F.monotonically_increasing_id().alias("row"), "id", "url",
        url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    place = F.concat("host", "path")
    tokens = F.array_distinct(F.concat(F.array(F.lit("")), F.split(place, "[^A-Za-z0-9]+")))
    fits = (F.col("host") != "") & F.rlike(place, F.col("pattern"))
    return (
        rows.withColumn("token", F.explode(tokens))
        .join(index_rules(rules), "token", "left")
        .groupBy("row", "id", "url", "host", "path")
        .agg(F.max(F.when(fits, F.struct(F.length("rule").alias("n"), "rule", "verdict"))).alias("best"))
        .select(F.col("id").alias(key), "url", "host", "path", F.col("best.rule").alias("rule"),
                F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
    )


def page_verdicts(spark, folder: str) -> DataFrame:
    """Allow or block every crawled page by its URL."""
    values = ", ".join(str(r) for r in PAGE_RULES)
    rules = spark.sql(f"SELECT * FROM VALUES {values} AS rules(verdict, host, path)")
    return judge_urls(read_table(spark, folder, "pages"), rules)
