"""Allow and block rules for URLs, by host suffix and path prefix.

Each URL expands into the expressions that a rule for it could have: every
suffix of its host that has no more labels than some rule's host, with every
prefix of its path whose length some rule has.  Expressions and rules meet on the first bytes of their digests, an
equi-join on short keys; the full digests then confirm each meeting, and the
longest rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What stands between ``://`` and the next ``/``, ``?``, ``#`` or the end,
    with A to Z in lower case; empty if there is no ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, F.lit("\n"), path), 256)


def _matches(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The winning rule of every ``host`` and ``path`` of ``urls`` that has one."""
    lengths = [r[0] for r in rules.select(F.length("path")).distinct().collect()]
    labels = F.split("host", "[.]")
    most = rules.agg(F.max(F.size(labels))).first()[0] or 1
    suffixes = F.transform(F.sequence(F.greatest(F.lit(1), F.size(labels) - most + 1), F.size(labels)),
                           lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    fits = F.filter(F.array(*[F.lit(n) for n in lengths]).cast("array<int>"), lambda n: n <= F.length("path"))
    expressions = (urls.withColumn("suffix", F.explode(F.array_distinct(suffixes)))
                   .withColumn("prefix", F.explode(F.transform(fits, lambda n: F.substring(F.col("path"), F.lit(1), n))))
                   .withColumn("digest", _digest(F.col("suffix"), F.col("prefix")))
                   .withColumn("key", F.substring("digest", 1, 8)))
    known = rules.select(F.struct(
        (F.length("host") + F.length("path")).alias("length"), F.length("host").alias("host_length"),
        (F.col("verdict") == "block").alias("blocks"), F.concat("host", "path").alias("rule"), "verdict").alias("best"),
        _digest(F.col("host"), F.col("path")).alias("rule_digest")).withColumn("key", F.substring("rule_digest", 1, 8))
    return (expressions.join(known, "key").where("digest = rule_digest")
            .groupBy("host", "path").agg(F.max("best").alias("best")))


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, the deciding ``rule`` and its ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``, ``allow`` or ``block``.
    A rule fits its host and all hosts below it if the URL's path starts with
    the rule's path.  The longest fitting rule wins; among equally long ones
    the one with the longer host, and of equal rules one that blocks.  Without
    a rule the verdict is ``default``.  A null URL has an empty host and path.
    Columns already called like the results are replaced; the number and order
    of rows don't matter, and repeated rows stay.

    Rules with a null in any column are ignored.  Each distinct host and path
    is judged once, so a page that half of all rows point at costs no more.
    """
    rules = rules.where("host is not null and path is not null and verdict is not null")
    url = F.col(url_col)
    judged = pages.withColumns({"host": url_host(url), "path": url_path(url)}).drop("rule", "verdict")
    best = _matches(judged.select("host", "path").distinct(), rules).select(
        F.col("host").alias("_host"), F.col("path").alias("_path"), "best")
    return (judged.join(best, (F.col("host") == F.col("_host")) & (F.col("path") == F.col("_path")), "left")
            .withColumns({"rule": F.col("best.rule"), "verdict": F.coalesce("best.verdict", F.lit(default))})
            .drop("_host", "_path", "best"))
