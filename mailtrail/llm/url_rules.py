"""Allow and block rules for URLs by host and path.

A rule names a host, which stands for its subdomains too, and the start of a path. Each URL is written
out as the expressions a rule could have for it: an ending of its host with a beginning of its path.
Only the shapes that occur among the rules (number of host labels, length of path) are written out.
Expressions meet rules in an equi-join on a short prefix of their SHA-256 digests, as a compact rule list
would hold them; the whole digest then confirms each match. Of several rules that fit, the longest wins.

Each distinct URL is judged once. A host that holds a large share of all URLs gives many equal
expressions, but the rules' side of the join is one row for each of them, which adaptive execution
broadcasts when it is small and splits the crowded side against when it is not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Hexadecimal digits of a digest that the join compares.
SHORT = 8


def host_of(url: str) -> Column:
    """What stands between the first :// and the next /, ? or #, in lower case; empty without ://."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: str) -> Column:
    """What follows the host up to ? or #."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, path), 256)


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``pages`` (with a column url) with host, path, rule and verdict after its own columns.

    ``rules`` has host, path (starting with /) and verdict; a rule that stands twice with different
    verdicts blocks. rule is host and path of the rule that decided, or null, and then the verdict is
    ``default``. A null url, or one without ://, has an empty host and path and fits no rule. Columns
    of ``pages`` that are named like the new ones are replaced.
    """
    listed = rules.where("host is not null and path is not null").groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
    listed = listed.select(
        _digest(F.col("host"), F.col("path")).alias("digest"),
        F.concat("host", "path").alias("rule"),
        "verdict",
        F.struct(F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("length")).alias("shape"),
    )
    shapes = listed.agg(F.collect_set("shape").alias("shapes"))
    urls = pages.select("url").where(F.col("url").contains("://")).distinct().select("url", host_of("url").alias("host"), path_of("url").alias("path"))
    labels = F.split("host", r"\.")
    fits = F.filter("shapes", lambda s: (s["labels"] <= F.size(labels)) & (s["length"] <= F.length("path")))
    digests = F.transform(
        fits, lambda s: _digest(F.array_join(F.slice(labels, -s["labels"], s["labels"]), "."), F.substring("path", F.lit(1), s["length"]))
    )
    # One row of shapes joins every URL.
    asked = urls.join(F.broadcast(shapes)).select("url", F.explode(digests).alias("asked"))
    short = F.substring("asked", 1, SHORT)
    met = asked.withColumn("short", short).join(listed.withColumn("short", F.substring("digest", 1, SHORT)), "short").where("asked = digest")
    best = met.groupBy("url").agg(F.max(F.struct(F.length("rule").alias("n"), "rule", "verdict")).alias("best"))
    judged = best.select("url", F.col("best.rule").alias("rule"), F.col("best.verdict").alias("verdict"))
    rows = pages.drop("host", "path", "rule", "verdict")
    own = [F.col(f"p.{c}") for c in rows.columns]
    # Rows that no rule can fit, null urls among them, get keys that spread them over the join's tasks.
    key = F.when(F.col("url").contains("://"), F.col("url")).otherwise(F.spark_partition_id().cast("string"))
    return (
        rows.select(F.struct("*").alias("p"), key.alias("key"))
        .join(judged.alias("j"), F.col("key") == F.col("j.url"), "left")
        .select(*own, host_of("p.url").alias("host"), path_of("p.url").alias("path"), "j.rule", F.coalesce("j.verdict", F.lit(default)).alias("verdict"))
    )
