"""Judge URLs by allow and block rules with hashed host and path expressions.

A rule names a host, which covers its subdomains, and a path prefix. Each URL is
expanded into the expressions that could be a rule: suffixes of its host joined
with prefixes of its path. Expressions meet rules in an equi-join on the first
four bytes of a SHA-256 digest; the full digests then confirm the match, and the
longest rule decides. Only label counts and path lengths that some rule has are
expanded, so a URL gives few expressions whatever its length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelgrid.llm.common import LOWER, UPPER

# Rules of the registered job: (host, path prefix, verdict).
RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def url_parts(url: Column) -> tuple[Column, Column]:
    """(host, path): what follows the first '://' up to '/', '?' or '#', with A-Z lower-cased, and
    from there up to '?' or '#'. Both are empty for null and for text without '://'."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substr(url, start + 3)).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, UPPER, LOWER), path


def _digest(expression: Column) -> Column:
    return F.sha2(expression, 256)


def rule_table(spark: SparkSession, rules: list[tuple[str, str, str]]) -> DataFrame:
    """Rules as a table (host, path, verdict)."""
    return spark.createDataFrame(rules, "host string, path string, verdict string")


def judge_urls(
    pages: DataFrame,
    rules: DataFrame,
    key: str = "page_id",
    url: str = "url",
    unmatched: str = "allow",
    prefix_bytes: int = 4,
) -> DataFrame:
    """One row per row of `pages`: (key, host, path, rule, verdict).

    A rule fits its host and all subdomains when the URL's path starts with the
    rule's path. The longest fitting rule decides; of equal rules that disagree,
    'block' wins. Where none fits, `rule` is null and the verdict is `unmatched`.
    Rules with a null part are ignored. Each distinct host and path is judged once,
    so a host that fills a large share of the pages costs no more than its paths.
    """
    host, path = url_parts(F.col(url))
    parts = pages.select(F.col(key), host.alias("host"), path.alias("path"))
    known = rules.dropna(subset=["host", "path", "verdict"]).select(
        F.translate("host", UPPER, LOWER).alias("host"), F.col("path"), F.col("verdict")
    )
    known = known.withColumn("rule", F.concat("host", "path"))
    # The shapes are few however many rules there are: a host has a few labels, a path a bounded length.
    shapes = known.select(F.size(F.split("host", r"\.")).alias("labels"), F.char_length("path").alias("length")).distinct().collect()
    verdicts = known.select(
        F.substring(_digest(F.col("rule")), 1, 2 * prefix_bytes).alias("short"),
        _digest(F.col("rule")).alias("digest"),
        F.struct(F.char_length("rule").alias("size"), F.char_length("host").alias("host_size"), F.col("rule"), F.col("verdict")).alias("found"),
    )
    if not shapes:
        return parts.select(key, "host", "path", F.lit(None).cast("string").alias("rule"), F.lit(unmatched).alias("verdict"))
    expressions = F.array(
        *[
            F.when(F.char_length("path") >= s["length"], F.concat(F.substring_index("host", ".", -s["labels"]), F.substring("path", 1, s["length"])))
            for s in shapes
        ]
    )
    judged = (
        parts.select("host", "path")
        .distinct()
        .select("host", "path", F.explode(F.array_distinct(F.array_compact(expressions))).alias("expression"))
        .withColumn("full", _digest(F.col("expression")))
        .withColumn("short", F.substring("full", 1, 2 * prefix_bytes))
        .join(verdicts, "short")
        .where(F.col("full") == F.col("digest"))
        .groupBy("host", "path")
        .agg(F.max("found").alias("found"))
    )
    return parts.join(judged, ["host", "path"], "left").select(
        key, "host", "path", F.col("found.rule").alias("rule"), F.coalesce("found.verdict", F.lit(unmatched)).alias("verdict")
    )
