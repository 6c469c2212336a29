"""Judge URLs by lists of allowed and blocked hosts and paths.

A rule names a host and the start of a path; it holds for the host and its subdomains. Each URL is
expanded into every (host suffix, path prefix) that a rule could name. The expressions meet the
rules on a short prefix of their hash; the full digest confirms the match, and the longest rule
decides. Only built-in functions run, and the cost of a URL doesn't depend on the number of rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Hexadecimal digits of the digest on which URLs and rules are joined.
SHORT = 8

#: Example lists: a host and path start, and what happens to pages below it.
PAGE_RULES = [
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
]


def host_of(url: Column) -> Column:
    """What stands after the first ``://`` up to a slash, question mark or hash, in ASCII lower case."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host, up to a question mark or hash."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def rule_table(spark: SparkSession, rules: list[tuple[str, str]]) -> DataFrame:
    rows = [F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict")) for rule, verdict in rules]
    return spark.range(1).select(F.inline(F.array(*rows)))


def judge_urls(pages: DataFrame, rules: DataFrame, key: str = "page_id", url: str = "url",
               otherwise: str = "allow") -> DataFrame:
    """Columns ``key``, host, path, rule and verdict for every row of ``pages``.

    ``rules`` has the columns rule (``host/path``) and verdict (allow or block). The longest fitting
    rule wins; of equal rules, block. A URL that no rule fits, and a null URL or one without ``://``,
    gets ``otherwise`` and a null rule. Rules without a slash, and null ones, never fit. Repeated rows
    stay, and further columns of ``pages`` are left out.
    """
    known = (rules.where(F.instr("rule", "/") > 0)
             .groupBy("rule").agg(F.max("verdict").alias("verdict"))
             .withColumn("digest", F.sha2("rule", 256))
             .withColumn("short", F.substring("digest", 1, SHORT)))
    # Only expressions of a shape that some rule has are made: one array of path lengths, one number of labels.
    rule_host = F.substring_index("rule", "/", 1)
    lengths = known.agg(F.collect_set(F.length("rule") - F.length(rule_host))).scalar()
    most_labels = known.agg(F.max(F.size(F.split(rule_host, r"\.")))).scalar()

    read = pages.select(F.col(key).alias("key"), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    shaped = (read.withColumns({"labels": F.split("host", r"\."), "lengths": lengths, "deepest": most_labels})
              .withColumn("lengths", F.filter("lengths", lambda n: n <= F.length("path"))))
    suffixes = F.transform(F.sequence(F.lit(1), F.least("deepest", F.size("labels"))),
                           lambda n: F.array_join(F.slice("labels", -n, n), "."))
    expressions = F.flatten(F.transform(suffixes, lambda host: F.transform(
        "lengths", lambda n: F.concat(host, F.substring(F.col("path"), F.lit(1), n)))))
    expanded = (shaped.where(F.size("lengths") > 0)
                .select("key", "host", "path", F.explode(expressions).alias("expression"))
                .withColumn("full", F.sha2("expression", 256)).drop("expression")
                .withColumn("short", F.substring("full", 1, SHORT)))
    fitting = expanded.join(known, "short").where(F.col("full") == F.col("digest"))
    precedence = F.struct(F.length("rule"), F.instr("rule", "/"), "rule", "verdict")
    decided = (fitting.groupBy("key", "host", "path").agg(F.max(precedence).alias("best"))
               .select(F.col("key").alias("of_key"), F.col("host").alias("of_host"), F.col("path").alias("of_path"),
                       F.col("best.rule").alias("rule"), F.col("best.verdict").alias("verdict")))
    same = (F.col("key").eqNullSafe(F.col("of_key")) & (F.col("host") == F.col("of_host"))
            & (F.col("path") == F.col("of_path")))
    return read.join(decided, same, "left").select(
        F.col("key").alias(key), "host", "path", "rule",
        F.coalesce("verdict", F.lit(otherwise)).alias("verdict"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge the URL of every crawled page by the example rules: page_id, host, path, rule, verdict."""
    pages = spark.read.parquet(f"{folder.rstrip('/')}/pages.parquet")
    return judge_urls(pages, rule_table(spark, PAGE_RULES))
