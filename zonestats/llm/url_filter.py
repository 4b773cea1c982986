"""Allow and block rules for URLs, matched by hashes of their expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .corpus import read_corpus_table

#: Rules as (host, start of the path, verdict).
DEFAULT_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)

#: Hexadecimal digits of a digest that the join compares first.
PREFIX_DIGITS = 8


def rule_table(spark: SparkSession, rules: Sequence[tuple[str, str, str]] = DEFAULT_RULES) -> DataFrame:
    return spark.createDataFrame(list(rules), "rule_host string, rule_path string, verdict string")


def hosts_and_paths(pages: DataFrame, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Each page's id, host (A-Z in lower case) and path.

    The host runs from after the first ``://`` to a slash, question mark, hash
    sign or the end, the path from there to a question mark, hash sign or the
    end. A null URL, or one without ``://``, has an empty host and path.
    """
    url = F.coalesce(F.col(url_col).cast("string"), F.lit(""))
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return pages.select(F.col(id_col).alias("page_id"), host.alias("host"), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1).alias("path"))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Verdict of the longest rule that fits each page's URL, or ``default``.

    A rule fits its host and all subdomains if the URL's path starts with the
    rule's. Every distinct URL is expanded into its host suffixes combined with
    those starts of its path that are as long as some rule's path. Expressions
    and rules meet by equality of a short digest prefix, and full SHA-256
    digests confirm a match. Spark broadcasts a small rule table; with a large
    one, adaptive execution splits the partition of a frequent expression.

    The rule with the longest text wins, then the one with the longest host; a
    rule given with both verdicts blocks. Rules with a null part are left out.
    Returns page_id, host, path, rule (null if none fits) and verdict, one row
    per input row; repeated rows get the same verdict.
    """
    lengths = [r.n for r in rules.select(F.length("rule_path").alias("n")).where("n IS NOT NULL").distinct().orderBy("n").collect()]
    rules = (
        rules.where("rule_host IS NOT NULL AND rule_path IS NOT NULL AND verdict IS NOT NULL")
        .groupBy("rule_host", "rule_path").agg(F.max("verdict").alias("verdict"))
        .withColumn("digest", F.sha2(F.concat_ws("\n", "rule_host", "rule_path"), 256))
        .withColumn("prefix", F.substring("digest", 1, PREFIX_DIGITS))
    )
    urls = hosts_and_paths(pages, id_col, url_col)
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    starts = F.array(*(F.when(F.length("path") >= n, F.substring("path", 1, n)) for n in lengths), F.lit(None).cast("string"))
    expressions = (
        urls.select("host", "path").distinct()
        .select("host", "path", F.explode(suffixes).alias("suffix"), starts.alias("starts"))
        .select("host", "path", "suffix", F.explode("starts").alias("start")).where("start IS NOT NULL")
        .withColumn("expression_digest", F.sha2(F.concat_ws("\n", "suffix", "start"), 256))
        .withColumn("expression_prefix", F.substring("expression_digest", 1, PREFIX_DIGITS))
    )
    fitting = expressions.join(rules, F.col("expression_prefix") == F.col("prefix")).where("expression_digest = digest")
    text = F.concat("rule_host", "rule_path")
    best = fitting.groupBy("host", "path").agg(
        F.max(F.struct(F.length(text).alias("n"), F.length("rule_host").alias("h"), text.alias("rule"), "verdict")).alias("best"))
    return urls.join(best, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict of every page's URL under the default rules."""
    return judge_urls(read_corpus_table(spark, data_dir, "pages"), rule_table(spark))
