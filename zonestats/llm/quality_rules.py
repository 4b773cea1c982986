"""Document quality by learned decision lists over text statistics.

Everything runs as built-in Spark expressions: the statistics of a text, the
counts that the learner needs, and the learned list itself, which becomes one
ordered CASE expression.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import shared_dir
from .corpus import read_corpus_table

#: A run of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 8

#: The shares that rules test, each a number per word, line or character.
FEATURES = {
    "mean_word_chars": "word_chars / greatest(n_words, 1)",
    "symbol_share": "n_symbols / greatest(word_chars, 1)",
    "dup_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "words": "n_words",
}


def text_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Count words, characters and repetitions of every text.

    Returns the input row as the struct ``row``, so no input column can clash,
    with n_words, word_chars, n_symbols, n_capitals, n_lines (lines with a
    word), n_dup_lines (those equal to an earlier line) and n_repeat_words
    (words inside 8-word windows that occur twice or more in the text, the
    first one included). A null or empty text counts zero everywhere.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    left = lambda kept: F.length(F.regexp_replace(text, f"[^{kept}]+", "")).cast("long")
    df = docs.select(F.struct("*").alias("row"), F.col(text_col).cast("string").alias("text")).select(
        "row",
        F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("words"),
        lines.alias("lines"),
        left(SYMBOLS).alias("n_symbols"),
        left("A-Z").alias("n_capitals"),
    )
    df = df.select(
        "row", "n_symbols", "n_capitals",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("codes"),
    )
    # windows as hashes; only texts in which one repeats go on to the positions
    starts = F.when(F.size("codes") >= WINDOW, F.sequence(F.lit(0), F.size("codes") - WINDOW)).otherwise(F.array().cast("array<int>"))
    window = lambda i: F.xxhash64(*(F.get("codes", i + k) for k in range(WINDOW)))
    df = df.withColumn("windows", F.transform(starts, window)).drop("codes")
    in_order = F.sort_array(F.transform("windows", lambda x, i: F.struct(x.alias("x"), i.alias("i"))))
    df = df.withColumn("in_order", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), in_order)).drop("windows")
    same = lambda e, i: (e["x"] == F.get("in_order", i - 1)["x"]) | (e["x"] == F.get("in_order", i + 1)["x"])
    df = df.withColumn("at", F.sort_array(F.transform(F.filter("in_order", same), lambda e: e["i"]))).drop("in_order")
    new_words = F.transform("at", lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get("at", i + 1), p + WINDOW) - p))
    covered = F.aggregate(new_words, F.lit(0).cast("long"), lambda total, n: total + n)
    df = df.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0).cast("long"))).drop("at")
    # generated columns keep filters on the counts above these steps, where each is computed once
    return df.select("row", F.inline(F.array(F.struct(*(c for c in df.columns if c != "row")))))


def base_failed() -> Column:
    """Fewer than 20 words, or over 30 % of them in repeated windows."""
    return F.expr("n_words < 20 OR 100 * n_repeat_words > 30 * n_words")


@dataclass(frozen=True)
class Test:
    """One threshold on one feature."""

    feature: str
    at_least: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.feature} {'>=' if self.at_least else '<'} {self.threshold!r}D"


@dataclass
class DecisionList:
    """Rules in order; the first whose tests all hold rejects a document, and the rest are kept."""

    rules: list[list[Test]] = field(default_factory=list)

    def kept(self) -> Column:
        """The list as an ordered conditional expression over FEATURES columns."""
        cases = " ".join(f"WHEN {_holds(rule)} THEN false" for rule in self.rules)
        return F.expr(f"CASE {cases} ELSE true END" if cases else "true")


def _holds(rule: list[Test]) -> str:
    return " AND ".join(map(str, rule)) or "true"


def with_features(stats: DataFrame) -> DataFrame:
    return stats.withColumns({name: F.expr(f"CAST({how} AS double)") for name, how in FEATURES.items()})


def learn_decision_list(
    examples: DataFrame, max_rules: int = 6, max_tests: int = 3, thresholds: int = 20,
    min_precision: float = 0.95, min_share: float = 0.005,
) -> DecisionList:
    """Learn rules for bad documents by sequential covering.

    ``examples`` has the FEATURES columns, a boolean ``bad`` and a boolean
    ``grow``, and is read once per step, so it should be small and stored.
    Each rule grows on the ``grow`` rows by the test with the highest
    information gain, is then cut back on the other rows to its most precise
    start, and is kept if at least ``min_precision`` of what it rejects there
    is bad. Rows that a rule rejects are left out when the next one is
    learned. Spark counts the rows per feature and threshold interval; only
    these counts reach the driver. Without rows of both kinds the list is empty.
    """
    steps = [k / thresholds for k in range(1, thresholds)]
    of_kind = lambda x, kind: F.percentile_approx(F.when(F.col("bad") == kind, F.col(x)), steps, 1000)
    found = examples.agg(F.count("*").alias("n"), *(F.array(of_kind(x, True), of_kind(x, False)).alias(x) for x in FEATURES)).first()
    cuts = {x: sorted({cut for part in found[x] for cut in part or ()}) for x in FEATURES}
    interval = lambda x: " + ".join(f"CAST({x} >= {c!r}D AS int)" for c in cuts[x]) or "0"
    cells = F.expr(f"array({', '.join(f'struct({k} AS f, {interval(x)} AS c)' for k, x in enumerate(FEATURES))})")

    def best_test(rows: DataFrame) -> tuple[float, Test] | None:
        counts = {(r.f, r.c, r.bad): r.n for r in rows.select("bad", F.explode(cells).alias("x")).groupBy("x.f", "x.c", "bad").agg(F.count("*").alias("n")).collect()}
        best = None
        for k, x in enumerate(FEATURES):
            of = lambda bad, cs, k=k: sum(counts.get((k, c, bad), 0) for c in cs)
            everything = range(len(cuts[x]) + 1)
            p0, n0 = of(True, everything), of(False, everything)
            if not p0 or not n0:
                return best
            for j, cut in enumerate(cuts[x]):
                for at_least, cs in ((True, everything[j + 1 :]), (False, everything[: j + 1])):
                    p, n = of(True, cs), of(False, cs)
                    gain = p * (math.log2(p / (p + n)) - math.log2(p0 / (p0 + n0))) if p else 0
                    if gain > 1e-9 and (best is None or gain > best[0]):
                        best = gain, Test(x, at_least, cut)
        return best

    learned = DecisionList()
    while len(learned.rules) < max_rules:
        rest = examples.where(learned.kept())
        rule: list[Test] = []
        while len(rule) < max_tests and (step := best_test(rest.where("grow").where(_holds(rule)))):
            rule.append(step[1])
        if not rule:
            break
        starts = [rule[:k] for k in range(1, len(rule) + 1)]
        sums = rest.where("NOT grow").agg(*(F.count_if(F.expr(f"({_holds(s)}) AND {kind}")) for s in starts for kind in ("bad", "NOT bad"))).first()
        worth = [((sums[2 * k] + 1) / (sums[2 * k] + sums[2 * k + 1] + 2), sums[2 * k], -k) for k in range(len(starts))]
        _, hits, k = max(worth)
        if hits < max(1, min_share * found["n"] / 3) or hits < min_precision * (hits + sums[1 - 2 * k]):
            break
        learned.rules.append(starts[-k])
    return learned


def labelled_examples(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> DataFrame:
    """Features of at most ``max_rows`` labelled documents, chosen by a hash of their id.

    ``labels`` has doc_id and quality (1 good, 0 bad). Labels without an id or
    a quality are left out; of repeated ids the lowest quality counts. The
    result is stored in the shared checkpoint folder.
    """
    chosen = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows).select(F.col("doc_id").alias("labelled"), (F.col("quality") == 0).alias("bad"))
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled"))
    stats = with_features(text_statistics(texts)).where(~base_failed())
    shared_dir(docs.sparkSession)
    grow = F.pmod(F.xxhash64("row.doc_id", F.lit("grow")), F.lit(3)) > 0
    return stats.select(*FEATURES, "row.bad", grow.alias("grow")).checkpoint()


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Statistics and verdict of every document: the columns of :func:`text_statistics`, base_failed and kept."""
    verdict = learn_decision_list(labelled_examples(docs, labels)).kept()
    stats = with_features(text_statistics(docs)).withColumn("base_failed", base_failed())
    return stats.withColumn("kept", ~F.col("base_failed") & verdict)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics and the quality verdict of every document of the corpus."""
    judged = judge_quality(read_corpus_table(spark, data_dir, "documents"), read_corpus_table(spark, data_dir, "labels"))
    return judged.select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
