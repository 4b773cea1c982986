"""From raw documents to token ids: the stages that prepare a training corpus.

Each stage takes (spark, docs, data_dir) and returns a table that is written
as Parquet and read again as the next stage's documents. The first stage adds
``row_id``, a key of each row in the order of doc_id, by which the later ones
tell rows apart: rows without a doc_id and rows that repeat one are documents
of their own. All but the last return the columns of the documents table and
this key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonestats.llm.bpe import decode_texts, encode_texts, read_vocabulary
from zonestats.llm.corpus import read_corpus_table
from zonestats.llm.decontamination import find_benchmark_items
from zonestats.llm.line_dedup import remove_repeated_lines
from zonestats.llm.near_duplicates import near_duplicate_groups
from zonestats.llm.quality_rules import judge_quality
from zonestats.llm.similar_sets import stored


def with_row_ids(docs: DataFrame) -> DataFrame:
    """Add ``row_id``, distinct integers that rise with doc_id; rows without one come last.

    They hold for one run of the plan only, so the result must be stored before it is used twice.
    An input column of this name is replaced; all others stay, whatever their names.
    """
    # the place in the input spreads equal rows over tasks
    placed = docs.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("place"))
    placed = placed.orderBy(F.col("row.doc_id").asc_nulls_last(), F.xxhash64("row.text"), "place")
    return placed.select(*(F.col("row")[c].alias(c) for c in docs.columns if c != "row_id"), F.monotonically_increasing_id().alias("row_id"))


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the learned quality rules reject, and give the others their row_id."""
    good = judge_quality(docs, read_corpus_table(spark, data_dir, "labels")).where("kept").select("row.*")
    return with_row_ids(stored(good, "good-documents"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop lines that earlier lines repeat, by runs of five words, and documents of which no word is left.

    n_chars follows the text.
    """
    left = remove_repeated_lines(docs, id_col="row_id", runs=True).where("n_lines > 0 AND text RLIKE '[^ \\\\t\\\\n\\\\x0B\\\\f\\\\r]'")
    # texts that lose no line are taken from docs, so they are not moved twice
    shorter = F.when(F.col("n_removed") > 0, F.col("text"))
    left = left.select(F.col("doc_id").alias("left_id"), shorter.alias("shorter"))
    rows = docs.select(F.struct("*").alias("row"), F.col("row_id").alias("own_id")).join(left, F.col("own_id") == F.col("left_id"))
    text = F.coalesce("shorter", F.col("row.text").cast("string"))
    new = {"text": text, "n_chars": F.length(text).cast("long")}
    return rows.select(*(new.get(c, F.col("row")[c]).alias(c) for c in docs.columns))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of near-duplicate documents keep the one with the smallest id."""
    first = near_duplicate_groups(docs, id_col="row_id").where("doc_id = component_id").select(F.col("doc_id").alias("row_id"))
    return docs.join(first, "row_id", "left_semi").select(docs.columns)


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    leaks = find_benchmark_items(docs, read_corpus_table(spark, data_dir, "benchmark"), id_col="row_id")
    return docs.join(leaks.select(F.col("doc_id").alias("row_id")).distinct(), "row_id", "left_anti").select(docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document (little-endian 32-bit), kept where they decode to its exact text."""
    vocabulary = read_vocabulary()
    decoded = decode_texts(encode_texts(docs, vocabulary, id_col="row_id"), vocabulary)
    decoded = decoded.select(F.col("doc_id").alias("row_id"), F.xxhash64("text").alias("digest"), "ids")
    texts = docs.select("row_id", "doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("digest"))
    same = decoded.join(texts, ["row_id", "digest"])
    return same.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_documents),
    ("token ids", encode_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a corpus folder."""
    docs = read_corpus_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
