"""Groups of documents that are copies of each other, exactly or nearly.

Sets of shingles meet in index lists. What one comparison answers is not asked
again for similar sets:

1. Each list's first set is compared with the others. A list of two is settled.
2. Sets that linked form groups, and all sets of a group have its answers.
   Only lists that still hold sets of different groups stay open. Their sets
   are compared with further heads, another one in each list.
3. In what is still open, sets outside a list's main group are compared with
   all sets of other groups. Lists lie in blocks by size; blocks of sets too
   large or too small are skipped, and positions and bitmaps exclude most of
   the other pairs inside the join.

Each step of 1 and 2 forms at most one pair for an entry of a list, so a large
group of near copies costs work in proportion to its size.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import has_at_most
from .corpus import read_corpus_table
from .similar_sets import bits_agree, by_document, components, may_meet, shingle_records, stored

_NO_ID = (1 << 63) - 1

#: Comparisons of open lists with other heads before all that is left is compared.
MAX_TURNS = 2

#: Most likely pairs that every task gets, so that it moves only the sets of these.
SENT_PAIRS = 500_000

#: 64-bit words of a document's bitmap.
WIDTH = 16


def _distinct_sets(records: DataFrame) -> DataFrame:
    """(id, own, n, listed, bits) of each distinct set that may have a link; its signature is its id.

    ``own`` names the record that stands for the set. Its shingles stay with
    the records, so they are not moved to find the copies.
    """
    sets = records.where("shingles IS NOT NULL").select("signature", _own(), F.col("n_shingles").alias("n"), "listed", "bits")
    first = stored(sets.groupBy("signature").agg(F.min("own").alias("own")), "first-copies")
    return sets.join(first, ["signature", "own"], "left_semi").withColumnRenamed("signature", "id")


def _own() -> Column:
    return F.struct("doc_id", "digest").alias("own")


def _headed_lists(sets: DataFrame) -> DataFrame:
    """(shingle, own, head, length): the entries of all lists of more than one set, with the list's first entry."""
    entries = sets.select("id", "n", F.inline("listed")).select("shingle", F.struct("id", "n", "after").alias("own"))
    heads = entries.groupBy("shingle").agg(F.min("own").alias("head"), F.count("*").alias("length")).where("length > 1")
    return entries.join(heads, "shingle")


def _linked(pairs: DataFrame, sets: DataFrame, records: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) whose sets reach the Jaccard threshold, by exact intersection.

    Bitmaps go first, so that whole sets move for likely pairs only, and for
    each of these just one: the sets of the ``a`` side move once.
    """
    pairs = stored(pairs, "candidate-pairs")
    side = F.struct("n", "bits", "own")
    likely = pairs.join(sets.select(F.col("id").alias("a"), side.alias("x")), "a").join(sets.select(F.col("id").alias("b"), side.alias("y")), "b")
    likely = likely.where(bits_agree("x", "y", percent, WIDTH)).select("a", "b", F.col("x.own").alias("own_a"), F.col("y.own").alias("own_b"))
    likely = stored(likely, "likely-pairs")
    likely = F.broadcast(likely) if has_at_most(likely, SENT_PAIRS) else likely
    whole = records.where("shingles IS NOT NULL")
    one = whole.select(_own().alias("own_a"), F.col("shingles").alias("s")).join(likely.select("own_a"), "own_a", "left_semi")
    other = likely.join(whole.select(_own().alias("own_b"), F.col("shingles").alias("t")), "own_b")
    both = other.join(one, "own_a").select("a", "b", F.size(F.array_intersect("s", "t")).alias("common"), F.expr("size(s) + size(t)").alias("n"))
    return both.where(f"100L * common >= {percent}L * (n - common)").select("a", "b")


def _open_lists(lists: DataFrame, groups: DataFrame) -> DataFrame:
    """(shingle, own, component): lists that still hold sets of different groups."""
    placed = lists.select("shingle", "own", F.col("own.id").alias("id")).join(groups, "id", "left")
    placed = placed.select("shingle", "own", F.coalesce("component", "id").alias("component"))
    mixed = placed.groupBy("shingle").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x < y")
    return placed.join(mixed.select("shingle"), "shingle")


def _other_heads(lists: DataFrame, percent: int, turn: int) -> DataFrame:
    """Pairs of a set and the head of its list, if of another group; similar lists have different heads."""
    order = F.xxhash64("shingle", "own.id", F.lit(turn))
    heads = lists.groupBy("shingle").agg(F.min(F.struct(order.alias("order"), "own", "component")).alias("head"))
    pairs = lists.join(heads, "shingle").where("head.component <> component").where(may_meet("head.own", "own", percent))
    return _pairs("head.own.id", "own.id", pairs)


def _pairs(a: str, b: str, rows: DataFrame) -> DataFrame:
    return rows.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct()


def _size_block(n: str, percent: int) -> Column:
    """Number of a set's block: linked sets lie in the same block or in adjacent ones."""
    return F.floor(F.log(F.col(n)) / math.log(100.1 / percent))


def _all_others(lists: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Every pair of sets of different groups that share a list and may link."""
    sizes = lists.groupBy("shingle", "component").agg(F.count("*").alias("size"))
    main = sizes.groupBy("shingle").agg(F.max(F.struct("size", "component")).alias("main"))
    entries = lists.join(main, "shingle").withColumn("id", F.col("own.id")).join(sets.select("id", "bits"), "id")
    entries = entries.withColumn("block", _size_block("own.n", percent))
    outside = entries.where("component <> main.component").select(
        "shingle", F.explode(F.array(*(F.col("block") + k for k in (-1, 0, 1)))).alias("block"),
        F.struct("own.*", "bits", "component").alias("x"))
    pairs = outside.join(entries.select("shingle", "block", F.struct("own.*", "bits", "component").alias("y")), ["shingle", "block"])
    return _pairs("x.id", "y.id", pairs.where("x.component <> y.component").where(may_meet("x", "y", percent) & bits_agree("x", "y", percent, WIDTH)))


def near_duplicate_groups(docs: DataFrame, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Connected groups of documents whose shingle sets are at least ``percent`` % alike (Jaccard).

    A document's set holds its distinct runs of five words, A-Z in lower case;
    a shorter text is one run, and a text without words is empty and links
    with nothing.

    Returns doc_id, n_shingles and component_id (the smallest doc_id of the
    group), one row per input row. Rows that repeat an id are separate texts
    of one document. Rows without an id have a null component_id only if
    their whole group lacks ids. An empty table gives an empty result.
    """
    records = stored(shingle_records(docs, by_document, percent, id_col=id_col, text_col=text_col, width=WIDTH), "shingle-sets")
    sets = stored(_distinct_sets(records), "distinct-sets")
    lists = stored(_headed_lists(sets), "index-lists")
    first = lists.where("own.id <> head.id").where(may_meet("head", "own", percent))
    groups = components(_linked(_pairs("head.id", "own.id", first), sets, records, percent))
    merged = lambda more: components(more.unionByName(groups.select(F.col("id").alias("a"), F.col("component").alias("b"))))
    lists = stored(_open_lists(lists.where("length > 2"), groups), "open-lists")
    for turn in range(MAX_TURNS):
        if lists.isEmpty():
            break
        groups = merged(_linked(_other_heads(lists, percent, turn), sets, records, percent))
        lists = stored(_open_lists(lists, groups), "open-lists")
    if not lists.isEmpty():
        groups = merged(_linked(_all_others(lists, sets, percent), sets, records, percent))

    filled = records.where("n_shingles > 0").groupBy("signature").agg(F.min("doc_id").alias("first"))
    filled = filled.join(groups.withColumnRenamed("id", "signature"), "signature", "left").withColumn("component", F.coalesce("component", "signature"))
    smallest = filled.groupBy("component").agg(F.min("first").alias("first_id"))
    member = filled.join(smallest, "component").select("signature", "first_id")
    named = lambda c: F.nullif(c, F.lit(_NO_ID))
    return records.select("doc_id", "n_shingles", "signature").join(member, "signature", "left").select(
        named(F.col("doc_id")).alias("doc_id"), "n_shingles", named(F.coalesce("first_id", "doc_id")).alias("component_id"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document of the corpus."""
    return near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
