"""Exact similarity links between texts or lines, as sets of hashed word shingles.

Two records link when the Jaccard similarity of their sets reaches a threshold.
The work narrows in steps that never lose a link:

1. Blocks exchange hashes of every second shingle, and learn how many blocks
   have each. A record of which more than the allowed number of shingles occurs
   nowhere else has no partner and goes no further.
2. Of records with equal sets only the first goes on.
3. The rest order their shingles by rarity, the number of blocks that have
   them. Linked sets share one of their rarest shingles, so records meet in the
   index lists of these alone.
4. In each list every record is first compared with the list's first record
   only. What these answers settle is skipped when the rest of a list is read,
   so a large group of copies costs one comparison per copy and list head.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ..session import has_at_most, new_work_dir
from .blocks import DEALT, Texts, by_id, deal, distinct, exchange, in_blocks, mix, order_by, per_block, times_found, with_answers

SHINGLE = 5

#: Rank of shingles that take no part in the exchange: behind all that do.
_UNCOUNTED = 256

#: Spark's setting by which a query's shuffle files are removed when it ends.
_DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

#: Most hashes of sets that are sent to every task.
SENT_SETS = 1_000_000

RECORDS = (
    "doc_id long, digest long, part int, n_words long, n_shingles long, signature long, shingles array<long>, "
    "listed array<struct<shingle: long, after: int>>, bits array<long>"
)

#: 64-bit words of a set's bitmap, unless asked otherwise. Every entry of an index list carries it; for lines two are enough.
BITMAP = 2


class Records:
    """Sets of the records of one block: their runs of ``length`` words. ``owner`` gives each word's record, in order."""

    def __init__(self, texts: Texts, owner: np.ndarray, n_records: int, length: int = SHINGLE):
        words = texts.word_hashes()
        self.n_words = np.bincount(owner, minlength=n_records)
        first = np.cumsum(self.n_words) - self.n_words
        size = max(0, len(words) - length + 1)
        total = np.zeros(size, np.uint64)
        for k in range(length):
            total += words[k : k + size] * np.uint64(2 * k + 3)
        at = np.flatnonzero(owner[:size] == owner[length - 1 : length - 1 + size])
        short = np.flatnonzero((self.n_words > 0) & (self.n_words < length))
        whole = np.zeros(len(short), np.uint64)
        for k in range(length - 1):
            there = k < self.n_words[short]
            whole[there] += words[first[short[there]] + k] * np.uint64(2 * k + 3)
        record = np.concatenate([owner[at], short])
        keys = np.concatenate([mix(total[at]), mix(whole ^ self.n_words[short].astype(np.uint64))])
        order = order_by(record, keys)
        record, keys = record[order], keys[order]
        new = np.ones(len(keys), bool)
        new[1:] = (keys[1:] != keys[:-1]) | (record[1:] != record[:-1])
        self.record, self.keys = record[new], keys[new]
        self.size = np.bincount(self.record, minlength=n_records)
        self.ends = np.cumsum(self.size)
        sums = np.zeros(len(self.keys) + 1, np.uint64)
        np.cumsum(mix(self.keys + np.uint64(1)), out=sums[1:])
        self.signature = mix(sums[self.ends] - sums[self.ends - self.size] + self.size.astype(np.uint64))
        # one record of each set; the others are copies
        _, at = np.unique(self.signature, return_index=True)
        self.is_first = np.zeros(n_records, bool)
        self.is_first[at] = True


    def bitmaps(self, records: np.ndarray, width: int = BITMAP) -> np.ndarray:
        """For each of the ``records``, which are not empty, the parity of its shingles that fall on each bit of ``width`` words.

        Two bitmaps differ in no more bits than the sets do in shingles.
        """
        out = np.zeros((len(records), width), np.uint64)
        if len(records):
            bit = np.uint64(1) << (self.keys >> np.uint64(8) & np.uint64(63))
            word = self.keys >> np.uint64(16) & np.uint64(width - 1)
            filled = np.flatnonzero(self.size)
            at = np.searchsorted(filled, records)
            for k in range(width):
                out[:, k] = np.bitwise_xor.reduceat(np.where(word == k, bit, np.uint64(0)), (self.ends - self.size)[filled])[at]
        return out


def by_document(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every document is a record: each word's record, each record's document and its part."""
    return texts.doc, np.arange(texts.n_docs), np.zeros(texts.n_docs, np.int64)


def by_line(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every line is a record, numbered from 0 within its document."""
    ends = np.flatnonzero(texts.data == 10)
    doc = np.searchsorted(texts.offsets, ends, "right") - 1
    return np.searchsorted(ends, texts.starts), doc, np.arange(len(ends)) - np.searchsorted(ends, texts.offsets)[doc]


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder once and read it from there.

    What Spark shuffled for it goes as soon as it is written, not when the
    driver next collects its garbage, so a chain of steps needs the disk of its
    largest one.
    """
    spark, path = df.sparkSession, new_work_dir(df.sparkSession, name)
    before = spark.conf.get(_DROP_SHUFFLES, "false")
    spark.conf.set(_DROP_SHUFFLES, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_DROP_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def record_table(
    table: pa.Table, ids: np.ndarray, sets: Records, doc: np.ndarray, part: np.ndarray, going: np.ndarray,
    record: np.ndarray, keys: np.ndarray, after: np.ndarray, width: int = BITMAP,
) -> pa.Table:
    """RECORDS rows of a block; ``record``, ``keys`` and ``after`` hold the index lists that each record is on, in order of records."""
    digest = np.fromiter((xxh64_intdigest((x or "").encode(), 42) for x in table["text"].to_pylist()), np.uint64, table.num_rows)
    sizes = np.where(going, sets.size, 0)
    ends = lambda counts: pa.array(np.concatenate(([0], np.cumsum(counts))).astype(np.int32))
    listed = pa.StructArray.from_arrays([pa.array(keys.view(np.int64)), pa.array(after.astype(np.int32))], ["shingle", "after"])
    return pa.table({
        "doc_id": pa.array(ids[doc]), "digest": pa.array(digest.view(np.int64)[doc]), "part": pa.array(part.astype(np.int32)),
        "n_words": pa.array(sets.n_words.astype(np.int64)), "n_shingles": pa.array(sets.size.astype(np.int64)),
        "signature": pa.array(sets.signature.view(np.int64)),
        "shingles": pa.ListArray.from_arrays(ends(sizes), pa.array(sets.keys[going[sets.record]].view(np.int64)), mask=pa.array(~going)),
        "listed": pa.ListArray.from_arrays(ends(np.bincount(record, minlength=len(doc))), listed),
        "bits": pa.ListArray.from_arrays(ends(going * width), pa.array(sets.bitmaps(np.flatnonzero(going), width).ravel().view(np.int64))),
    })


def shingle_records(
    docs: DataFrame, split: Callable[[Texts], tuple[np.ndarray, np.ndarray, np.ndarray]], percent: int,
    lower: bool = True, id_col: str = "doc_id", text_col: str = "text", width: int = BITMAP,
) -> DataFrame:
    """All records with their size and signature; shingles only where a link with another set is possible.

    ``listed`` has the rarest shingles, as many as a link must touch. A set of
    n shingles differs from a partner in at most a fixed number of them, so
    among one more than that, in an order common to all sets, the two meet.
    Shingles known to be of one set alone come first in this order and are left
    out. ``after`` counts the set's shingles from the listed one on.

    Equal sets have equal signatures. Rows without an id get the largest
    integer as doc_id, so they come after all others. ``digest`` is the XXH64
    hash of a row's whole text, which tells rows of the same id apart. Bitmaps
    have ``width`` words, a power of two.
    """
    blocks, n = in_blocks(docs, id_col, text_col)

    def selected(sets: Records) -> np.ndarray:
        """Shingles that take part in the exchange, the same ones in any two sets."""
        return sets.is_first[sets.record] & (sets.keys >> np.uint64(63) == 0)

    def send(block: int, table: pa.Table) -> pa.Table:
        texts = Texts(table["text"], lower).split()
        owner, doc, _ = split(texts)
        sets = Records(texts, owner, len(doc))
        return deal(block, distinct(sets.keys[selected(sets)]), n, width=4)

    def collect(block: int, table: pa.Table, shared: np.ndarray) -> pa.Table:
        table, ids = by_id(table)
        texts = Texts(table["text"], lower).split()
        owner, doc, part = split(texts)
        sets = Records(texts, owner, len(doc))
        at = np.flatnonzero(selected(sets))
        keys, group, count = np.unique(sets.keys[at], return_inverse=True, return_counts=True)
        times = times_found(keys, shared, n)
        times[(times == 1) & (count == 1)] = 0  # no other set has it
        rank = np.full(len(sets.keys), _UNCOUNTED, np.int16)
        rank[at] = times[group]
        alone = np.bincount(sets.record[rank == 0], minlength=len(doc))
        may_differ = sets.size - -(-percent * sets.size // 100)
        # a set too small to differ by one shingle has equal partners only
        going = sets.is_first & (100 * sets.size >= percent * (sets.size + 1)) & (alone <= may_differ)
        sizes = np.where(going, sets.size, 0)

        at = np.flatnonzero(going[sets.record])
        at = at[order_by(sets.record[at] << 9 | rank[at], sets.keys[at])]
        record = sets.record[at]
        place = np.arange(len(at)) - (np.cumsum(sizes) - sizes)[record]
        on_list = (place <= may_differ[record]) & (rank[at] > 0)
        return record_table(table, ids, sets, doc, part, going, record[on_list], sets.keys[at[on_list]], (sets.size[record] - place)[on_list], width)

    return with_answers(blocks, exchange(per_block(blocks, send, DEALT), width=4, counted=True), collect, RECORDS)


def position() -> Column:
    """Records in the order of documents and parts; also their key, as equal parts of equal texts have equal sets."""
    return F.struct("doc_id", "digest", "part")


def first_copies(records: DataFrame) -> DataFrame:
    """The first record of every distinct set, by signature."""
    return records.where("n_shingles > 0").groupBy("signature").agg(F.min(position()).alias("id"))


def distinct_sets(records: DataFrame) -> DataFrame:
    """(id, n, listed, bits) of the first record of each set that may have a link."""
    rows = records.where("shingles IS NOT NULL").select(position().alias("own"), F.col("n_shingles").alias("n"), "listed", "bits")
    return rows.join(first_copies(records), F.col("own") == F.col("id")).select("id", "n", "listed", "bits")


def index_lists(sets: DataFrame) -> DataFrame:
    """(shingle, id, size): each set under its listed shingles; ``size`` has n, ``after`` and the bitmap."""
    rows = sets.select("id", "n", "bits", F.inline("listed"))
    return rows.select("shingle", "id", F.struct("n", "after", "bits").alias("size"))


def may_link(a: str, b: str, percent: int) -> Column:
    """Whether two sets can reach the threshold if the list's shingle is the first that they share.

    Every linked pair has such a list, and most other lists fail the test, so a
    pair is met about once however many shingles it shares. Pairs whose bitmaps
    differ in more bits than linked sets may in shingles fail as well.
    """
    return may_meet(a, b, percent) & bits_agree(a, b, percent)


def may_meet(a: str, b: str, percent: int) -> Column:
    """The part of :func:`may_link` that looks at sizes and positions."""
    common = f"least({a}.after, {b}.after)"
    return F.expr(f"100 * {common} >= {percent} * ({a}.n + {b}.n - {common})")


def bits_agree(a: str, b: str, percent: int, width: int = BITMAP) -> Column:
    """The part of :func:`may_link` that looks at bitmaps."""
    differ = " + ".join(f"bit_count({a}.bits[{k}] ^ {b}.bits[{k}])" for k in range(width))
    return F.expr(f"{100 + percent} * ({differ}) <= {100 - percent} * ({a}.n + {b}.n)")


def list_heads(lists: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of each list's first record and every later one that may link with it."""
    heads = lists.groupBy("shingle").agg(F.min(F.struct("id", "size")).alias("head"))
    pairs = lists.join(heads, "shingle").where("head.id < id").where(may_link("head.size", "size", percent))
    return pairs.select(F.col("head.id").alias("a"), F.col("id").alias("b")).distinct()


def linked(pairs: DataFrame, records: DataFrame, percent: int) -> DataFrame:
    """The distinct ``pairs`` whose sets reach the Jaccard threshold, by exact intersection.

    Every task gets hashes of the sets in a pair, so only the shingles of these
    are shuffled; with more than ``SENT_SETS`` those of all sets are.
    """
    members = stored(pairs, "candidate-pairs").select("a", "b", F.explode(F.array("a", "b")).alias("id"))
    sets = records.where("shingles IS NOT NULL").select(position().alias("id"), "shingles")
    wanted = members.select(F.xxhash64("id").alias("wanted")).distinct()
    if has_at_most(wanted, SENT_SETS):
        sets = sets.join(F.broadcast(wanted), F.xxhash64("id") == F.col("wanted"), "left_semi")
    both = members.join(sets, "id").groupBy("a", "b").agg(F.collect_list("shingles").alias("s"))
    both = both.select("a", "b", F.size(F.array_intersect(F.col("s")[0], F.col("s")[1])).cast("long").alias("common"), F.expr("size(s[0]) + size(s[1])").alias("n"))
    return both.where(f"100 * common >= {percent} * (n - common)").select("a", "b")


def components(links: DataFrame, name: str = "components") -> DataFrame:
    """(id, component): the smallest record that links lead to, for every linked record.

    Alternates two steps until nothing changes: each record passes its
    smallest neighbour to its larger neighbours, then to the smaller ones. The
    edges of each round are written to the shared folder.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u <> v").distinct(), name)

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())

    before, now = None, state(edges)
    while now != before:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
        edges = stored(small.select("e.*").where("u <> v").distinct(), name)
        before, now = now, state(edges)
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component"))
