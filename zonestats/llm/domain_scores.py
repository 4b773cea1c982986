"""How much more a text resembles a target domain than the corpus as a whole."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .blocks import Texts, in_blocks, mix
from .corpus import read_corpus_table

#: Weight of the word distribution that both models share, in words.
SHARED_WEIGHT = 5.0

_COUNTED = "bucket int, block int, keys binary, everywhere binary, target binary"
_TOTALS = "bucket int, block int, everywhere binary, target binary"


def _packed(counts: np.ndarray) -> bytes:
    """Compressed counts, after their width in bytes: 4, or 8 where a count needs it. Most are small and alike."""
    kind = np.dtype(np.uint64 if counts.max(initial=0) >= 1 << 32 else np.uint32)
    return bytes([kind.itemsize]) + pa.compress(counts.astype(kind).tobytes(), codec="zstd", asbytes=True)


def _unpacked(packed: bytes, size: int) -> np.ndarray:
    kind = np.dtype(f"u{packed[0]}")
    return np.frombuffer(pa.decompress(packed[1:], kind.itemsize * int(size), codec="zstd", asbytes=True), kind)


class _Grams:
    """Words and word pairs of a block: their keys, and for each bucket the distinct ones in a fixed order."""

    def __init__(self, table: pa.Table, n_buckets: int):
        self.texts = Texts(table["text"], lower=True).split()
        words = self.texts.word_hashes()
        self.at, pairs = self.texts.grams(words, 2)
        self.n_words = len(words)
        distinct, group, count = np.unique(np.concatenate([mix(words), pairs]), return_inverse=True, return_counts=True)
        bucket = ((distinct >> np.uint64(32)) % np.uint64(n_buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        self.group, self.count, self.keys = place[group], count[order], distinct[order].astype(np.uint32)
        self.cuts = np.searchsorted(bucket[order], np.arange(n_buckets + 1))

    def is_target(self, table: pa.Table, target: np.ndarray) -> np.ndarray:
        """For each word and pair whether its document belongs to the target."""
        doc = np.isin(table["doc_id"].fill_null(-1).to_numpy(), target)[self.texts.doc]
        return np.concatenate([doc, doc[self.at]])


def score_domain(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cross-entropy of every document under a target and a background model, and their difference.

    ``target`` lists the doc_id of documents in the target domain; the
    background is all documents. Both are bigram models over the words of the
    corpus (A-Z in lower case) with the same smoothing: ``SHARED_WEIGHT`` words
    drawn from the corpus' word distribution are added to every context. Each
    word is scored without its own occurrence.

    The counts are exact sums over all documents and stay distributed: blocks
    of documents send their distinct words and pairs once, and get back the
    totals of these alone. Words are told apart by more than 32 bits of hash.

    Returns doc_id, n_words, target_loss, background_loss (mean negative log
    probability per word after a document's first) and difference (target less
    background; low means close to the target), one row per input row. These
    are null for texts of fewer than two words. Without target documents both
    models differ by smoothing alone.
    """
    blocks, n = in_blocks(docs, id_col, text_col)

    def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                texts = Texts(pa.chunked_array([batch["text"].slice(at, 500)])).split()
                yield pa.record_batch({"n": pa.array([len(texts.starts)], pa.int64())})

    n_words = docs.select(F.col(text_col).cast("string").alias("text")).mapInArrow(count_words, "n long").agg(F.sum("n")).first()[0] or 1

    def pack(key: tuple, ids: pa.Table) -> pa.Table:
        return pa.table({
            "bucket": pa.array([-1], pa.int32()), "block": pa.array([key[0].as_py()], pa.int32()),
            "everywhere": pa.array([ids["doc_id"].to_numpy().astype(np.int64).tobytes()], pa.binary()), "target": pa.array([b""], pa.binary()),
        })

    ids = target.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long")).distinct()
    ids = ids.select(F.pmod(F.xxhash64("doc_id"), F.lit(n)).cast("int").alias("block"), "doc_id").groupBy("block").applyInArrow(pack, _TOTALS)

    def members(got: pa.Table) -> np.ndarray:
        parts = [np.frombuffer(x, np.int64) for b, x in zip(got["bucket"].to_pylist(), got["everywhere"].to_pylist(), strict=True) if b < 0]
        return np.concatenate([np.empty(0, np.int64), *parts])

    def send(key: tuple, table: pa.Table, got: pa.Table) -> pa.Table:
        grams = _Grams(table, n)
        own = np.bincount(grams.group, grams.is_target(table, members(got)), len(grams.keys))
        full = np.flatnonzero(np.diff(grams.cuts))
        part = lambda x, pack: pa.array([pack(x[grams.cuts[b] : grams.cuts[b + 1]]) for b in full], pa.binary())
        return pa.table({
            "bucket": pa.array(full.astype(np.int32)), "block": pa.array([key[0].as_py()] * len(full), pa.int32()),
            "keys": part(grams.keys, np.ndarray.tobytes), "everywhere": part(grams.count, _packed), "target": part(own, _packed),
        })

    def add(table: pa.Table) -> pa.Table:
        keys = [np.frombuffer(x, np.uint32) for x in table["keys"].to_pylist()]
        cuts = np.cumsum([0, *map(len, keys)])
        _, group = np.unique(np.concatenate(keys), return_inverse=True)

        def totals(name: str) -> pa.Array:
            counts = [_unpacked(x, len(k)) for x, k in zip(table[name].to_pylist(), keys, strict=True)]
            total = np.bincount(group, np.concatenate(counts))[group]
            return pa.array([_packed(total[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)], pa.binary())

        return pa.table({"bucket": table["bucket"], "block": table["block"], "everywhere": totals("everywhere"), "target": totals("target")})

    def score(key: tuple, table: pa.Table, got: pa.Table) -> pa.Table:
        grams = _Grams(table, n)
        texts, at = grams.texts, grams.at
        own = grams.is_target(table, members(got)).astype(np.float64)
        counts = []
        for name, self_count in (("target", own), ("everywhere", 1.0)):
            total = np.zeros(len(grams.keys))
            for b, x in zip(got["bucket"].to_pylist(), got[name].to_pylist(), strict=True):
                if b >= 0:
                    total[grams.cuts[b] : grams.cuts[b + 1]] = _unpacked(x, grams.cuts[b + 1] - grams.cuts[b])
            counts.append(total[grams.group] - self_count)
        base = (counts[1][: grams.n_words][at + 1] + 1) / n_words
        rows = np.maximum(texts.n_words - 1, 0)
        losses = []
        for count in counts:
            words, pairs = np.maximum(count[: grams.n_words], 0), np.maximum(count[grams.n_words :], 0)
            loss = -np.log((pairs + SHARED_WEIGHT * base) / (words[at] + SHARED_WEIGHT))
            losses.append(np.bincount(texts.doc[at], loss, texts.n_docs) / np.maximum(rows, 1))
        value = lambda x: pa.array(x, pa.float64(), mask=rows == 0)
        return pa.table({
            "doc_id": table["doc_id"], "n_words": pa.array(texts.n_words.astype(np.int64)),
            "target_loss": value(losses[0]), "background_loss": value(losses[1]), "difference": value(losses[0] - losses[1]),
        })

    grouped = blocks.groupBy("block")
    counted = grouped.cogroup(ids.groupBy("block")).applyInArrow(send, _COUNTED)
    totals = counted.groupBy("bucket").applyInArrow(add, _TOTALS).unionByName(ids)
    return grouped.cogroup(totals.groupBy("block")).applyInArrow(
        score, "doc_id long, n_words long, target_loss double, background_loss double, difference double")


def good_text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document scored towards the documents that are labelled good."""
    good = read_corpus_table(spark, data_dir, "labels").where("quality = 1")
    return score_domain(read_corpus_table(spark, data_dir, "documents"), good)
