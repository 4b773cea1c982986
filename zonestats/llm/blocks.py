"""Blocks of documents and the exchange of hashed keys between them.

Operators that look for text shared between documents deal the documents into
blocks of bounded size, hash what may be shared inside each block with numpy,
and exchange the distinct hashes of each block, packed into one binary value
per (block, bucket). A bucket answers which keys other blocks have too. A key
that a third of all documents share is sent once per block, so no task ever
gathers all rows of a frequent key.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
SEPARATORS = b"\x20\x09\x0a\x0b\x0c\x0d"

#: Least number of blocks, and the range of a block's size in bytes of text.
MIN_BLOCKS, MIN_BLOCK_BYTES, MAX_BLOCK_BYTES = 96, 1 << 18, 32 << 20

DEALT = "bucket int, block int, keys binary, firsts binary"
ANSWERS = "block int, keys binary"

_CHUNK = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_IS_SEPARATOR = np.isin(np.arange(256), list(SEPARATORS))
_LAST = np.iinfo(np.int64).max


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (a bijection)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def distinct(keys: np.ndarray) -> np.ndarray:
    """The distinct keys in order; on random hashes sorting is far faster than the hash table of ``np.unique``."""
    keys = np.sort(keys)
    return keys[np.concatenate((keys[:1] == keys[:1], keys[1:] != keys[:-1]))]


def among(keys: np.ndarray, answers: np.ndarray) -> np.ndarray:
    """Which of the 64-bit keys are among the answers; a table of low bits settles most of the others at once."""
    if not len(answers):
        return np.zeros(len(keys), bool)
    answers = np.sort(answers)
    low = np.uint64((8 << len(answers).bit_length()) - 1)
    seen = np.zeros(int(low) + 1, bool)
    seen[answers & low] = True
    out = seen[keys & low]
    at = np.flatnonzero(out)
    place = np.minimum(np.searchsorted(answers, keys[at]), len(answers) - 1)
    out[at] = answers[place] == keys[at]
    return out


def order_by(group: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """An order by group, then by 64-bit key; groups are small integers."""
    bits = np.uint64(max(1, int(group.max(initial=0)).bit_length()))
    order = np.argsort(group.astype(np.uint64) << np.uint64(64) - bits | keys >> bits)
    g, k = group[order], keys[order]
    if np.any((g[1:] == g[:-1]) & (k[1:] < k[:-1])):  # keys that differ only in the bits that had no room
        return np.lexsort((keys, group))
    return order


def stable_order(group: np.ndarray, n_groups: int) -> np.ndarray:
    """An order by group that keeps the order within; 16-bit integers are sorted by radix."""
    return np.argsort(group.astype(np.uint16) if n_groups <= 1 << 16 else group, kind="stable")


def _powers(base: int) -> np.ndarray:
    steps = np.full(_CHUNK + 1, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


_POWERS, _INVERSES = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))
_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


class Texts:
    """The texts of one block: UTF-8 bytes, a line feed after each, and their words.

    ``starts``, ``ends`` and ``doc`` give each word's bytes and document;
    ``first_word`` has the index of each document's first word, and one more.
    """

    def __init__(self, texts: pa.ChunkedArray, lower: bool = False):
        parts = [x or b"" for x in texts.cast(pa.binary()).to_pylist()]
        if lower:
            parts = [x.lower() for x in parts]  # bytes.lower changes A-Z only
        self.n_docs = len(parts)
        self.lengths = np.fromiter(map(len, parts), np.int64, len(parts))
        self.offsets = np.concatenate(([0], np.cumsum(self.lengths + 1)))
        self.data = np.frombuffer(b"\n".join([*parts, b""]), np.uint8)

    def split(self) -> Texts:
        inside = np.concatenate(([False], ~_IS_SEPARATOR[self.data], [False]))
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        self.starts, self.ends = edges[0::2], edges[1::2]
        self.first_word = np.searchsorted(self.starts, self.offsets)
        self.n_words = np.diff(self.first_word)
        self.doc = np.repeat(np.arange(self.n_docs), self.n_words)
        return self

    def word_hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        starts, ends, out, at = self.starts, self.ends, np.empty(len(self.starts), np.uint64), 0
        while at < len(starts):
            low = starts[at]
            to = int(np.searchsorted(ends, low + _CHUNK, "right"))
            if to == at:  # a single word longer than the tables of powers
                word = self.data[low : ends[at]].tobytes()
                out[at] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
                at += 1
                continue
            n = ends[to - 1] - low
            sums = np.zeros(n + 1, np.uint64)
            np.cumsum(_CODES[self.data[low : low + n]] * _POWERS[:n], out=sums[1:])
            s = starts[at:to] - low
            out[at:to] = (sums[ends[at:to] - low] - sums[s]) * _INVERSES[s]
            at = to
        return mix(out)

    def joined(self, kept: np.ndarray) -> list[bytes]:
        """Each document's ``kept`` words, joined by single spaces."""
        inside = np.zeros(len(self.data) + 1, np.int8)
        inside[self.starts[kept]] = 1
        inside[self.ends[kept] + 1] -= 1  # the separator after a word stays with it
        inside = np.cumsum(inside[:-1], dtype=np.int8).view(bool)
        data = np.where(_IS_SEPARATOR[self.data], np.uint8(32), self.data)[inside].tobytes()
        sizes = np.bincount(self.doc[kept], (self.ends - self.starts)[kept] + 1, self.n_docs).astype(np.int64)
        to = np.cumsum(sizes)
        return [data[a : max(a, b - 1)] for a, b in zip(to - sizes, to, strict=True)]

    def grams(self, words: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of ``n`` words inside one document."""
        size = max(0, len(words) - n + 1)
        total = np.zeros(size, np.uint64)
        for k in range(n):
            total += words[k : k + size] * np.uint64(pow(_BASE, k + 1, 1 << 64))
        at = np.flatnonzero(self.doc[:size] == self.doc[n - 1 : n - 1 + size])
        return at, mix(total[at])


def by_id(table: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """A block's documents in the order of their ids, and these; a missing id sorts last."""
    ids = table["doc_id"].fill_null(_LAST).to_numpy().astype(np.int64)
    order = np.argsort(ids, kind="stable")
    return table.take(pa.array(order)), ids[order]


def in_blocks(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> tuple[DataFrame, int]:
    """Documents as (block, doc_id, text), and the number of blocks.

    Rows with the same id share a block; rows without one are dealt by their text. The number of blocks follows the
    bytes of text, so each block fits in a worker's memory at any size.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    per_block = min(MAX_BLOCK_BYTES, max(MIN_BLOCK_BYTES, size // 256))
    n = max(MIN_BLOCKS, -(-size // per_block))
    return docs.select(F.pmod(F.xxhash64("doc_id", F.when(F.col("doc_id").isNull(), F.col("text"))), F.lit(n)).cast("int").alias("block"), "doc_id", "text"), n


def deal(block: int, keys: np.ndarray, n_buckets: int, firsts: np.ndarray | None = None, width: int = 8) -> pa.Table:
    """One row per bucket with the distinct ``keys`` of a block.

    ``firsts`` holds the smallest document of each key, if it matters. With
    ``width`` 4 only the low half of a key is kept next to its bucket, enough
    to find candidates at half the volume.
    """
    bucket = (keys >> np.uint64(32)) % np.uint64(n_buckets)
    order = stable_order(bucket, n_buckets)
    bucket, keys = bucket[order].astype(np.int32), keys[order]
    if width == 4:
        keys = keys.astype(np.uint32)
    cuts = np.concatenate(([0], np.flatnonzero(np.diff(bucket)) + 1, [len(bucket)])) if len(bucket) else np.zeros(1, int)
    rows = list(zip(cuts[:-1], cuts[1:], strict=True))
    firsts = firsts[order] if firsts is not None else None
    return pa.table({
        "bucket": pa.array(bucket[cuts[:-1]], pa.int32()),
        "block": pa.array([block] * len(rows), pa.int32()),
        "keys": pa.array([keys[a:b].tobytes() for a, b in rows], pa.binary()),
        "firsts": pa.array([None if firsts is None else firsts[a:b].tobytes() for a, b in rows], pa.binary()),
    })


def same_bucket(keys: np.ndarray, answers: np.ndarray, n_buckets: int, width: int = 8) -> np.ndarray:
    """Which ``keys`` are among the ``answers`` that :func:`exchange` gave to their block."""
    if width == 8:
        return among(keys, answers)
    bucket = (keys >> np.uint64(32)) % np.uint64(n_buckets)
    return among(bucket << np.uint64(32) | keys & np.uint64(0xFFFFFFFF), answers)


def times_found(keys: np.ndarray, answers: np.ndarray, n_buckets: int) -> np.ndarray:
    """How many blocks have each of the ``keys``, by answers of width 4 that are ``counted``; 1 without an answer."""
    key = answers & np.uint64((1 << 56) - 1)
    order = np.argsort(key)
    key, times = np.append(key[order], ~np.uint64(0)), np.append(answers[order] >> np.uint64(56), np.uint64(1))
    wanted = (keys >> np.uint64(32)) % np.uint64(n_buckets) << np.uint64(32) | keys & np.uint64(0xFFFFFFFF)
    at = np.searchsorted(key, wanted)
    return np.where(key[at] == wanted, times[at], np.uint64(1)).astype(np.uint8)


def exchange(dealt: DataFrame, earlier: bool = False, width: int = 8, counted: bool = False) -> DataFrame:
    """For each block the keys that other blocks have too, or have in an earlier document.

    Keys of ``width`` 4 come back with their bucket in the high half, and if
    ``counted`` with the number of blocks that have them (255 for more) in the
    highest byte.
    """
    kind = np.uint64 if width == 8 else np.uint32

    def answer(table: pa.Table) -> pa.Table:
        parts = [np.frombuffer(x, kind) for x in table["keys"].to_pylist()]
        keys = np.concatenate(parts)
        row = np.repeat(np.arange(len(parts), dtype=np.int32), [len(x) for x in parts])
        order = np.argsort(keys)
        keys, row = keys[order], row[order]
        new = np.concatenate(([True], keys[1:] != keys[:-1]))
        group = np.cumsum(new) - 1
        if earlier:
            firsts = np.concatenate([np.frombuffer(x, np.int64) for x in table["firsts"].to_pylist()])[order]
            hit = firsts > np.minimum.reduceat(firsts, np.flatnonzero(new))[group]
        else:
            times = np.bincount(group)[group]
            hit = times > 1
        keys, row = keys[hit].astype(np.uint64), row[hit]
        if width == 4:
            keys |= np.uint64(table["bucket"][0].as_py() << 32)
        if counted:
            keys |= np.minimum(times[hit], 255).astype(np.uint64) << np.uint64(56)
        order = stable_order(row, len(parts))
        keys, row = keys[order], row[order]
        cuts = np.searchsorted(row, np.arange(len(parts) + 1))
        got = np.flatnonzero(np.diff(cuts))
        return pa.table({
            "block": table["block"].combine_chunks().take(pa.array(got)),
            "keys": pa.array([keys[cuts[i] : cuts[i + 1]].tobytes() for i in got], pa.binary()),
        })

    return dealt.groupBy("bucket").applyInArrow(answer, ANSWERS)


def answered(table: pa.Table) -> np.ndarray:
    """All keys that a block got back."""
    parts = [np.frombuffer(x, np.uint64) for x in table["keys"].to_pylist()]
    return np.concatenate(parts) if parts else np.empty(0, np.uint64)


def per_block(blocks: DataFrame, work: Callable[[int, pa.Table], pa.Table], schema: str) -> DataFrame:
    """Apply ``work(block, documents)`` to each block."""
    return blocks.groupBy("block").applyInArrow(lambda key, docs: work(key[0].as_py(), docs), schema)


def with_answers(blocks: DataFrame, answers: DataFrame, work: Callable[[int, pa.Table, np.ndarray], pa.Table], schema: str) -> DataFrame:
    """Apply ``work(block, documents, answered keys)`` to each block."""
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        lambda key, docs, got: work(key[0].as_py(), docs, answered(got)), schema)
