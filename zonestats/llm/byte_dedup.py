"""Removal of long byte strings that occur twice or more in a corpus, found with suffix arrays."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .blocks import DEALT, Texts, among, answered, deal, distinct, in_blocks, mix, per_block, same_bucket
from .corpus import read_corpus_table
from .similar_sets import stored
from .suffix_array import suffix_array

#: Bytes whose smallest hash inside a string decides the shard that compares it.
ANCHOR = 24

#: Segments of one anchor that a shard compares at most, counted once per block.
FREQUENT = 256

_SEGMENTS = "bucket int, block int, segments binary, sizes binary, twice binary, strings binary"

#: What a block is told: anchors whose segments are all equal, anchors whose
#: segments must be compared, anchors with too many different segments for one
#: shard, and hashes of repeated strings.
_TOLD = "block int, kind int, keys binary"
_EQUAL, _MIXED, _SPREAD, _STRINGS = range(4)


#: Positions that are hashed together, few enough for a processor's cache.
_PIECE = 1 << 14
_CODES = mix(np.arange(1, 257, dtype=np.uint64))
_BASE = 0x9E3779B97F4A7C15


def _rolling(data: np.ndarray, n: int) -> np.ndarray:
    """A hash of every ``n`` bytes, by doubling."""
    out = np.empty(max(0, len(data) - n + 1), np.uint64)
    for at in range(0, len(out), _PIECE):
        out[at : at + _PIECE] = _hash_piece(data[at : at + _PIECE + n - 1], n)
    return out


def _hash_piece(data: np.ndarray, n: int) -> np.ndarray:
    size, width, done = len(data) - n + 1, 1, 0
    out, power = np.zeros(size, np.uint64), _CODES[data]
    while width <= n:
        factor = np.uint64(pow(_BASE, width, 1 << 64))
        if n & width:
            out = out * factor + power[done : done + size]
            done += width
        if 2 * width <= n:
            power = power[:-width] * factor + power[width:]
        width *= 2
    return mix(out)


def _window_minimum(x: np.ndarray, n: int) -> np.ndarray:
    """The smallest of every ``n`` neighbours."""
    out = np.empty(max(0, len(x) - n + 1), np.uint64)
    for at in range(0, len(out), _PIECE):
        out[at : at + _PIECE] = _piece_minimum(x[at : at + _PIECE + n - 1], n)
    return out


def _piece_minimum(x: np.ndarray, n: int) -> np.ndarray:
    size, width = len(x) - n + 1, 1
    while 2 * width <= n:
        x = np.minimum(x[:-width], x[width:])
        width *= 2
    return np.minimum(x[:size], x[n - width : n - width + size])


class _Segments:
    """Runs of string starts with the same smallest anchor, and the distinct texts that they span."""

    def __init__(self, table: pa.Table, length: int):
        self.texts = texts = Texts(table["text"])
        hashes, reach = _rolling(texts.data, ANCHOR), length - ANCHOR + 1
        least = _window_minimum(hashes, reach)
        room = np.repeat(texts.offsets[1:] - 1, texts.lengths + 1)[: len(least)]  # a document's end
        inside = np.arange(len(least)) + length <= room
        new = inside & np.concatenate(([True], (least[1:] != least[:-1]) | ~inside[:-1]))[: len(least)]
        last = inside & np.concatenate(((least[1:] != least[:-1]) | ~inside[1:], [True]))[: len(least)]
        self.start, self.end = np.flatnonzero(new), np.flatnonzero(last) + length
        self.anchor = least[self.start]
        # a segment repeats inside itself only if its anchor comes twice, with no other anchor in between
        pad = np.zeros(reach - 1, np.uint64)
        anchors = np.flatnonzero(hashes == ~_window_minimum(~np.concatenate([pad, least, pad]), reach)) if len(least) else self.start
        again = np.cumsum(np.concatenate(([0], hashes[anchors[1:]] == hashes[anchors[:-1]])))
        low, high = np.searchsorted(anchors, self.start), np.searchsorted(anchors, self.end - ANCHOR, "right") - 1
        self.inner = again[high] > again[low]
        raw = texts.data.tobytes()
        self.text = lambda k: raw[self.start[k] : self.end[k]]
        self.length = length

    def strings(self, segments: np.ndarray) -> np.ndarray:
        """Hashes of all strings in the chosen segments, in order; one that comes more than twice is there twice."""
        change = np.zeros(len(self.texts.data) + 1, np.int8)
        change[self.start[segments]] += 1
        change[self.end[segments] - self.length + 1] -= 1
        keys = _rolling(self.texts.data, self.length)
        keys = np.sort(keys[np.cumsum(change, dtype=np.int8)[: len(keys)] > 0])
        return keys[np.concatenate((keys[:2] == keys[:2], keys[2:] != keys[:-2]))]

    def digests(self) -> np.ndarray:
        """A hash of each segment's text; the lowest bit tells whether it may repeat inside itself."""
        raw = memoryview(self.texts.data)
        texts = (raw[a:b] for a, b in zip(self.start.tolist(), self.end.tolist(), strict=True))
        joined = b"".join(hashlib.blake2b(x, digest_size=8).digest() for x in texts)
        return np.frombuffer(joined, np.uint64) & ~np.uint64(3) | self.inner.astype(np.uint64)


def _judge_anchors(table: pa.Table, frequent: int) -> pa.Table:
    """For each block its anchors that others share or that it has twice, by whether their segments are equal or too many."""
    parts = [np.frombuffer(x, np.uint32) for x in table["keys"].to_pylist()]
    row = np.repeat(np.arange(len(parts)), [len(x) for x in parts])
    anchors = np.concatenate(parts)
    digests = np.concatenate([np.frombuffer(x, np.uint64) for x in table["firsts"].to_pylist()])
    order = np.argsort(anchors, kind="stable")
    anchors, digests, row = anchors[order], digests[order], row[order]
    starts = np.flatnonzero(np.concatenate(([True], anchors[1:] != anchors[:-1])))
    times = np.diff(starts, append=len(anchors))
    text = digests & ~np.uint64(3)
    equal = np.minimum.reduceat(text, starts) == np.maximum.reduceat(text, starts)
    flags = np.bitwise_or.reduceat(digests, starts)
    repeated = (times > 1) | (flags & np.uint64(2) > 0)
    compared = np.where(times > frequent, _SPREAD, _MIXED)
    kind = np.where(equal & repeated, _EQUAL, np.where(repeated | (flags & np.uint64(1) > 0), compared, -1))
    kind = np.repeat(kind, times)
    keys = anchors.astype(np.uint64) | np.uint64(table["bucket"][0].as_py() << 32)
    blocks = table["block"].to_numpy()
    out = []
    for k in (_EQUAL, _MIXED, _SPREAD):
        at = np.flatnonzero(kind == k)
        at = at[np.argsort(row[at], kind="stable")]
        cuts = np.searchsorted(row[at], np.arange(len(parts) + 1))
        out += [(int(blocks[i]), k, distinct(keys[at[cuts[i] : cuts[i + 1]]]).tobytes()) for i in np.flatnonzero(np.diff(cuts))]
    columns = zip(*out, strict=True) if out else ([], [], [])
    return pa.table([pa.array(x, t) for x, t in zip(columns, (pa.int32(), pa.int32(), pa.binary()), strict=True)], ["block", "kind", "keys"])


def _repeated_hashes(parts: list[bytes]) -> list[np.ndarray]:
    """Of each block's hashes those that come twice or more in all of them."""
    keys = [np.frombuffer(x, np.uint64) for x in parts]
    every = np.sort(np.concatenate([*keys, np.empty(0, np.uint64)]))
    repeated = distinct(every[1:][every[1:] == every[:-1]])
    return [x[among(x, repeated)] for x in keys]


def _told(table: pa.Table, kind: int) -> np.ndarray:
    """The keys of one kind that a block was told."""
    return answered(table.filter(pa.array(table["kind"].to_numpy() == kind)))


def remove_repeated_strings(
    docs: DataFrame, length: int = 200, id_col: str = "doc_id", text_col: str = "text", frequent: int = FREQUENT,
) -> DataFrame:
    """Remove every byte of a ``length``-byte string that also starts anywhere else in the corpus.

    Equal strings have the same smallest anchor hash. Blocks first exchange the
    anchors and digests of their segments: one whose anchor occurs once stays,
    one that equals all others with its anchor is removed whole. The rest meet
    in a shard for each anchor, which joins the distinct segments, sorts their
    suffixes by induced sorting, and marks each string that shares ``length``
    bytes with a neighbour in this order. An anchor with more than ``frequent``
    segments, such as one in a line that many documents have in different
    surroundings, would overload its shard: the strings around it are spread
    over all shards by their own hashes, which find the same repeats. Texts
    are taken as UTF-8 and judged as they came; strings never cross documents.

    Returns doc_id, n_bytes, n_removed, n_spans (removed runs) and kept (the
    bytes left, which may cut a character), one row per input row. Null and
    empty texts have no bytes. Repeated rows are repeated texts.
    """
    if length < 2 * ANCHOR:
        raise ValueError(f"length must be at least {2 * ANCHOR}")
    blocks, n = in_blocks(docs, id_col, text_col)

    def send_anchors(block: int, table: pa.Table) -> pa.Table:
        found = _Segments(table, length)
        order = np.lexsort((digests := found.digests(), found.anchor))
        anchors, digests = found.anchor[order], digests[order]
        new = np.flatnonzero(np.concatenate(([True], (anchors[1:] != anchors[:-1]) | (digests[1:] != digests[:-1])))[: len(order)])
        twice = np.diff(new, append=len(order)) > 1
        # one more than frequent tells enough about an anchor
        few = np.arange(len(new)) - np.searchsorted(anchors[new], anchors[new]) <= frequent
        new, twice = new[few], twice[few]
        return deal(block, anchors[new], n, (digests[new] | twice.astype(np.uint64) << np.uint64(1)).view(np.int64), width=4)

    def send_segments(key: tuple, table: pa.Table, told: pa.Table) -> pa.Table:
        block, found = key[0].as_py(), _Segments(table, length)
        parts: dict[int, dict[bytes, int]] = {}
        for k in np.flatnonzero(same_bucket(found.anchor, _told(told, _MIXED), n, width=4)):
            bucket = parts.setdefault(int(found.anchor[k] % np.uint64(n)), {})
            text = found.text(k)
            bucket[text] = bucket.get(text, 0) + 1
        segments = pa.table({
            "bucket": pa.array(list(parts), pa.int32()), "block": pa.array([block] * len(parts), pa.int32()),
            "segments": pa.array([b"".join(x) for x in parts.values()], pa.binary()),
            "sizes": pa.array([np.fromiter(map(len, x), np.int32, len(x)).tobytes() for x in parts.values()], pa.binary()),
            "twice": pa.array([(np.fromiter(x.values(), np.int64, len(x)) > 1).tobytes() for x in parts.values()], pa.binary()),
            "strings": pa.nulls(len(parts), pa.binary()),
        })
        spread = np.flatnonzero(same_bucket(found.anchor, _told(told, _SPREAD), n, width=4))
        if not len(spread):
            return segments
        strings = deal(block, found.strings(spread), n)
        none = pa.nulls(len(strings), pa.binary())
        columns = [strings["bucket"], strings["block"], none, none, none, strings["keys"]]
        return pa.concat_tables([segments, pa.table(columns, segments.column_names)])

    def compare(table: pa.Table) -> pa.Table:
        """Hashes of the repeated strings, for each block that has them."""
        strings = table.filter(table["strings"].is_valid())
        out: dict[int, list[np.ndarray]] = {}
        for block, hit in zip(strings["block"].to_pylist(), _repeated_hashes(strings["strings"].to_pylist()), strict=True):
            if len(hit):
                out[block] = [hit]
        table = table.filter(table["segments"].is_valid())
        if len(table):
            compare_segments(table, out)
        return pa.table({
            "block": pa.array(list(out), pa.int32()),
            "kind": pa.array([_STRINGS] * len(out), pa.int32()),
            "keys": pa.array([distinct(np.concatenate(x)).tobytes() for x in out.values()], pa.binary()),
        })

    def compare_segments(table: pa.Table, out: dict[int, list[np.ndarray]]) -> None:
        """Add to ``out`` what a suffix array of the segments shows, for each block."""
        times: dict[bytes, int] = {}
        owners: dict[bytes, list[int]] = {}
        for block, text, sizes, twice in zip(*(table[c].to_pylist() for c in ("block", "segments", "sizes", "twice")), strict=True):
            at = 0
            for size, more in zip(np.frombuffer(sizes, np.int32).tolist(), np.frombuffer(twice, bool).tolist(), strict=True):
                segment = text[at : at + size]
                at += size
                times[segment] = times.get(segment, 0) + 1 + more
                owners.setdefault(segment, []).append(block)
        joined = np.frombuffer(b"".join(times), np.uint8)
        sizes = np.fromiter(map(len, times), np.int64, len(times))
        ends = np.repeat(np.cumsum(sizes), sizes)
        order = suffix_array(joined, length)
        order = order[order + length <= ends[order]]  # whole strings inside one segment
        keys = _rolling(joined, length)
        same = keys[order[1:]] == keys[order[:-1]]
        repeated = np.zeros(len(joined), bool)
        repeated[order[1:][same]] = True
        repeated[order[:-1][same]] = True
        at = 0
        for (segment, count), size in zip(times.items(), sizes.tolist(), strict=True):
            windows = slice(at, at + size - length + 1)
            hit = keys[windows] if count > 1 else keys[windows][repeated[windows]]
            if len(hit):
                # a run of repeated strings is told by the hashes of its members
                for block in set(owners[segment]):
                    out.setdefault(block, []).append(hit)
            at += size

    def remove(key: tuple, table: pa.Table, told: pa.Table) -> pa.Table:
        found = _Segments(table, length)
        texts = found.texts
        keys = _rolling(texts.data, length)
        room = np.repeat(texts.offsets[1:] - 1, texts.lengths + 1)[: len(keys)]
        at = np.flatnonzero((np.arange(len(keys)) + length <= room) & among(keys, _told(told, _STRINGS)))
        change = np.zeros(len(texts.data) + 1, np.int32)
        change[at] += 1
        change[at + length] -= 1
        whole = same_bucket(found.anchor, _told(told, _EQUAL), n, width=4)
        np.add.at(change, found.start[whole], 1)
        np.add.at(change, found.end[whole], -1)
        gone = np.cumsum(change[:-1]) > 0
        first = gone & ~np.concatenate(([False], gone[:-1]))[: len(gone)]
        doc = np.repeat(np.arange(texts.n_docs), texts.lengths + 1)
        count = lambda x: pa.array(np.bincount(doc[x], minlength=texts.n_docs).astype(np.int64))
        kept = [texts.data[a:b][~gone[a:b]].tobytes() for a, b in zip(texts.offsets[:-1], texts.offsets[1:] - 1, strict=True)]
        return pa.table({
            "doc_id": table["doc_id"], "n_bytes": pa.array(texts.lengths), "n_removed": count(gone), "n_spans": count(first),
            "kept": pa.array(kept, pa.binary()),
        })

    judge = lambda table: _judge_anchors(table, frequent)
    anchors = stored(per_block(blocks, send_anchors, DEALT).groupBy("bucket").applyInArrow(judge, _TOLD), "anchors")
    documents = blocks.groupBy("block")
    segments = documents.cogroup(anchors.where(F.col("kind") != _EQUAL).groupBy("block")).applyInArrow(send_segments, _SEGMENTS)
    told = anchors.where(F.col("kind") == _EQUAL).unionByName(segments.groupBy("bucket").applyInArrow(compare, _TOLD))
    return documents.cogroup(told.groupBy("block")).applyInArrow(remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def byte_dedup_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document the bytes left after removing repeated strings, as a SHA-256 digest."""
    kept = remove_repeated_strings(read_corpus_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
