"""Documents that hold benchmark items, found by greedy string tiling."""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .blocks import Texts
from .corpus import read_corpus_table
from .similar_sets import stored

#: Bytes of benchmark text that one pass over the documents looks for, and of document text handled at once.
PASS_BYTES, SLICE_BYTES = 8 << 20, 1 << 19

#: ASCII letters in lower case and digits; other ASCII characters separate words.
_PLAIN = bytes(b if b > 127 or chr(b).isalnum() else 10 if b == 10 else 32 for b in bytes(range(256)).lower())

#: Characters of scripts written without spaces: Thai to Khmer, kana, Chinese characters. Each is a word.
_UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")


def _words(texts: list[str | None]) -> tuple[Texts, np.ndarray]:
    spaced = [x if not x or x.isascii() else _UNSPACED.sub(r" \g<0> ", x) for x in texts]
    plain = [(x or "").encode().translate(_PLAIN) for x in spaced]
    found = Texts(pa.chunked_array([pa.array(plain, pa.binary())])).split()
    return found, found.word_hashes()


def slices(texts: pa.Array, size: int) -> Iterator[tuple[int, list[str | None]]]:
    """The texts in parts of about ``size`` bytes, each with the place of its first; only one part at a time becomes Python strings."""
    total = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
    low = 0
    while low < len(texts):
        before = total[low - 1] if low else 0
        high = min(len(texts), int(np.searchsorted(total, before + size)) + 1)
        yield low, texts.slice(low, high - low).to_pylist()
        low = high


def tiles(at: np.ndarray, to: np.ndarray, seed: int) -> list[tuple[int, int, int]]:
    """Greedy string tiling from equal runs of ``seed`` words at ``at`` in one text and ``to`` in the other.

    Seeds in a row on one diagonal make a longest match. The longest match is
    marked again and again; what it leaves of the others counts on if it still
    has ``seed`` words. Returns (start, start in the other text, length) of
    the tiles, which do not overlap in either text.
    """
    order = np.lexsort((at, at - to))
    at, to = at[order], to[order]
    new = np.flatnonzero(np.concatenate(([True], (np.diff(at) != 1) | (np.diff(to) != 1))))
    lengths = np.diff(np.concatenate((new, [len(at)]))) + seed - 1
    queue = [(-int(n), int(a), int(b)) for n, a, b in zip(lengths, at[new], to[new], strict=True)]
    heapq.heapify(queue)
    used_a, used_b, out = set(), set(), []
    while queue:
        n, a, b = heapq.heappop(queue)
        free = [a + k not in used_a and b + k not in used_b for k in range(-n)]
        if all(free):
            out.append((a, b, -n))
            used_a.update(range(a, a - n))
            used_b.update(range(b, b - n))
            continue
        start = 0
        for k in range(-n + 1):
            if k == -n or not free[k]:
                if k - start >= seed:
                    heapq.heappush(queue, (start - k, a + start, b + start))
                start = k + 1
    return out


def _short_items(found: Texts, words: np.ndarray, wanted: Texts, item_words: np.ndarray, seed: int) -> list[tuple[int, int]]:
    """(document, item) where a document has all words of an item of two to ``seed`` - 1 words in a row."""
    out = []
    for n in range(2, seed):
        if not np.any(wanted.n_words == n):
            continue
        to, item_keys = wanted.grams(item_words, n)
        whole = wanted.n_words[wanted.doc[to]] == n
        to, item_keys = to[whole], item_keys[whole]
        at, keys = found.grams(words, n)
        known = np.isin(keys, item_keys)
        pairs = {(int(d), k) for d, k in zip(found.doc[at[known]], keys[known].tolist(), strict=True)}
        items: dict[int, list[int]] = {}
        for item, key in zip(wanted.doc[to].tolist(), item_keys.tolist(), strict=True):
            items.setdefault(key, []).append(item)
        out += [(doc, item) for doc, key in sorted(pairs) for item in items[key]]
    return out


def find_benchmark_items(
    docs: DataFrame, benchmark: DataFrame, coverage: float = 0.5, seed: int = 5,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """(doc_id, item_id, covered, n_tiles) for every document that holds an item.

    Documents and items meet where they share a run of ``seed`` words (equal
    Karp-Rabin hashes). Greedy string tiling then covers the item with common
    passages in any order, and the pair counts if they cover at least
    ``coverage`` of the item's words. Case and ASCII punctuation do not matter.

    The documents are read once for every 8 MB of benchmark text, so tasks
    hold a bounded part of the benchmark at any size, and each pass is stored
    before the driver loads the next part. In scripts without spaces every
    character is a word. An item of fewer than ``seed`` words matches only as
    a whole, in one run. Null or empty texts and items of a single word never
    match; rows without an item id are left out. Repeated rows give repeated
    results.
    """
    items = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select(F.col("item_id").cast("long"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = -(-size // PASS_BYTES) or 1
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    schema = "doc_id long, item_id long, covered double, n_tiles int"

    def one_pass(rows: list) -> DataFrame:
        item_ids, item_texts = [r.item_id for r in rows], [r.text for r in rows]

        def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            wanted, item_words = _words(item_texts)
            item_at, item_keys = wanted.grams(item_words, seed)
            order = np.argsort(item_keys, kind="stable")
            item_at, item_keys = item_at[order], item_keys[order]
            for batch in batches:
                for low, texts in slices(batch["text"], SLICE_BYTES):
                    found, words = _words(texts)
                    at, keys = found.grams(words, seed)
                    first, last = np.searchsorted(item_keys, keys), np.searchsorted(item_keys, keys, "right")
                    hit = last > first
                    n = (last - first)[hit]
                    at = np.repeat(at[hit], n)
                    to = item_at[np.repeat(first[hit] - (np.cumsum(n) - n), n) + np.arange(n.sum())]
                    doc, item = found.doc[at], wanted.doc[to]
                    order = np.lexsort((item, doc))
                    at, to, doc, item = at[order], to[order], doc[order], item[order]
                    ends = np.flatnonzero(np.diff(doc * len(item_ids) + item, append=-1))
                    out = [(low + d, item_ids[k], 1.0, 1) for d, k in _short_items(found, words, wanted, item_words, seed)]
                    start = 0
                    for end in ends + 1:
                        a, b, k = at[start:end], to[start:end], item[start]
                        if min(wanted.n_words[k], len(np.unique(b)) * seed) >= coverage * wanted.n_words[k]:
                            parts = tiles(a, b, seed)
                            covered = sum(p[2] for p in parts) / wanted.n_words[k]
                            if covered >= coverage:
                                out.append((low + int(doc[start]), item_ids[k], float(covered), len(parts)))
                        start = end
                    if out:
                        rows, ids, covers, counts = zip(*out, strict=True)
                        yield pa.record_batch({
                            "doc_id": batch["doc_id"].take(pa.array(rows)), "item_id": pa.array(ids, pa.int64()),
                            "covered": pa.array(covers), "n_tiles": pa.array(counts, pa.int32()),
                        })

        return docs.mapInArrow(search, schema)

    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(passes))
    if passes == 1:
        return one_pass(items.collect())
    return reduce(DataFrame.unionByName, (stored(one_pass(items.where(part == k).collect()), "benchmark-pass") for k in range(passes)))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document of the corpus that holds a benchmark item, with the item."""
    return find_benchmark_items(read_corpus_table(spark, data_dir, "documents"), read_corpus_table(spark, data_dir, "benchmark"))
