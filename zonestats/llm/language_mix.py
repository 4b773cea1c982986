"""Languages of a text as a mixture, estimated from n-gram likelihoods."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .blocks import Texts
from .corpus import read_corpus_table

#: Three-byte grams are counted in this many cells; bytes of text handled at once.
CELLS, SLICE_BYTES = 1 << 16, 1 << 21

#: EM steps over all languages and within a smaller set.
STEPS, SET_STEPS = 8, 4

UNKNOWN = "und"
_LETTER = regex.compile(r"\p{L}")


def _cells(texts: Texts, start: int, end: int) -> np.ndarray:
    """The cell of each byte from ``start`` to ``end``, with the byte before and after it.

    A line feed ends every text, and one stands for what precedes the first,
    so the bytes of a text have the same cells whatever texts lie next to it.
    """
    before, after = texts.data[max(start - 1, 0) : end - 1], texts.data[start + 1 : end + 1]
    code = texts.data[start:end].astype(np.uint32) << np.uint32(8)
    code |= (np.concatenate(([10], before)) if start == 0 else before).astype(np.uint32) << np.uint32(16)
    code |= after
    return (code * np.uint32(2654435761)) >> np.uint32(16)


def _word_likelihoods(texts: Texts, table: np.ndarray) -> np.ndarray:
    """The summed log-probabilities of each word's bytes in every language, from a bounded number of bytes at a time."""
    starts, ends, out, at = texts.starts, texts.ends, np.empty((len(texts.starts), table.shape[1]), np.float32), 0
    while at < len(starts):
        low = starts[at]
        to = int(np.searchsorted(ends, low + SLICE_BYTES, "right"))
        if to == at:  # a single word longer than a slice
            out[at] = sum(table[_cells(texts, k, min(k + SLICE_BYTES, ends[at]))].sum(axis=0) for k in range(low, ends[at], SLICE_BYTES))
            at += 1
            continue
        per_byte = table[_cells(texts, low, ends[to - 1] + 1 if ends[to - 1] + 1 < len(texts.data) else ends[to - 1])]
        borders = np.stack((starts[at:to], ends[at:to]), axis=1).ravel() - low
        if borders[-1] == len(per_byte):
            borders = borders[:-1]
        out[at:to] = np.add.reduceat(per_byte, borders, axis=0)[::2]
        at = to
    return out


def _slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of rows with about SLICE_BYTES of text."""
    for batch in batches:
        sizes = np.array([len(x or "") for x in batch["text"].to_pylist()], np.int64)
        part = (np.cumsum(sizes) - sizes) // SLICE_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            if b > a:
                yield batch.slice(a, b - a)


def learn_language_model(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages, and the log-probability of each cell in each, from rows of (text, lang).

    All rows count. Tasks sum their grams per language and cell before the
    shuffle, so the result has at most CELLS rows per language.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in _slices(batches):
            names = np.array(batch["lang"].to_pylist(), object)
            for name in set(names):
                texts = Texts(pa.chunked_array([batch["text"].filter(pa.array(names == name))]), lower=True)
                if texts.lengths.any():
                    total = totals.setdefault(name, np.zeros(CELLS, np.int64))
                    ends = texts.offsets[1:] - 1
                    for at in range(0, len(texts.data) - 1, SLICE_BYTES):
                        to = min(at + SLICE_BYTES, len(texts.data) - 1)
                        inside = np.delete(_cells(texts, at, to), ends[(ends >= at) & (ends < to)] - at)
                        total += np.bincount(inside, minlength=CELLS)
        for name, total in totals.items():
            at = np.flatnonzero(total)
            yield pa.record_batch({"lang": pa.array([name] * len(at), pa.string()), "cell": pa.array(at, pa.int32()), "n": pa.array(total[at])})

    rows = docs.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang").mapInArrow(count, "lang string, cell int, n long")
    rows = rows.groupBy("lang", "cell").agg(F.sum("n").alias("n")).toArrow()
    names = sorted(set(rows["lang"].to_pylist()))
    counts = np.zeros((CELLS, len(names)), np.float64)
    place = {name: k for k, name in enumerate(names)}
    counts[rows["cell"].to_numpy(), [place[x] for x in rows["lang"].to_pylist()]] = rows["n"].to_numpy()
    smooth = counts + 0.5
    return names, np.log(smooth / smooth.sum(axis=0)).astype(np.float32)


def _mixtures(likelihood: np.ndarray, first: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Proportions per text, and whether a language is in its chosen set.

    ``likelihood`` has a row per word and a column per language; ``first`` and
    ``n`` give each text's words, one at least.
    """
    owner = np.repeat(np.arange(len(n)), n)
    top = likelihood.max(axis=1, keepdims=True)
    relative = np.exp(np.maximum(likelihood - top, -60))

    def fit(share: np.ndarray, steps: int) -> np.ndarray:
        for _ in range(steps):
            weight = relative * share[owner]
            weight /= weight.sum(axis=1, keepdims=True) + 1e-30
            share = np.add.reduceat(weight, first, axis=0) / n[:, None]
        return share

    def score(share: np.ndarray, size: int) -> np.ndarray:
        fitted = np.log((relative * share[owner]).sum(axis=1) + 1e-30)
        return np.add.reduceat(fitted, first) - size * np.log(n + 1)

    k = likelihood.shape[1]
    share = fit(np.full((len(n), k), 1 / k, np.float32), STEPS)
    order = np.argsort(np.argsort(-share, axis=1, kind="stable"), axis=1)
    best = np.full(len(n), -np.inf)
    chosen = np.zeros_like(share)
    for size in range(1, k + 1):
        part = np.where(order < size, share + 1e-6, 0).astype(np.float32)
        part = fit(part / part.sum(axis=1, keepdims=True), SET_STEPS if size > 1 else 0)
        value = score(part, size)
        better = value > best
        best[better], chosen[better] = value[better], part[better]
    return chosen, chosen > 0


def identify_languages(docs: DataFrame, model: tuple[list[str], np.ndarray], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Language mixture of every whole text.

    Each word has a likelihood in every language, from its three-byte grams.
    Expectation-maximisation estimates the proportions of the languages in the
    text; the set of languages is the one with the highest likelihood less a
    penalty per language that grows with the logarithm of the word count. The
    result of a text doesn't depend on the texts next to it. A very long text
    takes about 20 times its size in memory.

    Returns doc_id, lang_pred (the language with the largest share), score
    (that share) and languages (the chosen set, largest share first), one row
    per input row. A text that is null or has no letter, and any text if the
    model knows no language, is ``und`` with score 0 and no languages.
    """
    names, table = model

    def identify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            texts = Texts(pa.chunked_array([batch["text"]]), lower=True).split()
            has_letter = np.array([bool(x and _LETTER.search(x)) for x in batch["text"].to_pylist()])
            known = np.flatnonzero(has_letter & (texts.n_words > 0)) if names else np.empty(0, int)
            found: list[tuple[str, float, list[str]]] = [(UNKNOWN, 0.0, [])] * texts.n_docs
            if len(known):
                words = _word_likelihoods(texts, table)
                inside = np.isin(texts.doc, known)
                n = texts.n_words[known]
                share, chosen = _mixtures(words[inside], np.cumsum(n) - n, n)
                for row, d in enumerate(known):
                    order = np.argsort(-share[row], kind="stable")
                    found[d] = names[order[0]], min(1.0, float(share[row, order[0]])), [names[k] for k in order if chosen[row, k]]
            lang, score, languages = zip(*found, strict=True)
            yield pa.record_batch({
                "doc_id": batch["doc_id"], "lang_pred": pa.array(lang), "score": pa.array(score, pa.float64()),
                "languages": pa.array(languages, pa.list_(pa.string())),
            })

    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return docs.mapInArrow(identify, "doc_id long, lang_pred string, score double, languages array<string>")


def held_out(id_col: str = "doc_id"):
    """One document in five, by the CRC-32 of its id, is never learned from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from the documents that are not held out."""
    docs = read_corpus_table(spark, data_dir, "documents")
    found = identify_languages(docs, learn_language_model(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "languages")
