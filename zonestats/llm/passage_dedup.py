"""Removal of word passages that an earlier document already has."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .blocks import DEALT, Texts, by_id, deal, distinct, exchange, in_blocks, per_block, same_bucket, with_answers
from .corpus import read_corpus_table

#: A perfect difference cover: any two positions modulo PERIOD meet it at a common shift.
PERIOD, COVER = 7, (0, 1, 3)


def remove_repeated_passages(docs: DataFrame, window: int = 13, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Drop every word covered by a ``window``-word run that also starts in a document with a smaller id.

    Difference-cover anchors: each document hashes the runs of
    ``window - PERIOD + 1`` words that start at cover positions modulo the
    period. Two equal windows always hold an aligned pair of such anchors, so
    only anchors found in two documents are extended to the windows around
    them, and these are then compared whole (by 64-bit hashes). All windows
    are judged on the input.

    Returns (doc_id, n_words, n_removed, kept_text), one row per input row;
    ``kept_text`` has the kept words joined by single spaces. A null or empty
    text has no words and gives an empty text. Rows that repeat an id count as
    one document, and rows without an id come after all others. An empty table
    gives an empty table.
    """
    if window < PERIOD:
        raise ValueError(f"window must be at least {PERIOD} words")
    length = window - PERIOD + 1
    blocks, n = in_blocks(docs, id_col, text_col)

    def anchors(texts: Texts, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at, keys = texts.grams(words, length)
        cover = np.isin((at - texts.first_word[texts.doc[at]]) % PERIOD, COVER)
        return at[cover], keys[cover]

    def send_anchors(block: int, table: pa.Table) -> pa.Table:
        texts = Texts(table["text"]).split()
        return deal(block, distinct(anchors(texts, texts.word_hashes())[1]), n, width=4)

    def send_windows(block: int, table: pa.Table, shared: np.ndarray) -> pa.Table:
        table, ids = by_id(table)
        texts = Texts(table["text"]).split()
        words = texts.word_hashes()
        at, keys = anchors(texts, words)
        keys, first, group = np.unique(keys, return_index=True, return_inverse=True)
        hit = same_bucket(keys, shared, n, width=4)
        owner = ids[texts.doc[at]]
        hit[group[owner != owner[first][group]]] = True  # two documents of this block have it
        at = at[hit[group]]
        near = np.zeros(len(words) + 1, np.int64)
        np.add.at(near, np.maximum(at - (window - length), 0), 1)
        np.add.at(near, at + 1, -1)
        near = np.cumsum(near) > 0  # starts of windows that hold a shared anchor
        at, keys = texts.grams(words, window)
        at, keys = at[near[at]], keys[near[at]]
        keys, first = np.unique(keys, return_index=True)
        return deal(block, keys, n, ids[texts.doc[at[first]]])

    def remove(block: int, table: pa.Table, earlier: np.ndarray) -> pa.Table:
        table, ids = by_id(table)
        texts = Texts(table["text"]).split()
        at, keys = texts.grams(texts.word_hashes(), window)
        keys, first, group = np.unique(keys, return_index=True, return_inverse=True)
        owner = ids[texts.doc[at]]
        at = at[np.isin(keys, earlier)[group] | (owner > owner[first][group])]
        gone = np.zeros(len(texts.starts) + 1, np.int64)
        np.add.at(gone, at, 1)
        np.add.at(gone, at + window, -1)
        kept = np.cumsum(gone[:-1]) == 0
        return pa.table({
            "doc_id": table["doc_id"],
            "n_words": pa.array(texts.n_words),
            "n_removed": pa.array(np.bincount(texts.doc[~kept], minlength=texts.n_docs).astype(np.int64)),
            "kept_text": pa.array(texts.joined(kept), pa.string()),
        })

    shared = exchange(per_block(blocks, send_anchors, DEALT), width=4)
    earlier = exchange(with_answers(blocks, shared, send_windows, DEALT), earlier=True)
    return with_answers(blocks, earlier, remove, "doc_id long, n_words long, n_removed long, kept_text string")


def passage_dedup_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document the words left after passage removal, as a SHA-256 digest."""
    kept = remove_repeated_passages(read_corpus_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
