"""Byte-level BPE encoding and decoding of document texts.

The encoder never runs the merge loop. A byte string has exactly one token
sequence that the merges can produce: the one in which every two neighbours
are compatible, that is, merging their bytes gives back these two tokens. It
is found from left to right: take the longest token that starts here (from an
Aho-Corasick automaton over the vocabulary), step back to a shorter one when
it does not fit its left neighbour, and remember positions that led nowhere.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .corpus import read_corpus_table

#: The split pattern of byte-level BPE vocabularies.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Encoded pieces that a worker remembers before it starts anew, and their greatest length.
REMEMBERED_PIECES, LONGEST_REMEMBERED = 400_000, 100

#: Longest text in characters whose pieces are listed at once, and tokens decoded at once.
LISTED_TEXT, DECODED_TOKENS = 1 << 20, 1 << 20


def _letters() -> dict[str, int]:
    """The vocabulary file writes each byte as one visible letter; this is the way back."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(visible)]
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}


class _Pieces(dict):
    """Token ids of pieces, packed as little-endian 32-bit integers and made when first asked for."""

    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def __missing__(self, piece: str) -> bytes:
        ids = np.array(self.encode(piece.encode()), "<u4").tobytes()
        if len(piece) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED_PIECES:
                self.clear()
            self[piece] = ids
        return ids


def _spell(token: str, letters: dict[str, int] = _letters()) -> bytes:
    return bytes(letters[c] for c in token)


def _tokens(spec: dict) -> list[bytes]:
    """The bytes of every token, by id."""
    vocabulary, special = spec["model"]["vocab"], {t["content"]: t["id"] for t in spec.get("added_tokens", ())}
    tokens = [b""] * (max([*vocabulary.values(), *special.values()]) + 1)
    for token, i in vocabulary.items():
        tokens[i] = _spell(token)
    for token, i in special.items():
        tokens[i] = token.encode()
    return tokens


class BpeDecoder:
    """The bytes of all tokens in one array, with the offset and size of each."""

    def __init__(self, definition: str):
        tokens = _tokens(json.loads(definition))
        self.sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))
        self.offsets = np.cumsum(self.sizes) - self.sizes
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)

    def decode(self, packed: bytes) -> str:
        """The text of packed token ids, copied from the vocabulary's bytes by an offset table."""
        out = []
        for at in range(0, len(packed), 4 * DECODED_TOKENS):
            ids = np.frombuffer(packed[at : at + 4 * DECODED_TOKENS], "<u4")
            sizes = self.sizes[ids]
            shift = self.offsets[ids] - (np.cumsum(sizes) - sizes)
            out.append(self.bytes[np.repeat(shift, sizes) + np.arange(sizes.sum())].tobytes())
        return b"".join(out).decode("utf-8", "replace")


class BpeTokenizer:
    """A byte-level BPE vocabulary, read from the text of its JSON file."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        self.ids = {_spell(token): i for token, i in spec["model"]["vocab"].items()}
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", ())}
        self.tokens = _tokens(spec)
        self.rank: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int]] = {}
        for pair in spec["model"]["merges"]:
            a, b = map(_spell, pair.split(" ") if isinstance(pair, str) else pair)
            both = self.ids[a], self.ids[b]
            self.rank[both] = len(self.rank)
            self.parts.setdefault(self.ids[a + b], both)
        self.made_at = {i: self.rank[pair] for i, pair in self.parts.items()}
        usable = {i for token, i in self.ids.items() if len(token) == 1}
        for i, (a, b) in self.parts.items():  # in the order of the merges
            if a in usable and b in usable and self._apart(a, b, self.made_at[i]):
                usable.add(i)
        self.automaton = ahocorasick.Automaton()
        self.shorter: dict[int, int] = {}  # the next shorter token with the same start
        for token, i in self.ids.items():
            if i in usable:
                self.automaton.add_word(token.decode("latin-1"), (len(token), i))
                starts = (self.ids.get(token[:n], -1) for n in range(len(token) - 1, 0, -1))
                self.shorter[i] = next((j for j in starts if j in usable), -1)
        self.automaton.make_automaton()
        self.compatible: dict[tuple[int, int], bool] = {}
        self.pieces = _Pieces(self.encode_piece)
        self.split = regex.compile(PIECES)
        names = sorted(self.special, key=len, reverse=True)
        self.split_special = regex.compile(f"({'|'.join(map(regex.escape, names))})") if names else None

    def forget(self) -> None:
        """Give back what encoding has filled: pieces and compatible pairs."""
        self.pieces.clear()
        self.compatible.clear()

    def _apart(self, left: int, right: int, limit: int) -> bool:
        """Whether no merge before ``limit`` joins bytes across the border of two tokens.

        Undoes the merges next to the border, latest first. A pair across it
        that merges before the merge just undone would have been taken. Equal
        merges run from left to right: a pair across the border comes after
        the same merge on its left and before the one on its right.
        """
        while self.rank.get((left, right), limit) >= limit:
            a, b = self.made_at.get(left, -1), self.made_at.get(right, -1)
            if a == b == -1:
                return True
            if a > b:
                left, limit = self.parts[left][1], a
            else:
                right, limit = self.parts[right][0], b + 1
        return False

    def fits(self, left: int, right: int) -> bool:
        """The pair-compatibility table, filled when a pair is first met."""
        known = self.compatible.get((left, right))
        if known is None:
            if len(self.compatible) >= REMEMBERED_PIECES:
                self.compatible.clear()
            known = self.compatible[left, right] = self._apart(left, right, len(self.rank))
        return known

    def encode_piece(self, piece: bytes) -> list[int]:
        """The tokens of one piece of text."""
        size = len(piece)
        longest, reach = [-1] * size, [0] * size
        for end, (n, i) in self.automaton.iter(piece.decode("latin-1")):
            if n > reach[end + 1 - n]:
                longest[end + 1 - n], reach[end + 1 - n] = i, n
        out: list[int] = []
        dead, at = bytearray(size + 1), 0
        token = longest[0]
        while True:
            if token < 0:  # nothing fits from here: replace the token before
                dead[at] = 1
                if not out:
                    raise ValueError("the vocabulary cannot spell this text")
                token = out.pop()
                at -= len(self.tokens[token])
                token = self.shorter[token]
            elif dead[at + len(self.tokens[token])] or (out and not self.fits(out[-1], token)):
                token = self.shorter[token]
            else:
                out.append(token)
                at += len(self.tokens[token])
                if at == size:
                    return out
                token = longest[at]

    def _plain(self, text: str) -> bytes:
        if len(text) <= LISTED_TEXT:
            return b"".join(map(self.pieces.__getitem__, self.split.findall(text)))
        return b"".join(self.pieces[m[0]] for m in self.split.finditer(text))

    def encode(self, text: str) -> bytes:
        """Token ids of a text as little-endian 32-bit integers; special tokens are recognised."""
        if not self.split_special or not any(name in text for name in self.special):
            return self._plain(text)
        parts = self.split_special.split(text)
        return b"".join(np.array([self.special[x]], "<u4").tobytes() if k % 2 else self._plain(x) for k, x in enumerate(parts))


@lru_cache(maxsize=2)
def _tokenizer(definition: str) -> BpeTokenizer:
    return BpeTokenizer(definition)


@lru_cache(maxsize=2)
def _decoder(definition: str) -> BpeDecoder:
    return BpeDecoder(definition)


def read_vocabulary(path: str | None = None) -> str:
    """The text of a vocabulary file; by default byte_bpe_50k.json in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def _slices(batches: Iterable[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def encode_texts(docs: DataFrame, definition: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode whole texts: (doc_id, ids), one row per input row.

    ``ids`` is binary: the token ids as little-endian unsigned 32-bit
    integers. A null text counts as empty and has no tokens; strings of
    special tokens in a text become these tokens. An empty table gives an
    empty table, and other columns of ``docs`` are left out.
    """

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(definition)
        try:
            for batch in _slices(batches):
                ids = [tokenizer.encode(x or "") for x in batch["text"].to_pylist()]
                yield pa.record_batch({"doc_id": batch["doc_id"], "ids": pa.array(ids, pa.binary())})
        finally:  # the worker lives on and may do other work next
            tokenizer.forget()

    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return docs.mapInArrow(encode, "doc_id long, ids binary")


def decode_texts(encoded: DataFrame, definition: str) -> DataFrame:
    """Add to rows of :func:`encode_texts` the ``text`` that their ids spell; null ids give an empty text."""

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = _decoder(definition)
        for batch in _slices(batches):
            texts = [decoder.decode(x or b"") for x in batch["ids"].to_pylist()]
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": batch["ids"], "text": pa.array(texts, pa.string())})

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids binary, text string")


def bpe_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document the number of tokens and SHA-256 digests of its ids and of the text decoded from them."""
    definition = read_vocabulary()
    decoded = decode_texts(encode_texts(read_corpus_table(spark, data_dir, "documents"), definition), definition)
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )
