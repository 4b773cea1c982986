"""Embedding vectors as exact integers, read from Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Entries must stay below this size after scaling, so that inner products of up to 512 entries fit 64 bits.
LIMIT = 1 << 27

_CHUNK = 1 << 20


def usual_length(rows: DataFrame, vector_col: str) -> int:
    """The length that most vectors have (the largest of equally frequent ones); 0 if there are none."""
    sizes = rows.where(F.size(vector_col) > 0).groupBy(F.size(vector_col).alias("length")).agg(F.count("*").alias("n"))
    found = sizes.agg(F.max(F.struct("n", "length")).alias("most")).first()["most"]
    return found["length"] if found else 0


def whole_numbers(batches: Iterator[pa.RecordBatch], length: int, scale: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rows with a usable ``vector`` and floor(scale * entry) of theirs, a bounded number at a time.

    A vector is usable if it has ``length`` entries and each is a finite
    number below LIMIT / scale in size.
    """
    step = max(1, _CHUNK // length)
    for batch in batches:
        for at in range(0, batch.num_rows, step):
            part = batch.slice(at, step)
            vectors = part.column("vector")
            fits = vectors.value_lengths().fill_null(-1).to_numpy(zero_copy_only=False) == length
            part = part.filter(pa.array(fits))
            entries = part.column("vector").flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, length)
            usable = (np.abs(entries) < LIMIT / scale).all(axis=1)  # false for NaN, which also stands for null
            if usable.any():
                yield part.filter(pa.array(usable)), np.floor(scale * entries[usable]).astype(np.int64)
