"""Whitening of embeddings by an exact integer covariance.

The cross-products of all dimensions are counted from bits. Each dimension's
entries, shifted to start at zero, are written as bit planes across rows and
packed into 64-bit words; the number of ones that two planes share, weighted
by their places, adds up to the exact sum of products. The sums are centred as
integers, so no rounding enters before the eigenvectors are computed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .corpus import read_corpus_table
from .vectors import usual_length, whole_numbers

WHITENED = "id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"

#: Rows of which the planes are packed at once.
_ROWS = 1 << 13


def cross_products(x: np.ndarray) -> np.ndarray:
    """Sums of x[:, i] * x[:, j] over the rows, for all pairs of dimensions, as Python integers."""
    low = x.min(axis=0)
    shifted = x - low
    bits, d = max(1, int(shifted.max()).bit_length()), x.shape[1]
    padded = np.zeros((d, -(-len(x) // 64) * 64), np.int64)
    padded[:, : len(x)] = shifted.T
    planes = np.concatenate([np.packbits((padded >> b & 1).astype(np.uint8), axis=1).view(np.uint64) for b in range(bits)])
    total = np.zeros((d, d), object)
    for k, plane in enumerate(planes):
        ones = np.bitwise_count(planes[: (k // d + 1) * d] & plane).sum(axis=1, dtype=np.int64).reshape(-1, d)
        # planes of lower places count twice, as (a, b) and as (b, a)
        row = sum((int(1) << k // d + b) * ones[b].astype(object) for b in range(k // d)) if k >= d else np.zeros(d, object)
        total[k % d] += row
        total[:, k % d] += row
        total[k % d] += (int(1) << 2 * (k // d)) * ones[k // d].astype(object)
    low, sums = low.astype(object), shifted.sum(axis=0).astype(object)
    return total + np.outer(low, sums) + np.outer(sums, low) + len(x) * np.outer(low, low)


@dataclass
class Whitening:
    """Components fitted to ``n`` vectors with the per-dimension ``sums``; ``axes`` has one scaled eigenvector per column."""

    n: int
    sums: list[int]
    axes: np.ndarray
    explained: np.ndarray
    identity_error: float


def fit_whitening(rows: DataFrame, length: int, components: int, scale: int) -> Whitening | None:
    """Fit to the ``vector`` column of all rows; None without a usable vector.

    Each task adds up its rows and Spark adds up the tasks. The driver gets one
    number for each pair of dimensions.
    """

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums, products = 0, np.zeros(length, object), np.zeros((length, length), object)
        for _, x in whole_numbers(batches, length, scale):
            n += len(x)
            sums += x.sum(axis=0)
            for at in range(0, len(x), _ROWS):
                products += cross_products(x[at : at + _ROWS])
        if n:
            i, j = np.triu_indices(length)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.concatenate((i, np.arange(length), [-1])), pa.int32()),
                pa.array(np.concatenate((j, np.full(length, -1), [-1])), pa.int32()),
                pa.array([*products[i, j], *sums, n], pa.decimal128(38, 0)),
            ], ["i", "j", "total"])

    totals = rows.select("vector").mapInArrow(add_up, "i int, j int, total decimal(38,0)") if length else None
    found = {(r.i, r.j): int(r.total) for r in totals.groupBy("i", "j").agg(F.sum("total").alias("total")).collect()} if length else {}
    if not found:
        return None
    n, sums = found[-1, -1], [found[i, -1] for i in range(length)]
    covariance = np.array([[(n * found[min(i, j), max(i, j)] - sums[i] * sums[j]) / (n * n) for j in range(length)] for i in range(length)])
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1][:components], vectors[:, ::-1][:, :components]
    trace = np.trace(covariance)
    varies = values > trace * length * np.finfo(float).eps
    values, vectors = values[varies], vectors[:, varies]
    axes = vectors / np.sqrt(values)
    error = np.abs(axes.T @ covariance @ axes - np.eye(len(values))).max(initial=0)
    return Whitening(n, sums, axes, values / trace if trace else values, float(error))


def whiten(rows: DataFrame, components: int = 8, scale: int = 1024, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Project every vector on the leading principal components, each scaled to variance 1.

    Entries count as floor(scale * entry). Vectors that are null, have another
    length than most vectors, or hold a null, non-finite or huge entry (2^27
    or more after scaling) are left out. Repeated rows each count, and a
    missing id stays null. Components without any variance are left out, so
    vectors that are all equal give no rows, as does an empty table.

    Returns id, component (from 1, by falling variance), n (vectors used),
    deviation (the exact squared distance from the mean, times n * n),
    whitened, explained (the component's share of all variance) and
    identity_error (the largest entry by which the covariance of the whitened
    values differs from the identity).
    """
    rows = rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
    length = usual_length(rows, "vector")
    fit = fit_whitening(rows, length, components, scale)
    if fit is None or not fit.axes.size:
        return rows.sparkSession.createDataFrame([], WHITENED)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k, sums = fit.axes.shape[1], np.array(fit.sums, object)
        for part, x in whole_numbers(batches, length, scale):
            widest = max(fit.n * int(np.abs(x).max()) + max(map(abs, fit.sums)), 1)
            exact = np.int64 if length * widest * widest < 1 << 63 else object
            off = fit.n * x.astype(exact) - sums.astype(exact)
            squares = (off * off).sum(axis=1)
            squares = pa.array(squares).cast(pa.decimal128(38, 0)) if exact is np.int64 else pa.array(list(squares), pa.decimal128(38, 0))
            place = np.repeat(np.arange(len(x)), k)
            yield pa.RecordBatch.from_arrays([
                part.column("id").take(pa.array(place)),
                pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(place), fit.n)),
                squares.take(pa.array(place)),
                pa.array(((off / fit.n).astype(np.float64) @ fit.axes).ravel()),
                pa.array(np.tile(fit.explained, len(x))),
                pa.array(np.full(len(place), fit.identity_error)),
            ], ["id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(project, WHITENED)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight leading whitened components of every embedding of the corpus.

    ``deviation`` is null where it exceeds 64 bits.
    """
    return whiten(read_corpus_table(spark, data_dir, "embeddings")).select(
        F.col("id").alias("vec_id"), "component", "n", F.expr("try_cast(deviation AS long)").alias("deviation"),
        "whitened", "explained", "identity_error")
