import math
from decimal import Decimal

import numpy as np
import pytest

from zonestats.llm.whitening import cross_products, whiten, whitened_embeddings

SCHEMA = "vec_id long, embedding array<float>, label int, n string, component int"


def rows_of(vectors):
    return [(k, None if v is None else [None if x is None else float(x) for x in v], 1, "x", 9) for k, v in enumerate(vectors)]


def test_products_of_wide_and_narrow_ranges():
    rng = np.random.default_rng(3)
    for width in (1, 2, 700, 1 << 26):
        x = rng.integers(-width, width, (131, 5))
        assert (cross_products(x) == x.astype(object).T @ x.astype(object)).all()


def test_matches_plain_covariance(spark):
    rng = np.random.default_rng(5)
    good = (rng.normal(size=(300, 6)) * [3, 2.5, 2, 1.5, 1, 0.5]).astype(np.float32)
    odd = [None, [], [1.0], [1, 2, 3, None, 5, 6], [1, 2, math.nan, 4, 5, 6], [1, 2, 3, 4, 5, math.inf], [1e30] * 6]
    rows = spark.createDataFrame(rows_of([*good, good[7], *odd]), SCHEMA).repartition(5)
    got = {(r.id, r.component): r for r in whiten(rows, components=4).collect()}
    assert len(got) == 301 * 4

    x = np.floor(1024 * np.vstack([good, good[7:8]]).astype(float)).astype(np.int64)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    want = (x - x.mean(axis=0)) @ vectors[:, ::-1] / np.sqrt(values[::-1])
    deviation = ((len(x) * x - x.sum(axis=0)) ** 2).sum(axis=1)
    for c in range(4):
        column = np.array([got[k, c + 1].whitened for k in range(301)])
        assert np.allclose(column, want[:, c] * np.sign(column[0] * want[0, c]), atol=1e-8)
        assert got[0, c + 1].explained == pytest.approx(values[::-1][c] / values.sum())
    assert [got[k, 1].deviation for k in range(301)] == list(map(Decimal, deviation.tolist()))
    assert {r.n for r in got.values()} == {301} and got[0, 1].identity_error < 1e-9


def test_tables_without_variance(spark):
    for vectors in ([], [None, []], [[1.0, 2.0]] * 3):
        assert whiten(spark.createDataFrame(rows_of(vectors), SCHEMA)).count() == 0


def test_corpus_embeddings(spark, small_dir):
    got = whitened_embeddings(spark, small_dir).toPandas()
    assert list(got) == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    assert len(got) == 8 * got.n[0] and got.identity_error.max() < 1e-4
    assert np.allclose(got.groupby("component").whitened.std(ddof=0), 1)
