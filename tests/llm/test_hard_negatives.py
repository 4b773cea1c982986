import itertools
import math

import numpy as np
from pyspark.sql import functions as F

from zonestats.llm import hard_negatives
from zonestats.llm.hard_negatives import curve_position, mine_hard_negatives, score_range

SCHEMA = "vec_id long, label int, embedding array<float>, anchor string, place int"


def brute_force(rows, is_anchor, scale=256):
    x = {i: (label, [math.floor(scale * float(np.float32(v))) for v in vector]) for i, label, vector in rows}
    score = lambda a, b: sum(p * q for p, q in zip(x[a][1], x[b][1], strict=True))
    out = []
    for a in filter(is_anchor, x):
        ranked = sorted((-score(a, b), b) for b in x if b != a)
        for p, positive in [(-s, b) for s, b in ranked if x[b][0] == x[a][0]][:5]:
            window = [(-s, b) for s, b in ranked if x[b][0] != x[a][0] and 50 * p <= -100 * s <= 95 * p][:3]
            out += [(a, positive, k + 1, b, p, s) for k, (s, b) in enumerate(window)]
    return sorted(out)


def test_curve_visits_neighbours():
    cells = np.array(list(itertools.product(range(8), repeat=3)))
    place = curve_position(cells, 3)
    assert sorted(place) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(place)], axis=0)).sum(axis=1) == 1).all()


def test_score_ranges_hold():
    rng = np.random.default_rng(2)
    x, y = rng.integers(-90, 90, (40, 7)), rng.integers(-90, 90, (60, 7))
    least, most = score_range(x, y.min(axis=0)[None], y.max(axis=0)[None])
    assert (least <= x @ y.T).all() and (x @ y.T <= most).all()


def test_matches_brute_force(spark, monkeypatch):
    """Made-up vectors around ten centres, with equal ones, in blocks small enough that most are not read."""
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 16)
    monkeypatch.setattr(hard_negatives, "GROUP_ROWS", 20)
    monkeypatch.setattr(hard_negatives, "SHEET_BLOCKS", 9)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(10, 12))
    rows = [(k * 2 - 400, int(rng.integers(4)), (centres[k % 10] + rng.normal(size=12)).tolist()) for k in range(600)]
    rows += [(5000 + k, int(k % 3), centres[0].tolist()) for k in range(60)]
    odd = [(None, 1, [1.0] * 12), (1, None, [1.0] * 12), (2, 1, None), (4, 1, [1.0] * 11), (5, 1, [math.nan] * 12), (7, 1, [1.0] * 11 + [None]), (8, 2, [])]
    table = spark.createDataFrame([(*r, "x", 1) for r in [*rows, *odd, *rows[:5]]], SCHEMA).repartition(7)
    got = mine_hard_negatives(table, F.col("vec_id") % 9 == 0)
    want = brute_force(rows, lambda i: i % 9 == 0)
    assert sorted(map(tuple, got.collect())) == want
    assert len(want) > 500


def test_few_rows_and_large_entries(spark):
    mine = lambda rows: sorted(map(tuple, mine_hard_negatives(spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA), F.lit(True)).collect()))
    assert mine([]) == [] and mine([(1, 1, [0.5, 0.5])]) == []
    rows = [(1, 1, [4e5, 1.0]), (2, 1, [5e5, 1.0]), (3, 2, [3e5, 2.0]), (4, 2, [-3e5, 2.0]), (5, 3, [0.0, 0.0]), (6, 3, [0.0, 1.0])]
    assert mine(rows) == brute_force(rows, lambda i: True)
