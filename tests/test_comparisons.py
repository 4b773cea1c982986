"""Store kinds, distances and like-product levels of made-up rows."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from zonestats.plans.comparisons import distance_km, like_product_levels, like_product_price_index, store_type, zone_price_level_by_store_type

NAMES = {
    "Deli Market": "market", "Kim's  FARM \t Stand #2": "farm stand", "Supermarket": "other", "Lola Co-op": "co-op", "Mart1": "other",
    "market": "market", "Foods, Inc": "foods", "": "unknown", "  ": "unknown", None: "unknown", "Delié": "other", "Deli\nX": "deli",
}


def test_store_types(spark):
    rows = spark.createDataFrame([(n, t) for n, t in NAMES.items()], "name string, want string").withColumn("got", store_type(F.col("name")))
    assert [tuple(r) for r in rows.where("got <> want").collect()] == []


def test_distance(spark):
    one = spark.range(1).select(distance_km(*map(F.lit, (32.7, -117.1, 33.7, -117.1))).alias("d"), distance_km(*map(F.lit, (0.0, 0.0, 0.0, 180.0))).alias("half")).first()
    assert one.d == pytest.approx(111.195, abs=0.01) and one.half == pytest.approx(20015.1, abs=0.1)


def test_like_product_levels_match_a_full_fit(spark):
    """Two groups of zips without a common item, and a zip whose items nobody else has."""
    rng = random.Random(6)
    rows = []
    for _ in range(400):
        side = rng.randint(0, 1)
        rows.append(("b", f"{side}-{rng.randint(0, 11)}", rng.choice("gx"), f"9{side}{rng.randint(0, 5)}", math.exp(rng.gauss(0, 1))))
    rows += [("b", "own", "g", "999", 3.0), ("b", "own", "g", "999", 5.0), ("c", "1-1", "g", "910", 2.0)]
    schema = "bundle string, spec_uuid string, normalized_size_units string, zipcode string, price double"
    got = {(r.bundle, r.zipcode): r for r in like_product_levels(spark.createDataFrame(rows, schema)).collect()}

    own = [r for r in rows if r[0] == "b"]
    items, zips = sorted({r[1:3] for r in own}), sorted({r[3] for r in own})
    x = np.zeros((len(own), len(items) + len(zips)))
    for k, r in enumerate(own):
        x[k, items.index(r[1:3])] = x[k, len(items) + zips.index(r[3])] = 1
    effect = np.linalg.lstsq(x, np.log([r[4] for r in own]), rcond=None)[0][len(items):]
    for side in ("90", "91", "99"):
        group = [z for z in zips if z.startswith(side)]
        n = {z: sum(r[3] == z for r in own) for z in group}
        mean = sum(n[z] * effect[zips.index(z)] for z in group) / sum(n.values())
        for z in group:
            assert (got["b", z].n_rows, got["b", z].group_zip) == (n[z], group[0])
            assert got["b", z].price_level == pytest.approx(math.exp(effect[zips.index(z)] - mean))
    assert got["b", "999"].price_level == got["c", "910"].price_level == 1.0
    assert len(got) == len(zips) + 1
    changed = [(*r[:4], r[4] * (7 if r[1] == "1-3" else 1)) for r in rows]
    for r in like_product_levels(spark.createDataFrame(changed, schema)).collect():
        assert r.price_level == pytest.approx(got[r.bundle, r.zipcode].price_level)
    assert like_product_levels(spark.createDataFrame([], schema)).count() == 0


def test_like_product_index_covers_all_rows(spark, mid_dir):
    total = like_product_price_index(spark, mid_dir).agg({"n_rows": "sum"}).first()[0]
    assert 0 < total <= zone_price_level_by_store_type(spark, mid_dir).agg({"n_rows": "sum"}).first()[0]
