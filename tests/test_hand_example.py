"""A hand-computed panel and correlation over small tables built by the test.

Made-up rows: four listed zips (one without a centroid), observations that
exercise every drop rule, a product listed twice, and an out-of-state income
row. Expected values were worked out by hand.
"""

import os
from decimal import Decimal

import pytest

from zonestats.plans import core
from zonestats.plans.study import Study
from zonestats.sources.schemas import TABLE_SCHEMAS

INCOME = [  # (state, zipcode, n1, a00100)
    ("CA", 92101, 10.0, 100.0), ("CA", 92101, 30.0, 300.0), ("CA", 92102, 20.0, 400.0),
    ("CA", 92102, 20.0, 600.0), ("CA", 92103, 50.0, 1000.0), ("CA", 92104, 10.0, 700.0),
    ("CA", 90001, 10.0, 999.0), ("NV", 92101, 10.0, 5.0),
]
ZONES = ["92101", "92102", "92103", " 92104", "92199"]
CENTROIDS = [("92101", "32.7185", "-117.1593"), ("92102", "32.7012", "-117.1219"),
             ("92103", "32.7466", "-117.1636"), ("92104", "32.7454", "-117.1572")]
TAXONOMY = [("u1", "vegetables"), ("u2", "vegetables"), ("u3", "meat"), ("u4", "dairy"), ("u5", "unused")]
OBS = [  # (loc_lat, loc_long, price, unit, uuid)
    ("32.7211", "-117.1655", "1.0", "g", "u1"),
    ("32.7288", "-117.1601", "3.0", "g", "u2"),
    ("32.7899", "-117.1250", "4.0", "g", "u1"),
    ("32.7533", "-117.1644", "8.0", "g", "u2"),
    ("32.7533", "-117.1644", "7.0", "each", "u1"),
    ("32.7211", "-117.1655", "6.0", "g", "u3"),
    ("32.7050", "-117.1210", "4.0", "g", "u3"),
    ("32.7533", "-117.1644", "2.0", "g", "u3"),
    ("32.7211", "-117.1655", "5.0", "ml", "u4"),
    ("32.7185", "-117.1593", "9.0", "g", "u1"),
    (None, "-117.1655", "9.0", "g", "u1"),
    ("32.7211", "-117.1655", "g", "u1", None),
    ("32.7211", "-117.1655", "9.0", "g", "u9"),
    ("32.7211", "-117.1655", None, "g", "u1"),
    ("32.7211", "-117.1655", "9.0", None, "u1"),
]


@pytest.fixture(scope="module")
def hand_dir(spark, tmp_path_factory):
    import datetime

    d = str(tmp_path_factory.mktemp("hand"))
    t0 = datetime.datetime(2015, 3, 1)

    def write(name, rows):
        spark.createDataFrame(rows, TABLE_SCHEMAS[name]).write.parquet(os.path.join(d, f"{name}.parquet"))

    write("income_by_zip", [(6, s, z, 1, n, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, a, 0.0, 0.0, 0.0, 0.0)
                            for s, z, n, a in INCOME])
    write("study_zones", [(z, "c") for z in ZONES])
    write("zone_centroids", [(z, "c", "CA", Decimal(a), Decimal(b)) for z, a, b in CENTROIDS])
    write("food_taxonomy", [(u, u, b, b, "x") for u, b in TAXONOMY])
    write("price_observations", [
        (i, t0, t0, a, b, "place", "1", "g", p, u, k, "product") for i, (a, b, p, u, k) in enumerate(OBS)
    ])
    return d


def test_row_counts(spark, hand_dir):
    s = Study(spark, hand_dir)
    assert s.clean.count() == 13
    assert s.zoned.count() == 11
    assert s.indexed.count() == 9


def test_panel(spark, hand_dir):
    rows = {(r.zipcode, r.bundle): (r.weighted_agi, r.food_metric)
            for r in Study(spark, hand_dir).panel.collect()}
    expected = {
        ("92101", "vegetables"): (250.0, 0.5), ("92101", "meat"): (250.0, 1.5),
        ("92101", "dairy"): (250.0, 1.0), ("92102", "vegetables"): (500.0, 1.0),
        ("92102", "meat"): (500.0, 1.0), ("92103", "vegetables"): (1000.0, 1.5),
        ("92103", "meat"): (1000.0, 0.5),
    }
    assert rows.keys() == expected.keys()
    for k, (w, f) in expected.items():
        assert rows[k][0] == pytest.approx(w) and rows[k][1] == pytest.approx(f)


def test_coefficients(spark, hand_dir):
    got = {r.bundle: (r.n_zones, r.r) for r in core.bundle_income_correlation(spark, hand_dir).collect()}
    assert got["vegetables"][0] == 3 and got["vegetables"][1] == pytest.approx(0.981981, abs=1e-6)
    assert got["meat"][0] == 3 and got["meat"][1] == pytest.approx(-0.981981, abs=1e-6)
    assert got["dairy"] == (1, None)
