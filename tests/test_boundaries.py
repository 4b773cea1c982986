"""Boundary files: parsing, shapes, map shading and point-in-polygon, on files the test writes."""

import math
import random

import pytest
from pyspark.sql import functions as F

from zonestats.operators import maps, polygons
from zonestats.sources import boundaries

COORDS = """\
1 -117.15 32.75
-117.2 32.7
-117.1 32.7
-117.1 32.8
-117.2 32.8
-117.2 32.7
END
-99999
-117.16 32.74
-117.14 32.74
-117.15 32.76
-117.16 32.74
END
2 -117.05 32.73

-117.1 32.7
-117.0 32.7
-117.05 32.8
-117.1 32.7
END
END
"""

NAMES = ['          0', '" "', '" "', '" "', '" "', '" "',
         '          1', '"06"', '"92101"', '"Z5"', '"5-Digit ZCTA"', '" "',
         '          2', '"06"', '"92102"', '"Z5"', '"5-Digit ZCTA"', '" "',
         '          3', '"06"', '"92103"', '"Z5"', '"5-Digit ZCTA"', '" "']


@pytest.fixture(scope="module")
def polys(spark, tmp_path_factory):
    d = tmp_path_factory.mktemp("zip5")
    (d / "zones.dat").write_text(COORDS)
    (d / "zonesa.dat").write_text("\n".join(NAMES) + "\n")
    coord = boundaries.read_line_files(spark, [str(d / "zones.dat")], ".dat")
    meta = boundaries.read_line_files(spark, [str(d / "zonesa.dat")], "a.dat")
    return boundaries.boundary_polygons(meta, coord).cache()


def test_parse(polys):
    rows = {r.polygon_id: r for r in polys.collect()}
    assert set(rows) == {"1", "2"}
    assert rows["1"].stem == "zones" and rows["1"].zipcode == "92101"
    assert len(rows["1"].outer) == 5 and len(rows["1"].holes) == 1 and len(rows["1"].holes[0]) == 4
    assert len(rows["2"].outer) == 4 and rows["2"].holes == []
    assert (rows["1"].outer[0].lon, rows["1"].outer[0].lat) == (-117.2, 32.7)


def test_shape_summary(polys):
    rows = {r.polygon_id: r for r in polygons.shape_summary(polys).collect()}
    assert rows["1"].area == pytest.approx(0.01 - 0.0002)
    assert rows["2"].area == pytest.approx(0.005)
    assert (rows["1"].n_vertices, rows["1"].n_holes) == (5, 1)
    assert (rows["2"].min_lon, rows["2"].max_lat) == (-117.1, 32.8)


def test_shading(spark, polys):
    lines = spark.createDataFrame(
        [(2, "92101", "7"), (3, "99999", "200"), (4, "92101", "50")], "line_no long, zipcode string, value string"
    )
    values = maps.final_zone_values(lines)
    m = values.agg(F.max("value")).scalar()
    got = {r.zipcode: (r.value, r.shade) for r in maps.shade_polygons(polys, values, m).collect()}
    assert got == {"92101": (50.0, 0.25), "92102": (0.0, 0.0)}


def _inside(ring, x, y):
    c = False
    for (ax, ay), (bx, by) in zip(ring, ring[1:] + ring[:1]):
        if (ay > y) != (by > y) and x < (bx - ax) * (y - ay) / (by - ay) + ax:
            c = not c
    return c


def test_point_in_polygon_brute_force(spark, polys):
    rng = random.Random(9)
    pts = [(i, f"{rng.uniform(32.65, 32.85):.5f}", f"{rng.uniform(-117.25, -116.95):.5f}") for i in range(3000)]
    pts += [(5000, None, "-117.15"), (5001, "x", "-117.15"), (5002, " 32.75 ", " -117.12 ")]
    obs = spark.createDataFrame(pts, "observation_id long, loc_lat string, loc_long string")
    got = {r.observation_id: r.zipcode for r in polygons.assign_polygon_zone(obs, polys).collect()}
    shapes = [(r.zipcode, [(p.lon, p.lat) for p in r.outer], [[(p.lon, p.lat) for p in h] for h in r.holes])
              for r in polys.collect()]
    for i, a, b in pts:
        try:
            y, x = float(a.strip()), float(b.strip())
        except (AttributeError, ValueError):
            assert got[i] is None
            continue
        hits = [z for z, outer, holes in shapes if _inside(outer, x, y) and not any(_inside(h, x, y) for h in holes)]
        assert got[i] == (min(hits) if hits else None), (a, b)
    assert not math.isnan(len(got))
