"""Text readers and writers: round trips on files the tests write."""

import glob
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from zonestats.operators.cleaning import subtract_rows
from zonestats.sources import sinks, text
from zonestats.sources.tables import read_table
from zonestats.sources.views import sql_over_views


def test_observation_csv_round_trip(spark, small_dir, tmp_path):
    obs = read_table(spark, small_dir, "price_observations")
    path = str(tmp_path / "obs.csv")
    sinks.write_csv(obs, path, single_file=False)
    back = text.read_observation_csv(spark, path)
    assert back.schema == obs.schema
    # CSV text cannot tell an empty field from a missing one: both read as NULL.
    want = obs.select(*[
        F.when(F.col(f.name) != "", F.col(f.name)).alias(f.name) if f.dataType.simpleString() == "string"
        else F.col(f.name) for f in obs.schema.fields
    ])
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0


def test_income_lines_by_position(spark):
    lines = spark.createDataFrame([
        ("STATEFIPS,STATE,ZIPCODE,AGI_STUB,N1,MARS1,MARS2,MARS4,PREP,N2,NUMDEP,A00100",),
        ("6,CA,501,1,10.0,0,0,0,0,0,0,250.5",), ("6,CA,501,1,10.0,0,0,0,0,0,0,250.5",),
        ("6,CA,x,2,,0,0,0,0,0,0,NaN",),
        ("STATEFIPS,STATE,ZIPCODE,AGI_STUB,N1,MARS1,MARS2,MARS4,PREP,N2,NUMDEP,A00100",),
    ], "value string")
    rows = [tuple(r) for r in text.income_from_lines(lines).collect()]
    assert rows == [("CA", "00501", 10.0, 250.5), ("CA", "00501", 10.0, 250.5), ("CA", None, None, None)]


def test_zone_value_file_last_line_wins(spark, tmp_path):
    p = tmp_path / "values.csv"
    p.write_text("zipcode,value\n92101,1\n92102, 71.5\n92101,2\n92103,n/a\n92104,1e2\n")
    from zonestats.operators.maps import final_zone_values

    got = {r.zipcode: (r.line_no, r.value) for r in final_zone_values(text.read_zone_value_file(spark, str(p))).collect()}
    assert got == {"92101": (4, 2.0), "92102": (3, 71.5), "92103": (5, None), "92104": (6, 100.0)}


def test_subtract_rows_removes_every_copy(spark):
    df = spark.createDataFrame([("h",), ("h",), ("a",), ("a",), (None,)], "v string")
    other = spark.createDataFrame([("h",), (None,)], "v string")
    assert sorted(r.v for r in subtract_rows(df, other).collect()) == ["a", "a"]


def test_sql_over_views_binds_parameters(spark):
    df = spark.createDataFrame([("bread ", 1), ("bread", 2)], "bundle string, n int")
    out = sql_over_views(spark, "SELECT n FROM {t} WHERE bundle = :b", {"t": df}, {"b": "bread "})
    assert [r.n for r in out.collect()] == [1]


def test_header_schema(spark, tmp_path):
    p = tmp_path / "z.csv"
    p.write_text("zipcode,community\n92101,A\n")
    schema = text.header_schema(spark, str(p))
    assert [f.name for f in schema.fields] == ["zipcode", "community"]
    df = text.scan_csv(spark, str(p), schema)
    assert df.where(F.col("zipcode") == "92101").count() == 1
    assert os.path.exists(str(p))


def test_grouped_points_read_back(spark, small_dir):
    from zonestats.plans import analysis
    from zonestats.plans.study import Study

    grouped = analysis.panel_grouped_by_bundle(spark, small_dir)
    back = analysis.bundle_points(grouped).select("zipcode", "bundle", "weighted_agi", "food_metric")
    panel = Study(spark, small_dir).panel
    assert back.exceptAll(panel).count() == 0 and panel.exceptAll(back).count() == 0


def test_sorted_files_follow_each_other(spark, tmp_path):
    path = str(tmp_path / "sorted")
    rows = spark.range(20_000).selectExpr("concat('b', id % 7) AS bundle", "(id * 7919) % 20000 AS n")
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        sinks.write_sorted(rows, path, "bundle", "n")
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    files = [pq.read_table(f).to_pylist() for f in sorted(glob.glob(f"{path}/part-*"))]
    in_order = [(r["bundle"], r["n"]) for rows in files for r in rows]
    assert in_order == sorted(in_order) and len(in_order) == 20_000
    assert len(files) > 4 and sum(any(r["bundle"] == "b3" for r in rows) for rows in files) <= 3
