"""Jobs that lose nothing: old files, close timestamps, interrupted merges, empty texts and constant values."""

import glob
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zonestats.operators.correlation import grouped_pearson, grouped_regression, grouped_spearman
from zonestats.plans.incremental import PanelStore
from zonestats.session import new_work_dir
from zonestats.sources import sinks, versioned
from zonestats.sources.tables import read_table
from zonestats.streaming import jobs


def test_old_files_and_rows_a_microsecond_apart_survive(spark, small_dir):
    root = new_work_dir(spark, "t_old_files")
    one = read_table(spark, small_dir, "price_observations").limit(1)
    close = one.unionByName(one.withColumn("observed_at", F.col("observed_at") + F.expr("INTERVAL 1 MICROSECOND")))
    out = None
    for turn, age_days in enumerate((0, 30)):  # the later file has the older date
        rows = close.withColumn("observation_id", F.lit(turn).cast("long"))
        rows.coalesce(1).write.parquet(f"{root}/source/{turn}")
        local = root.removeprefix("file:")
        for path in glob.glob(f"{local}/source/{turn}/*.parquet"):
            when = os.path.getmtime(path) - age_days * 86400
            os.utime(path, (when, when))
        out = jobs.observations_stream_dedupe(spark, f"{root}/source", f"{root}/out", f"{root}/checkpoint")
    assert out.groupBy("observation_id").count().orderBy("observation_id").collect() == [(0, 2), (1, 2)]


def test_first_receipts_stream_uses_no_function_per_id(spark, small_dir, monkeypatch):
    root = new_work_dir(spark, "t_receipts")
    one = read_table(spark, small_dir, "price_observations").limit(1).drop("observation_id", "received_at", "place_name")
    # made-up deliveries: (id, hour of receipt, place) in two files; copies, a later re-send and ties across files
    turns = [[(1, 0, "a"), (1, 0, "a"), (2, 1, None)], [(1, 0, "a"), (1, 0, "b"), (1, 3, "a"), (2, 1, None), (2, 1, ""), (3, 3, "c"), (3, 2, "d")]]
    monkeypatch.setattr("pyspark.sql.GroupedData.applyInPandasWithState", None)
    out = None
    for turn, rows in enumerate(turns):
        df = spark.createDataFrame(rows, "observation_id long, hour int, place_name string")
        df = df.withColumn("received_at", F.make_timestamp(F.lit(2015), F.lit(3), F.lit(1), "hour", F.lit(0), F.lit(0))).drop("hour")
        df.crossJoin(one).coalesce(1).write.parquet(f"{root}/source/{turn}")
        out = jobs.observations_stream_dedupe(spark, f"{root}/source", f"{root}/out", f"{root}/checkpoint")
    got = {(r.observation_id, r.received_at.hour, r.place_name) for r in out.collect()}
    assert got == {(1, 0, "a"), (1, 0, "b"), (2, 1, None), (2, 1, ""), (3, 2, "d")}
    assert out.count() == len(got)


def test_merge_recovers_when_publishing_was_interrupted(spark, small_dir, monkeypatch):
    records = read_table(spark, small_dir, "price_observations")
    store = PanelStore(spark, new_work_dir(spark, "t_recover"), small_dir)
    with monkeypatch.context() as m:
        m.setattr(versioned, "write_version", lambda *a: (_ for _ in ()).throw(OSError("stopped")))
        with pytest.raises(OSError):
            store.merge(records, "all")
    assert store.panel().count() == 0
    assert not store.merge(records, "all")
    whole = PanelStore(spark, new_work_dir(spark, "t_whole"), small_dir)
    whole.merge(records, "all")
    assert store.panel().count() == whole.panel().count() > 0


def test_empty_text_survives_csv(spark):
    schema = T.StructType([T.StructField("bundle", T.StringType()), T.StructField("n", T.LongType())])
    rows = [("", 1), (None, 2), ('""', 3), (" a ", 4)]
    path = new_work_dir(spark, "t_csv")
    sinks.write_csv(spark.createDataFrame(rows, schema), path)
    assert sorted(map(tuple, sinks.read_csv(spark, path, schema).collect()), key=lambda r: r[1]) == rows


def test_rounding_noise_is_no_variance(spark):
    level = [0.1 + 0.2, 0.3, 0.3, 0.30000000000000004, 0.3]
    df = spark.createDataFrame([("b", float(k), y) for k, y in enumerate(level)], "g string, x double, y double")
    assert grouped_pearson(df, ["g"], "x", "y").first().r is None
    assert grouped_spearman(df, ["g"], "x", "y").first().rho is None
    assert grouped_regression(df, ["g"], "x", "y").first().r2 is None
