"""Write-once outputs: replayed and unfinished attempts."""

import os

from zonestats.sources import versioned


def test_readers_take_one_finished_attempt(spark, tmp_path):
    root = str(tmp_path / "parts")
    df = spark.createDataFrame([(1,), (2,)], "x int")
    versioned.write_batch_part(df, root, 0)
    versioned.write_batch_part(df, root, 0)  # a replayed batch writes again
    versioned.write_batch_part(spark.createDataFrame([(3,)], "x int"), root, 1)
    unfinished = versioned.new_attempt(root, "batch=000000000002")
    spark.createDataFrame([(9,)], "x int").write.parquet(unfinished)
    os.remove(os.path.join(unfinished, "_SUCCESS"))  # made up: a write cut off before its marker
    got = sorted(r.x for r in versioned.read_batches(spark, root, df.schema).collect())
    assert got == [1, 2, 3]


def test_latest_finished_version(spark, tmp_path):
    root = str(tmp_path / "table")
    assert versioned.read_latest(spark, root, "x int").count() == 0
    versioned.write_version(spark.createDataFrame([(1,)], "x int"), root, 1)
    versioned.write_version(spark.createDataFrame([(2,)], "x int"), root, 2)
    late = versioned.new_attempt(root, "v=000000000003")
    spark.createDataFrame([(3,)], "x int").write.parquet(late)
    os.remove(os.path.join(late, "_SUCCESS"))
    assert [r.x for r in versioned.read_latest(spark, root, "x int").collect()] == [2]
