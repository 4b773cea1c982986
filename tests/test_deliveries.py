"""Headed text files read by column name, withdrawn rows, and SQL over named tables. All records are made up."""

import datetime
from pyspark.sql import types as T

from zonestats.operators.cleaning import subtract_rows
from zonestats.sources.views import sql_over_views

SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType()), T.StructField("price", T.DoubleType()), T.StructField("extra", T.StringType())])


def write(folder, **files):
    folder.mkdir(parents=True, exist_ok=True)
    for name, text in files.items():
        (folder / f"{name}.csv").write_bytes(text.encode())
    return str(folder)


def test_subtracted_rows_go_with_all_copies(spark):
    schema = "a int, `b c` string, fingerprint double"
    rows = [(1, "x", 0.5), (1, "x", 0.5), (1, None, None), (None, None, None), (2, "y", 0.0), (2, "y", 0.0), (2, "Y", 0.0)]
    df = spark.createDataFrame(rows, schema)
    gone = spark.createDataFrame([(-0.0, "y", 2), (None, None, None), (0.5, "x", 1), (0.5, "x", 1)], "fingerprint double, `b c` string, a int")
    left = [(1, None, None), (2, "Y", 0.0)]
    assert sorted(map(tuple, subtract_rows(df, gone).collect())) == left
    assert sorted(map(tuple, subtract_rows(subtract_rows(df, gone), gone).collect())) == left
    assert subtract_rows(df, gone.limit(0)).count() == len(rows)
    assert subtract_rows(df, df).count() == 0


def test_statement_leaves_views_alone(spark):
    spark.range(3).createOrReplaceTempView("t")
    before = {t.name for t in spark.catalog.listTables()}
    out = sql_over_views(spark, "SELECT count(*) AS n FROM {t} JOIN {u} USING (id) WHERE id < :most", {"t": spark.range(10), "u": spark.range(8)}, {"most": 6})
    assert out.first().n == 6
    assert spark.table("t").count() == 3 and {t.name for t in spark.catalog.listTables()} == before
    spark.catalog.dropTempView("t")
