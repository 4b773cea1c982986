"""Writing result tables and files.

Text results keep every character of their fields: Spark's CSV writer trims
surrounding spaces by default, which would merge bundle variants such as
``'bread '`` and ``'bread'``, so trimming is switched off both ways.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Stands for a quoted empty text while a file is read, which Spark would else take for NULL.
_EMPTY_TEXT = "\ue000empty\ue000"

_CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "escape": '"',
    "multiLine": "true",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def write_csv(df: DataFrame, path: str, single_file: bool = True) -> None:
    """Write a headed CSV file (one part file when ``single_file``).

    ``single_file`` is meant for small result tables such as one line per
    bundle; large tables should be written in parallel.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("errorifexists").options(**_CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read back a CSV file written by :func:`write_csv` with a declared schema."""
    rows = spark.read.schema(schema).options(**_CSV_OPTIONS | {"emptyValue": _EMPTY_TEXT, "mode": "PERMISSIVE"}).csv(path)
    texts = [f.name for f in schema.fields if f.dataType == T.StringType()]
    return rows.withColumns({c: F.when(F.col(c) == _EMPTY_TEXT, "").otherwise(F.col(c)) for c in texts})


def write_parquet(df: DataFrame, path: str) -> None:
    """Write a table as Parquet; the path must not exist yet."""
    df.write.mode("errorifexists").parquet(path)


def write_sorted(df: DataFrame, path: str, *keys: str) -> None:
    """Write a table as Parquet files that follow each other in the order of ``keys``.

    Each file holds one range of the keys, sorted, so a filter on them reads
    few files and few parts of these.
    """
    write_parquet(df.repartitionByRange(*keys).sortWithinPartitions(*keys), path)


def write_and_reload(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and return the stored table."""
    write_parquet(df, path)
    return spark.read.schema(df.schema).parquet(path)
