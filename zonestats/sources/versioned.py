"""Write-once outputs of streaming micro-batches and incremental loads.

Outputs are never overwritten or deleted. Each write goes to a fresh
attempt folder, ``<root>/<name>/attempt=<unique id>``; Spark marks a finished
write with ``_SUCCESS``. A crash can leave an unfinished attempt, which has
no marker and is ignored; a replayed batch simply writes another attempt
with the same content, and readers take one finished attempt per name.

* Whole-table results republished per batch are names ``v=<batch id>``;
  readers take the highest version with a finished attempt.
* Per-batch parts of an appended table are names ``batch=<batch id>``;
  readers take one finished attempt of every batch.

Listing the folders is metadata only.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

_VERSION = "v="
_BATCH = "batch="
_ATTEMPT = "attempt="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder (none when it does not exist)."""
    fs, p, _ = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(st.getPath().getName()) for st in fs.listStatus(p))


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return bool(fs.exists(p))


def new_attempt(root: str, name: str, attempt: str | None = None) -> str:
    """The attempt folder for output ``name`` under ``root`` (a fresh one by default)."""
    return f"{root}/{name}/{_ATTEMPT}{attempt or uuid.uuid4().hex}"


def write_attempt(df: DataFrame, root: str, name: str, attempt: str | None = None) -> str:
    """Write ``df`` once as a new attempt of ``name``; returns its folder."""
    path = new_attempt(root, name, attempt)
    df.write.mode("errorifexists").parquet(path)
    return path


def finished_attempt(spark: SparkSession, root: str, name: str) -> str | None:
    """One finished attempt folder of ``name`` (the first by name), if any."""
    for entry in list_names(spark, f"{root}/{name}"):
        if entry.startswith(_ATTEMPT) and path_exists(spark, f"{root}/{name}/{entry}/_SUCCESS"):
            return f"{root}/{name}/{entry}"
    return None


def write_version(df: DataFrame, root: str, version: int) -> str:
    """Write ``df`` as version ``version`` of the table at ``root``."""
    return write_attempt(df, root, f"{_VERSION}{version:012d}")


def latest_version_path(spark: SparkSession, root: str) -> str | None:
    """Folder of the highest version with a finished attempt, or None."""
    versions = [n for n in list_names(spark, root) if n.startswith(_VERSION)]
    for name in sorted(versions, reverse=True):
        path = finished_attempt(spark, root, name)
        if path is not None:
            return path
    return None


def has_version(spark: SparkSession, root: str, version: int) -> bool:
    """Whether version ``version`` of the table at ``root`` has a finished attempt."""
    return finished_attempt(spark, root, f"{_VERSION}{version:012d}") is not None


def read_latest(spark: SparkSession, root: str, schema) -> DataFrame:
    """The newest finished version (an empty table before the first one)."""
    path = latest_version_path(spark, root)
    if path is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def write_batch_part(df: DataFrame, root: str, batch_id: int) -> str:
    """Write one micro-batch's part of an appended table."""
    return write_attempt(df, root, f"{_BATCH}{batch_id:012d}")


def read_batches(spark: SparkSession, root: str, schema, before: int | None = None) -> DataFrame:
    """All micro-batch parts of an appended table (or those ``before`` a batch), one finished attempt each."""
    names = [n for n in list_names(spark, root) if n.startswith(_BATCH)]
    if before is not None:
        names = [n for n in names if int(n.removeprefix(_BATCH)) < before]
    paths = [p for p in (finished_attempt(spark, root, n) for n in names) if p is not None]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def mark_done(spark: SparkSession, path: str) -> None:
    """Create an empty marker file; an existing marker is left as it is."""
    fs, p, _ = _fs(spark, path)
    if not fs.exists(p):
        fs.create(p, False).close()
