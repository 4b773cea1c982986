"""Session-level helpers: shared work folders and size-checked broadcasts."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Largest row count of a dimension that is broadcast to every task. Beyond
#: it the join is left to a shuffle join (with adaptive skew handling).
BROADCAST_MAX_ROWS = 2_000_000


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or write intermediate tables put them under this
    folder so they survive the loss of any executor.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a folder shared by the cluster"
            )
        # A single-machine session has no other executors, so a local folder
        # is shared by all of them.
        path = tempfile.mkdtemp(prefix="zonestats-")
        spark.sparkContext.setCheckpointDir(path)
        path = spark.sparkContext.getCheckpointDir() or path
    return path


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared folder for one run of a job."""
    return os.path.join(shared_dir(spark), "zonestats", f"{name}-{uuid.uuid4().hex}")


def has_at_most(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (counts at most max_rows + 1)."""
    return df.limit(max_rows + 1).count() <= max_rows


def computed_once(df: DataFrame) -> DataFrame:
    """Store a derived table in the shared folder, so that all uses of it read that copy."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def materialized_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Store a small derived table and mark it for broadcast if it is small enough.

    The table is computed once and checkpointed to the shared folder (which
    also cuts its lineage), then counted from storage. With at most
    ``max_rows`` rows it is broadcast, so the large side of the join is never
    shuffled; otherwise the stored table is returned for a shuffle join.
    """
    stored = computed_once(df)
    n = stored.limit(max_rows + 1).count()
    return F.broadcast(stored) if n <= max_rows else stored
