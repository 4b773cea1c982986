"""Incremental upkeep of the stored clean table and panel.

The store keeps, per load of observation records, the clean rows and the
per (zip, bundle, unit) counts and price sums. Those sums merge by
addition, so after a new load the panel is recomputed from all stored sums
(a small table) instead of from every observation, and equals a full
rebuild. Each load is written once, as an attempt under its own name, and
then marked complete with a marker naming that attempt; a load that is
merged again is a no-op, and one interrupted before its marker is written
again as a new attempt, the unfinished one being ignored. Nothing stored is
overwritten or deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import pricing
from ..sources import versioned
from ..streaming.jobs import CLEAN_SCHEMA, PANEL_SCHEMA
from .study import Study

SUMS_SCHEMA = T.StructType([
    T.StructField("zipcode", T.StringType()), T.StructField("bundle", T.StringType()),
    T.StructField("normalized_size_units", T.StringType()),
    T.StructField("n", T.LongType()), T.StructField("s", T.DoubleType()),
])


class PanelStore:
    """Stored clean observations, mergeable panel sums and the panel itself."""

    def __init__(self, spark: SparkSession, root: str, data_dir: str):
        self.spark = spark
        self.root = root
        self.data_dir = data_dir

    def _markers(self) -> dict[str, str]:
        """Completed loads and the attempt each one is stored under."""
        out = {}
        for name in versioned.list_names(self.spark, f"{self.root}/loads"):
            if name.endswith(".done"):
                load, attempt = name[: -len(".done")].rsplit(".", 1)
                out.setdefault(load, attempt)
        return out

    def merge(self, records: DataFrame, load: str) -> bool:
        """Add one load of raw records; returns False when it was merged before.

        If an earlier call stopped after storing a load and before publishing
        the panel, the next call publishes it, also for a repeated load.
        """
        if load in self._markers():
            if not versioned.has_version(self.spark, f"{self.root}/panel", len(self._markers())):
                self._publish_panel(Study(self.spark, self.data_dir, observations=records))
            return False
        attempt = uuid.uuid4().hex
        s = Study(self.spark, self.data_dir, observations=records)
        versioned.write_attempt(s.clean, f"{self.root}/clean", f"load={load}", attempt)
        versioned.write_attempt(s.zone_unit_sums(), f"{self.root}/sums", f"load={load}", attempt)
        versioned.mark_done(self.spark, f"{self.root}/loads/{load}.{attempt}.done")
        self._publish_panel(s)
        return True

    def _paths(self, table: str) -> list[str]:
        return [versioned.new_attempt(f"{self.root}/{table}", f"load={load}", attempt)
                for load, attempt in sorted(self._markers().items())]

    def _publish_panel(self, s: Study) -> None:
        sums = self.spark.read.schema(SUMS_SCHEMA).parquet(*self._paths("sums"))
        total = sums.groupBy("zipcode", "bundle", "normalized_size_units").agg(
            F.sum("n").alias("n"), F.sum("s").alias("s")
        )
        panel = s.panel_of(pricing.zone_level_from_sums(total))
        versioned.write_version(panel, f"{self.root}/panel", len(self._markers()))

    def clean_table(self) -> DataFrame:
        return self.spark.read.schema(CLEAN_SCHEMA).parquet(*self._paths("clean"))

    def panel(self) -> DataFrame:
        return versioned.read_latest(self.spark, f"{self.root}/panel", PANEL_SCHEMA)
