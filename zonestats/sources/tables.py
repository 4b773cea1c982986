"""Reading the study inputs from a folder of Parquet tables.

A data folder holds one Parquet dataset per input, named ``<table>.parquet``.
Each is read with its declared schema, so Parquet column pruning and filter
pushdown apply and no type is guessed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from .schemas import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table with its declared schema."""
    schema = TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


class StudyTables:
    """Lazy accessors for the inputs of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def _t(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @property
    def observations(self) -> DataFrame:
        return self._t("price_observations")

    @property
    def taxonomy(self) -> DataFrame:
        return self._t("food_taxonomy")

    @property
    def income(self) -> DataFrame:
        return self._t("income_by_zip")

    @property
    def study_zones(self) -> DataFrame:
        return self._t("study_zones")

    @property
    def centroids(self) -> DataFrame:
        return self._t("zone_centroids")

    @property
    def boundary_meta_lines(self) -> DataFrame:
        return self._t("boundary_meta_lines")

    @property
    def boundary_coord_lines(self) -> DataFrame:
        return self._t("boundary_coord_lines")

    @property
    def zone_values(self) -> DataFrame:
        return self._t("zone_values")
