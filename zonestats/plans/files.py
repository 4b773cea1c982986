"""The whole study from its delivered text files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_work_dir
from ..sources import sinks
from ..sources.deliveries import BROKEN, read_headed_files
from ..sources.schemas import TABLE_SCHEMAS
from ..sources.tables import StudyTables
from ..sources.views import sql_over_views
from .analysis import bundle_points
from .core import COEFFICIENT_SCHEMA, bundle_coefficients
from .study import Study

#: Price level of each zip and bundle: the mean index, all units together.
LEVEL_STATEMENT = """
SELECT zipcode, bundle, avg(price_index) AS food_metric
FROM {indexed}
GROUP BY zipcode, bundle"""

#: The panel's points, one row per bundle.
POINTS_STATEMENT = """
SELECT l.bundle, array_sort(collect_list(named_struct(
    'zipcode', l.zipcode, 'weighted_agi', i.weighted_agi, 'food_metric', l.food_metric))) AS points
FROM {levels} l JOIN {income} i ON l.zipcode = i.zipcode
GROUP BY l.bundle"""


class FileTables(StudyTables):
    """Study inputs from a folder of headed CSV files, ``<table>.csv`` each (a file or a folder of files).

    Records that don't fit their header are left out.
    """

    def _t(self, name: str) -> DataFrame:
        rows = read_headed_files(self.spark, os.path.join(self.data_dir, f"{name}.csv"), TABLE_SCHEMAS[name])
        return rows.where(F.col(BROKEN).isNull()).drop(BROKEN, "file")


def correlation_from_files(spark: SparkSession, folder: str) -> DataFrame:
    """Correlation of income and price level per bundle, from headed text files alone.

    Observations are parsed once and stored. The panel's points are stored
    nested by bundle, and the coefficients, computed from these, are written
    as a headed CSV file and read back. A bundle has at most one point per
    listed zip, so each list is bounded.
    """
    work = new_work_dir(spark, "study-from-files")
    tables = FileTables(spark, folder)
    observations = sinks.write_and_reload(spark, tables.observations, os.path.join(work, "observations"))
    study = Study(spark, folder, observations=observations, tables=tables)
    levels = sql_over_views(spark, LEVEL_STATEMENT, {"indexed": study.indexed})
    nested = sql_over_views(spark, POINTS_STATEMENT, {"levels": levels, "income": study.weighted_income})
    nested = sinks.write_and_reload(spark, nested, os.path.join(work, "points"))
    path = os.path.join(work, "coefficients_by_bundle.csv")
    sinks.write_csv(bundle_coefficients(bundle_points(nested)), path)
    return sinks.read_csv(spark, path, COEFFICIENT_SCHEMA)
