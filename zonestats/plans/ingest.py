"""Ingest jobs for delimited text inputs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ..session import new_work_dir
from ..sources import sinks, text


def income_table_from_file(spark: SparkSession, path: str) -> DataFrame:
    """Read the headed, comma-separated income file by field position and store it.

    Header lines (any line holding the income column name ``A00100``) are
    removed wherever they occur; every other line becomes one typed row of
    ``(state, zipcode, n_returns, agi)``, and the table is written to the
    shared folder and returned from storage.
    """
    typed = text.read_income_file(spark, path)
    out = os.path.join(new_work_dir(spark, "income"), "income")
    return sinks.write_and_reload(spark, typed, out)
