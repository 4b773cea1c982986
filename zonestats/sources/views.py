"""Named intermediate tables queried with SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def sql_over_views(spark: SparkSession, statement: str, views: dict[str, DataFrame],
                   args: dict | None = None) -> DataFrame:
    """Run ``statement`` with each DataFrame of ``views`` in the place of its name in braces.

    ``SELECT * FROM {panel}`` reads ``views["panel"]``. The names belong to the
    statement alone: temporary views of the session, also of the same name, are
    neither changed nor left behind. Values are bound as named parameters
    (``:name`` in the statement), never pasted into the text.
    """
    return spark.sql(statement, args=args or {}, **views)
