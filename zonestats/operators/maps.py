"""Tables behind shaded zip maps (choropleths).

Every boundary polygon gets its zip's value, or 0 when the zip has none, and
a shade: the value divided by the largest value of the value domain. The
largest value is one scalar, computed by its own small aggregate and used as
a scalar subquery, so no row of the value table meets every polygon.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.stats import ratio
from ..functions.text import parse_decimal


def final_zone_values(lines: DataFrame) -> DataFrame:
    """Per zip text, the line with the largest line number and its parsed value."""
    last = lines.groupBy("zipcode").agg(
        F.max("line_no").alias("line_no"), F.max_by("value", "line_no").alias("_text")
    )
    return last.select("zipcode", "line_no", parse_decimal("_text").alias("value"))


def shade_polygons(polygons: DataFrame, values: DataFrame, domain_max,
                   keys: list[str] | None = None, default: float = 0.0) -> DataFrame:
    """Polygons with ``value`` (default when missing) and ``shade = value / max``.

    ``values`` has ``(keys..., zipcode, value)``; ``domain_max`` is a Column
    holding the largest value (per key when ``keys`` are given, as a column of
    ``values`` named ``_max``).
    """
    keys = keys or []
    v = values.select(*keys, "zipcode", "value")
    joined = polygons.join(v, [*keys, "zipcode"], "left")
    value = F.coalesce(F.col("value"), F.lit(default))
    return joined.withColumn("value", value).withColumn("shade", ratio(F.col("value"), domain_max))
