"""Re-delivered observation records.

A record may arrive again as an exact copy or re-sent later with a new
``received_at``. A group of copies can be very large, so nothing here holds a
group in one place: exact copies collapse in an aggregate (combined map-side
before the shuffle), the first receipt per id is a grouped minimum, and the
survivors are found with an equi-join on (id, first receipt), which adaptive
execution splits when one id is heavily skewed. Records are told apart by a
fingerprint of all their columns, so only the columns in use are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fingerprint(columns: list[str]) -> Column:
    """A 64-bit hash of a whole row that also tells which columns are NULL.

    Compared among rows of one id only, where a chance match is out of reach.
    """
    nulls = F.concat(*(F.when(F.col(f"`{c}`").isNull(), "1").otherwise("0") for c in columns))
    return F.xxhash64(nulls, *(F.col(f"`{c}`") for c in columns))


def first_receipts(raw: DataFrame, key: str = "observation_id", received: str = "received_at",
                   columns: list[str] | None = None) -> DataFrame:
    """Distinct rows that hold the smallest ``received`` time of their id.

    Exact copies collapse to one row; a later re-send loses to the first
    receipt; differing rows tied on the first receipt all stay. With
    ``columns`` only these are returned; rows that differ elsewhere still
    count as different.
    """
    first = raw.groupBy(key).agg(F.min(received).alias(received))
    if columns is None:
        return raw.distinct().join(first, [key, received], "left_semi")
    others = [c for c in columns if c not in (key, received)]
    rows = raw.select(key, received, *others, fingerprint(raw.columns).alias("_fingerprint")).distinct()
    return rows.join(first, [key, received], "left_semi").select(*columns)


def duplicate_ids(raw: DataFrame, key: str = "observation_id",
                  received: str = "received_at") -> DataFrame:
    """Ids delivered two or more times: copies, distinct rows and receipt range."""
    rows = raw.where(F.col(key).isNotNull()).groupBy(key, fingerprint(raw.columns).alias("_fingerprint")).agg(
        F.count(F.lit(1)).alias("n"), F.min(received).alias("first"), F.max(received).alias("last"))
    return rows.groupBy(key).agg(
        F.sum("n").alias("n_copies"), F.count(F.lit(1)).alias("n_distinct"),
        F.min("first").alias("first_received"), F.max("last").alias("last_received"),
    ).where(F.col("n_copies") >= 2)
