"""Cleaning of raw observation records.

About one record in 250 arrives shifted one field to the left, so its price
field holds a unit such as ``g``. Such rows and rows without a price text are
set aside; the rest are "clean rows" with a parsed ``price`` (possibly NULL
when the text is not a number).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import parse_decimal

#: Price text that marks a record shifted one field left.
SHIFT_MARKERS = ("g",)

#: Columns of the clean observations table, in order.
CLEAN_COLUMNS = [
    "observation_id", "observed_at", "received_at", "loc_lat", "loc_long",
    "size", "size_units", "price", "normalized_size_units", "spec_uuid",
    "spec_product",
]


def is_clean(price_text: Column | str = "normalized_price",
             markers: tuple[str, ...] = SHIFT_MARKERS) -> Column:
    """True when the price text is present and is not a shift marker."""
    c = F.col(price_text) if isinstance(price_text, str) else price_text
    return c.isNotNull() & ~c.isin(*markers)


def clean_observations(raw: DataFrame, keep_raw: bool = False) -> DataFrame:
    """Clean rows of the raw observations, one per input row, with ``price``.

    With ``keep_raw`` every input column is kept next to ``price``; otherwise
    the output has exactly the clean table's columns.
    """
    out = raw.where(is_clean()).withColumn("price", parse_decimal("normalized_price"))
    return out if keep_raw else out.select(*CLEAN_COLUMNS)


def quarantine_reason(price_text: Column | str = "normalized_price") -> Column:
    """Why a record cannot be priced, or NULL when it can."""
    c = F.col(price_text) if isinstance(price_text, str) else price_text
    return (
        F.when(c.isin(*SHIFT_MARKERS), F.lit("shifted"))
        .when(c.isNull(), F.lit("missing_price"))
        .when(parse_decimal(c).isNull(), F.lit("bad_price"))
    )


def quarantined_observations(raw: DataFrame) -> DataFrame:
    """Raw records that cannot be priced, all columns kept, with ``reason``."""
    return raw.withColumn("reason", quarantine_reason()).where(F.col("reason").isNotNull())


def subtract_rows(df: DataFrame, other: DataFrame) -> DataFrame:
    """Rows of ``df`` equal to no row of ``other`` (NULLs equal), repeats kept.

    Every copy of a row found in ``other`` goes, unlike ``exceptAll``, and
    repeated rows not in ``other`` all stay, unlike ``subtract``. Rows meet by
    a fingerprint of all columns, so only one number per row is sorted, and
    are then compared in full. Columns are matched by name.
    """
    columns = [F.col(f"`{c}`") for c in df.columns]
    kept = df.select(F.struct(*columns).alias("kept"), F.xxhash64(*columns).alias("kept_key"))
    gone = other.select(F.struct(*columns).alias("gone"), F.xxhash64(*columns).alias("gone_key"))
    equal = F.col("kept_key") == F.col("gone_key")
    for c in df.columns:
        equal = equal & F.col("kept")[c].eqNullSafe(F.col("gone")[c])
    return kept.join(gone, equal, "left_anti").select("kept.*")
