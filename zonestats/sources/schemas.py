"""Declared schemas of the study inputs. Types are never inferred."""

from __future__ import annotations

from pyspark.sql import types as T

_S, _D, _L, _I, _TS = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType(), T.TimestampType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


#: Crowd-sourced price observations; all payload fields are kept as text.
PRICE_OBSERVATIONS = _struct(
    ("observation_id", _L),
    ("observed_at", _TS),
    ("received_at", _TS),
    ("loc_lat", _S),
    ("loc_long", _S),
    ("place_name", _S),
    ("size", _S),
    ("size_units", _S),
    ("normalized_price", _S),
    ("normalized_size_units", _S),
    ("spec_uuid", _S),
    ("spec_product", _S),
)

#: The text columns of an observation record, in file order after the times.
OBSERVATION_TEXT_COLUMNS = [f.name for f in PRICE_OBSERVATIONS.fields[3:]]

#: Product taxonomy, one line per (product, bundle) listing.
FOOD_TAXONOMY = _struct(
    ("uuid", _S), ("product_name", _S), ("bundle", _S), ("category", _S), ("brand", _S)
)

#: Tax-return statistics by state, zip code and income bracket, in file order.
INCOME_BY_ZIP = _struct(
    ("statefips", _I), ("state", _S), ("zipcode", _I), ("agi_stub", _I),
    ("n1", _D), ("mars1", _D), ("mars2", _D), ("mars4", _D), ("prep", _D),
    ("n2", _D), ("numdep", _D), ("a00100", _D), ("n00200", _D), ("a00200", _D),
    ("n02650", _D), ("a02650", _D),
)

#: The study area's zip codes as typed.
STUDY_ZONES = _struct(("zipcode", _S), ("community", _S))

#: Zip centroid lookup.
ZONE_CENTROIDS = _struct(
    ("zipcode", _S), ("city", _S), ("state", _S),
    ("latitude", T.DecimalType(9, 6)), ("longitude", T.DecimalType(9, 6)),
)

#: Lines of boundary name files and coordinate files.
BOUNDARY_LINES = _struct(("stem", _S), ("line_no", _L), ("line", _S))

#: Lines of a zip to value file (line 1 is the header).
ZONE_VALUES = _struct(("line_no", _L), ("zipcode", _S), ("value", _S))

#: Typed income table produced from the positional text file.
INCOME = _struct(("state", _S), ("zipcode", _S), ("n_returns", _D), ("agi", _D))

TABLE_SCHEMAS = {
    "price_observations": PRICE_OBSERVATIONS,
    "food_taxonomy": FOOD_TAXONOMY,
    "income_by_zip": INCOME_BY_ZIP,
    "study_zones": STUDY_ZONES,
    "zone_centroids": ZONE_CENTROIDS,
    "boundary_meta_lines": BOUNDARY_LINES,
    "boundary_coord_lines": BOUNDARY_LINES,
    "zone_values": ZONE_VALUES,
}
