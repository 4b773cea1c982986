"""Study zones, their coordinate cells and the text-cell zone assignment.

An observation belongs to a listed zip when the zip's two-decimal latitude
key occurs inside the observation's latitude text and its longitude key
inside the longitude text. It is a substring test, not a distance test:
``'132.72'`` contains ``'32.72'``, a key ``'32.7'`` covers ``32.70..32.79``,
and when several zips match, the smallest zip (as text) wins.

A plain ``contains`` join would be planned as a nested-loop join against all
cells. Instead both sides get a *block*: the three characters ``d.d`` around
the decimal point. A key holds exactly one point with a digit on each side,
and a coordinate text with one point contains a key only if their points
line up, so the two share a block. The observations then meet the cells in a
broadcast hash join on the block pair (at most 100 x 100 values plus one)
and only the few candidate cells of their block are tested. Coordinate texts
with more than one point are rare; they take the extra block ``('*', '*')``,
whose candidates are all cells, so the same join resolves them exactly.
The broadcast table holds each listed cell at most twice, so its size is
bounded by the number of cells, which is counted before the broadcast; past
the bound the same join runs as a shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import coordinate_key, count_char, trim_space
from ..session import BROADCAST_MAX_ROWS, has_at_most

_BLOCK = r"[0-9]\.[0-9]"


def listed_zips(study_zones: DataFrame) -> DataFrame:
    """Distinct trimmed zip texts of the study list (empty values dropped)."""
    z = trim_space("zipcode")
    return study_zones.select(z.alias("zipcode")).where(F.col("zipcode") != "").distinct()


def geocode_cells(zips: DataFrame, centroids: DataFrame, digits: int = 2) -> DataFrame:
    """Every listed zip with its centroid and coordinate text keys.

    A zip without a centroid keeps NULL coordinates and NULL keys.
    """
    c = centroids.select("zipcode", "latitude", "longitude")
    return zips.join(c, "zipcode", "left").select(
        "zipcode",
        "latitude",
        "longitude",
        coordinate_key("latitude", digits).alias("lat_key"),
        coordinate_key("longitude", digits).alias("lon_key"),
    )


def _block_of(text_col: str) -> F.Column:
    return F.regexp_extract(F.col(text_col), _BLOCK, 0)


#: Block of coordinate texts with more than one decimal point.
ANY_BLOCK = "*"


def cell_blocks(cells: DataFrame) -> DataFrame:
    """Cells with keys grouped by block pair, candidates sorted by zip.

    One more row, block ``('*', '*')``, lists every cell for coordinate texts
    whose block cannot be told.
    """
    keyed = cells.where(F.col("lat_key").isNotNull() & F.col("lon_key").isNotNull()).select(
        "zipcode", "lat_key", "lon_key"
    )
    cand = F.array_sort(F.collect_list(F.struct("zipcode", "lat_key", "lon_key"))).alias("candidates")
    by_block = keyed.groupBy(
        _block_of("lat_key").alias("lat_block"), _block_of("lon_key").alias("lon_block")
    ).agg(cand)
    every = keyed.groupBy(
        F.lit(ANY_BLOCK).alias("lat_block"), F.lit(ANY_BLOCK).alias("lon_block")
    ).agg(cand)
    return by_block.unionByName(every)


def _first_match(candidates: str, lat: str, lon: str) -> F.Column:
    hits = F.filter(
        F.col(candidates),
        lambda c: F.col(lat).contains(c["lat_key"]) & F.col(lon).contains(c["lon_key"]),
    )
    return F.get(hits, 0)["zipcode"]


def _row_block(text_col: str, simple: F.Column) -> F.Column:
    return F.when(simple, _block_of(text_col)).otherwise(F.lit(ANY_BLOCK))


def assign_zone(obs: DataFrame, cells: DataFrame, lat: str = "loc_lat",
                lon: str = "loc_long", out: str = "zipcode") -> DataFrame:
    """Add column ``out``: the smallest zip whose keys occur in both coordinates.

    One output row per input row; NULL when no cell matches or a coordinate
    is NULL.
    """
    blocks = cell_blocks(cells)
    if has_at_most(cells, BROADCAST_MAX_ROWS // 2):
        blocks = F.broadcast(blocks)
    simple = (count_char(lat, ".") <= 1) & (count_char(lon, ".") <= 1)
    keyed = obs.withColumn("_simple", F.coalesce(simple, F.lit(True))).withColumn(
        "_lat_block", _row_block(lat, F.col("_simple"))
    ).withColumn("_lon_block", _row_block(lon, F.col("_simple")))
    joined = keyed.join(
        blocks,
        (F.col("_lat_block") == blocks["lat_block"]) & (F.col("_lon_block") == blocks["lon_block"]),
        "left",
    )
    return joined.withColumn(out, _first_match("candidates", lat, lon)).drop(
        "_simple", "_lat_block", "_lon_block", "lat_block", "lon_block", "candidates"
    )


def cell_collisions(cells: DataFrame) -> DataFrame:
    """Key pairs held by two or more listed zips, with the winning zip."""
    keyed = cells.where(F.col("lat_key").isNotNull() & F.col("lon_key").isNotNull())
    g = keyed.groupBy("lat_key", "lon_key").agg(
        F.array_sort(F.collect_set("zipcode")).alias("zips")
    )
    return g.where(F.size("zips") >= 2).select(
        "lat_key",
        "lon_key",
        F.size("zips").cast("int").alias("n_zips"),
        "zips",
        F.get(F.col("zips"), 0).alias("winner"),
    )
