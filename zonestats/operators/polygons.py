"""Planar geometry on boundary polygons: shape summaries and point-in-polygon.

Rings are arrays of ``struct<lon, lat>`` and all geometry is written with
Spark's higher-order array functions, so it runs in the JVM next to the data.

Point-in-polygon assignment uses a grid: every polygon is listed under each
grid tile its bounding box touches, and the tiles are grouped into candidate
lists sorted by zip. An observation computes its own tile and meets its
tile's candidates in a broadcast hash join; only those few polygons are
tested, with the even-odd rule on the outer ring and on each hole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialized_broadcast

#: Grid tile size in degrees for the point-in-polygon candidate lookup.
TILE_DEGREES = 0.02


def _sum(arr: Column) -> Column:
    return F.aggregate(arr, F.lit(0.0), lambda acc, v: acc + v)


def _next(ring: Column) -> Column:
    """The ring rotated by one vertex: element i is vertex i+1, wrapping."""
    n = F.size(ring)
    return F.when(n > 0, F.concat(F.slice(ring, 2, F.greatest(n - 1, F.lit(0))), F.slice(ring, 1, 1)))


def ring_area(ring: Column) -> Column:
    """Absolute shoelace area of a ring taken as closed."""
    cross = F.zip_with(ring, _next(ring), lambda a, b: a["lon"] * b["lat"] - b["lon"] * a["lat"])
    return F.coalesce(F.abs(_sum(cross)) / 2.0, F.lit(0.0))


def polygon_area(outer: Column, holes: Column) -> Column:
    """Outer ring area minus the areas of its holes (square degrees)."""
    return ring_area(outer) - F.coalesce(_sum(F.transform(holes, ring_area)), F.lit(0.0))


def shape_summary(polygons: DataFrame) -> DataFrame:
    """Vertex and hole counts, bounding box and net area of each polygon."""
    lons = F.transform("outer", lambda p: p["lon"])
    lats = F.transform("outer", lambda p: p["lat"])
    return polygons.select(
        "stem", "polygon_id", "zipcode",
        F.size("outer").cast("int").alias("n_vertices"),
        F.size("holes").cast("int").alias("n_holes"),
        F.array_min(lons).alias("min_lon"), F.array_max(lons).alias("max_lon"),
        F.array_min(lats).alias("min_lat"), F.array_max(lats).alias("max_lat"),
        polygon_area(F.col("outer"), F.col("holes")).alias("area"),
    )


def ring_edges(ring: Column) -> Column:
    """Edges of a ring taken as closed: ``struct<ax, ay, bx, by>`` per vertex."""
    return F.zip_with(ring, _next(ring), lambda a, b: F.struct(
        a["lon"].alias("ax"), a["lat"].alias("ay"), b["lon"].alias("bx"), b["lat"].alias("by")
    ))


def edges_contain(edges: Column, x: Column, y: Column) -> Column:
    """Even-odd rule over precomputed edges: is point (x, y) inside the ring?"""
    crossings = F.filter(
        edges,
        lambda e: ((e["ay"] > y) != (e["by"] > y))
        & (x < F.try_divide((e["bx"] - e["ax"]) * (y - e["ay"]), e["by"] - e["ay"]) + e["ax"]),
    )
    return F.coalesce(F.size(crossings) % 2 == 1, F.lit(False))


def ring_contains(ring: Column, x: Column, y: Column) -> Column:
    """Even-odd rule: does the ring (taken as closed) contain point (x, y)?"""
    return edges_contain(ring_edges(ring), x, y)


def _tile(v: Column, size: float) -> Column:
    return F.floor(v / F.lit(size)).cast("bigint")


def polygon_tiles(polygons: DataFrame, size: float = TILE_DEGREES) -> DataFrame:
    """Per grid tile, the polygons whose bounding box touches it, sorted by zip.

    Each candidate carries its bounding box and the edges of its outer ring
    and holes, ready for the containment test.
    """
    lons = F.transform("outer", lambda p: p["lon"])
    lats = F.transform("outer", lambda p: p["lat"])
    boxed = polygons.where(F.size("outer") >= 3).select(
        "zipcode",
        F.array_min(lons).alias("x0"), F.array_max(lons).alias("x1"),
        F.array_min(lats).alias("y0"), F.array_max(lats).alias("y1"),
        ring_edges(F.col("outer")).alias("outer_edges"),
        F.transform("holes", ring_edges).alias("hole_edges"),
    ).where(F.col("x0").isNotNull() & F.col("y0").isNotNull())
    cand = F.struct("zipcode", "x0", "x1", "y0", "y1", "outer_edges", "hole_edges").alias("c")
    tiles = boxed.select(
        cand, F.explode(F.sequence(_tile(F.col("x0"), size), _tile(F.col("x1"), size))).alias("tile_x"),
        _tile(F.col("y0"), size).alias("_ty0"), _tile(F.col("y1"), size).alias("_ty1"),
    ).select("c", "tile_x", F.explode(F.sequence("_ty0", "_ty1")).alias("tile_y"))
    return tiles.groupBy("tile_x", "tile_y").agg(F.array_sort(F.collect_list("c")).alias("candidates"))


def assign_polygon_zone(obs: DataFrame, polygons: DataFrame, lat: str = "loc_lat",
                        lon: str = "loc_long", out: str = "zipcode",
                        size: float = TILE_DEGREES) -> DataFrame:
    """Add ``out``: the smallest zip of the polygons containing the point.

    The point is (``lon``, ``lat``) read from trimmed text; an unreadable
    coordinate gives NULL. One output row per input row. Candidates are
    first narrowed by bounding box, then tested ring by ring.
    """
    from ..functions.text import parse_decimal

    tiles = materialized_broadcast(polygon_tiles(polygons, size))
    x, y = F.col("_px"), F.col("_py")
    pts = obs.withColumn("_px", parse_decimal(lon)).withColumn("_py", parse_decimal(lat))
    pts = pts.withColumn("_tx", _tile(x, size)).withColumn("_ty", _tile(y, size))
    joined = pts.join(
        tiles, (F.col("_tx") == tiles["tile_x"]) & (F.col("_ty") == tiles["tile_y"]), "left"
    )
    inside = F.filter(
        "candidates",
        lambda c: (x >= c["x0"]) & (x <= c["x1"]) & (y >= c["y0"]) & (y <= c["y1"])
        & edges_contain(c["outer_edges"], x, y)
        & ~F.coalesce(F.exists(c["hole_edges"], lambda h: edges_contain(h, x, y)), F.lit(False)),
    )
    return joined.withColumn(out, F.get(inside, 0)["zipcode"]).drop(
        "_px", "_py", "_tx", "_ty", "tile_x", "tile_y", "candidates"
    )
