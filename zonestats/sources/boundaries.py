"""Zip boundary files: name records and polygon rings.

A boundary data set is a pair of text files per stem: ``<stem>a.dat`` holds
6-line name records (line 0 the polygon id, line 2 the quoted zip) and
``<stem>.dat`` holds the rings. In the rings file a 3-field line
``id lon lat`` starts a polygon (the two numbers are a label point), 2-field
lines ``lon lat`` are vertices, ``-99999`` starts a hole, and ``END`` closes a
ring or the file.

Both files are taken as line tables ``(stem, line_no, line)``. Name records
need no ordering beyond their line number. Ring lines carry state from line
to line (the current polygon and ring), which is computed with running
window functions ordered by line number within each file; a boundary file is
a fixed-size input, so one file per task is the unit of parallelism.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import parse_decimal, strip_quotes, trim_space, whitespace_fields

HOLE_START = "-99999"
NAME_RECORD_LINES = 6


def read_line_files(spark: SparkSession, paths: list[str], suffix: str = ".dat") -> DataFrame:
    """Text files as ``(stem, line_no, line)``, line numbers 1-based per file.

    Each file is read whole (``wholetext``) so its line order is kept.
    """
    files = spark.read.text(paths, wholetext=True).select(
        F.col("_metadata.file_name").alias("_name"), F.col("value")
    )
    stem = F.regexp_replace(F.col("_name"), F.lit(suffix.replace(".", r"\.") + "$"), "")
    lines = files.select(
        stem.alias("stem"),
        F.posexplode(F.split(F.regexp_replace("value", r"\r?\n$", ""), r"\r?\n")).alias("pos", "line"),
    )
    return lines.select("stem", (F.col("pos") + 1).cast("bigint").alias("line_no"), "line")


def boundary_names(meta_lines: DataFrame) -> DataFrame:
    """One row per name record: ``(stem, polygon_id, zipcode)``; id '0' dropped."""
    rec = ((F.col("line_no") - 1) / NAME_RECORD_LINES).cast("bigint")
    off = (F.col("line_no") - 1) % NAME_RECORD_LINES
    names = meta_lines.groupBy("stem", rec.alias("_rec")).agg(
        F.max(F.when(off == 0, trim_space("line"))).alias("polygon_id"),
        F.max(F.when(off == 2, strip_quotes("line"))).alias("zipcode"),
    )
    return names.where(F.col("polygon_id").isNotNull() & (F.col("polygon_id") != "0")).select(
        "stem", "polygon_id", "zipcode"
    )


def boundary_vertices(coord_lines: DataFrame) -> DataFrame:
    """Ring membership of every ring line.

    Output ``(stem, polygon_id, start_line, ring, line_no, lon, lat)``: ring 0
    is the outer ring, ring k the k-th hole. Hole-start lines are kept with
    NULL coordinates so that a hole without vertices still exists.
    """
    f = whitespace_fields("line")
    lines = coord_lines.select("stem", "line_no", f.alias("_f")).where(F.size("_f") > 0)
    nf = F.size("_f")
    starts = nf == 3
    is_hole = (nf == 1) & (F.get("_f", 0) == HOLE_START)
    file_order = Window.partitionBy("stem").orderBy("line_no").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    tagged = lines.select(
        "stem", "line_no", "_f",
        F.last(F.when(starts, F.col("line_no")), ignorenulls=True).over(file_order).alias("start_line"),
        F.last(F.when(starts, F.get("_f", 0)), ignorenulls=True).over(file_order).alias("polygon_id"),
        is_hole.alias("_hole"),
        (nf == 2).alias("_vertex"),
    ).where(F.col("start_line").isNotNull() & (F.col("_hole") | F.col("_vertex")))
    poly_order = Window.partitionBy("stem", "start_line").orderBy("line_no").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return tagged.select(
        "stem", "polygon_id", "start_line",
        F.sum(F.col("_hole").cast("int")).over(poly_order).alias("ring"),
        "line_no",
        F.when(F.col("_vertex"), parse_decimal(F.get("_f", 0))).alias("lon"),
        F.when(F.col("_vertex"), parse_decimal(F.get("_f", 1))).alias("lat"),
        F.col("_vertex"),
    )


def _starts(coord_lines: DataFrame) -> DataFrame:
    f = whitespace_fields("line")
    return coord_lines.select("stem", "line_no", f.alias("_f")).where(F.size("_f") == 3).select(
        "stem", F.col("line_no").alias("start_line"), F.get("_f", 0).alias("polygon_id")
    )


def assemble_polygons(vertices: DataFrame, starts: DataFrame) -> DataFrame:
    """One row per polygon: ``(stem, polygon_id, outer, holes)``.

    Vertices keep file order. A polygon id started twice in one file keeps
    its last start, as a later definition replaces an earlier one.
    """
    point = F.struct(F.col("lon"), F.col("lat"))
    rings = vertices.groupBy("stem", "polygon_id", "start_line", "ring").agg(
        F.array_sort(F.collect_list(F.when(F.col("_vertex"), F.struct("line_no", point.alias("p"))))).alias("_pts")
    ).select("stem", "polygon_id", "start_line", "ring",
             F.transform("_pts", lambda e: e["p"]).alias("pts"))
    polys = rings.groupBy("stem", "polygon_id", "start_line").agg(
        F.max(F.when(F.col("ring") == 0, F.col("pts"))).alias("outer"),
        F.array_sort(F.collect_list(F.when(F.col("ring") > 0, F.struct("ring", "pts")))).alias("_holes"),
    )
    # Polygons whose start line has no vertex and no hole rows still exist.
    all_polys = starts.join(polys, ["stem", "polygon_id", "start_line"], "left")
    latest = starts.groupBy("stem", "polygon_id").agg(F.max("start_line").alias("start_line"))
    kept = all_polys.join(latest, ["stem", "polygon_id", "start_line"], "left_semi")
    empty_ring = F.array().cast("array<struct<lon:double,lat:double>>")
    return kept.select(
        "stem", "polygon_id",
        F.coalesce(F.col("outer"), empty_ring).alias("outer"),
        F.coalesce(
            F.transform("_holes", lambda h: h["pts"]),
            F.array().cast("array<array<struct<lon:double,lat:double>>>"),
        ).alias("holes"),
    )


def boundary_polygons(meta_lines: DataFrame, coord_lines: DataFrame) -> DataFrame:
    """Named polygons: ``(stem, polygon_id, zipcode, outer, holes)``."""
    names = boundary_names(meta_lines)
    polys = assemble_polygons(boundary_vertices(coord_lines), _starts(coord_lines))
    return names.join(polys, ["stem", "polygon_id"], "inner").select(
        "stem", "polygon_id", "zipcode", "outer", "holes"
    )
