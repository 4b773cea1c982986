"""Boundary polygons, map tables and polygon-based zone assignment jobs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import maps, polygons
from ..session import new_work_dir
from ..sources import boundaries, sinks
from .study import Study


def _polygons(s: Study) -> DataFrame:
    return boundaries.boundary_polygons(s.tables.boundary_meta_lines, s.tables.boundary_coord_lines)


def boundary_polygons_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Polygon table parsed from the boundary name and coordinate lines, written and reloaded."""
    s = Study(spark, data_dir)
    path = os.path.join(new_work_dir(spark, "boundary_polygons"), "polygons")
    return sinks.write_and_reload(spark, _polygons(s), path)


def zone_values_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final value per zip of the map value file: the last line of a zip wins."""
    return maps.final_zone_values(Study(spark, data_dir).tables.zone_values)


def zone_value_choropleth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every polygon with its zip's file value and the value relative to the largest."""
    s = Study(spark, data_dir)
    values = maps.final_zone_values(s.tables.zone_values)
    m = values.agg(F.max("value")).scalar()
    out = maps.shade_polygons(_polygons(s), values, m)
    return out.select("stem", "polygon_id", "zipcode", "value", "shade")


MAP_SCHEMA = (
    "type string, geometry struct<type: string, coordinates: array<array<array<double>>>>, properties struct<stem: string, "
    "polygon_id: string, zipcode: string, weighted_agi: double, price_levels: array<struct<bundle: string, food_metric: double>>>"
)


def study_map_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The study's map as GeoJSON, one Feature per line, written and read back.

    Every polygon carries its rings (the outer one first), its zip's weighted
    income, and the zip's price level for each bundle of the study; 0.0 stands
    for missing values.
    """
    s = Study(spark, data_dir)
    work = new_work_dir(spark, "study_map")
    levels = sinks.write_and_reload(spark, s.zone_level().select("zipcode", "bundle", "food_metric"), os.path.join(work, "levels"))
    bundles = levels.agg(F.array_sort(F.collect_set("bundle"))).scalar()
    of_zip = levels.groupBy("zipcode").agg(F.map_from_entries(F.collect_list(F.struct("bundle", "food_metric"))).alias("levels"))
    rows = _polygons(s).join(s.weighted_income.select("zipcode", "weighted_agi"), "zipcode", "left").join(of_zip, "zipcode", "left")
    rings = F.concat(F.array("outer"), "holes")
    price_levels = F.transform("bundles", lambda b: F.struct(b.alias("bundle"), F.coalesce(F.try_element_at("levels", b), F.lit(0.0)).alias("food_metric")))
    features = rows.withColumn("bundles", bundles).select(
        F.lit("Feature").alias("type"),
        F.struct(F.lit("Polygon").alias("type"), F.transform(rings, lambda r: F.transform(r, lambda p: F.array(p["lon"], p["lat"]))).alias("coordinates")).alias("geometry"),
        F.struct("stem", "polygon_id", "zipcode", F.coalesce("weighted_agi", F.lit(0.0)).alias("weighted_agi"), price_levels.alias("price_levels")).alias("properties"))
    path = os.path.join(work, "zips.geojsonl")
    features.write.option("ignoreNullFields", "false").json(path)
    point = lambda p: F.struct(F.get(p, 0).alias("lon"), F.get(p, 1).alias("lat"))
    return spark.read.schema(MAP_SCHEMA).json(path).select(
        "properties.stem", "properties.polygon_id", "properties.zipcode",
        F.transform("geometry.coordinates", lambda r: F.transform(r, point)).alias("rings"), "properties.weighted_agi", "properties.price_levels")


def zone_income_choropleth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every polygon with its zip's weighted income and the income relative to the highest."""
    s = Study(spark, data_dir)
    values = s.weighted_income.select("zipcode", F.col("weighted_agi").alias("value"))
    m = values.agg(F.max("value")).scalar()
    out = maps.shade_polygons(_polygons(s), values, m)
    return out.select("stem", "polygon_id", "zipcode", "value", "shade")


def bundle_price_choropleth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bundle, every polygon with its zip's price level relative to the bundle's highest.

    The output is polygons times bundles by definition; the bundle list is a
    scalar array (bounded by the taxonomy's bundles) exploded per polygon.
    """
    s = Study(spark, data_dir)
    panel = s.panel
    bundles = panel.agg(F.array_sort(F.collect_set("bundle"))).scalar()
    values = panel.select("bundle", "zipcode", F.col("food_metric").alias("value"))
    maxima = values.groupBy("bundle").agg(F.max("value").alias("_max"))
    per_bundle = _polygons(s).select("*", F.explode(bundles).alias("bundle")).join(
        maxima, "bundle", "left"
    )
    shaded = maps.shade_polygons(per_bundle, values, F.col("_max"), keys=["bundle"])
    return shaded.select("stem", "polygon_id", "bundle", "zipcode", "value", "shade")


def polygon_shape_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vertex and hole counts, bounding box and net area of every polygon."""
    return polygons.shape_summary(_polygons(Study(spark, data_dir)))


def _listed_polygons(s: Study) -> DataFrame:
    return s.listed_polygons


def polygon_zone_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean row with the listed zip whose boundary polygon contains its point."""
    s = Study(spark, data_dir)
    out = polygons.assign_polygon_zone(s.clean, _listed_polygons(s))
    return out.select("observation_id", "loc_lat", "loc_long", "zipcode")


def polygon_vs_cell_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listed zip, rows assigned by the cell rule, the polygon rule and both."""
    s = Study(spark, data_dir)
    both = polygons.assign_polygon_zone(
        s.zoned_all.withColumnRenamed("zipcode", "cell_zip"), _listed_polygons(s), out="poly_zip"
    ).select("cell_zip", "poly_zip")
    cell = both.where(F.col("cell_zip").isNotNull()).groupBy(F.col("cell_zip").alias("zipcode")).agg(
        F.count(F.lit(1)).alias("n_cell"),
        F.count(F.when(F.col("poly_zip") == F.col("cell_zip"), 1)).alias("n_both"),
    )
    poly = both.where(F.col("poly_zip").isNotNull()).groupBy(F.col("poly_zip").alias("zipcode")).agg(
        F.count(F.lit(1)).alias("n_polygon")
    )
    out = s.zips.join(cell, "zipcode", "left").join(poly, "zipcode", "left")
    return out.select(
        "zipcode",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ["n_cell", "n_polygon", "n_both"]],
    )


def polygon_bundle_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-bundle correlation with observations zoned by boundary polygons.

    The same panel and coefficients as the flagship, but each observation's
    zip is the listed zip whose boundary contains its point, so the result
    shows how much the text-cell rule changes the conclusions.
    """
    from .core import bundle_coefficients

    return bundle_coefficients(Study(spark, data_dir, zone_rule="polygon").panel)
