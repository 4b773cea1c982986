"""Core jobs of the study: ingest, zones, price index, income, panel, correlation.

Every job takes a ``SparkSession`` and the folder holding the input tables
and returns a DataFrame. Jobs that write a table or file put it in a fresh
folder under the cluster's shared folder and return what they stored.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..operators import correlation
from ..session import new_work_dir
from ..sources import sinks
from .study import Study

COEFFICIENT_SCHEMA = T.StructType([
    T.StructField("bundle", T.StringType()),
    T.StructField("n_zones", T.LongType()),
    T.StructField("r", T.DoubleType()),
])


def observations_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean observations table: shifted and price-less rows set aside, price parsed."""
    s = Study(spark, data_dir)
    path = os.path.join(new_work_dir(spark, "clean_observations"), "clean")
    return sinks.write_and_reload(spark, s.clean, path)


def study_zone_list_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct listed zips of the study list, stored as a table."""
    path = os.path.join(new_work_dir(spark, "study_zone_list"), "zips")
    return sinks.write_and_reload(spark, Study(spark, data_dir).zips, path)


def zone_geocode_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed zips with centroid and the two-decimal coordinate text keys."""
    return Study(spark, data_dir).cells


def observation_zone_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean row with the listed zip of its coordinate cell, or NULL."""
    return Study(spark, data_dir).zoned_all.select(
        "observation_id", "loc_lat", "loc_long", "zipcode"
    )


def observation_bundle_attach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zoned clean rows paired with each taxonomy line of their product."""
    return Study(spark, data_dir).attached.select(
        "observation_id", "zipcode", "spec_uuid", "bundle", "normalized_size_units", "price"
    )


def bundle_unit_mean_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean price per (bundle, normalized unit): the base of the price index."""
    return Study(spark, data_dir).unit_means.select(
        "bundle", "normalized_size_units", "n_rows", "mean_price"
    )


def observation_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indexed rows: price over the mean price of the row's bundle and unit."""
    return Study(spark, data_dir).indexed.select(
        "observation_id", "zipcode", "bundle", "normalized_size_units",
        "price", "mean_price", "price_index",
    )


def zone_bundle_price_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price level per (zip, bundle), zips without income included."""
    return Study(spark, data_dir).zone_level().select(
        "zipcode", "bundle", "n_rows", "food_metric"
    )


def zone_weighted_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return-weighted mean income of each listed zip over its in-state rows."""
    return Study(spark, data_dir).weighted_income.select("zipcode", "n_rows", "weighted_agi")


def zone_income_per_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Income per return of each listed zip: total income over total returns."""
    return Study(spark, data_dir).income_per_return.select(
        "zipcode", "total_returns", "total_agi", "agi_per_return"
    )


def price_income_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zone panel, written as a table in the order of bundles: weighted income and price level."""
    panel = Study(spark, data_dir).panel
    path = os.path.join(new_work_dir(spark, "panel"), "panel")
    sinks.write_sorted(panel, path, "bundle", "zipcode")
    return spark.read.schema(panel.schema).parquet(path)


def bundle_coefficients(panel: DataFrame) -> DataFrame:
    """Pearson r per bundle between weighted income and price level."""
    return correlation.grouped_pearson(panel, ["bundle"], "weighted_agi", "food_metric")


def bundle_income_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-bundle correlation, written as a headed CSV results file and read back."""
    coeffs = bundle_coefficients(Study(spark, data_dir).panel)
    path = os.path.join(new_work_dir(spark, "coefficients"), "coefficients_by_bundle.csv")
    sinks.write_csv(coeffs, path)
    return sinks.read_csv(spark, path, COEFFICIENT_SCHEMA)


def bundle_income_correlation_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-bundle correlation as a lazy DataFrame (no file written)."""
    return bundle_coefficients(Study(spark, data_dir).panel)


def income_price_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every qualifying income row of a zip paired with every indexed price there.

    This is the unaggregated join behind the panel. A zip has at most one
    in-state income row per bracket (six brackets), so the output is at most
    six rows per indexed price: linear in the data. The income side is small
    and is broadcast by the planner. The panel itself never takes this path;
    it aggregates both sides first.
    """
    s = Study(spark, data_dir)
    inc = s.qualifying_income.select("zipcode", "n1", "a00100")
    idx = s.indexed.select("zipcode", "bundle", "price_index")
    return idx.join(inc, "zipcode", "inner").select(
        "zipcode", "bundle", "n1", "a00100", "price_index"
    )
