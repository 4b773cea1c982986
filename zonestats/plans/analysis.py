"""Analyses of the zone panel: correlation variants, resampling and reshaping.

The panel has one row per (zip, bundle), so it is small whatever the size of
the observation data; every job here is a few aggregates over it. The
observation-side work is the panel's own plan (aggregate first, one scan).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.stats import pair_count, pearson_r
from ..functions.text import utc_month
from ..operators import correlation, dedupe
from ..session import new_work_dir
from ..sources import sinks
from .core import bundle_coefficients
from .study import Study

#: Columns of an observation record that the panel depends on.
PANEL_COLUMNS = ["loc_lat", "loc_long", "normalized_price", "normalized_size_units", "spec_uuid"]

X, Y = "weighted_agi", "food_metric"


def overall_price_income_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """One correlation across zips of income with the all-bundle price level."""
    panel = Study(spark, data_dir).panel
    per_zip = panel.groupBy("zipcode").agg(
        F.first(X).alias(X), F.avg(Y).alias("price_level")
    )
    return per_zip.agg(
        pair_count(X, "price_level").alias("n_zones"), pearson_r(X, "price_level").alias("r")
    )


def income_quintile_price_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean price level per bundle for each fifth of zips ranked by income.

    Zips are ranked over the listed zips with income, a list bounded by the
    study area, so the global ranking window is small.
    """
    panel = Study(spark, data_dir).panel
    zips = panel.where(F.col(X).isNotNull()).select("zipcode", X).distinct()
    w = Window.orderBy(X, "zipcode")
    n = F.count(F.lit(1)).over(Window.partitionBy())
    ranked = zips.select(
        "zipcode",
        (F.floor(5 * (F.row_number().over(w) - 1) / n) + 1).cast("int").alias("quintile"),
    )
    joined = panel.join(ranked, "zipcode", "inner")
    return joined.groupBy("quintile", "bundle").agg(
        F.count(Y).alias("n_zones"), F.avg(Y).alias("mean_food_metric")
    )


def bundle_correlation_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-bundle r with its 95% Fisher-z confidence interval."""
    coeffs = bundle_coefficients(Study(spark, data_dir).panel)
    return correlation.fisher_interval(coeffs).select("bundle", "n_zones", "r", "r_low", "r_high")


def bundle_spearman_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-bundle rank correlation of income with price level."""
    return correlation.grouped_spearman(Study(spark, data_dir).panel, ["bundle"], X, Y)


def bundle_income_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-bundle least-squares line of price level on income."""
    return correlation.grouped_regression(Study(spark, data_dir).panel, ["bundle"], X, Y)


def bundle_correlation_per_return_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-bundle correlation with income per return as the income measure."""
    s = Study(spark, data_dir)
    per_return = s.income_per_return.select("zipcode", "agi_per_return")
    joined = s.panel.join(per_return, "zipcode", "left")
    return correlation.grouped_pearson(joined, ["bundle"], "agi_per_return", Y)


def monthly_bundle_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-bundle correlation recomputed for each calendar month (UTC).

    Mean prices and price levels use the month's observations alone; all
    months are computed in one pass with the month as an extra key.
    """
    s = Study(spark, data_dir)
    panel = s.panel_of(s.zone_level(["month"]), ["month"])
    return correlation.grouped_pearson(panel, ["month", "bundle"], X, Y)


def monthly_zone_price_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price level per month, zip and bundle against whole-period mean prices.

    Computed from per (month, zip, bundle, unit) counts and price sums; the
    mean price of each (bundle, unit) is taken over all months.
    """
    from ..operators import pricing

    s = Study(spark, data_dir)
    zbu = s.zone_unit_sums(["month"])
    return pricing.zone_level_from_sums(zbu, ["month"], whole_period_means=True).select(
        "month", "zipcode", "bundle", "n_rows", "food_metric"
    )


def zone_communities(study_zones: DataFrame) -> DataFrame:
    """Community of each listed zip: its listed community names, trimmed and
    lower-cased, the smallest one when a zip is listed under several; zips
    listed only without a community have none."""
    from ..functions.text import trim_space

    z = trim_space("zipcode")
    c = F.lower(trim_space("community"))
    rows = study_zones.select(z.alias("zipcode"), c.alias("community")).where(
        (F.col("zipcode") != "") & F.col("community").isNotNull() & (F.col("community") != "")
    )
    return rows.groupBy("zipcode").agg(F.min("community").alias("community"))


def bundle_correlation_by_community(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per community of the study list and bundle, the income to price-level correlation.

    Shows whether the relation holds within parts of the study area and not
    only across it. Zips without a community are left out.
    """
    s = Study(spark, data_dir)
    panel = s.panel.join(zone_communities(s.tables.study_zones), "zipcode", "inner")
    return correlation.grouped_pearson(panel, ["community", "bundle"], X, Y)


def bundle_weighted_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-bundle correlation with each zip weighted by its number of indexed prices.

    Thinly observed zips have noisy price levels; weighting by the number of
    observations behind each level lets well-observed zips count more. Every
    panel bundle gets a row (r NULL when undefined).
    """
    s = Study(spark, data_dir)
    level = s.zone_level()
    w = s.weighted_income.select("zipcode", "weighted_agi")
    rows = level.join(w, "zipcode", "inner")
    coeffs = correlation.grouped_weighted_pearson(rows, ["bundle"], X, Y, "n_rows")
    bundles = rows.select("bundle").distinct()
    out = bundles.join(coeffs, "bundle", "left")
    return out.select(
        "bundle", F.coalesce("n_zones", F.lit(0)).cast("bigint").alias("n_zones"),
        F.coalesce("weight", F.lit(0.0)).alias("weight"), "r",
    )


def zone_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per zip and bundle, the least-squares monthly drift of the price level.

    The monthly price levels (against whole-period mean prices) are regressed
    on the month number; ``slope_per_month`` is the change of the level per
    month, NULL with fewer than two months.
    """
    monthly = monthly_zone_price_level(spark, data_dir).where(F.col("food_metric").isNotNull())
    t = F.months_between(F.col("month"), F.lit("2015-01-01").cast("date")).cast("double")
    pts = monthly.select("zipcode", "bundle", "month", t.alias("_t"), "food_metric")
    fit = correlation.grouped_regression(pts, ["zipcode", "bundle"], "_t", "food_metric")
    span = pts.groupBy("zipcode", "bundle").agg(
        F.min("month").alias("first_month"), F.max("month").alias("last_month")
    )
    return fit.join(span, ["zipcode", "bundle"]).select(
        "zipcode", "bundle", F.col("n_zones").alias("n_months"),
        F.col("slope").alias("slope_per_month"), "first_month", "last_month",
    )


def deduplicated_bundle_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-bundle correlation after collapsing re-delivered observation records."""
    s0 = Study(spark, data_dir)
    first = dedupe.first_receipts(s0.tables.observations, columns=PANEL_COLUMNS)
    return bundle_coefficients(Study(spark, data_dir, observations=first).panel)


def sampled_bundle_correlation(spark: SparkSession, data_dir: str,
                               fraction: float = 0.1, seed: int = 2015) -> DataFrame:
    """Per-bundle correlation estimated from a random tenth of the records.

    Sampling is a per-row Bernoulli draw inside the scan, so the run reads
    every file once but carries a tenth of the rows through the plan.
    """
    s0 = Study(spark, data_dir)
    sample = s0.tables.observations.sample(withReplacement=False, fraction=fraction, seed=seed)
    coeffs = bundle_coefficients(Study(spark, data_dir, observations=sample).panel)
    return coeffs.withColumn("fraction", F.lit(fraction))


def bundle_correlation_bootstrap(spark: SparkSession, data_dir: str,
                                 replicates: int = 2000) -> DataFrame:
    """Per-bundle 95% percentile bootstrap interval of r over resampled zips."""
    panel = Study(spark, data_dir).panel
    return correlation.bootstrap_interval(panel, ["bundle"], X, Y, replicates=replicates)


def bundle_correlation_permutation(spark: SparkSession, data_dir: str,
                                   replicates: int = 10_000) -> DataFrame:
    """Per-bundle permutation-test p-value of r from random income reshuffles."""
    panel = Study(spark, data_dir).panel
    return correlation.permutation_pvalues(panel, ["bundle"], X, Y, replicates=replicates)


def bundle_scatter_points(spark: SparkSession, data_dir: str,
                          bundle: str | None = None) -> DataFrame:
    """Points of the income versus price-level scatter plot, labelled by zip."""
    panel = Study(spark, data_dir).panel
    if bundle is not None:
        panel = panel.where(F.col("bundle") == F.lit(bundle))
    return panel.select(
        "bundle", F.col("zipcode").alias("label"), F.col(X).alias("x"), F.col(Y).alias("y")
    )


def bundle_sign_tally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of bundles with negative, positive, zero or undefined r."""
    coeffs = bundle_coefficients(Study(spark, data_dir).panel)
    sign = (
        F.when(F.col("r").isNull(), "undefined")
        .when(F.col("r") < 0, "negative")
        .when(F.col("r") > 0, "positive")
        .otherwise("zero")
    )
    return coeffs.groupBy(sign.alias("sign")).agg(F.count(F.lit(1)).alias("n_bundles"))


def panel_grouped_by_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per bundle with its zip points sorted by zip.

    A bundle has at most one point per listed zip, so each list is bounded.
    """
    panel = Study(spark, data_dir).panel
    g = panel.groupBy("bundle").agg(
        F.array_sort(F.collect_list(F.struct("zipcode", X, Y))).alias("points")
    )
    return g.select("bundle", F.size("points").cast("int").alias("n_points"), "points")


def bundle_points(grouped: DataFrame, bundle: str | None = None) -> DataFrame:
    """Read the zip points of grouped panel rows back out as one row per point."""
    if bundle is not None:
        grouped = grouped.where(F.col("bundle") == F.lit(bundle))
    return grouped.select("bundle", F.inline("points"))


def distinct_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bundle text of the taxonomy or the panel, with product counts."""
    s = Study(spark, data_dir)
    tax = s.taxonomy.where(F.col("bundle").isNotNull()).groupBy("bundle").agg(
        F.countDistinct("uuid").alias("n_products")
    )
    in_panel = s.panel.select("bundle").distinct().withColumn("in_panel", F.lit(True))
    out = tax.join(in_panel, "bundle", "full")
    return out.select(
        "bundle",
        F.coalesce("n_products", F.lit(0)).cast("bigint").alias("n_products"),
        F.coalesce("in_panel", F.lit(False)).alias("in_panel"),
    )


def bundle_zone_value_export(spark: SparkSession, data_dir: str, bundle: str = "vegetables",
                             measure: str = X) -> DataFrame:
    """Write one bundle's zip to value file for the map jobs and read it back.

    The file is a headed two-column CSV (``zipcode,value``) in the layout the
    zone value reader expects; NULL values are empty fields.
    """
    if measure not in (X, Y):
        raise ValueError(f"measure must be {X!r} or {Y!r}")
    panel = Study(spark, data_dir).panel
    rows = panel.where(F.col("bundle") == F.lit(bundle)).select(
        "zipcode", F.col(measure).alias("value")
    )
    path = os.path.join(new_work_dir(spark, "zone_value_export"), f"{bundle}_{measure}.csv")
    sinks.write_csv(rows, path)
    from ..sources import text as text_sources

    back = text_sources.read_zone_value_file(spark, path)
    from ..operators import maps

    return maps.final_zone_values(back).select("zipcode", "value")
