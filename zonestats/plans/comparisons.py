"""Price comparisons that hold something constant: the product, the kind of store, the neighbourhood.

Observations are summed in the scan, so each job reads them once and a
frequent product is one row per group before any shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.stats import ratio
from ..functions.text import utc_month
from ..operators import pricing
from .study import Study

#: Kinds of store that a place name can end in.
STORE_KINDS = ("market", "grocery", "foods", "mart", "superstore", "farm stand", "deli", "carniceria", "co-op")

ITEM = ["bundle", "spec_uuid", "normalized_size_units"]
EARTH_RADIUS_KM = 6371.0


def store_type(place_name: Column) -> Column:
    """The kind of store named furthest right; 'other' without one, 'unknown' for a missing or blank name."""
    name = F.regexp_replace(F.lower(place_name), r"\s+", " ")
    kind = F.regexp_extract(name, rf"^.*(?<![\p{{L}}\p{{N}}])({'|'.join(STORE_KINDS)})(?![\p{{L}}\p{{N}}])", 1)
    return F.when(F.coalesce(F.trim(name), F.lit("")) == "", "unknown").when(kind == "", "other").otherwise(kind)


def zone_price_level_by_store_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price level per zip, bundle and kind of store, against the mean prices of all stores together."""
    s = Study(spark, data_dir)
    rows = s.zoned.withColumn("store_type", store_type(F.col("place_name")))
    sums = pricing.zone_bundle_unit_sums(rows, s.taxonomy, ["store_type"])
    level = pricing.zone_level_from_sums(sums, ["store_type"], whole_period_means=True)
    everything = F.sum("n_rows").over(Window.partitionBy("zipcode", "bundle"))
    return level.select("zipcode", "bundle", "store_type", "n_rows", (F.col("n_rows") / everything).alias("row_share"), "food_metric")


def bundle_price_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly price index per bundle that follows the same products from month to month.

    A product's price in a month is its geometric mean. ``price_ratio`` is the
    geometric mean, over products that also have a price in the month before,
    of the change; ``index_level`` chains the ratios from 100 on, up to the
    first month that has none.
    """
    rows = Study(spark, data_dir).priced.where("price > 0")
    prices = rows.groupBy(*ITEM, utc_month("observed_at").alias("month")).agg(F.avg(F.ln("price")).alias("log_price"))
    of_item = Window.partitionBy(*ITEM).orderBy("month")
    follows = F.lag("month").over(of_item) == F.add_months("month", -1)
    prices = prices.withColumn("change", F.when(follows, F.col("log_price") - F.lag("log_price").over(of_item)))
    months = prices.groupBy("bundle", "month").agg(
        F.count("*").alias("n_items"), F.count("change").alias("n_matched"), F.avg("change").alias("change"))
    so_far = Window.partitionBy("bundle").orderBy("month")
    breaks = F.count_if(F.col("change").isNull()).over(so_far)  # the first month has no change either
    return months.select(
        "bundle", "month", "n_items", "n_matched", F.exp("change").alias("price_ratio"),
        F.when(breaks == 1, 100 * F.exp(F.coalesce(F.sum("change").over(so_far), F.lit(0.0)))).alias("index_level"))


def like_product_income_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much dearer the same product is, in the same month, where incomes are higher.

    The slope of log price on log income within groups of one product, unit
    and month, with a standard error that allows for errors shared inside a
    zip. Computed from sums per group and zip.
    """
    s = Study(spark, data_dir)
    income = s.weighted_income.where("weighted_agi > 0").select("zipcode", F.ln("weighted_agi").alias("income"))
    cells = s.priced.where("price > 0").groupBy(*ITEM, utc_month("observed_at").alias("month"), "zipcode").agg(
        F.count("*").alias("n"), F.sum(F.ln("price")).alias("prices"))
    group = Window.partitionBy(*ITEM, "month")
    n = F.sum("n").over(group)
    mixed = F.max("income").over(group) > F.min("income").over(group)
    x = F.when(mixed, F.col("income") - F.sum(F.col("income") * F.col("n")).over(group) / n).otherwise(0.0)
    cells = cells.join(income, "zipcode").select("bundle", "zipcode", "n", x.alias("x"), (F.col("prices") - F.col("n") * F.sum("prices").over(group) / n).alias("y"))
    zips = cells.groupBy("bundle", "zipcode").agg(
        F.sum("n").alias("n"), F.sum(F.col("x") * F.col("y")).alias("xy"), F.sum(F.col("n") * F.col("x") * F.col("x")).alias("xx"))
    bundle = Window.partitionBy("bundle")
    zips = zips.withColumn("slope", ratio(F.sum("xy").over(bundle), F.sum("xx").over(bundle)))
    size = lambda c: F.when(F.abs(c) < 1e-9, 0.0).otherwise(c)
    return zips.groupBy("bundle").agg(
        F.sum("n").alias("n_rows"), F.count("*").alias("n_zones"), size(F.max("slope")).alias("elasticity"),
        size(ratio(F.sqrt(F.sum(F.pow(F.col("xy") - F.col("slope") * F.col("xx"), F.lit(2)))), F.sum("xx"))).alias("std_error"))


def _shared_weights(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per bundle and pair of zips, the summed weight of the items they share, from rows of one item each.

    A task keeps one number per pair of study zips and bundle.
    """
    weights: dict[tuple[str, str, str], float] = {}
    rests: dict[tuple[str, str], float] = {}
    for batch in batches:
        for bundle, cells in zip(batch["bundle"], batch["cells"], strict=True):
            names = [c["zipcode"] for c in cells]
            n, prices = (np.array([c[k] for c in cells], float) for k in ("n", "prices"))
            for a, row, rest in zip(names, np.outer(n, n) / n.sum(), prices - n * prices.sum() / n.sum(), strict=True):
                rests[bundle, a] = rests.get((bundle, a), 0.0) + rest
                for b, w in zip(names, row, strict=True):
                    weights[bundle, a, b] = weights.get((bundle, a, b), 0.0) + w
    rows = [(*k, w, rests[k[:2]] if k[1] == k[2] else 0.0) for k, w in weights.items()]
    yield pd.DataFrame(rows, columns=["bundle", "zipcode", "other", "weight", "rest"])


def _zip_effects(rows: pd.DataFrame) -> pd.DataFrame:
    """Least-squares zip effects of one bundle, from the summed weights of its pairs of zips."""
    zips = sorted(set(rows["zipcode"]))
    place = {z: k for k, z in enumerate(zips)}
    at = rows["zipcode"].map(place).to_numpy(), rows["other"].map(place).to_numpy()
    shared, rest = np.zeros((len(zips), len(zips))), np.zeros(len(zips))
    shared[at] = rows["weight"]
    np.add.at(rest, at[0], rows["rest"])
    n = shared.sum(axis=1)  # an item's weights of one zip add up to its rows there
    group = np.arange(len(zips))
    while (least := np.where(shared > 0, group, len(zips)).min(axis=1)).tolist() != group.tolist():
        group = least
    effect = np.zeros(len(zips))
    for g in set(group):
        own = np.flatnonzero(group == g)
        system = np.diag(n[own]) - shared[np.ix_(own, own)]
        # effects are free up to a constant, which the row-weighted mean of 0 settles
        effect[own] = np.linalg.solve(system + np.outer(n[own], n[own]) / n[own].sum(), rest[own])
    return pd.DataFrame({
        "zipcode": zips, "bundle": rows["bundle"].iloc[0], "n_rows": np.rint(n).astype("int64"),
        "group_zip": [zips[g] for g in group], "price_level": np.exp(effect)})


def like_product_levels(rows: DataFrame) -> DataFrame:
    """Zip price levels per bundle that compare each item only with itself elsewhere.

    ``rows`` has bundle, spec_uuid, normalized_size_units, zipcode and a price
    above 0. The logarithm of price is fitted as item effect plus zip effect by
    least squares. Zips that share items, directly or through others, form a
    group (named by its smallest zip), and levels compare only inside it. The
    item effects are eliminated item by item, so what remains is one small
    system per bundle, as large as the list of zips.
    """
    cells = rows.groupBy(*ITEM, "zipcode").agg(F.count("*").alias("n"), F.sum(F.ln("price")).alias("prices"))
    items = cells.groupBy(*ITEM).agg(F.collect_list(F.struct("zipcode", "n", "prices")).alias("cells")).select("bundle", "cells")
    weights = items.mapInPandas(_shared_weights, "bundle string, zipcode string, other string, weight double, rest double")
    weights = weights.groupBy("bundle", "zipcode", "other").agg(F.sum("weight").alias("weight"), F.sum("rest").alias("rest"))
    return weights.groupBy("bundle").applyInPandas(_zip_effects, "zipcode string, bundle string, n_rows long, group_zip string, price_level double")


def like_product_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price level of each zip and bundle on like products only."""
    return like_product_levels(Study(spark, data_dir).priced.where("price > 0"))


def distance_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Great-circle distance of two points in degrees."""
    half = lambda a, b: F.pow(F.sin(F.radians(a - b) / 2), F.lit(2))
    h = half(lat_a, lat_b) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half(lon_a, lon_b)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def neighbouring_zips(centroids: DataFrame, km: float) -> DataFrame:
    """(zipcode, other): ordered pairs of different zips at most ``km`` apart, met in bands of latitude."""
    band = F.floor(F.col("latitude").cast("double") / (km / 111.0))
    points = centroids.select("zipcode", F.col("latitude").cast("double").alias("lat"), F.col("longitude").cast("double").alias("lon"), band.alias("band"))
    near = points.select(F.col("zipcode").alias("other"), F.col("lat").alias("other_lat"), F.col("lon").alias("other_lon"), F.explode(F.sequence(F.col("band") - 1, F.col("band") + 1)).alias("band"))
    close = distance_km(F.col("lat"), F.col("lon"), F.col("other_lat"), F.col("other_lon")) <= km
    return points.join(near, "band").where("zipcode <> other").where(close).select("zipcode", "other")


def bundle_price_spatial_autocorrelation(spark: SparkSession, data_dir: str, km: float = 5.0) -> DataFrame:
    """Moran's I of price levels per bundle over zips at most ``km`` apart, with its z score.

    Near 0 if neighbours are as alike as any zips; the income correlation takes
    zips as independent, which a high value speaks against.
    """
    s = Study(spark, data_dir)
    bundle = Window.partitionBy("bundle")
    metric = F.col("food_metric")
    d = F.when(F.max(metric).over(bundle) > F.min(metric).over(bundle), metric - F.avg(metric).over(bundle)).otherwise(0.0)
    level = s.zone_level().where(metric.isNotNull()).select("bundle", "zipcode", d.alias("d"))
    pairs = neighbouring_zips(s.tables.centroids, km).join(level.select("bundle", F.col("zipcode").alias("other"), F.col("d").alias("other_d")), "other")
    around = pairs.groupBy("bundle", "zipcode").agg(F.count("*").alias("k"), F.sum("other_d").alias("around"))
    sums = level.join(around, ["bundle", "zipcode"], "left").na.fill(0, ["k", "around"]).groupBy("bundle").agg(
        F.count("*").alias("n_zones"), F.sum("k").alias("w"), F.sum(F.col("k") * F.col("k")).alias("kk"),
        F.sum(F.col("d") * F.col("around")).alias("dd"), F.sum(F.col("d") * F.col("d")).alias("squares"))
    n, w, kk = (F.col(c).cast("double") for c in ("n_zones", "w", "kk"))
    moran = ratio(n * F.col("dd"), w * F.col("squares"))
    variance = ratio(2 * n * n * w - 4 * n * kk + 3 * w * w, w * w * (n * n - 1)) - ratio(F.lit(1.0), (n - 1) * (n - 1))
    z = F.when(w < n * (n - 1), ratio(moran + ratio(F.lit(1.0), n - 1), F.sqrt(variance)))
    return sums.select("bundle", "n_zones", (F.col("w") / 2).cast("long").alias("n_pairs"), moran.alias("moran_i"), z.alias("z_score"))
