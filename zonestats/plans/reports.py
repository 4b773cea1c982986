"""Data-quality and profiling reports over the study inputs and stages.

Reports aggregate before they join: per-row facts are reduced by a grouped
count or sum (combined map-side) and only the small summaries meet each
other. Row-level listings (quarantine, outliers) are plain filters.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import parse_decimal, utc_month
from ..operators import cleaning, dedupe, income, pricing, zones
from ..session import computed_once, new_work_dir
from ..sources.sinks import write_and_reload
from .study import Study

LATENESS_SECONDS = 2 * 24 * 3600


def _delay_seconds() -> F.Column:
    """Whole seconds from observation to receipt, rounded toward zero."""
    micros = F.unix_micros("received_at") - F.unix_micros("observed_at")
    return F.when(micros >= 0, F.floor(micros / 1_000_000)).otherwise(
        F.ceil(micros / 1_000_000)
    ).cast("bigint")


def _is_late(lateness_seconds: int = LATENESS_SECONDS) -> F.Column:
    micros = F.unix_micros("received_at") - F.unix_micros("observed_at")
    return micros > F.lit(lateness_seconds * 1_000_000)


def late_observation_report(spark: SparkSession, data_dir: str,
                            lateness_seconds: int = LATENESS_SECONDS) -> DataFrame:
    """Per month of observation: records, late and early arrivals, longest delay."""
    raw = Study(spark, data_dir).tables.observations
    early = F.col("received_at") < F.col("observed_at")
    return raw.groupBy(utc_month("observed_at").alias("month")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(_is_late(lateness_seconds), 1)).alias("n_late"),
        F.count(F.when(early, 1)).alias("n_early"),
        F.max(_delay_seconds()).alias("max_delay_seconds"),
    )


def top_products_by_observations(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` products with the most records, their share and taxonomy listing."""
    s = Study(spark, data_dir)
    raw = s.tables.observations
    total = raw.agg(F.count(F.lit(1))).scalar()
    counts = raw.where(F.col("spec_uuid").isNotNull()).groupBy("spec_uuid").agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    top = counts.orderBy(F.desc("n_rows"), F.asc("spec_uuid")).limit(k)
    listed = s.taxonomy.select(F.col("uuid").alias("spec_uuid")).join(
        F.broadcast(top.select("spec_uuid")), "spec_uuid", "left_semi"
    ).distinct().withColumn("in_taxonomy", F.lit(True))
    ranked = top.select(
        "spec_uuid", "n_rows",
        F.row_number().over(Window.orderBy(F.desc("n_rows"), F.asc("spec_uuid")))
        .cast("int").alias("rank"),
    )
    out = ranked.join(listed, "spec_uuid", "left")
    return out.select(
        "rank", "spec_uuid", "n_rows",
        (F.col("n_rows") / total).alias("share"),
        F.coalesce("in_taxonomy", F.lit(False)).alias("in_taxonomy"),
    )


def zone_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listed zip: centroid, assigned rows, indexed rows, bundles, income, panel rows."""
    s = Study(spark, data_dir)
    # the only pass over the observations; all counts follow from these sums
    per_product = computed_once(s.zoned.groupBy("zipcode", "spec_uuid", "normalized_size_units").agg(
        F.count(F.lit(1)).alias("n_assigned"), F.count("price").alias("n"), F.sum("price").alias("s")
    ))
    assigned = per_product.groupBy("zipcode").agg(F.sum("n_assigned").alias("n_assigned"))
    priced = per_product.where((F.col("n") > 0) & F.col("normalized_size_units").isNotNull())
    zbu = pricing.bundle_unit_sums(priced.drop("n_assigned"), s.taxonomy)
    indexed = zbu.groupBy("zipcode").agg(
        F.sum("n").alias("n_indexed"), F.countDistinct("bundle").alias("n_bundles")
    )
    level = pricing.zone_level_from_sums(zbu)
    panel_rows = s.panel_of(level).groupBy("zipcode").agg(F.count(F.lit(1)).alias("n_panel_rows"))
    has_income = s.weighted_income.select("zipcode", F.lit(True).alias("has_income"))
    cells = s.cells.select("zipcode", (F.col("lat_key").isNotNull() & F.col("lon_key").isNotNull()).alias("has_centroid"))
    out = (
        cells.join(assigned, "zipcode", "left")
        .join(indexed, "zipcode", "left")
        .join(has_income, "zipcode", "left")
        .join(panel_rows, "zipcode", "left")
    )
    zero = F.lit(0).cast("bigint")
    return out.select(
        "zipcode", "has_centroid",
        F.coalesce("n_assigned", zero).alias("n_assigned"),
        F.coalesce("n_indexed", zero).cast("bigint").alias("n_indexed"),
        F.coalesce("n_bundles", zero).cast("bigint").alias("n_bundles"),
        F.coalesce("has_income", F.lit(False)).alias("has_income"),
        F.coalesce("n_panel_rows", zero).alias("n_panel_rows"),
    )


def cell_collision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coordinate cells shared by two or more listed zips, with the winning zip."""
    return zones.cell_collisions(Study(spark, data_dir).cells)


def taxonomy_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products whose taxonomy lines disagree on the bundle, and their record counts."""
    s = Study(spark, data_dir)
    per_uuid = s.taxonomy.where(F.col("uuid").isNotNull()).groupBy("uuid").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.array_sort(F.collect_set("bundle")).alias("bundles"),
        F.max(F.col("bundle").isNull()).alias("has_null_bundle"),
    )
    conflicts = per_uuid.where(
        (F.size("bundles") + F.col("has_null_bundle").cast("int")) >= 2
    )
    obs = s.tables.observations.where(F.col("spec_uuid").isNotNull()).groupBy(
        F.col("spec_uuid").alias("uuid")
    ).agg(F.count(F.lit(1)).alias("n_observations"))
    out = conflicts.join(obs, "uuid", "left")
    return out.select(
        "uuid", "n_lines", "bundles", "has_null_bundle",
        F.coalesce("n_observations", F.lit(0)).cast("bigint").alias("n_observations"),
    )


def income_zone_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listed zip: in-state and other rows, suppressed cells and missing income."""
    s = Study(spark, data_dir)
    return income.income_quality(s.tables.income, s.zips, s.state)


def zone_income_brackets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listed zip and income bracket: returns and their share of the zip's returns."""
    return income.bracket_shares(Study(spark, data_dir).qualifying_income)


def _price_parts(s: Study) -> DataFrame:
    """Per (zip, product, unit) price summaries joined with the product's bundles.

    Count, mean, minimum, maximum and sum of squared deviations (``m2``) of the
    prices, computed in the scan's partial aggregation before the taxonomy
    join, so a heavily observed product is one row per zip when it meets it.
    """
    rows = s.zoned.where(
        F.col("price").isNotNull() & F.col("spec_uuid").isNotNull()
        & F.col("normalized_size_units").isNotNull()
    )
    parts = rows.groupBy("zipcode", "spec_uuid", "normalized_size_units").agg(
        F.count(F.lit(1)).alias("n"), F.avg("price").alias("m"),
        (F.var_pop("price") * F.count(F.lit(1))).alias("m2"),
        F.min("price").alias("lo"), F.max("price").alias("hi"),
    )
    tax = s.taxonomy.where(F.col("uuid").isNotNull() & F.col("bundle").isNotNull()).select("uuid", "bundle")
    return parts.join(tax, parts["spec_uuid"] == tax["uuid"], "inner").drop("uuid")


def _merged_spread(parts: DataFrame, keys: list[str], n: str, m: str, m2: str) -> DataFrame:
    """Merge per-part (count, mean, squared deviations) into per-group totals, exactly."""
    totals = parts.groupBy(*keys).agg(
        F.sum(n).alias("_n"), (F.sum(F.col(n) * F.col(m)) / F.sum(n)).alias("_mean")
    )
    spread = parts.join(totals, keys).groupBy(*keys, "_n", "_mean").agg(
        (F.sum(m2) + F.sum(F.col(n) * (F.col(m) - F.col("_mean")) ** 2)).alias("_m2")
    )
    return spread.withColumn(
        "_sd", F.when(F.col("_n") > 1, F.sqrt(F.greatest(F.col("_m2"), F.lit(0.0)) / (F.col("_n") - 1)))
    )


def bundle_unit_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, range, mean and spread of indexed prices per bundle and unit.

    Prices are first summarised per (zip, product, unit) in the scan's
    partial aggregation (count, mean, min, max and sum of squared
    deviations), so a product holding a large share of the rows collapses
    before it meets the taxonomy. The per-bundle spread merges those parts
    exactly: the squared deviations of each part plus each part's count times
    its squared distance from the bundle mean.
    """
    parts = computed_once(_price_parts(Study(spark, data_dir)))
    keys = ["bundle", "normalized_size_units"]
    totals = parts.groupBy(*keys).agg(
        F.sum("n").alias("n_rows"),
        F.countDistinct("zipcode").alias("n_zones"),
        F.min("lo").alias("min_price"),
        F.max("hi").alias("max_price"),
        (F.sum(F.col("n") * F.col("m")) / F.sum("n")).alias("mean_price"),
    )
    spread = parts.join(totals.select(*keys, "mean_price"), keys).groupBy(*keys).agg(
        (F.sum("m2") + F.sum(F.col("n") * (F.col("m") - F.col("mean_price")) ** 2)).alias("_m2")
    )
    out = totals.join(spread, keys)
    return out.select(
        *keys, "n_rows", "n_zones", "min_price", "max_price", "mean_price",
        F.when(F.col("n_rows") > 1, F.sqrt(F.col("_m2") / (F.col("n_rows") - 1))).alias("stddev_price"),
    )


def zone_bundle_price_dispersion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread of the price index within each zip and bundle.

    A unit's indices are its prices over the unit's mean price, so their
    count, mean and squared deviations follow from the price summaries of
    each (zip, bundle, unit); those are merged across units exactly. Units
    whose mean price is 0 have no indices and are left out.
    """
    parts = computed_once(_price_parts(Study(spark, data_dir)))
    g = ["bundle", "normalized_size_units"]
    per_unit = _merged_spread(parts, ["zipcode", *g], "n", "m", "m2").select(
        "zipcode", *g, F.col("_n").alias("n"), F.col("_mean").alias("m"), F.col("_m2").alias("m2")
    )
    w = Window.partitionBy(*g)
    scaled = per_unit.withColumn("_mu", F.sum(F.col("n") * F.col("m")).over(w) / F.sum("n").over(w)).where(
        F.col("_mu").isNotNull() & (F.col("_mu") != 0)
    ).select(
        "zipcode", "bundle", "normalized_size_units", "n",
        (F.col("m") / F.col("_mu")).alias("mi"), (F.col("m2") / (F.col("_mu") * F.col("_mu"))).alias("m2i"),
    )
    merged = _merged_spread(scaled, ["zipcode", "bundle"], "n", "mi", "m2i")
    units = scaled.groupBy("zipcode", "bundle").agg(F.countDistinct("normalized_size_units").alias("n_units"))
    return merged.join(units, ["zipcode", "bundle"]).select(
        "zipcode", "bundle", F.col("_n").alias("n_rows"), F.col("_mean").alias("mean_index"),
        F.col("_sd").alias("stddev_index"), "n_units",
    )


def store_price_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price level per store within each zip and bundle, to separate store from zip effects.

    Stores are told apart by their name as typed (exact text); records with
    no store name form their own NULL group.
    """
    idx = Study(spark, data_dir).indexed
    return idx.groupBy("zipcode", "bundle", "place_name").agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg("price_index").alias("food_metric")
    )


def zone_product_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, min and max observed price per zip, product and unit (no taxonomy)."""
    z = Study(spark, data_dir).zoned.where(
        F.col("price").isNotNull() & F.col("spec_uuid").isNotNull()
        & F.col("normalized_size_units").isNotNull()
    )
    return z.groupBy("zipcode", "spec_uuid", "normalized_size_units").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg("price").alias("mean_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )


def coordinate_precision_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """By decimals in the latitude text, clean rows and rows that get a zone."""
    z = Study(spark, data_dir).zoned_all
    lat = F.col("loc_lat")
    pos = F.instr(lat, ".")
    decimals = F.when(lat.isNull(), F.lit(None)).when(pos == 0, F.lit(0)).otherwise(
        F.length(lat) - pos
    ).cast("int")
    return z.groupBy(decimals.alias("decimals")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("zipcode").alias("n_zoned"),
    )


def price_outlier_report(spark: SparkSession, data_dir: str, low: float = 0.1,
                         high: float = 10.0) -> DataFrame:
    """Indexed rows whose price index is below ``low`` or above ``high``."""
    idx = Study(spark, data_dir).indexed
    side = F.when(F.col("price_index") < low, "low").when(F.col("price_index") > high, "high")
    return idx.where(F.col("price_index").isNotNull()).withColumn("side", side).where(
        F.col("side").isNotNull()
    ).select(
        "observation_id", "zipcode", "bundle", "normalized_size_units",
        "price", "mean_price", "price_index", "side",
    )


OUTCOMES = ["shifted", "no_price_text", "no_zone", "unknown_product", "bad_price",
            "no_bundle_or_unit", "indexed"]


def _stack(counts: dict[str, F.Column]) -> list[F.Column]:
    """Aggregates named by outcome, for unpivoting into (outcome, n_rows) rows."""
    return [c.alias(name) for name, c in counts.items()]


def _unpivot(df: DataFrame, names: list[str]) -> DataFrame:
    return df.unpivot([], names, "outcome", "n_rows")


def observation_outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record counted once under the first outcome that applies."""
    s = Study(spark, data_dir)
    price_text = F.col("normalized_price")
    rows = zones.assign_zone(s.raw.withColumn("price", parse_decimal("normalized_price")), s.cells)
    early = (
        F.when(price_text.isin(*cleaning.SHIFT_MARKERS), "shifted")
        .when(price_text.isNull(), "no_price_text")
        .when(F.col("zipcode").isNull(), "no_zone")
    )
    # rows settled early need no product, so they form one group per outcome
    rows = rows.withColumn("_early", early)
    later = lambda c: F.when(F.col("_early").isNull(), c)
    per_product = rows.groupBy(
        "_early",
        later(F.col("spec_uuid")).alias("spec_uuid"),
        later(F.col("price").isNull()).alias("_no_price"),
        later(F.col("normalized_size_units").isNull()).alias("_no_unit"),
    ).agg(F.count(F.lit(1)).alias("_n"))
    tax = s.taxonomy.where(F.col("uuid").isNotNull()).groupBy("uuid").agg(
        F.max(F.col("bundle").isNotNull()).alias("_has_bundle")
    )
    outcome = (
        F.when(F.col("_early").isNotNull(), F.col("_early"))
        .when(F.col("uuid").isNull(), "unknown_product")
        .when(F.col("_no_price"), "bad_price")
        .when(F.col("_no_unit") | ~F.col("_has_bundle"), "no_bundle_or_unit")
        .otherwise("indexed")
    )
    counts = per_product.join(tax, per_product["spec_uuid"] == tax["uuid"], "left").agg(*_stack({
        name: F.coalesce(F.sum(F.when(outcome == name, F.col("_n"))), F.lit(0)) for name in OUTCOMES
    }))
    rows = _unpivot(counts, OUTCOMES)
    return rows.select("outcome", F.col("n_rows").cast("bigint").alias("n_rows"))


def observation_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine table: records that cannot be priced, with the reason, all raw columns kept."""
    path = os.path.join(new_work_dir(spark, "quarantine"), "records")
    return write_and_reload(spark, cleaning.quarantined_observations(Study(spark, data_dir).raw), path)


def duplicate_observation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observation ids delivered more than once: copies, distinct rows, receipt range."""
    return dedupe.duplicate_ids(Study(spark, data_dir).raw)


def approx_bundle_price_quantiles(spark: SparkSession, data_dir: str,
                                  accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of prices per bundle and unit.

    ``percentile_approx`` keeps a bounded sketch per group with partial
    aggregation; its rank error is at most ``n / accuracy``.
    """
    priced = Study(spark, data_dir).priced
    q = F.percentile_approx("price", [0.5, 0.9], accuracy)
    return priced.groupBy("bundle", "normalized_size_units").agg(
        F.count(F.lit(1)).alias("n_rows"), q.alias("_q")
    ).select(
        "bundle", "normalized_size_units", "n_rows",
        F.get(F.col("_q"), 0).alias("p50"), F.get(F.col("_q"), 1).alias("p90"),
    )


def approx_distinct_per_zone(spark: SparkSession, data_dir: str, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct products and stores per zip (HyperLogLog++ sketches)."""
    z = Study(spark, data_dir).zoned
    return z.groupBy("zipcode").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("spec_uuid", rsd).alias("approx_products"),
        F.approx_count_distinct("place_name", rsd).alias("approx_places"),
    )


def approx_top_products(spark: SparkSession, data_dir: str, support: float = 0.01) -> DataFrame:
    """Products holding at least ``support`` of all records, with their counts.

    One scan computes every product's count and the grand total together
    (a rollup); counts are combined map-side, so a product holding a large
    share of the rows never concentrates in one task. The counts are exact,
    which meets any approximate bound.
    """
    raw = Study(spark, data_dir).raw
    rolled = raw.rollup("spec_uuid").agg(
        F.count(F.lit(1)).alias("n"), F.grouping_id().alias("_g")
    )
    total = rolled.where(F.col("_g") == 1).select("n").scalar()
    products = rolled.where((F.col("_g") == 0) & F.col("spec_uuid").isNotNull())
    return products.where(F.col("n") > F.lit(support) * total).select(
        "spec_uuid", F.col("n").alias("approx_rows")
    )
