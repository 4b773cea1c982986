"""Bundles, mean prices and the unit-free price index.

The price index of an observation is its price divided by the mean price of
its (bundle, normalized unit) group, so prices per gram, per millilitre and
per item become comparable. A zip's price level for a bundle (``food_metric``)
is the plain mean of its indices, all units pooled.

Two plans are offered:

* per-row: attach the bundle to every observation, aggregate the group means
  (partial aggregation, a tiny shuffle) and join them back by broadcast. This
  gives the indexed rows themselves.
* aggregate-first: count and sum prices per (zip, bundle, unit), straight
  after a broadcast join with a small taxonomy, or per (zip, product, unit)
  before a shuffle join with a large one. Because the mean depends only on
  (bundle, unit), ``mean(price / m)`` over a zip's rows equals
  ``sum(price) / m / count`` per unit, summed over units. The observations
  are scanned once and a product holding a large share of all rows collapses
  to one row per zip before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.stats import ratio
from ..session import has_at_most, materialized_broadcast

GROUP = ["bundle", "normalized_size_units"]


def taxonomy_lines(taxonomy: DataFrame) -> DataFrame:
    """The (uuid, bundle) pairs of the taxonomy, one per line, repeats kept."""
    return taxonomy.select("uuid", "bundle")


def attach_bundle(zoned: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Pair each row with every taxonomy line of its product (exact text).

    Unlisted or NULL products drop; a product on two lines gives two rows.
    """
    t = taxonomy_lines(taxonomy).where(F.col("uuid").isNotNull())
    return zoned.where(F.col("spec_uuid").isNotNull()).join(
        t, zoned["spec_uuid"] == t["uuid"], "inner"
    ).drop("uuid")


def priced_rows(with_bundle: DataFrame) -> DataFrame:
    """Rows that can be indexed: price, bundle and unit all present."""
    return with_bundle.where(
        F.col("price").isNotNull()
        & F.col("bundle").isNotNull()
        & F.col("normalized_size_units").isNotNull()
    )


def unit_means(priced: DataFrame) -> DataFrame:
    """Mean price and row count per (bundle, unit)."""
    return priced.groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg("price").alias("mean_price")
    )


def index_prices(priced: DataFrame, means: DataFrame | None = None) -> DataFrame:
    """Add ``mean_price`` and ``price_index = price / mean_price`` to each row."""
    if means is None:
        means = unit_means(priced)
    m = materialized_broadcast(means.select(*GROUP, "mean_price"))
    return priced.join(m, GROUP, "inner").withColumn(
        "price_index", ratio("price", "mean_price")
    )


def zone_level_from_rows(indexed: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Price level per (zip, bundle) from indexed rows: count and mean index."""
    keys = keys or ["zipcode", "bundle"]
    return indexed.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg("price_index").alias("food_metric")
    )


# ---------------------------------------------------------------- aggregate-first


def product_sums(zoned: DataFrame, extra_keys: list[str] | None = None) -> DataFrame:
    """Count and price sum per (zip, product, unit) of priceable zoned rows."""
    keys = (extra_keys or []) + ["zipcode", "spec_uuid", "normalized_size_units"]
    rows = zoned.where(
        F.col("zipcode").isNotNull()
        & F.col("spec_uuid").isNotNull()
        & F.col("price").isNotNull()
        & F.col("normalized_size_units").isNotNull()
    )
    return rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.sum("price").alias("s")
    )


def bundle_unit_sums(sums: DataFrame, taxonomy: DataFrame,
                     extra_keys: list[str] | None = None) -> DataFrame:
    """Count and price sum per (zip, bundle, unit), repeated listings counted."""
    keys = (extra_keys or []) + ["zipcode", "bundle", "normalized_size_units"]
    t = taxonomy_lines(taxonomy).where(F.col("uuid").isNotNull() & F.col("bundle").isNotNull())
    joined = sums.join(t, sums["spec_uuid"] == t["uuid"], "inner")
    return joined.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("s").alias("s"))


def zone_bundle_unit_sums(zoned: DataFrame, taxonomy: DataFrame,
                          extra_keys: list[str] | None = None) -> DataFrame:
    """Count and price sum per (zip, bundle, unit) of zoned rows.

    When the taxonomy is small enough to broadcast (its row count is
    checked), each row meets its bundles in a broadcast join and is summed
    per (zip, bundle, unit) straight away: one scan, one small shuffle.
    Otherwise rows are first summed per (zip, product, unit), which collapses
    frequent products before the shuffle join with the large taxonomy.
    """
    t = taxonomy_lines(taxonomy).where(F.col("uuid").isNotNull() & F.col("bundle").isNotNull())
    if not has_at_most(t):
        return bundle_unit_sums(product_sums(zoned, extra_keys), taxonomy, extra_keys)
    keys = (extra_keys or []) + ["zipcode", "bundle", "normalized_size_units"]
    rows = zoned.where(
        F.col("zipcode").isNotNull()
        & F.col("spec_uuid").isNotNull()
        & F.col("price").isNotNull()
        & F.col("normalized_size_units").isNotNull()
    )
    joined = rows.join(F.broadcast(t), rows["spec_uuid"] == t["uuid"], "inner")
    return joined.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.sum("price").alias("s"))


def zone_level_from_sums(zbu: DataFrame, extra_keys: list[str] | None = None,
                         whole_period_means: bool = False) -> DataFrame:
    """Price level per (zip, bundle) from per-unit sums.

    The mean price of each (bundle, unit) is taken over the zips' sums with a
    window (the sums table has one row per zip, bundle and unit, so each
    window group holds at most one row per zip), which avoids joining the
    sums with themselves. Units whose mean price is 0 have NULL indices and
    are left out of the mean; ``n_rows`` still counts their rows. With
    ``whole_period_means`` the mean prices ignore the extra keys (for example
    monthly levels against whole-period means).
    """
    extra = extra_keys or []
    w = Window.partitionBy(*([] if whole_period_means else extra), *GROUP)
    with_mean = zbu.withColumn("mean_price", ratio(F.sum("s").over(w), F.sum("n").over(w)))
    valid = F.col("mean_price").isNotNull() & (F.col("mean_price") != 0)
    return with_mean.groupBy(*extra, "zipcode", "bundle").agg(
        F.sum("n").alias("n_rows"),
        ratio(
            F.sum(F.when(valid, F.col("s") / F.col("mean_price"))),
            F.sum(F.when(valid, F.col("n"))),
        ).alias("food_metric"),
    )
