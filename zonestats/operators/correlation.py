"""Per-group correlation statistics over (x, y) points.

All coefficients come from one grouped aggregate with partial aggregation,
so every group is computed in a single pass, however many groups there are.
Resampling statistics (permutation test, bootstrap) generate their
replicates as rows spread over the cluster and reuse the same aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.stats import clamp_unit, pair_count, pearson_r, varies

#: Two-sided 95% quantile of the standard normal distribution.
Z_95 = 1.959964


def grouped_pearson(df: DataFrame, keys: list[str], x: str, y: str,
                    n_name: str = "n_zones", r_name: str = "r") -> DataFrame:
    """One row per group: pair count and Pearson r (NULL when undefined)."""
    return df.groupBy(*keys).agg(
        pair_count(x, y).alias(n_name), pearson_r(x, y).alias(r_name)
    )


def grouped_weighted_pearson(df: DataFrame, keys: list[str], x: str, y: str, w: str) -> DataFrame:
    """Weighted Pearson r per group over rows with x, y and a positive weight.

    Values are centred on their weighted group means first (a window over
    each group, which holds one row per zip), then the weighted moments are
    summed. ``n_zones`` counts the rows used, ``weight`` sums their weights.
    """
    rows = df.where(F.col(x).isNotNull() & F.col(y).isNotNull() & (F.col(w) > 0))
    g = Window.partitionBy(*keys)
    tw = F.sum(w).over(g)
    c = rows.select(
        *keys, F.col(w).cast("double").alias("_w"),
        (F.sum(F.col(w) * F.col(x)).over(g) / tw).alias("_mx"),
        (F.sum(F.col(w) * F.col(y)).over(g) / tw).alias("_my"), x, y,
    ).select("*", (F.col(x) - F.col("_mx")).alias("_x"), (F.col(y) - F.col("_my")).alias("_y"))
    sxx = F.sum(F.col("_w") * F.col("_x") * F.col("_x"))
    syy = F.sum(F.col("_w") * F.col("_y") * F.col("_y"))
    sxy = F.sum(F.col("_w") * F.col("_x") * F.col("_y"))
    spread = varies(sxx, F.sum("_w"), F.max("_mx")) & varies(syy, F.sum("_w"), F.max("_my"))
    r = F.when((F.count(F.lit(1)) >= 2) & spread, sxy / F.sqrt(sxx * syy))
    return c.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_zones"), F.sum("_w").alias("weight"), clamp_unit(r).alias("r")
    )


def fisher_interval(coeffs: DataFrame, z: float = Z_95, r: str = "r",
                    n: str = "n_zones") -> DataFrame:
    """Add ``r_low``/``r_high``: the Fisher-z confidence interval of ``r``."""
    ok = F.col(r).isNotNull() & (F.col(n) >= 4) & (F.abs(F.col(r)) < 1)
    zr = F.atanh(F.col(r))
    se = F.lit(1.0) / F.sqrt(F.col(n) - 3)
    return coeffs.withColumn("r_low", F.when(ok, F.tanh(zr - z * se))).withColumn(
        "r_high", F.when(ok, F.tanh(zr + z * se))
    )


def _mid_rank(keys: list[str], col: str) -> F.Column:
    """Rank of ``col`` within its group, ties sharing the mean of their ranks.

    Values tie when they agree in 12 significant digits.
    """
    value = F.format_string("%.11e", F.col(col).cast("double")).cast("double")
    w = Window.partitionBy(*keys).orderBy(value)
    ties = Window.partitionBy(*keys, value)
    return F.rank().over(w) + (F.count(F.lit(1)).over(ties) - 1) / 2.0


def grouped_spearman(df: DataFrame, keys: list[str], x: str, y: str) -> DataFrame:
    """One row per group: pair count and Spearman rho over complete pairs."""
    groups = df.select(*keys).distinct()
    pairs = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    ranked = pairs.select(
        *keys, _mid_rank(keys, x).alias("_rx"), _mid_rank(keys, y).alias("_ry")
    )
    rho = ranked.groupBy(*keys).agg(
        pair_count("_rx", "_ry").alias("n_zones"), pearson_r("_rx", "_ry").alias("rho")
    )
    out = groups.join(rho, keys, "left")
    return out.select(*keys, F.coalesce("n_zones", F.lit(0)).alias("n_zones"), "rho")


def grouped_regression(df: DataFrame, keys: list[str], x: str, y: str) -> DataFrame:
    """One row per group: least-squares slope and intercept of y on x, and r^2."""
    n = pair_count(x, y)
    sxx = F.regr_sxx(F.col(y), F.col(x))
    syy = F.regr_syy(F.col(y), F.col(x))
    fit = (n >= 2) & varies(sxx, n, F.regr_avgx(F.col(y), F.col(x)))
    r = pearson_r(x, y)
    return df.groupBy(*keys).agg(
        n.alias("n_zones"),
        F.when(fit, F.regr_slope(F.col(y), F.col(x))).alias("slope"),
        F.when(fit, F.regr_intercept(F.col(y), F.col(x))).alias("intercept"),
        F.when(fit & varies(syy, n, F.regr_avgy(F.col(y), F.col(x))), r * r).alias("r2"),
    )


def _centered_points(df: DataFrame, keys: list[str], x: str, y: str) -> DataFrame:
    """Per group: its complete pairs centred on the group means, as one array.

    A group holds one point per zip, so the array is bounded by the number of
    listed zips. Centring leaves r unchanged and keeps the sums accurate.
    """
    pairs = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    w = Window.partitionBy(*keys)
    centred = pairs.select(
        *keys,
        (F.col(x) - F.avg(x).over(w)).alias("_x"),
        (F.col(y) - F.avg(y).over(w)).alias("_y"),
    )
    return centred.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct("_x", "_y"))).alias("_pts")
    )


def _replicates(pts: DataFrame, keys: list[str], replicates: int, slices: int) -> DataFrame:
    """Rows ``(group, _rep)`` for replicates 0..replicates-1 of every group.

    The small per-group rows are first spread over ``slices`` tasks, then each
    task expands its share of replicate numbers, so no large data moves.
    """
    per_slice = -(-replicates // slices)
    spread = pts.select("*", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("_slice"))
    spread = spread.repartition(slices, *keys, "_slice")
    reps = spread.select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(per_slice - 1))).alias("_k")
    ).withColumn("_rep", F.col("_slice") * per_slice + F.col("_k"))
    return reps.where(F.col("_rep") < replicates).drop("_slice", "_k")


def _sum(arr: F.Column) -> F.Column:
    return F.aggregate(arr, F.lit(0.0), lambda acc, v: acc + v)


def _r_of_points(p: F.Column) -> F.Column:
    """Pearson r of an array of (_x, _y) structs, NULL when undefined."""
    n = F.size(p).cast("double")
    sx = _sum(F.transform(p, lambda e: e["_x"]))
    sy = _sum(F.transform(p, lambda e: e["_y"]))
    cxx = _sum(F.transform(p, lambda e: e["_x"] * e["_x"])) - sx * sx / n
    cyy = _sum(F.transform(p, lambda e: e["_y"] * e["_y"])) - sy * sy / n
    cxy = _sum(F.transform(p, lambda e: e["_x"] * e["_y"])) - sx * sy / n
    r = F.when((n >= 2) & (cxx > 1e-300) & (cyy > 1e-300), cxy / F.sqrt(cxx * cyy))
    return clamp_unit(r)


def permutation_pvalues(df: DataFrame, keys: list[str], x: str, y: str,
                        replicates: int = 10_000, seed: int = 7,
                        slices: int = 64) -> DataFrame:
    """Monte-Carlo permutation test of the Pearson r of each group.

    Each replicate pairs the group's x values with a permutation of its y
    values: the y values are sorted by a hash of (seed, replicate, position),
    so every replicate is reproducible when a task is recomputed. With both
    variables centred, a permutation leaves both variances unchanged, so
    ``|r_perm| >= |r|`` is the same test as ``|sum x*y_perm| >= |sum x*y|``.
    The p-value estimates the share of all pairings passing it, the observed
    pairing included.
    """
    observed = grouped_pearson(df, keys, x, y)
    pts = _centered_points(df, keys, x, y).join(
        observed.where(F.col("r").isNotNull()).select(*keys, "r"), keys
    ).select(
        *keys,
        F.transform("_pts", lambda e: e["_x"]).alias("_xs"),
        F.transform("_pts", lambda e: e["_y"]).alias("_ys"),
    ).withColumn(
        "_sxy", _sum(F.zip_with("_xs", "_ys", lambda a, b: a * b))
    )
    reps = _replicates(pts, keys, replicates, slices)
    ys = F.transform(
        F.array_sort(F.transform("_ys", lambda v, i: F.struct(
            F.xxhash64(F.lit(seed), F.col("_rep"), i).alias("k"), v.alias("y")))),
        lambda s: s["y"],
    )
    sxy_perm = _sum(F.zip_with(F.col("_xs"), ys, lambda a, b: a * b))
    tol = F.lit(1e-9) * F.abs(F.col("_sxy"))
    hit = (F.abs(sxy_perm) >= F.abs(F.col("_sxy")) - tol).cast("int")
    hits = reps.select(*keys, hit.alias("_hit")).groupBy(*keys).agg(F.sum("_hit").alias("_hits"))
    out = observed.join(hits, keys, "left")
    return out.select(
        *keys, "n_zones", "r",
        F.when(F.col("r").isNotNull(), F.col("_hits") / F.lit(float(replicates))).alias("p_value"),
    )


def bootstrap_interval(df: DataFrame, keys: list[str], x: str, y: str,
                       replicates: int = 2_000, level: float = 0.95, seed: int = 11,
                       slices: int = 64) -> DataFrame:
    """Percentile bootstrap interval of the Pearson r of each group.

    A replicate draws as many points as the group has, with replacement, at
    positions given by a hash of (seed, replicate, draw), and computes r. The
    interval holds the central ``level`` share of the replicate coefficients;
    replicates whose resample has a constant variable have no r and are left
    out (``n_replicates`` counts those kept).
    """
    observed = grouped_pearson(df, keys, x, y)
    pts = _centered_points(df, keys, x, y)
    reps = _replicates(pts, keys, replicates, slices)
    n = F.size("_pts")
    draws = F.transform(
        F.sequence(F.lit(0), n - 1),
        lambda i: F.get(F.col("_pts"), F.pmod(F.xxhash64(F.lit(seed), F.col("_rep"), i), n).cast("int")),
    )
    rep_r = reps.select(*keys, _r_of_points(draws).alias("_r"))
    lo_q, hi_q = (1 - level) / 2, 1 - (1 - level) / 2
    q = rep_r.where(F.col("_r").isNotNull()).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_replicates"),
        F.percentile(F.col("_r"), F.array(F.lit(lo_q), F.lit(hi_q))).alias("_q"),
    )
    out = observed.join(q, keys, "left")
    ok = F.col("r").isNotNull()
    return out.select(
        *keys, "n_zones", "r",
        F.when(ok, F.get(F.col("_q"), 0)).alias("r_low"),
        F.when(ok, F.get(F.col("_q"), 1)).alias("r_high"),
        F.coalesce(F.col("n_replicates"), F.lit(0)).cast("bigint").alias("n_replicates"),
    )
