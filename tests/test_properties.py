"""Properties of the operators, checked against brute force on rows the tests build."""

import itertools
import math
import random

from pyspark.sql import functions as F

from compare import assert_rows_close, duckdb_rows
from zonestats.operators import correlation, dedupe, pricing, zones
from zonestats.plans import reports
from zonestats.plans import plain_sql as sql
from zonestats.plans.study import Study


def _brute_zone(lat, lon, cells):
    if lat is None or lon is None:
        return None
    hits = [z for z, a, b in cells if a is not None and b is not None and a in lat and b in lon]
    return min(hits) if hits else None


def test_assign_zone_equals_brute_force(spark):
    rng = random.Random(3)
    cells = [(f"9{i:04d}", f"{rng.choice(['', '-', '1'])}{rng.randint(0, 40)}.{rng.randint(0, 99):02d}".rstrip("0")
              if rng.random() > 0.1 else None, None) for i in range(60)]
    cells = [(z, a if a is None or not a.endswith(".") else a + "0", f"-117.{rng.randint(0, 9)}")
             for z, a, _ in cells]
    cells += [("90001", "32.72", "-117.16"), ("90002", "32.72", "-117.16"), ("90003", "2.7", "7.1")]
    texts = ["32.7211", "132.7211", "32.72", "-117.1655", " 32.721 ", "32.7.2", "1.2.32.72",
             "", None, "0.0", "-117.16.5", "7.1", "32.", ".72"]
    for z, a, b in cells[:40]:
        if a:
            texts.append(a + str(rng.randint(0, 999)))
    rows = [(i, a, b) for i, (a, b) in enumerate(itertools.product(texts, texts + ["-117.1", "-117.9"]))]
    obs = spark.createDataFrame(rows, "observation_id long, loc_lat string, loc_long string")
    cdf = spark.createDataFrame([(z, a, b) for z, a, b in cells], "zipcode string, lat_key string, lon_key string")
    got = {r.observation_id: r.zipcode for r in zones.assign_zone(obs, cdf).collect()}
    assert len(got) == len(rows)
    for i, a, b in rows:
        assert got[i] == _brute_zone(a, b, cells), (a, b)


def test_aggregate_first_equals_per_row(spark, small_dir):
    s = Study(spark, small_dir)
    per_row = pricing.zone_level_from_rows(s.indexed)
    agg_first = s.zone_level()
    assert_rows_close(agg_first.collect(), per_row.select(*agg_first.columns).collect())


def test_price_index_averages_one(spark, small_dir):
    idx = Study(spark, small_dir).indexed.where(F.col("mean_price") != 0)
    means = idx.groupBy("bundle", "normalized_size_units").agg(F.avg("price_index").alias("m")).collect()
    assert means and all(abs(r.m - 1) < 1e-9 for r in means)


def test_correlation_invariant_to_scaling_and_partitioning(spark, small_dir):
    panel = Study(spark, small_dir).panel
    base = correlation.grouped_pearson(panel, ["bundle"], "weighted_agi", "food_metric")
    moved = panel.repartition(5).select(
        "bundle", (F.col("weighted_agi") * 3 + 7).alias("weighted_agi"),
        (F.col("food_metric") * -2).alias("food_metric"),
    )
    flipped = correlation.grouped_pearson(moved, ["bundle"], "weighted_agi", "food_metric")
    a = {r.bundle: r.r for r in base.collect()}
    b = {r.bundle: r.r for r in flipped.collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert (a[k] is None and b[k] is None) or math.isclose(a[k], -b[k], abs_tol=1e-9)


def _pearson(xs, ys):
    n = len(xs)
    mx, my = sum(xs) / n, sum(ys) / n
    sxy = sum((x - mx) * (y - my) for x, y in zip(xs, ys))
    sxx = sum((x - mx) ** 2 for x in xs)
    syy = sum((y - my) ** 2 for y in ys)
    return sxy / math.sqrt(sxx * syy)


def test_permutation_pvalue_close_to_exact(spark):
    rng = random.Random(5)
    groups = {"a": 5, "b": 6, "c": 7}
    rows = []
    for g, n in groups.items():
        for _ in range(n):
            x = rng.random()
            rows.append((g, x, x * 0.5 + rng.random()))
    rows += [("flat", 1.0, 2.0), ("flat", 1.0, 3.0)]
    df = spark.createDataFrame(rows, "g string, x double, y double")
    got = {r.g: r for r in correlation.permutation_pvalues(df, ["g"], "x", "y", replicates=10_000).collect()}
    assert got["flat"].p_value is None
    for g in groups:
        xs = [x for gg, x, _ in rows if gg == g]
        ys = [y for gg, _, y in rows if gg == g]
        r0 = abs(_pearson(xs, ys))
        perms = list(itertools.permutations(ys))
        exact = sum(abs(_pearson(xs, list(p))) >= r0 - 1e-12 for p in perms) / len(perms)
        assert abs(got[g].p_value - exact) <= 0.02, (g, got[g].p_value, exact)


def test_bootstrap_interval_brackets_r(spark, small_dir):
    panel = Study(spark, small_dir).panel
    out = correlation.bootstrap_interval(panel, ["bundle"], "weighted_agi", "food_metric", replicates=300)
    rows = out.where(F.col("n_zones") >= 10).collect()
    assert rows
    for r in rows:
        assert -1 <= r.r_low <= r.r_high <= 1
        assert r.n_replicates > 250


def test_first_receipts_brute_force(spark):
    import datetime

    t = [datetime.datetime(2015, 3, 1, h) for h in range(4)]
    # made-up records: copies, a later re-send, a tie on the first receipt
    rows = [(1, t[0], "a"), (1, t[0], "a"), (1, t[1], "a"), (2, t[2], "b"), (2, t[2], "c"),
            (3, t[3], None), (3, t[3], None), (4, t[1], "d"), (4, t[0], "e")]
    df = spark.createDataFrame(rows, "observation_id long, received_at timestamp, v string")
    got = sorted(tuple(r) for r in dedupe.first_receipts(df).collect())
    firsts = {}
    for i, ts, _ in rows:
        firsts[i] = min(firsts.get(i, ts), ts)
    want = sorted(set(r for r in rows if r[1] == firsts[r[0]]))
    assert got == want
    rep = {r.observation_id: r for r in dedupe.duplicate_ids(df).collect()}
    assert rep[1].n_copies == 3 and rep[1].n_distinct == 2 and rep[3].n_distinct == 1
    assert set(rep) == {1, 2, 3, 4}


def test_first_receipts_of_some_columns_keep_rows_that_differ_elsewhere(spark):
    # made-up records: two that differ in v only, one of them twice, and a re-send
    df = spark.sql("SELECT * FROM VALUES (1, 5, 'a', 'x'), (1, 5, 'b', 'x'), (1, 5, 'b', 'x'), (1, 6, 'a', 'x') AS t(id, at, v, w)")
    got = dedupe.first_receipts(df, "id", "at", columns=["w"])
    assert [tuple(r) for r in got.collect()] == [("x",), ("x",)]
    nulls = spark.sql("SELECT * FROM VALUES (1, 5, 'a', null), (1, 5, null, 'a') AS t(id, at, v, w)")
    assert dedupe.duplicate_ids(nulls, "id", "at").first().n_distinct == 2


def test_repeated_ids_are_counted_without_moving_whole_rows(spark, small_dir):
    raw = Study(spark, small_dir).raw
    plan = dedupe.duplicate_ids(raw)._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan


def test_approximate_reports_within_bounds(spark, mid_dir):
    q = {(r.bundle, r.normalized_size_units): r for r in reports.approx_bundle_price_quantiles(spark, mid_dir).collect()}
    s = Study(spark, mid_dir)
    prices = {}
    for r in s.priced.select("bundle", "normalized_size_units", "price").collect():
        prices.setdefault((r.bundle, r.normalized_size_units), []).append(r.price)
    assert q.keys() == prices.keys()
    for k, ps in prices.items():
        ps.sort()
        n = len(ps)
        assert q[k].n_rows == n
        for qq, v in ((0.5, q[k].p50), (0.9, q[k].p90)):
            target = math.ceil(qq * n)
            ranks = [i + 1 for i, p in enumerate(ps) if p == v]
            assert ranks and min(abs(rk - target) for rk in ranks) <= 0.01 * n + 1e-9
    cols, exact = duckdb_rows(mid_dir, sql.ZONE_PRODUCT_PRICE_SQL)
    distinct = {r.zipcode: r for r in reports.approx_distinct_per_zone(spark, mid_dir).collect()}
    zoned = s.zoned.groupBy("zipcode").agg(F.countDistinct("spec_uuid").alias("p"),
                                           F.countDistinct("place_name").alias("s")).collect()
    ok = sum(abs(distinct[r.zipcode].approx_products - r.p) <= 0.1 * r.p
             and abs(distinct[r.zipcode].approx_places - r.s) <= 0.1 * r.s for r in zoned)
    assert ok >= 0.95 * len(zoned)
    top = {r.spec_uuid: r.approx_rows for r in reports.approx_top_products(spark, mid_dir).collect()}
    raw = s.raw
    n = raw.count()
    counts = {r.spec_uuid: r[1] for r in raw.where(F.col("spec_uuid").isNotNull()).groupBy("spec_uuid").count().collect()}
    for u, c in counts.items():
        if c > 0.01 * n:
            assert u in top and abs(top[u] - c) <= 0.001 * n
        if c < 0.009 * n:
            assert u not in top
    assert cols


def test_both_bundle_sum_plans_agree(spark, small_dir):
    s = Study(spark, small_dir)
    large_taxonomy_plan = pricing.bundle_unit_sums(pricing.product_sums(s.zoned), s.taxonomy)
    small_taxonomy_plan = pricing.zone_bundle_unit_sums(s.zoned, s.taxonomy)
    cols = ["zipcode", "bundle", "normalized_size_units", "n", "s"]
    assert_rows_close(large_taxonomy_plan.select(*cols).collect(), small_taxonomy_plan.select(*cols).collect())


def test_sampled_correlation_with_every_record_is_the_flagship(spark, mid_dir):
    from zonestats.plans import analysis

    full = analysis.sampled_bundle_correlation(spark, mid_dir, fraction=1.0).drop("fraction")
    _, exact = duckdb_rows(mid_dir, sql.BUNDLE_CORRELATION_SQL)
    assert_rows_close(full.collect(), exact)
    tenth = analysis.sampled_bundle_correlation(spark, mid_dir).collect()
    assert tenth and all(r.r is None or -1 <= r.r <= 1 for r in tenth)
    obs = Study(spark, mid_dir).raw
    n = obs.count()
    k = obs.sample(withReplacement=False, fraction=0.1, seed=2015).count()
    assert abs(k - 0.1 * n) < 5 * math.sqrt(0.09 * n)


def test_laws_of_zones_panel_and_index(spark, small_dir):
    s = Study(spark, small_dir)
    base = {r.observation_id: r.zipcode for r in zones.assign_zone(s.clean, s.cells).collect()}
    extra = spark.createDataFrame([("00000", None, None, "99.99", "-199.99")], s.cells.schema)
    more = {r.observation_id: r.zipcode for r in zones.assign_zone(s.clean, s.cells.unionByName(extra)).collect()}
    assert more == base
    per_zip = s.panel.groupBy("zipcode").agg(F.countDistinct("weighted_agi").alias("k")).collect()
    assert all(r.k <= 1 for r in per_zip)
    priced = s.priced
    doubled = priced.withColumn(
        "price", F.when(F.col("bundle") == "bread", F.col("price") * 3).otherwise(F.col("price"))
    )
    a = {(r.observation_id, r.bundle, r.normalized_size_units, r.price_index)
         for r in pricing.index_prices(priced).where("bundle = 'bread'").collect()}
    b = {(r.observation_id, r.bundle, r.normalized_size_units, r.price_index)
         for r in pricing.index_prices(doubled).where("bundle = 'bread'").collect()}
    assert len(a) == len(b)
    ka = sorted(a, key=lambda t: (t[0], t[2]))
    kb = sorted(b, key=lambda t: (t[0], t[2]))
    for x, y in zip(ka, kb):
        assert x[:3] == y[:3] and ((x[3] is None and y[3] is None) or math.isclose(x[3], y[3], rel_tol=1e-9))
