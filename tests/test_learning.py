"""Accuracy of the bundle classifier and sanity of the zip clusters."""

from pyspark.sql import functions as F

from zonestats.plans import learning
from zonestats.sources.tables import read_table


def test_classifier_generalises_from_words(spark):
    # made-up product names: each bundle has its own vocabulary
    train = spark.createDataFrame([
        ("a1", "fresh apple bag", "fruits"), ("a2", "green apple 1 kg", "fruits"),
        ("a3", "ripe pear box", "fruits"), ("b1", "beef steak 500 g", "meat"),
        ("b2", "pork ribs", "meat"), ("b3", "beef mince tray", "meat"),
    ], "uuid string, product_name string, bundle string")
    model = learning.fit_bundle_classifier(train)
    test = spark.createDataFrame([("apple pear mix",), ("beef ribs pack",)], "name string")
    got = [r.predicted_bundle for r in learning.predict_bundles(model, test).orderBy("name").collect()]
    assert got == ["fruits", "meat"]


def test_classifier_on_products_missing_from_taxonomy(spark, mid_dir):
    """Observed products under unlisted keys, scored against the listing of the same name."""
    tax = read_table(spark, mid_dir, "food_taxonomy")
    out = learning.product_bundle_classifier(spark, mid_dir)
    truth = tax.where(F.col("bundle").isNotNull()).groupBy(F.col("product_name").alias("spec_product")).agg(
        F.collect_set("bundle").alias("bundles")
    )
    rows = out.join(truth, "spec_product").collect()
    assert rows
    acc = sum(r.predicted_bundle in r.bundles for r in rows) / len(rows)
    assert acc >= 0.9


def test_clusters_ordered_by_price_level(spark, mid_dir):
    rows = learning.zone_price_clusters(spark, mid_dir, k=3).collect()
    assert rows and {r.cluster for r in rows} <= {0, 1, 2}
    lvl = {}
    for r in rows:
        lvl.setdefault(r.cluster, []).append(r.price_level)
    means = [sum(v) / len(v) for _, v in sorted(lvl.items())]
    assert means == sorted(means)
