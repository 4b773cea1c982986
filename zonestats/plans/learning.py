"""Learned views of the study data, with Spark ML.

* ``zone_price_clusters`` groups listed zips by their price levels across
  bundles (k-means on one vector per zip).
* ``product_bundle_classifier`` predicts the bundle of observed products the
  taxonomy does not list, from the words of their names (multinomial naive
  Bayes over hashed term counts, trained on the taxonomy's products).

Both fit on small derived tables (one row per zip, one row per listed
product) and score distributed DataFrames; naive Bayes trains in a single
aggregation pass, so it grows with the taxonomy without iterating.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import (
    IDF,
    HashingTF,
    IndexToString,
    RegexTokenizer,
    SQLTransformer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import computed_once
from .study import Study

#: Price level assumed for a bundle a zip has no observations of: the
#: average level, since indices average 1 within each bundle and unit.
NEUTRAL_LEVEL = 1.0


def zip_price_vectors(panel: DataFrame) -> tuple[DataFrame, list[str]]:
    """One row per zip with one column per bundle (its food_metric).

    The bundle list comes from the panel and is bounded by the taxonomy's
    bundle values; it fixes the pivot columns.
    """
    bundles = [r[0] for r in panel.select("bundle").distinct().orderBy("bundle").collect()]
    cols = [f"b{i}" for i in range(len(bundles))]
    wide = panel.groupBy("zipcode").pivot("bundle", bundles).agg(F.first("food_metric"))
    wide = wide.toDF("zipcode", *cols)
    return wide.fillna(NEUTRAL_LEVEL, subset=cols), cols


def zone_price_clusters(spark: SparkSession, data_dir: str, k: int = 3,
                        seed: int = 2015) -> DataFrame:
    """Clusters of listed zips with similar price levels across bundles.

    Clusters are numbered by their mean price level, 0 for the cheapest.
    Each zip also gets its overall level (mean food_metric over its bundles)
    and the number of bundles it has prices for.
    """
    panel = computed_once(Study(spark, data_dir).panel)
    wide, cols = zip_price_vectors(panel)
    if not cols:
        return spark.createDataFrame(
            [], "zipcode string, cluster int, price_level double, n_bundles bigint"
        )
    features = VectorAssembler(inputCols=cols, outputCol="features").transform(wide)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="_cluster").fit(features)
    assigned = model.transform(features).select("zipcode", "_cluster")
    per_zip = panel.groupBy("zipcode").agg(
        F.avg("food_metric").alias("price_level"), F.count("food_metric").alias("n_bundles")
    )
    out = assigned.join(per_zip, "zipcode")
    order = out.groupBy("_cluster").agg(F.avg("price_level").alias("_lvl"))
    order = order.select(
        "_cluster", (F.row_number().over(Window.orderBy("_lvl", "_cluster")) - 1).alias("cluster")
    )
    return out.join(order, "_cluster").select(
        "zipcode", F.col("cluster").cast("int").alias("cluster"), "price_level", "n_bundles"
    )


def training_products(taxonomy: DataFrame) -> DataFrame:
    """Listed products with a name and a bundle, one row per distinct listing."""
    return taxonomy.where(F.col("product_name").isNotNull() & F.col("bundle").isNotNull()).select(
        F.col("uuid"), F.col("product_name").alias("name"), "bundle"
    ).distinct()


#: Adds the whole lower-cased name as one more token, so a product listed
#: under another key with the same name is recognised as such.
_NAME_TOKEN = (
    "SELECT *, concat(words, array(concat('=', lower(trim(name))))) AS tokens FROM __THIS__"
)


def bundle_classifier_pipeline(num_features: int = 1 << 18, smoothing: float = 1.0) -> Pipeline:
    """Name words and whole name -> hashed counts -> idf -> naive Bayes on the bundle."""
    return Pipeline(stages=[
        StringIndexer(inputCol="bundle", outputCol="label", handleInvalid="skip"),
        RegexTokenizer(inputCol="name", outputCol="words", pattern=r"[^\p{L}]+", toLowercase=True),
        SQLTransformer(statement=_NAME_TOKEN),
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=num_features),
        IDF(inputCol="tf", outputCol="features"),
        NaiveBayes(featuresCol="features", labelCol="label", smoothing=smoothing, modelType="multinomial"),
    ])


def fit_bundle_classifier(taxonomy: DataFrame) -> PipelineModel:
    return bundle_classifier_pipeline().fit(training_products(taxonomy))


def predict_bundles(model: PipelineModel, products: DataFrame) -> DataFrame:
    """Add ``predicted_bundle`` and ``confidence`` to rows with a ``name`` column."""
    labels = model.stages[0].labels
    scorer = PipelineModel(stages=model.stages[1:])  # the label indexer needs no input here
    scored = scorer.transform(products)
    named = IndexToString(inputCol="prediction", outputCol="predicted_bundle", labels=labels).transform(scored)
    return named.withColumn("confidence", F.array_max(vector_to_array("probability")))


def unlisted_products(observations: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Observed products (key and name) the taxonomy does not list, with record counts."""
    listed = taxonomy.where(F.col("uuid").isNotNull()).select(F.col("uuid").alias("spec_uuid")).distinct()
    obs = observations.where(F.col("spec_uuid").isNotNull() & F.col("spec_product").isNotNull())
    per_product = obs.groupBy("spec_uuid", "spec_product").agg(F.count(F.lit(1)).alias("n_observations"))
    return per_product.join(listed, "spec_uuid", "left_anti")


def product_bundle_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted bundle of every observed product missing from the taxonomy."""
    s = Study(spark, data_dir)
    model = fit_bundle_classifier(s.taxonomy)
    todo = unlisted_products(s.raw, s.taxonomy).withColumnRenamed("spec_product", "name")
    out = predict_bundles(model, todo)
    return out.select(
        "spec_uuid", F.col("name").alias("spec_product"), "n_observations",
        "predicted_bundle", "confidence",
    )
