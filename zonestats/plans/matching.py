"""Matching observed products to listed ones by the words of their names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import whitespace_fields
from ..session import computed_once
from .study import Study


def name_words(name: Column) -> Column:
    """The distinct words of a name in lower case."""
    return F.array_distinct(whitespace_fields(F.lower(name)))


def shared_words(n: Column, m: Column, least: float) -> Column:
    """Words that names of ``n`` and ``m`` words have in common at least if their Jaccard similarity is ``least`` or more."""
    return F.ceil((n + m) * F.lit(least / (1 + least)) - 1e-9).cast("int")


def meeting_words(names: DataFrame, others: DataFrame, frequency: DataFrame, least: float) -> DataFrame:
    """The words under which each name meets similar ones: (id, own, other, word), ``own`` and ``other`` being classes of sizes.

    For partners of one class these are the name's rarest words, one more than
    the two may leave unshared. Words that many names have, such as units, are
    so met only where a name has hardly any other. Up to 8 words each size is a
    class, from there on each doubling.
    """
    size_class = lambda n: F.when(n < 8, n).otherwise(F.floor(F.log2(n)) + 5).cast("int")
    words = names.select("id", F.explode("words").alias("word")).join(frequency, "word", "left")
    ranked = words.groupBy("id").agg(F.array_sort(F.collect_list(F.struct(F.coalesce("frequency", F.lit(0)).alias("f"), "word"))).alias("ranked"))
    ranked = ranked.select("id", F.transform("ranked", lambda w: w["word"]).alias("ranked"), F.size("ranked").alias("n"))
    m = F.size("words")
    classes = others.groupBy(size_class(m).alias("other")).agg(F.min(m).alias("low"), F.max(m).alias("high"))
    n = F.col("n")
    met = ranked.join(F.broadcast(classes), (n >= least * F.col("low")) & (F.col("high") >= least * n))
    smallest = F.greatest("low", F.ceil(n * least - 1e-9).cast("int"))
    count = n - shared_words(n, smallest, least) + 1
    return met.select("id", size_class(n).alias("own"), "other", F.explode(F.slice("ranked", 1, count)).alias("word"))


def most_similar_names(wanted: DataFrame, listed: DataFrame, least: float = 0.5) -> DataFrame:
    """For each ``words`` of ``wanted`` the listed words with the highest Jaccard similarity of ``least`` or more.

    ``listed`` has words and uuid, one row per different set of words; of
    equally similar ones the smallest uuid wins. Names are compared only if
    they share one of their rarest words: two names that are similar enough
    cannot differ in all of them.
    """
    listed = listed.withColumn("id", F.xxhash64("words", "uuid"))
    wanted = wanted.withColumn("id", F.xxhash64("words"))
    frequency = listed.select(F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("frequency"))
    a = meeting_words(wanted, listed, frequency, least).select("word", "own", "other", F.col("id").alias("wanted_id"))
    b = meeting_words(listed, wanted, frequency, least).select("word", F.col("other").alias("own"), F.col("own").alias("other"), F.col("id").alias("listed_id"))
    pairs = a.join(b, ["word", "own", "other"]).select("wanted_id", "listed_id").distinct()
    pairs = pairs.join(wanted.select(F.col("id").alias("wanted_id"), F.col("words").alias("wanted_words")), "wanted_id")
    pairs = pairs.join(listed.select(F.col("id").alias("listed_id"), F.col("words").alias("listed_words"), "uuid"), "listed_id")
    common = F.size(F.array_intersect("wanted_words", "listed_words"))
    similarity = common / (F.size("wanted_words") + F.size("listed_words") - common)
    pairs = pairs.select("wanted_id", "uuid", similarity.alias("similarity")).where(F.col("similarity") >= least)
    best = pairs.groupBy("wanted_id").agg(F.min(F.struct((-F.col("similarity")).alias("s"), "uuid")).alias("best"))
    return wanted.join(best, F.col("id") == F.col("wanted_id")).select("words", F.col("best.uuid").alias("match_uuid"), (-F.col("best.s")).alias("similarity"))


def unlisted_product_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed products whose key the taxonomy lacks, with the listed product of the most similar name."""
    s = Study(spark, data_dir)
    rows = s.clean.where("spec_uuid IS NOT NULL AND spec_product IS NOT NULL")
    products = rows.groupBy("spec_uuid", "spec_product").agg(F.count("*").alias("n_rows"))
    listed = s.taxonomy.select("uuid", "product_name")
    products = products.join(listed.select(F.col("uuid").alias("spec_uuid")), "spec_uuid", "left_anti")
    products = computed_once(products.withColumn("words", F.array_sort(name_words(F.col("spec_product")))))
    names = listed.groupBy(F.array_sort(name_words(F.col("product_name"))).alias("words")).agg(F.min("uuid").alias("uuid"))
    found = most_similar_names(products.select("words").where(F.size("words") > 0).distinct(), names.where(F.size("words") > 0))
    return products.join(found, "words", "left").select("spec_uuid", "spec_product", "n_rows", "match_uuid", "similarity")


UNLISTED_PRODUCT_SQL = r"""
WITH names AS (
  SELECT uuid, list_distinct(list_filter(string_split_regex(lower(product_name), '\s+'), lambda w: w <> '')) AS w FROM food_taxonomy
),
products AS (
  SELECT spec_uuid, spec_product, count(*) AS n_rows,
    list_distinct(list_filter(string_split_regex(lower(spec_product), '\s+'), lambda w: w <> '')) AS w
  FROM price_observations
  WHERE normalized_price <> 'g' AND spec_product IS NOT NULL AND spec_uuid NOT IN (SELECT uuid FROM food_taxonomy)
  GROUP BY spec_uuid, spec_product
),
sets AS (SELECT DISTINCT w FROM products),
pairs AS (
  SELECT s.w, n.uuid, len(list_intersect(s.w, n.w)) / len(list_distinct(list_concat(s.w, n.w))) AS sim
  FROM sets s JOIN names n ON len(list_concat(s.w, n.w)) > 0
),
best AS (SELECT w, arg_min(uuid, (-sim, uuid)) AS match_uuid, max(sim) AS similarity FROM pairs WHERE sim >= 0.5 GROUP BY w)
SELECT spec_uuid, spec_product, n_rows, match_uuid, similarity FROM products LEFT JOIN best USING (w)"""
