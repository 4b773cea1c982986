"""Streaming jobs over arriving observation records.

Observation records arrive as files in a folder, in order of receipt. Every
job reads them with Structured Streaming, joins the fixed dimensions (zone
cells, taxonomy, income) as static tables, keeps its running state in
Spark's checkpointed state store, and writes its output so that a stopped
job restarted on the same checkpoint resumes from the last committed input
position without losing or repeating records:

* append outputs go to per-batch write-once folders of which readers take one
  finished copy;
* whole-table outputs (panel, coefficients, daily counts) are republished as
  immutable versions (see :mod:`zonestats.sources.versioned`).

Late records are never dropped: the aggregations carry no watermark, and
their state is small (one row per zip and day, or per zip, bundle and unit).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import utc_date
from ..operators import cleaning, correlation, dedupe, pricing, zones
from ..plans.study import Study
from ..sources import versioned
from ..sources.schemas import PRICE_OBSERVATIONS

LATENESS_SECONDS = 2 * 24 * 3600

PANEL_SCHEMA = T.StructType([
    T.StructField("zipcode", T.StringType()), T.StructField("bundle", T.StringType()),
    T.StructField("weighted_agi", T.DoubleType()), T.StructField("food_metric", T.DoubleType()),
])
COEFF_SCHEMA = T.StructType([
    T.StructField("bundle", T.StringType()), T.StructField("n_zones", T.LongType()),
    T.StructField("r", T.DoubleType()),
])
CLEAN_SCHEMA = T.StructType([
    T.StructField("observation_id", T.LongType()), T.StructField("observed_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()), T.StructField("loc_lat", T.StringType()),
    T.StructField("loc_long", T.StringType()), T.StructField("size", T.StringType()),
    T.StructField("size_units", T.StringType()), T.StructField("price", T.DoubleType()),
    T.StructField("normalized_size_units", T.StringType()), T.StructField("spec_uuid", T.StringType()),
    T.StructField("spec_product", T.StringType()),
])
DAILY_SCHEMA = T.StructType([
    T.StructField("zipcode", T.StringType()), T.StructField("day", T.DateType()),
    T.StructField("n_rows", T.LongType()), T.StructField("n_late", T.LongType()),
])


def observation_stream(spark: SparkSession, source_dir: str,
                       max_files_per_trigger: int = 1) -> DataFrame:
    """Arriving observation files (anywhere below ``source_dir``) as a stream.

    Files are taken oldest first, ``max_files_per_trigger`` per micro-batch.
    No file is too old to be read, whatever its modification time.
    """
    return (
        spark.readStream.schema(PRICE_OBSERVATIONS)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("recursiveFileLookup", "true")
        .option("maxFileAge", "36500d")
        .parquet(source_dir)
    )


def _run(writer, checkpoint_dir: str, spark: SparkSession | None = None,
         state_partitions: int | None = None) -> None:
    """Process everything available now, then stop (resumable by checkpoint).

    A stateful query fixes its number of state partitions at its first start,
    from ``spark.sql.shuffle.partitions``; pass ``state_partitions`` to choose
    it for that start (a restarted query keeps what its checkpoint says).
    """
    old = None
    if spark is not None and state_partitions:
        old = spark.conf.get("spark.sql.shuffle.partitions")
        spark.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    try:
        q = writer.option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
        q.awaitTermination()
    finally:
        if old is not None:
            spark.conf.set("spark.sql.shuffle.partitions", old)


# ------------------------------------------------------------------ dedupe

_STORED_SCHEMA = T.StructType([*PRICE_OBSERVATIONS.fields, T.StructField("row_key", T.LongType())])


def observations_stream_dedupe(spark: SparkSession, source_dir: str, out_dir: str,
                               checkpoint_dir: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Keep, per observation id, the distinct rows of its first receipt.

    The stream arrives in receipt order, so the first batch holding an id holds
    its first receipt. Each micro-batch is dealt by id once, reduced to its own
    first receipts, and then meets the ids stored by earlier batches: a later
    re-send loses, and of rows tied on the first receipt those not yet stored
    are added. Of the stored table only id, time and a fingerprint of the row
    are read. Every batch is written as a write-once part and looks at earlier
    batches only, so a replayed one gives the same rows.
    """
    stream = observation_stream(spark, source_dir, max_files_per_trigger)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        rows = batch.repartition("observation_id")
        first = rows.groupBy(F.col("observation_id").alias("first_id")).agg(F.min("received_at").alias("first_at"))
        stored = versioned.read_batches(batch.sparkSession, out_dir, _STORED_SCHEMA, before=batch_id).select(
            F.col("observation_id").alias("stored_id"), F.col("received_at").alias("stored_at"), F.col("row_key").alias("stored_key"))
        # the ids alone are equal in both joins, so neither moves the rows again
        is_first = (F.col("observation_id") == F.col("first_id")) & (F.col("received_at") <= F.col("first_at"))
        is_known = (F.col("observation_id") == F.col("stored_id")) & (
            (F.col("received_at") != F.col("stored_at")) | (F.col("row_key") == F.col("stored_key")))
        new = rows.distinct().join(first, is_first, "left_semi").withColumn("row_key", dedupe.fingerprint(PRICE_OBSERVATIONS.names))
        versioned.write_batch_part(new.join(stored, is_known, "left_anti"), out_dir, batch_id)

    _run(stream.writeStream.foreachBatch(upsert), checkpoint_dir)
    return versioned.read_batches(spark, out_dir, _STORED_SCHEMA).drop("row_key")


# ------------------------------------------------------------------ quarantine

def observation_stream_quarantine(spark: SparkSession, source_dir: str, clean_dir: str,
                                  quarantine_dir: str, checkpoint_dir: str,
                                  max_files_per_trigger: int = 1) -> DataFrame:
    """Route arriving records: priced clean rows to the clean table, the rest to quarantine.

    Each micro-batch writes its two parts as write-once attempts named by
    batch id; readers take one finished attempt per batch, so every record
    lands exactly once even when a batch is replayed.
    """
    stream = observation_stream(spark, source_dir, max_files_per_trigger)

    def route(batch: DataFrame, batch_id: int) -> None:
        tagged = batch.withColumn("reason", cleaning.quarantine_reason())
        versioned.write_batch_part(
            tagged.where(F.col("reason").isNull()).drop("reason").transform(cleaning.clean_observations),
            clean_dir, batch_id,
        )
        versioned.write_batch_part(tagged.where(F.col("reason").isNotNull()), quarantine_dir, batch_id)

    _run(stream.writeStream.foreachBatch(route), checkpoint_dir)
    schema = T.StructType(PRICE_OBSERVATIONS.fields + [T.StructField("reason", T.StringType())])
    return versioned.read_batches(spark, quarantine_dir, schema)


def read_clean_batches(spark: SparkSession, clean_dir: str) -> DataFrame:
    """The clean observations table written by :func:`observation_stream_quarantine`."""
    return versioned.read_batches(spark, clean_dir, CLEAN_SCHEMA)


# ------------------------------------------------------------------ aggregates

def zone_daily_counts_stream(spark: SparkSession, source_dir: str, data_dir: str, out_dir: str,
                             checkpoint_dir: str, max_files_per_trigger: int = 1,
                             state_partitions: int | None = None) -> DataFrame:
    """Running count of zoned clean records per zip and UTC observation day."""
    s = Study(spark, data_dir)
    stream = observation_stream(spark, source_dir, max_files_per_trigger)
    zoned = zones.assign_zone(cleaning.clean_observations(stream, keep_raw=True), s.cells)
    late = (F.unix_micros("received_at") - F.unix_micros("observed_at")) > LATENESS_SECONDS * 1_000_000
    counts = zoned.where(F.col("zipcode").isNotNull()).groupBy(
        "zipcode", utc_date("observed_at").alias("day")
    ).agg(F.count(F.lit(1)).alias("n_rows"), F.count(F.when(late, 1)).alias("n_late"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        versioned.write_version(batch, out_dir, batch_id)

    _run(counts.writeStream.outputMode("complete").foreachBatch(publish), checkpoint_dir, spark,
         state_partitions)
    return versioned.read_latest(spark, out_dir, DAILY_SCHEMA)


def _product_sums_stream(s: Study, stream: DataFrame) -> DataFrame:
    """Running (zip, product, unit) counts and price sums of arriving records.

    Records are summed before they meet the taxonomy, so a frequent product is
    one row per zip and task when it is shuffled.
    """
    return pricing.product_sums(zones.assign_zone(cleaning.clean_observations(stream, keep_raw=True), s.cells))


def panel_stream(spark: SparkSession, source_dir: str, data_dir: str, out_dir: str,
                 checkpoint_dir: str, max_files_per_trigger: int = 1,
                 state_partitions: int | None = None) -> DataFrame:
    """Keep the zone panel current as records arrive.

    The state is the per (zip, product, unit) count and price sum; every
    batch attaches the bundles and recomputes mean prices and price levels from the whole state, so
    the published panel always equals the batch panel of the records so far.
    """
    s = Study(spark, data_dir)
    sums = _product_sums_stream(s, observation_stream(spark, source_dir, max_files_per_trigger))

    def publish(batch: DataFrame, batch_id: int) -> None:
        panel = s.panel_of(pricing.zone_level_from_sums(pricing.bundle_unit_sums(batch, s.taxonomy)))
        versioned.write_version(panel, out_dir, batch_id)

    _run(sums.writeStream.outputMode("complete").foreachBatch(publish), checkpoint_dir, spark,
         state_partitions)
    return versioned.read_latest(spark, out_dir, PANEL_SCHEMA)


def bundle_correlation_stream(spark: SparkSession, source_dir: str, data_dir: str, out_dir: str,
                              checkpoint_dir: str, max_files_per_trigger: int = 1,
                              state_partitions: int | None = None) -> DataFrame:
    """Keep the per-bundle income to price-level correlations current."""
    s = Study(spark, data_dir)
    sums = _product_sums_stream(s, observation_stream(spark, source_dir, max_files_per_trigger))

    def publish(batch: DataFrame, batch_id: int) -> None:
        panel = s.panel_of(pricing.zone_level_from_sums(pricing.bundle_unit_sums(batch, s.taxonomy)))
        coeffs = correlation.grouped_pearson(panel, ["bundle"], "weighted_agi", "food_metric")
        versioned.write_version(coeffs, out_dir, batch_id)

    _run(sums.writeStream.outputMode("complete").foreachBatch(publish), checkpoint_dir, spark,
         state_partitions)
    return versioned.read_latest(spark, out_dir, COEFF_SCHEMA)
