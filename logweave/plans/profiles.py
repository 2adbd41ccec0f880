"""Profiles of the change log: offsets, volumes, lateness, skew and approximate sketches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.functions.murmur import kafka_partition
from logweave.functions.time import floor_ms_between, window_start
from logweave.operators.scan import offset_bucket, prefix_scan
from logweave.operators.sketches import approx_quantiles, heavy_hitters
from logweave.session import configure
from logweave.sources.topics import load_table

POS = ["topic", "partition_id", "log_offset"]


def _raw(spark: SparkSession, root: str) -> DataFrame:
    configure(spark)
    return load_table(spark, root, "cdc_changes")


def _records(spark: SparkSession, root: str, *columns: Column | str) -> DataFrame:
    """Change records with only the given columns, each log position once.

    Re-read copies are equal in every column, so a distinct over the
    projected row removes them: a hash aggregation over just the columns the
    job reads, with the payloads left unread.
    """
    return _raw(spark, root).select(*POS, *columns).distinct()


def offset_gap_check(spark: SparkSession, root: str) -> DataFrame:
    """Per topic partition: offset range, distinct positions and missing offsets."""
    positions = _raw(spark, root).select(*POS).distinct()
    g = positions.groupBy("topic", "partition_id").agg(
        F.min("log_offset").alias("min_offset"), F.max("log_offset").alias("max_offset"),
        F.count(F.lit(1)).alias("n_positions"),
    )
    return g.withColumn("n_missing", F.col("max_offset") - F.col("min_offset") + 1 - F.col("n_positions"))


def topic_volume_windows(spark: SparkSession, root: str, size_seconds: int = 600) -> DataFrame:
    """Records, distinct keys and tombstones per topic and 10-minute window of append time."""
    r = _records(spark, root, "ingest_ts", "record_key", F.col("record_value").isNull().alias("is_tombstone"))
    r = r.withColumn("window_start", window_start(F.col("ingest_ts"), size_seconds))
    return r.groupBy("topic", "window_start").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_distinct("record_key").alias("n_keys"),
        F.count_if(F.col("is_tombstone")).alias("n_tombstones"),
    )


def lateness_profile(spark: SparkSession, root: str, size_seconds: int = 600, chunk: int = 1_000_000) -> DataFrame:
    """Per topic partition: records behind stream time, records in closed windows, and the largest lag behind."""
    r = _records(spark, root, "event_ts")
    scanned = prefix_scan(
        r, ["topic", "partition_id"], [F.col("log_offset")], offset_bucket("log_offset", chunk),
        F.unix_micros("event_ts"), "max", "_st", inclusive=False,
    )
    t = F.unix_micros("event_ts")
    wend = F.unix_micros(window_start(F.col("event_ts"), size_seconds)) + F.lit(size_seconds * 1_000_000)
    behind_us = F.col("_st") - t
    return scanned.groupBy("topic", "partition_id").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_if(t < F.col("_st")).alias("n_behind"),
        F.count_if(wend <= F.col("_st")).alias("n_late_10m"),
        F.coalesce(F.max(F.when(behind_us > 0, F.floor(behind_us / F.lit(1000)))), F.lit(0)).cast("bigint").alias("max_behind_ms"),
    )


def key_skew_report(spark: SparkSession, root: str, top: int = 10, partitions: int = 3) -> DataFrame:
    """The ten keys with the most change records, their share and their target partition."""
    r = _records(spark, root, "record_key")
    total = r.select(F.count(F.lit(1))).scalar()
    counts = r.where(F.col("record_key").isNotNull()).groupBy("record_key").agg(F.count(F.lit(1)).alias("n_records"))
    ranked = counts.orderBy(F.col("n_records").desc(), F.col("record_key").asc()).limit(top)
    # Ranking the ten kept rows needs no partition key.
    w = Window.orderBy(F.col("n_records").desc(), F.col("record_key").asc())
    return ranked.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "record_key", "n_records",
        (F.col("n_records") / total).cast("double").alias("share"),
        kafka_partition(F.col("record_key"), partitions).alias("target_partition"),
    )


def approx_distinct_keys(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct keys (HyperLogLog++) and exact record counts per topic and day of event time."""
    r = _raw(spark, root)
    return r.groupBy("topic", F.to_date("event_ts").alias("day")).agg(
        F.approx_count_distinct("record_key", rsd).cast("bigint").alias("est_keys"),
        F.count(F.lit(1)).alias("n_records"),
    )


def approx_lag_quantiles(spark: SparkSession, root: str, accuracy: int = 1000) -> DataFrame:
    """Approximate p50, p90 and p99 of append lag per topic, with exact max and count."""
    r = _records(spark, root, "ingest_ts", "event_ts").withColumn("lag_ms", floor_ms_between(F.col("ingest_ts"), F.col("event_ts")))
    q = r.groupBy("topic").agg(
        approx_quantiles(F.col("lag_ms"), [0.5, 0.9, 0.99], accuracy).alias("_q"),
        F.max("lag_ms").alias("max_lag_ms"),
        F.count(F.lit(1)).alias("n_records"),
    )
    return q.select(
        "topic",
        F.col("_q")[0].cast("bigint").alias("p50_ms"),
        F.col("_q")[1].cast("bigint").alias("p90_ms"),
        F.col("_q")[2].cast("bigint").alias("p99_ms"),
        "max_lag_ms", "n_records",
    )


def heavy_hitter_keys(spark: SparkSession, root: str, support: float = 0.01) -> DataFrame:
    """Record keys carrying at least 1% of all change records."""
    return heavy_hitters(_raw(spark, root), "record_key", support)


def processing_lags(records: DataFrame, progress: DataFrame, chunk: int = 1_000_000) -> DataFrame:
    """Add ``processed_at``: the earliest time at which a job had processed each record, null while it is pending.

    A progress row covers every offset below its ``next_offset``. Scanned from the highest
    offset down, the earliest time met so far is the answer for each record, so one pass split by offsets serves
    records and progress of all sizes.
    """
    marks = progress.groupBy(
        F.col("source_topic").alias("topic"), F.col("source_partition").alias("partition_id"), (F.col("next_offset") - 1).alias("log_offset")
    ).agg(F.min("event_ts").alias("_at"))
    points = records.withColumn("_side", F.lit(1)).unionByName(marks.withColumn("_side", F.lit(0)), allowMissingColumns=True)
    order = [-F.col("log_offset"), F.col("_side")]
    scanned = prefix_scan(points, ["topic", "partition_id"], order, -offset_bucket("log_offset", chunk), F.col("_at"), "min", "processed_at")
    return scanned.where(F.col("_side") == 1).select(*records.columns, "processed_at")


def consumer_lag_report(spark: SparkSession, root: str) -> DataFrame:
    """Per topic partition and hour of append: records, those still pending, and exact percentiles of their processing lag."""
    records = _records(spark, root, "ingest_ts")
    lags = processing_lags(records, load_table(spark, root, "job_progress")).select(
        "topic", "partition_id", F.date_trunc("hour", "ingest_ts").alias("hour"), floor_ms_between(F.col("processed_at"), F.col("ingest_ts")).alias("lag")
    )
    # Equal lags are counted first; what is then ordered per hour are distinct milliseconds.
    group = ["topic", "partition_id", "hour"]
    counts = lags.groupBy(*group, "lag").agg(F.count(F.lit(1)).alias("n"))
    done = F.when(F.col("lag").isNotNull(), F.col("n")).otherwise(0)
    ranked = counts.withColumns({
        "upto": F.sum(done).over(Window.partitionBy(*group).orderBy(F.asc_nulls_last("lag"))), "total": F.sum(done).over(Window.partitionBy(*group)),
    })
    percentile = lambda x: F.min(F.when(100 * F.col("upto") >= x * F.col("total"), F.col("lag")))
    return ranked.groupBy(*group).agg(
        F.sum("n").alias("n_records"), F.sum(F.col("n") - done).alias("n_pending"),
        percentile(50).alias("p50_lag_ms"), percentile(95).alias("p95_lag_ms"), F.max("lag").alias("max_lag_ms"),
    )
