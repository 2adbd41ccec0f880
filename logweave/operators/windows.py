"""Tumbling windows over record time, with stream-time lateness and final emission.

Windows are epoch-aligned ``[start, start + size)``. Stream time at a record
is the largest record time among records that arrived before it; a record is
late when its window has already closed, i.e. ``window_end + grace <= stream
time``. A window is final once stream time reaches ``window_end + grace``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.functions.time import window_start
from logweave.operators.scan import offset_bucket, prefix_scan, time_bucket


def with_window(df: DataFrame, ts: str, size_seconds: int) -> DataFrame:
    """Add ``window_start`` and ``window_end`` of the tumbling window holding ``ts``."""
    start = window_start(F.col(ts), size_seconds)
    return df.withColumn("window_start", start).withColumn(
        "window_end", F.timestamp_micros(F.unix_micros(start) + F.lit(size_seconds * 1_000_000))
    )


def mark_late(
    df: DataFrame,
    clock_keys: Sequence[str],
    order: Sequence[Column],
    bucket: Column,
    ts: str,
    size_seconds: int,
    grace_seconds: int = 0,
) -> DataFrame:
    """Add ``stream_time`` (exclusive running max of ``ts`` per clock) and ``is_late``.

    ``clock_keys`` chooses the clock: a log partition (``["partition_id"]``)
    or one clock for the whole input (``[]``). ``bucket`` must rise with
    ``order``; it splits the running max across tasks.
    """
    d = with_window(df, ts, size_seconds)
    d = prefix_scan(d, clock_keys, order, bucket, F.unix_micros(F.col(ts)), "max", "_st", inclusive=False)
    closes = F.unix_micros(F.col("window_end")) + F.lit(grace_seconds * 1_000_000)
    late = F.coalesce(closes <= F.col("_st"), F.lit(False))
    return d.withColumn("stream_time", F.timestamp_micros(F.col("_st"))).withColumn("is_late", late).drop("_st")


def partition_clock_late(df: DataFrame, ts: str, size_seconds: int, grace_seconds: int = 0, chunk: int = 1_000_000) -> DataFrame:
    """``mark_late`` with one clock per log partition, records in log offset order."""
    return mark_late(df, ["partition_id"], [F.col("log_offset")], offset_bucket("log_offset", chunk), ts, size_seconds, grace_seconds)


def global_clock_late(df: DataFrame, ts: str, size_seconds: int, grace_seconds: int = 0, bucket_seconds: int = 10) -> DataFrame:
    """``mark_late`` with one clock over all records in arrival order (ingest_ts, partition_id, log_offset).

    The clock is split into spans of ``bucket_seconds`` of arrival time; a
    span of all input is what one task sorts, hence the short default, and
    the carry across spans is one small row per span.
    """
    order = [F.col("ingest_ts"), F.col("partition_id"), F.col("log_offset")]
    return mark_late(df, [], order, time_bucket("ingest_ts", bucket_seconds), ts, size_seconds, grace_seconds)


def collect_windows(df: DataFrame, keys: Sequence[str], ts: str, value: str, order: Sequence[str]) -> DataFrame:
    """Per (keys, window): ``values`` in ``order``, repeats kept, ``last_ts`` = largest member time, ``n_records``.

    Expects ``window_start``/``window_end`` columns. Lists are built by partial
    aggregation on the map side, then sorted once per window.
    """
    grouped = df.groupBy(*keys, "window_start", "window_end").agg(
        F.sort_array(F.collect_list(F.struct(*[F.col(c) for c in order], F.col(value).alias("_v")))).alias("_l"),
        F.max(ts).alias("last_ts"),
        F.count(F.lit(1)).alias("n_records"),
    )
    return grouped.withColumn("values", F.transform("_l", lambda x: x["_v"])).drop("_l")
