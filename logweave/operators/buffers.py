"""Timed buffers driven by stream time.

Stream time ``st`` of a log partition is the running maximum of record time
in log order. A tick fires at the partition's first record and whenever
``st`` enters a new multiple of the interval; the record that moves it is
included and skipped intervals fire nothing. A record's *epoch* is the number
of firing records strictly before it, so the firing record with epoch ``k``
closes epoch ``k``.

* ``buffer_flush``: at each tick emit the latest record per key of the closing
  epoch, stamped with the tick's stream time, and clear the buffer.
* ``parked_replay``: at each tick re-emit the latest record of every key seen
  so far; nothing is ever cleared.

Epochs after the last tick are still pending and emit nothing.

Both are computed from running aggregates (``prefix_scan``) split by chunks of
log offsets, so one log partition is never sorted in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweave.operators.scan import offset_bucket, prefix_scan

DEFAULT_CHUNK = 1_000_000


def tick_epochs(
    df: DataFrame,
    partition_cols: Sequence[str],
    interval_seconds: float,
    ts: str = "event_ts",
    offset: str = "log_offset",
    chunk: int = DEFAULT_CHUNK,
) -> DataFrame:
    """Add ``st_us`` (stream time, microseconds), ``fires`` and ``epoch`` to each record."""
    interval = int(interval_seconds * 1_000_000)
    order = [F.col(offset)]
    bucket = offset_bucket(offset, chunk)
    t = F.unix_micros(F.col(ts))
    d = prefix_scan(df, partition_cols, order, bucket, t, "max", "_prev_st", inclusive=False)
    st = F.greatest(F.col("_prev_st"), t)
    fires = F.col("_prev_st").isNull() | (
        F.floor(st / F.lit(interval)) > F.floor(F.col("_prev_st") / F.lit(interval))
    )
    d = d.withColumn("st_us", st).withColumn("fires", fires)
    d = prefix_scan(d, partition_cols, order, bucket, F.col("fires").cast("long"), "sum", "epoch", inclusive=False)
    return d.drop("_prev_st")


def _ticks(epochs: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    return epochs.where(F.col("fires")).select(
        *partition_cols, F.col("epoch").alias("_tick"), F.timestamp_micros(F.col("st_us")).alias("emit_ts")
    )


def buffer_flush(
    df: DataFrame,
    partition_cols: Sequence[str],
    key: str,
    interval_seconds: float,
    ts: str = "event_ts",
    offset: str = "log_offset",
    chunk: int = DEFAULT_CHUNK,
    pending: bool = False,
) -> DataFrame:
    """Per closed epoch and key, the epoch's last record (``_last`` struct of all input columns) and ``emit_ts``.

    With ``pending``, the buffer left at the end is returned as well: rows with a null ``emit_ts``.
    """
    cols = df.columns
    epochs = tick_epochs(df, partition_cols, interval_seconds, ts, offset, chunk)
    last = epochs.groupBy(*partition_cols, "epoch", key).agg(
        F.max_by(F.struct(*[F.col(c) for c in cols]), F.col(offset)).alias("_last")
    )
    ticks = _ticks(epochs, partition_cols)
    cond = [last[c] == ticks[c] for c in partition_cols] + [last["epoch"] == ticks["_tick"]]
    joined = last.join(ticks, cond, "left" if pending else "inner")
    return joined.select(*[last[c] for c in partition_cols], "emit_ts", last[key], "_last")


def parked_replay(
    df: DataFrame,
    partition_cols: Sequence[str],
    key: str,
    interval_seconds: float,
    ts: str = "event_ts",
    offset: str = "log_offset",
    chunk: int = DEFAULT_CHUNK,
) -> DataFrame:
    """At every tick, the latest record (``_last``) of every key seen so far in the partition, with ``emit_ts``.

    The latest record of a key per epoch is valid from that epoch's tick until
    the tick before the key's next epoch; it is expanded over the ticks of
    that range, so the work equals the output (keys times ticks).
    """
    cols = df.columns
    epochs = tick_epochs(df, partition_cols, interval_seconds, ts, offset, chunk)
    last = epochs.groupBy(*partition_cols, key, "epoch").agg(
        F.max_by(F.struct(*[F.col(c) for c in cols]), F.col(offset)).alias("_last")
    )
    ticks = _ticks(epochs, partition_cols)
    final_tick = ticks.groupBy(*partition_cols).agg(F.max("_tick").alias("_final"))
    w = Window.partitionBy(*partition_cols, key).orderBy("epoch")
    versions = last.withColumn("_next", F.lead("epoch").over(w))
    versions = versions.join(final_tick, list(partition_cols), "inner")
    upto = F.least(F.coalesce(F.col("_next") - 1, F.col("_final")), F.col("_final"))
    spread = versions.where(F.col("epoch") <= upto).withColumn("_tick", F.explode(F.sequence(F.col("epoch"), upto)))
    out = spread.join(ticks, list(partition_cols) + ["_tick"], "inner")
    return out.select(*partition_cols, "emit_ts", key, "_last")
