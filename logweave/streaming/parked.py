"""Continuous replay of parked store records at each tick of stream time.

What is carried from one micro-batch to the next is a small table: the latest record
of every store and the stream time of every log partition. The rows of a micro-batch
are then handled by the same distributed operator as in the batch job, so a
busy log partition is not one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.operators.buffers import parked_replay
from logweave.session import run_dir
from logweave.streaming.runner import path_exists, run_available, stream_settings, table_stream, write_batch
from logweave.streaming.seen import SeenOffsets

CLOCK_OFFSET = -1  # the row of a partition's stream time, before every record of the log
PARKED = ["partition_id", "log_offset", "store_id", "name", "event_ts"]
PARKED_SCHEMA = "partition_id int, log_offset long, store_id int, name string, event_ts timestamp, batch_id long"
REPLAYED = "partition_id int, emit_ts timestamp, store_id int, src_log_offset long, name string, batch_id long"


def _carried(spark: SparkSession, path: str, batch_id: int) -> DataFrame:
    """Parked records and clocks as the micro-batch before ``batch_id`` left them."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], PARKED_SCHEMA).select(*PARKED)
    stored = spark.read.schema(PARKED_SCHEMA).parquet(path).where(F.col("batch_id") < batch_id)
    last = stored.agg(F.max("batch_id")).first()[0]
    return stored.where(F.col("batch_id") == F.lit(last)).select(*PARKED)


def start_parked_replay(records: DataFrame, out_path: str, checkpoint: str, interval_seconds: float = 3600.0, trigger: dict | None = None):
    """Re-emit the latest record of every store seen so far at each tick of its log partition's stream time.

    The carried stream time comes first, as a record of its own that fires unseen. Then neither the size
    of micro-batches nor a restart changes what is emitted. Repeated log positions are passed over; a record read after
    later ones is parked if it is its store's latest, and changes nothing that was emitted.
    """
    seen, parked = SeenOffsets(f"{checkpoint}/seen_offsets", keys=("partition_id",)), f"{checkpoint}/parked"

    def process(batch: DataFrame, batch_id: int) -> None:
        fresh = seen.first_deliveries(batch.select(*PARKED), batch_id)
        rows = _carried(batch.sparkSession, parked, batch_id).unionByName(fresh).persist()
        replay = parked_replay(rows, ["partition_id"], "store_id", interval_seconds).where(F.col("_last.log_offset") != CLOCK_OFFSET)
        emitted = replay.select("partition_id", "emit_ts", "store_id", F.col("_last.log_offset").alias("src_log_offset"), F.col("_last.name").alias("name"))
        write_batch(emitted, out_path, batch_id, [], ["partition_id", "emit_ts", "store_id"])
        latest = rows.where(F.col("log_offset") != CLOCK_OFFSET).groupBy("partition_id", "store_id").agg(
            F.max_by(F.struct("log_offset", "name", "event_ts"), "log_offset").alias("_w")
        )
        clocks = rows.groupBy("partition_id").agg(F.max("event_ts").alias("event_ts")).withColumn("log_offset", F.lit(CLOCK_OFFSET).cast("long"))
        carried = latest.select("partition_id", "store_id", "_w.*").unionByName(clocks, allowMissingColumns=True)
        write_batch(carried, parked, batch_id, [])
        rows.unpersist()

    return run_available(records.writeStream.foreachBatch(process), checkpoint, trigger)


def read_parked_replay(spark: SparkSession, out_path: str) -> DataFrame:
    """Everything that the continuous replay has emitted."""
    return spark.read.schema(REPLAYED).parquet(out_path).drop("batch_id")


def parked_replay_stream(spark: SparkSession, root: str) -> DataFrame:
    """Latest record of every store at each hourly tick of stream time, as emitted by the continuous job."""
    stream_settings(spark)
    run = run_dir(spark, "parked_stream")
    start_parked_replay(table_stream(spark, root, "store_updates"), f"{run}/out", f"{run}/checkpoint")
    return read_parked_replay(spark, f"{run}/out")
