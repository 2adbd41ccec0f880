"""Continuous jobs that handle each micro-batch with the operators of the batch jobs.

Spark's joins, groupings and windows then do the keyed work, so a micro-batch costs what its rows cost, however
many keys they have. What later micro-batches need is kept in tables under the checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.operators.broadcast import broadcast_if_small
from logweave.streaming.runner import path_exists, run_available, topic_stream
from logweave.streaming.seen import SeenOffsets


def run_batches(records: DataFrame, partition: Sequence[str], process: Callable[[DataFrame, int], DataFrame],
                sink: Callable[[DataFrame], object], checkpoint: str, trigger: dict | None = None):
    """Hand the new records of each micro-batch to ``process`` and what it returns to ``sink``, exactly once.

    ``partition`` names the log partition; a log position that is read again is passed over. Results are stored
    whole before a file stream carries them to the writer that ``sink`` makes. A micro-batch that is repeated after a
    restart is therefore neither lost nor written twice, also for streams that read the output. ``process``
    may store tables for later micro-batches with ``write_batch``.
    """
    spark, results = records.sparkSession, f"{checkpoint}/results"
    seen = SeenOffsets(f"{checkpoint}/seen_offsets", keys=tuple(partition))

    def run(batch: DataFrame, batch_id: int) -> None:
        folder = f"{results}/batch_id={batch_id}"
        if not path_exists(spark, f"{folder}/_SUCCESS"):
            fresh = seen.first_deliveries(batch, batch_id).persist()
            process(fresh, batch_id).write.mode("overwrite").parquet(folder)
            fresh.unpersist()
        run_available(sink(topic_stream(spark, results).drop("batch_id")), f"{checkpoint}/sink")

    return run_available(records.writeStream.foreachBatch(run), checkpoint, trigger)


def kept_for(wanted: DataFrame, keys: Sequence[str], path: str, schema: str, before: int) -> DataFrame:
    """Rows that micro-batches before ``before`` stored under ``path`` for the keys in ``wanted``, with their ``batch_id``."""
    spark, schema = wanted.sparkSession, f"{schema}, batch_id long"
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    stored = spark.read.schema(schema).parquet(path).where(F.col("batch_id") < before)
    return stored.join(broadcast_if_small(wanted.select(*keys).distinct()), [*keys], "left_semi")
