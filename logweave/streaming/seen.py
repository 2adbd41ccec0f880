"""Which log positions a stream has read, kept as ranges of offsets.

A log partition is cut into chunks of offsets. A chunk that has been read without gaps
is one range, so what is kept grows with the number of chunks, not of records. Ranges are
stored by micro-batch: a batch that is repeated after a restart sees what it saw the first time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweave.operators.broadcast import broadcast_if_small
from logweave.streaming.runner import path_exists

CHUNK = 10_000  # offsets
SEEN = "_chunk long, ranges array<struct<low:bigint,high:bigint>>, batch_id long"


class SeenOffsets:
    """Ranges of offsets read so far for each log partition, stored under ``path``.

    ``keys`` name the log partition (with ``topic`` where one table holds several).
    """

    def __init__(self, path: str, keys: tuple[str, ...] = ("topic", "partition_id"), offset: str = "log_offset", chunk: int = CHUNK):
        self.path, self.keys, self.offset, self.chunk = path, [*keys], offset, chunk

    def _known(self, touched: DataFrame, batch_id: int) -> DataFrame:
        """Ranges of the touched chunks as of the batches before this one."""
        schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in touched.schema if f.name != "_chunk") + ", " + SEEN
        spark = touched.sparkSession
        if not path_exists(spark, self.path):
            return spark.createDataFrame([], schema).drop("batch_id")
        stored = spark.read.schema(schema).parquet(self.path)
        earlier = stored.where(F.col("batch_id") < batch_id).join(touched, [*self.keys, "_chunk"], "left_semi")
        return earlier.groupBy(*self.keys, "_chunk").agg(F.max_by("ranges", "batch_id").alias("ranges"))

    def unseen(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """The records of a micro-batch whose positions no earlier batch had; stores the batch's positions.

        However late a record is read, it is kept if its position is new. Copies within the batch
        stay, so that a caller who reduces the records first has fewer to compare. ``batch`` is
        read for its positions, which are stored first, and for the records.
        """
        placed = batch.withColumn("_chunk", F.floor(F.col(self.offset) / self.chunk))
        positions = placed.select(*self.keys, "_chunk", F.col(self.offset).alias("_o"))
        known = self._known(positions.select(*self.keys, "_chunk").distinct(), batch_id)
        old = known.select(*self.keys, "_chunk", F.explode("ranges").alias("r")).select(*self.keys, "_chunk", F.explode(F.sequence("r.low", "r.high")).alias("_o"))
        # Offsets without a gap keep their distance to their running number, which copies share.
        along = Window.partitionBy(*self.keys, "_chunk").orderBy("_o")
        runs = positions.union(old).withColumn("_run", F.col("_o") - F.dense_rank().over(along))
        ranges = runs.groupBy(*self.keys, "_chunk", "_run").agg(F.min("_o").alias("low"), F.max("_o").alias("high"))
        merged = ranges.groupBy(*self.keys, "_chunk").agg(F.sort_array(F.collect_list(F.struct("low", "high"))).alias("ranges"))
        merged.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(self.path)

        at = F.col(self.offset)
        fresh = placed.join(broadcast_if_small(known), [*self.keys, "_chunk"], "left").where(
            ~F.coalesce(F.exists("ranges", lambda r: at.between(r["low"], r["high"])), F.lit(False))
        )
        return fresh.select(*batch.columns)

    def first_deliveries(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Like ``unseen``, with each position once."""
        return self.unseen(batch, batch_id).dropDuplicates([*self.keys, self.offset])
