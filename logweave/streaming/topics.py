"""Continuous routing, classification, mirroring, CDC filtering and config table."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logweave.functions.murmur import kafka_partition
from logweave.functions.regex import full_match, route_topic
from logweave.operators.cdc import DROP, QUARANTINE, ConfigFields
from logweave.plans import cdc as cdc_plans
from logweave.plans import messages as message_plans
from logweave.session import run_dir
from logweave.sources.global_table import ARRIVAL
from logweave.sources.sinks import read_topics
from logweave.sources.topics import distinct_positions, table_path
from logweave.streaming.runner import run_available, stream_settings, table_stream, write_batch
from logweave.streaming.seen import SeenOffsets

POS = ["topic", "partition_id", "log_offset"]


def _write_new(records: DataFrame, change: Callable[[DataFrame], DataFrame], out_path: str, checkpoint: str, partition_cols: Sequence[str], trigger: dict | None):
    """Write the changed records of each micro-batch in log order, each log position once over the whole stream.

    Positions read are kept as offset ranges beside the checkpoint.
    """
    seen = SeenOffsets(f"{checkpoint}/seen_offsets")

    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch(change(seen.first_deliveries(batch, batch_id)), out_path, batch_id, [*partition_cols], ["partition_id", "log_offset"])

    return run_available(records.writeStream.foreachBatch(process), checkpoint, trigger)


# ------------------------------------------------------------------ router


def start_topic_router(changes: DataFrame, out_path: str, checkpoint: str,
                       pattern: str = cdc_plans.CDC_TOPICS, replacement: str = cdc_plans.CDC_RENAME, trigger: dict | None = None):
    """Route matching topics continuously to renamed topics, one folder per batch and out_topic, without any state.

    A restart overwrites the batch it repeats. Copies of a record that were read in different batches are
    all written; ``read_routed`` counts each log position once.
    """
    routed = changes.where(full_match(F.col("topic"), pattern)).select(
        *POS, "record_key", "record_value", "headers", "event_ts",
        route_topic(F.col("topic"), pattern, replacement).alias("out_topic"),
    )

    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out_path, batch_id, ["out_topic"], POS)

    return run_available(routed.writeStream.foreachBatch(process), checkpoint, trigger)


def read_routed(spark: SparkSession, out_path: str) -> DataFrame:
    """The renamed topics written by the continuous router, each log position once."""
    back = read_topics(spark, out_path, cdc_plans.ROUTED_SCHEMA)
    return distinct_positions(back.select(*POS, "out_topic", "record_key", "record_value", "headers", "event_ts"), POS)


def topic_router_stream(spark: SparkSession, root: str) -> DataFrame:
    """Renamed CDC topics written by the continuous router, read back."""
    stream_settings(spark)
    run = run_dir(spark, "router_stream")
    start_topic_router(table_stream(spark, root, "cdc_changes"), f"{run}/out", f"{run}/checkpoint")
    return read_routed(spark, f"{run}/out")


# -------------------------------------------------------------- rule keying


def start_rule_keying(msgs: DataFrame, out_path: str, checkpoint: str, source_topic: str = message_plans.SOURCE_TOPIC,
                      target_topic: str = "classified.messages", rules=message_plans.BUILTIN_RULES,
                      partitions: int = message_plans.TARGET_PARTITIONS, trigger: dict | None = None):
    """Key incoming messages by their first matching rule and write them to the target topic."""

    def keyed(batch: DataFrame) -> DataFrame:
        rows = message_plans.key_by_rules(batch, rules).withColumn("out_topic", F.lit(target_topic))
        return rows.withColumn("out_partition", kafka_partition(F.col("new_key"), partitions))

    return _write_new(msgs.where(F.col("topic") == F.lit(source_topic)), keyed, out_path, checkpoint, ["out_topic", "out_partition"], trigger)


def rule_keying_stream(spark: SparkSession, root: str) -> DataFrame:
    """Messages keyed by their first matching rule by the continuous job, read back from the target topic."""
    stream_settings(spark)
    run = run_dir(spark, "rule_stream")
    start_rule_keying(table_stream(spark, root, "text_messages"), f"{run}/out", f"{run}/checkpoint")
    return read_topics(spark, f"{run}/out", message_plans.KEYED_SCHEMA).select(*POS, "new_key", "message")


# ------------------------------------------------------------------- mirror


def start_topic_mirror(msgs: DataFrame, out_path: str, checkpoint: str, source_topic: str = message_plans.SOURCE_TOPIC,
                       target_topic: str = message_plans.SOURCE_TOPIC + ".copy", trigger: dict | None = None):
    """Copy a topic continuously to another, same partition."""
    copied = lambda batch: message_plans.mirror(batch, source_topic, target_topic)
    return _write_new(msgs.where(F.col("topic") == F.lit(source_topic)), copied, out_path, checkpoint, ["out_topic"], trigger)


def topic_mirror_stream(spark: SparkSession, root: str) -> DataFrame:
    """The message topic copied by the continuous mirror, read back from the copy."""
    stream_settings(spark)
    run = run_dir(spark, "mirror_stream")
    start_topic_mirror(table_stream(spark, root, "text_messages"), f"{run}/out", f"{run}/checkpoint")
    return read_topics(spark, f"{run}/out", message_plans.MIRROR_SCHEMA).select(
        *POS, "out_topic", "msg_key", "message", "event_ts"
    )


# ------------------------------------------------------------- CDC filter

SHARD_STREAM_OUTPUT = T.StructType(
    [f for f in cdc_plans.SHARD_OUTPUT.fields if f.name not in ("sink", "route")]
    + [T.StructField("batch_id", T.LongType()), T.StructField("sink", T.StringType()), T.StructField("route", T.StringType())]
)


def start_cdc_shard_filter(spark: SparkSession, changes: DataFrame, config_path: str, out_path: str, checkpoint: str,
                           pattern: str = cdc_plans.CDC_TOPICS, replacement: str = cdc_plans.CDC_RENAME,
                           fields: ConfigFields = ConfigFields(), trigger: dict | None = None):
    """Run the shard filter on a change stream, reloading the config changelog for every micro-batch.

    Each micro-batch is judged against the config as it stood when each record
    arrived (the changelog is read whole and turned into validity ranges), and
    written to ``out_path/batch_id=<id>/sink=.../route=.../``; replaying a batch
    after a restart overwrites its folder, so output is exactly once.

    The input is read once: judged records, with the positions of dropped ones, are kept until they are written.
    They tell which positions are new, and dealing them out in log order takes two passes.
    """
    recs = changes.where(full_match(F.col("topic"), pattern))
    seen = SeenOffsets(f"{checkpoint}/seen_offsets")

    def process(batch: DataFrame, batch_id: int) -> None:
        configs = spark.read.parquet(config_path)
        judged = cdc_plans.shard_filter(batch, configs, pattern, replacement, fields, dropped=True).persist()
        emitted = seen.unseen(judged, batch_id).where(F.col("status") != F.lit(DROP))
        routed = emitted.withColumn(
            "sink", F.when(F.col("status") == F.lit(QUARANTINE), F.lit("quarantine")).otherwise(F.lit("topic"))
        ).withColumn("route", F.when(F.col("sink") == F.lit("topic"), F.col("out_topic")).otherwise(F.col("reason")))
        write_batch(routed.drop("status"), out_path, batch_id, ["sink", "route"], POS + ["emit_pos"])
        judged.unpersist()

    return run_available(recs.writeStream.foreachBatch(process), checkpoint, trigger)


def read_shard_stream_output(spark: SparkSession, out_path: str, sink: str = "topic") -> DataFrame:
    written = read_topics(spark, out_path, SHARD_STREAM_OUTPUT)
    return written.where(F.col("sink") == F.lit(sink))


def cdc_shard_filter_stream(spark: SparkSession, root: str) -> DataFrame:
    """Kept CDC changes from the continuous shard filter, read back from its topic folders."""
    stream_settings(spark)
    run = run_dir(spark, "shard_stream")
    start_cdc_shard_filter(spark, table_stream(spark, root, "cdc_changes"), table_path(root, "filter_configs"),
                           f"{run}/out", f"{run}/checkpoint")
    return read_shard_stream_output(spark, f"{run}/out").select(*cdc_plans.SHARD_COLUMNS)


# ------------------------------------------------------------ config table

CONFIG_TABLE_COLUMNS = ["config_db", "config_schema", "config_table", "table_name", "seq_name", "id_column",
                        "min_id", "max_id", "ingest_ts"]


def start_config_table(configs: DataFrame, out_path: str, checkpoint: str, fields: ConfigFields = ConfigFields(), trigger: dict | None = None):
    """Keep the current config table as streaming state; each micro-batch rewrites the table.

    The latest row per key is a ``max`` over the arrival order, which repeated
    deliveries cannot change. The table is small by nature, so each batch
    replaces it whole, which is idempotent.
    """
    latest = configs.groupBy(*fields.key).agg(
        F.max(F.struct(*[F.col(c) for c in ARRIVAL], F.col(fields.config).alias("_cfg"))).alias("_w")
    )
    table = latest.where(F.col("_w._cfg").isNotNull()).select(
        *fields.key,
        *[F.col(f"_w._cfg.{f}").alias(f) for f in ("table_name", "seq_name", "id_column", "min_id", "max_id")],
        F.col("_w.ingest_ts").alias("ingest_ts"),
    )

    def process(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out_path)

    return run_available(table.writeStream.outputMode("complete").foreachBatch(process), checkpoint, trigger)


def config_table_stream(spark: SparkSession, root: str) -> DataFrame:
    """The current filter config table kept by a streaming aggregation."""
    stream_settings(spark)
    run = run_dir(spark, "config_stream")
    start_config_table(table_stream(spark, root, "filter_configs"), f"{run}/table", f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/table").select(*CONFIG_TABLE_COLUMNS)
