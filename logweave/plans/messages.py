"""Message jobs: rule-based keying, key placement, mirroring and a timed flush buffer.

``text_messages`` holds free text on topic ``inbound.messages``. Rules are
(id, Java regex) pairs tried in list order against the whole message.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logweave.functions.murmur import kafka_partition
from logweave.functions.regex import first_matching_rule as first_rule
from logweave.operators.buffers import buffer_flush as flush_buffer
from logweave.operators.rule_table import rule_in_force, rule_versions
from logweave.session import configure, run_dir
from logweave.sources.sinks import read_topics, write_in_log_order
from logweave.sources.topics import distinct_positions, load_table

POS = ["topic", "partition_id", "log_offset"]

# The two built-in rules: messages mentioning "casa", then "kafka".
BUILTIN_RULES = [(1, r"^.*casa.*$"), (2, r"^.*kafka.*$")]
# The extended rule list: the built-ins, a dot-all word match and a
# case-insensitive match.
EXTENDED_RULES = BUILTIN_RULES + [(3, r"(?s).*\bpedido\b.*"), (4, r"(?i).*kafka.*")]
# Key given to messages that match no rule.
NO_RULE_KEY = "this-is-no-key"
SOURCE_TOPIC = "inbound.messages"
TARGET_PARTITIONS = 3


def messages(spark: SparkSession, root: str) -> DataFrame:
    configure(spark)
    return distinct_positions(load_table(spark, root, "text_messages"), POS)


def rule_key(message, rules: Sequence[tuple[int, str]]):
    """The first matching rule id as text, or the no-rule key (null messages match nothing)."""
    return F.coalesce(first_rule(message, rules).cast("string"), F.lit(NO_RULE_KEY))


KEYED_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition_id", T.IntegerType()),
        T.StructField("log_offset", T.LongType()),
        T.StructField("new_key", T.StringType()),
        T.StructField("message", T.StringType()),
        T.StructField("out_topic", T.StringType()),
        T.StructField("out_partition", T.IntegerType()),
    ]
)


def key_by_rules(msgs: DataFrame, rules: Sequence[tuple[int, str]] = BUILTIN_RULES) -> DataFrame:
    return msgs.select(*POS, rule_key(F.col("message"), rules).alias("new_key"), "message")


def run_rule_keying(msgs: DataFrame, out_path: str, source_topic: str = SOURCE_TOPIC, target_topic: str = "classified.messages",
                    rules: Sequence[tuple[int, str]] = BUILTIN_RULES, partitions: int = TARGET_PARTITIONS) -> None:
    """Entry point: key messages of ``source_topic`` by rule and write them to ``target_topic``.

    The output partition of each message is its new key's default-partitioner
    placement, so messages sharing a rule land together.
    """
    keyed = key_by_rules(msgs.where(F.col("topic") == F.lit(source_topic)), rules)
    keyed = keyed.withColumn("out_topic", F.lit(target_topic)).withColumn(
        "out_partition", kafka_partition(F.col("new_key"), partitions)
    )
    write_in_log_order(keyed, out_path, ["out_topic", "out_partition"], ["partition_id", "log_offset"])


def rule_keying_job(spark: SparkSession, root: str) -> DataFrame:
    """Messages keyed by their first matching rule, as written to the target topic."""
    out = run_dir(spark, "rule_keying")
    run_rule_keying(messages(spark, root), out)
    return read_topics(spark, out, KEYED_SCHEMA).select(*POS, "new_key", "message")


RULED_SCHEMA = T.StructType(
    [f for f in KEYED_SCHEMA.fields if not f.name.startswith("out_")]
    + [T.StructField("pattern", T.StringType())]
    + [f for f in KEYED_SCHEMA.fields if f.name.startswith("out_")]
)


def run_rule_table_keying(msgs: DataFrame, rule_changes: DataFrame, out_path: str, source_topic: str = SOURCE_TOPIC,
                          target_topic: str = "ruled.messages", partitions: int = TARGET_PARTITIONS) -> None:
    """Entry point: key messages by the rules that ``rule_changes`` had in force when each arrived.

    Written like ``run_rule_keying``, with the matching ``pattern`` beside the key.
    """
    rule = rule_in_force(F.col("message"), F.col("ingest_ts"), rule_versions(rule_changes))
    keyed = msgs.where(F.col("topic") == F.lit(source_topic)).withColumn("rule", rule).select(
        *POS, F.coalesce(F.col("rule.rule_id").cast("string"), F.lit(NO_RULE_KEY)).alias("new_key"), "message",
        F.col("rule.pattern").alias("pattern"), F.lit(target_topic).alias("out_topic"),
    )
    keyed = keyed.withColumn("out_partition", kafka_partition(F.col("new_key"), partitions))
    write_in_log_order(keyed, out_path, ["out_topic", "out_partition"], ["partition_id", "log_offset"])


def rule_table_keying(spark: SparkSession, root: str) -> DataFrame:
    """Messages keyed by the first rule that was in force on their arrival and matches, as written to the target topic."""
    out = run_dir(spark, "rule_table_keying")
    run_rule_table_keying(messages(spark, root), load_table(spark, root, "rule_changes"), out)
    return read_topics(spark, out, RULED_SCHEMA).select(*POS, "new_key", "pattern", "message")


def first_matching_rule(spark: SparkSession, root: str) -> DataFrame:
    """Per message, the id of the first matching rule of the extended list, or null."""
    m = messages(spark, root)
    return m.select(*POS, first_rule(F.col("message"), EXTENDED_RULES).cast("int").alias("rule_id"))


def rekey_by_rule(spark: SparkSession, root: str) -> DataFrame:
    """Each message's key replaced by its first matching rule id (extended list) or the no-rule key."""
    m = messages(spark, root)
    return m.select(*POS, F.col("msg_key").alias("old_key"), rule_key(F.col("message"), EXTENDED_RULES).alias("new_key"), "message")


def partition_placement(spark: SparkSession, root: str, partitions: int = TARGET_PARTITIONS) -> DataFrame:
    """Messages per rule key and the key's target partition under the default key partitioner."""
    keyed = key_by_rules(messages(spark, root))
    counts = keyed.groupBy("new_key").agg(F.count(F.lit(1)).alias("n_messages"))
    return counts.select("new_key", kafka_partition(F.col("new_key"), partitions).alias("target_partition"), "n_messages")


MIRROR_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition_id", T.IntegerType()),
        T.StructField("log_offset", T.LongType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("message", T.StringType()),
        T.StructField("event_ts", T.TimestampType()),
        T.StructField("out_topic", T.StringType()),
    ]
)


def mirror(msgs: DataFrame, source_topic: str, target_topic: str) -> DataFrame:
    return msgs.where(F.col("topic") == F.lit(source_topic)).select(
        *POS, "msg_key", "message", "event_ts", F.lit(target_topic).alias("out_topic")
    )


def run_topic_mirror(msgs: DataFrame, out_path: str, source_topic: str = SOURCE_TOPIC, target_topic: str = SOURCE_TOPIC + ".copy") -> None:
    """Entry point: copy ``source_topic`` to ``target_topic``, same partition, source order, each log position once."""
    write_in_log_order(mirror(msgs, source_topic, target_topic), out_path, "out_topic", ["partition_id", "log_offset"], drop_copies=True)


def topic_mirror_job(spark: SparkSession, root: str) -> DataFrame:
    """The message topic copied to its mirror topic, read back."""
    out = run_dir(spark, "mirror")
    configure(spark)
    run_topic_mirror(load_table(spark, root, "text_messages"), out)
    return read_topics(spark, out, MIRROR_SCHEMA).select(*POS, "out_topic", "msg_key", "message", "event_ts")


def buffer_flush(spark: SparkSession, root: str, interval_seconds: float = 60.0) -> DataFrame:
    """Latest message per key of each closed one-minute epoch of partition stream time."""
    m = messages(spark, root).where(F.col("msg_key").isNotNull())
    flushed = flush_buffer(m, ["partition_id"], "msg_key", interval_seconds)
    return flushed.select(
        "partition_id", "emit_ts", "msg_key", F.col("_last.log_offset").alias("src_log_offset"), F.col("_last.message").alias("message")
    )
