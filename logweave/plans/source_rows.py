"""Audit trail, documents and new partitions made from the change log's source rows.

The change log holds whole rows of the source tables. These jobs turn them into
the changes of single fields, into one document for each payment across three
tables, and into topics with another number of partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logweave.functions.json import json_members
from logweave.functions.murmur import kafka_partition
from logweave.functions.regex import full_match
from logweave.operators.scan import prefix_scan, time_bucket
from logweave.plans.cdc import ARRIVAL, CDC_TOPICS, POSITION, data_records, latest_changes
from logweave.session import configure, run_dir, ship_package
from logweave.sources.sinks import read_topics, write_in_log_order
from logweave.sources.topics import load_table

# ------------------------------------------------------------ field history

ROW_KEY = ["topic", "record_key"]


def row_fields(value: Column) -> Column:
    """The fields that a payload leaves in its source row, as entries of name and text; null if it is no JSON object.

    Deletes and tombstones leave none.
    """
    members = json_members(value)
    gone = value.isNull() | F.coalesce(F.lower(members["__op"]) == "d", F.lit(False))
    fields = F.map_filter(members, lambda name, text: ~name.startswith("__") & text.isNotNull())
    return F.map_entries(F.when(gone, F.create_map().cast("map<string,string>")).otherwise(fields))


def field_changes(changes: DataFrame, pattern: str = CDC_TOPICS, bucket_seconds: int = 60) -> DataFrame:
    """One row for each field that a keyed record changes: its text before and after, null where absent.

    A record replaces all fields of its source row; payloads that are no JSON object change nothing. The
    state before a record is the last payload before it, found by a
    running scan split by minutes of arrival, so a busy row is no single task.

    A copy of a record comes right after it and changes no field, so copies need not be removed first.
    """
    parsed = changes.select("*", row_fields(F.col("record_value")).alias("_new"))
    rows = data_records(parsed, pattern, ["record_key", "ingest_ts", "event_ts", "_new"], copies=True).where(F.col("record_key").isNotNull())
    order = [*ARRIVAL, "event_ts", "_new"]
    rows = prefix_scan(rows, ROW_KEY, order, time_bucket("ingest_ts", bucket_seconds), F.col("_new"), "last", "_old", inclusive=False, drop_null=True)
    rows = rows.select(*POSITION, "record_key", "event_ts", *[F.map_from_entries(c).alias(c) for c in ("_old", "_new")])
    none = F.create_map().cast("map<string,string>")
    names = F.array_union(F.map_keys(F.coalesce("_old", none)), F.map_keys("_new"))
    change = lambda name: F.struct(name.alias("field"), F.col("_old")[name].alias("old_value"), F.col("_new")[name].alias("new_value"))
    changed = F.filter(F.transform(names, change), lambda x: ~x["old_value"].eqNullSafe(x["new_value"]))
    return rows.select(*POSITION, "record_key", F.col("event_ts").alias("changed_at"), F.inline(changed))


def run_field_history(changes: DataFrame, quarantine_path: str, pattern: str = CDC_TOPICS) -> DataFrame:
    """Entry point: the field changes of all keyed records; payloads that are no JSON object go to ``quarantine_path``."""
    ship_package(changes.sparkSession)
    records = data_records(changes, pattern, ["record_key", "record_value", "ingest_ts", "event_ts"]).where(F.col("record_key").isNotNull())
    unparsed = F.col("record_value").isNotNull() & json_members(F.col("record_value")).isNull()
    records.where(unparsed).select(*POSITION, "record_value").write.parquet(quarantine_path)
    return field_changes(changes, pattern)


def cdc_field_history_job(spark: SparkSession, root: str) -> DataFrame:
    """Which field of which source row changed, when, from what and to what."""
    configure(spark)
    found = run_field_history(load_table(spark, root, "cdc_changes"), run_dir(spark, "unparsed_rows"))
    return found.select(*POSITION, "record_key", "field", "old_value", "new_value", "changed_at")


# --------------------------------------------------------- payment documents

# Ends of the topics whose rows make up a payment's document; what comes before is the source.
DOCUMENT_PARTS = {"payments": ".payments.dbo.PaymentMain", "lines": ".payments.dbo.PaymentLine", "refunds": ".crm.dbo.RefundRequest"}


def payment_documents(changes: DataFrame, pattern: str = CDC_TOPICS, parts: dict[str, str] = DOCUMENT_PARTS, id_field: str = "PaymentMainID") -> DataFrame:
    """The current rows of all ``parts`` with the same source and payment id, gathered in one document.

    Lines and refunds stay when their payment is missing or deleted. Only current rows are
    grouped, so a row that moved to another payment has left its old document.
    """
    ship_package(changes.sparkSession)
    topic = F.col("topic")
    part = F.coalesce(*[F.when(topic.endswith(end), F.lit(name)) for name, end in parts.items()])
    source = F.coalesce(*[F.when(topic.endswith(end), F.left(topic, F.length(topic) - len(end))) for end in parts.values()])
    columns = ["record_key", "record_value", "ingest_ts", "event_ts"]
    records = data_records(changes.where(part.isNotNull()), pattern, columns).where(F.col("record_key").isNotNull())
    current = latest_changes(records).where(~F.col("_deleted"))
    rows = current.select(
        source.alias("source"), json_members(F.col("record_value"))[id_field].alias("payment_id"), part.alias("part"),
        F.struct("record_key", "record_value").alias("row"),
    )
    return rows.where(F.col("payment_id").isNotNull()).groupBy("source", "payment_id").agg(
        *[F.sort_array(F.collect_list(F.when(F.col("part") == name, F.col("row")))).alias(name) for name in parts]
    )


def payment_document_job(spark: SparkSession, root: str) -> DataFrame:
    """Each payment id with its current payment, line and refund rows."""
    configure(spark)
    return payment_documents(load_table(spark, root, "cdc_changes"))


# ----------------------------------------------------------- repartitioning

REPARTITIONED = T.StructType(
    [
        T.StructField("partition_id", T.IntegerType()),
        T.StructField("log_offset", T.LongType()),
        T.StructField("new_offset", T.LongType()),
        T.StructField("record_key", T.StringType()),
        T.StructField("record_value", T.StringType()),
        T.StructField("headers", T.ArrayType(T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.BinaryType())]))),
        T.StructField("event_ts", T.TimestampType()),
        T.StructField("topic", T.StringType()),
        T.StructField("new_partition", T.IntegerType()),
    ]
)


def new_places(records: DataFrame, partitions: int, bucket_seconds: int = 60) -> DataFrame:
    """``new_partition`` and ``new_offset`` of every log position, without gaps and in arrival order.

    Only positions and keys are read and shuffled, never payloads. Records without a key keep to their old partition's number.
    """
    target = F.coalesce(kafka_partition(F.col("record_key"), partitions), F.pmod("partition_id", F.lit(partitions)).cast("int"))
    rows = records.select(*POSITION, "ingest_ts", target.alias("new_partition")).distinct()
    numbered = prefix_scan(
        rows, ["topic", "new_partition"], ARRIVAL, time_bucket("ingest_ts", bucket_seconds), F.lit(1).cast("long"), "sum", "new_offset", inclusive=False
    )
    return numbered.drop("ingest_ts")


def run_topic_repartition(changes: DataFrame, out_path: str, partitions: int, pattern: str = "(?s).*") -> None:
    """Entry point: rewrite the topics whose whole name matches ``pattern`` with a new number of partitions.

    All records of a key share one new partition and keep their order. Output: ``out_path/topic=<topic>/new_partition=<n>/``,
    each in order of ``new_offset``; repeated log positions are written once.
    """
    chosen = changes.where(full_match(F.col("topic"), pattern))
    placed = chosen.drop("ingest_ts").join(new_places(chosen, partitions), POSITION)
    rows = placed.select(*[f.name for f in REPARTITIONED.fields])
    write_in_log_order(rows, out_path, ["topic", "new_partition"], ["new_offset"], drop_copies=True)


def topic_repartition_job(spark: SparkSession, root: str, partitions: int = 12) -> DataFrame:
    """All topics of the change log as rewritten with twelve partitions."""
    configure(spark)
    out = run_dir(spark, "repartitioned_topics")
    run_topic_repartition(load_table(spark, root, "cdc_changes"), out, partitions)
    back = read_topics(spark, out, REPARTITIONED)
    return back.select(*POSITION, "new_partition", "new_offset", "record_key", "record_value", "headers", "event_ts")
