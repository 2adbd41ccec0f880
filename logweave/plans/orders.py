"""Orders written as registry-framed Avro under several schema versions.

``framed_orders`` holds the values as their producers wrote them, ``value_schemas`` the
registry. Undecodable values are written to a quarantine beside the result, with
position, raw bytes and reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logweave.session import configure, run_dir, ship_package
from logweave.sources.framed_avro import decode_framed, schema_texts, spark_type, upgrade_framed
from logweave.sources.sinks import read_topics, write_topics
from logweave.sources.topics import load_table

POS = ["topic", "partition_id", "log_offset"]
SUBJECT = "shop.orders-value"
# The consumer's own view of an order.
ORDER = {
    "type": "record",
    "name": "Order",
    "fields": [
        {"name": "number", "type": "long"},
        {"name": "date", "type": "long"},
        {"name": "shipping_address", "type": ["null", "string"], "default": None},
        {"name": "subtotal", "type": "double"},
        {"name": "currency", "type": "string", "default": "EUR"},
        {
            "name": "lines",
            "type": {"type": "array", "items": {"type": "record", "name": "OrderLine", "fields": [
                {"name": "sku", "type": "string"}, {"name": "quantity", "type": "int"},
            ]}},
            "default": [],
        },
    ],
}
_POSITION_FIELDS = [T.StructField("topic", T.StringType()), T.StructField("partition_id", T.IntegerType()), T.StructField("log_offset", T.LongType())]


def _in_log_order(records: DataFrame, topic: str | None) -> DataFrame:
    """One row per log position, dealt to tasks by ranges of positions, so that later files keep the log's order."""
    chosen = records if topic is None else records.where(F.col("topic") == F.lit(topic))
    return chosen.select(*POS, "record_key", "record_value").repartitionByRange(*POS).dropDuplicates(POS)


def _sink() -> Column:
    return F.when(F.col("reason").isNull(), F.lit("table")).otherwise(F.lit("quarantine")).alias("sink")


def ingested_schema(reader: dict) -> T.StructType:
    """Columns of a folder written by ``run_framed_ingest``; ``raw`` and ``reason`` are set in the quarantine only."""
    return T.StructType([
        *_POSITION_FIELDS, T.StructField("record_key", T.StringType()), T.StructField("schema_id", T.LongType()), T.StructField("decoded", spark_type(reader)),
        T.StructField("raw", T.BinaryType()), T.StructField("reason", T.StringType()), T.StructField("sink", T.StringType()),
    ])


def run_framed_ingest(records: DataFrame, registry: DataFrame, out_path: str, topic: str | None = None, reader: dict = ORDER) -> None:
    """Entry point: decode the framed values of ``topic`` (None: all) and read every schema version as ``reader``.

    Output: ``out_path/sink=table`` and ``out_path/sink=quarantine``. Null values are rows without fields.
    """
    decoded = decode_framed(_in_log_order(records, topic), schema_texts(registry), reader)
    raw = F.when(F.col("reason").isNotNull(), F.col("record_value")).alias("raw")
    write_topics(decoded.select(*POS, "record_key", "schema_id", "decoded", raw, "reason", _sink()), out_path, "sink", POS)


def framed_avro_ingest_job(spark: SparkSession, root: str) -> DataFrame:
    """Orders of all schema versions as one typed table, read back without the quarantine."""
    ship_package(configure(spark))
    out = run_dir(spark, "framed_ingest")
    run_framed_ingest(load_table(spark, root, "framed_orders"), load_table(spark, root, "value_schemas"), out)
    table = read_topics(spark, out, ingested_schema(ORDER)).where(F.col("sink") == F.lit("table"))
    return table.select(*POS, "record_key", "schema_id", "decoded.*")


# ------------------------------------------------------------------- upgrade

UPGRADED_SCHEMA = T.StructType([
    *_POSITION_FIELDS, T.StructField("record_key", T.StringType()), T.StructField("record_value", T.BinaryType()),
    T.StructField("reason", T.StringType()), T.StructField("sink", T.StringType()), T.StructField("out_topic", T.StringType()),
])


def newest_schema(registry: DataFrame, subject: str) -> int:
    """Id of the schema with the highest version of a subject."""
    found = registry.where(F.col("subject") == F.lit(subject)).agg(F.max_by("schema_id", "version")).first()[0]
    if found is None:
        raise ValueError(f"the registry has no subject {subject}")
    return found


def run_topic_upgrade(records: DataFrame, registry: DataFrame, out_path: str, topic: str | None = None, target_topic: str = "shop.orders.upgraded",
                      subject: str = SUBJECT) -> None:
    """Entry point: rewrite the values of ``topic`` (None: all) in the newest schema of ``subject``, same partition, source order.

    Output: ``out_path/sink=table/out_topic=<target_topic>``, and the same under ``sink=quarantine`` with raw values and reasons.
    """
    upgraded = upgrade_framed(_in_log_order(records, topic), schema_texts(registry), newest_schema(registry, subject))
    value = F.when(F.col("reason").isNull(), F.col("upgraded")).otherwise(F.col("record_value")).alias("record_value")
    rows = upgraded.select(*POS, "record_key", value, "reason", _sink(), F.lit(target_topic).alias("out_topic"))
    write_topics(rows, out_path, ["sink", "out_topic"], POS)


def avro_topic_upgrade_job(spark: SparkSession, root: str) -> DataFrame:
    """The order topic with every value in the newest schema version, read back from the target topic."""
    ship_package(configure(spark))
    out = run_dir(spark, "topic_upgrade")
    run_topic_upgrade(load_table(spark, root, "framed_orders"), load_table(spark, root, "value_schemas"), out)
    return read_topics(spark, out, UPGRADED_SCHEMA).where(F.col("sink") == F.lit("table")).select(*POS, "record_key", "record_value")
