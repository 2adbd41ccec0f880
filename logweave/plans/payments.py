"""Card payment jobs: typed reads, re-keying, lookups, enrichment and the delayed feed.

Topics: ``card_transactions`` (payments, keyed by transaction id),
``credit_cards`` (card records, keyed by card id) and ``store_updates``
(store records, keyed by store id). One card and one store carry a large share
of payments, so every keyed step is split by time or offset buckets.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logweave.operators.asof import asof_lookup
from logweave.operators.broadcast import broadcast_if_small
from logweave.operators.buffers import buffer_flush, parked_replay
from logweave.operators.intervals import band_join
from logweave.session import configure, run_dir
from logweave.sources.formats import ReaderField, conform, read_avro, to_json_value, write_avro
from logweave.sources.sinks import read_topics, write_fixed_topic, write_in_log_order, write_topics
from logweave.sources.topics import distinct_positions, load_table, read_topic
from logweave.sources.versions import complete_versions

POS = ["partition_id", "log_offset"]
ARRIVAL = ["ingest_ts", *POS]
WINDOW_US = 5_000_000

PAYMENT_SCHEMA = T.StructType(
    [
        T.StructField("partition_id", T.IntegerType()),
        T.StructField("log_offset", T.LongType()),
        T.StructField("record_key", T.LongType()),
        T.StructField("transaction_id", T.LongType()),
        T.StructField("card_id", T.LongType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("purchase_id", T.LongType()),
        T.StructField("store_id", T.IntegerType()),
        T.StructField("event_ts", T.TimestampType()),
        T.StructField("ingest_ts", T.TimestampType()),
    ]
)


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    configure(spark)
    return distinct_positions(load_table(spark, root, name), POS)


def payments(spark: SparkSession, root: str) -> DataFrame:
    return _table(spark, root, "card_transactions")


def cards(spark: SparkSession, root: str) -> DataFrame:
    return _table(spark, root, "credit_cards")


def stores(spark: SparkSession, root: str) -> DataFrame:
    return _table(spark, root, "store_updates")


# ---------------------------------------------------------------- reading


def read_payments(spark: SparkSession, root: str) -> DataFrame:
    """Payments under their declared schema; fails before reading rows if the table breaks it."""
    configure(spark)
    return read_topic(load_table(spark, root, "card_transactions"), PAYMENT_SCHEMA)


# --------------------------------------------------------- record operators


def rekey_records(spark: SparkSession, root: str) -> DataFrame:
    """Payments re-keyed by card: key = card_id, value = transaction_id."""
    p = payments(spark, root)
    return p.select(*POS, F.col("card_id").alias("new_key"), F.col("transaction_id").alias("new_value"), "event_ts")


def enriched_shape(transaction_id="transaction_id"):
    """A payment in the enriched shape, with empty owner and store name."""
    return F.struct(
        F.col(transaction_id).alias("transaction_id"),
        F.lit("").alias("card_owner"),
        F.lit("").alias("store_name"),
    )


def map_values(spark: SparkSession, root: str) -> DataFrame:
    """Payment values reshaped to the enriched shape; keys unchanged."""
    p = payments(spark, root)
    return p.select(*POS, "record_key", enriched_shape().alias("value"))


DEFAULT_BRANCH = "tx.main"


def payment_branches():
    """Branches of the payment splitter, in order; the first that holds wins."""
    return [
        ("tx.anonymous", F.col("user_id").isNull() | (F.col("user_id") == F.lit(""))),
        ("tx.hot_store", F.col("store_id") == F.lit(1)),
    ]


def branch_topic(branches=None, default: str = DEFAULT_BRANCH):
    """Topic of the first branch whose condition holds, else the default."""
    expr = None
    for topic, cond in branches or payment_branches():
        expr = F.when(cond, F.lit(topic)) if expr is None else expr.when(cond, F.lit(topic))
    return expr.otherwise(F.lit(default))


BRANCH_SCHEMA = T.StructType(
    [
        T.StructField("partition_id", T.IntegerType()),
        T.StructField("log_offset", T.LongType()),
        T.StructField("transaction_id", T.LongType()),
        T.StructField("branch_topic", T.StringType()),
    ]
)


def branch_records(spark: SparkSession, root: str) -> DataFrame:
    """Each payment sent to its first matching branch topic (one folder per branch), read back."""
    out = run_dir(spark, "branches")
    p = payments(spark, root).select(*POS, "transaction_id", branch_topic().alias("branch_topic"))
    write_topics(p, out, "branch_topic", POS)
    return read_topics(spark, out, BRANCH_SCHEMA)


# ------------------------------------------------------------------ tables


def latest_by_key(spark: SparkSession, root: str) -> DataFrame:
    """The card table: the latest card record per card id, with its log position."""
    c = cards(spark, root)
    latest = c.groupBy("card_id").agg(
        F.max_by(
            F.struct("owner", "code", "token", "partition_id", "log_offset"),
            F.struct("ingest_ts", "partition_id", "log_offset"),
        ).alias("_w")
    )
    return latest.select("card_id", "_w.*")


def _arrival(side: int):
    return [F.col("ingest_ts"), F.lit(side), F.col("partition_id"), F.col("log_offset")]


def asof_table_join(spark: SparkSession, root: str) -> DataFrame:
    """Each payment joined with its card's latest record that arrived before it."""
    p = payments(spark, root)
    c = cards(spark, root)
    j = asof_lookup(
        p, c, ["card_id"], ["card_id"], _arrival(1), _arrival(0),
        F.struct("owner", "code", F.col("partition_id").alias("card_partition_id"), F.col("log_offset").alias("card_log_offset")),
        F.col("ingest_ts"), F.col("ingest_ts"), out="_card",
    )
    return j.where(F.col("_card").isNotNull()).select(
        *POS, "transaction_id", "card_id", "_card.owner", "_card.code", "_card.card_partition_id", "_card.card_log_offset"
    )


def assign_to_payment(records: DataFrame, pays: DataFrame, key: str, record_side: int) -> DataFrame:
    """Add ``assigned_tx``: the transaction id the latest earlier payment set for this record's ``key``."""
    j = asof_lookup(
        records, pays, [key], [key], _arrival(record_side), _arrival(0),
        F.struct("transaction_id"), F.col("ingest_ts"), F.col("ingest_ts"), out="_tx",
    )
    return j.withColumn("assigned_tx", F.col("_tx.transaction_id")).drop("_tx")


def reverse_lookup_rekey(spark: SparkSession, root: str) -> DataFrame:
    """Card records re-keyed to the latest payment that referred to their card when they arrived."""
    c = assign_to_payment(cards(spark, root), payments(spark, root), "card_id", 1)
    return c.where(F.col("assigned_tx").isNotNull()).select(
        *POS, "card_id", F.col("assigned_tx").alias("transaction_id"), "owner"
    )


# ------------------------------------------------------------- enrichment


def _nonempty(c):
    return F.col(c).isNotNull() & (F.col(c) != F.lit(""))


def _card_side(c: DataFrame) -> DataFrame:
    return c.select(
        F.col("partition_id").alias("card_partition_id"),
        F.col("log_offset").alias("card_log_offset"),
        F.col("card_id").alias("c_card_id"),
        F.col("owner").alias("c_owner"),
        F.col("event_ts").alias("c_ts"),
        *([F.col("assigned_tx").alias("c_tx")] if "assigned_tx" in c.columns else []),
    )


def _store_side(s: DataFrame) -> DataFrame:
    return s.select(
        F.col("partition_id").alias("store_partition_id"),
        F.col("log_offset").alias("store_log_offset"),
        F.col("store_id").alias("s_store_id"),
        F.col("name").alias("s_name"),
        F.col("event_ts").alias("s_ts"),
        *([F.col("assigned_tx").alias("s_tx")] if "assigned_tx" in s.columns else []),
    )


def _tx_side(p: DataFrame) -> DataFrame:
    return p.select(
        F.col("partition_id").alias("tx_partition_id"),
        F.col("log_offset").alias("tx_log_offset"),
        "transaction_id", "card_id", "store_id", F.col("event_ts").alias("p_ts"),
    )


ENRICHED = [
    "tx_partition_id", "tx_log_offset", "card_partition_id", "card_log_offset",
    "store_partition_id", "store_log_offset", "transaction_id", "card_owner", "store_name",
]


def window_chain_join(spark: SparkSession, root: str) -> DataFrame:
    """Payments left-joined to cards within 5 s, then to stores within 5 s of the first result's time."""
    p = _tx_side(payments(spark, root))
    c = _card_side(cards(spark, root))
    s = _store_side(stores(spark, root))
    step1 = band_join(p, c, ["card_id"], ["c_card_id"], "p_ts", "c_ts", WINDOW_US, WINDOW_US, "left")
    step1 = step1.withColumn("t1", F.greatest("p_ts", "c_ts"))
    step2 = band_join(step1, s, ["store_id"], ["s_store_id"], "t1", "s_ts", WINDOW_US, WINDOW_US, "left")
    return step2.select(
        "tx_partition_id", "tx_log_offset", "card_partition_id", "card_log_offset",
        "store_partition_id", "store_log_offset", "transaction_id",
        F.coalesce("c_owner", F.lit("")).alias("card_owner"),
        F.coalesce("s_name", F.lit("")).alias("store_name"),
    )


def enrich_transactions(pays: DataFrame, card_recs: DataFrame, store_recs: DataFrame, window_us: int = WINDOW_US):
    """Complete enriched payments, plus the payment-card matches they were built from.

    Card and store records are first re-keyed to the payment their id pointed
    to when they arrived (as-of lookups), then joined with it.
    """
    c = _card_side(assign_to_payment(card_recs, pays, "card_id", 1)).where(F.col("c_tx").isNotNull())
    s = _store_side(assign_to_payment(store_recs, pays, "store_id", 2)).where(F.col("s_tx").isNotNull())
    return join_assigned(_tx_side(pays), c, s, window_us)


def join_assigned(p: DataFrame, c: DataFrame, s: DataFrame, window_us: int = WINDOW_US, also: Sequence[str] = ()):
    """Complete payments from card and store records that are assigned to them, plus the payment-card matches.

    A payment pairs with its cards within the window, and each pair with its stores within the window of the
    pair's later time. Rows lacking an owner or store name are discarded, so
    both joins are inner joins, on the transaction id. ``also`` names further columns to keep.
    """
    pc = band_join(p, c, ["transaction_id"], ["c_tx"], "p_ts", "c_ts", window_us, window_us, "inner")
    full = pc.where(F.col("c_owner").isNotNull() & (F.col("c_owner") != F.lit(""))).withColumn(
        "t1", F.greatest("p_ts", "c_ts")
    )
    full = band_join(full, s.where(_nonempty("s_name")), ["transaction_id"], ["s_tx"], "t1", "s_ts", window_us, window_us, "inner")
    complete = full.select(
        *ENRICHED[:7], F.col("c_owner").alias("card_owner"), F.col("s_name").alias("store_name"), "p_ts", *also
    )
    return complete, pc


FINANCE_SCHEMA = T.StructType(
    [T.StructField(n, T.IntegerType() if n.endswith("partition_id") else T.LongType()) for n in ENRICHED[:7]]
    + [T.StructField("card_owner", T.StringType()), T.StructField("store_name", T.StringType()),
       T.StructField("topic", T.StringType())]
)


def run_transaction_enrichment(pays: DataFrame, card_recs: DataFrame, store_recs: DataFrame, out_path: str,
                               topic: str = "finance", window_us: int = WINDOW_US) -> None:
    """Entry point: write complete enriched payments to the finance topic; incomplete rows are discarded."""
    complete, _ = enrich_transactions(pays, card_recs, store_recs, window_us)
    write_fixed_topic(complete.drop("p_ts"), out_path, topic, ["transaction_id"])


def transaction_enrichment_job(spark: SparkSession, root: str) -> DataFrame:
    """Payments with card owner and store name, complete rows only, as written to the finance topic."""
    out = run_dir(spark, "finance")
    run_transaction_enrichment(payments(spark, root), cards(spark, root), stores(spark, root), out)
    return read_topics(spark, out, FINANCE_SCHEMA).select(*ENRICHED)


def transaction_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Per day: payments, payments with a card match, and completely enriched payments."""
    pays = payments(spark, root)
    complete, pc = enrich_transactions(pays, cards(spark, root), stores(spark, root))
    has_card = pc.select("tx_partition_id", "tx_log_offset").distinct().withColumn("_has_card", F.lit(True))
    done = complete.select("tx_partition_id", "tx_log_offset").distinct().withColumn("_complete", F.lit(True))
    base = pays.select(F.col("partition_id").alias("tx_partition_id"), F.col("log_offset").alias("tx_log_offset"), "event_ts")
    keys = ["tx_partition_id", "tx_log_offset"]
    flagged = base.join(has_card, keys, "left").join(done, keys, "left")
    return flagged.groupBy(F.to_date("event_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n_payments"),
        F.count_if(F.coalesce("_has_card", F.lit(False))).alias("n_has_card"),
        F.count_if(F.coalesce("_complete", F.lit(False))).alias("n_complete"),
    )


# --------------------------------------------------------- pending payments

REPAIRED_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.LongType()),
        T.StructField("card_id", T.LongType()),
        T.StructField("store_id", T.IntegerType()),
        T.StructField("card_owner", T.StringType()),
        T.StructField("store_name", T.StringType()),
        T.StructField("topic", T.StringType()),
    ]
)


def latest_name(records: DataFrame, key: str, name: str, out: str) -> DataFrame:
    """Per ``key``, the last non-empty ``name`` in arrival order, as ``out``."""
    return records.where(_nonempty(name)).groupBy(key).agg(F.max_by(name, F.struct(*ARRIVAL)).alias(out))


def run_pending_repair(pays: DataFrame, card_recs: DataFrame, store_recs: DataFrame, finished: DataFrame, out_path: str,
                       topic: str = "finance", pending_topic: str = "pending") -> None:
    """Entry point: complete payments that are not in ``finished`` from all card and store records known by now.

    Payments with both names go to ``topic``, the others to ``pending_topic`` with what is known,
    so that no payment is lost. Each transaction id is written once, from its last record.
    """
    last = pays.groupBy("transaction_id").agg(F.max_by(F.struct("card_id", "store_id"), F.struct(*ARRIVAL)).alias("_p"))
    open_ = last.join(finished.select("transaction_id"), "transaction_id", "left_anti").select("transaction_id", "_p.*")
    owners = broadcast_if_small(latest_name(card_recs, "card_id", "owner", "card_owner"))
    names = broadcast_if_small(latest_name(store_recs, "store_id", "name", "store_name"))
    repaired = open_.join(owners, "card_id", "left").join(names, "store_id", "left")
    whole = F.col("card_owner").isNotNull() & F.col("store_name").isNotNull()
    routed = repaired.withColumn("topic", F.when(whole, F.lit(topic)).otherwise(F.lit(pending_topic)))
    write_in_log_order(routed.select(*REPAIRED_SCHEMA.names), out_path, "topic", ["transaction_id"])


def pending_payment_repair_job(spark: SparkSession, root: str) -> DataFrame:
    """Payments that the windowed enrichment discarded, completed from later or earlier records where possible."""
    out = run_dir(spark, "repaired_payments")
    run_pending_repair(payments(spark, root), cards(spark, root), stores(spark, root), transaction_enrichment_job(spark, root), out)
    return read_topics(spark, out, REPAIRED_SCHEMA).drop("topic")


# ------------------------------------------------------------ deliveries


def duplicate_delivery_check(spark: SparkSession, root: str) -> DataFrame:
    """Per partition: rows, distinct positions, re-read positions and payments re-sent at new positions."""
    raw = load_table(spark, root, "card_transactions")
    configure(spark)
    per_pos = raw.groupBy("partition_id", "log_offset").agg(
        F.count(F.lit(1)).alias("_n"), F.first("transaction_id").alias("transaction_id")
    )
    positions_per_tx = per_pos.groupBy("transaction_id").agg(F.count(F.lit(1)).alias("_npos"))
    resent = (
        per_pos.join(positions_per_tx.where(F.col("_npos") > 1), "transaction_id", "inner")
        .groupBy("partition_id")
        .agg(F.count_distinct("transaction_id").alias("n_resent"))
    )
    summary = per_pos.groupBy("partition_id").agg(
        F.sum("_n").alias("n_rows"),
        F.count(F.lit(1)).alias("n_positions"),
        F.count_if(F.col("_n") > 1).alias("n_repeated_positions"),
    )
    return summary.join(resent, "partition_id", "left").select(
        "partition_id", "n_rows", "n_positions", "n_repeated_positions",
        F.coalesce("n_resent", F.lit(0)).cast("bigint").alias("n_resent"),
    )


# ---------------------------------------------------------------- formats

CARD_JSON_SCHEMA = T.StructType(
    [
        T.StructField("partition_id", T.IntegerType()),
        T.StructField("log_offset", T.LongType()),
        T.StructField("key_text", T.StringType()),
        T.StructField("json_value", T.StringType()),
        T.StructField("topic", T.StringType()),
    ]
)


def publish_json(spark: SparkSession, root: str, topic: str = "cards.json") -> DataFrame:
    """Card records as JSON topic values (nulls kept as JSON null), written and read back."""
    out = run_dir(spark, "cards_json")
    c = cards(spark, root).select(
        *POS,
        F.col("card_id").cast("string").alias("key_text"),
        to_json_value(["card_id", "owner", "code", "token"]).alias("json_value"),
    )
    write_fixed_topic(c, out, topic, POS)
    return read_topics(spark, out, CARD_JSON_SCHEMA).select(*POS, "key_text", "json_value")


# Avro record schema of stored payments.
PAYMENT_AVRO = {
    "type": "record",
    "name": "Payment",
    "namespace": "logweave.payments",
    "fields": [
        {"name": "partition_id", "type": "int"},
        {"name": "log_offset", "type": "long"},
        {"name": "transaction_id", "type": "long"},
        {"name": "card_id", "type": "long"},
        {"name": "user_id", "type": ["null", "string"], "default": None},
        {"name": "purchase_id", "type": "long"},
        {"name": "store_id", "type": "int"},
        {"name": "event_ts", "type": {"type": "long", "logicalType": "timestamp-micros"}},
    ],
}


def avro_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Payments stored as Avro topic files and loaded back with the same schema."""
    out = run_dir(spark, "payments_avro")
    cols = [f["name"] for f in PAYMENT_AVRO["fields"]]
    write_avro(payments(spark, root).select(*cols), out, PAYMENT_AVRO)
    return read_avro(spark, out, PAYMENT_AVRO).select(*cols)


# A consumer's reader schema for payments: its own field order and a field
# the producer never wrote, with its default.
PAYMENT_READER = [
    ReaderField("store_id", T.IntegerType()),
    ReaderField("transaction_id", T.LongType()),
    ReaderField("card_id", T.LongType()),
    ReaderField("channel", T.StringType(), "unknown"),
]


def conform_schema(spark: SparkSession, root: str) -> DataFrame:
    """Payments read through the consumer's reader schema, with their log positions."""
    reader = [ReaderField("partition_id", T.IntegerType()), ReaderField("log_offset", T.LongType())] + PAYMENT_READER
    return conform(payments(spark, root), reader)


# ----------------------------------------------------------- delayed feed

FEED_COLUMNS = ["transaction_id", "card_id", "user_id", "purchase_id", "store_id"]


def compact_delayed(pays: DataFrame, interval_seconds: float = 5.0) -> DataFrame:
    """Latest payment per key of each closed five-second epoch of stream time, per partition."""
    flushed = buffer_flush(pays, ["partition_id"], "record_key", interval_seconds)
    return flushed.select(
        "partition_id", "emit_ts", "record_key", F.col("_last.log_offset").alias("src_log_offset"),
        *[F.col(f"_last.{c}").alias(c) for c in FEED_COLUMNS],
    )


FEED_SCHEMA = T.StructType(
    [
        T.StructField("partition_id", T.IntegerType()),
        T.StructField("emit_ts", T.TimestampType()),
        T.StructField("record_key", T.LongType()),
        T.StructField("src_log_offset", T.LongType()),
        T.StructField("transaction_id", T.LongType()),
        T.StructField("card_id", T.LongType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("purchase_id", T.LongType()),
        T.StructField("store_id", T.IntegerType()),
        T.StructField("event_ts", T.TimestampType()),
        T.StructField("last_offset", T.LongType()),
        T.StructField("sink", T.StringType()),
        T.StructField("topic", T.StringType()),
    ]
)
CLOCK_OFFSET = -1  # before every record of the log


def _feed_version(spark: SparkSession, out_path: str, version: int) -> DataFrame:
    return spark.read.schema(FEED_SCHEMA).parquet(f"{out_path}/version={version}")


def run_delayed_feed(pays: DataFrame, out_path: str, topic: str = "transactions", interval_seconds: float = 5.0) -> None:
    """Entry point: write compacted delayed payments, stamped emit_ts, to the transactions topic.

    Each run takes the next slice of the log and adds one version under ``out_path``: the released
    payments (``sink=topic``), the buffer still pending (``sink=pending``) and each partition's stream time and last
    offset (``sink=clock``). They are committed together, and the next run goes on from them, so runs over
    consecutive slices release what one run over all of them would. Offsets read before are passed over.
    """
    spark = pays.sparkSession
    versions = complete_versions(spark, out_path)
    rows = pays.select("partition_id", "log_offset", "record_key", "event_ts", *FEED_COLUMNS)
    before = _feed_version(spark, out_path, versions[-1]) if versions else spark.createDataFrame([], FEED_SCHEMA)
    clock = before.where("sink = 'clock'").select("partition_id", "event_ts", "last_offset")
    rows = rows.join(broadcast_if_small(clock.select("partition_id", "last_offset")), "partition_id", "left").where("last_offset is null or log_offset > last_offset")
    # The carried stream time comes first as a record of its own, then the carried buffer.
    carried = before.where("sink = 'pending'").withColumnRenamed("src_log_offset", "log_offset").select(*[c for c in rows.columns if c != "last_offset"])
    rows = rows.drop("last_offset").unionByName(carried)
    start = clock.select("partition_id", F.lit(CLOCK_OFFSET).cast("long").alias("log_offset"), "event_ts")
    flushed = buffer_flush(rows.unionByName(start, allowMissingColumns=True), ["partition_id"], "record_key", interval_seconds, pending=True)
    feed = flushed.where(F.col("_last.log_offset") != CLOCK_OFFSET).select(
        "partition_id", "emit_ts", "record_key", F.col("_last.log_offset").alias("src_log_offset"), *[F.col(f"_last.{c}").alias(c) for c in FEED_COLUMNS],
        F.col("_last.event_ts").alias("event_ts"), F.when(F.col("emit_ts").isNull(), "pending").otherwise("topic").alias("sink"),
    )
    ends = rows.select("partition_id", "event_ts", F.col("log_offset").alias("last_offset")).unionByName(clock)
    ends = ends.groupBy("partition_id").agg(F.max("event_ts").alias("event_ts"), F.max("last_offset").alias("last_offset")).withColumn("sink", F.lit("clock"))
    both = feed.unionByName(ends, allowMissingColumns=True).withColumn("topic", F.lit(topic))
    version = f"{out_path}/version={versions[-1] + 1 if versions else 0}"
    # A version is replaced whole, which also leaves the mark of a complete write.
    writer = both.sortWithinPartitions("sink", "topic", "partition_id", "emit_ts").write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy("sink", "topic").parquet(version)


def read_delayed_feed(spark: SparkSession, out_path: str) -> DataFrame:
    """All payments released to the transactions topic by the completed runs."""
    parts = [_feed_version(spark, out_path, v).where("sink = 'topic'") for v in complete_versions(spark, out_path)]
    released = reduce(DataFrame.unionAll, parts) if parts else spark.createDataFrame([], FEED_SCHEMA)
    return released.select("partition_id", "emit_ts", "record_key", "src_log_offset", *FEED_COLUMNS)


def delayed_transaction_feed_job(spark: SparkSession, root: str) -> DataFrame:
    """Compacted delayed payments as written to the transactions topic."""
    out = run_dir(spark, "delayed_feed")
    run_delayed_feed(payments(spark, root), out)
    return read_delayed_feed(spark, out)


def parked_store_replay(spark: SparkSession, root: str, interval_seconds: float = 3600.0) -> DataFrame:
    """Latest record of every store seen so far, re-emitted at each hourly tick of stream time."""
    s = stores(spark, root)
    replay = parked_replay(s, ["partition_id"], "store_id", interval_seconds)
    return replay.select(
        "partition_id", "emit_ts", "store_id", F.col("_last.log_offset").alias("src_log_offset"), F.col("_last.name").alias("name")
    )


# ------------------------------------------------------------ fixed topic

STORE_OUT_SCHEMA = T.StructType(
    [
        T.StructField("partition_id", T.IntegerType()),
        T.StructField("out_offset", T.LongType()),
        T.StructField("record_key", T.IntegerType()),
        T.StructField("store_id", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("event_ts", T.TimestampType()),
        T.StructField("topic", T.StringType()),
    ]
)


def write_store_topic(spark: SparkSession, root: str, topic: str = "stores.out") -> DataFrame:
    """Store records written to one fixed topic, numbered per partition in source order, read back."""
    from logweave.operators.scan import offset_bucket, prefix_scan

    out = run_dir(spark, "stores_out")
    s = stores(spark, root)
    numbered = prefix_scan(s, ["partition_id"], [F.col("log_offset")], offset_bucket("log_offset", 1_000_000),
                           F.lit(1).cast("long"), "sum", "_n")
    rows = numbered.select("partition_id", (F.col("_n") - 1).alias("out_offset"), "record_key", "store_id", "name", "event_ts")
    write_in_log_order(rows.withColumn("topic", F.lit(topic)), out, "topic", ["partition_id", "out_offset"])
    return read_topics(spark, out, STORE_OUT_SCHEMA).select("topic", "partition_id", "out_offset", "record_key", "store_id", "name", "event_ts")
