"""Change-data-capture jobs: shard filter, routing, config table, state and history.

The change log ``cdc_changes`` holds many topics; data topics are named
``cdc.<env>.sqlserver.<server>.<db>.<schema>.<Table>``. The filter config
``filter_configs`` is a changelog keyed by the source (db, schema, table).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logweave.functions.headers import last_header
from logweave.functions.json import (
    is_delete_payload,
    is_json_object,
    json_field_present,
    json_field_text,
    parse_payload,
)
from logweave.functions.regex import full_match, route_topic
from logweave.functions.time import floor_ms_between
from logweave.operators.broadcast import broadcast_if_small
from logweave.operators.cdc import (
    DROP,
    QUARANTINE,
    KEEP,
    ConfigFields,
    expand_tombstones,
    flag_deletes as flag_delete_records,
    judge_records,
    with_lookup_key,
)
from logweave.operators.scan import prefix_scan, time_bucket
from logweave.session import configure, run_dir
from logweave.sources.global_table import table_as_of, table_final_state
from logweave.sources.sinks import read_topics, write_in_log_order
from logweave.sources.topics import distinct_positions, load_table
from logweave.sources.versions import complete_versions

# Data topics of the change log and the rename that moves them to
# ``<env>.<db>.<schema>.<Table>``.
CDC_TOPICS = r"cdc\.(\w+)\.sqlserver\.\w+\.(.*)"
CDC_RENAME = "$1.$2"
ARRIVAL = ["ingest_ts", "partition_id", "log_offset"]
POSITION = ["topic", "partition_id", "log_offset"]


def _changes(spark: SparkSession, root: str) -> DataFrame:
    configure(spark)
    return load_table(spark, root, "cdc_changes")


def _configs(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "filter_configs")


def data_records(changes: DataFrame, pattern: str = CDC_TOPICS, columns: list[str] | None = None, copies: bool = False) -> DataFrame:
    """Records of topics whose whole name matches ``pattern``, each log position once.

    With ``columns`` (besides the position), only those are kept, and the
    copies are removed by a distinct over the projected row: re-read copies
    are equal in every column, and a hash distinct needs no sort. Without
    it, copies are removed by position, which lets later projections prune
    the scan. With ``copies`` they stay, for jobs to whose result they add nothing.
    """
    selected = changes.where(full_match(F.col("topic"), pattern))
    if columns is None:
        return selected if copies else distinct_positions(selected, POSITION)
    rows = selected.select(*POSITION, *[c for c in columns if c not in POSITION])
    return rows if copies else rows.distinct()


# ---------------------------------------------------------------- shard filter


def shard_filter(
    changes: DataFrame,
    configs: DataFrame,
    pattern: str = CDC_TOPICS,
    replacement: str = CDC_RENAME,
    fields: ConfigFields = ConfigFields(),
    dropped: bool = False,
) -> DataFrame:
    """Judge every record of the selected topics; one row per emitted record.

    Columns: the position, ``emit_pos``, ``out_topic``, ``record_key``,
    ``record_value``, ``status`` (keep or quarantine) and ``reason``. Kept
    deletes are followed by a tombstone (emit_pos 1). Dropped records vanish;
    with ``dropped`` their positions stay, without time, key and value.

    Records are judged where they are read. Only what is left is shuffled, to
    remove re-read copies, which are equal in every column. The splitter leaves
    out dropped records: a filter on the verdict would work it out a second time.
    """
    records = changes.where(full_match(F.col("topic"), pattern))
    judged = judge_records(records, configs, fields, as_of_arrival=True)
    is_dropped = F.col("verdict.status") == F.lit(DROP)
    judged = judged.select(
        *POSITION,
        *[F.when(~is_dropped, F.col(c)).alias(c) for c in ("ingest_ts", "record_key", "record_value")],
        F.col("verdict.status").alias("status"),
        F.col("verdict.reason").alias("reason"),
        (F.col("is_delete") & (F.col("verdict.status") == F.lit(KEEP))).alias("_tomb"),
    )
    left_out = None if dropped else F.col("status") == F.lit(DROP)
    emitted = expand_tombstones(judged, F.col("_tomb"), is_dropped=left_out).drop("_tomb").distinct()
    return emitted.withColumn("out_topic", route_topic(F.col("topic"), pattern, replacement))


def run_cdc_shard_filter(
    changes: DataFrame,
    configs: DataFrame,
    out_path: str,
    pattern: str = CDC_TOPICS,
    replacement: str = CDC_RENAME,
    fields: ConfigFields = ConfigFields(),
) -> None:
    """Entry point: filter, route and quarantine in one pass over the change log.

    Output: ``out_path/sink=topic/route=<out_topic>/`` for kept records and
    ``out_path/sink=quarantine/route=<reason>/`` for quarantined ones. Files are
    in order of source position and emit_pos, so each tombstone directly
    follows its delete.
    """
    emitted = shard_filter(changes, configs, pattern, replacement, fields)
    routed = emitted.withColumn(
        "sink", F.when(F.col("status") == F.lit(QUARANTINE), F.lit("quarantine")).otherwise(F.lit("topic"))
    ).withColumn("route", F.when(F.col("sink") == F.lit("topic"), F.col("out_topic")).otherwise(F.col("reason")))
    write_in_log_order(routed.drop("status"), out_path, ["sink", "route"], POSITION + ["emit_pos"])


SHARD_OUTPUT = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition_id", T.IntegerType()),
        T.StructField("log_offset", T.LongType()),
        T.StructField("ingest_ts", T.TimestampType()),
        T.StructField("out_topic", T.StringType()),
        T.StructField("record_key", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("emit_pos", T.IntegerType()),
        T.StructField("record_value", T.StringType()),
        T.StructField("sink", T.StringType()),
        T.StructField("route", T.StringType()),
    ]
)

SHARD_COLUMNS = ["topic", "partition_id", "log_offset", "emit_pos", "out_topic", "record_key", "record_value"]


def cdc_shard_filter_job(spark: SparkSession, root: str) -> DataFrame:
    """Kept CDC changes with tombstones after deletes, as written to their routed topics."""
    out = run_dir(spark, "cdc_shard_filter")
    run_cdc_shard_filter(_changes(spark, root), _configs(spark, root), out)
    written = read_topics(spark, out, SHARD_OUTPUT)
    return written.where(F.col("sink") == F.lit("topic")).select(*SHARD_COLUMNS)


def cdc_quarantine_report(spark: SparkSession, root: str) -> DataFrame:
    """Records the shard filter quarantines, counted by topic and reason."""
    emitted = shard_filter(_changes(spark, root), _configs(spark, root))
    return (
        emitted.where(F.col("status") == F.lit(QUARANTINE))
        .groupBy("topic", "reason")
        .agg(F.count(F.lit(1)).alias("n_records"))
    )


def transaction_groups(records: DataFrame, configs: DataFrame, fields: ConfigFields = ConfigFields()) -> DataFrame:
    """Per source transaction (last ``__tx_id`` header), how the shard filter treated its changes.

    A transaction is split when the filter keeps some of its changes and not
    the others, so a consumer of the shard sees part of a transaction. Only
    counts are gathered per transaction, all of them partial aggregates, so a
    transaction holding much of the log is combined map-side, not in one task.
    """
    judged = judge_records(records, configs, fields, as_of_arrival=True)
    status = F.col("status")
    rows = judged.select(
        last_header(F.col("headers"), "__tx_id").alias("tx_id"),
        last_header(F.col("headers"), "__source_table").alias("source_table"),
        F.col("verdict.status").alias("status"),
    ).where(F.col("tx_id").isNotNull())
    groups = rows.groupBy("tx_id").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_distinct("source_table").alias("n_tables"),
        F.count_if(status == F.lit(KEEP)).alias("n_kept"),
        F.count_if(status == F.lit("drop")).alias("n_dropped"),
        F.count_if(status == F.lit(QUARANTINE)).alias("n_quarantined"),
    )
    return groups.withColumn("is_split", (F.col("n_kept") > 0) & (F.col("n_kept") < F.col("n_records")))


def cdc_transaction_groups(spark: SparkSession, root: str) -> DataFrame:
    """Source transactions of the change log with the shard filter's verdicts counted, split ones flagged."""
    return transaction_groups(data_records(_changes(spark, root)), _configs(spark, root))


# -------------------------------------------------------------- config table


def config_global_table(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """The filter config as it stood at ``as_of`` (default: its last append), ready to broadcast."""
    configure(spark)
    configs = _configs(spark, root)
    if as_of is None:
        as_of = configs.select(F.max("ingest_ts")).scalar()
    elif not hasattr(as_of, "_jc"):
        as_of = F.lit(as_of).cast("timestamp")
    fields = ConfigFields()
    table = table_as_of(configs, list(fields.key), fields.config, as_of)
    result = table.select(
        *fields.key,
        *[F.col(f"{fields.config}.{f}").alias(f) for f in ("table_name", "seq_name", "id_column", "min_id", "max_id")],
        F.col("ingest_ts").alias("version_ts"),
    )
    return broadcast_if_small(result)


def join_config_table(spark: SparkSession, root: str) -> DataFrame:
    """CDC records inner-joined with the final config table on their header lookup key."""
    fields = ConfigFields()
    records = with_lookup_key(data_records(_changes(spark, root))).where(
        F.col("record_value").isNotNull() & F.col("complete")
    )
    final = table_final_state(_configs(spark, root), list(fields.key), fields.config)
    table = broadcast_if_small(final.select(*fields.key, fields.config))
    cond = (
        (records["lookup_db"] == table["config_db"])
        & (records["lookup_schema"] == table["config_schema"])
        & (records["lookup_table"] == table["config_table"])
    )
    return records.join(table, cond, "inner").select(
        *POSITION,
        "record_key",
        F.col("config.id_column").alias("id_column"),
        F.col("config.min_id").alias("min_id"),
        F.col("config.max_id").alias("max_id"),
    )


def config_range_filter(spark: SparkSession, root: str) -> DataFrame:
    """Per CDC record with config, the range decision under the current config."""
    fields = ConfigFields()
    records = data_records(_changes(spark, root))
    table = table_final_state(_configs(spark, root), list(fields.key), fields.config)
    judged = judge_records(records, table, fields, as_of_arrival=False)
    usable = F.col("record_value").isNotNull() & F.col("complete") & is_json_object(F.col("record_value"), F.col("_payload"))
    return judged.where(usable).select(*POSITION, F.col("verdict.decision").alias("decision"))


# ---------------------------------------------------------- record operators


def header_lookup_key(spark: SparkSession, root: str) -> DataFrame:
    """The (db, schema, table) lookup key of every record, from its last source headers."""
    recs = distinct_positions(_changes(spark, root), POSITION)
    return with_lookup_key(recs).select(
        *POSITION, "record_key", "lookup_db", "lookup_schema", "lookup_table", "complete"
    )


def flag_deletes(spark: SparkSession, root: str) -> DataFrame:
    """Every record flagged as a delete or not."""
    recs = distinct_positions(_changes(spark, root), POSITION)
    return flag_delete_records(recs).select(*POSITION, "is_delete")


def expand_delete_tombstones(spark: SparkSession, root: str) -> DataFrame:
    """Every non-null record, plus a tombstone after each delete."""
    recs = distinct_positions(_changes(spark, root), POSITION).where(F.col("record_value").isNotNull())
    recs = recs.select(*POSITION, "record_key", "record_value")
    out = expand_tombstones(recs, is_delete_payload(F.col("record_value")))
    return out.select(*POSITION, "emit_pos", "record_key", "record_value")


def route_topic_names(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct topic name and its rewrite by ``$2.$1.$3`` on a whole match."""
    pattern, replacement = r"cdc\.(\w+)\.sqlserver\.(\w+)\.(.*)", "$2.$1.$3"
    topics = _changes(spark, root).select("topic").distinct()
    return topics.select("topic", route_topic(F.col("topic"), pattern, replacement).alias("new_topic"))


def read_topic_pattern(spark: SparkSession, root: str) -> DataFrame:
    """One record stream over every production CDC topic."""
    recs = data_records(_changes(spark, root), r"cdc\.prod\..*")
    return recs.select(*POSITION, "record_key", "record_value", "event_ts")


# ------------------------------------------------------------------- routing

ROUTED_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition_id", T.IntegerType()),
        T.StructField("log_offset", T.LongType()),
        T.StructField("record_key", T.StringType()),
        T.StructField("record_value", T.StringType()),
        T.StructField("headers", T.ArrayType(T.StructType([
            T.StructField("key", T.StringType()), T.StructField("value", T.BinaryType())]))),
        T.StructField("event_ts", T.TimestampType()),
        T.StructField("out_topic", T.StringType()),
    ]
)


def run_topic_router(changes: DataFrame, out_path: str, pattern: str = CDC_TOPICS, replacement: str = CDC_RENAME) -> None:
    """Entry point: move every topic matching ``pattern`` to its renamed topic, payloads untouched.

    Values stay opaque text; they are never parsed. One folder per out_topic;
    each source partition keeps its log order, and each log position counts once.
    """
    recs = changes.where(full_match(F.col("topic"), pattern))
    routed = recs.select(
        *POSITION, "record_key", "record_value", "headers", "event_ts",
        route_topic(F.col("topic"), pattern, replacement).alias("out_topic"),
    )
    write_in_log_order(routed, out_path, "out_topic", POSITION, drop_copies=True)


def topic_router_job(spark: SparkSession, root: str) -> DataFrame:
    """CDC records as written to their renamed topics."""
    out = run_dir(spark, "topic_router")
    run_topic_router(_changes(spark, root), out)
    back = read_topics(spark, out, ROUTED_SCHEMA)
    return back.select(*POSITION, "out_topic", "record_key", "record_value", "headers", "event_ts")


ROUTED_BY_HEADER = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition_id", T.IntegerType()),
        T.StructField("log_offset", T.LongType()),
        T.StructField("record_key", T.StringType()),
        T.StructField("record_value", T.StringType()),
        T.StructField("dest_topic", T.StringType()),
    ]
)


def destination_by_headers(headers="headers"):
    """'tbl.<db>.<table>' from the last __source_db and __source_table headers, else 'unrouted'."""
    db = last_header(F.col(headers), "__source_db")
    table = last_header(F.col(headers), "__source_table")
    return F.when(db.isNotNull() & table.isNotNull(), F.concat(F.lit("tbl."), db, F.lit("."), table)).otherwise(
        F.lit("unrouted")
    )


def write_routed_topics(spark: SparkSession, root: str) -> DataFrame:
    """Every CDC record written to a topic chosen from its source headers, read back."""
    out = run_dir(spark, "routed_topics")
    routed = _changes(spark, root).select(*POSITION, "record_key", "record_value", destination_by_headers().alias("dest_topic"))
    write_in_log_order(routed, out, "dest_topic", POSITION, drop_copies=True)
    back = read_topics(spark, out, ROUTED_BY_HEADER)
    return back.select(*POSITION, "dest_topic", "record_key", "record_value")


# ------------------------------------------------------- discard and observe


def discard_count(spark: SparkSession, root: str, pattern: str = CDC_TOPICS) -> DataFrame:
    """Non-data topics are consumed and dropped; only a count per dropped topic remains."""
    recs = distinct_positions(_changes(spark, root).where(~full_match(F.col("topic"), pattern)), POSITION)
    return recs.groupBy("topic").agg(F.count(F.lit(1)).alias("n_records"))


def topic_metrics(recs: DataFrame) -> DataFrame:
    """Per-topic record, null-key, tombstone and no-header counts, event-time range and max lag."""
    return recs.groupBy("topic").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_if(F.col("record_key").isNull()).alias("n_null_key"),
        F.count_if(F.col("record_value").isNull()).alias("n_tombstone"),
        F.count_if(F.size("headers") == 0).alias("n_no_headers"),
        F.min("event_ts").alias("min_event_ts"),
        F.max("event_ts").alias("max_event_ts"),
        F.max(floor_ms_between(F.col("ingest_ts"), F.col("event_ts"))).alias("max_lag_ms"),
    )


def run_tap(changes: DataFrame, out_path: str) -> DataFrame:
    """Entry point: pass every record on unchanged, each log position once, and return metrics of what was passed on.

    Records go to ``out_path``, one folder per topic, in log order. The metrics read only the columns they count.
    """
    write_in_log_order(changes, out_path, "topic", POSITION, drop_copies=True)
    return topic_metrics(read_topics(changes.sparkSession, out_path, changes.schema))


def tap_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per-topic metrics of the change log, taken while its records are passed on."""
    return run_tap(_changes(spark, root), run_dir(spark, "tapped_changes"))


# -------------------------------------------------------------------- JSON


def parse_cdc_json(spark: SparkSession, root: str) -> DataFrame:
    """Typed view of the change payloads; tombstones pass, payloads that are no JSON object go to a quarantine."""
    return run_parse_json(_changes(spark, root), run_dir(spark, "unparsed_changes"))


def run_parse_json(changes: DataFrame, quarantine_path: str) -> DataFrame:
    """Entry point: write unparseable records to ``quarantine_path`` with position, text and reason; return the typed rest."""
    parsed, quarantined = split_cdc_json(distinct_positions(changes, POSITION))
    quarantined.write.parquet(quarantine_path)
    return parsed


def split_cdc_json(recs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split records into typed rows and quarantined rows (identity, raw text, reason)."""
    d = recs.withColumn("_payload", parse_payload(F.col("record_value")))
    tomb = F.col("record_value").isNull()
    ok = tomb | is_json_object(F.col("record_value"), F.col("_payload"))
    typed = d.where(ok).select(
        *POSITION,
        tomb.alias("is_tombstone"),
        F.when(~tomb, json_field_text(F.col("_payload"), "__op")).alias("op"),
        F.when(~tomb, F.try_variant_get(F.col("_payload"), "$['__source_ts_ms']", "bigint")).alias("source_ts_ms"),
        F.when(~tomb, F.size(F.json_object_keys(F.col("record_value")))).cast("int").alias("n_fields"),
        F.when(~tomb, F.col("_payload")).alias("payload"),
    )
    quarantined = d.where(~ok).select(*POSITION, "record_value", F.lit("bad_payload").alias("reason"))
    return typed, quarantined


def collect_json_group(spark: SparkSession, root: str, key_field: str = "PaymentMainID", member: str = "PaymentLineID") -> DataFrame:
    """JSON payloads grouped by the value of a field chosen by name, in arrival order."""
    recs = distinct_positions(_changes(spark, root), POSITION).withColumn("_payload", parse_payload(F.col("record_value")))
    usable = (
        is_json_object(F.col("record_value"), F.col("_payload"))
        & json_field_present(F.col("_payload"), member)
        & json_field_text(F.col("_payload"), key_field).isNotNull()
    )
    rows = recs.where(usable).select(
        json_field_text(F.col("_payload"), key_field).alias("group_key"),
        F.struct("ingest_ts", "topic", "partition_id", "log_offset", "record_value").alias("_r"),
    )
    grouped = rows.groupBy("group_key").agg(F.sort_array(F.collect_list("_r")).alias("_rs"))
    return grouped.select(
        "group_key",
        F.transform("_rs", lambda r: r["record_value"]).alias("payloads"),
        F.size("_rs").cast("bigint").alias("n_payloads"),
    )


# ------------------------------------------------------------ state, history


def _is_delete_change(value="record_value"):
    return F.col(value).isNull() | is_delete_payload(F.col(value))


def latest_changes(recs: DataFrame) -> DataFrame:
    """Per (topic, record_key), the last change in arrival order, with its delete flag."""
    win = recs.groupBy("topic", "record_key").agg(
        F.max_by(
            F.struct("record_value", "event_ts", "ingest_ts", "partition_id", "log_offset"),
            F.struct("ingest_ts", "partition_id", "log_offset"),
        ).alias("_w")
    )
    return win.select("topic", "record_key", "_w.*").withColumn("_deleted", _is_delete_change())


STATE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("record_key", T.StringType()),
        T.StructField("record_value", T.StringType()),
        T.StructField("event_ts", T.TimestampType()),
        T.StructField("ingest_ts", T.TimestampType()),
        T.StructField("partition_id", T.IntegerType()),
        T.StructField("log_offset", T.LongType()),
    ]
)


def read_state_table(spark: SparkSession, state_path: str) -> DataFrame:
    """Current version of a state table written by ``merge_cdc_state`` (empty if none)."""
    versions = complete_versions(spark, state_path)
    if not versions:
        return spark.createDataFrame([], STATE_SCHEMA)
    return spark.read.schema(STATE_SCHEMA).parquet(f"{state_path}/version={versions[-1]}")


def merge_cdc_state(spark: SparkSession, changes: DataFrame, state_path: str, pattern: str = CDC_TOPICS) -> DataFrame:
    """Entry point: upsert the latest change per (topic, record_key) into the state table.

    The state keeps each row's arrival position, so merging is exact: the new
    slice's latest change per key is compared with the stored row by arrival
    order, the later one wins, and a winning delete or tombstone removes the
    key. Each merge writes a new version folder (copy on write) and readers
    take the newest complete one, so a failed merge leaves the table as it was
    and a rerun over the same input yields the same table.
    """
    recs = data_records(changes, pattern).where(F.col("record_key").isNotNull())
    incoming = latest_changes(recs)
    current = read_state_table(spark, state_path).withColumn("_deleted", F.lit(False))
    both = incoming.unionByName(current)
    merged = latest_changes_of_state(both).where(~F.col("_deleted")).drop("_deleted")
    versions = complete_versions(spark, state_path)
    nxt = (versions[-1] + 1) if versions else 0
    merged.select(*[f.name for f in STATE_SCHEMA.fields]).write.mode("overwrite").parquet(f"{state_path}/version={nxt}")
    return read_state_table(spark, state_path)


def latest_changes_of_state(rows: DataFrame) -> DataFrame:
    win = rows.groupBy("topic", "record_key").agg(
        F.max_by(
            F.struct("record_value", "event_ts", "ingest_ts", "partition_id", "log_offset", "_deleted"),
            F.struct("ingest_ts", "partition_id", "log_offset"),
        ).alias("_w")
    )
    return win.select("topic", "record_key", "_w.*")


def cdc_latest_state_merge(spark: SparkSession, root: str) -> DataFrame:
    """Current row state per CDC topic and key after merging the whole change log."""
    state = run_dir(spark, "cdc_state")
    table = merge_cdc_state(spark, _changes(spark, root), state)
    return table.select("topic", "record_key", "record_value", "event_ts", "ingest_ts")


def cdc_version_history(spark: SparkSession, root: str, bucket_seconds: int = 60) -> DataFrame:
    """Each change of a source row as a version valid until the row's next change.

    The next change is found by a running minimum in reverse arrival order,
    split by minutes of arrival so that a hot key (a tenth of the log) is
    sorted in many small tasks.
    """
    recs = data_records(_changes(spark, root)).where(F.col("record_key").isNotNull())
    rev = [-F.unix_micros("ingest_ts"), -F.col("partition_id"), -F.col("log_offset")]
    scanned = prefix_scan(
        recs, ["topic", "record_key"], rev, -time_bucket("ingest_ts", bucket_seconds),
        F.col("ingest_ts"), "min", "valid_to", inclusive=False,
    )
    return scanned.select(
        *POSITION,
        "record_key",
        F.col("ingest_ts").alias("valid_from"),
        "valid_to",
        _is_delete_change().alias("is_delete"),
        "record_value",
    )
