"""Planning and repairing shards of the change log.

The shard filter gives a consumer the changes whose ids lie in a configured range.
These jobs plan such ranges from the log itself, and put a consumer's copy right
after the ranges have changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logweave.functions.integers import int64_or_null
from logweave.functions.json import is_json_object, json_field_integer_text, parse_payload
from logweave.functions.regex import full_match, route_topic
from logweave.operators.broadcast import broadcast_if_small
from logweave.operators.cdc import KEEP, QUARANTINE, ConfigFields, join_config_final, judge_records, with_lookup_key
from logweave.operators.scan import prefix_scan
from logweave.plans.cdc import ARRIVAL, CDC_RENAME, CDC_TOPICS, POSITION
from logweave.session import configure, run_dir
from logweave.sources.global_table import table_final_state
from logweave.sources.sinks import read_topics, write_topics
from logweave.sources.topics import load_table

LOWEST, HIGHEST = -(1 << 63), (1 << 63) - 1


def configured_ids(changes: DataFrame, configs: DataFrame, pattern: str = CDC_TOPICS, fields: ConfigFields = ConfigFields()) -> DataFrame:
    """The integer id of every record whose source table has a configured ``id_column``, each log position once.

    Only position, table and id are shuffled to remove copies, never payloads.
    """
    table = table_final_state(configs, list(fields.key), fields.config).where(F.col(fields.config)[fields.id_column].isNotNull())
    records = with_lookup_key(changes.where(full_match(F.col("topic"), pattern) & F.col("record_value").isNotNull()))
    records = join_config_final(records.withColumn("_payload", parse_payload(F.col("record_value"))), table, fields)
    found = int64_or_null(json_field_integer_text(F.col("_payload"), F.col("cfg_id_column")))
    ids = records.where(is_json_object(F.col("record_value"), F.col("_payload"))).select(
        *POSITION, *[F.col(f"lookup_{k}").alias(name) for k, name in zip(("db", "schema", "table"), fields.key)],
        F.col("cfg_id_column").alias("id_column"), found.alias("id"),
    )
    return ids.where(F.col("id").isNotNull()).distinct()


def ranked_ids(ids: DataFrame, keys: list[str], path: str) -> DataFrame:
    """Each distinct ``id`` of ``keys`` with its records ``n_here`` and those of smaller ids, ``n_before``.

    Ids are counted, dealt to tasks by ranges and stored under ``path`` with the number
    of their range. A running sum within each range starts at the total of the ranges before it, so no task sees all ids.
    """
    counts = ids.groupBy(*keys, "id").agg(F.count("*").alias("n_here"))
    counts.repartitionByRange(*keys, "id").withColumn("id_range", F.spark_partition_id()).write.parquet(path)
    stored = ids.sparkSession.read.parquet(path)
    return prefix_scan(stored, keys, ["id"], F.col("id_range"), F.col("n_here"), "sum", "n_before", inclusive=False).drop("id_range")


def shard_ranges(changes: DataFrame, configs: DataFrame, work_path: str, pattern: str = CDC_TOPICS, shards: int = 8,
                 fields: ConfigFields = ConfigFields()) -> DataFrame:
    """Entry point: contiguous id ranges of near-equal change volume for every configured source table.

    The ranges of a table cover all 64-bit integers, each exactly once; an id is never split, so a
    very busy one may leave its neighbours' shards empty, and those get no row. ``work_path`` is a new folder for counts.
    """
    keys = [*fields.key, "id_column"]
    ranked = ranked_ids(configured_ids(changes, configs, pattern, fields), keys, work_path)
    totals = ranked.groupBy(*keys).agg(F.sum("n_here").alias("n_total"))
    placed = ranked.join(broadcast_if_small(totals), keys).withColumn("shard", F.expr(f"cast({shards} * n_before div n_total as int)"))
    plan = placed.groupBy(*keys, "shard").agg(F.min("id").alias("first_id"), F.sum("n_here").alias("n_records"), F.count("*").alias("n_ids"))
    along = Window.partitionBy(*keys).orderBy("shard")
    is_first, following = F.lag("shard").over(along).isNull(), F.lead("first_id").over(along)
    return plan.select(
        *fields.key, "shard", "id_column",
        F.when(is_first, F.lit(LOWEST)).otherwise(F.col("first_id")).alias("min_id"),
        F.when(following.isNull(), F.lit(HIGHEST)).otherwise(following - 1).alias("max_id"),
        "n_records", "n_ids",
    )


def shard_range_plan_job(spark: SparkSession, root: str) -> DataFrame:
    """Eight id ranges of near-equal change volume for each configured source table."""
    configure(spark)
    return shard_ranges(load_table(spark, root, "cdc_changes"), load_table(spark, root, "filter_configs"), run_dir(spark, "id_counts"))


# ------------------------------------------------------------------ backfill


def final_configs(configs: DataFrame, fields: ConfigFields = ConfigFields()) -> DataFrame:
    """The last config row of every source table, deletions too, as if it had been in force from the start."""
    last = configs.groupBy(*fields.key).agg(F.max_by(F.struct(*configs.columns), F.struct(*ARRIVAL)).alias("_w"))
    return last.select("_w.*").withColumn("ingest_ts", F.timestamp_seconds(F.lit(0)))


def copies_at_odds(changes: DataFrame, configs: DataFrame, pattern: str = CDC_TOPICS, fields: ConfigFields = ConfigFields()) -> DataFrame:
    """Keys for which the filter's consumer holds another log record than the final config makes due.

    Returns ``topic``, ``record_key`` and the arrival positions ``held`` and ``due`` (null: none). Payloads are
    judged where they are read; the rows compared are positions only.
    """
    records = changes.where(full_match(F.col("topic"), pattern) & F.col("record_key").isNotNull())
    judged = judge_records(records, configs, fields, as_of_arrival=True).select(
        *POSITION, "ingest_ts", "record_key", "record_value", "headers", "is_delete", (F.col("verdict.status") == KEEP).alias("was_kept"),
    )
    judged = judge_records(judged, final_configs(configs, fields), fields, as_of_arrival=True)
    at = F.struct(*ARRIVAL)
    last = judged.groupBy("topic", "record_key").agg(
        F.max(F.when(F.col("was_kept"), F.struct(*ARRIVAL, "is_delete"))).alias("sent"),
        F.max_by(F.struct(F.col("verdict.status").alias("status"), "is_delete", at.alias("at")), at).alias("final"),
    )
    position = F.struct(*[F.col(f"sent.{c}").alias(c) for c in ARRIVAL])
    compared = last.where(F.col("final.status") != QUARANTINE).select(
        "topic", "record_key",
        F.when(~F.col("sent.is_delete"), position).alias("held"),
        F.when((F.col("final.status") == KEEP) & ~F.col("final.is_delete"), F.col("final.at")).alias("due"),
    )
    return compared.where(~F.col("held").eqNullSafe(F.col("due")))


def backfill_rows(changes: DataFrame, configs: DataFrame, pattern: str = CDC_TOPICS, replacement: str = CDC_RENAME,
                  fields: ConfigFields = ConfigFields()) -> DataFrame:
    """The records that turn what the consumer holds into what is due: ``upsert`` with the value, ``remove`` with null.

    Keys whose last record the final config quarantines are left as they are. Values are
    read again only for the positions of keys at odds; equal values need no record.
    """
    odds = copies_at_odds(changes, configs, pattern, fields)
    sides = odds.select("topic", "record_key", F.explode(F.array(
        F.struct(F.lit("held").alias("side"), F.col("held").alias("at")), F.struct(F.lit("due").alias("side"), F.col("due").alias("at")),
    )).alias("_s")).select("topic", "record_key", "_s.side", "_s.at.partition_id", "_s.at.log_offset").where("log_offset is not null")
    values = changes.where(full_match(F.col("topic"), pattern)).select(*POSITION, "record_value")
    found = sides.join(values, POSITION).groupBy("topic", "record_key").agg(
        *[F.max(F.when(F.col("side") == side, F.col("record_value"))).alias(side) for side in ("held", "due")]
    )
    return found.where(~F.col("held").eqNullSafe(F.col("due"))).select(
        "topic", "record_key", route_topic(F.col("topic"), pattern, replacement).alias("out_topic"),
        F.when(F.col("due").isNull(), "remove").otherwise("upsert").alias("action"), F.col("due").alias("record_value"),
    )


BACKFILL_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in ("topic", "record_key", "action", "record_value", "out_topic")])


def run_shard_backfill(changes: DataFrame, configs: DataFrame, out_path: str, pattern: str = CDC_TOPICS, replacement: str = CDC_RENAME,
                       fields: ConfigFields = ConfigFields()) -> None:
    """Entry point: write each backfill record to its routed topic; a removal is a null value."""
    write_topics(backfill_rows(changes, configs, pattern, replacement, fields), out_path, "out_topic", ["topic", "record_key"])


def shard_backfill_job(spark: SparkSession, root: str) -> DataFrame:
    """Records that put the shard filter's consumer right after config changes, as written to their topics."""
    configure(spark)
    out = run_dir(spark, "shard_backfill")
    run_shard_backfill(load_table(spark, root, "cdc_changes"), load_table(spark, root, "filter_configs"), out)
    return read_topics(spark, out, BACKFILL_SCHEMA).select("topic", "record_key", "out_topic", "action", "record_value")
