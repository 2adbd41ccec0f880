"""Change-data-capture records: lookup keys, config-driven range filter, tombstones.

A CDC record carries its row as a JSON object with an ``__op`` member
(``r`` snapshot, ``c``, ``u``, ``d``) and names its source table in three
headers. The shard filter keeps the records whose id lies in the range that a
config changelog sets for the source table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.functions.headers import last_header
from logweave.functions.integers import int64_or_null
from logweave.functions.json import (
    is_delete_payload,
    integer_text,
    is_json_object,
    json_member,
    parse_payload,
)
from logweave.operators.broadcast import broadcast_if_small
from logweave.sources.global_table import changelog_versions

SOURCE_HEADERS = ("__source_db", "__source_schema", "__source_table")


@dataclass(frozen=True)
class ConfigFields:
    """Where the filter config keeps its key and its range fields."""

    key: tuple[str, str, str] = ("config_db", "config_schema", "config_table")
    config: str = "config"
    id_column: str = "id_column"
    min_id: str = "min_id"
    max_id: str = "max_id"


def with_lookup_key(df: DataFrame, headers: str = "headers", value: str = "record_value") -> DataFrame:
    """Add lookup_db, lookup_schema, lookup_table (last header of each name) and ``complete``.

    Records with a null value get no lookup key. The original key is kept.
    """
    has_value = F.col(value).isNotNull()
    cols = {
        name: F.when(has_value, last_header(F.col(headers), h))
        for name, h in zip(("lookup_db", "lookup_schema", "lookup_table"), SOURCE_HEADERS)
    }
    out = df.withColumns(cols)
    complete = F.col("lookup_db").isNotNull() & F.col("lookup_schema").isNotNull() & F.col("lookup_table").isNotNull()
    return out.withColumn("complete", F.coalesce(complete, F.lit(False)))


def flag_deletes(df: DataFrame, value: str = "record_value") -> DataFrame:
    """Add ``is_delete``: the payload is a JSON object whose __op is d or D. Never null."""
    return df.withColumn("is_delete", is_delete_payload(F.col(value)))


def expand_tombstones(df: DataFrame, is_delete: Column, value: str = "record_value", is_dropped: Column | None = None) -> DataFrame:
    """Splitter: each row gives emit_pos 0; a delete also gives emit_pos 1 with a null value; a dropped row gives nothing.

    ``posexplode`` keeps both outputs of a record in the same task, one after
    the other.
    """
    payloads = F.when(is_delete, F.array(F.col(value), F.lit(None).cast("string"))).otherwise(F.array(F.col(value)))
    if is_dropped is not None:
        payloads = F.when(~is_dropped, payloads).otherwise(F.array().cast("array<string>"))
    rest = [c for c in df.columns if c != value]
    return df.select(*rest, F.posexplode(payloads).alias("emit_pos", value)).withColumn(
        "emit_pos", F.col("emit_pos").cast("int")
    )


def _config_versions(configs: DataFrame, fields: ConfigFields) -> DataFrame:
    versions = changelog_versions(configs, list(fields.key))
    cfg = F.col(fields.config)
    return versions.select(
        *[F.col(k).alias(f"_cfg_{i}") for i, k in enumerate(fields.key)],
        "valid_from",
        "valid_to",
        cfg.isNotNull().alias("_cfg_present"),
        cfg[fields.id_column].alias("cfg_id_column"),
        cfg[fields.min_id].alias("cfg_min_id"),
        cfg[fields.max_id].alias("cfg_max_id"),
    )


def join_config_as_of(records: DataFrame, configs: DataFrame, fields: ConfigFields = ConfigFields()) -> DataFrame:
    """Attach to each record the config of its lookup key as it stood at the record's ingest_ts.

    The config changelog becomes validity ranges, checked for size and
    broadcast; the join is an equi-join on the header triple with a range
    condition, so the change log is never shuffled for it. Adds ``has_config``
    and the config columns cfg_id_column, cfg_min_id, cfg_max_id.
    """
    versions = broadcast_if_small(_config_versions(configs, fields))
    cond = (
        (records["lookup_db"] == versions["_cfg_0"])
        & (records["lookup_schema"] == versions["_cfg_1"])
        & (records["lookup_table"] == versions["_cfg_2"])
        & (records["ingest_ts"] >= versions["valid_from"])
        & (versions["valid_to"].isNull() | (records["ingest_ts"] < versions["valid_to"]))
    )
    joined = records.join(versions, cond, "left")
    return joined.withColumn("has_config", F.coalesce(F.col("_cfg_present"), F.lit(False))).drop(
        "_cfg_0", "_cfg_1", "_cfg_2", "valid_from", "valid_to", "_cfg_present"
    )


def join_config_final(records: DataFrame, table: DataFrame, fields: ConfigFields = ConfigFields()) -> DataFrame:
    """Attach the config of the final config table (inner join: records without config are dropped)."""
    t = broadcast_if_small(
        table.select(
            *[F.col(k).alias(f"_cfg_{i}") for i, k in enumerate(fields.key)],
            F.col(fields.config)[fields.id_column].alias("cfg_id_column"),
            F.col(fields.config)[fields.min_id].alias("cfg_min_id"),
            F.col(fields.config)[fields.max_id].alias("cfg_max_id"),
        )
    )
    cond = (
        (records["lookup_db"] == t["_cfg_0"])
        & (records["lookup_schema"] == t["_cfg_1"])
        & (records["lookup_table"] == t["_cfg_2"])
    )
    return records.join(t, cond, "inner").withColumn("has_config", F.lit(True)).drop("_cfg_0", "_cfg_1", "_cfg_2")


# Decisions of the range filter. The first three are outcomes of the record
# itself; the rest follow the config checks in order.
KEEP = "keep"
DROP = "drop"
QUARANTINE = "quarantine"


def configured_member(value: str = "record_value") -> Column:
    """The payload's member that the config names as id, where the config sets a valid range; else null.

    Its name comes from data, so that each lookup works out a path anew. The decision needs the member several times.
    """
    parsed = F.col("_payload")
    ranged = int64_or_null(F.col("cfg_min_id")).isNotNull() & int64_or_null(F.col("cfg_max_id")).isNotNull()
    return F.when(is_json_object(F.col(value), parsed) & ranged, json_member(parsed, F.col("cfg_id_column")))


def range_decision(value: str = "record_value") -> Column:
    """Ordered decision of the shard filter, as ``struct<status, decision, reason>``.

    Expects the columns added by ``with_lookup_key`` and a config join, plus
    ``_payload`` (the parsed value) and ``_id_member`` (see ``configured_member``). The first applicable line decides.
    """
    text = F.col(value)
    parsed = F.col("_payload")
    id_name = F.col("cfg_id_column")
    min_v = int64_or_null(F.col("cfg_min_id"))
    max_v = int64_or_null(F.col("cfg_max_id"))
    member, id_v = F.col("_id_member"), int64_or_null(integer_text(F.col("_id_member")))

    def out(status: str, decision: str, reason: str | None = None) -> Column:
        return F.struct(
            F.lit(status).alias("status"), F.lit(decision).alias("decision"), F.lit(reason).cast("string").alias("reason")
        )

    return (
        F.when(text.isNull(), out(DROP, "drop_null_value"))
        .when(~is_json_object(text, parsed), out(QUARANTINE, "error", "bad_payload"))
        .when(~F.col("complete"), out(QUARANTINE, "error", "missing_header"))
        .when(~F.col("has_config"), out(DROP, "drop_no_config"))
        .when(id_name.isNull(), out(KEEP, "keep_null"))
        .when(F.col("cfg_min_id").isNull(), out(KEEP, "keep_null"))
        .when(min_v.isNull(), out(QUARANTINE, "error", "bad_min"))
        .when(F.col("cfg_max_id").isNull(), out(KEEP, "keep_null"))
        .when(max_v.isNull(), out(QUARANTINE, "error", "bad_max"))
        .when(member.isNull(), out(QUARANTINE, "error", "missing_id_field"))
        .when(F.is_variant_null(member), out(KEEP, "keep_null"))
        .when(id_v.isNull(), out(QUARANTINE, "error", "bad_id"))
        .when(is_delete_payload(text, parsed), out(KEEP, "keep_delete"))
        .when(id_v.between(min_v, max_v), out(KEEP, "keep_range"))
        .otherwise(out(DROP, "drop"))
    )


def judge_records(
    records: DataFrame,
    configs: DataFrame,
    fields: ConfigFields = ConfigFields(),
    as_of_arrival: bool = True,
    value: str = "record_value",
) -> DataFrame:
    """Add ``_payload``, lookup key, config and ``verdict`` (status, decision, reason) to CDC records.

    ``as_of_arrival`` judges each record by the config as it stood when the
    record arrived; otherwise ``configs`` is taken as the current table.
    """
    d = with_lookup_key(records).withColumn("_payload", parse_payload(F.col(value)))
    d = join_config_as_of(d, configs, fields) if as_of_arrival else join_config_final(d, configs, fields)
    d = d.withColumn("_id_member", configured_member(value))
    return d.withColumn("verdict", range_decision(value)).withColumn(
        "is_delete", is_delete_payload(F.col(value), F.col("_payload"))
    ).drop("_id_member")
