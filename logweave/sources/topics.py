"""Topic logs stored as Parquet tables.

A topic log table carries, besides its payload columns, the log columns
``partition_id``, ``log_offset``, ``event_ts`` and ``ingest_ts`` (and ``topic``
when one table holds several topics). Rows equal in (topic, partition_id,
log_offset) are re-read deliveries of one record, so each log position counts
once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from logweave.functions.regex import full_match
from pyspark.sql import functions as F

LOG_COLUMNS = ("partition_id", "log_offset", "event_ts", "ingest_ts")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored under folder ``root``."""
    return spark.read.parquet(table_path(root, name))


def position_columns(df: DataFrame) -> list[str]:
    """The columns that identify one log record of ``df``."""
    cols = ["partition_id", "log_offset"]
    return (["topic"] + cols) if "topic" in df.columns else cols


def distinct_positions(df: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """Keep one row per log position (re-read deliveries are exact copies)."""
    return df.dropDuplicates(list(keys) if keys else position_columns(df))


def validate_schema(df: DataFrame, declared: T.StructType) -> None:
    """Fail unless every declared column exists with exactly the declared type.

    Runs on the schema alone, before any row is read.
    """
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name}")
        elif actual[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {actual[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise ValueError("input breaks the declared schema: " + "; ".join(problems))


def read_topic(df: DataFrame, declared: T.StructType) -> DataFrame:
    """Typed keyed records of one topic table under a declared schema, each position once."""
    validate_schema(df, declared)
    return distinct_positions(df.select(*[f.name for f in declared.fields]))


def read_topic_pattern(df: DataFrame, pattern: str) -> DataFrame:
    """All records of topics whose whole name matches ``pattern`` (Java regex), each position once.

    The predicate is on the ``topic`` column only, so with logs laid out by
    topic it prunes whole folders.
    """
    return distinct_positions(df.where(full_match(F.col("topic"), pattern)))
