"""Topic sinks: one folder per topic, written in one pass.

A topic is a folder of Parquet files; a table of topics is partitioned by the
topic column, so a per-record destination is a single ``partitionBy`` write.
Writes use dynamic partition overwrite: rerunning a job replaces the topics it
writes and leaves the others alone, so a rerun never duplicates records.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def in_topic_order(df: DataFrame, topic_col: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Rows of each task by topic, then ``order``; rows that already lie so are not held and sorted once more."""
    return df.sortWithinPartitions(*dict.fromkeys([*topic_col, *order]))


def write_topics(
    df: DataFrame,
    path: str,
    topic_col: str | Sequence[str] = "topic",
    order: Sequence[str] = (),
    fmt: str = "parquet",
) -> None:
    """Write ``df`` under ``path``, one sub-folder per value of ``topic_col``.

    ``order`` sorts rows inside each task before writing, which keeps records
    of one source partition in log order within each output file.
    """
    parts = [topic_col] if isinstance(topic_col, str) else list(topic_col)
    out = in_topic_order(df, parts, order) if order else df
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*parts)
        .format(fmt)
        .save(path)
    )


def write_in_log_order(df: DataFrame, path: str, topic_col: str | Sequence[str], position: Sequence[str], drop_copies: bool = False) -> None:
    """Write ``df`` like ``write_topics``, with the records of each source partition in log order across files too.

    ``position`` names the source position, most significant column first. Rows
    are dealt to tasks by ranges of topic and position, so files of one source partition do
    not overlap, and a long partition is still written by many tasks. ``drop_copies``
    keeps one row per position and topic; it needs no shuffle of its own.
    """
    keys = list(dict.fromkeys([*([topic_col] if isinstance(topic_col, str) else topic_col), *position]))
    ranged = df.repartitionByRange(*keys)
    write_topics(ranged.dropDuplicates(keys) if drop_copies else ranged, path, topic_col, position)


def write_fixed_topic(df: DataFrame, path: str, topic: str, order: Sequence[str] = ()) -> None:
    """Write every row of ``df`` to the single topic ``topic``."""
    write_topics(df.withColumn("topic", F.lit(topic)), path, "topic", order)


def read_topics(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read a folder written by ``write_topics``; ``schema`` includes the topic columns.

    With the schema given, topic folder names are read back as text exactly.
    """
    return spark.read.schema(schema).option("basePath", path).format(fmt).load(path)
