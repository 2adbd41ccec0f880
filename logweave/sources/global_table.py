"""Changelogs read as replicated lookup tables.

A changelog row writes the value of its key; a null value deletes the key; the
last row in arrival order wins. The table can be read as it stood at any time
(``table_as_of``), or as validity ranges that an as-of join consumes
(``changelog_versions``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ARRIVAL = ("ingest_ts", "partition_id", "log_offset")


def _order_struct(order: Sequence[str]) -> Column:
    return F.struct(*[F.col(c) for c in order])


def table_as_of(
    changelog: DataFrame,
    keys: Sequence[str],
    value: str,
    as_of: Column | None = None,
    order: Sequence[str] = ARRIVAL,
    time_col: str = "ingest_ts",
) -> DataFrame:
    """Latest row per key among rows with ``time_col <= as_of``; keys whose latest value is null are absent.

    One aggregation per key (partial aggregation on the map side), no window.
    """
    rows = changelog if as_of is None else changelog.where(F.col(time_col) <= as_of)
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*rows.columns), _order_struct(order)).alias("_w"))
    return latest.select("_w.*").where(F.col(value).isNotNull())


def table_final_state(changelog: DataFrame, keys: Sequence[str], value: str, order: Sequence[str] = ARRIVAL) -> DataFrame:
    """The table after the whole changelog has been applied."""
    return table_as_of(changelog, keys, value, None, order)


def changelog_versions(
    changelog: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = ARRIVAL,
    time_col: str = "ingest_ts",
) -> DataFrame:
    """Each changelog row with ``valid_from`` (its time) and ``valid_to`` (the next row's time, null if last).

    A record stamped ``t`` sees the version with ``valid_from <= t < valid_to``.
    Rows tied on time all get an empty range except the last of them, so the
    last write at a given time wins. The window is keyed by the table key of a
    changelog, whose versions per key are few.
    """
    w = Window.partitionBy(*keys).orderBy(*[F.col(c) for c in order])
    return changelog.withColumn("valid_from", F.col(time_col)).withColumn(
        "valid_to", F.lead(F.col(time_col)).over(w)
    )
