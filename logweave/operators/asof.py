"""As-of lookups: each event sees a keyed table as it stood when the event arrived.

Events and table updates are merged into one arrival-ordered stream per key;
every event takes the latest table value before it. The running "latest" is a
``prefix_scan`` split by time bucket, so a hot key (one card used by a large
share of payments) is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.operators.scan import prefix_scan, time_bucket


def asof_lookup(
    events: DataFrame,
    table: DataFrame,
    event_key: Sequence[str],
    table_key: Sequence[str],
    event_order: Sequence[Column],
    table_order: Sequence[Column],
    table_value: Column,
    bucket_time_event: Column,
    bucket_time_table: Column,
    out: str = "asof",
    bucket_seconds: int = 60,
) -> DataFrame:
    """Add ``out`` to every event: ``table_value`` of the latest table row with the same key before it.

    ``event_order`` and ``table_order`` are equally long lists of columns whose
    struct gives the arrival order (side tie-breakers included). The bucket
    times must rise with that order (the arrival time itself). Events with no
    earlier table row get null; events with a null key never match.
    ``table_value`` should be a struct, so a table row whose value fields are
    null still hides older rows. The running scan is split into spans of
    ``bucket_seconds`` of arrival time; one span of a hot key is what one
    task sorts, so the default minute keeps a key with a tenth of a large
    log in tasks of a few hundred megabytes.
    """
    if len(event_order) != len(table_order):
        raise ValueError("event and table orders must have the same length")
    key_names = [f"_ak{i}" for i in range(len(event_key))]
    ord_names = [f"_ao{i}" for i in range(len(event_order))]
    value_type = table.select(table_value.alias("v")).schema["v"].dataType
    event_type = events.select(F.struct(*[F.col(c) for c in events.columns]).alias("e")).schema["e"].dataType
    ev = events.select(
        *[F.col(k).alias(n) for k, n in zip(event_key, key_names)],
        *[c.alias(n) for c, n in zip(event_order, ord_names)],
        bucket_time_event.alias("_at"),
        F.lit(True).alias("_is_event"),
        F.struct(*[F.col(c) for c in events.columns]).alias("_event"),
        F.lit(None).cast(value_type).alias("_tv"),
    )
    tv = table.select(
        *[F.col(k).alias(n) for k, n in zip(table_key, key_names)],
        *[c.alias(n) for c, n in zip(table_order, ord_names)],
        bucket_time_table.alias("_at"),
        F.lit(False).alias("_is_event"),
        F.lit(None).cast(event_type).alias("_event"),
        table_value.alias("_tv"),
    )
    keyed = ev.unionByName(tv).where(~_any_null(key_names))
    scanned = prefix_scan(
        keyed, key_names, [F.col(n) for n in ord_names], time_bucket(F.col("_at"), bucket_seconds),
        F.col("_tv"), "last", "_asof",
    )
    matched = scanned.where(F.col("_is_event")).select("_event.*", F.col("_asof").alias(out))
    unkeyed = events.where(_any_null(list(event_key))).withColumn(out, F.lit(None).cast(value_type))
    return matched.unionByName(unkeyed)


def _any_null(cols: Sequence[str]) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond
