"""Builders of small topic tables in the stored shape, for hand-made test cases."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession
from pyspark.sql import types as T

# A 10-minute boundary, so window arithmetic in the cases stays readable.
T0 = dt.datetime(2022, 2, 15, 14, 10, 0)


def at(ms: int) -> dt.datetime:
    """T0 plus ``ms`` milliseconds."""
    return T0 + dt.timedelta(milliseconds=ms)


HEADER = T.ArrayType(T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.BinaryType())]))

CDC_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("record_key", T.StringType()),
    T.StructField("record_value", T.StringType()),
    T.StructField("headers", HEADER),
    T.StructField("partition_id", T.IntegerType()),
    T.StructField("log_offset", T.LongType()),
    T.StructField("event_ts", T.TimestampType()),
    T.StructField("ingest_ts", T.TimestampType()),
])

CONFIG_SCHEMA = T.StructType([
    T.StructField("config_db", T.StringType()),
    T.StructField("config_schema", T.StringType()),
    T.StructField("config_table", T.StringType()),
    T.StructField("config", T.StructType([T.StructField(n, T.StringType())
                                          for n in ("table_name", "seq_name", "id_column", "min_id", "max_id")])),
    T.StructField("partition_id", T.IntegerType()),
    T.StructField("log_offset", T.LongType()),
    T.StructField("event_ts", T.TimestampType()),
    T.StructField("ingest_ts", T.TimestampType()),
])


def headers(db: str, schema: str, table: str | None) -> list[tuple[str, bytes]]:
    out = [("__source_db", db.encode()), ("__source_schema", schema.encode())]
    if table is not None:
        out.append(("__source_table", table.encode()))
    return out


def cdc_rows(spark: SparkSession, rows: list[tuple]):
    """``rows``: (topic, key, value, headers, offset, ms); all in partition 0."""
    data = [(t, k, v, h, 0, off, at(ms), at(ms)) for t, k, v, h, off, ms in rows]
    return spark.createDataFrame(data, CDC_SCHEMA)


def config_rows(spark: SparkSession, rows: list[tuple]):
    """``rows``: (db, schema, table, config tuple or None, offset, ms)."""
    data = [(d, s, t, c, 0, off, at(ms), at(ms)) for d, s, t, c, off, ms in rows]
    return spark.createDataFrame(data, CONFIG_SCHEMA)


def murmur2_model(data: bytes) -> int:
    """Plain-Python 32-bit MurmurHash2 (seed 0x9747b28c), signed, over little-endian 4-byte words."""
    m, r = 0x5BD1E995, 24
    h = (0x9747B28C ^ len(data)) & 0xFFFFFFFF
    n = len(data) // 4 * 4
    for i in range(0, n, 4):
        k = int.from_bytes(data[i:i + 4], "little")
        k = (k * m) & 0xFFFFFFFF
        k ^= k >> r
        k = (k * m) & 0xFFFFFFFF
        h = (h * m) & 0xFFFFFFFF
        h ^= k
    tail = data[n:]
    if len(tail) >= 3:
        h ^= tail[2] << 16
    if len(tail) >= 2:
        h ^= tail[1] << 8
    if len(tail) >= 1:
        h ^= tail[0]
        h = (h * m) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * m) & 0xFFFFFFFF
    h ^= h >> 15
    return h - (1 << 32) if h >= 1 << 31 else h
