"""Record formats: JSON values, Avro topic files, and reading through a consumer schema."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Spark's built-in Avro file format; it reads and writes Avro container files
# without the separate connector package.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"


def to_json_value(fields: Sequence[str]) -> Column:
    """JSON object text of the named columns; null fields are written as JSON null, never omitted."""
    return F.to_json(F.struct(*[F.col(f) for f in fields]), {"ignoreNullFields": "false"})


def write_avro(df: DataFrame, path: str, avro_schema: dict[str, Any] | None = None) -> None:
    """Write Avro container files, optionally under an explicit Avro record schema."""
    w = df.write.mode("overwrite").format(AVRO_FORMAT)
    if avro_schema is not None:
        w = w.option("avroSchema", json.dumps(avro_schema))
    w.save(path)


def read_avro(spark: SparkSession, path: str, avro_schema: dict[str, Any] | None = None) -> DataFrame:
    r = spark.read.format(AVRO_FORMAT)
    if avro_schema is not None:
        r = r.option("avroSchema", json.dumps(avro_schema))
    return r.load(path)


@dataclass(frozen=True)
class ReaderField:
    """One field of a consumer's reader schema; ``default`` fills it when the data lacks it."""

    name: str
    data_type: T.DataType
    default: Any = None


def conform(df: DataFrame, reader: Sequence[ReaderField]) -> DataFrame:
    """Project ``df`` onto a reader schema by exact field name, in reader order.

    Writer fields the reader lacks are dropped; reader fields the writer lacks
    take their default. Present fields keep their values (cast to the reader
    type, which fails on an incompatible value rather than changing it).
    """
    present = set(df.columns)
    cols = []
    for f in reader:
        if f.name in present:
            cols.append(F.col(f.name).cast(f.data_type).alias(f.name))
        else:
            cols.append(F.lit(f.default).cast(f.data_type).alias(f.name))
    return df.select(*cols)
