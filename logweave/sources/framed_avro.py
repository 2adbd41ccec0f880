"""Avro values framed with the id of their schema in a registry.

A framed value is a zero byte, the schema id as four bytes (big-endian), and one Avro
binary record. How to read one schema as another is worked out once per pair
of schemas; each record then takes one pass over its bytes.
"""

from __future__ import annotations

import json
import struct
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

FRAME = struct.Struct(">bI")
MAX_SCHEMAS = 10_000  # a registry is sent to every task; a larger one is refused

Read = Callable[[bytes, int], tuple[Any, int]]

SPARK_TYPES = {
    "null": T.NullType(), "boolean": T.BooleanType(), "int": T.IntegerType(), "long": T.LongType(), "float": T.FloatType(),
    "double": T.DoubleType(), "string": T.StringType(), "bytes": T.BinaryType(), "fixed": T.BinaryType(), "enum": T.StringType(),
}


class Unresolved(ValueError):
    """A schema that cannot be read as the wanted one."""


def kind(schema: Any) -> str:
    """The type name of a schema: a primitive, ``union``, ``record``, or the name of an earlier type."""
    if isinstance(schema, list):
        return "union"
    return kind(schema["type"]) if isinstance(schema, dict) and not isinstance(schema["type"], str) else schema["type"] if isinstance(schema, dict) else schema


def spark_type(schema: Any) -> T.DataType:
    """The Spark type of a reader schema; a union may only add null to one type."""
    name = kind(schema)
    if name == "union":
        (only,) = [s for s in schema if s != "null"]
        return spark_type(only)
    if name == "record":
        return T.StructType([T.StructField(f["name"], spark_type(f["type"])) for f in schema["fields"]])
    if name == "array":
        return T.ArrayType(spark_type(schema["items"]))
    if name == "map":
        return T.MapType(T.StringType(), spark_type(schema["values"]))
    return SPARK_TYPES[name]


def read_long(data: bytes, at: int) -> tuple[int, int]:
    """A number in Avro's variable-length form."""
    value = shift = 0
    while True:
        byte = data[at]
        at += 1
        value |= (byte & 0x7F) << shift
        if byte < 0x80:
            break
        shift += 7
        if shift > 63:
            break
    if byte >= 0x80 or value >> 64:
        raise ValueError("a number of more than 64 bits")
    return (value >> 1) ^ -(value & 1), at


def _read_int(data: bytes, at: int) -> tuple[int, int]:
    value, at = read_long(data, at)
    if not -(1 << 31) <= value < 1 << 31:
        raise ValueError("an int of more than 32 bits")
    return value, at


def _read_bytes(data: bytes, at: int) -> tuple[bytes, int]:
    size, at = read_long(data, at)
    return _taken(data, at, size)


def _taken(data: bytes, at: int, size: int) -> tuple[bytes, int]:
    if size < 0:
        raise ValueError("a negative length")
    if at + size > len(data):
        raise IndexError("the record is cut short")
    return data[at:at + size], at + size


def _read_boolean(data: bytes, at: int) -> tuple[bool, int]:
    if data[at] > 1:
        raise ValueError("a boolean that is neither 0 nor 1")
    return data[at] == 1, at + 1


def _unpacked(form: str) -> Read:
    number = struct.Struct(form)
    return lambda data, at: (number.unpack(_taken(data, at, number.size)[0])[0], at + number.size)


def _then(read: Read, change: Callable) -> Read:
    def run(data: bytes, at: int) -> tuple[Any, int]:
        value, at = read(data, at)
        return change(value), at

    return run


PRIMITIVES: dict[str, Read] = {
    "null": lambda data, at: (None, at), "boolean": _read_boolean, "int": _read_int, "long": read_long,
    "float": _unpacked("<f"), "double": _unpacked("<d"), "bytes": _read_bytes, "string": _then(_read_bytes, bytes.decode),
}
# How a value of one type is read as another.
WIDENED: dict[tuple[str, str], Read] = {
    ("int", "long"): _read_int, ("string", "bytes"): _read_bytes, ("bytes", "string"): PRIMITIVES["string"], ("float", "double"): PRIMITIVES["float"],
    **{(whole, real): _then(PRIMITIVES[whole], float) for whole in ("int", "long") for real in ("float", "double")},
}


def _blocks(read_item: Read) -> Read:
    """Items of an array or map, which come in counted blocks up to an empty one."""

    def run(data: bytes, at: int) -> tuple[list, int]:
        items = []
        while True:
            count, at = read_long(data, at)
            if not count:
                return items, at
            if count < 0:  # the block's size in bytes follows
                count, at = -count, read_long(data, at)[1]
            if count > len(data):
                raise IndexError("fewer bytes than items")
            for _ in range(count):
                item, at = read_item(data, at)
                items.append(item)

    return run


def _default(schema: Any, value: Any) -> Any:
    """A field's default as its JSON form states it; that of a union belongs to its first type."""
    name = kind(schema)
    if name == "union":
        return _default(schema[0], value)
    if name in ("bytes", "fixed"):
        return value.encode("latin-1")
    if name == "array":
        return [_default(schema["items"], v) for v in value]
    if name == "map":
        return {k: _default(schema["values"], v) for k, v in value.items()}
    if name == "record":
        return {f["name"]: _default(f["type"], value[f["name"]] if f["name"] in value else f["default"]) for f in schema["fields"]}
    return value


class Resolver:
    """Plans how data of a writer's schema is read as a reader's; fields match by exact name."""

    def __init__(self) -> None:
        self._written: dict[str, Any] = {}
        self._planned: dict[tuple[str, int], list[Read]] = {}

    def plan(self, writer: Any, reader: Any) -> Read:
        """A function from bytes and a place to the value there and the place after it. ``reader`` None takes it as written."""
        if isinstance(writer, dict) and not isinstance(writer["type"], str):
            writer = writer["type"]
        if isinstance(writer, str) and writer in self._written:
            writer = self._written[writer]
        name = kind(writer)
        if name == "union":
            return self._branches([self._or_fail(branch, reader) for branch in writer])
        if isinstance(reader, list):
            exact = [s for s in reader if kind(s) == name]
            for choice in exact + [s for s in reader if s not in exact]:
                try:
                    return self.plan(writer, choice)
                except Unresolved:
                    continue
            raise Unresolved(f"no type of the union takes {name}")
        wanted = name if reader is None else kind(reader)
        if name in PRIMITIVES:
            if wanted == name:
                return PRIMITIVES[name]
            if (name, wanted) not in WIDENED:
                raise Unresolved(f"{name} cannot be read as {wanted}")
            return WIDENED[name, wanted]
        if name not in ("record", "array", "map", "enum", "fixed"):
            raise Unresolved(f"unknown type {name}")
        if wanted != name:
            raise Unresolved(f"{name} cannot be read as {wanted}")
        if "name" in writer:
            self._written[writer["name"]] = writer
        if name == "array":
            return _blocks(self.plan(writer["items"], reader and reader["items"]))
        if name == "map":
            value = self.plan(writer["values"], reader and reader["values"])

            def entry(data: bytes, at: int) -> tuple[tuple, int]:
                key, at = PRIMITIVES["string"](data, at)
                item, at = value(data, at)
                return (key, item), at

            return _then(_blocks(entry), dict)
        if name == "enum":
            symbols = dict(enumerate(writer["symbols"]))

            def symbol(number: int) -> str:
                if number not in symbols:
                    raise ValueError("an unknown symbol")
                return symbols[number]

            return _then(_read_int, symbol)
        if name == "fixed":
            return lambda data, at: _taken(data, at, writer["size"])
        return self._record(writer, reader)

    def _or_fail(self, writer: Any, reader: Any) -> Read | Unresolved:
        try:
            return self.plan(writer, reader)
        except Unresolved as reason:
            return reason

    def _branches(self, branches: list[Read | Unresolved]) -> Read:
        if all(isinstance(b, Unresolved) for b in branches):
            raise branches[0] if branches else Unresolved("an empty union")

        def run(data: bytes, at: int) -> tuple[Any, int]:
            number, at = read_long(data, at)
            if not 0 <= number < len(branches) or isinstance(branches[number], Unresolved):
                raise ValueError("a type of the union that the reader does not take")
            return branches[number](data, at)

        return run

    def _record(self, writer: dict, reader: dict | None) -> Read:
        key = writer.get("name", ""), id(reader)
        if key in self._planned:  # a record within itself
            plan = self._planned[key]
            return lambda data, at: plan[0](data, at)
        self._planned[key] = plan = []
        fields = {f["name"]: f for f in (reader or writer)["fields"]}
        missing = fields.keys() - {f["name"] for f in writer["fields"]}
        if without := sorted(f for f in missing if "default" not in fields[f]):
            raise Unresolved("no value and no default for " + ", ".join(without))
        defaults = {f: _default(fields[f]["type"], fields[f]["default"]) for f in missing}
        steps = [(f["name"] if f["name"] in fields else None, self.plan(f["type"], fields[f["name"]]["type"] if reader and f["name"] in fields else None)) for f in writer["fields"]]

        def run(data: bytes, at: int) -> tuple[dict, int]:
            record = dict(defaults)
            for name, read in steps:
                value, at = read(data, at)
                if name is not None:
                    record[name] = value
            return record, at

        plan.append(run)
        return run


def write_long(value: int) -> bytes:
    """A number in Avro's variable-length form."""
    value, out = (value << 1) ^ (value >> 63), bytearray()
    while value > 0x7F:
        out.append(value & 0x7F | 0x80)
        value >>= 7
    out.append(value)
    return bytes(out)


def encoded(schema: Any, value: Any) -> bytes:
    """Avro binary of a value in the form that reading gives; lists and maps are one block each."""
    name = kind(schema)
    if name == "union":
        number = next(k for k, s in enumerate(schema) if (s == "null") == (value is None))
        return write_long(number) + encoded(schema[number], value)
    if name == "record":
        return b"".join(encoded(f["type"], value[f["name"]]) for f in schema["fields"])
    if name in ("int", "long"):
        return write_long(value)
    if name in ("string", "bytes"):
        raw = value.encode() if name == "string" else value
        return write_long(len(raw)) + raw
    if name in ("float", "double"):
        return struct.pack("<f" if name == "float" else "<d", value)
    if name == "array":
        return (write_long(len(value)) + b"".join(encoded(schema["items"], v) for v in value) if value else b"") + b"\0"
    if name == "map":
        items = b"".join(encoded("string", k) + encoded(schema["values"], v) for k, v in value.items())
        return (write_long(len(value)) + items if value else b"") + b"\0"
    if name == "enum":
        return write_long(schema["symbols"].index(value))
    return {"null": lambda: b"", "boolean": lambda: bytes([value]), "fixed": lambda: value}[name]()


def framed(schema_id: int, schema: dict, record: dict) -> bytes:
    """A record in its schema behind the frame that names it."""
    return FRAME.pack(0, schema_id) + encoded(schema, record)


def schema_texts(registry: DataFrame, schema_id: str = "schema_id", text: str = "schema_text") -> dict[int, str]:
    """The schemas of a registry table by id."""
    rows = registry.select(schema_id, text).distinct().limit(MAX_SCHEMAS + 1).collect()
    if len(rows) > MAX_SCHEMAS:
        raise ValueError(f"the registry has more than {MAX_SCHEMAS} schemas")
    return {r[0]: r[1] for r in rows}


def decode_value(value: bytes, readers: dict[int, Read | None]) -> tuple[int | None, dict | None, str | None]:
    """Schema id, decoded record, and the reason if there is none. Bytes after the record are ignored."""
    if len(value) < FRAME.size:
        return None, None, "short_frame"
    first, schema_id = FRAME.unpack_from(value)
    if first:
        return None, None, "no_frame"
    if schema_id not in readers:
        return schema_id, None, "unknown_schema"
    read = readers[schema_id]
    if read is None:
        return schema_id, None, "unresolved_schema"
    try:
        return schema_id, read(value, FRAME.size)[0], None
    except IndexError:
        return schema_id, None, "cut_short"
    except ValueError:
        return schema_id, None, "bad_value"


def planned_readers(schemas: dict[int, str], reader: dict) -> dict[int, Read | None]:
    """One reading function per schema id; None where the schema is no Avro or cannot be read as ``reader``."""
    plans: dict[int, Read | None] = {}
    for schema_id, text in schemas.items():
        try:
            plans[schema_id] = Resolver().plan(json.loads(text), reader)
        except (ValueError, KeyError, TypeError):
            plans[schema_id] = None
    return plans


def decode_framed(records: DataFrame, schemas: dict[int, str], reader: dict, value: str = "record_value") -> DataFrame:
    """Add ``schema_id``, the struct ``decoded`` and ``reason`` to every record.

    ``reader`` is the Avro record schema that all values are read as. A null value has
    none of the three; a value that cannot be decoded has a reason and no ``decoded``.
    """
    wanted = spark_type(reader)
    decoded = to_arrow_type(wanted)
    kept = [c for c in records.columns if c not in ("schema_id", "decoded", "reason")]
    schema = T.StructType([
        *(records.schema[c] for c in kept), T.StructField("schema_id", T.LongType()), T.StructField("decoded", wanted), T.StructField("reason", T.StringType()),
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        readers = planned_readers(schemas, reader)
        for batch in batches:
            rows = [(None, None, None) if x is None else decode_value(x, readers) for x in batch.column(value).to_pylist()]
            ids, values, reasons = zip(*rows) if rows else ((), (), ())
            added = [pa.array(ids, pa.int64()), pa.array(values, decoded), pa.array(reasons, pa.string())]
            yield pa.record_batch([*(batch.column(c) for c in kept), *added], [*kept, "schema_id", "decoded", "reason"])

    return records.select(*kept).mapInArrow(run, schema)


def upgrade_framed(records: DataFrame, schemas: dict[int, str], target_id: int, value: str = "record_value") -> DataFrame:
    """Add ``upgraded``, the value rewritten in the schema ``target_id``, and the ``reason`` where that is impossible."""
    target = json.loads(schemas[target_id])
    kept = [c for c in records.columns if c not in ("upgraded", "reason")]
    schema = T.StructType([*(records.schema[c] for c in kept), T.StructField("upgraded", T.BinaryType()), T.StructField("reason", T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        readers = planned_readers(schemas, target)
        for batch in batches:
            values, reasons = [], []
            for raw in batch.column(value).to_pylist():
                record, reason = (None, None) if raw is None else decode_value(raw, readers)[1:]
                values.append(None if record is None else framed(target_id, target, record))
                reasons.append(reason)
            yield pa.record_batch([*(batch.column(c) for c in kept), pa.array(values, pa.binary()), pa.array(reasons, pa.string())], [*kept, "upgraded", "reason"])

    return records.select(*kept).mapInArrow(run, schema)
