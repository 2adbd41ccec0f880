"""Framed Avro values: schema resolution, damaged values and the laws of the order jobs."""

from __future__ import annotations

import json
import os

import pytest

from logweave.plans import orders
from logweave.session import run_dir
from logweave.sources.framed_avro import FRAME, Resolver, Unresolved, decode_value, encoded, planned_readers
from logweave.sources.sinks import read_topics
from logweave.sources.topics import load_table

WRITER = {  # made up to hold every kind of type, a record within itself among them
    "type": "record", "name": "All", "fields": [
        {"name": "a", "type": "int"}, {"name": "b", "type": "boolean"}, {"name": "c", "type": {"type": "map", "values": "long"}},
        {"name": "d", "type": {"type": "enum", "name": "E", "symbols": ["x", "y"]}}, {"name": "e", "type": {"type": "fixed", "name": "F", "size": 3}},
        {"name": "f", "type": ["null", "All"]}, {"name": "g", "type": {"type": "array", "items": "float"}}, {"name": "h", "type": "bytes"},
        {"name": "i", "type": "string"}, {"name": "j", "type": "E"},
    ],
}
INNER = {"a": -7, "b": True, "c": {"k": 1 << 62}, "d": "y", "e": b"abc", "f": None, "g": [0.5, -1.0], "h": b"\xff", "i": "\N{GREEK SMALL LETTER ALPHA}", "j": "x"}
VALUE = {**INNER, "f": INNER, "c": {}, "g": []}


def as_union(schema):
    """The schema with names replaced, so that the encoder, which knows no names, can write it."""
    inner = {**WRITER, "name": "Inner", "fields": [{**f, "type": ["null", "string"]} if f["name"] == "f" else f for f in WRITER["fields"]]}
    fields = [{**f, "type": ["null", inner]} if f["name"] == "f" else f for f in WRITER["fields"]]
    swap = lambda fs: [{**f, "type": WRITER["fields"][3]["type"]} if f["name"] == "j" else f for f in fs]
    inner["fields"] = swap(inner["fields"])
    return {**WRITER, "fields": swap(fields)}


def test_every_type_is_read_as_written():
    data = encoded(as_union(WRITER), VALUE)
    assert Resolver().plan(WRITER, None)(data, 0) == (VALUE, len(data))
    for size in range(len(data)):
        with pytest.raises(IndexError):
            Resolver().plan(WRITER, None)(data[:size], 0)


@pytest.mark.parametrize("writer,reader,value,expected", [
    ("int", "double", 3, 3.0), ("int", "long", -1, -1), ("long", "float", 2, 2.0), ("string", "bytes", "a", b"a"), ("bytes", "string", b"a", "a"),
    ("string", ["null", "string"], "a", "a"), (["null", "int"], ["null", "double"], 4, 4.0), (["null", "string"], "string", "a", "a"),
])
def test_values_are_widened(writer, reader, value, expected):
    assert Resolver().plan(writer, reader)(encoded(writer, value), 0)[0] == expected


@pytest.mark.parametrize("writer,reader", [("double", "int"), ("string", "long"), ("null", "string"), ({"type": "array", "items": "string"}, {"type": "array", "items": "int"})])
def test_other_types_are_refused(writer, reader):
    with pytest.raises(Unresolved):
        Resolver().plan(writer, reader)


def test_damaged_values_have_a_reason():
    text = json.dumps(orders.ORDER)
    readers = planned_readers({1: text, 2: '{"type": "record", "name": "X", "fields": []}', 3: "no schema"}, orders.ORDER)
    order = {"number": 1, "date": 2, "shipping_address": None, "subtotal": 1.5, "currency": "EUR", "lines": [{"sku": "s", "quantity": 3}]}
    good = FRAME.pack(0, 1) + encoded(orders.ORDER, order)
    reason = lambda value: decode_value(value, readers)[2]
    assert decode_value(good + b"more", readers) == (1, order, None)
    assert [reason(b""), reason(good[:4]), reason(b"\1" + good[1:]), reason(good[:-1])] == ["short_frame", "short_frame", "no_frame", "cut_short"]
    assert [reason(FRAME.pack(0, k) + good[5:]) for k in (2, 3, 4)] == ["unresolved_schema", "unresolved_schema", "unknown_schema"]
    assert reason(FRAME.pack(0, 1) + b"\xff" * 11) == "bad_value"


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_every_position_is_decoded_or_quarantined_and_upgrades_change_nothing(spark, data_dir, tables):
    root = os.path.join(data_dir, tables)
    records, registry = load_table(spark, root, "framed_orders"), load_table(spark, root, "value_schemas")
    out = run_dir(spark, "test_ingest")
    orders.run_framed_ingest(records, registry, out)
    rows = read_topics(spark, out, orders.ingested_schema(orders.ORDER)).collect()
    source = {(r.topic, r.partition_id, r.log_offset): (r.record_key, r.record_value) for r in records.collect()}
    assert len(rows) == len(source) and {tuple(r[:3]) for r in rows} == source.keys()
    bad = [r for r in rows if r.sink == "quarantine"]
    assert bad and all(r.reason and r.decoded is None and r.raw == source[tuple(r[:3])][1] for r in bad)
    good = {tuple(r[:4]): r.decoded for r in rows if r.sink == "table"}
    assert all((value is None) == (source[k[:3]][1] is None) and source[k[:3]][0] == k[3] for k, value in good.items())

    upgraded = orders.avro_topic_upgrade_job(spark, root)
    again, twice = run_dir(spark, "test_ingest"), run_dir(spark, "test_upgrade")
    orders.run_framed_ingest(upgraded, registry, again)
    assert {tuple(r[:4]): r.decoded for r in read_topics(spark, again, orders.ingested_schema(orders.ORDER)).collect()} == good
    orders.run_topic_upgrade(upgraded, registry, twice)
    rows_of = lambda df: sorted(tuple(r) for r in df.select("partition_id", "log_offset", "record_value").where("record_value is not null").collect())
    assert rows_of(read_topics(spark, twice, orders.UPGRADED_SCHEMA)) == rows_of(upgraded)
