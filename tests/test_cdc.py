"""The config-driven CDC shard filter on hand-built change logs."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from fixtures import cdc_rows, config_rows, headers
from logweave.plans.cdc import shard_filter

PATTERN, RENAME = r"oltp\.(.*)\.(.*)", "$1"
LOW, HIGH = "4110000000000000001", "4119999999999990000"
MAIN = ("TransactionMain", "seq", "TransactionMainID", LOW, HIGH)


def _value(tx_id: str, op: str, card: str = "1095171956") -> str:
    return json.dumps({"TransactionMainID": tx_id, "CreditCardID": card, "__op": op})


def _key(tx_id: str) -> str:
    return json.dumps({"TransactionMainID": tx_id, "TransactionDate": "1594733209187"})


def _configs(spark, extra=()):
    rows = [
        ("online", "dbo", "TransactionDescriptor", ("TransactionDescriptor", "seq", "TransactionMainID", LOW, HIGH), 0, -1000),
        ("online", "dbo", "TransactionMain", MAIN, 1, -1000),
        *extra,
    ]
    return config_rows(spark, rows)


def _run(spark, records, configs):
    out = shard_filter(cdc_rows(spark, records), configs, PATTERN, RENAME)
    return sorted(out.collect(), key=lambda r: (r.log_offset, r.emit_pos))


def test_mixed_change_log_keeps_nine_with_three_tombstones(spark):
    main = headers("online", "dbo", "TransactionMain")
    wrong = headers("online", "dbo", "ThisIsAWrongTable")
    recs = []
    off = 0
    for i in range(1, 4):
        recs.append(("oltp.tableA.avro", _key(f"411000000000000000{i}"), _value(f"411000000000000000{i}", "r"), main, off, off))
        off += 1
    for i in range(1, 4):
        recs.append(("oltp.tableA.avro", _key(f"211000000000000000{i}"), _value(f"211000000000000000{i}", "r"), main, off, off))
        off += 1
    for i in range(5, 8):
        recs.append(("oltp.tableA.avro", _key(f"411000000000000000{i}"), _value(f"411000000000000000{i}", "r"), wrong, off, off))
        off += 1
    for _ in range(3):
        recs.append(("oltp.tableA.avro", _key("-1"), json.dumps({"TransactionMainID": "-1", "__op": "d"}), main, off, off))
        off += 1
    rows = [r for r in _run(spark, recs, _configs(spark)) if r.status == "keep"]
    assert len(rows) == 9
    assert sum(r.record_value is None for r in rows) == 3
    assert {r.out_topic for r in rows} == {"tableA"}
    # each tombstone directly follows its delete, under the same key
    for r in rows:
        if r.record_value is None:
            assert r.emit_pos == 1
            twin = [x for x in rows if x.log_offset == r.log_offset and x.emit_pos == 0]
            assert len(twin) == 1 and twin[0].record_key == r.record_key


def test_edges_of_range_and_decision_order(spark):
    main = headers("online", "dbo", "TransactionMain")
    over = str(int(HIGH) + 1)
    recs = [
        ("oltp.t.avro", _key(HIGH), _value(HIGH, "u"), main, 0, 0),                     # at max: kept
        ("oltp.t.avro", _key(over), _value(over, "u"), main, 1, 1),                     # max + 1: dropped
        ("oltp.t.avro", _key(over), _value(over, "D"), main, 2, 2),                     # upper-case delete: kept
        ("oltp.t.avro", _key("x"), _value("12x", "u"), main, 3, 3),                     # id not an integer
        ("oltp.t.avro", _key("x"), json.dumps({"TransactionMainID": None}), main, 4, 4),  # null id: kept
        ("oltp.t.avro", _key("x"), '{"TransactionMainID": "41', main, 5, 5),             # cut-off JSON
        ("oltp.t.avro", _key("x"), _value(LOW, "r"), headers("online", "dbo", None), 6, 6),  # header missing
        ("oltp.t.avro", _key("x"), None, main, 7, 7),                                   # tombstone input: dropped
        ("other.topic", _key(LOW), _value(LOW, "r"), main, 8, 8),                       # topic not selected
    ]
    got = {(r.log_offset, r.emit_pos): (r.status, r.reason) for r in _run(spark, recs, _configs(spark))}
    assert got == {
        (0, 0): ("keep", None),
        (2, 0): ("keep", None),
        (2, 1): ("keep", None),
        (3, 0): ("quarantine", "bad_id"),
        (4, 0): ("keep", None),
        (5, 0): ("quarantine", "bad_payload"),
        (6, 0): ("quarantine", "missing_header"),
    }


def test_config_as_of_arrival(spark):
    """A config change affects only records that arrive after it; a null config deletes the table's entry."""
    main = headers("online", "dbo", "TransactionMain")
    narrowed = ("TransactionMain", "seq", "TransactionMainID", LOW, LOW)
    configs = _configs(spark, [("online", "dbo", "TransactionMain", narrowed, 2, 1500),
                               ("online", "dbo", "TransactionMain", None, 3, 2500)])
    second = "4110000000000000002"
    recs = [
        ("oltp.t.avro", _key(second), _value(second, "u"), main, 0, 1000),  # wide range: kept
        ("oltp.t.avro", _key(second), _value(second, "u"), main, 1, 2000),  # narrowed: dropped
        ("oltp.t.avro", _key(LOW), _value(LOW, "u"), main, 2, 2000),        # narrowed: kept
        ("oltp.t.avro", _key(LOW), _value(LOW, "u"), main, 3, 3000),        # config deleted: dropped
    ]
    kept = [r.log_offset for r in _run(spark, recs, configs) if r.status == "keep"]
    assert kept == [0, 2]


def test_repeated_header_last_wins_and_repeats_collapse(spark):
    both = [("__source_db", b"online"), ("__source_schema", b"dbo"),
            ("__source_table", b"ThisIsAWrongTable"), ("__source_table", b"TransactionMain")]
    recs = [("oltp.t.avro", _key(LOW), _value(LOW, "r"), both, 0, 0)] * 3  # one record read three times
    rows = _run(spark, recs, _configs(spark))
    assert [(r.log_offset, r.status) for r in rows] == [(0, "keep")]


def test_plan_broadcasts_the_config_side(spark):
    main = headers("online", "dbo", "TransactionMain")
    recs = [("oltp.t.avro", _key(LOW), _value(LOW, "r"), main, 0, 0)]
    out = shard_filter(cdc_rows(spark, recs), _configs(spark), PATTERN, RENAME)
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "CartesianProduct" not in plan and "BatchEvalPython" not in plan
    assert out.where(F.col("status") == "keep").count() == 1


def test_each_record_is_judged_once(spark):
    source = headers("online", "dbo", "TransactionMain")
    values = [_value(LOW, "c"), "[5]", _value("5", "u"), None, _value(LOW, "d")]
    rows = cdc_rows(spark, [("oltp.online.TransactionMain", "k", value, source, i, i) for i, value in enumerate(values)])
    plan = shard_filter(rows, _configs(spark), PATTERN, RENAME)._jdf.queryExecution().executedPlan().toString()
    assert not [line for line in plan.splitlines() if "Filter" in line.split("(")[0] and "_payload" in line]
    kept = shard_filter(rows, _configs(spark), PATTERN, RENAME).collect()
    every = shard_filter(rows, _configs(spark), PATTERN, RENAME, dropped=True).collect()
    assert sorted(map(str, kept)) == sorted(str(r) for r in every if r.status != "drop")
    assert {r.log_offset for r in every} == {r.log_offset for r in rows.collect()}
    assert all(r.record_key is None and r.record_value is None for r in every if r.status == "drop")
