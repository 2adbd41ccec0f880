"""Field changes, new partitions and repaired payments on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

from logweave.functions import json
from logweave.functions.murmur import kafka_partition
from logweave.plans import payments, source_rows
from pyspark.sql import functions as F

TOPIC = "cdc.test.sqlserver.s1.db.dbo.Item"
SCHEMA = "topic string, partition_id int, log_offset long, record_key string, record_value string, ingest_ts timestamp, event_ts timestamp"


def records(spark, values):
    start = dt.datetime(2026, 3, 1)
    times = [start + dt.timedelta(seconds=50 * i) for i in range(len(values))]  # several scan buckets
    return spark.createDataFrame([(TOPIC, 0, i, "k", v, t, t) for i, (v, t) in enumerate(zip(values, times))], SCHEMA)


def test_field_changes_keep_texts_as_written(spark):
    values = [
        '{"a": 1.50, "b": "x\\u0041", "__op": "c", "c": null}',
        '{"a": 1.5, "b": "xA", "A": [1, 2.0], "a": 7.10}',
        "cut off {",
        '{"a": 7.10, "it\'s": true}',
        '{"a": 9, "__op": "D"}',
        None,
        '{"a": "", "half": "\\ud800", "tab": "x\\ty" }',
    ]
    got = {(r.log_offset, r.field): (r.old_value, r.new_value) for r in source_rows.field_changes(records(spark, values)).collect()}
    assert got == {
        (0, "a"): (None, "1.50"), (0, "b"): (None, "xA"),
        (1, "a"): ("1.50", "7.10"), (1, "A"): (None, "[1, 2.0]"),
        (3, "b"): ("xA", None), (3, "A"): ("[1, 2.0]", None), (3, "it's"): (None, "true"),
        (4, "a"): ("7.10", None), (4, "it's"): ("true", None),
        (6, "a"): (None, ""), (6, "half"): (None, "?"), (6, "tab"): (None, "x\ty"),
    }


def test_records_are_dealt_once_by_row_and_minute_and_once_for_the_state_before(spark):
    rows = records(spark, ['{"a": 1}', "[1]", None, '{"a": 2}'])
    plan = source_rows.field_changes(rows)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2 and plan.count("+- ArrowEvalPython") == 1 and "Join" not in plan
    again = source_rows.field_changes(rows.union(rows).union(rows.withColumn("record_key", F.lit(None))))
    assert sorted(again.collect()) == sorted(source_rows.field_changes(rows).collect())


def test_members_are_read_from_single_json_objects_only():
    good = {"{}": {}, " { } ": {}, '{"a":1}\n': {"a": "1"}, '{"a" : {"b": [1.0]} , "c": "d"}': {"a": '{"b": [1.0]}', "c": "d"}, '{"a": 1e5}': {"a": "1e5"}}
    assert {text: json._members_as_written(text) for text in good} == good
    for text in ("", " ", "1", "[1]", "{", '{"a"', '{"a":', '{"a":1', '{"a":1,}', '{"a":01}', '{"a" 1}', "{a:1}", '{"a":1} x', '{"a":1}{}', '{"a":NaN}', "null", "[" * 90_000):
        assert json._members_as_written(text) is None, text


def test_unparsed_rows_are_quarantined_with_their_text(spark, tmp_path):
    rows = records(spark, ['{"a": 1}', "[1]", None, "cut off {"])
    source_rows.run_field_history(rows, str(tmp_path / "bad")).collect()
    bad = spark.read.parquet(str(tmp_path / "bad")).collect()
    assert sorted((r.log_offset, r.record_value) for r in bad) == [(1, "[1]"), (3, "cut off {")]


def test_repartitioned_topics_keep_keys_together_and_in_order(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    changes = spark.read.parquet(f"{root}/cdc_changes.parquet")
    arrival = {(r[0], r[1], r[2]): tuple(r[3:]) for r in changes.select("topic", "partition_id", "log_offset", "ingest_ts", "record_key", "record_value").collect()}
    got = source_rows.topic_repartition_job(spark, root).collect()
    assert len(got) == len(arrival)
    placed, homes = defaultdict(list), defaultdict(set)
    for r in got:
        ingest, key, value = arrival[r.topic, r.partition_id, r.log_offset]
        assert (r.record_key, r.record_value) == (key, value)
        placed[r.topic, r.new_partition].append((r.new_offset, ingest, r.partition_id, r.log_offset))
        homes[r.topic, key].add(r.new_partition)
        if key is None:
            assert r.new_partition == r.partition_id % 12
    assert all(len(x) == 1 for (_, key), x in homes.items() if key is not None)
    for rows in placed.values():
        assert [r[0] for r in sorted(rows)] == list(range(len(rows)))
        assert [r[1:] for r in sorted(rows)] == sorted(r[1:] for r in rows)
    known = spark.range(1).select(kafka_partition(F.lit('{"AccountID": "7240000000999999999"}'), 12)).first()[0]
    assert known == 9


def test_every_payment_is_enriched_or_repaired(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "odd")
    finished = payments.transaction_enrichment_job(spark, root)
    out = str(tmp_path / "repaired")
    payments.run_pending_repair(payments.payments(spark, root), payments.cards(spark, root), payments.stores(spark, root), finished, out)
    repaired = spark.read.parquet(out).collect()
    done = {r.transaction_id for r in finished.select("transaction_id").distinct().collect()}
    ids = [r.transaction_id for r in repaired]
    every = {r.transaction_id for r in payments.payments(spark, root).select("transaction_id").distinct().collect()}
    assert len(ids) == len(set(ids)) and not done & set(ids) and done | set(ids) == every
    assert all((r.topic == "finance") == (r.card_owner is not None and r.store_name is not None) for r in repaired)
