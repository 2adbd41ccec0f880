"""Timed buffers: flush-and-clear at ticks of stream time, and park-and-replay that never clears."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

import oracle
from fixtures import at
from logweave.operators.buffers import buffer_flush, parked_replay
from logweave.plans import payments

SCHEMA = "partition_id int, log_offset long, record_key long, event_ts timestamp, val string"
# key:value arrivals with their times in milliseconds after T0, in log order
CASE = [(1, "a", 0), (1, "b", 100), (1, "c", 200), (2, "d", 5300), (2, "e", 5400), (3, "f", 21000), (3, "g", 21001)]


def _frame(spark, rows, partition=0):
    data = [(partition, i, k, at(ms), v) for i, (k, v, ms) in enumerate(rows)]
    return spark.createDataFrame(data, SCHEMA)


def _emitted(df):
    return sorted((r.emit_ts, r.record_key, r["_last"]["val"]) for r in df.collect())


def test_flush_emits_latest_per_key_and_clears(spark):
    out = _emitted(buffer_flush(_frame(spark, CASE), ["partition_id"], "record_key", 5.0))
    assert out == [(at(0), 1, "a"), (at(5300), 1, "c"), (at(5300), 2, "d"), (at(21000), 2, "e"), (at(21000), 3, "f")]


def test_replay_re_emits_every_parked_record(spark):
    out = _emitted(parked_replay(_frame(spark, CASE), ["partition_id"], "record_key", 5.0))
    assert out == [(at(0), 1, "a"), (at(5300), 1, "c"), (at(5300), 2, "d"),
                   (at(21000), 1, "c"), (at(21000), 2, "e"), (at(21000), 3, "f")]


def _model(rows, interval_ms, clear):
    """Sequential model: one record at a time, as a single-threaded stream task sees them."""
    st, buffer, out = None, {}, []
    for key, val, ms in rows:
        prev = st
        st = ms if prev is None else max(prev, ms)
        buffer[key] = val
        if prev is None or st // interval_ms > prev // interval_ms:
            out.extend((at(st), k, v) for k, v in buffer.items())
            if clear:
                buffer = {}
    return sorted(out)


def test_buffers_match_sequential_model_on_out_of_order_input(spark):
    rng = random.Random(7)
    for trial in range(6):
        rows, clock = [], 0
        for i in range(rng.randint(1, 60)):
            clock += rng.randint(0, 3000)
            ms = max(0, clock - rng.choice([0, 0, 0, rng.randint(0, 12000)]))  # some records arrive late
            rows.append((rng.randint(1, 5), f"v{trial}-{i}", ms))
        df = _frame(spark, rows)
        assert _emitted(buffer_flush(df, ["partition_id"], "record_key", 5.0)) == _model(rows, 5000, True)
        assert _emitted(parked_replay(df, ["partition_id"], "record_key", 5.0)) == _model(rows, 5000, False)


def test_stream_time_is_per_partition(spark):
    a = _frame(spark, [(1, "a", 0), (1, "b", 6000)], partition=0)
    b = _frame(spark, [(1, "x", 100)], partition=1)
    out = sorted((r.partition_id, r.emit_ts, r["_last"]["val"])
                 for r in buffer_flush(a.unionByName(b), ["partition_id"], "record_key", 5.0).collect())
    assert out == [(0, at(0), "a"), (0, at(6000), "b"), (1, at(100), "x")]


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_feed_over_slices_releases_what_one_run_does(spark, data_dir, tmp_path, tables):
    root = os.path.join(data_dir, tables)
    pays = payments.payments(spark, root)
    out = str(tmp_path / "feed")
    cuts = [0, 40, 41, 300, 1 << 40]
    for low, high in zip(cuts, cuts[1:]):
        payments.run_delayed_feed(pays.where(F.col("log_offset").between(max(0, low - 10), high - 1)), out)  # ten offsets are read again
    whole = oracle.spark_rows(payments.delayed_transaction_feed_job(spark, root))
    got = oracle.spark_rows(payments.read_delayed_feed(spark, out))
    assert got == whole and whole, oracle.diff(got, whole)
