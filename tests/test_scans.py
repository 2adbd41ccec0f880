"""Running scans split into spans of arrival time give the brute-force result whatever the span."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from fixtures import at
from logweave.operators.asof import asof_lookup
from logweave.operators.scan import prefix_scan, time_bucket
from logweave.operators.windows import global_clock_late


def _random_log(rng, n, hot_share=0.4):
    """Arrivals (key, ms, side, offset): one hot key takes ``hot_share`` of them."""
    rows, clock = [], 0
    for i in range(n):
        clock += rng.randint(0, 900_000)
        key = 0 if rng.random() < hot_share else rng.randint(1, 6)
        rows.append((key, clock, rng.randint(0, 1), i))
    return rows


def test_asof_lookup_matches_brute_force_for_any_span(spark):
    rng = random.Random(11)
    rows = _random_log(rng, 300)
    events = [(k, i, at(ms)) for k, ms, side, i in rows if side == 1]
    table = [(k, i, at(ms), f"v{i}") for k, ms, side, i in rows if side == 0]
    ev = spark.createDataFrame(events, "k int, pos long, ts timestamp")
    tb = spark.createDataFrame(table, "k int, pos long, ts timestamp, v string")
    expected = {}
    for k, pos, ts in events:
        before = [(t_pos, v) for tk, t_pos, t_ts, v in table if tk == k and (t_ts, 0, t_pos) < (ts, 1, pos)]
        expected[pos] = max(before)[1] if before else None
    for width in (1, 60, 3600, 86400):
        out = asof_lookup(
            ev, tb, ["k"], ["k"], [F.col("ts"), F.lit(1), F.col("pos")], [F.col("ts"), F.lit(0), F.col("pos")],
            F.struct("v"), F.col("ts"), F.col("ts"), out="hit", bucket_seconds=width,
        )
        got = {r.pos: (r.hit.v if r.hit else None) for r in out.collect()}
        assert got == expected, width


def test_global_clock_matches_brute_force_for_any_span(spark):
    rng = random.Random(5)
    data, clock = [], 0
    for i in range(200):
        clock += rng.randint(0, 120_000)
        late = rng.choice([0, 0, 0, rng.randint(0, 1_800_000)])
        data.append((rng.randint(0, 2), i, at(max(0, clock - late)), at(clock)))
    df = spark.createDataFrame(data, "partition_id int, log_offset long, event_ts timestamp, ingest_ts timestamp")
    expected, st = {}, None
    for p, off, ev, ing in sorted(data, key=lambda r: (r[3], r[0], r[1])):
        end = ev.replace(minute=ev.minute - ev.minute % 10, second=0, microsecond=0)
        expected[off] = st is not None and (end.timestamp() + 600) <= st.timestamp()
        st = ev if st is None else max(st, ev)
    for width in (1, 10, 3600):
        out = global_clock_late(df, "event_ts", 600, 0, bucket_seconds=width)
        assert {r.log_offset: r.is_late for r in out.collect()} == expected, width


def test_value_before_matches_brute_force_for_any_span(spark):
    rng = random.Random(3)
    rows = [(None if k == 6 else k, i, None if i % 40 == 7 else at(ms), f"v{i}" if side else None) for k, ms, side, i in _random_log(rng, 300)]
    df = spark.createDataFrame(rows, "k int, pos long, ts timestamp, v string")
    expected, latest = {}, {}
    for k, pos, ts, v in sorted(rows, key=lambda r: (r[2] is not None, r[2] or at(0), r[1])):  # rows without a time come first
        if v is not None:
            expected[pos] = latest.get(k)
            latest[k] = v
    for width in (1, 3600, 86400, 10**7):
        out = prefix_scan(df, ["k"], ["ts", "pos"], time_bucket("ts", width), F.col("v"), "last", "old", inclusive=False, drop_null=True)
        assert out.columns == [*df.columns, "old"]
        assert {r.pos: r.old for r in out.collect()} == expected, width
