"""Jobs without reference SQL, checked against exact values computed in DuckDB or Python.

Sketches are held to their stated error bounds; JSON jobs to exact round
trips; the retry replay to a sequential model of its rules.
"""

from __future__ import annotations

import bisect
import json
import math
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

import oracle
from fixtures import murmur2_model
from logweave.operators.sketches import heavy_hitters
from logweave.plans import cdc, flights, messages, payments, profiles, reference_sql


@pytest.fixture(scope="module")
def sf(data_dir):
    root = os.path.join(data_dir, "sf0.01")
    return root, oracle.duck(root)


def test_distinct_key_estimates_within_bounds(spark, sf):
    root, con = sf
    exact = {(t, d): (k, n) for t, d, k, n in con.execute(
        "SELECT topic, CAST(event_ts AS DATE), count(DISTINCT record_key), count(*) FROM cdc_changes GROUP BY ALL").fetchall()}
    got = {(r.topic, r.day): (r.est_keys, r.n_records) for r in profiles.approx_distinct_keys(spark, root).collect()}
    assert got.keys() == exact.keys()
    misses = 0
    for pair, (est, n) in got.items():
        d, n_exact = exact[pair]
        assert n == n_exact
        assert abs(est - d) <= 0.15 * d + 2, pair
        misses += abs(est - d) > 0.05 * d + 2
    assert misses <= 0.01 * len(got)


def test_lag_quantiles_are_lags_of_the_right_rank(spark, sf):
    root, con = sf
    lags = defaultdict(list)
    for topic, lag in con.execute(
        "SELECT topic, CAST(floor(epoch_us(ingest_ts - event_ts) / 1000) AS BIGINT) FROM "
        "(SELECT DISTINCT ON (topic, partition_id, log_offset) * FROM cdc_changes)").fetchall():
        lags[topic].append(lag)
    rows = profiles.approx_lag_quantiles(spark, root).collect()
    assert {r.topic for r in rows} == set(lags)
    for r in rows:
        values = sorted(lags[r.topic])
        n = len(values)
        assert r.n_records == n and r.max_lag_ms == values[-1]
        for q, v in ((0.5, r.p50_ms), (0.9, r.p90_ms), (0.99, r.p99_ms)):
            lo, hi = bisect.bisect_left(values, v) + 1, bisect.bisect_right(values, v)
            assert lo <= hi, (r.topic, q, v)  # an actual lag of the topic
            assert lo <= math.floor((q + 0.01) * n) + 1 and hi >= math.ceil((q - 0.01) * n) - 1, (r.topic, q)


def test_heavy_hitters_hold_every_hot_key_and_no_cold_one(spark, sf):
    root, con = sf
    total = con.execute("SELECT count(*) FROM cdc_changes").fetchone()[0]
    counts = dict(con.execute(
        "SELECT record_key, count(*) FROM cdc_changes WHERE record_key IS NOT NULL GROUP BY 1").fetchall())
    got = {r.record_key: r for r in profiles.heavy_hitter_keys(spark, root).collect()}
    assert {k for k, c in counts.items() if c >= 0.01 * total} <= set(got)
    for key, r in got.items():
        assert counts[key] >= 0.005 * total
        assert abs(r.est_count - counts[key]) <= 0.002 * total
        assert r.share == pytest.approx(r.est_count / total)


def test_flight_size_sample_is_a_tenth_of_positions(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    con = oracle.duck(root)
    exact = {(f, d.replace(tzinfo=None)): c for f, d, c in con.execute(
        "SELECT flight_id, flight_date, count(*) FROM (SELECT DISTINCT ON (partition_id, log_offset) * FROM passengers) "
        "WHERE flight_id IS NOT NULL AND flight_date IS NOT NULL GROUP BY 1, 2").fetchall()}
    rows = flights.approx_flight_sizes(spark, root).collect()
    big = [r for r in rows if exact[(r.flight_id, r.flight_date)] >= 400]
    for r in rows:
        assert r.est_records == 10 * r.n_sampled
        assert 0 < r.n_sampled <= exact[(r.flight_id, r.flight_date)]
    close = [r for r in big if abs(r.est_records - exact[(r.flight_id, r.flight_date)]) <= 0.3 * exact[(r.flight_id, r.flight_date)]]
    assert len(close) >= 0.95 * len(big)
    share = sum(r.n_sampled for r in rows) / sum(exact.values())
    assert 0.09 < share < 0.11


def test_parsed_payloads_match_json_read_by_duckdb(spark, sf):
    root, con = sf
    df = cdc.parse_cdc_json(spark, root).select(
        "topic", "partition_id", "log_offset", "is_tombstone", "op", "source_ts_ms", "n_fields",
        F.try_variant_get("payload", "$.__op", "string").alias("op_in_payload"),
    )
    got = oracle.spark_rows(df, ["topic", "partition_id", "log_offset", "is_tombstone", "op", "source_ts_ms", "n_fields"])
    sql = """
        WITH r AS (
            SELECT *, CASE WHEN json_valid(record_value) THEN json_type(record_value) = 'OBJECT' END AS is_object
            FROM (SELECT DISTINCT ON (topic, partition_id, log_offset) * FROM cdc_changes)
        )
        SELECT topic, partition_id, log_offset, record_value IS NULL AS is_tombstone,
               CASE WHEN is_object THEN json_extract_string(record_value, '$.__op') END AS op,
               CASE WHEN is_object THEN CAST(json_extract(record_value, '$.__source_ts_ms') AS BIGINT) END AS source_ts_ms,
               CASE WHEN is_object THEN CAST(len(json_keys(record_value)) AS INT) END AS n_fields
        FROM r
        WHERE record_value IS NULL OR coalesce(is_object, false)
    """
    expected = oracle.duck_rows(con, sql, ["topic", "partition_id", "log_offset", "is_tombstone", "op", "source_ts_ms", "n_fields"])
    assert got == expected, oracle.diff(got, expected)
    assert df.where(F.col("op").isNotNull() & (F.col("op") != F.col("op_in_payload"))).count() == 0


def test_long_ids_keep_every_digit_in_the_parsed_payload(spark, sf):
    root, _ = sf
    df = cdc.parse_cdc_json(spark, root).where(~F.col("is_tombstone"))
    ids = df.select(F.try_variant_get("payload", "$.AccountID", "string").alias("v")).where(F.col("v").isNotNull())
    assert ids.where(F.length("v") == 19).count() > 0
    assert ids.where(F.col("v").rlike(r"[eE.]")).count() == 0


def test_published_json_parses_back_to_the_record(spark, sf):
    root, con = sf
    source = {(p, o): (c, ow, cd, tk) for p, o, c, ow, cd, tk in con.execute(
        "SELECT DISTINCT partition_id, log_offset, card_id, owner, code, token FROM credit_cards").fetchall()}
    rows = payments.publish_json(spark, root).collect()
    assert len(rows) == len(source)
    for r in rows:
        doc = json.loads(r.json_value)
        assert set(doc) == {"card_id", "owner", "code", "token"}
        assert (doc["card_id"], doc["owner"], doc["code"], doc["token"]) == source[(r.partition_id, r.log_offset)]
        assert r.key_text == str(doc["card_id"])


def test_placement_counts_and_partitions(spark, sf):
    root, con = sf
    counts = dict(con.execute(f"SELECT new_key, count(*) FROM ({reference_sql('rule_keyed_messages')}) GROUP BY 1").fetchall())
    got = {r.new_key: (r.target_partition, r.n_messages) for r in messages.partition_placement(spark, root).collect()}
    assert got == {k: ((murmur2_model(k.encode()) & 0x7FFFFFFF) % 3, n) for k, n in counts.items()}
    assert got["this-is-no-key"][0] == 2


def test_skew_report_ranks_exact_counts(spark, sf):
    root, con = sf
    total = con.execute("SELECT count(*) FROM (SELECT DISTINCT topic, partition_id, log_offset FROM cdc_changes)").fetchone()[0]
    top = con.execute(
        "SELECT record_key, count(*) AS n FROM (SELECT DISTINCT ON (topic, partition_id, log_offset) * FROM cdc_changes) "
        "WHERE record_key IS NOT NULL GROUP BY 1 ORDER BY n DESC, record_key LIMIT 10").fetchall()
    rows = profiles.key_skew_report(spark, root).orderBy("rank").collect()
    assert [(r.rank, r.record_key, r.n_records) for r in rows] == [(i + 1, k, n) for i, (k, n) in enumerate(top)]
    for r in rows:
        assert r.share == pytest.approx(r.n_records / total)
        assert r.target_partition == (murmur2_model(r.record_key.encode()) & 0x7FFFFFFF) % 3


def test_heavy_hitters_of_a_large_table_and_of_an_empty_one(spark):
    """Exactly one percent is enough, one row less is not; most other keys occur once."""
    rows = spark.range(300_000).select(
        F.when(F.col("id") < 3000, "just").when(F.col("id") < 5999, "below").when(F.col("id") < 100_000, "hot")
        .when(F.col("id") < 110_000, None).otherwise(F.col("id").cast("string")).alias("k")
    )
    assert {r.k: r.est_count for r in heavy_hitters(rows, "k", 0.01).collect()} == {"just": 3000, "hot": 94_001}
    assert heavy_hitters(rows.limit(0), "k", 0.01).count() == 0
