"""Continuous jobs stopped midway and restarted from their checkpoints equal their batch jobs."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

import oracle
from logweave.plans import  payments
from logweave.streaming.seen import SeenOffsets

PARTS = 3


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


def _cuts(spark, path):
    """Append times that split a table into PARTS pieces of about equal size."""
    qs = [i / PARTS for i in range(1, PARTS)]
    us = spark.read.parquet(path).select(F.unix_micros("ingest_ts").alias("t")).approxQuantile("t", qs, 0.0)
    return [int(u) for u in us]


def _piece(df, lo, hi):
    if lo is not None:
        df = df.where(F.col("_t") >= lo)
    if hi is not None:
        df = df.where(F.col("_t") < hi)
    return df.drop("_t")


def _same(stream_df, batch_df):
    cols = stream_df.columns
    a, b = oracle.spark_rows(stream_df, cols), oracle.spark_rows(batch_df, cols)
    assert a == b, oracle.diff(a, b)
    return sum(a.values())


def test_seen_offsets_keep_late_records_and_drop_copies(spark, tmp_path):
    pick = random.Random(6)
    seen, known = SeenOffsets(str(tmp_path / "seen"), chunk=50), set()
    batches = [[("a" if pick.random() < 0.7 else "b", pick.randrange(2), pick.randrange(400)) for _ in range(150)] for _ in range(4)]
    rows = lambda df: sorted(tuple(r) for r in df.collect())
    for batch_id, batch in enumerate(batches):
        frame = spark.createDataFrame(batch, "topic string, partition_id int, log_offset long")
        expected = sorted(set(batch) - known)
        assert rows(seen.first_deliveries(frame, batch_id)) == expected
        assert rows(seen.first_deliveries(frame, batch_id)) == expected  # the same batch again, after a restart
        known |= set(batch)
    again = batches[0] * 2 + [("d", 0, 1), ("d", 0, 1)]
    assert rows(seen.unseen(spark.createDataFrame(again, "topic string, partition_id int, log_offset long"), 7)) == [("d", 0, 1)] * 2
    whole = [("c", 0, k) for k in range(1000)]
    seen.first_deliveries(spark.createDataFrame(whole, "topic string, partition_id int, log_offset long"), 9).count()
    assert spark.read.parquet(seen.path).where("topic = 'c' and size(ranges) = 1").count() == 1000 // 50


def _calls_python_by_key(query):
    return "TransformWithState" in query._jsq.explainInternal(False)
