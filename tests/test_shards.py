"""Laws of shard plans and backfills, and log order of written topics."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from logweave.plans import cdc, shards
from logweave.sources.sinks import write_in_log_order
from logweave.sources.topics import load_table


def test_ranks_over_ranges_equal_a_global_rank(spark, tmp_path):
    pick = random.Random(1)
    rows = [(pick.choice("ab"), pick.choice([7, *range(-50, 50), -(1 << 63), (1 << 63) - 1])) for _ in range(3000)] + [("a", 7)] * 2000
    ids = spark.createDataFrame(rows, "t string, id long")
    got = {(r.t, r.id): (r.n_here, r.n_before) for r in shards.ranked_ids(ids, ["t"], f"{tmp_path}/counts").collect()}
    assert got == {(t, i): (rows.count((t, i)), sum(a == t and b < i for a, b in rows)) for t, i in set(rows)}


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_ranges_cover_every_integer_once(spark, data_dir, tables):
    plan = shards.shard_range_plan_job(spark, os.path.join(data_dir, tables)).orderBy("config_db", "config_schema", "config_table", "shard").collect()
    by_table = {}
    for r in plan:
        by_table.setdefault(tuple(r[:3]), []).append((r.min_id, r.max_id))
    assert by_table
    for ranges in by_table.values():
        assert ranges[0][0] == -(1 << 63) and ranges[-1][1] == (1 << 63) - 1
        assert all(b[0] == a[1] + 1 and a[0] <= a[1] for a, b in zip(ranges, ranges[1:]))


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_backfill_turns_the_held_copy_into_the_due_one(spark, data_dir, tables):
    root = os.path.join(data_dir, tables)
    changes, configs = load_table(spark, root, "cdc_changes"), load_table(spark, root, "filter_configs")
    order = lambda r: (r.ingest_ts, r.partition_id, r.log_offset, r.emit_pos)
    held = {}
    for r in sorted(shards_rows(cdc.shard_filter(changes, configs)), key=order):
        held[r.topic, r.record_key] = r.record_value
    held = {k: v for k, v in held.items() if v is not None}

    final = {(r.topic, r.partition_id, r.log_offset): r.status for r in cdc.shard_filter(changes, shards.final_configs(configs)).collect()}
    due, unknown = {}, set()
    records = cdc.data_records(changes).where("record_key is not null").withColumn("deleted", cdc.is_delete_payload(F.col("record_value")))
    for r in sorted(records.collect(), key=lambda r: (r.ingest_ts, r.partition_id, r.log_offset)):
        status = final.get((r.topic, r.partition_id, r.log_offset), "drop")
        due[r.topic, r.record_key] = r.record_value if status == "keep" and not r.deleted else None
        (unknown.add if status == "quarantine" else unknown.discard)((r.topic, r.record_key))
    due = {k: v for k, v in due.items() if v is not None}

    for r in shards.shard_backfill_job(spark, root).collect():
        assert (r.action == "remove") == (r.record_value is None) and (r.topic, r.record_key) not in unknown
        assert held.get((r.topic, r.record_key)) != r.record_value
        held[r.topic, r.record_key] = r.record_value
    known = lambda copy: {k: v for k, v in copy.items() if v is not None and k not in unknown}
    assert known(held) == known(due)


def shards_rows(emitted):
    return emitted.where("status = 'keep' and record_key is not null").collect()


def test_files_of_a_source_partition_do_not_overlap(spark, tmp_path):
    rows = [("a" if k % 3 else "b", k % 2, k, str(k)) for k in range(4000)]
    df = spark.createDataFrame(rows + rows[:50], "out_topic string, partition_id int, log_offset long, v string").repartition(5)
    with_small_tasks = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    for key, value in with_small_tasks.items():
        spark.conf.set(key, value)
    write_in_log_order(df, f"{tmp_path}/out", "out_topic", ["partition_id", "log_offset"], drop_copies=True)
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    back = spark.read.parquet(f"{tmp_path}/out").withColumn("file", F.input_file_name())
    assert back.count() == len(rows)
    files = back.groupBy("out_topic", "partition_id", "file").agg(F.min("log_offset").alias("low"), F.max("log_offset").alias("high"))
    files = files.orderBy("out_topic", "partition_id", "low").collect()
    assert len(files) > 4
    assert all(a.high < b.low for a, b in zip(files, files[1:]) if a[:2] == b[:2])


def test_filter_is_applied_before_copies_are_removed(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    emitted = cdc.shard_filter(load_table(spark, root, "cdc_changes"), load_table(spark, root, "filter_configs"))
    plan = emitted._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Aggregate") < plan.index("Join")  # the join with the config lies below, so it comes first
