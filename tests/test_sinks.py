"""Topic sinks: order of records and work done for it."""

from __future__ import annotations

from logweave.sources.sinks import in_topic_order


def test_records_without_copies_are_sorted_once(spark):
    keys = ["topic", "partition_id", "log_offset"]
    rows = spark.createDataFrame([("a", 0, 1, "x")], "topic string, partition_id int, log_offset long, record_value string")
    ordered = in_topic_order(rows.repartitionByRange(*keys).dropDuplicates(keys), ["topic"], keys)
    assert ordered._jdf.queryExecution().executedPlan().toString().count("Sort [") == 1
