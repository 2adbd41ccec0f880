"""Rules that change over time, against a plain replay of the changelog; messages and rules are made up."""

from __future__ import annotations

import datetime as dt
import os
import random
import re

import pytest
from pyspark.sql import functions as F

from logweave.operators.rule_table import rule_versions, whole_text_regex
from logweave.plans import messages
from logweave.sources.topics import load_table

START = dt.datetime(2026, 3, 2)
RULES = "rule_id long, pattern string, partition_id int, log_offset long, event_ts timestamp, ingest_ts timestamp"
MESSAGES = "topic string, msg_key string, message string, partition_id int, log_offset long, event_ts timestamp, ingest_ts timestamp"


def replayed(rules: list[tuple], message: str | None, arrived: dt.datetime) -> tuple[str, str | None]:
    """The key and pattern by the table as it stood on arrival."""
    table = {}
    for rule_id, pattern, *_, ingest in sorted(rules, key=lambda r: (r[5], r[2], r[3])):
        if ingest <= arrived:
            table[rule_id] = pattern
    for rule_id, pattern in sorted(table.items()):
        try:
            if pattern is not None and message is not None and re.fullmatch(pattern, message):
                return str(rule_id), pattern
        except re.error:
            continue
    return "this-is-no-key", None


def ruled(spark, tmp_path, rules, rows, name):
    out = f"{tmp_path}/{name}"
    messages.run_rule_table_keying(spark.createDataFrame(rows, MESSAGES), spark.createDataFrame(rules, RULES), out)
    return {r.log_offset: (r.new_key, r.pattern) for r in spark.read.schema(messages.RULED_SCHEMA).parquet(out).collect()}


def test_each_message_meets_the_rules_in_force_on_arrival(spark, tmp_path):
    pick = random.Random(2)
    patterns = ["a.*", "(?s)a.*", ".*b", "", "(a|ab)", "a(", "b)(a", "[xy]+", None, None]
    at = lambda: START + dt.timedelta(seconds=pick.randrange(40))
    rules = [(pick.choice([10, 9, 2, -3]), pick.choice(patterns), pick.randrange(2), k, START, at()) for k in range(60)]
    texts = ["ab", "a\nb", "", None, "b", "xyx", "ab\n", "c", " ab"]
    rows = [(messages.SOURCE_TOPIC, None, pick.choice(texts), 0, k, START, at() - dt.timedelta(seconds=2)) for k in range(400)]
    got = ruled(spark, tmp_path, rules, rows, "whole")
    assert got == {r[4]: replayed(rules, r[2], r[6]) for r in rows}

    # a rule change alters no key of a message that arrived before it
    cut = START + dt.timedelta(seconds=20)
    early = ruled(spark, tmp_path, [r for r in rules if r[5] <= cut], [r for r in rows if r[6] <= cut], "early")
    assert early == {k: got[k] for k in early} and len(early) > 100


def test_no_rules_and_too_many(spark, tmp_path, monkeypatch):
    rows = [(messages.SOURCE_TOPIC, None, "a", 0, 1, START, START)]
    assert ruled(spark, tmp_path, [], rows, "none") == {1: ("this-is-no-key", None)}
    monkeypatch.setattr("logweave.operators.rule_table.MAX_VERSIONS", 1)
    with pytest.raises(ValueError, match="more than 1"):
        rule_versions(spark.createDataFrame([(k, "a", 0, k, START, START) for k in range(2)], RULES))


@pytest.mark.parametrize("pattern,text,matches", [
    (r"\Qa.b", "a.b", True), (r"\Qa.b", "axb", False), ("(?x) a b # note", "ab", True), ("a|ab", "ab", True), ("a$", "a\n", False),
])
def test_whole_text_regex(spark, pattern, text, matches):
    found = F.col("t").rlike(whole_text_regex(spark, pattern))
    assert spark.createDataFrame([(text,)], "t string").select(found).first()[0] == matches


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_topic_as_a_replay_gives_it(spark, data_dir, tables):
    root = os.path.join(data_dir, tables)
    rules = [tuple(r) for r in load_table(spark, root, "rule_changes").select("rule_id", "pattern", "partition_id", "log_offset", "event_ts", "ingest_ts").collect()]
    expected = {
        (r.topic, r.partition_id, r.log_offset): (*replayed(rules, r.message, r.ingest_ts), r.message)
        for r in load_table(spark, root, "text_messages").where("message is null or not message rlike '[\\r\\u0085\\u2028\\u2029]'").collect()
    }
    got = {tuple(r[:3]): tuple(r[3:]) for r in messages.rule_table_keying(spark, root).collect()}
    assert {k: got[k] for k in expected} == expected and len(got) >= len(expected)
