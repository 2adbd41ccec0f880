"""The tree of conversation beginnings against a plain dictionary of prefixes; all turns are made up."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict
from hashlib import sha256

from pyspark.sql import functions as F

from logweave.llm.conversation_tree import conversation_prefixes, conversation_tree


def plain_tree(rows: list[tuple]) -> set[tuple]:
    own = defaultdict(list)
    for c, turn, role, text in rows:
        if c is not None:
            own[c].append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(turns)] for c, turns in own.items()}
    whole = {}
    for c, turns in own.items():
        h = zlib.crc32(str(c).encode()) % 6
        whole[c] = tuple(own.get(c - c % 100, [])[:h] + turns[h:])
    members = defaultdict(list)
    for c, turns in whole.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def subtree(node):
        saved = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        below = [subtree(x) for x in children[node]]
        return sum(x[0] for x in below) or 1, saved + sum(x[1] for x in below)

    return {
        (
            min(m), len(node), min(members[node[:-1]]) if node else None, len(m), len(children[node]), *subtree(node),
            sha256(",".join(str(c) for c in sorted(m) if len(whole[c]) == len(node)).encode()).hexdigest(),
        )
        for node, m in members.items()
    }


def made_up_turns() -> list[tuple]:
    pick = random.Random(5)
    said = ["yes", "no", "", None, "a longer answer \N{SMILING FACE WITH OPEN MOUTH}", "x" * 50_000]
    rows = []
    for c in [*range(0, 60), *range(101, 140), 200, 200 + 70_000, 270_001]:
        for turn in range(pick.choice([1, 2, 3, 5, 8, 9])):
            rows.append((c, turn if pick.random() < 0.95 else None, pick.choice(["user", "assistant", None]), pick.choice(said[:3] if c % 3 else said)))
    return rows + rows[5:12] + [(None, 1, "user", "of no conversation")]


def test_tree_equals_a_dictionary_of_prefixes(spark, tmp_path):
    rows = made_up_turns()
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("depth", F.lit("clashes")).repartition(3)
    turns.write.parquet(f"{tmp_path}/conversations.parquet")
    got = [tuple(r) for r in conversation_prefixes(spark, str(tmp_path)).collect()]
    expected = plain_tree(rows)
    assert len(got) == len(set(got)) and set(got) == expected


def test_conversations_without_turns_and_an_empty_table(spark, tmp_path):
    schema = "conv_id long, turn long, role string, text string"
    assert conversation_tree(spark.createDataFrame([], schema)).nodes.count() == 0
    # 104 takes its first turns from 100, which is absent, so none are left
    rows = [(104, 0, "user", "hello")]
    assert zlib.crc32(b"104") % 6 > 0
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/conversations.parquet")
    assert {tuple(r) for r in conversation_prefixes(spark, str(tmp_path)).collect()} == plain_tree(rows)
