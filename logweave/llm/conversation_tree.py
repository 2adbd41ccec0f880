"""Conversations as a tree of shared beginnings, built from whole sequences.

Equal conversations are first collapsed into one weighted sequence with the list of
conversations that end there. A sequence that begins another one is no leaf; an
anti-join removes those. Sums over subtrees then need no walk through the tree: each node is
counted by one leaf below it only, so it is a sum along the path to each leaf.

A beginning is named by two 64-bit hashes over its turns, so texts are shuffled once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.llm.staging import written

HEADS = 6  # conversations take up to so many turns, less one, from the first of their hundred
BLOCK = 100
LIST_SPAN = 1 << 16  # a piece of an end list covers so many ids, so its length is bounded
NODE = ["a", "b"]  # the two hashes that name a beginning


class Tree(NamedTuple):
    """``nodes``: one row per distinct beginning. ``ends``: per beginning the conversations that end there, in pieces."""

    nodes: DataFrame
    ends: DataFrame


def numbered_turns(turns: DataFrame) -> DataFrame:
    """The turns of each conversation numbered from 1 by ``turn``, null first; ties by role, then text. Null role and text are empty."""
    filled = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    return filled.withColumn("depth", F.row_number().over(order)).select("conv_id", "depth", "role", "text")


def share_heads(turns: DataFrame, ids: DataFrame) -> DataFrame:
    """Conversations that start with turns of the first one of their hundred, then go on with their own.

    ``h`` = crc32 of the decimal id modulo 6 turns come from there and replace as many of their own.
    ``turns`` has ``conv_id``, ``depth`` and content columns, ``ids`` each ``conv_id`` once.
    """
    content = [c for c in turns.columns if c not in ("conv_id", "depth")]
    h = F.crc32(F.col("conv_id").cast("string").cast("binary")) % HEADS
    first = F.col("conv_id") - F.col("conv_id") % BLOCK
    heads = turns.where((F.col("depth") < HEADS) & (F.col("conv_id") % BLOCK == 0)).withColumnRenamed("conv_id", "first_id")
    taken = ids.select("conv_id", first.alias("first_id"), h.alias("h")).join(heads, "first_id").where(F.col("depth") <= F.col("h"))
    own = turns.where(F.col("depth") > h).withColumn("depth", F.col("depth") + HEADS)
    every = taken.select("conv_id", "depth", *content).unionByName(own.select("conv_id", "depth", *content))
    return every.withColumn("depth", F.row_number().over(Window.partitionBy("conv_id").orderBy("depth")))


def prefix_tree(turns: DataFrame, ids: DataFrame) -> Tree:
    """The tree of all beginnings of the conversations in ``turns``.

    ``turns`` has ``conv_id``, ``depth`` from 1 without gaps, the turn's hashes ``t1`` and ``t2``, and its
    length ``chars``. ``ids`` has every ``conv_id`` once, so those without turns count as well.

    ``nodes`` has the name ``a``, ``b`` of each beginning, its ``conv_id`` (the smallest conversation that
    starts so, whose turn at ``depth`` is the node's last), ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` and
    ``saved_tokens``: characters that need no second reading if equal beginnings are read once.
    ``ends`` has ``a``, ``b``, ``span`` and the sorted ids ``conv_ids`` of that span.
    """
    along = Window.partitionBy("conv_id").orderBy("depth")
    named = turns.select(
        "conv_id", "depth", "chars",
        F.bit_xor(F.xxhash64("t1", "depth", "t2")).over(along).alias("a"), F.bit_xor(F.xxhash64("t2", "t1", "depth")).over(along).alias("b"),
    )
    paths = written(named, "conversation_paths")

    # Whole sequences: equal conversations become one, led by the smallest, with a weight.
    last = paths.groupBy("conv_id").agg(F.max_by(F.struct("a", "b", "depth"), "depth").alias("end")).select("conv_id", "end.*")
    none = F.lit(0).cast("long")
    whole = written(ids.join(last, "conv_id", "left").select("conv_id", F.coalesce("a", none).alias("a"), F.coalesce("b", none).alias("b"), F.coalesce("depth", F.lit(0)).alias("depth")), "whole_conversations")
    ends = whole.groupBy(*NODE, F.floor(F.col("conv_id") / LIST_SPAN).alias("span")).agg(F.sort_array(F.collect_list("conv_id")).alias("conv_ids"))
    sequences = written(whole.groupBy(*NODE).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("weight"), F.first("depth").alias("length")), "sequences")
    steps = paths.join(sequences.select("conv_id", "weight", "length"), "conv_id")
    longer = steps.where(F.col("depth") < F.col("length")).select(*NODE).distinct()
    leaves = written(sequences.where("length > 0").join(longer, NODE, "left_anti").select("conv_id"), "leaf_sequences")

    # Weighted beginnings; each belongs to the smallest leaf below it, at the lower end of that leaf's path.
    steps = written(steps.join(leaves.withColumn("leaf", F.col("conv_id")), "conv_id", "left"), "sequence_steps")
    beginnings = written(steps.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.sum("weight").alias("n_convs"),
        F.count("leaf").alias("n_leaves"), F.min("leaf").alias("leaf"), ((F.sum("weight") - 1) * F.first("chars")).alias("saved"),
    ), "beginnings")
    below = Window.partitionBy("leaf").orderBy(F.desc("depth"))
    owned = beginnings.select("leaf", "depth", "saved")
    sums = steps.where("leaf is not null").select("leaf", "depth", *NODE).join(owned, ["leaf", "depth"], "left")
    sums = sums.withColumn("saved", F.sum(F.coalesce("saved", none)).over(below)).groupBy(*NODE).agg(F.sum("saved").alias("saved_tokens"))

    # The parent of a node is the step before it on the path of its own conversation.
    before = steps.select("conv_id", (F.col("depth") + 1).alias("depth"), F.col("a").alias("parent_a"), F.col("b").alias("parent_b"))
    nodes = written(beginnings.drop("leaf", "saved").join(before, ["conv_id", "depth"], "left").join(sums, NODE), "tree_nodes")
    children = nodes.where("depth > 1").groupBy(F.col("parent_a").alias("a"), F.col("parent_b").alias("b")).agg(F.count("*").alias("n_children"))
    parents = nodes.join(children, NODE).select(F.col("a").alias("parent_a"), F.col("b").alias("parent_b"), F.col("conv_id").alias("parent_conv_id"))
    top = ids.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
    top_sums = nodes.where("depth = 1").agg(F.count("*").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
    lowest = F.lit(None).cast("long")
    root = top.join(top_sums, F.lit(True)).select(
        none.alias("a"), none.alias("b"), "conv_id", F.lit(0).alias("depth"), lowest.alias("parent_conv_id"), "n_convs", "n_children",
        F.coalesce("n_leaves", F.lit(1).cast("long")).alias("n_leaves"), F.coalesce("saved_tokens", none).alias("saved_tokens"),
    )
    inner = nodes.join(children, NODE, "left").join(parents, ["parent_a", "parent_b"], "left")
    smallest = ids.select(F.min("conv_id")).scalar()  # the root's conversation, the parent of every first turn
    inner = inner.select(
        *NODE, "conv_id", "depth", F.when(F.col("depth") == 1, smallest).otherwise(F.col("parent_conv_id")).alias("parent_conv_id"),
        "n_convs", F.coalesce("n_children", none).alias("n_children"), "n_leaves", "saved_tokens",
    )
    return Tree(inner.unionByName(root), ends)


def end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined sorted ids of each end list, read piece by piece."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, state = None, None
        row = lambda: pa.record_batch({"a": pa.array([name[0]], pa.int64()), "b": pa.array([name[1]], pa.int64()), "ends_sha256": [state.hexdigest()]})
        for batch in batches:
            for a, b, text in zip(*(batch.column(c).to_pylist() for c in ("a", "b", "ids"))):
                if (a, b) == name:
                    state.update(b",")
                else:
                    if name:
                        yield row()
                    name, state = (a, b), hashlib.sha256()
                state.update(text.encode())
        if name:
            yield row()

    pieces = ends.select(*NODE, "span", F.array_join(F.col("conv_ids").cast("array<string>"), ",").alias("ids"))
    return pieces.repartition(*NODE).sortWithinPartitions(*NODE, "span").select(*NODE, "ids").mapInArrow(digest, "a long, b long, ends_sha256 string")


def conversation_tree(turns: DataFrame) -> Tree:
    """The tree of conversations after their heads have been shared within each hundred.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns are not read. Turns without
    ``conv_id`` belong to no conversation and are left out. Repeated turns count each. An empty table has no nodes.
    """
    rows = turns.where("conv_id is not null")
    hashed = numbered_turns(rows).select(
        "conv_id", "depth", F.xxhash64(F.lit(1), "role", "text").alias("t1"), F.xxhash64(F.lit(2), "text", "role").alias("t2"),
        F.length("text").cast("long").alias("chars"),
    )
    hashed = written(hashed, "hashed_turns")
    ids = hashed.select("conv_id").distinct()
    return prefix_tree(share_heads(hashed, ids), ids)


def conversation_prefixes(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct beginning of the conversations, with its counts and a digest of those that end there."""
    tree = conversation_tree(spark.read.parquet(f"{root}/conversations.parquet"))
    nodes = tree.nodes.join(end_digests(tree.ends), NODE, "left")
    longs = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    return nodes.select(*[F.col(c).cast("long").alias(c) for c in longs], F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
