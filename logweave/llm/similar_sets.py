"""Similarity join of documents by the Jaccard measure of their word n-grams (PartEnum signatures).

Two sets that are similar enough differ in few n-grams. The n-grams' hash range is
cut into groups of cells, with so many groups that at least one of them holds at most one
difference. All cells but one of that group then agree, so every such choice of
cells is a signature, and similar sets share at least one. Sets are compared only within bands
of nearly equal size, which bounds the number of differences.

Sets that share a signature are checked exactly, group by group. A group yields
only the links that connect it, never all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.llm.components import connected_components
from logweave.llm.staging import written
from logweave.llm.text_arrays import LOWER, RangeHasher, mix, runs, slices, words

FEW_DIFFERENCES = 12  # up to so many, signatures choose two cells of three; beyond, one of two
GROUP_SIZE = 4000  # sets compared in one task; larger groups are cut into parts
GROUP_SHINGLES = 2_000_000  # n-grams of these sets together; long texts make more parts


class Layout(NamedTuple):
    """How sets of one pair of size bands are cut: cell borders in the hash range, and cells per signature."""

    borders: np.ndarray
    chosen: np.ndarray
    group: np.ndarray
    salt: np.ndarray
    spare: int  # groups beyond those needed, so that empty cells need no signature


@lru_cache(maxsize=8)
def band_ends(percent: int) -> np.ndarray:
    """Largest sizes of the bands; similar sets lie in one band or two neighbouring ones."""
    ends = [1]
    while ends[-1] < 1 << 40:
        ends.append((ends[-1] + 1) * 100 // percent)
    return np.array(ends)


@lru_cache(maxsize=4096)
def layout(band: int, percent: int) -> Layout | None:
    """The layout for sets of ``band`` and the one below; None if only equal sets are similar."""
    ends = band_ends(percent)
    differences = int((100 - percent) * (ends[band - 1] + ends[band]) // (100 + percent))
    if not differences:
        return None
    cells = 3 if differences <= FEW_DIFFERENCES else 2
    needed = differences // 2 + 1
    smallest = int(ends[band - 2]) + 1 if band > 1 else 1
    empty = needed * cells * np.exp(-smallest * (cells - 1) / (needed * cells))
    spare = int(empty + 3 * np.sqrt(empty)) if differences > FEW_DIFFERENCES else 0
    groups = needed + spare
    choices = list(combinations(range(cells), cells - 1))
    chosen = np.array([[g * cells + c for c in choice] for g in range(groups) for choice in choices])
    borders = np.array([k * 2**64 // (groups * cells) for k in range(1, groups * cells)], np.uint64)
    salt = mix(np.arange(len(chosen), dtype=np.uint64) + np.uint64(band << 32))
    return Layout(borders, chosen, np.repeat(np.arange(groups), len(choices)), salt, spare)


def signatures(features: np.ndarray, percent: int) -> np.ndarray:
    """Signatures of one set of sorted distinct 64-bit hashes."""
    found = []
    band = int(np.searchsorted(band_ends(percent), len(features)))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(features))])
    for upper in (band, band + 1):
        plan = layout(upper, percent) if upper else None
        if plan is None:
            continue
        edges = np.concatenate([[0], np.searchsorted(features, plan.borders), [len(features)]])
        cell, filled = sums[edges[1:]] - sums[edges[:-1]], np.diff(edges)
        value = mix(cell[plan.chosen].sum(1, dtype=np.uint64) + plan.salt)
        empty = filled[plan.chosen].sum(1) == 0
        if empty.any() and len(np.unique(plan.group[empty])) <= plan.spare:
            value = value[~empty]  # some other group still agrees with every similar set
        found.append(value)
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def ngram_sets(data: np.ndarray, bounds: np.ndarray, n: int) -> list[np.ndarray]:
    """The distinct n-gram hashes of every text, sorted; a shorter text's words form one n-gram."""
    data = LOWER[data]
    found = words(data, bounds)
    hashes, cuts = runs(RangeHasher(data)(found.starts, found.ends), found.first, n)
    return [np.unique(hashes[a:b]) for a, b in zip(cuts[:-1], cuts[1:])]


def _keys(sets: list[np.ndarray]) -> np.ndarray:
    """One hash per set; equal sets have equal ones."""
    return mix(np.array([mix(x).sum(dtype=np.uint64) + np.uint64(len(x)) for x in sets], np.uint64)).view(np.int64)


def set_keys(docs: DataFrame, n: int) -> DataFrame:
    """``doc_id``, the size of its n-gram set and the set's key, null for an empty set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in slices(batches):
            sets = ngram_sets(data, bounds, n)
            sizes = np.array([len(x) for x in sets], np.int64)
            yield pa.record_batch({"doc_id": rows.column("doc_id").cast(pa.int64()), "n_shingles": sizes, "set_key": pa.array(_keys(sets), mask=sizes == 0)})

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_shingles long, set_key long")


def set_signatures(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """``signature`` and ``set_key``; equal sets met in one task are listed once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met: set[int] = set()
        for _, data, bounds in slices(batches):
            sets = ngram_sets(data, bounds, n)
            new = []
            for key, features in zip(_keys(sets).tolist(), sets):
                if len(features) and key not in met:
                    met.add(key)
                    new.append((key, signatures(features, percent)))
            if new:
                yield pa.record_batch({
                    "signature": np.concatenate([x for _, x in new]).view(np.int64),
                    "set_key": np.repeat([key for key, _ in new], [len(x) for _, x in new]),
                })

    return docs.select("text").mapInArrow(run, "signature long, set_key long")


def links_within(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect all similar sets of a group, directly or through others.

    One set is compared with all the others, then each set that is not yet
    connected with it. So of two sets left apart at least one was compared with
    every other, and a large group of copies costs little more than one comparison each.
    """
    sizes = np.array([len(x) for x in sets])
    _, feature = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(feature, kind="stable")
    holders = np.repeat(np.arange(len(sets)), sizes)[order]
    bounds = np.concatenate([[0], np.cumsum(np.bincount(feature))])
    first = np.concatenate([[0], np.cumsum(sizes)])
    links, label = [], np.arange(len(sets))
    for x in range(len(sets)):
        if x and label[x] == label[0]:
            continue
        mine = feature[first[x]:first[x + 1]]
        counts = bounds[mine + 1] - bounds[mine]
        at = np.arange(counts.sum()) + np.repeat(bounds[mine] - np.cumsum(counts) + counts, counts)
        both = np.bincount(holders[at], minlength=len(sets))
        for y in np.flatnonzero(100 * both >= percent * (sizes + sizes[x] - both)):
            if label[y] != label[x]:
                links.append((x, int(y)))
                label[label == label[y]] = label[x]
    return links


def group_links(groups: DataFrame, texts: DataFrame, n: int, percent: int) -> DataFrame:
    """Links (``u``, ``v``) within each group of ``set_key``; a group is a ``leader`` and a pair of parts."""

    def link(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        sets = [x for _, data, bounds in slices(group.to_batches()) for x in ngram_sets(data, bounds, n)]
        keys = group["set_key"].to_numpy()
        found = np.array(links_within(sets, percent), np.int64).reshape(-1, 2)
        return pa.table({"u": keys[found[:, 0]], "v": keys[found[:, 1]]})

    return groups.join(texts, "set_key").groupBy("leader", "part", "other").applyInArrow(link, "u long, v long")


def dealt_to_parts(members: DataFrame, sizes: DataFrame) -> DataFrame:
    """``members`` (``set_key``, ``leader``) with the ``part`` of each and the number of ``parts`` of its group.

    ``sizes`` has the ``n_shingles`` of each ``set_key``. Parts are bounded by their sets and by the n-grams of these.
    """
    enough = F.greatest(F.count("*") / GROUP_SIZE, F.sum("n_shingles") / GROUP_SHINGLES)
    parts = members.join(sizes, "set_key").groupBy("leader").agg(F.ceil(enough).alias("parts"))
    return members.join(parts, "leader").withColumn("part", F.pmod(F.xxhash64("set_key"), "parts"))


def similar_documents(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Group documents by links between those whose n-gram sets overlap by ``percent`` or more.

    Returns for every row of ``docs`` (``doc_id``, ``text``) its ``n_shingles`` and
    ``component_id``, the smallest ``doc_id`` it is linked with, directly or through
    others. Null, empty and blank texts have an empty set and are linked with nothing.
    """
    keys = written(set_keys(docs, n), "set_keys")
    # Sets that share a signature belong to the group of its smallest set key.
    found = set_signatures(docs, n, percent)
    found = found.select("set_key", F.min("set_key").over(Window.partitionBy("signature")).alias("leader"))
    members = written(found.where("leader <> set_key").distinct(), "group_members")
    every = members.select("set_key").unionAll(members.select("leader")).distinct()
    holders = keys.join(every, "set_key").groupBy("set_key").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"))
    texts = written(docs.select("doc_id", "text").join(holders, "doc_id").select("set_key", "n_shingles", "text"), "similar_texts")

    # The leader joins every part of its group, which connects the parts.
    dealt = dealt_to_parts(members, texts.select("set_key", "n_shingles")).withColumn("other", F.col("part"))
    texts = texts.select("set_key", "text")
    leaders = dealt.select("leader", "part", "other").distinct().withColumn("set_key", F.col("leader"))
    groups = dealt.select("leader", "part", "other", "set_key").unionByName(leaders)
    links = written(group_links(groups, texts, n, percent), "similar_pairs")
    component = connected_components(links)

    large = dealt.where("parts > 1")
    if not large.isEmpty():
        # Parts of a large group meet in pairs only where its members are still apart.
        placed = large.join(component.withColumnRenamed("node", "set_key"), "set_key", "left").withColumn("component", F.coalesce("component", "set_key"))
        apart = placed.groupBy("leader").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("leader")
        across = placed.join(apart, "leader").withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).where("with <> part")
        pairs = across.select("leader", F.least("part", "with").alias("part"), F.greatest("part", "with").alias("other"), "set_key")
        component = connected_components(links.unionAll(written(group_links(pairs, texts, n, percent), "similar_pairs")))

    joined = keys.join(component.withColumnRenamed("node", "set_key"), "set_key", "left")
    grouped = joined.withColumn("component", F.coalesce("component", "set_key"))
    smallest = grouped.where("set_key is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return grouped.join(smallest, "component", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def ngram_components(spark: SparkSession, root: str) -> DataFrame:
    """Documents grouped by an overlap of 90 percent or more of their 3-word n-grams."""
    return similar_documents(spark.read.parquet(f"{root}/documents.parquet"), n=3, percent=90)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near copies (five words, 80 percent), with all its columns: the smallest ``doc_id``."""
    dropped = similar_documents(docs).where("component_id <> doc_id").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
