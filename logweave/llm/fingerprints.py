"""Near copies by SimHash fingerprints, found with multi-index hashing.

A fingerprint has 64 bits; each is the majority vote of the hashes of a text's
word n-grams, so texts that share most n-grams differ in few bits.

The bits lie in four quarters. Leaving out the quarter in which two fingerprints
differ most leaves a segment of 48 bits in which fingerprints two bits apart differ in
one bit at most. So each fingerprint is stored under its four segments, looked up
under every value one flipped bit away from them, and compared in full with what it
meets. At most 2**16 fingerprints share a segment, however many near copies a text has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.components import connected_components
from logweave.llm.staging import written
from logweave.llm.text_arrays import LOWER, slices, words

SEED = 42
QUARTER = 16  # bits
MAX_DISTANCE = 2  # segments without one quarter and a ball of one bit find all pairs up to this distance
VOTED_AT_ONCE = 1 << 18  # hashes whose bits are unpacked together


def fingerprint(hashes: np.ndarray) -> int:
    """The bits set in more than half of the 64-bit hashes; 0 without any."""
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), VOTED_AT_ONCE):
        part = hashes[start:start + VOTED_AT_ONCE].astype("<u8")
        votes += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return sum(1 << int(bit) for bit in np.flatnonzero(2 * votes > len(hashes)))


def fingerprints(data: np.ndarray, bounds: np.ndarray, n: int) -> np.ndarray:
    """One fingerprint for each text, over its lower-cased ``n``-word runs; fewer words form one run."""
    data = LOWER[data]
    found = words(data, bounds)
    # Each word and one blank, so that every run of words is one slice.
    sizes = found.ends - found.starts + 1
    ends = np.cumsum(sizes)
    starts = ends - sizes
    text = np.full(int(ends[-1]) if len(ends) else 0, 0x20, np.uint8)
    inside = np.ones(len(text), bool)
    inside[ends - 1] = False
    covered = np.zeros(len(data) + 1, np.int8)
    covered[found.starts] += 1
    covered[found.ends] -= 1
    text[inside] = data[np.cumsum(covered[:-1], dtype=np.int8).view(bool)]
    text = text.tobytes()

    digest, out = xxhash.xxh64_intdigest, np.zeros(len(bounds) - 1, np.uint64)
    for i, (a, b) in enumerate(zip(found.first[:-1].tolist(), found.first[1:].tolist())):
        if a == b:
            continue
        first, last = starts[a:max(a + 1, b - n + 1)].tolist(), (ends[min(a + n, b) - 1:b] - 1).tolist()
        out[i] = fingerprint(np.fromiter((digest(text[x:y], SEED) for x, y in zip(first, last)), np.uint64, len(first)))
    return out


def text_fingerprints(docs: DataFrame, n: int = 5) -> DataFrame:
    """``doc_id`` and ``bits``, the fingerprint of each text as a long; texts without words have 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in slices(batches):
            yield pa.record_batch({"doc_id": rows.column("doc_id").cast(pa.int64()), "bits": fingerprints(data, bounds, n).view(np.int64)})

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, bits long")


def close_fingerprints(prints: DataFrame) -> DataFrame:
    """All pairs (``u``, ``v``) of different fingerprints at most two bits apart; a pair may come twice.

    ``prints`` has distinct longs ``bits``. Two differences in one quarter leave the
    segment without it equal. For two quarters, the first is left out and a bit of the
    second flipped. Only bits that are 0 are flipped: of a pair, one fingerprint has the 0.
    """
    ones = lambda low, high: ((1 << high) - 1) ^ ((1 << low) - 1)
    signed = lambda value: value - (1 << 64) if value >> 63 else value
    stored = F.array(*[
        F.struct(F.lit(q).alias("quarter"), F.col("bits").bitwiseAND(F.lit(signed(ones(0, 64) ^ ones(q * QUARTER, (q + 1) * QUARTER)))).alias("segment"))
        for q in range(4)
    ])
    table = prints.select(F.col("bits").alias("v"), F.explode(stored).alias("at")).select("v", "at.*")
    flips = F.filter(
        F.transform(F.sequence((F.col("quarter") + 1) * QUARTER, F.lit(63)), lambda bit: F.call_function("shiftleft", F.lit(1).cast("long"), bit)),
        lambda flip: F.col("v").bitwiseAND(flip) == 0,
    )
    ball = F.when(F.col("quarter") < 3, F.concat(F.array(F.lit(0).cast("long")), flips)).otherwise(F.array(F.lit(0).cast("long")))
    probes = table.select(F.col("v").alias("u"), "quarter", "segment", F.explode(ball).alias("flip"))
    probes = probes.select("u", "quarter", F.col("segment").bitwiseXOR(F.col("flip")).alias("segment"), (F.col("flip") == 0).alias("same"))
    # Of two fingerprints with equal segments, one lookup is enough.
    wanted = (F.bit_count(F.col("u").bitwiseXOR(F.col("v"))) <= MAX_DISTANCE) & (~F.col("same") | (F.col("u") < F.col("v")))
    return probes.join(table.hint("merge"), ["quarter", "segment"]).where(wanted).select("u", "v")


def near_copies(docs: DataFrame, n: int = 5) -> DataFrame:
    """Group documents whose fingerprints are linked: at most two bits apart, directly or through others.

    ``docs`` needs ``doc_id`` and ``text``; other columns are not read. Returns for every
    row its ``fingerprint`` (16 hexadecimal digits) and ``component_id``, the smallest
    ``doc_id`` of its group. Null, empty and blank texts have the fingerprint 0 and are linked like
    any other. A row without ``doc_id`` keeps none but gets the component of its fingerprint.
    """
    found = written(text_fingerprints(docs, n), "fingerprints")
    prints = written(found.groupBy("bits").agg(F.min("doc_id").alias("doc_id")), "distinct_fingerprints")
    component = connected_components(close_fingerprints(prints.select("bits")))
    # Tables of fingerprints grow with the documents, so none of them is sent through the driver.
    grouped = prints.join(component.withColumnRenamed("node", "bits").hint("merge"), "bits", "left").withColumn("component", F.coalesce("component", "bits"))
    smallest = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = grouped.join(smallest.hint("merge"), "component").select("bits", "component_id")
    return found.join(named.hint("merge"), "bits").select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints over 3-word runs and near-copy groups of all documents."""
    return near_copies(spark.read.parquet(f"{root}/documents.parquet"), n=3)
