"""Best-fit packing of token pieces into sequences of a fixed length.

The plan is made by minimum bin slack. For each sequence a bitset
subset-sum program over the lengths still available finds the fullest
combination, which is then taken out. Pieces of one length are alike, so the
program works on counts per length and takes a combination as often as the
counts allow. Its work and the plan's size depend on the sequence length, not on
the number of documents; Spark counts the pieces and deals them their places.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.llm.bpe import encode, encoding, read_vocabulary, tokenizer_file
from logweave.llm.staging import written

SEQUENCE_TOKENS = 2048
SEPARATOR_ID = 0
GROUPS_PER_LENGTH = 1 << 10  # pieces of one length are numbered in so many independent groups

_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(docs: DataFrame, vocabulary_path: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Encode documents, end each with the separator, and cut those longer than ``size``.

    Only the first piece of a cut document may be shorter than ``size``. A null
    or empty text is the separator alone.
    """
    vocabulary = read_vocabulary(docs.sparkSession, vocabulary_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoding(vocabulary)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = np.append(encode(coder, text.as_py() or ""), np.uint32(SEPARATOR_ID)).astype("<u4")
                cuts = [0, *range(len(ids) % size or size, len(ids) + 1, size)]
                rows += [(doc_id, k, a, b - a, zlib.crc32(ids[a:b])) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.record_batch([pa.array(x, kind) for x, kind in zip(zip(*rows) if rows else [[]] * 5, kinds)],
                                  ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInArrow(run, _PIECES)


def fullest(counts: dict[int, int], size: int) -> dict[int, int]:
    """The combination of available lengths with the largest sum up to ``size``, longest piece included.

    Bit ``s`` of ``reached`` tells that some combination sums to ``s``.
    """
    longest = max(counts)
    room = size - longest
    within = (1 << (room + 1)) - 1
    reached, steps = 1, []
    for length in sorted(counts, reverse=True):
        for _ in range(min(counts[length] - (length == longest), room // length)):
            more = (reached | reached << length) & within
            if more == reached:
                break
            steps.append((length, reached))
            reached = more
        if reached >> room:
            break
    total = reached.bit_length() - 1
    taken = {longest: 1}
    for length, before in reversed(steps):
        if not before >> total & 1:  # this sum needs the length
            taken[length] = taken.get(length, 0) + 1
            total -= length
    return taken


def packing_plan(counts: dict[int, int], size: int = SEQUENCE_TOKENS) -> list[tuple[int, int, int, int, int, int]]:
    """Places for all pieces, as ranges of each length's running number.

    Each entry is (length, first number, last number, first sequence, pieces of
    this length per sequence, offset of the first of them).
    """
    left = {length: n for length, n in counts.items() if n}
    given = dict.fromkeys(left, 0)
    plan, sequence = [], 0
    while left:
        taken = fullest(left, size)
        times = min(left[length] // n for length, n in taken.items())
        offset = 0
        for length, n in taken.items():
            plan.append((length, given[length], given[length] + n * times - 1, sequence, n, offset))
            given[length] += n * times
            offset += n * length
            left[length] -= n * times
            if not left[length]:
                del left[length]
        sequence += times
    return plan


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with ``doc_id``, ``piece`` and ``length`` (1 to ``size``).

    Sequences are filled without gaps from offset 0. ``pieces`` is read three
    times and should be a stored table. An empty table stays empty.
    """
    spark = pieces.sparkSession
    pieces = pieces.drop("sequence_id", "offset").withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(GROUPS_PER_LENGTH)))
    groups = pieces.groupBy("length", "_group").count()
    earlier = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    groups = groups.select("length", "_group", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before"))
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}  # at most `size` rows
    plan = spark.createDataFrame(
        packing_plan(counts, size),
        "length long, _first long, _last long, _sequence long, _each long, _offset long",
    )
    numbered = pieces.join(groups, ["length", "_group"]).withColumn(
        "_number",
        F.col("_before") + F.row_number().over(Window.partitionBy("length", "_group").orderBy("doc_id", "piece")) - 1,
    )
    within = F.col("_number") - F.col("_first")
    return (
        numbered.join(F.broadcast(plan), (numbered["length"] == plan["length"]) & F.col("_number").between(F.col("_first"), F.col("_last")))
        .select(
            *(numbered[c] for c in pieces.columns if c != "_group"),
            (F.col("_sequence") + F.floor(within / F.col("_each"))).alias("sequence_id"),
            (F.col("_offset") + within % F.col("_each") * numbered["length"]).alias("offset"),
        )
    )


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's pieces with their places in sequences of 2048 tokens."""
    return pack_texts(spark.read.parquet(f"{root}/documents.parquet"))


def pack_texts(docs: DataFrame, vocabulary_path: str | None = None, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Encode, cut and pack documents; see ``token_pieces`` and ``pack``."""
    path = vocabulary_path or tokenizer_file("byte_bpe_50k.json")
    return pack(written(token_pieces(docs, path, size), "token_pieces"), size)


def pack_kept(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The given documents' pieces with their places in sequences of 2048 tokens."""
    return pack_texts(docs)
