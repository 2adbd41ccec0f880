"""Token sequences written to disk in the order a training run reads them.

A keyed Feistel permutation with cycle-walking maps the running number of every
sequence to its place in a random order, without a sort by random keys and
without a table of places. Ranges of places go to shards, one task each. A
shard holds sequences of one size in bytes, so the sequence of any slot is found by
multiplication, and a run can stop and go on at any slot with sequential reads.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.llm.bpe import encode, encoding, read_vocabulary, tokenizer_file
from logweave.llm.staging import written
from logweave.llm.text_arrays import mix
from logweave.session import run_dir

SEQUENCE_TOKENS = 2048
SEPARATOR_ID = 0
MAX_TASKS = 1_000_000
PART_BITS = 24  # a task numbers up to 2**24 sequences, 34 billion tokens
ROUNDS = 6
TOKEN = "<u2"  # vocabularies of up to 65,536 entries


def permute(numbers: np.ndarray, size: int, key: int) -> np.ndarray:
    """A keyed permutation of 0 to ``size - 1``.

    The Feistel network permutes the next power of four; a number that leaves
    the range is sent through again until it is back inside.
    """
    half = max(1, -(-(size - 1).bit_length() // 2))
    low, bits = np.uint64((1 << half) - 1), np.uint64(half)
    keys = mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(key % 2**64))
    out = numbers.astype(np.uint64)
    open_ = np.arange(len(out))
    while len(open_):
        left, right = out[open_] >> bits, out[open_] & low
        for round_key in keys:
            left, right = right, left ^ (mix(right + round_key) & low)
        out[open_] = left << bits | right
        open_ = open_[out[open_] >= size]
    return out.astype(np.int64)


def token_sequences(docs: DataFrame, vocabulary_path: str, tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Encode documents, end each with the separator, and cut the stream of each task into full sequences.

    Returns ``number`` (task, then place in the task) and ``packed``, the
    compressed ids. The last sequence of a task is filled up with separators.
    """
    vocabulary = read_vocabulary(docs.sparkSession, vocabulary_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, packer = encoding(vocabulary), zstandard.ZstdCompressor(level=3)
        number = TaskContext.get().partitionId() << PART_BITS
        rest = np.zeros(0, TOKEN)

        def sequences(stream: np.ndarray) -> pa.RecordBatch:
            nonlocal number
            rows = [packer.compress(x.tobytes()) for x in stream.reshape(-1, tokens)]
            number += len(rows)
            return pa.record_batch({"number": np.arange(number - len(rows), number), "packed": pa.array(rows, pa.binary())})

        for batch in batches:
            for part in (batch.column("text").slice(k, 256) for k in range(0, batch.num_rows, 256)):
                end = np.array([SEPARATOR_ID], TOKEN)
                stream = np.concatenate([rest, *(x for text in part.to_pylist() for x in (encode(coder, text or "").astype(TOKEN), end))])
                full = len(stream) // tokens * tokens
                rest = stream[full:]
                yield sequences(stream[:full])
        if len(rest):
            yield sequences(np.append(rest, np.full(tokens - len(rest), SEPARATOR_ID, TOKEN)))

    return docs.select("text").mapInArrow(run, "number long, packed binary")


def write_training_order(docs: DataFrame, folder: str, vocabulary_path: str, key: int, shards: int, tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Write all sequences to ``folder`` in the order that ``key`` stands for, and return their index.

    The index has one row per sequence: its global ``slot`` (0, 1, 2, ...), the
    ``shard`` file, the ``byte_offset`` there and ``ids_crc32``. Files hold
    little-endian unsigned 16-bit ids. A task that runs again writes the same file again.
    Null and empty texts are a separator alone; an empty table writes no file.
    """
    domain = MAX_TASKS << PART_BITS
    sequences = token_sequences(docs, vocabulary_path, tokens)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = permute(batch.column("number").to_numpy(), domain, key)
            yield pa.record_batch({"place": places, "shard": (places // -(-domain // shards)).astype(np.int32), "packed": batch.column("packed")})

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        unpacker, out, offset = zstandard.ZstdDecompressor(), None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            if out is None:
                shard = batch.column("shard")[0].as_py()
                name = f"shard-{shard:06d}.bin"
                store.create_dir(root, recursive=True)
                unfinished = f"{root}/.{name}.{uuid4().hex}"
                out = store.open_output_stream(unfinished)
            sums = []
            for packed in batch.column("packed"):
                ids = unpacker.decompress(packed.as_py())
                out.write(ids)
                sums.append(zlib.crc32(ids))
            offsets = offset + np.arange(len(sums)) * tokens * 2
            offset += len(sums) * tokens * 2
            yield pa.record_batch({
                "number_in_shard": offsets // (tokens * 2), "shard": pa.array([name] * len(sums)), "byte_offset": offsets,
                "ids_crc32": pa.array(sums, pa.int64()),
            })
        if out is not None:
            out.close()
            store.move(unfinished, f"{root}/{name}")

    placed = sequences.mapInArrow(place, "place long, shard int, packed binary")
    dealt = placed.repartitionById(shards, F.col("shard")).sortWithinPartitions("place")
    index = written(dealt.mapInArrow(write, "number_in_shard long, shard string, byte_offset long, ids_crc32 long"), "training_index")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row per shard
    starts = index.groupBy("shard").count().select("shard", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first_slot"))
    return index.join(starts, "shard").select((F.col("first_slot") + F.col("number_in_shard")).alias("slot"), "shard", "byte_offset", "ids_crc32")


def read_from(folder: str, shard: str, byte_offset: int = 0, tokens: int = SEQUENCE_TOKENS) -> Iterator[np.ndarray]:
    """The sequences from a place in the order on, to the end of the last shard."""
    store, root = fs.FileSystem.from_uri(folder)
    files = sorted(x.base_name for x in store.get_file_info(fs.FileSelector(root)) if x.base_name.endswith(".bin"))
    for name in files[files.index(shard):]:
        with store.open_input_file(f"{root}/{name}") as file:
            file.seek(byte_offset)
            while len(ids := file.read(tokens * 2)):
                yield np.frombuffer(ids, TOKEN)
        byte_offset = 0


def materialised_documents(spark: SparkSession, root: str, key: int = 20240229) -> DataFrame:
    """Write the documents' token sequences in training order; the index of all slots."""
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return write_training_order(docs, run_dir(spark, "training_order"), tokenizer_file("byte_bpe_50k.json"), key, shards)
