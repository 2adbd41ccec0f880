"""Encode documents to token ids and decode them back to the same bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.bpe import encode, encoding, read_vocabulary, tokenizer_file


def encode_documents(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """Add ``token_ids`` (little-endian unsigned 32-bit) and ``n_tokens`` to ``doc_id``.

    One row per row of ``docs``; a null or empty text has no tokens and an
    empty ``token_ids``. Texts are encoded whole.
    """
    vocabulary = read_vocabulary(docs.sparkSession, vocabulary_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoding(vocabulary)
        for batch in batches:
            for part in (batch.slice(k, 256) for k in range(0, batch.num_rows, 256)):
                ids = [encode(coder, text or "") for text in part.column("text").to_pylist()]
                yield pa.record_batch({
                    "doc_id": part.column("doc_id").cast(pa.int64()),
                    "n_tokens": pa.array([len(x) for x in ids], pa.int64()),
                    "token_ids": pa.array([x.astype("<u4").tobytes() for x in ids], pa.binary()),
                })

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_tokens long, token_ids binary")


def decode_documents(encoded: DataFrame, vocabulary_path: str) -> DataFrame:
    """Add ``decoded``, the raw bytes that ``token_ids`` stand for, to the other columns.

    Bytes are returned rather than text, since ids may end within a character.
    Null ids decode to no bytes.
    """
    vocabulary = read_vocabulary(encoded.sparkSession, vocabulary_path)
    schema = encoded.drop("decoded").schema.add("decoded", "binary")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoding(vocabulary)
        for batch in batches:
            texts = [coder.decode_bytes(np.frombuffer(x or b"", "<u4").tolist()) for x in batch.column("token_ids").to_pylist()]
            yield pa.record_batch([*batch.columns, pa.array(texts, pa.binary())], [*batch.schema.names, "decoded"])

    return encoded.drop("decoded").mapInArrow(run, schema)


def codec_digests(spark: SparkSession, root: str) -> DataFrame:
    """Per document: token count, digest of its ids, and digest of the bytes the ids decode to."""
    path = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    decoded = decode_documents(encode_documents(spark.read.parquet(f"{root}/documents.parquet"), path), path)
    return decoded.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
