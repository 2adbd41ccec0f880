"""Toxicity scores from a factorization machine over hashed terms.

A term has a weight of its own and a short vector. Two terms of one document add
the product of their vectors, so a pair can count for more, or less, than its
parts: an insult beside the mention of a group, for example. The terms are words
and beginnings of words, which also covers inflected and compound forms.

The model is fitted on a bounded sample of labelled documents; scoring runs over
all documents with the fitted terms alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.text_arrays import LOWER, RangeHasher, Texts, slices, words

TRAIN_ROWS_PER_CLASS = 4000
TOXIC_FROM = 0.3
BUCKET_BITS = 20
BEGINNINGS = (4, 5, 6)  # bytes of a word's beginnings that are terms too
MAX_TERMS = 2000
MIN_EVIDENCE = 4.5  # standard errors between a term's shares in the two classes
VECTOR_SIZE = 8

_NO_LETTER = np.array([not (chr(b).isalnum() and b < 128 or b >= 128) for b in range(256)])


class Machine(NamedTuple):
    """A fitted model: hash buckets of its terms, their weights and vectors, and the intercept."""

    buckets: np.ndarray
    weights: np.ndarray
    vectors: np.ndarray
    intercept: float


def terms(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of all terms, and the number of the text each is from."""
    data = LOWER[texts.data]
    found, hashed = words(data, texts.bounds, _NO_LETTER), RangeHasher(data)
    text = np.repeat(np.arange(len(texts.bounds) - 1), np.diff(found.first))
    buckets, owners = [hashed(found.starts, found.ends)], [text]
    for size in BEGINNINGS:
        longer = found.ends - found.starts > size
        starts = found.starts[longer]
        buckets.append(hashed(starts, starts + size) + np.uint64(1 << 63))  # a beginning is not the same term as the word
        owners.append(text[longer])
    return (np.concatenate(buckets) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), np.concatenate(owners)


def _distinct(buckets: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.unique(owners << BUCKET_BITS | buckets)
    return pairs & ((1 << BUCKET_BITS) - 1), pairs >> BUCKET_BITS


def training_sample(docs: DataFrame, labels: DataFrame, use: Column, per_class: int) -> DataFrame:
    """At most ``per_class`` labelled documents of each class for which ``use`` holds, chosen by a hash of ``doc_id``."""
    labels = labels.where(use & F.col("toxic").isin(0, 1)).select("doc_id", "toxic")
    chosen = [
        labels.where(F.col("toxic") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for value in (0, 1)
    ]
    sample = F.broadcast(chosen[0].unionAll(chosen[1]))  # two integers a row, 2 * per_class rows at most

    def collect_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in slices(batches):
            buckets, owners = _distinct(*terms(texts))
            cuts = np.searchsorted(owners, np.arange(1, texts.rows.num_rows))
            blobs = [x.astype("<u4").tobytes() for x in np.split(buckets, cuts)]
            yield pa.record_batch({"toxic": texts.rows.column("toxic"), "terms": pa.array(blobs, pa.binary())})

    return docs.select("doc_id", "text").join(sample, "doc_id").select("text", F.col("toxic").cast("int")).mapInArrow(
        collect_terms, "toxic int, terms binary"
    )


def _useful_terms(buckets: np.ndarray, owners: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Buckets whose share of toxic documents clearly differs from that of the others."""
    n, n_toxic = len(toxic), toxic.sum()
    total = np.bincount(buckets, minlength=1 << BUCKET_BITS)
    within = np.bincount(buckets[toxic[owners]], minlength=1 << BUCKET_BITS)
    share = total / n
    error = np.sqrt(np.maximum(share * (1 - share), 1e-12) * (1 / n_toxic + 1 / (n - n_toxic)))
    evidence = np.where(total >= 3, np.abs(within / n_toxic - (total - within) / (n - n_toxic)) / error, 0)
    best = np.argsort(-evidence, kind="stable")[:MAX_TERMS]
    return np.sort(best[evidence[best] >= MIN_EVIDENCE])


def fit(documents: list[bytes], toxic: np.ndarray, toxic_share: float, steps: int = 600) -> Machine:
    """Fit the machine to distinct term sets and their labels by logistic loss (Adam, whole sample per step).

    The vectors join in the last third of the steps, so that pairs explain only
    what the terms' own weights leave open.

    ``toxic_share`` is the share of toxic documents outside the sample. With one
    class only, the machine has no terms and gives that share to every text.
    """
    share = min(max(toxic_share, 1e-4), 1 - 1e-4)
    intercept = float(np.log(share / (1 - share)))
    if toxic.all() or not toxic.any():
        return Machine(np.zeros(0, np.int64), np.zeros(0), np.zeros((0, VECTOR_SIZE)), intercept)
    buckets = np.frombuffer(b"".join(documents), "<u4").astype(np.int64)
    owners = np.repeat(np.arange(len(documents)), [len(x) // 4 for x in documents])
    chosen = _useful_terms(buckets, owners, toxic)
    number = np.full(1 << BUCKET_BITS, -1)
    number[chosen] = np.arange(len(chosen))
    term = number[buckets]
    term, owner = term[term >= 0], owners[term >= 0]
    importance = np.where(toxic, share / toxic.mean(), (1 - share) / (1 - toxic.mean())) / len(toxic)

    size = 1 + VECTOR_SIZE
    # one row per term: weight, then vector; the last row's first value is the intercept
    values = np.zeros((len(chosen) + 1, size))
    values[:-1, 1:] = np.random.default_rng(7).normal(0, 0.05, (len(chosen), VECTOR_SIZE))
    values[-1, 0] = intercept
    first, second = np.zeros_like(values), np.zeros_like(values)
    rate = np.full(size, 0.05)
    add_up = lambda x, groups, n: np.stack([np.bincount(groups, x[:, k], n) for k in range(x.shape[1])], 1)
    for step in range(1, steps + 1):
        rows = values[term]
        sums = add_up(np.concatenate([rows, rows[:, 1:] ** 2], 1), owner, len(toxic))
        pairs = 0.5 * (sums[:, 1:size] ** 2 - sums[:, size:]).sum(1)
        score = 1 / (1 + np.exp(-np.clip(values[-1, 0] + sums[:, 0] + pairs, -30, 30)))
        error = (score - toxic) * importance
        slope = np.concatenate([error[owner, None], error[owner, None] * (sums[owner, 1:size] - rows[:, 1:])], 1)
        gradient = np.zeros_like(values)
        gradient[:-1] = add_up(slope, term, len(chosen)) + 1e-6 * values[:-1]
        gradient[-1, 0] = error.sum()
        first = 0.9 * first + 0.1 * gradient
        second = 0.99 * second + 0.01 * gradient**2
        rate[1:] = 0.05 * (step > 2 * steps // 3)
        values -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return Machine(chosen, values[:-1, 0], values[:-1, 1:], float(values[-1, 0]))


def learn(docs: DataFrame, labels: DataFrame, use: Column, per_class: int = TRAIN_ROWS_PER_CLASS) -> Machine:
    """Fit a machine on labelled rows (``doc_id``, ``toxic`` 0 or 1) for which ``use`` holds."""
    share = labels.where(use & F.col("toxic").isin(0, 1)).agg(F.avg("toxic")).first()[0]
    sample = {row["terms"]: row["toxic"] for row in training_sample(docs, labels, use, per_class).collect()}  # copies count once
    texts = sorted(sample, key=lambda x: (len(x), bytes(x)))
    return fit([bytes(x) for x in texts], np.array([sample[x] == 1 for x in texts], bool), share or 0.0)


def scores(machine: Machine, texts: Texts) -> np.ndarray:
    """The probability of the toxic label for each text; texts without known terms get the intercept's."""
    number = np.full(1 << BUCKET_BITS, -1, np.int32)
    number[machine.buckets] = np.arange(len(machine.buckets))
    buckets, owners = terms(texts)
    known = number[buckets] >= 0
    buckets, owners = _distinct(buckets[known], owners[known])
    term, n = number[buckets], len(texts.bounds) - 1
    total = machine.intercept + np.bincount(owners, machine.weights[term], n)
    for vector in machine.vectors.T:
        total += 0.5 * (np.bincount(owners, vector[term], n) ** 2 - np.bincount(owners, vector[term] ** 2, n))
    return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def held_out() -> Column:
    """Rows set aside for measuring: a quarter, by the checksum of ``doc_id``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def score_documents(docs: DataFrame, machine: Machine) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from 0.3 on) for every row; null texts count as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in slices(batches):
            score = scores(machine, texts)
            yield pa.record_batch({
                "doc_id": texts.rows.column("doc_id").cast(pa.int64()), "score": score, "predicted": (score >= TOXIC_FROM).astype(np.int32),
            })

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double, predicted int")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity score of every document, learnt without the held-out rows."""
    docs, labels = (spark.read.parquet(f"{root}/{name}.parquet") for name in ("documents", "labels"))
    scored = score_documents(docs, learn(docs, labels, ~held_out()))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents not predicted to be toxic, with all their columns; the labels are read from ``root``."""
    machine = learn(docs, spark.read.parquet(f"{root}/labels.parquet"), ~held_out())

    def passing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in slices(batches):
            yield texts.rows.filter(pa.array(scores(machine, texts) < TOXIC_FROM))

    return docs.mapInArrow(passing, docs.schema)
