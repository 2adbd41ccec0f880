"""Approximate nearest neighbours by cosine: probed lists, scanned a few columns at a time.

Vectors are dealt to lists by their nearest centroid, and a query visits the
lists whose centroids are nearest to it. Within a list all vectors are rotated
at random, so that any few columns show a fair sample of the distance. After
each block of columns a hypothesis test compares the distance so far with the
query's fifth-best match and drops the candidates that are almost surely farther.
What is left is ranked by the exact cosine of the original vectors.

The centroids, and the number of lists to visit, come from a bounded sample.
Every vector is indexed.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.llm.staging import written

SAMPLE_ROWS = 20_000  # rows that centroids and visits are fitted on
SAMPLE_QUERIES = 400
COVERAGE = 0.98  # share of the sample queries' true neighbours that the visited lists must hold
COLUMN_BLOCK = 12
ROWS_AT_ONCE = 1024  # at most, between two updates of the limit; at first four times as many as were read before
CONFIDENCE = 2.0  # standard deviations that a candidate's partial distance may exceed the limit's share by
CANDIDATES_PER_TASK = 8192
QUERIES_PER_TASK = 2048


class Index(NamedTuple):
    """Unit centroids, the number of lists a query visits, and the random rotation."""

    centroids: np.ndarray
    visits: int
    rotation: np.ndarray


def usable(column: pa.Array, width: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Positions and values (double) of vectors that are neither null nor zero and have finite components only.

    Vectors whose length is not ``width``, by default the commonest, are left out.
    """
    sizes = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    width = width or (int(np.bincount(sizes[sizes > 0]).argmax()) if (sizes > 0).any() else 0)
    at = np.flatnonzero(sizes == width) if width else np.zeros(0, np.int64)
    if not len(at):
        return at, np.zeros((0, width or 0))
    values = column.take(pa.array(at)).flatten().cast(pa.float64()).fill_null(np.nan).to_numpy(zero_copy_only=False)
    values = values.reshape(-1, width)
    good = np.isfinite(values).all(1) & (values != 0).any(1)
    return at[good], values[good]


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)  # keeps very large and small ones in range
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def fit_index(sample: np.ndarray, rows: int, neighbours: int = 5, rounds: int = 8) -> Index:
    """Fit centroids to a sample by k-means, and count the lists to visit from its queries' true neighbours."""
    random = np.random.default_rng(11)
    unit, width = _unit(sample), sample.shape[1]
    lists = int(min(max(1, np.sqrt(rows) / 4), max(1, len(unit) // 20), 4096))
    centroids = unit[random.choice(len(unit), lists, replace=False)]
    for _ in range(rounds):
        nearest = (unit @ centroids.T).argmax(1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, unit)
        filled = np.linalg.norm(sums, axis=1) > 0
        centroids[filled] = _unit(sums[filled])
    nearest = (unit @ centroids.T).argmax(1)
    queries = random.choice(len(unit), min(SAMPLE_QUERIES, len(unit)), replace=False)
    closeness = unit[queries] @ unit.T
    closeness[np.arange(len(queries)), queries] = -2
    true = np.argsort(-closeness, 1)[:, :min(neighbours, len(unit) - 1)]
    place = np.argsort(np.argsort(-(unit[queries] @ centroids.T), 1), 1)
    needed = np.take_along_axis(place, nearest[true], 1) + 1
    visits = int(np.quantile(needed, COVERAGE, method="higher")) if needed.size else lists
    rotation = np.linalg.qr(random.normal(size=(width, width)))[0]
    return Index(centroids, visits, rotation)


def scan(query: np.ndarray, columns: np.ndarray, wanted: int) -> tuple[np.ndarray, int]:
    """Rows of ``columns`` (rotated unit vectors) that may be among the nearest ``wanted`` of a rotated unit query.

    Also returns how many rows were read up to their last columns. After a random rotation, the share of
    the squared distance that lies in the first ``end`` of ``width`` columns has the mean end / width and a known
    spread, so a row whose share is too large for the limit is dropped. The limit is the ``wanted``-th best distance so far.
    """
    width = len(query)
    best = ((columns[:4 * wanted] - query) ** 2).sum(1)
    found = [(np.arange(len(best)), best)]
    reached = len(best)
    first = len(best)
    while first < len(columns):
        limit = np.partition(best, wanted - 1)[wanted - 1]
        left = np.arange(first, min(first + min(4 * first, ROWS_AT_ONCE), len(columns)))
        first += len(left)
        distance = np.zeros(len(left), columns.dtype)
        for start in range(0, width, COLUMN_BLOCK):
            end = min(start + COLUMN_BLOCK, width)
            if end == width:
                reached += len(left)
            distance += ((columns[left, start:end] - query[start:end]) ** 2).sum(1)
            spread = np.sqrt(2 * (width - end) / (end * (width + 2)))
            near = distance <= limit * end / width * (1 + CONFIDENCE * spread) + 1e-5
            left, distance = left[near], distance[near]
        found.append((left, distance))
        best = np.concatenate([best, distance])
        best = np.partition(best, wanted - 1)[:wanted]
    rows, distances = (np.concatenate(x) for x in zip(*found))
    if len(rows) > wanted:
        rows = rows[distances <= np.partition(distances, wanted - 1)[wanted - 1] + 1e-5]
    return rows, reached


def _matrix(blobs: pa.ChunkedArray, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(blobs.to_pylist()), "<f8").reshape(-1, width)


def _part(salt: int, parts: Column) -> Column:
    return F.pmod(F.xxhash64("vec_id", F.lit(salt)), parts)


def _every(parts: Column) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), parts - 1))


def list_parts(dealt: DataFrame, size: int) -> DataFrame:
    """``list`` and the number of ``parts`` it is cut into, so that each has about ``size`` vectors at most."""
    return dealt.groupBy(F.col("visited")[0].alias("list")).agg(F.ceil(F.count("*") / size).alias("parts"))


def nearest_neighbours(vectors: DataFrame, is_query: Column, neighbours: int = 5) -> DataFrame:
    """The nearest rows of ``vectors`` (``vec_id``, ``embedding``) for each row where ``is_query`` holds.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the exact
    cosine; ties go to the smaller ``vec_id``. A row is never its own neighbour.
    Vectors that are null, zero, not finite or of another length take no part.
    """
    vectors = vectors.select("vec_id", "embedding", F.coalesce(is_query, F.lit(False)).alias("asks"))
    spark, result = vectors.sparkSession, "query_id long, rank int, vec_id long, score double"
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).select("embedding").toArrow()
    _, values = usable(sample["embedding"].combine_chunks())
    if len(values) < 2:
        return spark.createDataFrame([], result)
    rows, width = vectors.count(), values.shape[1]
    index = fit_index(values, rows, neighbours)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, found = usable(batch.column("embedding"), width)
            closeness = _unit(found) @ index.centroids.T if len(found) else np.zeros((0, len(index.centroids)))
            visited = np.argsort(-closeness, 1, kind="stable")[:, :index.visits].astype(np.int32)
            asks = batch.column("asks").take(pa.array(at))
            yield pa.record_batch({
                "vec_id": batch.column("vec_id").take(pa.array(at)).cast(pa.int64()), "asks": asks,
                "vector": pa.array([x.tobytes() for x in found.astype("<f8")], pa.binary()),
                "visited": pa.array([x if ask else x[:1] for x, ask in zip(visited, asks.to_pylist())], pa.list_(pa.int32())),
            })

    dealt = written(vectors.mapInArrow(deal, "vec_id long, asks boolean, vector binary, visited array<int>"), "dealt_vectors")
    # Both sides are cut into parts, so neither a full list nor many queries make a large group.
    parts = F.broadcast(list_parts(dealt, CANDIDATES_PER_TASK))  # one row for each centroid
    query_parts = F.lit(max(1, -(-dealt.where("asks").count() // QUERIES_PER_TASK))).cast("long")
    candidates = dealt.select("vec_id", "vector", F.col("visited")[0].alias("list")).join(parts, "list").select(
        "vec_id", "vector", "list", _part(1, F.col("parts")).alias("part"), _every(query_parts).alias("query_part")
    )
    queries = dealt.where("asks").select(
        F.col("vec_id").alias("query_id"), F.col("vector").alias("query"), F.explode("visited").alias("list"), _part(2, query_parts).alias("query_part")
    ).join(parts, "list").select("query_id", "query", "list", _every(F.col("parts")).alias("part"), "query_part")

    def search(candidates: pa.Table, queries: pa.Table) -> pa.Table:
        found = []
        if candidates.num_rows and queries.num_rows:
            order = np.argsort(candidates["vec_id"].to_numpy(), kind="stable")
            ids, originals = candidates["vec_id"].to_numpy()[order], _matrix(candidates["vector"], width)[order]
            lengths = np.sqrt((originals**2).sum(1))
            rotated = (_unit(originals) @ index.rotation).astype(np.float32)
            asked = _matrix(queries["query"], width)
            for query_id, query, turned in zip(queries["query_id"].to_pylist(), asked, (_unit(asked) @ index.rotation).astype(np.float32)):
                left, _ = scan(turned, rotated, neighbours + 1)  # one more, for the query itself
                left = left[ids[left] != query_id]
                score = (originals[left] * query).sum(1) / (lengths[left] * np.sqrt((query**2).sum()))
                best = np.lexsort((ids[left], -score))[:neighbours]
                found += zip([query_id] * len(best), ids[left][best].tolist(), score[best].tolist())
        kinds = (pa.int64(), pa.int64(), pa.float64())
        return pa.table([pa.array(x, kind) for x, kind in zip(zip(*found) if found else [[]] * 3, kinds)], ["query_id", "vec_id", "score"])

    key = ("list", "part", "query_part")
    found = candidates.groupBy(*key).cogroup(queries.groupBy(*key)).applyInArrow(search, "query_id long, vec_id long, score double")
    best = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", best).where(F.col("rank") <= neighbours).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding."""
    return nearest_neighbours(spark.read.parquet(f"{root}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
