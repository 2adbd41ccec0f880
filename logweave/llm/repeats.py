"""Removal of long passages that already stand in an earlier document.

Every string of the wanted length holds an anchor: its smallest hashed gram.
Equal strings have equal anchors, so strings are compared only where their
anchor occurs in several documents. The text around such an anchor goes to one
task with all others of that anchor. There an enhanced suffix array is scanned
with a stack: each interval of suffixes with a common prefix is a repeat with all
its occurrences, and it is reported where the bytes before it differ, since
otherwise a longer repeat covers it.

An anchor that very many documents have would fill one task. Its strings are
dealt one by one instead, and each task first drops those that it knows to be repeats.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.staging import written
from logweave.llm.text_arrays import RangeHasher, Texts, slices, tidy

LENGTH = 50
GRAM = 20
SLICE = 1 << 19  # bytes of text handled at once
SUFFIXES = 1 << 17  # sorted at once, or all that begin with one string
BYTES_PER_SHARD = 1 << 21  # text whose anchors meet in one task
ANCHORS = 1 << 19  # gathered before they are sent, so that a shard gets few and full rows
COMMON = 2000  # documents from which an anchor would fill much of a shard, so that its strings are dealt one by one
MOST_COMMON = 1 << 28  # or the bytes of all texts by this number, so that the list of common anchors stays below 150 MB

# Rows on the way to a shard: anchors that may be shared, ones known to be, and how many more documents have one.
ASKED, KNOWN, COUNTED = 0, 1, 2
LISTED = -1  # bucket of the anchors that are common


class Anchors(NamedTuple):
    """Anchor ``hashes``; each stands for the strings that start from ``first`` to ``last`` in text ``owner``."""

    hashes: np.ndarray
    first: np.ndarray
    last: np.ndarray
    owner: np.ndarray


def anchors(data: np.ndarray, bounds: np.ndarray, length: int = LENGTH) -> Anchors:
    """The anchors of all strings of ``length`` bytes within the texts."""
    if len(data) < length:
        none = np.zeros(0, np.int64)
        return Anchors(none.astype(np.uint64), none, none, none)
    starts = np.arange(len(data) - GRAM + 1)
    hashes = RangeHasher(data)(starts, starts + GRAM)
    bits = np.uint64(int(len(data)).bit_length())
    smallest = hashes >> bits << bits | starts.astype(np.uint64)  # ties go to the leftmost
    span, width = length - GRAM + 1, 1
    while width * 2 <= span:
        smallest = np.minimum(smallest[:-width], smallest[width:])
        width *= 2
    if width < span:
        smallest = np.minimum(smallest[:len(smallest) - span + width], smallest[span - width:])
    at = (smallest & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    inside = np.ones(len(at), bool)
    for end in bounds[1:-1]:
        inside[max(0, end - length + 1):end] = False
    fresh = np.ones(len(at), bool)
    fresh[1:] = (at[1:] != at[:-1]) | ~inside[:-1]
    first = np.flatnonzero(inside & fresh)
    stop = np.append(fresh[1:] | ~inside[1:], True)
    last = np.flatnonzero(inside & stop)
    return Anchors(hashes[at[first]], first, last, np.searchsorted(bounds, first, "right") - 1)


def _shard(hashes: np.ndarray, shards: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)


def _by_shard(hashes: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order that groups hashes by shard, with the shards present and the bounds of each."""
    shard = _shard(hashes, shards)
    order = np.argsort(shard, kind="stable")
    present, at = np.unique(shard[order], return_index=True)
    return order, present, np.append(at, len(order))


def _blobs(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    return pa.array([values[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])], pa.binary())


def _packed_by(groups: np.ndarray, hashes: np.ndarray, docs: np.ndarray) -> dict[str, np.ndarray | pa.Array]:
    """One row for each group, with its hashes and their documents as blobs."""
    order = np.lexsort((docs, groups))  # documents in order pack well
    present, at = np.unique(groups[order], return_index=True)
    cuts, packer = np.append(at, len(order)), zstandard.ZstdCompressor(level=1)
    packed = [packer.compress(x) for x in _blobs(docs[order].astype("<i8"), cuts).to_pylist()]
    return {"shard": present.astype(np.int64), "hashes": _blobs(hashes[order], cuts), "docs": pa.array(packed, pa.binary())}


def _unpacked(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The hashes and their documents from such rows."""
    unpacker = zstandard.ZstdDecompressor()
    return _joined(rows["hashes"], "<u8"), np.frombuffer(b"".join(unpacker.decompress(x) for x in rows["docs"].to_pylist()), "<i8")


def _joined(column: pa.ChunkedArray, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _several(hashes: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (hash, document) pairs in order, and whether the hash is in several documents."""
    order = np.lexsort((docs, hashes))
    hashes, docs = hashes[order], docs[order]
    new = np.ones(len(order), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (docs[1:] != docs[:-1])
    hashes, docs = hashes[new], docs[new]
    same = hashes[1:] == hashes[:-1]
    shared = np.zeros(len(hashes), bool)
    shared[1:] |= same
    shared[:-1] |= same
    return hashes, docs, shared


def shared_anchors(docs: DataFrame, length: int, shards: int, common: int) -> tuple[DataFrame, np.ndarray]:
    """``doc_id`` and ``anchors``, a blob of those of its anchors that other documents have too.

    Also returns the anchors that ``common`` documents or more have, sorted.
    """

    def sent(hashes: np.ndarray, owners: np.ndarray) -> Iterator[pa.RecordBatch]:
        hashes, owners, shared = _several(hashes, owners)
        # Known to be shared: one entry tells the other tasks, the rest need no answer and go to their documents' bucket.
        first = np.append(True, hashes[1:] != hashes[:-1])
        times = np.diff(np.append(np.flatnonzero(first), len(hashes)))
        often = times > 1  # the entry itself counts as one document
        for known, groups, use in (False, _shard(hashes, shards), first), (True, owners % shards, shared):
            rows = _packed_by(groups[use], hashes[use], owners[use])
            yield pa.record_batch({"kind": np.full(len(rows["shard"]), KNOWN if known else ASKED), **rows})
        if often.any():
            rows = _packed_by(_shard(hashes[first], shards)[often], hashes[first][often], times[often] - 1)
            yield pa.record_batch({"kind": np.full(len(rows["shard"]), COUNTED), **rows})

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0
        named = (batch.filter(pc.is_valid(batch.column("doc_id"))) for batch in batches)
        for rows, data, bounds in slices(named, size=SLICE):
            found = anchors(data, bounds, length)
            held.append((found.hashes, rows.column("doc_id").to_numpy()[found.owner]))
            count += len(found.hashes)
            if count >= ANCHORS:
                yield from sent(*map(np.concatenate, zip(*held)))
                held, count = [], 0
        if count:
            yield from sent(*map(np.concatenate, zip(*held)))

    def compare(shard: pa.Table) -> pa.Table:
        asked, known, counted = (shard.filter(pc.equal(shard["kind"], kind)) for kind in (ASKED, KNOWN, COUNTED))
        entries, holders = _unpacked(asked)
        more, times = _unpacked(counted)
        every, of = np.unique(np.concatenate([entries, more]), return_inverse=True)
        total = np.bincount(of, np.concatenate([np.ones(len(entries), np.int64), times]), len(every))
        many = every[total >= common]
        hashes, owners, shared = _several(entries, holders)
        found = pa.table(_packed_by(owners[shared] % shards, hashes[shared], owners[shared]))
        listed = pa.table(_packed_by(np.full(len(many), LISTED), many, np.zeros(len(many), np.int64)))
        return pa.concat_tables([found, listed, known.select(found.column_names)]).rename_columns(["bucket", "hashes", "docs"])

    def by_document(bucket: pa.Table) -> pa.Table:
        hashes, owners = _unpacked(bucket)
        order = np.argsort(owners, kind="stable")
        ids, at = np.unique(owners[order], return_index=True)
        return pa.table({"doc_id": ids, "anchors": _blobs(hashes[order], np.append(at, len(order)))})

    found = docs.select("doc_id", "text").mapInArrow(collect, "kind long, shard long, hashes binary, docs binary")
    shared = written(found.groupBy("shard").applyInArrow(tidy(compare), "bucket long, hashes binary, docs binary"), "shared_anchors")
    listed = [np.frombuffer(row["hashes"], "<u8") for row in shared.where(F.col("bucket") == LISTED).select("hashes").collect()]
    many = np.sort(np.concatenate([np.zeros(0, np.uint64), *listed]))
    return shared.where(F.col("bucket") != LISTED).groupBy("bucket").applyInArrow(tidy(by_document), "doc_id long, anchors binary"), many


def maximal_repeats(data: np.ndarray, starts: np.ndarray, begins: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Repeats of at least ``length`` bytes among short texts that lie in ``data``, with as many bytes to spare at its end.

    Suffix ``i`` runs from ``starts[i]`` to ``ends[i]`` in the text that begins at ``begins[i]``. Returns the suffix
    array, and the size, first and last-plus-one suffix (in the array) of each repeat: all its occurrences. A repeat is
    reported where neither the bytes after nor those before all its occurrences agree; a text's start differs from all.
    """
    count, sizes = len(starts), ends - starts
    width = -(-int(sizes.max(initial=1)) // 8) * 8
    rows = np.lib.stride_tricks.sliding_window_view(data, width)[starts]
    rows[np.arange(width) >= sizes[:, None]] = 0
    order = np.lexsort([sizes, *rows.view(">u8").T[::-1]])
    rows, sizes = rows[order], sizes[order]
    differ = rows[1:] != rows[:-1]
    common = np.where(differ.any(1), differ.argmax(1), width)
    common = np.append(np.minimum(common, np.minimum(sizes[1:], sizes[:-1])), 0)
    before = np.where(starts > begins, data[starts - 1].astype(np.int64), -1 - np.arange(count))[order]
    changes = np.concatenate([[0], np.cumsum(before[1:] != before[:-1])]).tolist()
    found, open_ = [], []  # open intervals: common prefix and first suffix
    for n, shared in enumerate(np.where(common >= length, common, 0).tolist()):
        start = n
        while open_ and open_[-1][0] > shared:
            size, start = open_.pop()
            if changes[n] != changes[start]:
                found.append((size, start, n + 1))
        if shared and (not open_ or open_[-1][0] < shared):
            open_.append((shared, start))
    return order, *np.array(found, np.int64).reshape(-1, 3).T


def _range_hashes(text: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of byte ranges, a part of the text at a time."""
    data, found = np.frombuffer(text, np.uint8), np.zeros(len(starts), np.uint64)
    order = np.argsort(starts, kind="stable")
    row = 0
    while row < len(order):
        begin = starts[order[row]]
        some = order[row:max(row + 1, int(np.searchsorted(starts, begin + SLICE, sorter=order)))]
        found[some] = RangeHasher(data[begin:ends[some].max()])(starts[some] - begin, ends[some] - begin)
        row += len(some)
    return found


def spans_in_shard(shard: pa.Table, length: int, shards: int) -> pa.Table:
    """The spans that earlier documents have as well, from all surroundings of a shard's anchors.

    One row for each ``bucket`` of documents, so that the rows do not grow with the documents that each shard meets.
    """
    hashes, owners = _joined(shard["hashes"], "<u8"), _joined(shard["docs"], "<i8")
    starts, sizes = _joined(shard["starts"], "<u4").astype(np.int64), _joined(shard["sizes"], "<u1").astype(np.int64)
    unpacker = zstandard.ZstdDecompressor()
    text, ends = b"".join(unpacker.decompress(x) for x in shard["texts"].to_pylist()), np.cumsum(sizes)
    marks = _range_hashes(text, ends - sizes, ends)
    order = np.lexsort((owners, marks, hashes))
    new = np.ones(len(order), bool)
    new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (marks[order][1:] != marks[order][:-1])
    lead = order[new]  # of equal surroundings, the one in the smallest document
    leader = lead[np.cumsum(new) - 1]
    later = owners[order] > owners[leader]
    spans = [np.stack([owners[order], starts[order], starts[order] + sizes[order]], 1)[later]]
    # Different surroundings of one anchor may still have strings in common.
    size_of_group = np.diff(np.flatnonzero(np.concatenate([[True], hashes[lead][1:] != hashes[lead][:-1], [True]])))
    several = lead[np.repeat(size_of_group > 1, size_of_group)]
    windows = sizes[several] - length + 1
    context = np.repeat(several.astype(np.int32), windows)
    begins = ends - sizes
    suffixes = begins[context] + np.arange(len(context)) - np.repeat(np.cumsum(windows) - windows, windows)
    _, same, times = np.unique(_range_hashes(text, suffixes, suffixes + length), return_inverse=True, return_counts=True)
    # A repeat's suffixes all begin with the same string, so the array can be made in parts that keep these together.
    recurs = np.flatnonzero(times[same] > 1)
    recurs = recurs[np.argsort(same[recurs], kind="stable")]
    edges = np.append(np.flatnonzero(np.diff(same[recurs], prepend=-1)), len(recurs))
    data = np.frombuffer(text + bytes(256), np.uint8)
    parts = [np.zeros((0, 2), np.int64)]
    row = 0
    while row < len(recurs):
        stop_row = int(edges[max(np.searchsorted(edges, row) + 1, np.searchsorted(edges, row + SUFFIXES, "right") - 1)])
        part = recurs[row:stop_row]
        row = stop_row
        held_by, suffix = context[part].astype(np.int64), suffixes[part]
        begin = begins[held_by]
        array, size, first, stop = maximal_repeats(data, suffix, begin, ends[held_by], length)
        if not len(first):
            continue
        held = np.append(owners[held_by][array], 0)
        earliest = np.minimum.reduceat(held, np.stack([first, stop], 1).ravel())[::2]
        count = stop - first
        at = np.arange(count.sum()) + np.repeat(first - np.cumsum(count) + count, count)
        beaten = held[at] > np.repeat(earliest, count)
        at, size = array[at[beaten]], np.repeat(size, count)[beaten]
        start = held_by[at] << 8 | suffix[at] - begin[at]  # surroundings have far fewer than 256 bytes
        parts.append(merged(np.stack([start, start + size], 1)))
    # These hold wherever the leader's document has the same surroundings; in later ones they are covered whole.
    parts = merged(np.concatenate(parts))
    own, lead_of = order[~later], leader[~later]
    first = np.searchsorted(parts[:, 0] >> 8, lead_of)
    count = np.searchsorted(parts[:, 0] >> 8, lead_of, "right") - first
    part = parts[np.arange(count.sum()) + np.repeat(first - np.cumsum(count) + count, count)] & 255
    spans.append(np.column_stack([np.repeat(owners[own], count), np.repeat(starts[own], count)[:, None] + part]))
    found = np.concatenate(spans)
    return _spans_by_bucket(*merged_by_document(found[:, 0], found[:, 1:]), shards)


def _spans_by_bucket(docs: np.ndarray, spans: np.ndarray, shards: int) -> pa.Table:
    """One row for each bucket of documents, with their spans as blobs."""
    order = np.argsort(docs % shards, kind="stable")
    buckets, at = np.unique(docs[order] % shards, return_index=True)
    cuts = np.append(at, len(order))
    return pa.table({"bucket": buckets, "docs": _blobs(docs[order], cuts), "spans": _blobs(spans[order].astype("<u4"), cuts)})


def spans_by_document(bucket: pa.Table) -> pa.Table:
    """One row for each document of a bucket, with its spans from all shards."""
    docs, spans = merged_by_document(_joined(bucket["docs"], "<i8"), _joined(bucket["spans"], "<u4").astype(np.int64).reshape(-1, 2))
    ids, at = np.unique(docs, return_index=True)
    return pa.table({"doc_id": ids, "spans": _blobs(spans.astype("<u4"), np.append(at, len(docs)))})


class Strings(NamedTuple):
    """Single strings: their hashes, documents, starts there, and bytes, one row each."""

    hashes: np.ndarray
    docs: np.ndarray
    starts: np.ndarray
    data: np.ndarray


def single_strings(texts: Texts, found: Anchors, length: int) -> Strings:
    """All strings that the anchors ``found`` stand for."""
    count = found.last - found.first + 1
    starts = np.arange(count.sum()) + np.repeat(found.first - np.cumsum(count) + count, count)
    owner = np.repeat(found.owner, count)
    data = np.lib.stride_tricks.sliding_window_view(texts.data, length)[starts]
    ids = texts.rows.column("doc_id").to_numpy()
    return Strings(RangeHasher(texts.data)(starts, starts + length), ids[owner], starts - texts.bounds[owner], data)


def undecided(held: Strings) -> tuple[np.ndarray, np.ndarray]:
    """Which strings stand in the smallest document here that has them, and which are repeats whatever others hold."""
    order = np.lexsort((held.docs, held.hashes))
    hashes, docs = held.hashes[order], held.docs[order]
    new = np.append(True, hashes[1:] != hashes[:-1])
    later = docs > docs[new][np.cumsum(new) - 1]
    return order[~later], order[later]


def repeated_spans(docs: DataFrame, length: int = LENGTH, common: int = COMMON) -> DataFrame:
    """``doc_id`` and ``spans``: a blob of the (start, end) bytes that an earlier document has as well.

    ``docs`` goes through the plan with all its columns, so that a caller who joins
    it with the result on ``doc_id`` has its shuffle reused.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = total // BYTES_PER_SHARD + 1
    shared, many = shared_anchors(docs, length, shards, max(common, total // MOST_COMMON))

    def dealt(hashes: np.ndarray, ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray, texts: list[bytes]) -> pa.RecordBatch:
        packer = zstandard.ZstdCompressor(level=1)
        order, present, cuts = _by_shard(hashes, shards)
        return pa.record_batch({
            "shard": present, "hashes": _blobs(hashes[order], cuts), "docs": _blobs(ids[order], cuts),
            "starts": _blobs(starts[order].astype("<u4"), cuts), "sizes": _blobs(sizes[order].astype("<u1"), cuts),
            "texts": pa.array([packer.compress(b"".join(texts[k] for k in order[a:b])) for a, b in zip(cuts[:-1], cuts[1:])], pa.binary()),
            "spans": pa.nulls(len(present), pa.binary()),
        })

    def one_by_one(held: list[Strings]) -> Iterator[pa.RecordBatch]:
        strings = Strings(*map(np.concatenate, zip(*held)))
        open_, repeats = undecided(strings)
        hashes, ids, starts, data = (x[open_] for x in strings)
        yield dealt(hashes, ids, starts, np.full(len(ids), length), [x.tobytes() for x in data])
        if len(repeats):
            starts = strings.starts[repeats]
            rows = _spans_by_bucket(*merged_by_document(strings.docs[repeats], np.stack([starts, starts + length], 1)), shards)
            none = pa.nulls(rows.num_rows, pa.binary())
            yield pa.record_batch({
                "shard": rows["bucket"].combine_chunks(), "hashes": none, "docs": rows["docs"].combine_chunks(), "starts": none, "sizes": none,
                "texts": none, "spans": rows["spans"].combine_chunks(),
            })

    def surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0
        sharing = (batch.filter(pc.is_valid(batch.column("anchors"))) for batch in batches)
        for texts in slices(sharing, size=SLICE):
            rows, data, bounds = texts
            found = anchors(data, bounds, length)
            known = [np.frombuffer(x, "<u8") for x in rows.column("anchors").to_pylist()]
            cuts = np.searchsorted(found.owner, np.arange(len(known) + 1))
            use = np.concatenate([np.isin(found.hashes[a:b], x) for x, a, b in zip(known, cuts[:-1], cuts[1:])])
            apart = use & np.isin(found.hashes, many)
            if apart.any():
                held.append(single_strings(texts, Anchors(*(x[apart] for x in found)), length))
                count += len(held[-1].hashes)
                if count >= ANCHORS:
                    yield from one_by_one(held)
                    held, count = [], 0
            hashes, first, last, owner = (x[use & ~apart] for x in found)
            raw, ends = data.tobytes(), last + length
            yield dealt(hashes, rows.column("doc_id").to_numpy()[owner], first - bounds[owner], ends - first, [raw[a:b] for a, b in zip(first, ends)])
        if count:
            yield from one_by_one(held)

    def compare(shard: pa.Table) -> pa.Table:
        decided = pc.is_valid(shard["spans"])
        known = shard.filter(decided).select(["shard", "docs", "spans"]).rename_columns(["bucket", "docs", "spans"])
        rest = shard.filter(pc.invert(decided))
        return pa.concat_tables([known, spans_in_shard(rest, length, shards)]) if rest.num_rows else known

    kinds = "shard long, hashes binary, docs binary, starts binary, sizes binary, texts binary, spans binary"
    found = docs.join(shared, "doc_id", "left").mapInArrow(surroundings, kinds).groupBy("shard").applyInArrow(
        tidy(compare), "bucket long, docs binary, spans binary"
    )
    return found.groupBy("bucket").applyInArrow(tidy(spans_by_document), "doc_id long, spans binary")


def merged(spans: np.ndarray) -> np.ndarray:
    """Overlapping and touching (start, end) rows made one."""
    if not len(spans):
        return spans
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    reach = np.maximum.accumulate(spans[:, 1])
    new = np.append(True, spans[1:, 0] > reach[:-1])
    return np.stack([spans[new, 0], reach[np.append(np.flatnonzero(new)[1:] - 1, len(spans) - 1)]], 1)


def merged_by_document(docs: np.ndarray, spans: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The merged spans of every document, in order of documents."""
    ids, row = np.unique(docs, return_inverse=True)
    width = int(spans.max(initial=0)) + 2  # spans of neighbouring documents stay apart
    spans = merged(spans + row[:, None] * width)
    return ids[spans[:, 0] // width], spans % width


def without_repeats(docs: DataFrame, length: int = LENGTH, common: int = COMMON) -> DataFrame:
    """Cut every byte that lies in a string of ``length`` bytes which also starts in a smaller ``doc_id``.

    Returns ``doc_id``, ``n_bytes`` before the cut, ``n_removed``, ``n_spans`` (the runs cut out), ``kept`` (the
    remaining bytes, joined) and ``rest``, a struct of the other columns of ``docs``. Null and empty texts have no bytes.
    A ``doc_id`` must be unique, or null: such rows have no place in the order, so they stay whole and cut nothing elsewhere.
    Anchors in ``common`` documents or more are spread over many tasks, with the same result.
    """
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")] or [F.lit(True).alias("none")]
    docs = docs.select("doc_id", "text", F.struct(*others).alias("rest"))
    spans = repeated_spans(docs, length, common)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in slices(batches, size=SLICE):
            kept, removed, runs = [], [], []
            raw = data.tobytes()
            for begin, end, blob in zip(bounds[:-1], bounds[1:], rows.column("spans").to_pylist()):
                text, gone = raw[begin:end], np.frombuffer(blob or b"", "<u4").reshape(-1, 2)
                edges = [0, *gone.ravel().tolist(), len(text)]
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
                removed.append(len(text) - len(kept[-1]))
                runs.append(len(gone))
            yield pa.record_batch({
                "doc_id": rows.column("doc_id").cast(pa.int64()), "n_bytes": np.diff(bounds).astype(np.int64),
                "n_removed": pa.array(removed, pa.int64()), "n_spans": pa.array(runs, pa.int64()), "kept": pa.array(kept, pa.binary()),
                "rest": rows.column("rest"),
            })

    schema = docs.select(
        F.col("doc_id").cast("long"), *(F.lit(0).cast("long").alias(c) for c in ("n_bytes", "n_removed", "n_spans")), F.lit(b"").alias("kept"), "rest"
    ).schema
    return docs.join(spans, "doc_id", "left").mapInArrow(cut, schema)


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages of 50 bytes or more from earlier ones, as counts and a digest."""
    cut = without_repeats(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def cut_repeats(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents with their repeated passages cut out of ``text``, and ``n_chars`` counted anew.

    A character that a cut splits is dropped.
    """
    cut = without_repeats(docs).select("doc_id", "rest", "kept")
    schema = cut.withColumn("kept", F.lit("")).schema

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [x.decode("utf-8", "ignore") for x in batch.column("kept").to_pylist()]
            yield pa.record_batch([batch.column("doc_id"), batch.column("rest"), pa.array(texts, pa.string())], batch.schema.names)

    new = {"doc_id": F.col("doc_id"), "text": F.col("kept"), "n_chars": F.length("kept").cast("long")}
    return cut.mapInArrow(decode, schema).select(*(new.get(c, F.col(f"rest.`{c}`")).alias(c) for c in docs.columns))
