"""Quality rules: word and line statistics, then bands of compressibility.

Text that compresses far better than prose is repetitive; text that hardly
compresses is noise. Both are judged by zstandard ratios of the whole document
and of fixed chunks, against limits that depend on length, since short texts
never compress well, and on the script, since UTF-8 spends one to four bytes on
a character. Text full of marks between its words is no prose either.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.text_arrays import SPACE, RangeHasher, runs, slices, words

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOLS = b"#*$%&|<>"
MAX_SYMBOL_PERCENT = 30  # of the number of words; tables in technical prose stay below it
CHUNK_BYTES = 2048

# From so many bytes on: the least compressed bytes for each character, and the most for each byte.
# The floors lie below licences and other formal prose, which repeat their terms a lot.
BANDS = (
    (0, 0.40, 1.60),
    (250, 0.40, 0.85),
    (500, 0.38, 0.78),
    (1000, 0.35, 0.68),
    (2000, 0.33, 0.60),
    (4000, 0.31, 0.55),
    (8000, 0.29, 0.52),
    (16000, 0.27, 0.50),
    (64000, 0.22, 0.48),
)
WIDE = 1.5  # bytes a character from which a text counts as one in a script of several bytes
WIDE_FLOOR = 1.4  # such characters cost more each, up to a whole syllable or word
WIDE_ROOF = 0.2  # and large alphabets hardly compress
MAX_BAD_CHUNKS = 0.25  # share of a document's full chunks that may lie outside the band of their length

_STATS = {"n_words": "long", "word_chars": "long", "n_symbols": "long", "n_dup_lines": "long", "n_repeat_words": "long"}
_SCHEMA = "doc_id long, " + ", ".join(f"{k} {v}" for k, v in _STATS.items()) + ", base_failed boolean, ratio double, bad_chunks double, kept boolean"


def _repeated(hashes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each item: whether an equal one of the same owner comes before it, and whether any other exists."""
    order = np.lexsort((hashes, owner))
    same = (hashes[order][1:] == hashes[order][:-1]) & (owner[order][1:] == owner[order][:-1])
    earlier, other = np.zeros(len(order), bool), np.zeros(len(order), bool)
    earlier[order[1:]] = same
    other[order[1:]] |= same
    other[order[:-1]] |= same
    return earlier, other


def _per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(flags)])[bounds])


def text_statistics(data: np.ndarray, bounds: np.ndarray) -> dict[str, np.ndarray]:
    """Word, symbol, repeated-line and repeated-phrase counts of every text."""
    found, hashed = words(data, bounds), RangeHasher(data)
    n_words = np.diff(found.first)
    in_word = ~SPACE[data] & ((data & 0xC0) != 0x80)  # the first byte of each character
    symbol = np.isin(data, np.frombuffer(SYMBOLS, np.uint8))

    # lines: cut at every \n and at the ends of texts
    breaks = np.flatnonzero(data == 10)
    starts = np.unique(np.concatenate([bounds[:-1], breaks + 1]))
    starts = starts[starts < len(data)]
    ends = np.append(starts[1:], len(data)).astype(np.int64)
    ends -= data[ends - 1] == 10
    owner = np.searchsorted(bounds, starts, "right") - 1
    has_word = np.searchsorted(found.starts, ends) > np.searchsorted(found.starts, starts)
    starts, ends, owner = starts[has_word], ends[has_word], owner[has_word]
    earlier, _ = _repeated(hashed(starts, ends), owner)

    # words inside a 3-word window that occurs at least twice in its text
    covered = np.zeros(len(found.starts) + 3, bool)
    long_enough = n_words >= 3
    windows, first = runs(hashed(found.starts, found.ends), found.first, 3)
    owner_of = np.repeat(np.arange(len(n_words)), np.diff(first))
    _, other = _repeated(windows, owner_of)
    at = (np.arange(len(windows)) - first[owner_of] + found.first[owner_of])[other & long_enough[owner_of]]
    for k in range(3):
        covered[at + k] = True

    return {
        "n_words": n_words,
        "word_chars": _per_text(in_word, bounds),
        "n_symbols": _per_text(symbol, bounds),
        "n_dup_lines": np.bincount(owner[earlier], minlength=len(n_words)),
        "n_repeat_words": _per_text(covered[:len(found.starts)], found.first),
    }


def fits_band(packed: int, text: bytes) -> bool:
    """Whether a text that compresses to ``packed`` bytes lies within the limits of its length and script."""
    low, high = next((low, high) for least, low, high in reversed(BANDS) if len(text) >= least)
    characters = max(1, len(text.decode("utf-8", "ignore")))
    if len(text) >= WIDE * characters:
        low, high = low * WIDE_FLOOR, high + WIDE_ROOF
    return low * characters <= packed <= high * len(text)


def compression(packer: zstandard.ZstdCompressor, text: bytes) -> tuple[float, float, bool]:
    """Ratio of the whole text, share of its full chunks outside their band, and the verdict."""
    if not text:
        return 0.0, 0.0, False
    packed = len(packer.compress(text))
    chunks = len(text) // CHUNK_BYTES
    bad = 0.0
    if chunks > 1:
        parts = (text[k * CHUNK_BYTES:(k + 1) * CHUNK_BYTES] for k in range(chunks))
        bad = sum(not fits_band(len(packer.compress(x)), x) for x in parts) / chunks
    return packed / len(text), bad, fits_band(packed, text) and bad <= MAX_BAD_CHUNKS


def quality_rules(docs: DataFrame) -> DataFrame:
    """Judge every document by word statistics and compression bands.

    ``docs`` needs ``doc_id`` and ``text``; other columns are not read. Returns
    one row per input row with the counts, ``base_failed`` (under 50 words, or
    over half of the words in repeated 3-word windows), the whole-document
    ``ratio``, the share ``bad_chunks`` of 2 KB chunks outside their band, and
    ``kept``, which also needs at most 30 symbols for every 100 words. Null and empty texts have counts of 0 and are not kept.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=3)
        for rows, data, bounds in slices(batches):
            stats = text_statistics(data, bounds)
            n, repeats = stats["n_words"], stats["n_repeat_words"]
            failed = (n < MIN_WORDS) | (100 * repeats > MAX_REPEAT_PERCENT * n)
            marked = 100 * stats["n_symbols"] > MAX_SYMBOL_PERCENT * n
            raw = data.tobytes()
            ratio, bad, fits = zip(*(compression(packer, raw[a:b]) for a, b in zip(bounds[:-1], bounds[1:])))
            yield pa.record_batch({
                "doc_id": rows.column("doc_id").cast(pa.int64()), **{k: stats[k].astype(np.int64) for k in _STATS},
                "base_failed": failed, "ratio": np.array(ratio), "bad_chunks": np.array(bad), "kept": ~failed & ~marked & np.array(fits),
            })

    return docs.select("doc_id", "text").mapInArrow(judge, _SCHEMA)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality verdict and counts of every document."""
    return quality_rules(spark.read.parquet(f"{root}/documents.parquet"))


def keep_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents that pass the quality rules, with all their columns; a null ``doc_id`` is never kept."""
    kept = [c for c in docs.columns]

    def passing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=3)
        for rows, data, bounds in slices(batches):
            stats = text_statistics(data, bounds)
            n, repeats = stats["n_words"], stats["n_repeat_words"]
            good = (n >= MIN_WORDS) & (100 * repeats <= MAX_REPEAT_PERCENT * n) & (100 * stats["n_symbols"] <= MAX_SYMBOL_PERCENT * n)
            good &= pc.is_valid(rows.column("doc_id")).to_numpy(zero_copy_only=False)
            for i in np.flatnonzero(good):
                good[i] = compression(packer, data[bounds[i]:bounds[i + 1]].tobytes())[2]
            yield rows.filter(pa.array(good))

    return docs.select(*kept).mapInArrow(passing, docs.schema)
