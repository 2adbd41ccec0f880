"""Exact token counts at every prefix of a text, by dynamic programming over its pieces.

The last token of a prefix's encoding is the one vocabulary entry that ends
there and follows the encoding of the shorter prefix without merging into it.
So one pass over a piece gives the count at each of its bytes. Pieces and their
beginnings recur, so their counts are kept: a document costs one lookup per
piece, and a new piece only the bytes after the longest beginning met before. A long
piece is counted anew each time, in memory that grows with its length only. Questions such
as "how much of this text fits into 512 tokens" are read off the stored counts.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from logweave.llm.bpe import PIECES, Vocabulary, encoding, ranks, read_vocabulary, tokenizer_file

TOKEN_LIMIT = 512
KEPTPIECES = 400_000  # pieces and prefixes whose counts a worker keeps; others are counted again when met
KEPT_BYTES = 64  # of the longest piece or prefix kept

_BLANK = regex.compile(r"\p{White_Space}+")


class PrefixCounter:
    """Counts tokens of texts and of all their prefixes under one vocabulary."""

    def __init__(self, vocabulary: Vocabulary):
        self._ranks, special = ranks(vocabulary)
        self._coder = encoding(vocabulary)
        self._special = regex.compile("|".join(map(regex.escape, special))) if special else None
        self._longest = max(map(len, self._ranks))
        self._follows: dict[tuple[bytes, bytes], bool] = {}
        self._prefixes: dict[bytes, tuple[int, int]] = {}  # count and size of the last token of each short prefix met
        self._totals: dict[str, int] = {}

    def _may_follow(self, left: bytes, right: bytes) -> bool:
        """Whether the two tokens stay apart when their bytes are encoded together."""
        known = self._follows.get((left, right))
        if known is None:
            if len(self._follows) >= KEPTPIECES:
                self._follows.clear()
            known = self._follows[left, right] = self._coder._encode_single_piece(left + right) == [self._ranks[left], self._ranks[right]]
        return known

    def piece_prefixes(self, piece: bytes) -> array:
        """Token counts of ``piece[:0]``, ``piece[:1]``, ... up to the whole piece."""
        known = min(len(piece), KEPT_BYTES)
        while known and piece[:known] not in self._prefixes:
            known -= 1
        counts, sizes = array("i", [0]), array("i", [0])  # by position: tokens up to there, and bytes of the last one
        for end in range(1, known + 1):
            count, size = self._prefixes[piece[:end]]
            counts.append(count)
            sizes.append(size)
        for end in range(known + 1, len(piece) + 1):
            for start in range(max(0, end - self._longest), end):
                token = piece[start:end]
                if token in self._ranks and (not start or self._may_follow(piece[start - sizes[start]:start], token)):
                    counts.append(counts[start] + 1)
                    sizes.append(end - start)
                    if end <= KEPT_BYTES:
                        self._prefixes[piece[:end]] = counts[end], end - start
                    break
        return counts

    def _learn(self, piece: str) -> int:
        """Count a piece not met before, or forgotten since."""
        if len(self._totals) >= KEPTPIECES:
            self._totals.clear()
        if len(self._prefixes) >= KEPTPIECES:
            self._prefixes.clear()
        raw = piece.encode()
        total = 1 if raw in self._ranks else self.piece_prefixes(raw)[-1]
        if len(raw) <= KEPT_BYTES:
            self._totals[piece] = total
        return total

    def _plain(self, text: str) -> tuple[list[str], list[int]]:
        pieces = PIECES.findall(text)
        counts = list(map(self._totals.get, pieces))
        if None in counts:
            counts = [self._learn(piece) if count is None else count for piece, count in zip(pieces, counts)]
        return pieces, counts

    def pieces(self, text: str) -> tuple[list[str], list[int]]:
        """The pieces of a text, special tokens among them, and the tokens of each."""
        if not self._special or not self._special.search(text):
            return self._plain(text)
        pieces, counts, start = [], [], 0
        for found in self._special.finditer(text):
            more, tokens = self._plain(text[start:found.start()])
            pieces += [*more, found[0]]
            counts += [*tokens, 1]
            start = found.end()
        more, tokens = self._plain(text[start:])
        return pieces + more, counts + tokens

    def fitting_bytes(self, pieces: list[str], counts: list[int], limit: int) -> int:
        """Bytes of the longest run of whole pieces from the start that has at most ``limit`` tokens.

        Cut there, the text has just these tokens. White space before a word is
        left with the word, since alone at the end it would be encoded otherwise.
        """
        fit = int(np.searchsorted(np.cumsum(counts), limit, "right"))
        while 0 < fit < len(pieces) and _BLANK.fullmatch(pieces[fit - 1]):
            fit -= 1
        return sum(len(x.encode()) for x in pieces[:fit])


@lru_cache(maxsize=2)
def prefix_counter(vocabulary: Vocabulary) -> PrefixCounter:
    """One counter per worker process, so that pieces stay known between tasks."""
    return PrefixCounter(vocabulary)


def count_tokens(docs: DataFrame, vocabulary_path: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """Count the tokens of every whole text.

    One row per row of ``docs`` with ``doc_id``, ``n_bytes`` (UTF-8),
    ``n_tokens``, ``over_limit`` (more than ``limit`` tokens) and ``fit_bytes``,
    the bytes to keep so that the text stays within the limit. Null and empty
    texts have 0 everywhere.
    """
    vocabulary = read_vocabulary(docs.sparkSession, vocabulary_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = prefix_counter(vocabulary)
        for batch in batches:
            sizes, totals, fits = [], [], []
            for value in batch.column("text"):
                text = value.as_py() or ""
                pieces, counts = counter.pieces(text)
                sizes.append(len(text.encode()))
                totals.append(sum(counts))
                fits.append(sizes[-1] if totals[-1] <= limit else counter.fitting_bytes(pieces, counts, limit))
            totals = np.array(totals, np.int64)
            yield pa.record_batch({
                "doc_id": batch.column("doc_id").cast(pa.int64()), "n_bytes": pa.array(sizes, pa.int64()), "n_tokens": totals,
                "over_limit": totals > limit, "fit_bytes": pa.array(fits, pa.int64()),
            })

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_bytes long, n_tokens long, over_limit boolean, fit_bytes long")


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of every document, and whether it exceeds 512 tokens."""
    return count_tokens(spark.read.parquet(f"{root}/documents.parquet"), tokenizer_file("byte_bpe_50k.json"))
