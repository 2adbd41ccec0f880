"""Byte-level BPE with the tiktoken library, from local vocabulary files.

A vocabulary is read once where the job starts and travels to the tasks as
bytes, so executors need no path. ``.tiktoken`` files list ranks; ``.json``
files of the tokenizers library hold the same kind of vocabulary, written in
printable characters, and may add special tokens that match anywhere in a text.
"""

from __future__ import annotations

import base64
import json
import os
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import regex
import tiktoken
from pyspark.sql import SparkSession

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The same, with white space as the library defines it.
PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
LONG_TEXT = 1 << 16
# White space after anything else always begins a new piece, so a text may be cut before it.
_SAFE_CUT = regex.compile(r"(?<=\S)(?=[ \t\n\r])")


class Vocabulary(NamedTuple):
    """A vocabulary file's content and its kind, small enough to send with every task."""

    content: bytes
    is_json: bool


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one the environment variable TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_vocabulary(spark: SparkSession, path: str) -> Vocabulary:
    """Read a vocabulary from a local path, or from any store Spark reads when ``path`` is a URI."""
    if "://" in path:
        content = bytes(spark.read.format("binaryFile").load(path).first().content)
    else:
        with open(path, "rb") as file:
            content = file.read()
    return Vocabulary(content, path.endswith(".json"))


def _printable_bytes() -> dict[str, int]:
    """The character that stands for each byte in a .json vocabulary: itself if it shows, else one from 256 on."""
    shown = [b for b in range(256) if 0x21 <= b <= 0x7E or (b >= 0xA1 and b != 0xAD)]
    hidden = sorted(set(range(256)) - set(shown))
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


@lru_cache(maxsize=4)
def ranks(vocabulary: Vocabulary) -> tuple[dict[bytes, int], dict[str, int]]:
    """Token bytes to ids, and special tokens to ids."""
    if not vocabulary.is_json:
        pairs = (line.split() for line in vocabulary.content.splitlines() if line.strip())
        return {base64.b64decode(token): int(rank) for token, rank in pairs}, {}
    file = json.loads(vocabulary.content)
    special = {x["content"]: x["id"] for x in file["added_tokens"]}
    letters = _printable_bytes()
    tokens = {bytes(letters[c] for c in word): n for word, n in file["model"]["vocab"].items() if word not in special}
    return tokens, special


@lru_cache(maxsize=4)
def encoding(vocabulary: Vocabulary) -> tiktoken.Encoding:
    """The tiktoken encoding of a vocabulary, made once per worker process."""
    tokens, special = ranks(vocabulary)
    return tiktoken.Encoding("local", pat_str=SPLIT_PATTERN, mergeable_ranks=tokens, special_tokens=special)


def safe_parts(text: str, size: int = LONG_TEXT) -> Iterator[str]:
    """Cut a long text where no piece of the split pattern can reach across."""
    start = 0
    while len(text) - start > size:
        cut = _SAFE_CUT.search(text, start + size)
        if cut is None:
            break
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def _encode_part(coder: tiktoken.Encoding, part: str) -> np.ndarray:
    """Token ids of a part. One that could not be cut holds a very long piece, which the library's own splitter may give up on."""
    if len(part) <= 2 * LONG_TEXT:
        return coder.encode_to_numpy(part, allowed_special="all")
    ids = [np.array(coder._encode_single_piece(piece.encode()), np.uint32) for piece in PIECES.findall(part)]
    return np.concatenate(ids)


def encode(coder: tiktoken.Encoding, text: str) -> np.ndarray:
    """Token ids of a whole text as unsigned 32-bit integers, special tokens recognised where they stand."""
    if len(text) <= LONG_TEXT:
        return coder.encode_to_numpy(text, allowed_special="all")
    if any(token in text for token in coder.special_tokens_set):
        parts = regex.split("(" + "|".join(map(regex.escape, coder.special_tokens_set)) + ")", text)
    else:
        parts = [text]
    return np.concatenate([_encode_part(coder, x) for part in parts for x in safe_parts(part)])
