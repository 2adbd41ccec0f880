"""A bidirectional LSTM in numpy that labels each text block of a page as main text or not.

It reads a page's blocks in both directions, so a block is judged by what stands
before and after it. A block is given as the sum of vectors of the names on its
element path, the hashed words of its text, and a few measures.
"""

from __future__ import annotations

import re
from functools import lru_cache
from typing import NamedTuple
from zlib import crc32

import numpy as np

from logweave.llm.html_blocks import Block
from logweave.llm.text_arrays import LOWER, RangeHasher, words

PATH_SIZE, WORD_SIZE, MEASURES, HIDDEN = 48, 32, 5, 16
INPUT = PATH_SIZE + WORD_SIZE + MEASURES
_NAME = re.compile(r"[a-z]+")


class Labeller(NamedTuple):
    """Weights: per direction the input, recurrent and bias terms of the four gates; then the output layer."""

    inputs: np.ndarray  # 2 x INPUT x 4 HIDDEN
    recurrent: np.ndarray  # 2 x HIDDEN x 4 HIDDEN
    biases: np.ndarray  # 2 x 4 HIDDEN
    output: np.ndarray  # 2 HIDDEN + 1


@lru_cache(maxsize=20_000)
def _name_vector(name: str) -> np.ndarray:
    return np.random.default_rng(crc32(name.encode())).choice([-1.0, 1.0], PATH_SIZE) / np.sqrt(PATH_SIZE)


@lru_cache(maxsize=20_000)
def _path_vector(path: tuple[str, ...]) -> np.ndarray:
    names = {name for element in path for name in _NAME.findall(element)} - {"html", "body"}
    return sum((_name_vector(name) for name in sorted(names)), np.zeros(PATH_SIZE))


def features(blocks: list[Block]) -> np.ndarray:
    """One input row per block."""
    if not blocks:
        return np.zeros((0, INPUT))
    texts = [block.text.encode() for block in blocks]
    bounds = np.concatenate([[0], np.cumsum([len(x) for x in texts])])
    data = LOWER[np.frombuffer(b"".join(texts), np.uint8)]
    found = words(data, bounds)
    hashes = RangeHasher(data)(found.starts, found.ends)
    counts = np.diff(found.first)
    cell = np.repeat(np.arange(len(blocks)), counts) * WORD_SIZE + (hashes % np.uint64(WORD_SIZE)).astype(np.int64)
    sign = 1.0 - 2.0 * ((hashes >> np.uint64(40)) & np.uint64(1))
    bag = np.bincount(cell, sign, len(blocks) * WORD_SIZE).reshape(-1, WORD_SIZE)
    bag /= np.maximum(np.linalg.norm(bag, axis=1, keepdims=True), 1)
    stops = np.add.reduceat(np.isin(data, np.frombuffer(b".,;:!?", np.uint8)).astype(float), bounds[:-1])
    measures = np.stack([
        np.log1p(counts) / 3, [block.link_share for block in blocks], stops / np.maximum(counts, 1),
        [len(block.path) / 8 for block in blocks], [float(block.text[:1] == "\N{COPYRIGHT SIGN}") for block in blocks],
    ], 1)
    return np.concatenate([np.stack([_path_vector(block.path) for block in blocks]), bag, measures], 1)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _steps(first: np.ndarray, sizes: np.ndarray, backwards: bool) -> list[np.ndarray]:
    """Rows read at each step, for pages sorted from the longest on: shorter pages drop out at the end."""
    active = np.searchsorted(-sizes, -np.arange(sizes[0] if len(sizes) else 0), "left")
    return [(first + sizes - 1 - t if backwards else first + t)[:n] for t, n in enumerate(active)]


def _run(model: Labeller, rows: np.ndarray, first: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, list]:
    """Hidden states of both directions for every block, and what training needs of each step."""
    states, memory = np.zeros((len(rows), 2 * HIDDEN)), []
    for side in (0, 1):
        gates = rows @ model.inputs[side] + model.biases[side]
        hidden = cell = np.zeros((len(first), HIDDEN))
        for at in _steps(first, sizes, side == 1):
            before, carried = hidden[:len(at)], cell[:len(at)]
            total = gates[at] + before @ model.recurrent[side]
            gate, new = _sigmoid(total[:, :3 * HIDDEN]), np.tanh(total[:, 3 * HIDDEN:])
            take, keep, show = gate[:, :HIDDEN], gate[:, HIDDEN:2 * HIDDEN], gate[:, 2 * HIDDEN:]
            cell = keep * carried + take * new
            hidden = show * np.tanh(cell)
            states[at, side * HIDDEN:(side + 1) * HIDDEN] = hidden
            memory.append((side, at, before, carried, take, keep, show, new, cell))
    return states, memory


def _by_length(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    first = np.concatenate([[0], np.cumsum(sizes)])[:-1]
    order = np.argsort(-sizes, kind="stable")
    order = order[sizes[order] > 0]
    return first[order], sizes[order]


def label(model: Labeller, rows: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Probability of being main text for each block of pages with ``sizes`` blocks."""
    states, _ = _run(model, rows, *_by_length(sizes))
    return _sigmoid(states @ model.output[:-1] + model.output[-1])


def _gradient(model: Labeller, rows: np.ndarray, first: np.ndarray, sizes: np.ndarray, target: np.ndarray) -> Labeller:
    states, memory = _run(model, rows, first, sizes)
    error = (_sigmoid(states @ model.output[:-1] + model.output[-1]) - target) / len(target)
    slopes = Labeller(*(np.zeros_like(x) for x in model))
    slopes.output[:-1], slopes.output[-1] = states.T @ error, error.sum()
    to_states = error[:, None] * model.output[:-1]
    for side in (0, 1):
        gates = np.zeros((len(rows), 4 * HIDDEN))
        to_hidden = to_cell = np.zeros((0, HIDDEN))
        for _, at, before, carried, take, keep, show, new, cell in reversed([x for x in memory if x[0] == side]):
            grown = ((0, len(at) - len(to_hidden)), (0, 0))
            to_hidden = np.pad(to_hidden, grown) + to_states[at, side * HIDDEN:(side + 1) * HIDDEN]
            bent = np.tanh(cell)
            to_cell = np.pad(to_cell, grown) + to_hidden * show * (1 - bent**2)
            gates[at] = np.concatenate([
                to_cell * new * take * (1 - take), to_cell * carried * keep * (1 - keep),
                to_hidden * bent * show * (1 - show), to_cell * take * (1 - new**2),
            ], 1)
            slopes.recurrent[side] += before.T @ gates[at]
            to_hidden, to_cell = gates[at] @ model.recurrent[side].T, to_cell * keep
        slopes.inputs[side] += rows.T @ gates
        slopes.biases[side] += gates.sum(0)
    return slopes


def train(pages: list[tuple[list[Block], list[bool]]], steps: int = 160, rate: float = 0.02) -> Labeller:
    """Fit a labeller to pages whose blocks are marked as main text or not (Adam, all pages per step)."""
    random = np.random.default_rng(5)
    model = Labeller(
        random.normal(0, INPUT**-0.5, (2, INPUT, 4 * HIDDEN)), random.normal(0, HIDDEN**-0.5, (2, HIDDEN, 4 * HIDDEN)),
        np.zeros((2, 4 * HIDDEN)), random.normal(0, 0.1, 2 * HIDDEN + 1),
    )
    rows = np.concatenate([features(found) for found, _ in pages])
    target = np.array([mark for _, marks in pages for mark in marks], float)
    first, sizes = _by_length(np.array([len(found) for found, _ in pages]))
    means, squares = ([np.zeros_like(x) for x in model] for _ in range(2))
    for step in range(1, steps + 1):
        for x, slope, mean, square in zip(model, _gradient(model, rows, first, sizes, target), means, squares):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            x -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return model
