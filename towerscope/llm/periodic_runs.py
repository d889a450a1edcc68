"""Runs of words that repeat with a period, found by convolving blocks of a text with what follows them.

A run is a stretch of consecutive words with smallest period q, at least 3 q and 24 words
long, that no neighbouring word extends.  For every scale B = 8, 16, 32, ... a run with a
period from B to 2 B - 1 holds a whole block of B aligned words and its copy one period on.
The sum of squared differences between a block and every place in the window after it is
one convolution, computed with whole numbers modulo a prime; where it is zero, the distance
is a candidate period, which is extended word by word in both directions.
"""

from __future__ import annotations

import re
from functools import lru_cache
from hashlib import sha256
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from towerscope.llm.common import map_batches, replace_columns

WORD = re.compile(r"[^ \t-\r]+")
#: Periods that a run holds at least, and words.
LEAST_PERIODS, LEAST_WORDS = 3, 24
FIRST_BLOCK = 8
#: A prime with roots of unity for all lengths up to 2 ** 23, and a generator of its numbers.
PRIME, GENERATOR = 998_244_353, 3
#: Numbers transformed at once.
BATCH_NUMBERS = 1 << 20


class Run(NamedTuple):
    start: int
    length: int
    period: int


@lru_cache(maxsize=64)
def _roots(length: int, inverse: bool) -> np.ndarray:
    """Powers of a root of unity of order ``length``, for half a transform."""
    root = pow(GENERATOR, (PRIME - 1) // length, PRIME)
    root = pow(root, -1, PRIME) if inverse else root
    powers = np.ones(1, np.int64)
    while len(powers) < length // 2:
        powers = np.concatenate([powers, powers * pow(root, len(powers), PRIME) % PRIME])
    return powers


def _transform(rows: np.ndarray) -> np.ndarray:
    """Number-theoretic transform of each row; the result is in bit-reversed order."""
    n = half = rows.shape[1]
    while half > 1:
        half //= 2
        parts = rows.reshape(len(rows), -1, 2, half)
        low, high = parts[:, :, 0], parts[:, :, 1]
        rows = np.stack([(low + high) % PRIME, (low - high) % PRIME * _roots(2 * half, False) % PRIME], axis=2)
    return rows.reshape(-1, n)


def _back(rows: np.ndarray) -> np.ndarray:
    """The rows whose transforms, in bit-reversed order, are given."""
    n, half = rows.shape[1], 1
    while half < n:
        parts = rows.reshape(len(rows), -1, 2, half)
        low, high = parts[:, :, 0], parts[:, :, 1] * _roots(2 * half, True) % PRIME
        rows = np.stack([(low + high) % PRIME, (low - high) % PRIME], axis=2)
        half *= 2
    return rows.reshape(-1, n) * pow(n, -1, PRIME) % PRIME


def _matches(words: np.ndarray, blocks: np.ndarray, size: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Where each block of ``size`` words occurs again from ``least`` to 2 * size - 1 words on: block starts, distances.

    Past the end of the text stand numbers that no word has.
    """
    places = 2 * size - least
    width = size + places - 1
    length = 1 << (width - 1).bit_length()
    padded = np.concatenate([words, words.max() + 1 + np.arange(3 * size)])
    starts, distances = [], []
    for at in range(0, len(blocks), max(1, BATCH_NUMBERS // length)):
        some = blocks[at:at + max(1, BATCH_NUMBERS // length)]
        block = np.zeros((len(some), length), np.int64)
        block[:, :size] = padded[some[:, None] + np.arange(size - 1, -1, -1)]
        window = np.zeros((len(some), length), np.int64)
        window[:, :width] = padded[some[:, None] + least + np.arange(width)]
        products = _back(_transform(block) * _transform(window) % PRIME)[:, size - 1:size - 1 + places]
        squares = np.concatenate([np.zeros((len(some), 1), np.int64), np.cumsum(window[:, :width] ** 2 % PRIME, axis=1)], axis=1)
        ours = (block ** 2 % PRIME).sum(axis=1)[:, None]
        differences = (ours + squares[:, size:size + places] - squares[:, :places] - 2 * products) % PRIME
        row, distance = np.nonzero(differences == 0)
        starts.append(some[row])
        distances.append(distance + least)
    return np.concatenate(starts), np.concatenate(distances)


def _equal_ahead(words: np.ndarray, at: int, distance: int) -> int:
    """How many words from ``at`` on equal those ``distance`` later."""
    n, end, step = len(words) - distance, at, 16
    while end < n:
        stop = min(end + step, n)
        differ = words[end:stop] != words[end + distance:stop + distance]
        if differ.any():
            return end + int(differ.argmax()) - at
        end, step = stop, step * 2
    return end - at


def _extended(words: np.ndarray, backwards: np.ndarray, at: int, period: int) -> tuple[int, int]:
    """Start and end of the longest stretch around ``at`` that has the period."""
    after = _equal_ahead(words, at, period)
    before = _equal_ahead(backwards, len(words) - at - period, period)
    return at - before, at + after + period


def _recurs_within(words: np.ndarray) -> np.ndarray:
    """How far on each word occurs again; the length of the text if it doesn't."""
    order = np.argsort(words, kind="stable")
    ahead = np.full(len(words), len(words))
    same = words[order[1:]] == words[order[:-1]]
    ahead[order[:-1][same]] = (order[1:] - order[:-1])[same]
    return ahead


def find_runs(words: np.ndarray) -> list[Run]:
    """All runs of a text, given as one small number from 0 up per distinct word; by start, then period.

    A block isn't transformed if one of its words doesn't recur within the window, as then nothing
    matches there, or if block and window lie inside a run found before.
    """
    n = len(words)
    periods: dict[tuple[int, int], int] = {}
    if n < LEAST_WORDS:
        return []
    ahead, backwards = _recurs_within(words), words[::-1]
    size = FIRST_BLOCK
    while size == FIRST_BLOCK or LEAST_PERIODS * size <= n:
        least = 1 if size == FIRST_BLOCK else size
        # A match inside a run with a shorter period can't begin one of its own.
        reach = np.zeros(n, np.int64)
        for start, end in periods:
            reach[start] = max(reach[start], end)
        reach = np.maximum.accumulate(reach)
        blocks = np.arange(0, n - size + 1, size)
        recurs = ahead[:n // size * size].reshape(-1, size).max(axis=1, initial=0) < 2 * size
        blocks = blocks[recurs & (reach[blocks] < blocks + 3 * size - 1)]
        if len(blocks):
            starts, distances = _matches(words, blocks, size, least)
            known = reach[starts] >= starts + distances + size
            # Of matches in neighbouring blocks at one distance, the first stands for all.
            place = distances * (n + size) + starts
            new = np.flatnonzero(~known & ~np.isin(place - size, place))
            for i in new[np.argsort(distances[new], kind="stable")]:
                period = int(distances[i])
                start, end = _extended(words, backwards, int(starts[i]), period)
                if end - start >= max(LEAST_WORDS, LEAST_PERIODS * period):
                    periods.setdefault((start, end), period)
        size *= 2
    return sorted(Run(start, end - start, period) for (start, end), period in periods.items())


def kept_words(n: int, runs: list[Run]) -> np.ndarray:
    """Which of n words stay when every run is cut to its first period."""
    change = np.zeros(n + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return np.cumsum(change[:n]) == 0


def _numbered(words: list[str]) -> np.ndarray:
    numbers = {word: number for number, word in enumerate(dict.fromkeys(words))}
    return np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))


def _analysed(text: str | None) -> tuple[list[str], list[Run]]:
    words = WORD.findall(text or "")
    return words, find_runs(_numbered(words))


def _collapsed(words: list[str], runs: list[Run]) -> str:
    if runs:
        words = [words[i] for i in np.flatnonzero(kept_words(len(words), runs))]
    return " ".join(words)


def without_repetition(docs: DataFrame) -> DataFrame:
    """``docs`` with every periodic run of words cut to its first period.

    Only texts with a run change; their words are then joined by single spaces.
    """
    def start():
        def work(batch):
            texts = batch.column("text").to_pylist()
            for i, (words, runs) in enumerate(map(_analysed, texts)):
                if runs:
                    texts[i] = _collapsed(words, runs)
            yield replace_columns(batch, text=texts)
        return work
    return map_batches(docs, docs.schema, start)


DIGEST = ("doc_id bigint, n_runs bigint, start bigint, length bigint, period bigint, exponent_milli bigint, "
          "runs_sha256 string, collapsed_sha256 string")


def run_digest(docs: DataFrame) -> DataFrame:
    """One row per document: how many runs it has, the one with most periods, and hashes of all runs and of the text without them.

    Among runs with equally many periods the first counts, then the one with the smaller period.  A
    text without runs (null and empty ones too) has nulls for the run; null ids are kept.
    """
    def start():
        def work(batch):
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                words, runs = _analysed(text)
                listing = "".join(f"{start},{length},{period}\n" for start, length, period in runs)
                top = None
                for run in runs:  # compared as fractions, in whole numbers
                    if top is None or run.length * top.period > top.length * run.period:
                        top = run
                best = (*top, 1000 * top.length // top.period) if top else (None,) * 4
                rows.append((doc_id, len(runs), *best, sha256(listing.encode()).hexdigest(),
                             sha256(_collapsed(words, runs).encode()).hexdigest()))
            names = [field.split()[0] for field in DIGEST.split(", ")]
            yield dict(zip(names, map(list, zip(*rows)))) if rows else {name: [] for name in names}
        return work
    return map_batches(docs.select("doc_id", "text"), DIGEST, start)
