"""Find stretches of words that repeat with a fixed period, by block convolution.

At every scale ``B`` (1, 2, 4, ...) a text is cut into blocks of ``B`` words. A
stretch of period ``B`` to ``2B - 1`` that holds four periods has two whole blocks
in a row that occur again exactly one period later. The sum of squared
differences between a block and each place in the words after it comes from one
exact integer transform; where it is zero the block occurs again, and the
distance is a seed that is extended to both sides on the words themselves.
"""

from __future__ import annotations

import functools
from collections import defaultdict
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Repetitions that a stretch needs, and the fewest words.
LEAST_PERIODS = 4
LEAST_WORDS = 6
#: Modulus of the transforms, 119 * 2^23 + 1, and a generator of its units.
PRIME = 998_244_353
ROOT = 3
#: Numbers transformed at once.
SLICE = 1 << 19


@functools.cache
def _roots(half: int, inverse: bool) -> np.ndarray:
    """Powers of a root of unity of order ``2 * half``."""
    step = pow(ROOT, (PRIME - 1) // (2 * half), PRIME)
    if inverse:
        step = pow(step, -1, PRIME)
    powers = np.ones(half, np.int64)
    done = 1
    while done < half:
        powers[done:2 * done] = powers[:done] * pow(step, done, PRIME) % PRIME
        done *= 2
    return powers


def _forward(rows: np.ndarray) -> np.ndarray:
    """Number-theoretic transform of each row, left in bit-reversed order."""
    size = rows.shape[1]
    half = size // 2
    while half:
        pairs = rows.reshape(-1, 2, half)
        low, high = pairs[:, 0], pairs[:, 1]
        rows = np.stack([(low + high) % PRIME, (low - high) % PRIME * _roots(half, False) % PRIME], axis=1)
        half //= 2
    return rows.reshape(-1, size)


def _backward(rows: np.ndarray) -> np.ndarray:
    """Inverse of ``_forward``."""
    size = rows.shape[1]
    half = 1
    while half < size:
        pairs = rows.reshape(-1, 2, half)
        low, high = pairs[:, 0], pairs[:, 1] * _roots(half, True) % PRIME
        rows = np.stack([(low + high) % PRIME, (low - high) % PRIME], axis=1)
        half *= 2
    return rows.reshape(-1, size) * pow(size, -1, PRIME) % PRIME


def block_distances(words: np.ndarray, blocks: np.ndarray, size: int) -> np.ndarray:
    """For each block, whether it may occur again ``size + k`` words later, for ``k`` below ``size``.

    ``words`` are numbers of distinct words. They are folded into so small a
    range that every sum stays below the modulus and is exact; the fold can add
    an occurrence but never hides one.
    """
    span = isqrt((PRIME - 1) // size)
    folded = np.zeros(len(words) + 3 * size, np.int64)
    folded[:len(words)] = words * 40_503 % span + 1 if span > 1 else 1
    found = np.empty((len(blocks), size), bool)
    rows = max(1, SLICE // (2 * size))
    for at in range(0, len(blocks), rows):
        starts = blocks[at:at + rows, None] * size
        block = folded[starts + np.arange(size)]
        later = folded[starts + np.arange(size, 3 * size)]
        later[:, -1] = 0
        turned = np.zeros_like(later)
        turned[:, :size] = block[:, ::-1]
        products = _backward(_forward(turned) * _forward(later) % PRIME)[:, size - 1:2 * size - 1]
        squares = np.concatenate([np.zeros((len(starts), 1), np.int64), np.cumsum(later ** 2, axis=1)], axis=1)
        differences = (block ** 2).sum(axis=1)[:, None] + squares[:, size:2 * size] - squares[:, :size] - 2 * products
        found[at:at + rows] = differences == 0
    return found


def _equal_length(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading elements of both are equal."""
    end, at, step = min(len(a), len(b)), 0, 64
    while at < end:
        stop = min(at + step, end)
        differs = a[at:stop] != b[at:stop]
        if differs.any():
            return at + int(differs.argmax())
        at, step = stop, step * 2
    return end


def _has_shorter_period(words: np.ndarray, start: int, period: int) -> bool:
    """Whether a stretch of at least two periods also repeats with a divisor of its period."""
    rest, factor = period, 2
    while rest > 1:
        if factor * factor > rest:
            factor = rest
        if rest % factor == 0:
            step = period // factor
            if np.array_equal(words[start:start + period], words[start + step:start + step + period]):
                return True
            while rest % factor == 0:
                rest //= factor
        factor += 1
    return False


def _next_equal(words: np.ndarray) -> np.ndarray:
    """Steps from each word to its next occurrence; more than the length where there is none."""
    n = len(words)
    order = np.sort(words << 32 | np.arange(n))
    places = order & 0xFFFFFFFF
    steps = np.full(n, 2 * n + 2)
    same = order[1:] >> 32 == order[:-1] >> 32
    steps[places[:-1][same]] = (places[1:] - places[:-1])[same]
    return steps


def find_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """All runs ``(start, length, period)`` of numbered words, by start and period.

    A run repeats with its smallest period at least ``LEAST_PERIODS`` times, has
    at least ``LEAST_WORDS`` words, and cannot be extended.
    """
    n, size = len(words), 1
    runs: list[tuple[int, int, int]] = []
    if n < LEAST_WORDS:
        return runs
    reach = _next_equal(words)  # the farthest next occurrence of a word, block by block
    while LEAST_PERIODS * size <= n:
        near = reach < 2 * size
        for start, length, _ in runs:  # inside a run, blocks occur again at multiples of its period only
            if length >= 3 * size:
                near[-(-start // size):(start + length - 3 * size) // size + 1] = False
        pairs = near[:-1] & near[1:]
        if pairs.any():
            near[1:-1] &= pairs[:-1] | pairs[1:]
            near[0] &= pairs[0]
            near[-1] &= pairs[-1]
            runs += _runs_of_scale(words, np.flatnonzero(near), size)
        half = len(reach) // 2
        reach = np.maximum(reach[:2 * half:2], reach[1:2 * half:2])
        size *= 2
    return sorted(runs, key=lambda r: (r[0], r[2]))


def _runs_of_scale(words: np.ndarray, blocks: np.ndarray, size: int) -> list[tuple[int, int, int]]:
    """Runs with a period from ``size`` to ``2 * size - 1``."""
    again = block_distances(words, blocks, size)
    twice = again[:-1] & again[1:] & (np.diff(blocks) == 1)[:, None]
    found = []
    seen, last = 0, -1
    for k, row in zip(*np.nonzero(twice.T)):
        period, at = size + int(k), int(blocks[row]) * size
        if period == last and at < seen:
            continue
        later = _equal_length(words[at:], words[at + period:])
        earlier = _equal_length(words[:at][::-1], words[:at + period][::-1]) if later else 0
        last, seen = period, at + later
        start, length = at - earlier, earlier + later + period
        if length >= max(LEAST_WORDS, LEAST_PERIODS * period) and not _has_shorter_period(words, start, period):
            found.append((start, length, period))
    return found


def _runs_of_text(text: bytes) -> tuple[int, list[tuple[int, int, int]], bytes]:
    """Number of words, runs, and the words left when each run keeps its first period only."""
    words = text.split()
    numbers: defaultdict[bytes, int] = defaultdict()
    numbers.default_factory = numbers.__len__
    runs = find_runs(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)))
    if runs:
        kept = np.ones(len(words), bool)
        for start, length, period in runs:
            kept[start + period:start + length] = False
        return len(words), runs, b" ".join([words[i] for i in np.flatnonzero(kept)])
    return len(words), runs, b" ".join(words)


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Add ``n_words``, ``runs`` and ``collapsed`` to each document.

    Words are split at blanks (space, tab, line and page breaks) and numbered from
    0. ``runs`` holds ``(start, length, period)`` by start and period;
    ``collapsed`` is the text with one period of each run, its words joined by
    one space. A null or blank text has no words, no runs and an empty
    ``collapsed``. Each row stands for itself, so repeated rows and ids are
    treated alike; columns of these three names are replaced.
    """
    @F.arrow_udf("struct<n_words: long, runs: array<struct<start: long, length: long, period: long>>, collapsed: binary>")
    def found(texts: pa.Array) -> pa.Array:
        counts, runs, kept = [], [], []
        for text in texts:
            n, of_text, left = _runs_of_text(text.as_py() or b"")
            counts.append(n)
            runs.append(of_text)
            kept.append(left)
        flat = np.array([r for rows in runs for r in rows], np.int64).reshape(-1, 3)
        ends = np.cumsum([0, *map(len, runs)]).astype(np.int32)
        structs = pa.StructArray.from_arrays([pa.array(c) for c in flat.T], names=["start", "length", "period"])
        return pa.StructArray.from_arrays(
            [pa.array(counts, pa.int64()), pa.ListArray.from_arrays(pa.array(ends), structs), pa.array(kept, pa.binary())],
            names=["n_words", "runs", "collapsed"])

    done = docs.withColumn("_found", found(F.col("text").cast("binary")))
    return done.withColumns({"n_words": F.col("_found.n_words"), "runs": F.col("_found.runs"),
                             "collapsed": F.col("_found.collapsed").cast("string")}).drop("_found")
