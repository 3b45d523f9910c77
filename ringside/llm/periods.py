"""Runs of words that repeat with a period, found by block convolution.

A chunk of texts is one sequence of word numbers.  For periods from B to 2B - 1,
B a power of two, the sequence is cut into blocks of B words.  A run that
repeats four times holds a whole block together with the same block one period
later, so every run is found from a block and the distance to where it occurs
again.  A number-theoretic transform gives the exact sum of squared differences
between a block and each place of the window behind it; where it is zero, the
block occurs, and the stretch that repeats at that distance is followed to both
ends.  Only blocks whose every word occurs again within that window are
transformed, as no other block can occur there.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ringside.llm.arrow import map_texts

#: Repetitions, and words, that a run has at least.
REPEATS, SHORTEST = 4, 6
#: Primes whose multiplicative group has a subgroup of size 2^25 or more, each with a generator of the group.
PRIMES = ((2013265921, 31), (469762049, 3), (2113929217, 5))
#: Numbers transformed together, at most, unless one block needs more.
TOGETHER = 1 << 18


@lru_cache(maxsize=64)
def _powers(prime: int, generator: int, size: int) -> np.ndarray:
    """The first ``size / 2`` powers of an element of order ``size``."""
    out, step = np.ones(1, np.uint64), pow(generator, (prime - 1) // size, prime)
    while len(out) < size // 2:
        out = np.concatenate([out, out * np.uint64(pow(step, len(out), prime)) % np.uint64(prime)])
    return out


def _forward(x: np.ndarray, prime: int, generator: int) -> np.ndarray:
    """Transform each row; the result stands in bit-reversed order."""
    rows, size = x.shape
    p, w = np.uint64(prime), _powers(prime, generator, size)
    half = size // 2
    while half:
        pair = x.reshape(rows, -1, 2, half)
        a, b = pair[:, :, 0], pair[:, :, 1]
        x = np.stack([(a + b) % p, (a + p - b) * w[::size // (2 * half)] % p], axis=2).reshape(rows, size)
        half //= 2
    return x


def _backward(x: np.ndarray, prime: int, generator: int) -> np.ndarray:
    """Undo :func:`_forward`."""
    rows, size = x.shape
    p, w = np.uint64(prime), _powers(prime, pow(generator, -1, prime), size)
    half = 1
    while half < size:
        pair = x.reshape(rows, -1, 2, half)
        a, b = pair[:, :, 0], pair[:, :, 1] * w[::size // (2 * half)] % p
        x = np.stack([(a + b) % p, (a + p - b) % p], axis=2).reshape(rows, size)
        half *= 2
    return x * np.uint64(pow(size, -1, prime)) % p


def occurrences(blocks: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Whether each block (a row of B numbers) stands at place 0 to B - 1 of its window (a row of 2B numbers)."""
    size = blocks.shape[1]
    labels = np.unique(np.concatenate([blocks, windows], axis=1), return_inverse=True)[1].reshape(len(blocks), -1)
    x, y = labels[:, :size].astype(np.uint64), labels[:, size:].astype(np.uint64)
    most, known = size * int(labels.max()) ** 2, 1
    same = np.ones((len(blocks), size), bool)
    for prime, generator in PRIMES:
        # A sum below the product of the primes is zero if it is zero by each of them.
        if known > most:
            break
        known *= prime
        p = np.uint64(prime)
        turned = np.zeros_like(y)
        turned[:, 0], turned[:, size + 1:] = x[:, 0], x[:, :0:-1]
        product = _forward(turned, prime, generator) * _forward(y, prime, generator) % p
        both = _backward(product, prime, generator)[:, :size]
        squares = np.cumsum(np.pad(y * y % p, ((0, 0), (1, 0))), axis=1, dtype=np.uint64)
        alone = (x * x % p).sum(1, dtype=np.uint64)[:, None] + squares[:, size:-1] - squares[:, :size]
        same &= alone % p == 2 * both % p
    return same


def _stretch(words: np.ndarray, at: int, distance: int) -> tuple[int, int]:
    """The longest stretch around ``at`` in which words ``distance`` apart are equal."""
    end, step = at, 64
    while True:
        ahead = words[end + distance:end + distance + step]
        differ = np.flatnonzero(words[end:end + len(ahead)] != ahead)
        end += int(differ[0]) if len(differ) else len(ahead)
        if len(differ) or len(ahead) < step:
            break
        step *= 2
    start, step = at, 64
    while start:
        behind = words[max(0, start - step):start]
        differ = np.flatnonzero(behind != words[start - len(behind) + distance:start + distance])
        start -= len(behind) - 1 - int(differ[-1]) if len(differ) else len(behind)
        if len(differ):
            break
        step *= 2
    return start, end + distance


def find_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run in a sequence of word numbers (0 or more), by start, then period.

    The period is the smallest of the stretch, the stretch can't be longer, and
    it has at least six words and four periods.
    """
    n = len(words)
    order = np.argsort(words, kind="stable")
    again = np.full(n, n, np.int64)  # distance to the word's next occurrence
    follows = words[order][1:] == words[order][:-1]
    again[order[:-1][follows]] = np.diff(order)[follows]
    padded = np.concatenate([words, np.full(n // 2 + 3, -1, np.int64)])
    runs: dict[tuple[int, int], int] = {}
    period_at, end_at = np.zeros(n, np.int64), np.zeros(n, np.int64)
    size, furthest = 1, again
    while REPEATS * size <= n:
        live = np.flatnonzero(furthest < 2 * size) * size
        reached: dict[int, int] = {}
        found = []
        for part in np.array_split(live, max(1, len(live) * 2 * size // TOGETHER)):
            if len(part):
                place = part[:, None] + np.arange(3 * size)
                row, shift = np.nonzero(occurrences(padded[place[:, :size]], padded[place[:, size:]]))
                start, distance = part[row], shift + size
                # Inside a run of smaller period, distances that are its multiples lead back to that run.
                old = period_at[start]
                new = (old == 0) | (distance % np.maximum(old, 1) > 0) | (end_at[start] < start + distance + size)
                found += zip(start[new].tolist(), distance[new].tolist())
        for at, distance in found:
            if at < reached.get(distance, 0):
                continue
            start, end = _stretch(words, at, distance)
            reached[distance] = end - distance
            if end - start >= max(SHORTEST, REPEATS * distance) and (start, end) not in runs:
                runs[start, end] = distance
                period_at[start:end], end_at[start:end] = distance, end
        size *= 2
        pairs = len(furthest) // 2
        furthest = np.maximum(furthest[:2 * pairs:2], furthest[1:2 * pairs:2])
    return sorted((start, end - start, period) for (start, end), period in runs.items())


def _find() -> Callable[[pa.Array], list]:
    def find(texts: pa.Array) -> list:
        split = pc.ascii_split_whitespace(texts)
        said = split.flatten()
        real = pc.not_equal(said, "").to_numpy(zero_copy_only=False)
        offsets = split.offsets.to_numpy()
        offsets = np.concatenate([[0], np.cumsum(real)])[offsets - offsets[0]]
        coded = pc.dictionary_encode(said.filter(pa.array(real)))
        codes, distinct = coded.indices.to_numpy().astype(np.int64), len(coded.dictionary)
        # A number of its own between two texts keeps runs inside their text.
        text = np.repeat(np.arange(len(texts)), np.diff(offsets))
        joined = np.empty(len(codes) + len(texts), np.int64)
        joined[np.arange(len(codes)) + text] = codes
        joined[offsets[1:] + np.arange(len(texts))] = distinct + np.arange(len(texts))
        keep = np.ones(len(joined), bool)
        runs = np.array(find_runs(joined), np.int64).reshape(-1, 3)
        for start, length, period in runs.tolist():
            keep[start + period:start + length] = False
        first = offsets[:-1] + np.arange(len(texts))
        owner = np.searchsorted(first, runs[:, 0], side="right") - 1
        keep = keep[np.arange(len(codes)) + text]
        kept = np.concatenate([[0], np.cumsum(keep)])[offsets]
        left = pa.ListArray.from_arrays(pa.array(kept, pa.int32()), coded.dictionary.take(coded.indices.filter(pa.array(keep))))
        each = pa.StructArray.from_arrays([pa.array(runs[:, 0] - first[owner]), pa.array(runs[:, 1]), pa.array(runs[:, 2])],
                                          names=["start", "length", "period"])
        ends = np.searchsorted(owner, np.arange(len(texts) + 1))
        return [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), each), pc.binary_join(left, " ")]

    return find


def find_periods(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, runs, collapsed`` for every row.

    Words are what ASCII white space separates, numbered from 0.  ``runs``
    lists ``start, length, period`` in words by start, then period.
    ``collapsed`` is the text with each run cut to its first period, its words
    joined by single spaces.  Null, empty and blank texts have no runs and
    collapse to nothing; repeated rows and ids give a row each, and other
    columns are left out.
    """
    return map_texts(docs, _find, "runs array<struct<start:long,length:long,period:long>>, collapsed string",
                     id_col=id_col, text_col=text_col)
