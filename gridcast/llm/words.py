"""Vectorised word handling over Arrow string columns.

All functions work on the UTF-8 bytes of a whole Arrow batch at once, so the
cost per word is a few array operations instead of Python calls.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

BATCH_BYTES = 4 << 20
BLOCK_BYTES = 1 << 20

#: Bytes outside ``[\x20\x09-\x0D]``: words separated by ASCII white space.
NON_SPACE = np.ones(256, dtype=bool)
NON_SPACE[[0x20, *range(0x09, 0x0E)]] = False

#: Bytes of ``[^\x00-\x2F\x3A-\x60\x7B-\x7F]``: digits, a-z and non-ASCII letters.
LETTERS_DIGITS = np.zeros(256, dtype=bool)
LETTERS_DIGITS[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

#: Lower-cases A-Z only.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0x5851F42D4C957F2D
_BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers: tuple[np.ndarray, np.ndarray] = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def bound_batches(spark: SparkSession) -> None:
    """Bound Arrow batches by bytes, as one document can be very long."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and the offsets of its rows; null is empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def blocks(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Split a column into runs of rows of about ``BLOCK_BYTES``, at least one
    row each, as (first row, end row, bytes, offsets)."""
    data, offsets = text_bytes(column)
    first, rows = 0, len(offsets) - 1
    while first < rows:
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, "right")) - 1)
        yield first, end, data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        first = end


class Words(NamedTuple):
    """Byte ranges of all words, and each row's first word (with the total last)."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def find_words(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray) -> Words:
    """Maximal runs of ``in_word`` bytes, never across rows."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = in_word[data]
    begins = inside[1:-1] & ~inside[:-2]
    finishes = inside[1:-1] & ~inside[2:]
    edges = offsets[:-1][np.diff(offsets) > 0]
    begins[edges] = inside[1:-1][edges]
    finishes[edges[1:] - 1] = inside[1:-1][edges[1:] - 1]
    starts = np.flatnonzero(begins)
    return Words(starts, np.flatnonzero(finishes) + 1, np.searchsorted(starts, offsets))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread a 64-bit value's information over all of its bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < n:
        size = max(n, BLOCK_BYTES + 1)
        tables = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            tables.append(np.multiply.accumulate(steps))
        _powers = tables[0], tables[1]
    return _powers


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range, equal for equal bytes anywhere."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    up, down = _power_tables(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * up[: len(data)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def hash_word(word: str) -> np.uint64:
    data = np.frombuffer(word.encode(), np.uint8)
    return hash_ranges(data, np.array([0]), np.array([len(data)]))[0]


def hash_runs(hashes: np.ndarray, k: int) -> np.ndarray:
    """A hash of each run of ``k`` consecutive values, by its first position."""
    n = max(0, len(hashes) - k + 1)
    runs = hashes[:n].copy()
    for i in range(1, k):
        runs = mix(runs * _GOLDEN + hashes[i : i + n])
    return runs


def run_positions(first: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions where a run of ``k`` words lies within one row, and their rows."""
    counts = np.maximum(np.diff(first) - k + 1, 0)
    rows = np.repeat(np.arange(len(counts)), counts)
    inside = np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)
    return first[:-1][rows] + inside, rows


def repeated(hashes: np.ndarray, first: np.ndarray, k: int) -> np.ndarray:
    """Words that lie in a window of ``k`` words found twice or more in their
    row; the first occurrence counts too."""
    at, rows = run_positions(first, k)
    if not len(at):
        return np.zeros(len(hashes), bool)
    windows = mix(hash_runs(hashes, k)[at] + mix(rows.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(windows)
    equal = windows[order[1:]] == windows[order[:-1]]
    again = np.zeros(len(at), bool)
    again[order[1:]] = equal
    again[order[:-1]] |= equal
    cover = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(cover, at[again], 1)
    np.add.at(cover, at[again] + k, -1)
    return np.cumsum(cover)[:-1] > 0


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values`` in each row's range."""
    total = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=total[1:])
    return total[offsets[1:]] - total[offsets[:-1]]


class Subwords(NamedTuple):
    """N-gram buckets of a list of words, and where each word's begin."""

    buckets: np.ndarray
    first: np.ndarray

    def take(self, words: np.ndarray) -> Subwords:
        """The bags of some of the words, in that order."""
        sizes = np.diff(self.first)[words]
        first = np.concatenate([[0], np.cumsum(sizes)])
        inside = np.arange(first[-1]) - np.repeat(first[:-1], sizes)
        return Subwords(self.buckets[np.repeat(self.first[:-1][words], sizes) + inside], first)


def subwords(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, sizes: tuple[int, ...], bits: int) -> Subwords:
    """Hash the n-grams of words that have a boundary byte on either side, and
    the whole word, to
    ``bits`` bits.  N-grams are of bytes, so all scripts are treated alike."""
    owners, hashes = [np.arange(len(starts))], [hash_ranges(data, starts, ends)]
    for n in sizes:
        counts = np.maximum(ends - starts + 2 - n + 1, 0)
        owner = np.repeat(np.arange(len(starts)), counts)
        at = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts) + starts[owner] - 1
        begin, end = np.maximum(at, starts[owner]), np.minimum(at + n, ends[owner])
        edge = (at < starts[owner]).astype(np.uint64) + np.uint64(2) * (at + n > ends[owner]).astype(np.uint64)
        owners.append(owner)
        hashes.append(mix(hash_ranges(data, begin, end) + edge + np.uint64(4 * n)))
    owner, hashed = np.concatenate(owners), np.concatenate(hashes)
    order = np.argsort(owner, kind="stable")
    buckets = (hashed[order] >> np.uint64(64 - bits)).astype(np.int64)
    return Subwords(buckets, np.searchsorted(owner[order], np.arange(len(starts) + 1)))
