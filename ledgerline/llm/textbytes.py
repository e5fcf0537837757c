"""Words, windows and character n-grams of whole Arrow batches.

A text column of a batch is one UTF-8 buffer, so numpy can find and hash the
words of many documents in a few passes over bytes.  Positions are byte or
word indexes into that buffer; every text is followed by one separator byte.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from ..session import ship_package

#: Numpy needs some fifty times as much memory as the text it works on, in each Python worker.
SLICE_BYTES = 1 << 20
SLICE_ROWS = 16_384
#: A little below a power of two, to which the tables of powers are rounded up.
CHUNK = 1_000_000

SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True
#: Bytes of words that end only at white space.
DARK = ~SPACES

_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD6E8FEB86659FD93
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def slices(batch: pa.RecordBatch, column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Parts of ``batch`` with at most ``size`` bytes of text each (one row at least)."""
    length = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    total = np.concatenate([[0], np.cumsum(length, dtype=np.int64)])
    at = 0
    while at < batch.num_rows:
        to = int(np.searchsorted(total, total[at] + size, "right")) - 1
        to = min(max(to, at + 1), at + SLICE_ROWS, batch.num_rows)
        yield batch.slice(at, to - at)
        at = to


def map_batches(rows: DataFrame, run: Callable, schema: StructType | str) -> DataFrame:
    """``rows.mapInArrow`` with this package at hand on the executors."""
    ship_package(rows.sparkSession)

    def run_and_free(batches):
        yield from run(batches)
        # the worker stays for later tasks; what Arrow keeps for reuse would add up
        pa.default_memory_pool().release_unused()

    return rows.mapInArrow(run_and_free, schema)


def map_slices(rows: DataFrame, make: Callable[[pa.RecordBatch], pa.RecordBatch], schema: StructType | str, size: int = SLICE_BYTES) -> DataFrame:
    """Apply ``make`` to slices of the rows with ``size`` bytes of text at most."""

    def run(batches):
        for batch in batches:
            for part in slices(batch, size=size):
                yield make(part)

    return map_batches(rows, run, schema)


def buffer_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes, a line feed after each, and where each begins (and the last ends).  Null is empty."""
    lined = pc.binary_join_element_wise(pc.fill_null(texts, "").cast(pa.large_string()), *(pa.scalar(x, pa.large_string()) for x in ("", "\n")))
    if isinstance(lined, pa.ChunkedArray):
        lined = lined.combine_chunks()
    if not len(lined):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(lined.buffers()[1], np.int64)[lined.offset : lined.offset + len(lined) + 1]
    return np.frombuffer(lined.buffers()[2], np.uint8)[at[0] : at[-1]], at - at[0]


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values whose bits all depend on all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the odd ``base`` and of its inverse, modulo 2**64."""
    if base not in _powers or len(_powers[base][0]) < n:
        size = 1 << max(16, (n - 1).bit_length())
        made = []
        for b in (base, pow(base, -1, 1 << 64)):
            p = np.full(size, b, np.uint64)
            p[0] = 1
            made.append(np.cumprod(p))
        _powers[base] = (made[0], made[1])
    return _powers[base][0][:n], _powers[base][1][:n]


def ranges_hash(values: np.ndarray, start: np.ndarray, end: np.ndarray, base: int) -> np.ndarray:
    """A 64-bit hash of ``values[start:end]`` for each pair, from one running sum."""
    up, down = powers(base, len(values) + 1)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=total[1:])
    return mix((total[end] - total[start]) * down[start] + (end - start).astype(np.uint64))


def chunks(data: np.ndarray, inside: np.ndarray) -> Iterator[tuple[int, int]]:
    """Bounds of parts of about ``CHUNK`` bytes that cut no word."""
    at = 0
    while at < len(data):
        to = min(at + CHUNK, len(data))
        while to < len(data) and inside[data[to - 1]]:
            ends = np.flatnonzero(~inside[data[to : to + 65_536]])
            to = to + int(ends[0]) + 1 if len(ends) else min(to + 65_536, len(data))
        yield at, to
        at = to


def word_spans(data: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words begin and end; ``inside`` tells which bytes belong to words."""
    edge = np.zeros(len(data) + 2, bool)
    edge[1:-1] = inside[data]
    edge = np.flatnonzero(edge[1:] != edge[:-1])
    return edge[::2], edge[1::2]


def words(data: np.ndarray, inside: np.ndarray = DARK, parted: tuple[np.ndarray, np.ndarray] | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin, end and 64-bit hash of every word, in order.

    ``parted`` cuts words further, between a byte of its first table and one of its second."""
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64))]
    for at, to in chunks(data, inside):
        part = data[at:to]
        start, end = word_spans(part, inside)
        if parted:
            cuts = np.flatnonzero(parted[0][part[:-1]] & parted[1][part[1:]]) + 1
            start, end = np.sort(np.concatenate([start, cuts])), np.sort(np.concatenate([end, cuts]))
        found.append((start + at, end + at, ranges_hash(part.astype(np.uint64) + np.uint64(1), start, end, _BYTE_BASE)))
    return tuple(np.concatenate(x) for x in zip(*found))


def word_bounds(start: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Index of the first word of each text, and the number of words."""
    return np.searchsorted(start, offsets)


def shingles(hashes: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, text and first word of every run of ``size`` words within a text.

    A text with fewer words has one run of all its words; one without words has none."""
    n = np.diff(bounds)
    runs = np.where(n >= size, n - size + 1, np.minimum(n, 1))
    text = np.repeat(np.arange(len(n)), runs)
    start = np.arange(len(text)) + np.repeat(bounds[:-1] - (np.cumsum(runs) - runs), runs)
    end = np.minimum(start + size, bounds[1:][text])
    return ranges_hash(hashes, start, end, _WORD_BASE), text, start


def literal_hash(word: str) -> np.uint64:
    """The hash that ``words`` gives to ``word``."""
    data = np.frombuffer(word.encode(), np.uint8)
    return ranges_hash(data.astype(np.uint64) + np.uint64(1), np.array([0]), np.array([len(data)]), _BYTE_BASE)[0]
