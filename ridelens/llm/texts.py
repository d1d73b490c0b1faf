"""Arrow batches of texts as byte arrays, and hashes of any of their windows.

Hashes are polynomials over the bytes modulo 2^64 with one random constant per
byte value. They are computed for a whole batch of texts at once: the hash of
any window follows from two prefix sums, so a window costs the same whatever
its length.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Bytes of text worked on at once; a longer text is a piece of its own.
PIECE_BYTES = 4 << 20

_BASE = 0x9E3779B97F4A7C15 | 1


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers; a bijection."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: One random 64-bit constant per byte value.
BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def text_pieces(batch: pa.RecordBatch, limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch with a ``text`` column into runs of rows of about ``limit`` bytes of text."""
    if not batch.num_rows:
        return
    _, bounds = utf8(batch.column("text"))
    start = 0
    while start < batch.num_rows:
        end = int(np.searchsorted(bounds, bounds[start] + limit, side="right")) - 1
        end = min(max(end, start + 1), batch.num_rows)
        yield batch.slice(start, end - start)
        start = end


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string or binary column one after the other, and where each text starts.

    A null counts as an empty text. The second array has one entry more than
    there are texts.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def complete_groups(batches: Iterator[pa.RecordBatch], keys: Sequence[str], least: int = 1) -> Iterator[pa.Table]:
    """Cut rows that come sorted by ``keys`` into tables of whole groups, ``least`` rows or more at a time."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(key).to_numpy() for key in keys]
        new = np.zeros(batch.num_rows, bool)
        for column in columns:
            new[1:] |= column[1:] != column[:-1]
        new[0] = last is not None and last != [column[0] for column in columns]
        last = [column[-1] for column in columns]
        start, rows = 0, sum(b.num_rows for b in held)
        for cut in np.flatnonzero(new).tolist():
            if rows + cut - start >= least:
                yield pa.Table.from_batches([*held, batch.slice(start, cut - start)])
                held, start, rows = [], cut, 0
        held.append(batch.slice(start))
    if held:
        yield pa.Table.from_batches(held)


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The base's powers 0..size and their inverses."""
    both = []
    for factor in (_BASE, pow(_BASE, -1, 1 << 64)):
        row = np.full(size + 1, factor, np.uint64)
        row[0] = 1
        both.append(np.multiply.accumulate(row))
    return both[0], both[1]


class WindowHashes:
    """Hashes of windows of a byte array, or of whole numbers with a random constant for each in ``values``."""

    def __init__(self, data: np.ndarray, values: np.ndarray = BYTE_VALUES):
        size = 1 << max(16, int(len(data)).bit_length())
        powers, self._inverse = _powers(size)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values[data] * powers[:len(data)], out=self._sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The hash of bytes ``start`` to ``end`` (exclusive) for each pair."""
        return (self._sums[end] - self._sums[start]) * self._inverse[start]

    def rolling(self, length: int) -> np.ndarray:
        """The hash of every window of ``length`` bytes."""
        count = max(0, len(self._sums) - length)
        return (self._sums[length:] - self._sums[:count]) * self._inverse[:count]


def row_windows(rows: np.ndarray, length: int) -> np.ndarray:
    """A hash of every ``length`` numbers in a row, for rows of 64-bit numbers along the last axis."""
    count = rows.shape[-1]
    powers, inverse = _powers(1 << max(16, count.bit_length()))
    sums = np.zeros((*rows.shape[:-1], count + 1), np.uint64)
    np.cumsum(rows * powers[:count], axis=-1, out=sums[..., 1:])
    places = max(0, count - length + 1)
    return (sums[..., length:] - sums[..., :places]) * inverse[:places]
