"""Sorting of suffixes that compares them by hashes.

The first eight bytes settle most comparisons. The rest goes through a merge
sort whose comparisons find how far two suffixes agree by binary search over
hashes of their prefixes: a few steps, however much they have in common.
Whatever hashes call equal is then compared byte by byte.
"""

from __future__ import annotations

import numpy as np

from ridelens.llm.texts import WindowHashes


def common_lengths(hashes: WindowHashes, a: np.ndarray, b: np.ndarray, length: int) -> np.ndarray:
    """How many bytes from ``a`` and from ``b`` on agree, up to ``length``, for each pair."""
    same = np.zeros(len(a), np.int64)
    step = 1 << (length.bit_length() - 1)
    while step:
        to = np.minimum(same + step, length)
        same = np.where(hashes.of(a + same, a + to) == hashes.of(b + same, b + to), to, same)
        step >>= 1
    return same


def _before(data: np.ndarray, hashes: WindowHashes, a: np.ndarray, b: np.ndarray, length: int,
            or_equal: np.ndarray) -> np.ndarray:
    """Whether the suffix at ``a`` sorts before the one at ``b``, or with it where ``or_equal``."""
    same = common_lengths(hashes, a, b, length)
    more = np.minimum(same, length - 1)
    return np.where(same == length, or_equal, data[a + more] < data[b + more])


def sort_suffixes(data: np.ndarray, hashes: WindowHashes, starts: np.ndarray, groups: np.ndarray,
                  length: int) -> tuple[np.ndarray, np.ndarray]:
    """Order suffixes by group and then by their first ``length`` bytes (8 at least).

    Every suffix must have that many bytes. Returns the order and, for each
    place in it, whether its first eight bytes and group are those of the place before.
    """
    head = np.zeros(len(starts), np.uint64)
    for i in range(8):
        head = (head << np.uint64(8)) | data[starts + i]
    order = np.lexsort([head, groups])
    tied = np.zeros(len(order), bool)
    tied[1:] = (head[order[1:]] == head[order[:-1]]) & (groups[order[1:]] == groups[order[:-1]])
    begin = np.flatnonzero(~tied)
    sizes = np.diff(np.append(begin, len(order)))
    width = 1
    while (open_runs := sizes > width).any():
        # All ties longer than two sorted pieces so far: each piece is merged with the next.
        run = np.repeat(begin[open_runs], sizes[open_runs])
        size = np.repeat(sizes[open_runs], sizes[open_runs])
        place = np.arange(len(run)) - np.repeat(np.cumsum(sizes[open_runs]) - sizes[open_runs], sizes[open_runs])
        block = place // (2 * width) * (2 * width)
        left = place - block < width
        other = np.where(left, np.minimum(block + width, size), block)
        low, high = other.copy(), np.where(left, np.minimum(block + 2 * width, size), block + width)
        at = starts[order[run + place]]
        while (searching := low < high).any():
            i = np.flatnonzero(searching)
            middle = (low[i] + high[i]) // 2
            # An equal suffix of the left piece stays first.
            first = _before(data, hashes, starts[order[run[i] + middle]], at[i], length, ~left[i])
            low[i], high[i] = np.where(first, middle + 1, low[i]), np.where(first, high[i], middle)
        own = place - np.where(left, block, block + width)
        order[run + block + own + low - other] = order[run + place].copy()
        width *= 2
    return order, tied


def repeated(data: np.ndarray, starts: np.ndarray, groups: np.ndarray, length: int) -> np.ndarray:
    """Which suffixes share their first ``length`` bytes with another one of their group."""
    out = np.zeros(len(starts), bool)
    if len(starts) < 2:
        return out
    hashes = WindowHashes(data)
    order, tied = sort_suffixes(data, hashes, starts, groups, length)
    i = np.flatnonzero(tied)
    a, b = starts[order[i - 1]], starts[order[i]]
    i = i[hashes.of(a, a + length) == hashes.of(b, b + length)]
    span = np.arange(length)
    for part in np.array_split(i, len(i) // 20_000 + 1):
        a, b = starts[order[part - 1]], starts[order[part]]
        part = part[(data[a[:, None] + span] == data[b[:, None] + span]).all(1)]
        out[order[part - 1]] = out[order[part]] = True
    return out
