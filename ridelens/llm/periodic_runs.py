"""Stretches of a text in which the same few words come round again and again.

A run is a stretch of words with a smallest period, at least two periods long,
that no neighbouring word extends. Every run holds a Lyndon word as long as its
period that is the longest one starting at its place, either by the order of
words or by the opposite order. So the longest Lyndon word at each place, under
both orders, names all runs: compare what lies before and behind each with
itself one period on.

The longest Lyndon words come from the first phase of Baier's suffix sorting,
which groups suffixes by them. Only words that can lie in a run are sorted: in
a run of at least n words, each word belongs to n / 2 words in a row that
recur one period on, so all others are passed over first.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.llm.texts import WindowHashes, mix, text_pieces, utf8

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def longest_lyndon_words(ranks: np.ndarray) -> np.ndarray:
    """The length of the longest Lyndon word at each place, by grouping suffixes.

    ``ranks`` are whole numbers; those of 0 are borders, which no word crosses
    and which must come first and last.

    Places still in the row each stand for the words up to the next one. The
    highest group is done: its words can grow no further. Each chain of its
    places joins the place before, which moves to a new group just above its
    old one, the higher the longer the chain.
    """
    _, groups = np.unique(ranks, return_inverse=True)
    order = np.argsort(groups, kind="stable")
    members = [part.tolist() for part in np.split(order, np.cumsum(np.bincount(groups))[:-1])]
    group = groups.tolist()
    top = len(members)
    below, above = list(range(-1, top)), list(range(1, top + 2))
    members.append([])
    before, after = list(range(-1, len(group) - 1)), list(range(1, len(group) + 1))
    sizes = [1] * len(group)
    now = below[top]
    while now > 0:
        grown = defaultdict(list)
        for place in members[now]:
            left = before[place]
            if group[place] != now or group[left] == now:
                continue
            chain = 0
            while group[place] == now:
                sizes[place] = after[place] - place
                place = after[place]
                chain += 1
            after[left], before[place] = place, left
            if group[left]:
                grown[group[left], chain].append(left)
        members[now] = []
        last = None
        for (old, _), places in sorted(grown.items()) if len(grown) > 1 else grown.items():
            under = new if last == old else old
            last, new, over = old, len(members), above[under]
            members.append(places)
            below.append(under)
            above.append(over)
            above[under] = below[over] = new
            for place in places:
                group[place] = new
        now = below[now]
    return np.array(sizes)


def _equal(hashes: WindowHashes, a: np.ndarray, b: np.ndarray, room: np.ndarray, back: bool = False) -> np.ndarray:
    """How many words behind (or before) places ``a`` equal those at ``b``, at most ``room``."""
    found = np.zeros(len(a), np.int64)
    for bit in reversed(range(int(room.max(initial=0)).bit_length())):
        more = found + (1 << bit)
        fit = np.flatnonzero(more <= room)
        x, y, n = a[fit], b[fit], more[fit]
        same = hashes.of(x - n, x) == hashes.of(y - n, y) if back else hashes.of(x, x + n) == hashes.of(y, y + n)
        found[fit[same]] = n[same]
    return found


def _exactly_equal(a: np.ndarray, b: np.ndarray) -> int:
    """How many entries two arrays have in common before the first difference."""
    n = min(len(a), len(b))
    differ = np.flatnonzero(a[:n] != b[:n])
    return int(differ[0]) if len(differ) else n


def find_runs(words: np.ndarray, border: np.ndarray, least: int) -> np.ndarray:
    """All runs of at least ``least`` words between borders, as rows of start, length and period.

    ``words`` are whole numbers from 0. Borders come first and last, and no
    two of them have the same number.
    """
    hashes = WindowHashes(words, mix(np.arange(1, int(words.max(initial=0)) + 2, dtype=np.uint64)))
    places, periods = [], []
    ranks = np.where(border, 0, words + 1)
    for order in (ranks, np.where(border, 0, ranks.max(initial=0) + 1 - ranks)):
        sizes = longest_lyndon_words(order)
        root = np.flatnonzero(~border)
        ends = root + sizes[root]
        # Without an equal neighbour one period on, a Lyndon word is no root of a run.
        root = root[(words[root] == words[ends]) | (words[root - 1] == words[ends - 1])]
        places.append(root)
        periods.append(sizes[root])
    place, period = np.concatenate(places), np.concatenate(periods)
    behind = _equal(hashes, place, place + period, len(words) - place - period)
    ahead = _equal(hashes, place, place + period, place, back=True)

    def runs() -> np.ndarray:
        rows = np.stack([place - ahead, ahead + period + behind, period], axis=1)
        return np.unique(rows[rows[:, 1] >= np.maximum(least, 2 * period)], axis=0)

    found = runs()
    if not all(np.array_equal(words[s:s + n - p], words[s + p:s + n]) for s, n, p in found.tolist()):
        # Different words had equal hashes somewhere, so compare the words themselves.
        for i, (at, p) in enumerate(zip(place.tolist(), period.tolist(), strict=True)):
            behind[i] = _exactly_equal(words[at:], words[at + p:])
            ahead[i] = _exactly_equal(words[:at][::-1], words[:at + p][::-1])
        found = runs()
    return found


class Words:
    """The words of several texts: where they stand in the bytes, and a number for each different one."""

    def __init__(self, texts: pa.Array):
        self.data, self.bounds = utf8(texts)
        inner = (self.data != 32) & ((self.data < 9) | (self.data > 13))
        edge = np.zeros(len(self.data) + 1, bool)
        edge[self.bounds] = True
        joined = inner[1:] & inner[:-1] & ~edge[1:-1]
        self.starts = np.flatnonzero(inner & ~np.concatenate([[False], joined])[:len(inner)])
        self.ends = np.flatnonzero(inner & ~np.concatenate([joined, [False]])[:len(inner)]) + 1
        self.text = np.searchsorted(self.bounds, self.starts, side="right") - 1
        offsets = np.concatenate([[0], np.cumsum(self.ends - self.starts)])
        spelt = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(self.starts), [None, pa.py_buffer(offsets), pa.py_buffer(self.data[inner])])
        self.numbers = spelt.dictionary_encode().indices.to_numpy().astype(np.int64)

    def recurring(self, length: int) -> np.ndarray:
        """Which words belong to ``length`` words in a row that the same text has elsewhere too."""
        n = len(self.numbers)
        if n <= length:
            return np.zeros(n, bool)
        values = mix(np.arange(1, int(self.numbers.max()) + 2, dtype=np.uint64))
        windows = WindowHashes(self.numbers, values).rolling(length)
        whole = np.flatnonzero(self.text[length - 1:] == self.text[:n - length + 1])
        keys = mix(windows[whole] + mix(self.text[whole].astype(np.uint64) + np.uint64(1)))
        _, which, counts = np.unique(keys, return_inverse=True, return_counts=True)
        again = whole[counts[which] > 1]
        change = np.bincount(again, minlength=n + 1) - np.bincount(again + length, minlength=n + 1)
        return np.cumsum(change)[:n] > 0

    def runs(self, least: int) -> np.ndarray:
        """All runs as rows of first word, length and period, words counted over all texts."""
        able = self.recurring(least // 2)
        first = able & ~(np.roll(able, 1) & (np.roll(self.text, 1) == self.text))
        if not able.any():
            return np.empty((0, 3), np.int64)
        first[np.flatnonzero(able)[0]] = True
        # A border before each stretch of such words, and one at the end.
        kept = np.flatnonzero(able)
        place = np.arange(len(kept)) + np.cumsum(first[kept])
        border = np.ones(place[-1] + 2, bool)
        border[place] = False
        row = np.empty(len(border), np.int64)
        row[place] = self.numbers[kept]
        row[border] = int(self.numbers.max()) + 1 + np.arange(border.sum())
        word = np.zeros(len(border), np.int64)
        word[place] = kept
        found = find_runs(row, border, least)
        found[:, 0] = word[found[:, 0]]
        return found[np.lexsort((found[:, 2], found[:, 0]))]

    def joined(self, keep: np.ndarray) -> pa.Array:
        """Each text's words of ``keep``, joined by single spaces."""
        texts, starts = self.text[keep], self.starts[keep]
        follows = np.concatenate([[False], texts[1:] == texts[:-1]])[:len(texts)]
        # The byte before a word that is not the first of its text is white space: it becomes the space.
        data = self.data.copy()
        data[starts[follows] - 1] = 32
        sizes = self.ends[keep] - starts + follows
        change = np.zeros(len(data) + 1, np.int8)
        change[starts - follows] += 1
        np.subtract.at(change, self.ends[keep], 1)
        bounds = np.concatenate([[0], np.cumsum(np.bincount(texts, sizes, len(self.bounds) - 1))]).astype(np.int64)
        return pa.LargeStringArray.from_buffers(
            len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data[np.cumsum(change[:-1], dtype=np.int8) > 0]))


def collapse_runs(documents: DataFrame, least: int = 12) -> DataFrame:
    """Find all runs of at least ``least`` words in every text, and keep one period of each.

    ``documents`` needs ``doc_id`` and ``text``; other columns are not read. Words
    are separated by ASCII white space. Returns for each row, repeated ones
    included: ``doc_id``; ``n_words``; ``runs``, an array of ``start`` (the first
    word's number, from 0), ``length`` and ``period``, sorted by start and
    period; and ``collapsed``, the words that no run holds after its first
    period, joined by spaces. A null text has no words; a null ``doc_id`` stays null.
    """
    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in text_pieces(batch):
                words = Words(piece.column("text"))
                runs = words.runs(least)
                n, texts = len(words.text), piece.num_rows
                change = (np.bincount(runs[:, 0] + runs[:, 2], minlength=n + 1)
                          - np.bincount(runs[:, 0] + runs[:, 1], minlength=n + 1))
                first = np.searchsorted(words.text, np.arange(texts + 1))
                owner = words.text[runs[:, 0]]
                rows = pa.StructArray.from_arrays([runs[:, 0] - first[owner], runs[:, 1], runs[:, 2]], fields=list(RUN))
                bounds = np.searchsorted(owner, np.arange(texts + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [piece.column("doc_id"), pa.array(np.diff(first)), pa.ListArray.from_arrays(pa.array(bounds), rows),
                     words.joined(np.cumsum(change)[:n] == 0).cast(pa.string())],
                    ["doc_id", "n_words", "runs", "collapsed"])

    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(collapse, "doc_id long, n_words long, "
                           "runs array<struct<start: long, length: long, period: long>>, collapsed string")
