"""Fingerprints of texts from content-defined chunks.

A gear hash runs over the bytes of a text; it depends on the last 32 bytes
alone. A chunk ends where the hash has enough zero bits: more are asked for
before a chunk has its normal size, fewer after it, which keeps sizes close to
normal. As the text itself sets the boundaries, an insertion moves none but
those next to it, and all other chunks keep their digests. The fingerprint is
the text's set of chunk digests with the length of each, so how much of one
text another holds follows from two fingerprints alone.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelens.llm.texts import BYTE_VALUES, WindowHashes, mix, utf8

#: Bytes of a chunk: at least, normally, at most.
LEAST, NORMAL, MOST = 16, 40, 200

#: Zero bits at a boundary before and after the normal size.
STRICT_BITS, LOOSE_BITS = 6, 4

_GEAR = (BYTE_VALUES >> np.uint64(32)).astype(np.uint32)

#: Zero bytes put before each text, so that no boundary depends on the text before.
GAP = 32


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """The gear hash after each byte: shift by one bit and add the byte's constant, modulo 2^32.

    Every constant leaves the 32 bits after 32 steps, so the sum over the
    window can be built by doubling.
    """
    hashes = _GEAR[data]
    for step in (1, 2, 4, 8, 16):
        more = hashes.copy()
        more[step:] += hashes[:-step] << np.uint32(step)
        hashes = more
    return hashes


def chunks(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut the texts at ``starts`` to ``stops`` into chunks: first byte, end and text of each."""
    hashes = gear_hashes(data)
    loose = np.flatnonzero((hashes >> np.uint32(32 - LOOSE_BITS)) == 0) + 1
    strict = loose[(hashes[loose - 1] >> np.uint32(32 - STRICT_BITS)) == 0].tolist() + [len(data) + MOST]
    loose = loose.tolist() + [len(data) + MOST]
    begins, ends, owners = [], [], []
    for owner, (start, stop) in enumerate(zip(starts.tolist(), stops.tolist(), strict=True)):
        while start < stop:
            end = strict[bisect_left(strict, start + LEAST)]
            if end > start + NORMAL:
                end = min(loose[bisect_left(loose, start + NORMAL)], start + MOST)
            end = min(end, stop)
            begins.append(start)
            ends.append(end)
            owners.append(owner)
            start = end
    return np.array(begins, np.int64), np.array(ends, np.int64), np.array(owners, np.int64)


def fingerprints(texts: pa.Array) -> list[str]:
    """The fingerprint of each text, empty for an empty text.

    It lists the distinct chunks in ascending order, 16 hex digits each: 14 of
    the digest and 2 of the length.
    """
    data, bounds = utf8(texts)
    sizes = np.diff(bounds)
    starts = bounds[:-1] + GAP * np.arange(1, len(sizes) + 1)
    apart = np.zeros(len(data) + GAP * len(sizes), np.uint8)
    apart[np.arange(len(data)) + np.repeat(starts - bounds[:-1], sizes)] = data
    begins, ends, owners = chunks(apart, starts, starts + sizes)
    digests = mix(WindowHashes(apart).of(begins, ends))
    entries = (digests & ~np.uint64(255)) | (ends - begins).astype(np.uint64)
    order = np.lexsort([entries, owners])
    entries, owners = entries[order], owners[order]
    fresh = np.ones(len(entries), bool)
    fresh[1:] = (entries[1:] != entries[:-1]) | (owners[1:] != owners[:-1])
    entries, owners = entries[fresh], owners[fresh]
    written = entries.astype(">u8").tobytes().hex()
    places = (16 * np.searchsorted(owners, np.arange(len(sizes) + 1))).tolist()
    return [written[a:b] for a, b in zip(places[:-1], places[1:], strict=True)]


def _entries(fingerprint: str) -> np.ndarray:
    return np.frombuffer(bytes.fromhex(fingerprint), ">u8").astype(np.uint64)


def containment(left: str | None, right: str | None) -> float:
    """The share of the smaller text's bytes, as distinct chunks, that the other text has too.

    1 for equal fingerprints, those of two empty texts included; 0 where just
    one is empty.
    """
    left, right = left or "", right or ""
    if left == right:
        return 1.0
    if not left or not right:
        return 0.0
    a, b = _entries(left), _entries(right)
    length = lambda entries: int((entries & np.uint64(255)).sum())
    return length(np.intersect1d(a, b, assume_unique=True)) / min(length(a), length(b))


def add_fingerprints(rows: DataFrame, columns: dict[str, str], keep: Sequence[str] = ()) -> DataFrame:
    """Fingerprint text columns: ``columns`` maps each to the name of its fingerprint.

    Returns the columns in ``keep`` and the fingerprints; other columns are
    not read. Equal texts have equal fingerprints, and a null text has that of
    an empty one, which is empty. Rows are neither moved nor merged.
    """
    kept = rows.select(*(F.col(f"`{c}`") for c in keep))
    schema = ", ".join([*(f"`{c}` {t}" for c, t in kept.dtypes), *(f"`{c}` string" for c in columns.values())])

    def fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                found = [pa.array(fingerprints(part.column(len(keep) + i)), pa.string()) for i in range(len(columns))]
                yield pa.RecordBatch.from_arrays([*part.columns[:len(keep)], *found], [*keep, *columns.values()])

    texts = [F.col(f"`{c}`").cast("string").alias(f"text_{i}") for i, c in enumerate(columns)]
    return rows.select(*(F.col(f"`{c}`") for c in keep), *texts).mapInArrow(fingerprint, schema)


def likeness(left: str | Column, right: str | Column) -> Column:
    """The containment of two fingerprint columns, 0 to 1."""

    @F.pandas_udf("double")
    def compare(lefts: pd.Series, rights: pd.Series) -> pd.Series:
        return pd.Series(map(containment, lefts, rights), dtype=float)

    return compare(left, right)
