"""Embeddings projected on their main components, each with variance 1.

Vectors are rounded to whole steps, and sums over the table are sums of whole
numbers, so the covariance does not depend on how rows are dealt to tasks, and
centring loses nothing to rounding.

The components come from the covariance, whose size is that of one vector
squared, by contour integration: the integral of shifted inverses around an
interval, taken by quadrature, leaves of any vectors only what lies along the
eigenvectors of that interval. A small eigenproblem within what is left
gives them singly. The signs of the pivots of a shifted matrix tell how many
eigenvalues lie above the shift, and so whether any was missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Eigenvalues sought around one contour, how far the largest may exceed the smallest, and shifts on its upper half.
PER_CONTOUR, WIDEST, SHIFTS = 8, 8, 8

#: Rows eliminated at once when eigenvalues are counted.
PIVOTS = 32

#: Share of the whole variance below which a component is taken for rounding.
LEAST_SHARE = 1e-12


def count_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed ``shift``: as many as elimination has positive pivots."""
    rest = matrix - shift * np.eye(len(matrix))
    least = np.finfo(float).eps * max(np.abs(rest).max(initial=0), np.finfo(float).tiny)
    found = 0
    while len(rest):
        # Pivots one by one within a block, then the whole block leaves the rest at once.
        block = rest[:PIVOTS, :PIVOTS].copy()
        for i in range(len(block)):
            if abs(block[i, i]) <= least:
                block[i, i] = -least
                rest[i, i] -= least
            found += block[i, i] > 0
            block[i + 1:, i + 1:] -= np.outer(block[i + 1:, i], block[i + 1:, i] / block[i, i])
        side = rest[PIVOTS:, :PIVOTS]
        rest = rest[PIVOTS:, PIVOTS:] - (side @ np.linalg.solve(rest[:PIVOTS, :PIVOTS], side.T) if len(side) else 0)
    return int(found)


def _border(matrix: np.ndarray, want: int, least: float, high: float) -> tuple[float, int]:
    """A value with ``want`` eigenvalues above it, or a few more where several are equal, and their number.

    It lies well between the eigenvalues above and below it.
    """
    low, above, top = least, count_above(matrix, least), high
    for _ in range(60):
        if above == want:
            break
        middle = (low + high) / 2
        found = count_above(matrix, middle)
        low, high, above = (middle, high, found) if found >= want else (low, middle, above)
    ends = []
    for far in (least, top):
        near = low
        for _ in range(12):
            middle = (near + far) / 2
            near, far = (middle, far) if count_above(matrix, middle) == above else (near, middle)
        ends.append(near)
    return sum(ends) / 2, above


def _inside(matrix: np.ndarray, low: float, high: float, count: int) -> np.ndarray:
    """Eigenvectors, as columns, of the ``count`` eigenvalues between two values."""
    size = len(matrix)
    centre, radius = (low + high) / 2, (high - low) / 2
    turns = np.exp(1j * np.pi * (np.arange(SHIFTS) + 0.5) / SHIFTS)
    inverses = [np.linalg.inv((centre + radius * turn) * np.eye(size) - matrix) * radius * turn for turn in turns]
    projector = np.real(sum(inverses)) / SHIFTS
    width = min(size, count + max(4, count // 2))
    vectors = np.random.default_rng(1).standard_normal((size, width))
    enough = max(1e-9 * high, 1e-14 * size * np.abs(matrix).max())
    best, found, idle = np.inf, None, 0
    for _ in range(500):
        basis, _ = np.linalg.qr(projector @ vectors)
        values, turned = np.linalg.eigh(basis.T @ matrix @ basis)
        vectors = basis @ turned
        within = (values > low) & (values <= high)
        if within.sum() != count:
            continue
        miss = np.abs(matrix @ vectors - vectors * values)[:, within].max()
        idle = 0 if miss < 0.9 * best else idle + 1
        if miss < best:
            best, found = miss, vectors[:, within]
        # Rounding sets in where several rounds bring nothing more.
        if idle >= 4 and best < enough:
            return found
    raise ArithmeticError(f"found {within.sum()} of {count} eigenvalues between {low} and {high}")


def main_components(covariance: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and their unit eigenvectors as rows, each with its largest entry positive.

    At most ``most``, and none that amount to no more than rounding.
    """
    whole = float(np.trace(covariance))
    least = LEAST_SHARE * whole
    want = min(most, count_above(covariance, least)) if whole > 0 else 0
    if not want:
        return np.empty(0), np.empty((0, len(covariance)))
    high, done, parts = whole * 1.01, 0, []
    while done < want:
        # Down to just above the next eigenvalue, so that the contour is no wider than needed.
        low = least
        while high - low > high / 100:
            middle = (low + high) / 2
            low, high = (middle, high) if count_above(covariance, middle) > done else (low, middle)
        near = count_above(covariance, high / WIDEST) - done
        low, above = _border(covariance, min(want, done + min(max(near, 1), PER_CONTOUR)), least, high)
        parts.append(_inside(covariance, low, high, above - done))
        high, done = low, above
    # Once more among all that was found, so that those of different contours are at right angles too.
    basis, _ = np.linalg.qr(np.concatenate(parts, axis=1))
    values, turned = np.linalg.eigh(basis.T @ covariance @ basis)
    vectors = (basis @ turned).T[::-1][:want]
    signs = np.sign(vectors[np.arange(want), np.abs(vectors).argmax(axis=1)])
    return values[::-1][:want], vectors * signs[:, None]


def _levels(vectors: pa.Array, steps: float) -> np.ndarray:
    """Vectors as rows of whole steps. Entries must stay below 2^53 steps."""
    sizes = np.unique(pc.list_value_length(vectors).to_numpy())
    if len(sizes) > 1:
        raise ValueError(f"vectors differ in length: {sizes.tolist()}")
    rows = np.floor(vectors.flatten().to_numpy().astype(np.float64) * steps).reshape(len(vectors), -1)
    if np.abs(rows).max(initial=0) >= 2**53:
        raise ValueError("a vector has entries too large to be rounded to whole steps")
    return rows


def _dot(rows: np.ndarray) -> np.ndarray:
    """The exact product of whole-numbered rows with themselves, as Python numbers."""
    if float(np.abs(rows).max(initial=0)) ** 2 * len(rows) < 2**53:
        return (rows.T @ rows).astype(np.int64).astype(object)
    whole = rows.astype(np.int64).astype(object)
    return whole.T @ whole


def is_whole(vector: str) -> Column:
    """Whether a vector is there and all of its entries are finite numbers."""
    fine = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))))
    return F.coalesce(fine & (F.size(vector) > 0), F.lit(False))


@dataclass
class Whitening:
    """What a table of vectors is centred and projected with."""

    steps: float
    n: int
    sums: list[int]
    variances: np.ndarray
    components: np.ndarray
    explained: np.ndarray
    identity_error: float

    def apply(self, vectors: DataFrame, key: str, vector: str) -> DataFrame:
        """``key``, ``deviation`` and ``whitened`` for every row whose vector is whole, repeated ones included.

        ``deviation`` is the exact squared distance from the mean, in steps, times n squared.
        ``whitened`` has one entry per component.
        """
        n, sums, steps = self.n, self.sums, self.steps
        mean = np.array([s / n for s in sums]) if n else np.empty(0)
        project = (self.components / np.sqrt(self.variances)[:, None]).T
        kind = vectors.schema[key].dataType.simpleString()

        def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if not batch.num_rows:
                    continue
                rows = _levels(batch.column(1), steps)
                widest = n * int(np.abs(rows).max()) + max(map(abs, sums))
                exact = np.int64 if widest ** 2 * len(sums) < 2**63 else object
                away = ((rows.astype(np.int64).astype(exact) * n - np.array(sums, exact)) ** 2).sum(axis=1)
                found = (rows - mean) @ project
                bounds = np.arange(len(rows) + 1, dtype=np.int32) * found.shape[1]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array([Decimal(int(a)) for a in away], pa.decimal128(38, 0)),
                     pa.ListArray.from_arrays(pa.array(bounds), pa.array(found.ravel()))],
                    [key, "deviation", "whitened"])

        return vectors.where(is_whole(vector)).select(key, vector).mapInArrow(
            whiten, f"`{key}` {kind}, deviation decimal(38,0), whitened array<double>")


def fit_whitening(vectors: DataFrame, vector: str, steps: float = 64, most: int = 16) -> Whitening:
    """Find the main components of a table's different vectors, rounded down to ``1 / steps``.

    Rows whose vector is null, empty or has null or non-finite entries are left
    out; vectors that are equal once rounded count once. All must have the same
    length. A table without two different vectors has no components.
    """
    whole = vectors.where(is_whole(vector))
    rounded = whole.select(F.transform(vector, lambda c: F.floor(c.cast("double") * steps)).alias("v")).distinct()

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                rows = _levels(batch.column("v"), 1)
                # With a 1 in front, the products hold the number of rows and their sums too.
                part = _dot(np.concatenate([np.ones((len(rows), 1)), rows], axis=1))
                total = part if total is None else total + part
        if total is not None:
            i, j = np.triu_indices(len(total))
            yield pa.RecordBatch.from_arrays(
                [pa.array(i, pa.int32()), pa.array(j, pa.int32()),
                 pa.array([Decimal(int(v)) for v in total[i, j]], pa.decimal128(38, 0))], ["i", "j", "total"])

    sums = (rounded.mapInArrow(add_up, "i int, j int, total decimal(38,0)")
            .groupBy("i", "j").agg(F.sum("total").alias("total")).collect())
    size = max((row.j for row in sums), default=0)
    table = np.zeros((size + 1, size + 1), object)
    for i, j, total in sums:
        table[i, j] = table[j, i] = int(total)
    n, first = table[0, 0], table[0, 1:]
    scaled = table[1:, 1:] * n - np.outer(first, first)
    covariance = np.array([[v / n**2 for v in row] for row in scaled], float).reshape(size, size)
    variances, components = main_components(covariance, most)
    project = components / np.sqrt(variances)[:, None]
    error = np.abs(project @ covariance @ project.T - np.eye(len(variances))).max(initial=0)
    return Whitening(steps, n, first.tolist(), variances, components,
                     variances / np.trace(covariance) if len(variances) else variances, float(error))
