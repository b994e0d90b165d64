"""Whiten vectors: centred, uncorrelated and of variance one along their main directions.

The rows, centred, are orthogonalised by shifted Cholesky QR. A pass adds up the products of
all columns over all tasks; its Cholesky factor turns the rows into nearly orthogonal ones by
a triangular solve, and further passes over those remove what rounding left. The factors of all
passes multiply to one small triangle R with the same main directions as the data, and the
singular values of R give them. Only sums of a size fixed by the vectors' length leave the tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Passes of Cholesky QR: one with a shift, two to make up for it.
PASSES = 3
#: Sums that reach the driver, each of a fixed size.
SUMS = 16
#: Vectors that a task works on at once.
ROWS = 1_000
#: Scaled components beyond this size count as this.
LARGEST = 2.0**31


def grid(vectors: pa.Array, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """``floor(scale * c)`` of all components, and which rows are vectors of finite numbers.

    Short vectors are filled with zeros; rows that are no such vector are zero throughout.
    """
    sizes = np.nan_to_num(vectors.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)  # a null entry becomes NaN
    row = np.repeat(np.arange(len(sizes)), sizes)
    column = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    finite = np.isfinite(values)
    usable = vectors.is_valid().to_numpy(zero_copy_only=False) & (np.bincount(row[~finite], minlength=len(sizes)) == 0)
    out = np.zeros((len(sizes), sizes.max(initial=0)), dtype=np.int64)
    kept = usable[row]
    out[row[kept], column[kept]] = np.clip(np.floor(scale * values[kept]), -LARGEST, LARGEST).astype(np.int64)
    return out, usable


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS):
            yield batch.slice(at, ROWS)


def solve_triangle(rows: np.ndarray, triangle: np.ndarray) -> np.ndarray:
    """``rows`` times the inverse of an upper triangle, column by column."""
    out = np.empty_like(rows)
    for j in range(len(triangle)):
        out[:, j] = (rows[:, j] - out[:, :j] @ triangle[:j, j]) / triangle[j, j]
    return out


@dataclass
class Centre:
    """The exact mean of ``n`` integer vectors: ``whole + rest / n`` in every dimension."""

    n: int
    whole: np.ndarray
    rest: np.ndarray

    def rows(self, vectors: pa.Array, scale: int) -> tuple[np.ndarray, np.ndarray]:
        """Whole distances of the usable vectors from ``whole``, and which rows those are."""
        x, usable = grid(vectors, scale)
        out = np.zeros((len(x), len(self.whole)), dtype=np.int64)
        out[:, : x.shape[1]] = x[:, : len(self.whole)]
        return out[usable] - self.whole, usable

    def centred(self, whole_rows: np.ndarray) -> np.ndarray:
        return whole_rows - self.rest / self.n

    def deviations(self, whole_rows: np.ndarray) -> list[Decimal | None]:
        """Per row, the exact sum of ``(n * x - sum of all x) ** 2`` over its dimensions."""
        most = int(np.abs(whole_rows).max(initial=0))
        if most * max(most, self.n) * len(self.rest) >= 2**62:
            whole_rows = whole_rows.astype(object)
        squares, crossed = (whole_rows**2).sum(axis=1), whole_rows @ self.rest
        last = sum(int(r) ** 2 for r in self.rest)
        exact = [self.n**2 * int(s) - 2 * self.n * int(c) + last for s, c in zip(squares, crossed, strict=True)]
        return [Decimal(d) if d < 10**38 else None for d in exact]


def _centre(vectors: DataFrame, scale: int) -> Centre:
    """Count and add up the usable vectors, exactly."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            x, usable = grid(part.column(0), scale)
            totals = np.concatenate([[usable.sum()], x.sum(axis=0)])
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, len(totals) - 1)), pa.array(totals)], names=["dimension", "total"])

    sums = vectors.mapInArrow(add, "dimension long, total long").groupBy("dimension").agg(F.sum(F.col("total").cast("decimal(20,0)")).alias("total"))
    totals = {r["dimension"]: int(r["total"]) for r in sums.collect()}
    n = totals.pop(-1, 0)
    both = [divmod(totals[d], max(1, n)) for d in sorted(totals)]
    return Centre(n, np.array([w for w, _ in both], dtype=np.int64), np.array([r for _, r in both], dtype=np.int64))


def _products(vectors: DataFrame, centre: Centre, scale: int, change: Callable[[np.ndarray], np.ndarray], width: int) -> np.ndarray:
    """The sum of the products of all columns of the centred and then changed rows."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for part in _parts(batches):
            rows = change(centre.centred(centre.rows(part.column(0), scale)[0]))
            total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], names=["total"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(width * width)
        for batch in batches:
            for part in batch.column(0):
                total += np.frombuffer(part.as_py())
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], names=["total"])

    parts = vectors.mapInArrow(multiply, "total binary").repartition(SUMS).mapInArrow(add, "total binary").collect()
    return sum((np.frombuffer(p["total"]) for p in parts), np.zeros(width * width)).reshape(width, width)


def _triangle(vectors: DataFrame, centre: Centre, scale: int) -> np.ndarray:
    """R of the centred rows' QR decomposition."""
    width = len(centre.whole)
    factor, eps = np.eye(width), np.finfo(np.float64).eps
    for turn in range(PASSES):
        products = _products(vectors, centre, scale, partial(solve_triangle, triangle=factor), width)
        if not products.any():
            return products
        # The first shift covers the rounding of sums over all rows, so that directions (almost) without
        # variance do no harm. Later ones only keep those directions above zero.
        share = 11 * (centre.n * width + width * (width + 1)) * eps if turn == 0 else width * eps
        shift = min(share, 0.1) * np.trace(products)
        factor = np.linalg.cholesky(products + shift * np.eye(width)).T @ factor
    return factor


@dataclass
class Whitening:
    """How to whiten vectors like those that it was fitted to.

    ``directions`` has one column a component, by falling variance; ``explained`` is each one's share
    of the whole variance. ``identity_error`` is measured on the whitened vectors: the largest
    difference of their covariance from the identity.
    """

    scale: int
    centre: Centre
    directions: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0


def fit(vectors: DataFrame, *, components: int = 8, scale: int = 1024) -> Whitening:
    """Learn from all vectors in column ``embedding`` how to whiten them.

    Components count as ``floor(scale * c)``, which makes sums exact. Vectors that are null or hold
    null, NaN or infinite entries are left out; missing last components count as 0; repeated rows
    count each. There are at most as many components as dimensions. Vectors have the value 0 along a
    component without variance. The table is read once for the mean, once for each pass and once to
    measure the result.
    """
    vectors = vectors.select("embedding")
    centre = _centre(vectors, scale)
    width = len(centre.whole)
    if not centre.n or not width:
        return Whitening(scale, centre, np.zeros((width, 0)), np.zeros(0))
    _, sizes, axes = np.linalg.svd(_triangle(vectors, centre, scale))
    variance, axes = sizes**2 / centre.n, axes[:components].T
    total, variance = variance.sum(), variance[:components]
    axes = axes * np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(axes.shape[1])])
    flat = variance <= 1e-12 * total
    directions = np.where(flat, 0.0, axes / np.sqrt(np.where(flat, 1.0, variance)))
    covariance = _products(vectors, centre, scale, lambda rows: rows @ directions, directions.shape[1]) / centre.n
    error = float(np.abs(covariance - np.eye(len(covariance))).max())
    return Whitening(scale, centre, directions, np.where(flat, 0.0, variance / (total or 1.0)), error)


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """``vectors`` with ``whitened`` (one value a component) and ``deviation``.

    ``deviation`` is exact: the squared distance from the mean, times the square of the number of
    fitted vectors (null from 10**38 on). Vectors that are null or hold null, NaN or infinite entries are left out. All other
    columns are kept, and those named as the new ones are replaced. An empty table stays empty.
    """
    shared = vectors.sparkSession.sparkContext.broadcast(model)
    vectors = vectors.drop("whitened", "deviation")
    place = vectors.columns.index("embedding")
    added = [T.StructField("whitened", T.ArrayType(T.DoubleType())), T.StructField("deviation", T.DecimalType(38, 0))]
    out = T.StructType([*vectors.schema.fields, *added])

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for part in _parts(batches):
            rows, usable = model.centre.rows(part.column(place), model.scale)
            values = model.centre.centred(rows) @ model.directions
            kept = part.filter(pa.array(usable))
            new = [pa.array(list(values), pa.list_(pa.float64())), pa.array(model.centre.deviations(rows), pa.decimal128(38, 0))]
            yield pa.RecordBatch.from_arrays([*kept.columns, *new], names=out.names)

    return vectors.mapInArrow(apply, out)
