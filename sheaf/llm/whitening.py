"""Whitening of embeddings by an accurate singular value decomposition.

Vectors are taken as whole numbers, so sums and differences from the mean are exact.
Every task reduces its centred rows to a triangular factor by blockwise QR, factors
are merged in groups, and the last one, no larger than the square of the dimension, is
decomposed by ``bidiagonal``.  The covariance matrix itself is never formed, which
would square the rounding errors.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheaf.llm.bidiagonal import bidiagonalise, right_vectors, squared_singular_values

STEPS, OFFSET = 1024, 100_000
# Entries of this size or more are taken as damage, like infinite ones; it keeps n times an entry within 64 bits.
LARGEST = float(1 << 20)
_MERGED = 64

WHITENED = "vec_id bigint, component int, n bigint, deviation decimal(38,0), whitened double, explained double"


@dataclass(frozen=True)
class Whitening:
    """The mean, as sums over ``n`` vectors, and what whitens along each component."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    explained: np.ndarray

    def centred(self, x: np.ndarray) -> np.ndarray:
        """``n`` times the distance from the mean, in whole numbers."""
        return self.n * x - self.sums


def whole_vectors(vectors: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``length, rows, x`` for the vectors of each length; those with null or non-finite entries are left out."""
    lengths = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy(zero_copy_only=False)
    for length in np.unique(lengths[lengths > 0]).tolist():
        rows = np.flatnonzero(lengths == length)
        c = vectors.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, length)
        good = (np.abs(c) < LARGEST).all(axis=1)
        yield length, rows[good], np.floor(c[good] * STEPS).astype(np.int64) + OFFSET


def _selected(df: DataFrame) -> DataFrame:
    return df.select(df["vec_id"].cast("bigint").alias("vec_id"), df["embedding"].cast("array<double>").alias("embedding"))


def _matrices(batches: Iterable[pa.RecordBatch], dimension: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
    for batch in batches:
        for length, rows, x in whole_vectors(batch.column("embedding")):
            if length == dimension and len(rows):
                yield batch.column("vec_id").take(pa.array(rows)), x


def _sums(vectors: DataFrame) -> tuple[int, np.ndarray] | None:
    """How many vectors have the commonest length, and their sum; None if there are none."""

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, list] = defaultdict(lambda: [0, 0])
        for batch in batches:
            for length, rows, x in whole_vectors(batch.column("embedding")):
                totals[length][0] += len(rows)
                totals[length][1] = totals[length][1] + x.sum(axis=0)
        for length, (n, total) in totals.items():
            columns = [np.full(length, length), np.arange(length), np.full(length, n), total]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["length", "place", "n", "total"])

    added = vectors.mapInArrow(add, "length bigint, place bigint, n bigint, total bigint")
    places = added.groupBy("length", "place").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    lengths = places.groupBy("length").agg(F.max("n").alias("n"), F.array_sort(F.collect_list(F.struct("place", "total"))).alias("sums"))
    first = lengths.where("n > 0").orderBy(F.desc("n"), F.desc("length")).first()
    return first and (first["n"], np.array([total for _, total in first["sums"]], np.int64))


def _triangle(blocks: Iterable[np.ndarray], dimension: int) -> np.ndarray:
    """The square triangular factor of all rows in ``blocks``."""
    r = np.zeros((0, dimension))
    for block in blocks:
        for start in range(0, len(block), 4096):
            r = np.linalg.qr(np.vstack([r, block[start : start + 4096]]), mode="r")
    return np.vstack([r, np.zeros((dimension - len(r), dimension))])


def fit(vectors: DataFrame, components: int) -> Whitening | None:
    """Learn from all whole ``vectors`` (``vec_id, embedding``); None if there are none.

    Directions in which the vectors do not vary are left out, so there may be fewer than ``components``.
    """
    vectors = _selected(vectors)
    counted = _sums(vectors)
    if counted is None:
        return None
    mean = Whitening(*counted, np.zeros((0, 0)), np.zeros(0))
    n, dimension = mean.n, len(mean.sums)

    def as_row(r: np.ndarray, slot: int) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([slot]), pa.array([r.tobytes()], pa.binary())], ["slot", "r"])

    def reduce(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        r = _triangle((mean.centred(x) / n for _, x in _matrices(batches, dimension)), dimension)
        yield as_row(r, TaskContext.get().partitionId() % _MERGED)

    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors = (np.frombuffer(r, float).reshape(-1, dimension) for batch in batches for r in batch.column("r").to_pylist())
        yield as_row(_triangle(factors, dimension), 0)

    factors = vectors.mapInArrow(reduce, "slot bigint, r binary").repartition(_MERGED, "slot").mapInArrow(merge, "slot bigint, r binary")
    # One factor for each of the merged groups, whatever the number of vectors.
    r = _triangle((np.frombuffer(row["r"], float).reshape(-1, dimension) for row in factors.collect()), dimension)
    diagonal, above, v = bidiagonalise(r)
    squares = squared_singular_values(diagonal, above)
    top = squares[:components]
    top = top[top > squares[0] * dimension * np.finfo(float).eps]
    directions = v @ right_vectors(diagonal, above, top) / np.sqrt(top / n)
    return Whitening(n, mean.sums, directions, top / squares.sum())


def identity_error(vectors: DataFrame, fitted: Whitening) -> float:
    """The largest entry, in size, of the covariance of all whitened vectors minus the identity."""
    k, dimension = len(fitted.explained), len(fitted.sums)

    def products(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k + 1, k))
        for _, x in _matrices(batches, dimension):
            y = fitted.centred(x) / fitted.n @ fitted.directions
            total += np.vstack([y.T @ y, y.sum(axis=0)])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "total"])

    added = _selected(vectors).mapInArrow(products, "place bigint, total double").groupBy("place").agg(F.sum("total").alias("total"))
    total = np.zeros((k + 1) * k)
    for row in added.collect():
        total[row["place"]] = row["total"]
    moments = total.reshape(k + 1, k) / fitted.n
    return float(np.abs(moments[:k] - np.outer(moments[k], moments[k]) - np.eye(k)).max())


def _decimals(values: np.ndarray) -> pa.Array:
    """Sums of squares of whole numbers by row, exact also beyond 64 bits."""
    if np.abs(values).max(initial=0) < np.sqrt((1 << 62) / max(values.shape[1], 1)):
        return pa.array((values**2).sum(axis=1)).cast(pa.decimal128(38, 0))
    return pa.array([sum(int(v) ** 2 for v in row) for row in values], pa.decimal128(38, 0))


def whiten(vectors: DataFrame, fitted: Whitening) -> DataFrame:
    """A row per whole vector and component: ``vec_id, component, n, deviation, whitened, explained``.

    ``deviation`` is the sum of squares of ``n`` times the distance from the mean.
    Vectors that are null or empty, hold null, non-finite or damaged entries, or
    differ in length from most others have no rows.  Repeated rows are kept.
    """
    k, dimension = len(fitted.explained), len(fitted.sums)

    def transform(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, x in _matrices(batches, dimension):
            far = fitted.centred(x)
            each = pa.array(np.repeat(np.arange(len(x)), k))
            columns = [
                ids.take(each),
                pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(x) * k, fitted.n)),
                _decimals(far).take(each),
                pa.array((far / fitted.n @ fitted.directions).ravel()),
                pa.array(np.tile(fitted.explained, len(x))),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "component", "n", "deviation", "whitened", "explained"])

    return _selected(vectors).mapInArrow(transform, WHITENED)
