"""Whitening of embeddings: decorrelated components of equal variance.

The centred vectors are a tall matrix A, spread over the cluster. Shifted Cholesky QR factors it
without moving its rows: each pass adds up the small Gram matrix of Y = A / R1 / R2 ..., takes its
Cholesky factor as the next R, and the next pass divides by that as well, until the columns of Y are
orthonormal. The first Gram matrix gets a shift, so that its factor exists even where dimensions nearly
depend on each other. The product R of all factors is as small as a Gram matrix and has the singular
values and right singular vectors of A: the components and their variances.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import materialize

EPS = float(np.finfo(float).eps)
#: Rows that a task works on at a time.
BLOCK = 4096
#: Variances below this share of the total are rounding errors.
LEAST_SHARE = 1e-24
LONGEST = np.iinfo(np.int64).max


def grid_points(table: DataFrame, id_col: str, vector_col: str, steps: int = 256) -> DataFrame:
    """(vec_id, x): vectors in whole steps of 1 / ``steps``, rounded down.

    Dropped are null and empty vectors, those with a null, NaN or infinite entry, and those shorter
    than the longest.
    """
    def finite(c):
        return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))

    found = table.select(F.col(id_col).alias("vec_id"), F.col(vector_col).alias("x")).where(
        F.col("x").isNotNull() & (F.size("x") > 0) & F.forall("x", finite))
    width = found.agg(F.max(F.size("x"))).first()[0] or 0
    return found.where(F.size("x") == width).select("vec_id", F.transform(
        "x", lambda c: F.floor(c.cast("double") * F.lit(float(steps)))).alias("x"))


def blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Parts of record batches with their vectors ``x`` as rows of a matrix."""
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK):
            part = batch.slice(start, BLOCK)
            yield part, part["x"].flatten().to_numpy().reshape(part.num_rows, -1)


def add_up(points: DataFrame, measure: Callable[[np.ndarray], np.ndarray], kind=float) -> np.ndarray:
    """Sum of ``measure`` over all blocks of rows. Tasks add up their own, and a tree of tasks the
    rest, so that the last step gets a few arrays however many partitions there are."""
    def partial(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for _, x in blocks(batches):
            found = measure(x)
            total = found if total is None else total + found
        if total is not None:
            yield pa.record_batch({"sum": [np.ascontiguousarray(total, kind).tobytes()]})

    parts = points.select("x").mapInArrow(partial, "sum binary").rdd
    depth = max(2, math.ceil(math.log(max(parts.getNumPartitions(), 2), 64)))
    return parts.map(lambda r: np.frombuffer(r[0], kind)).treeReduce(np.add, depth)


def divide(y: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """The rows z with z @ upper = y, column by column."""
    z = np.empty_like(y)
    for k in range(len(upper)):
        z[:, k] = (y[:, k] - z[:, :k] @ upper[:k, k]) / upper[k, k]
    return z


@dataclass
class Whitening:
    """``axes`` has a unit vector for each component, by falling variance."""

    n: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total: float

    def offsets(self, x: np.ndarray) -> np.ndarray:
        """n * x - sums, exactly: as 64-bit integers, or Python's own if those are too short."""
        largest = max(abs(int(v)) for v in (x.max(), x.min()))
        farthest = largest * self.n + max(abs(int(v)) for v in (self.sums.max(), self.sums.min()))
        if farthest < math.isqrt(LONGEST // x.shape[1]):
            return x * self.n - self.sums
        return x.astype(object) * self.n - self.sums.astype(object)

    def centred(self, x: np.ndarray) -> np.ndarray:
        return (self.offsets(x) / self.n).astype(float)

    def whiten(self, x: np.ndarray, components: int) -> np.ndarray:
        """Values of the first components, each with variance 1 over the fitted points."""
        return self.centred(x) @ (self.axes[:components].T / np.sqrt(self.variances[:components]))


def fit(points: DataFrame, passes: int = 6) -> Whitening | None:
    """Whitening of the distinct vectors ``x`` in a written table; None without any.

    Components without variance are left out.
    """
    n = points.count()
    if not n:
        return None
    sums = add_up(points, lambda x: x.sum(axis=0), np.int64)
    width = len(sums)
    start = Whitening(n, sums, np.eye(width), np.ones(width), 0.0)
    factors: list[np.ndarray] = []

    def gram(x: np.ndarray) -> np.ndarray:
        y = start.centred(x)
        for factor in factors:
            y = divide(y, factor)
        return y.T @ y

    found = add_up(points, gram).reshape(width, width)
    total = float(np.trace(found)) / n
    if total == 0:
        return Whitening(n, sums, np.empty((0, width)), np.empty(0), 0.0)
    shift = 11 * (n + width + 1) * width * EPS
    for _ in range(passes):
        # Directions in which no vector differs keep a tiny factor, and so no variance.
        shifted = found + np.eye(width) * min(shift, 1e-3) * np.linalg.norm(found, 2)
        factors.append(np.linalg.cholesky(shifted).T)
        found = add_up(points, gram).reshape(width, width)
        shift = 4 * width * EPS
        values = np.linalg.eigvalsh(found)
        if np.all((np.abs(values - 1) < 1e-10) | (values < 1e-10)):
            break
    # What is left of the last Gram matrix beside the identity goes into R, too.
    values, vectors = np.linalg.eigh(found)
    upper = np.sqrt(np.maximum(values, 0))[:, None] * vectors.T
    for factor in reversed(factors):
        upper = upper @ factor
    _, scale, axes = np.linalg.svd(upper)
    variances = scale ** 2 / n
    real = variances > LEAST_SHARE * total
    return Whitening(n, sums, axes[real], variances[real], total)


ROWS = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
        "identity_error double")


def whitened_components(table: DataFrame, components: int = 4, id_col: str = "vec_id",
                        vector_col: str = "embedding") -> DataFrame:
    """One row for each usable vector and component, numbered from 1 by falling variance.

    The whitening is fitted on each distinct vector once, however often it stands in the table.
    ``deviation`` is the squared distance from the mean, times n^2; null if it exceeds a long.
    ``explained`` is the component's share of the variance, and ``identity_error`` the largest
    difference between the covariance of all components returned and the identity. Without two
    different vectors there is no component, and no row. Repeated rows are kept.
    """
    points = grid_points(table, id_col, vector_col)
    distinct = materialize(points.select("x").distinct(), "points")
    model = fit(distinct)
    if model is None or not len(model.axes):
        return table.sparkSession.createDataFrame([], ROWS)
    kept = min(components, len(model.axes))

    def products(x: np.ndarray) -> np.ndarray:
        z = model.whiten(x, kept)
        return z.T @ z

    error = float(np.abs(add_up(distinct, products).reshape(kept, kept) / model.n - np.eye(kept)).max())
    explained = model.variances[:kept] / model.total

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, x in blocks(batches):
            squares = (model.offsets(x) ** 2).sum(axis=1).tolist()
            far = [v if v <= LONGEST else None for v in squares]
            rows = np.repeat(np.arange(len(x)), kept)
            columns = {
                "vec_id": part["vec_id"].cast(pa.int64()).take(pa.array(rows)),
                "component": pa.array(np.tile(np.arange(1, kept + 1), len(x)), pa.int32()),
                "n": pa.array(np.full(len(rows), model.n)),
                "deviation": pa.array(far, pa.int64()).take(pa.array(rows)),
                "whitened": pa.array(model.whiten(x, kept).ravel()),
                "explained": pa.array(np.tile(explained, len(x))),
                "identity_error": pa.array(np.full(len(rows), error))}
            yield pa.record_batch(columns)

    return points.mapInArrow(describe, ROWS)
