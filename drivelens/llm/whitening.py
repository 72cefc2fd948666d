"""Whitening of vectors by the leading eigenvectors of their covariance, found without forming it.

Jacobi-Davidson: the covariance is only ever multiplied with a few columns at a time, as
one distributed sum of centred products. Ritz pairs of a growing subspace are improved by
corrections, which an inner MINRES solves in the space orthogonal to them, and are locked
as their residuals reach double precision. The driver holds the subspace: columns as long
as one vector, however many rows there are.

Components are first put on an integer grid. Sums over it are exact, so a large common
offset costs no digits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drivelens.llm.vectors import bounded, matrix
from drivelens.session import ensure_checkpoint_dir

#: Components from here on don't fit the integer grid.
TOO_LARGE = 2.0 ** 40

#: Products of an inner solution, and columns to start with. Reading the rows costs more than multiplying a few columns more.
INNER_STEPS, FIRST_COLUMNS = 3, 64


@dataclass(frozen=True)
class Grid:
    """The integer ``floor(scale * c) + offset`` for a component c, and the sums of all vectors on it."""

    scale: int
    offset: int
    count: int
    sums: np.ndarray

    def integers(self, vectors: pa.ListArray) -> np.ndarray:
        """Distance of each grid value from the whole part of its mean."""
        return np.floor(self.scale * matrix(vectors)) + (self.offset - self.sums // self.count)

    def centred(self, vectors: pa.ListArray) -> np.ndarray:
        return self.integers(vectors) - (self.sums % self.count) / self.count

    def deviation(self, vectors: pa.ListArray) -> pa.Array:
        """Exact squared distance from the mean, times the squared count; null beyond 64 bits."""
        fits = self.count ** 2 * (self.centred(vectors) ** 2).sum(axis=1) < 2.0 ** 63 * (1 - 1e-9)
        apart = self.count * self.integers(vectors).astype(np.int64) - self.sums % self.count
        return pa.array((apart * apart).sum(axis=1), mask=~fits)


@dataclass(frozen=True)
class Whitening:
    """Unit eigenvectors as columns, by falling eigenvalue, and the total variance."""

    grid: Grid
    directions: np.ndarray
    variances: np.ndarray
    total: float

    def project(self, vectors: pa.ListArray) -> np.ndarray:
        return self.grid.centred(vectors) @ self.directions / np.sqrt(self.variances)


def usable_vectors(table: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, vector) of the rows that whitening takes: no unknown or boundless component, and the usual length."""
    rows = table.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")).filter(bounded(F.col("vector"), TOO_LARGE))
    usual = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    return rows.filter(F.size("vector") == (usual.length if usual else 0))


def distributed_sum(rows: DataFrame, part: Callable[[pa.ListArray], np.ndarray], kind: str = "double") -> np.ndarray:
    """Sum of ``part(vectors)``, an array of one bounded size, over all batches of ``rows``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(part(batch.column(0)) for batch in batches if len(batch))
        if isinstance(total, np.ndarray):
            yield pa.record_batch({"at": np.arange(total.size, dtype=np.int32), "part": total.ravel()})

    parts = rows.select("vector").mapInArrow(run, f"at int, part {kind}").groupBy("at").agg(F.sum("part").alias("part"))
    return parts.toPandas().sort_values("at")["part"].to_numpy()


def solve_minres(apply: Callable[[np.ndarray], np.ndarray], right: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions of one symmetric system per column of ``right``, all advanced together."""
    tiny = np.finfo(float).tiny
    beta = np.linalg.norm(right, axis=0) + tiny
    now, before = right / beta, np.zeros_like(right)
    way, earlier, found = np.zeros_like(right), np.zeros_like(right), np.zeros_like(right)
    left_over, cos, cos_before, sin, sin_before = beta.copy(), 1.0, 1.0, 0.0, 0.0
    for _ in range(steps):
        image = apply(now)
        alpha = (now * image).sum(axis=0)
        image = image - alpha * now - beta * before
        following = np.linalg.norm(image, axis=0) + tiny
        diagonal = cos * alpha - cos_before * sin * beta
        length = np.hypot(diagonal, following)
        way, earlier = (now - (sin * alpha + cos_before * cos * beta) * way - sin_before * beta * earlier) / length, way
        cos_before, sin_before, cos, sin = cos, sin, diagonal / length, following / length
        found += cos * left_over * way
        left_over = -sin * left_over
        before, now, beta = now, image / following, following
    return found


def leading_eigenpairs(apply: Callable[[np.ndarray], np.ndarray], length: int, count: int, seed: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """(values, vectors) of the ``count`` largest eigenvalues of a symmetric map on ``length`` dimensions."""
    count = min(count, length)
    limit = min(length, 4 * count + FIRST_COLUMNS)
    basis = np.linalg.qr(np.random.default_rng(seed).normal(size=(length, min(length, count + FIRST_COLUMNS))))[0]
    images = apply(basis)
    while True:
        inner = basis.T @ images
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        basis, images = basis @ turn, images @ turn
        wanted, residual = basis[:, :count], images[:, :count] - basis[:, :count] * values[:count]
        open_ = np.linalg.norm(residual, axis=0) > 4 * length * np.finfo(float).eps * abs(values[0])
        if basis.shape[1] == length or not open_.any():
            return values[:count], wanted
        if basis.shape[1] + open_.sum() > limit < length:
            basis, images = basis[:, :2 * count], images[:, :2 * count]
        shifts = values[:count][open_]

        def outside(columns: np.ndarray, wanted: np.ndarray = wanted) -> np.ndarray:
            return columns - wanted @ (wanted.T @ columns)

        steps = solve_minres(lambda c: outside(apply(outside(c)) - shifts * outside(c)), -outside(residual[:, open_]), INNER_STEPS)
        for _ in range(2):
            steps = steps - basis @ (basis.T @ steps)
            steps, sizes, _ = np.linalg.svd(steps / np.maximum(np.linalg.norm(steps, axis=0), np.finfo(float).tiny), full_matrices=False)
            steps = steps[:, sizes > 1e-8][:, :length - basis.shape[1]]
        basis, images = np.hstack([basis, steps]), np.hstack([images, apply(steps)])


def fit_whitening(rows: DataFrame, components: int = 32, scale: int = 64, offset: int = 1_000_000) -> Whitening | None:
    """Whitening of the ``vector`` column of ``rows``, all of one length; None without rows.

    A direction in which the rows don't differ can't be scaled to unit variance and is left
    out, so there may be fewer than ``components``.
    """

    def sums(vectors: pa.ListArray) -> np.ndarray:
        numbers = np.floor(scale * matrix(vectors)).astype(np.int64) + offset
        return np.append(numbers.sum(axis=0), len(numbers))

    found = distributed_sum(rows, sums, "bigint")
    if not len(found):
        return None
    grid = Grid(scale, offset, int(found[-1]), found[:-1])
    total = float(distributed_sum(rows, lambda v: np.array([(grid.centred(v) ** 2).sum()]))[0]) / grid.count

    def covariance_times(columns: np.ndarray) -> np.ndarray:
        def part(vectors: pa.ListArray) -> np.ndarray:
            points = grid.centred(vectors)
            return points.T @ (points @ columns)

        return distributed_sum(rows, part).reshape(columns.shape) / grid.count

    length = len(grid.sums)
    if not total:
        return Whitening(grid, np.zeros((length, 0)), np.zeros(0), total)
    variances, directions = leading_eigenpairs(covariance_times, length, components)
    real = variances > 4 * length * np.finfo(float).eps * variances[0]
    return Whitening(grid, directions[:, real], variances[real], total)


def identity_error(rows: DataFrame, fitted: Whitening) -> float:
    """Largest difference between the covariance of the whitened rows and the identity."""
    size = len(fitted.variances)

    def part(vectors: pa.ListArray) -> np.ndarray:
        points = fitted.project(vectors)
        return np.vstack([points.T @ points, points.sum(axis=0)])

    found = distributed_sum(rows, part).reshape(size + 1, size) / fitted.grid.count
    return float(np.abs(found[:-1] - np.outer(found[-1], found[-1]) - np.eye(size)).max(initial=0.0))


def whiten(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 32, scale: int = 64,
           offset: int = 1_000_000) -> DataFrame:
    """(id, n, deviation, whitened, explained, identity_error) for every usable row of ``table``.

    ``whitened`` holds up to ``components`` uncorrelated coordinates of unit variance, by
    falling variance before the scaling, and ``explained`` each one's share of the total
    variance. ``n`` counts the rows of the fit, which are all usable ones. ``deviation`` is
    the squared distance from the mean on the integer grid, times n squared; it is null
    where that doesn't fit 64 bits. ``identity_error`` tells how far the coordinates are
    from being white.

    Null and empty vectors, ones with a null, non-finite or very large component (2^40 or
    more) and ones of another than the commonest length are left out. Repeated rows and ids
    count each time, null ids too. Rows that are all equal have no coordinates. Extra
    columns are ignored. An empty table gives an empty result.
    """
    ensure_checkpoint_dir(table.sparkSession)
    rows = usable_vectors(table, id_col, vector_col).checkpoint()
    schema = f"id {dict(rows.dtypes)['id']}, deviation bigint, whitened array<double>"
    fitted = fit_whitening(rows, components, scale, offset)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column(1)
            points = fitted.project(vectors) if len(vectors) else np.zeros((0, 0))
            whitened = pa.ListArray.from_arrays(np.arange(len(points) + 1, dtype=np.int32) * points.shape[1], points.ravel())
            yield pa.record_batch([batch.column(0), fitted.grid.deviation(vectors), whitened], names=["id", "deviation", "whitened"])

    if fitted is None:
        count, shares, error, done = 0, [], 0.0, table.sparkSession.createDataFrame([], schema)
    else:
        count, shares, error = fitted.grid.count, (fitted.variances / fitted.total).tolist(), identity_error(rows, fitted)
        done = rows.mapInArrow(run, schema)
    return done.select(F.col("id").alias(id_col), F.lit(count).cast("bigint").alias("n"), "deviation", "whitened",
                       F.array(*map(F.lit, shares)).cast("array<double>").alias("explained"), F.lit(error).alias("identity_error"))
