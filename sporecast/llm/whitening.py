"""Whitening of embeddings along the leading eigenvectors of their covariance.

Spark sums up the vectors; what is left for one machine is the covariance, whose
size depends on the vectors' length only. Its leading eigenpairs are found by
spectrum slicing. An LDLᵀ factorisation of the covariance less a shift has as many
positive pivots as there are eigenvalues above the shift. Bisection with such
counts isolates each eigenvalue in turn, Rayleigh quotient iteration takes it to
full precision, and counts on both sides of the result certify its number.
Eigenvalues that double precision cannot tell apart are handled as one cluster,
whose eigenvectors are kept orthogonal.

Components of the vectors are scaled to whole numbers. Each distinct vector counts
once, so that repeated rows do not bend the covariance. Vectors that are null or
hold a null or non-finite component take no part; shorter ones count as padded
with zeros. Components without variance cannot be whitened and are left out, so a
table with fewer than two distinct vectors gives no rows. Deviations too large for
a long are null.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sporecast.session import work_path
from sporecast.sources.tables import read_table

SCALE = 256
COMPONENTS = 4
EPS = np.finfo(float).eps
PIVOT_RATIO = (1 + np.sqrt(17)) / 8


@dataclass(frozen=True)
class Whitening:
    """``n`` fitted vectors, their sums, and one column of ``directions`` per component, divided by its deviation."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    explained: np.ndarray

    def project(self, x: np.ndarray) -> np.ndarray:
        return (x - self.sums / self.n) @ self.directions


def count_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed ``shift``: the positive pivots of its LDLᵀ factorisation.

    The largest entry left decides each pivot (Bunch and Parlett): a diagonal entry,
    or a block of two rows, which always holds one positive and one negative pivot.
    """
    a = matrix - shift * np.eye(len(matrix))
    positive = 0
    while len(a):
        diagonal = np.abs(np.diag(a))
        r = int(diagonal.argmax())
        i, j = np.unravel_index(int(np.abs(a).argmax()), a.shape)
        if a[i, j] == 0:
            break
        pivot = [r] if diagonal[r] >= PIVOT_RATIO * abs(a[i, j]) else [i, j]
        rest = np.delete(np.arange(len(a)), pivot)
        block = a[np.ix_(pivot, pivot)]
        positive += int(block[0, 0] > 0) if len(pivot) == 1 else 1
        side = a[np.ix_(rest, pivot)]
        a = a[np.ix_(rest, rest)] - side @ np.linalg.solve(block, side.T)
    return positive


def _orthogonal(v: np.ndarray, found: list[np.ndarray]) -> np.ndarray:
    for _ in range(2):
        for u in found:
            v = v - (u @ v) * u
    return v / np.linalg.norm(v)


def _refine(matrix: np.ndarray, low: float, high: float, found: list[np.ndarray], tolerance: float, start: int) -> tuple[float, np.ndarray]:
    """Rayleigh quotient iteration from the middle of an interval, orthogonal to the eigenvectors found before."""
    v = _orthogonal(np.random.default_rng(start).standard_normal(len(matrix)), found)
    value = (low + high) / 2
    for step in range(40):
        try:
            ahead = np.linalg.solve(matrix - value * np.eye(len(matrix)), v)
        except np.linalg.LinAlgError:
            ahead = np.linalg.solve(matrix - (value + tolerance) * np.eye(len(matrix)), v)
        v = _orthogonal(ahead / np.abs(ahead).max(), found)
        # The first steps keep the shift inside the interval, which leads to its eigenvalue and no other.
        quotient = float(v @ matrix @ v)
        value = quotient if low <= quotient <= high or step > 2 else value
        if np.linalg.norm(matrix @ v - quotient * v) <= tolerance:
            return quotient, v
    return quotient, v


def leading_eigenpairs(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues of a symmetric matrix that exceed zero, falling, and their unit eigenvectors as columns."""
    bound = float(np.abs(matrix).sum(axis=1).max(initial=0))
    tolerance = max(len(matrix), 4) * EPS * bound
    k = min(k, count_above(matrix, 4 * tolerance)) if bound else 0
    values: list[float] = []
    vectors: list[np.ndarray] = []
    for number in range(1, k + 1):
        low, high = 0.0, bound + tolerance
        above_low, above_high = len(matrix), 0
        while True:
            alone = above_low == number and above_high == number - 1
            if alone or high - low <= 4 * tolerance:
                value, v = _refine(matrix, low, high, vectors, tolerance, number)
                margin = 8 * tolerance
                certified = count_above(matrix, value - margin) >= number > count_above(matrix, value + margin)
                if certified or high - low <= 4 * tolerance:
                    break
            middle = (low + high) / 2
            above = count_above(matrix, middle)
            if above >= number:
                low, above_low = middle, above
            else:
                high, above_high = middle, above
        values.append(value)
        vectors.append(v)
    return np.array(values), np.array(vectors).reshape(k, len(matrix)).T


def _matrix(column: pa.Array) -> np.ndarray:
    """Equally long lists as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _summed(vectors: DataFrame, add, kind: str) -> np.ndarray:
    """Sum, over all batches, the arrays that ``add`` makes of a batch's matrix; tasks send one partial sum each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                part = add(_matrix(batch.column(0)))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["place", "part"])

    summed = vectors.select("vector").mapInArrow(run, f"place long, part {kind}").groupBy("place").agg(F.sum("part").alias("total"))
    return summed.orderBy("place").toArrow()["total"].to_numpy()


def whole_vectors(embeddings: DataFrame, column: str = "embedding", scale: int = SCALE) -> DataFrame:
    """Add ``vector``, the components as floor(scale * x), all padded to the longest; rows that cannot take part go."""
    x = F.col(column)
    usable = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c.cast("double")) < F.lit(float("inf"))))
    rows = embeddings.where(x.isNotNull() & usable)
    width = rows.agg(F.max(F.size(x))).first()[0] or 0
    whole = F.transform(x, lambda c: F.floor(c.cast("double") * scale).cast("long"))
    return rows.withColumn("vector", F.concat(whole, F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size(x))))


def fit(spark: SparkSession, vectors: DataFrame, k: int = COMPONENTS) -> tuple[Whitening, float]:
    """Fit ``k`` components on the distinct values of ``vector``; also the largest error of their covariance.

    The distinct vectors are written once under the checkpoint folder and summed
    three times: sums, covariance around the mean, covariance of the whitened values.
    """
    path = work_path(spark, "whitening")
    vectors.select("vector").distinct().write.parquet(path)
    distinct = spark.read.parquet(path)
    n = distinct.count()
    sums = _summed(distinct, lambda x: x.sum(axis=0), "long")
    width = len(sums)
    mean = sums / max(n, 1)

    def products(x: np.ndarray) -> np.ndarray:
        return ((x - mean).T @ (x - mean)).ravel()

    covariance = _summed(distinct, products, "double").reshape(width, width) / max(n, 1)
    covariance = (covariance + covariance.T) / 2
    values, directions = leading_eigenpairs(covariance, k)
    model = Whitening(n, sums, directions / np.sqrt(values), values / np.trace(covariance) if len(values) else values)
    if not len(values):
        return model, 0.0

    def moments(x: np.ndarray) -> np.ndarray:
        z = model.project(x)
        return np.r_[z.sum(axis=0), (z.T @ z).ravel()]

    found = _summed(distinct, moments, "double") / n
    centre, squares = found[: len(values)], found[len(values) :].reshape(len(values), -1)
    return model, float(np.abs(squares - np.outer(centre, centre) - np.eye(len(values))).max())


def deviations(x: np.ndarray, n: int, sums: np.ndarray) -> pa.Array:
    """Per row, the exact sum of (n * x - sums)² over its components; null where a long cannot hold it."""
    largest = n * int(np.abs(x).max(initial=0)) + int(np.abs(sums).max(initial=0))
    if largest**2 * max(x.shape[1], 1) < 2**63:
        return pa.array(((n * x - sums) ** 2).sum(axis=1))
    exact = ((n * x.astype(object) - sums.astype(object)) ** 2).sum(axis=1)
    return pa.array([int(d) if d < 2**63 else None for d in exact], pa.int64())


def whiten(spark: SparkSession, vectors: DataFrame, model: Whitening) -> DataFrame:
    """One row per row of (vec_id, vector) and component, numbered from 1."""
    shared = spark.sparkContext.broadcast(model)
    names = ["vec_id", "component", "n", "deviation", "whitened", "explained"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        k = len(m.explained)
        for batch in batches:
            if not k or not len(batch):
                continue
            x = _matrix(batch.column(1))
            rows = pa.array(np.repeat(np.arange(len(x)), k))
            columns = [
                pc.take(batch.column(0), rows),
                pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(rows), m.n)),
                pc.take(deviations(x, m.n, m.sums), rows),
                pa.array(m.project(x).ravel()),
                pa.array(np.tile(m.explained, len(x))),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double"
    return vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "vector").mapInArrow(run, schema)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Project every embedding on the four leading components, each scaled to unit variance."""
    vectors = whole_vectors(read_table(spark, folder, "embeddings").select("vec_id", "embedding"))
    model, error = fit(spark, vectors)
    return whiten(spark, vectors, model).withColumn("identity_error", F.lit(error))
