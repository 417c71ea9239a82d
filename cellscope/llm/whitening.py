"""Whitening of embeddings: principal components from a Cholesky factor of their covariance.

Spark adds up the scatter of all different vectors. Its pivoted Cholesky factor, as wide and high as
a vector, is then turned on Spark's driver by one-sided Jacobi rotations until its columns are
orthogonal: their lengths give the eigenvalues and their directions the components. The covariance
itself is never diagonalised, so small eigenvalues keep their relative precision.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellscope.llm.nearest import whole_vectors
from cellscope.llm.tables import read, stored
from cellscope.llm.vectors import dense, widened


class Whitening(NamedTuple):
    """Number of different vectors, their sum in each dimension, components as columns by falling
    eigenvalue, the eigenvalues, and the trace of the covariance."""

    n: int
    sums: list[int]
    components: np.ndarray
    eigenvalues: np.ndarray
    trace: float


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """``factor`` with factor @ factor.T equal to the positive semi-definite ``matrix``: lower triangular
    if its rows are put in the order of the pivots. It has a column for each pivot above rounding."""
    rest, columns = matrix.astype(float).copy(), []
    limit = len(matrix) * np.finfo(float).eps * max(rest.diagonal(), default=0.0)
    for _ in range(len(matrix)):
        pivot = int(np.argmax(rest.diagonal()))
        if rest[pivot, pivot] <= limit:
            break
        column = rest[:, pivot] / np.sqrt(rest[pivot, pivot])
        rest -= np.outer(column, column)
        rest[pivot] = rest[:, pivot] = 0
        columns.append(column)
    return np.array(columns).T.reshape(len(matrix), len(columns))


def orthogonal_columns(factor: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """``factor`` times a rotation that makes its columns orthogonal, longest first (one-sided Jacobi).

    In each step all columns are paired off and each pair is turned by its own angle; a sweep brings
    every two columns together once."""
    a = np.hstack([factor, np.zeros((len(factor), factor.shape[1] % 2))])
    order = np.arange(a.shape[1])
    for _ in range(sweeps):
        largest = 0.0
        for _ in range(len(order) - 1):
            i, j = order[: len(order) // 2], order[len(order) // 2 :][::-1]
            x, y = a[:, i], a[:, j]
            xx, yy, xy = (x * x).sum(0), (y * y).sum(0), (x * y).sum(0)
            scale = np.sqrt(xx * yy)
            turn = np.abs(xy) > 1e-15 * scale
            largest = max(largest, np.max(np.abs(xy[turn]) / scale[turn], initial=0.0))
            ratio = (yy - xx) / np.where(turn, 2 * xy, 1)
            tangent = np.where(turn, np.where(ratio < 0, -1, 1) / (np.abs(ratio) + np.hypot(1, ratio)), 0)
            cosine = 1 / np.hypot(1, tangent)
            a[:, i], a[:, j] = cosine * (x - tangent * y), cosine * (y + tangent * x)
            order = np.concatenate([order[:1], order[-1:], order[1:-1]])
        if largest < 1e-14:
            break
    return a[:, np.argsort(-(a * a).sum(0), kind="stable")][:, : factor.shape[1]]


def fit(vectors: DataFrame) -> Whitening:
    """Components of the different vectors in ``vectors`` (column vector, arrays of whole numbers).

    The rounded mean is taken off before numbers are multiplied, and what it leaves is taken off in
    whole numbers, so nothing cancels. Sums are exact up to 2**53. What reaches Spark's driver is as
    large as the square of a vector, whatever the number of rows."""
    distinct = stored(vectors.select("vector").distinct(), "whitening")
    n = distinct.count()

    def totals(batches):
        total = np.zeros(0, np.int64)
        for batch in batches:
            x = dense(batch.column("vector"))
            width = max(len(total), x.shape[1])
            total = np.pad(total, (0, width - len(total))) + widened(x, width).sum(0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["i", "total"])

    sums = [r[1] for r in distinct.mapInArrow(totals, "i long, total long").groupBy("i").agg(F.sum("total")).orderBy("i").collect()]
    width, middle = len(sums), np.array([round(s / n) for s in sums], np.int64)

    def products(batches):
        total = np.zeros((width, width))
        for batch in batches:
            y = (widened(dense(batch.column("vector")), width) - middle).astype(float)
            total += y.T @ y
        i, j = np.indices(total.shape)
        yield pa.RecordBatch.from_arrays([pa.array(i.ravel()), pa.array(j.ravel()), pa.array(total.ravel())], names=["i", "j", "total"])

    scatter = np.zeros((width, width))
    for i, j, total in distinct.mapInArrow(products, "i long, j long, total double").groupBy("i", "j").agg(F.sum("total")).collect():
        scatter[i, j] = total
    left = [s - n * int(m) for s, m in zip(sums, middle)]
    covariance = np.array([[(n * int(scatter[i, j]) - left[i] * left[j]) / n**2 for j in range(width)] for i in range(width)]).reshape(width, width)
    turned = orthogonal_columns(pivoted_cholesky(covariance))
    lengths = np.sqrt((turned * turned).sum(0))
    return Whitening(n, sums, turned / lengths, lengths**2, float(np.trace(covariance)))


def whiten(vectors: DataFrame, model: Whitening, k: int = 4) -> DataFrame:
    """``vectors`` with ``whitened`` (the first ``k`` components, each with variance 1 over the different
    vectors; fewer if these span fewer dimensions) and ``deviation``, the sum over all dimensions of
    (n * x - sum)**2, null beyond a long."""
    k = min(k, len(model.eigenvalues))
    width, n = len(model.sums), model.n
    project = model.components[:, :k] / np.sqrt(model.eigenvalues[:k])
    middle = np.array([s // n for s in model.sums], np.int64)
    rest = np.array([s % n / n for s in model.sums])
    sums = np.array(model.sums, object)

    def run(batches):
        for batch in batches:
            x = widened(dense(batch.column("vector")), width)
            largest = int(np.abs(x).max(initial=0)) * n + max(map(abs, model.sums), default=0)
            kind = np.int64 if largest**2 * width < 2**63 else object  # beyond a long in Python's integers
            deviation = ((x.astype(kind) * n - sums.astype(kind)) ** 2).sum(1).tolist()
            scores = ((x - middle) - rest) @ project
            whitened = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * k, pa.int32()), pa.array(scores.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("vector"), pa.array([d if d < 2**63 else None for d in deviation], pa.int64()), whitened], names=["vec_id", "vector", "deviation", "whitened"])

    return vectors.select("vec_id", "vector").mapInArrow(run, "vec_id long, vector array<long>, deviation long, whitened array<double>")


def identity_error(whitened: DataFrame, k: int) -> float:
    """How far the covariance of ``whitened`` over the different vectors is from the identity: its
    largest entry beside it."""
    one = whitened.groupBy("vector").agg(F.first("whitened").alias("w"))
    entries = [F.abs(F.covar_pop(F.col("w")[i], F.col("w")[j]) - float(i == j)) for i in range(k) for j in range(i + 1)]
    return max(one.agg(*entries).first())


def whitened_embeddings(embeddings: DataFrame, k: int = 4, scale: int = 256) -> DataFrame:
    """Each embedding's first ``k`` whitened components, one row for each.

    Takes ``vec_id`` and ``embedding``; other columns are ignored. Components x of an embedding become
    floor(scale * x). Embeddings that are null or hold a null, infinite or undefined component are left
    out; shorter ones count as filled up with zeros. Repeated vectors count once in the fit, and each
    gets its rows. Returns vec_id, component (from 1), n, deviation, whitened, explained (the
    component's share of all variance) and identity_error (one value for all). Without variance, as in
    an empty table, there is no component and no row."""
    vectors = stored(whole_vectors(embeddings, scale), "whitening")
    empty = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if vectors.isEmpty():
        return vectors.sparkSession.createDataFrame([], empty)
    model = fit(vectors)
    k = min(k, len(model.eigenvalues))
    if not k:
        return vectors.sparkSession.createDataFrame([], empty)
    rows = stored(whiten(vectors, model, k), "whitening")
    shares = F.array(*[F.lit(float(e / model.trace)) for e in model.eigenvalues[:k]])
    error = F.lit(float(identity_error(rows, k)))
    return rows.select("vec_id", F.posexplode("whitened").alias("_i", "whitened"), "deviation").select("vec_id", (F.col("_i") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened", shares[F.col("_i")].alias("explained"), error.alias("identity_error"))


def whitened_components(spark: SparkSession, root: str) -> DataFrame:
    """The first four whitened components of every embedding."""
    return whitened_embeddings(read(spark, root, "embeddings"))
