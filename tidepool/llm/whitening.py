"""Whitening of vectors by shifted CholeskyQR: Gram matrices summed over the cluster, factors kept on the driver."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.session import ensure_importable

#: Passes that may orthogonalise the rows, and how near to the identity their Gram matrix must come.
MAX_PASSES, ORTHOGONAL = 6, 1e-12
#: A component whose deviation is below this share of the first component's counts as constant.
CONSTANT = 1e-10
#: First-level sums; a second level adds these up.
SUMS = 64


class Whitening(NamedTuple):
    """A fitted transform. The mean is ``high + low``; components are columns, by falling variance."""

    n: int
    sums: np.ndarray
    high: np.ndarray
    low: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float

    def centred(self, rows: np.ndarray) -> np.ndarray:
        return (rows - self.high) - self.low

    def apply(self, rows: np.ndarray) -> np.ndarray:
        """Whitened coordinates of each row."""
        return self.centred(rows) @ (self.components / np.sqrt(self.variances))


def usable(vector: Column) -> Column:
    """Whether a vector has components and all of them are finite numbers."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(fine & (F.size(vector) > 0), F.lit(False))


def matrix(column: pa.Array) -> np.ndarray:
    """Vectors as rows; whole numbers stay whole."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.astype(np.int64 if flat.dtype.kind == "i" else np.float64, copy=False).reshape(len(column), -1)


def summed(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], empty: np.ndarray) -> np.ndarray:
    """``empty`` plus the sum of ``part(rows)`` over all rows of the one column of ``vectors``.

    Every task adds up its batches. What tasks return is added in two levels of groups that read it as a
    stream, so no task and not the driver holds more than two such arrays.
    """
    shape, dtype = empty.shape, empty.dtype

    def packed(total: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["data"])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield packed(sum((part(matrix(batch.column(0))) for batch in batches if len(batch)), empty))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield packed(sum((np.frombuffer(x.as_buffer(), dtype) for batch in batches for x in batch.column("data")), empty.ravel()))

    parts = vectors.mapInArrow(scan, "data binary").withColumn("slot", F.spark_partition_id() % SUMS)
    fewer = parts.groupBy("slot").applyInArrow(add, "data binary").withColumn("slot", F.lit(0))
    one = fewer.groupBy("slot").applyInArrow(add, "data binary").first()
    return np.frombuffer(one[0], dtype).reshape(shape) if one else empty


def solve_upper(rows: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """``X`` with ``X @ factor = rows`` for an upper triangular factor, column by column."""
    out = np.empty_like(rows)
    for j in range(rows.shape[1]):
        out[:, j] = (rows[:, j] - out[:, :j] @ factor[:j, j]) / factor[j, j]
    return out


def cholesky(gram: np.ndarray, shift: float) -> np.ndarray:
    """Upper triangular factor of a Gram matrix, with a growing shift on its diagonal until there is one."""
    while True:
        try:
            return np.linalg.cholesky(gram + shift * np.eye(len(gram))).T
        except np.linalg.LinAlgError:
            shift = max(100 * shift, np.finfo(float).eps * np.trace(gram))


def fit(vectors: DataFrame, components: int = 32, vector_column: str = "embedding") -> Whitening:
    """Fit a whitening transform to all vectors of a table.

    The Gram matrix of the centred rows is summed over the cluster and factored on the driver with a shift on
    its diagonal; a triangular solve brings the rows near to orthogonal, and further passes finish that. The
    composed factor has the singular values and right vectors of the centred rows. Vectors that are null, empty
    or hold null or non-finite components take no part, nor do those of another length than most. Whole numbers
    are summed and centred exactly. Constant directions give no component, so an empty table and equal vectors
    give none at all.
    """
    ensure_importable(vectors.sparkSession)
    rows = vectors.select(F.col(vector_column).alias("v")).where(usable(F.col("v")))
    common = rows.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    d = common["size"] if common else 0
    rows, whole = rows.where(F.size("v") == d), "int" in rows.dtypes[0][1]
    count, *sums = summed(rows, lambda x: np.concatenate(([len(x)], x.sum(axis=0))), np.zeros(d + 1, np.int64 if whole else np.float64)).tolist()
    n = int(count)
    high = np.array([s // n if whole else s / n for s in sums], np.float64)
    low = np.array([s % n / n for s in sums]) if whole else summed(rows, lambda x: (x - high).sum(axis=0), np.zeros(d)) / max(n, 1)
    none = Whitening(n, np.array(sums), high, low, np.zeros((d, 0)), np.zeros(0), 0.0, 0.0)
    factors: list[np.ndarray] = []

    def gram(x: np.ndarray) -> np.ndarray:
        x = none.centred(x)
        for factor in factors:
            x = solve_upper(x, factor)
        return x.T @ x

    products = summed(rows, gram, np.zeros((d, d)))
    if not np.trace(products):
        return none
    shift = 11 * d * (d + 1) * np.finfo(float).eps * np.trace(products)
    while len(factors) < MAX_PASSES and (not factors or np.abs(products - np.eye(d)).max() > ORTHOGONAL):
        factors.append(cholesky(products, 0.0 if factors else shift))
        products = summed(rows, gram, np.zeros((d, d)))
    # What is left of the last Gram matrix counts as one more factor, which also covers constant directions.
    values, axes = np.linalg.eigh(products)
    composed = np.sqrt(np.maximum(values, 0))[:, None] * axes.T
    for factor in reversed(factors):
        composed = composed @ factor
    _, deviations, axes = np.linalg.svd(composed)
    kept = (deviations > CONSTANT * deviations[0])[:components].sum()
    fitted = none._replace(components=axes[:kept].T, variances=deviations[:kept] ** 2 / n, total_variance=float((deviations**2).sum() / n))

    def moments(x: np.ndarray) -> np.ndarray:
        x = np.hstack([np.ones((len(x), 1)), fitted.apply(x)])
        return x.T @ x

    found = summed(rows, moments, np.zeros((kept + 1, kept + 1))) / n
    return fitted._replace(identity_error=float(np.abs(found[1:, 1:] - np.outer(found[0, 1:], found[0, 1:]) - np.eye(kept)).max()))


def whiten(vectors: DataFrame, fitted: Whitening, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """``vec_id``, ``vector`` and ``whitened`` (a coordinate for each component) of every vector that :func:`fit` would use.

    Repeated rows come back repeatedly, and null ids stay.
    """
    ensure_importable(vectors.sparkSession)
    shared = vectors.sparkSession.sparkContext.broadcast(fitted)

    @F.arrow_udf("array<double>")
    def coordinates(column: pa.Array) -> pa.Array:
        found = shared.value.apply(matrix(column)) if len(column) else np.zeros((0, 0))
        return pa.ListArray.from_arrays(np.arange(len(column) + 1, dtype=np.int32) * found.shape[1], found.ravel())

    rows = vectors.select(F.col(id_column).alias("vec_id"), F.col(vector_column).alias("vector"))
    return rows.where(usable(F.col("vector")) & (F.size("vector") == len(fitted.high))).withColumn("whitened", coordinates("vector"))
