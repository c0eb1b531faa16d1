"""Whitening vectors: uncorrelated components of variance one, by shifted CholeskyQR.

The centred vectors form a tall matrix A. One distributed pass sums the products of its columns,
the Gram matrix, and the Cholesky factor R of that small matrix turns A into nearly orthogonal
columns by triangular solves. A Gram matrix squares the condition of A, so a single pass loses
half of the digits, or fails. The first factor is therefore taken of the matrix with a small shift
on its diagonal, and two more passes orthogonalise what the one before left. The product of the
factors is the R of A itself, and the singular values and vectors of R are those of A.

The data are read once per pass and never sorted or shuffled; tasks only send sums.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table

COMPONENTS = 8
PASSES = 3
FLAT = 1e-9        # a component's least spread as a share of the widest; flatter ones are rounding errors


@dataclass(frozen=True)
class Whitening:
    """What a whitening was fitted on, and the directions it projects on."""

    n: int                      # vectors in the fit list
    sums: np.ndarray            # their sum per dimension, exact for whole numbers
    directions: np.ndarray      # a column per component: a unit eigenvector over its standard deviation
    explained: tuple[float, ...]     # each component's share of all variance


def finite_vectors(rows: DataFrame, column: str) -> DataFrame:
    """Rows whose vector is not null or empty and holds no null, NaN or infinite entries.

    If lengths differ, only vectors of the commonest length stay; of equally common ones, the longest.
    """
    finite = F.forall(column, lambda v: v.isNotNull() & ~F.isnan(v.cast("double"))
                      & (F.abs(v.cast("double")) < float("inf")))
    rows = rows.where((F.size(column) > 0) & finite)
    common = rows.groupBy(F.size(column).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return rows.where(F.size(column) == common.length) if common else rows


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _sum_over_rows(rows: DataFrame, column: str, kind: str, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``part(block)`` over all blocks of vectors, as a flat array.

    Each task adds up its own blocks, so the shuffle holds one such array per task.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                found = part(_matrix(batch.column(0)))
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.ravel()])], ["total"])

    added = (rows.select(column).mapInArrow(add, f"total array<{kind}>").select(F.posexplode("total"))
             .groupBy("pos").agg(F.sum("col").alias("total")).orderBy("pos").collect())
    return np.array([r.total for r in added])


def _centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    return (x * n - sums) / n           # whole numbers stay exact until the division


def _upper_factor(gram: np.ndarray, shift: float) -> np.ndarray:
    """The upper Cholesky factor of ``gram``, with as much of a shift as it needs."""
    while True:
        try:
            return np.linalg.cholesky(gram + shift * np.eye(len(gram))).T
        except np.linalg.LinAlgError:
            shift = max(10 * shift, _least_shift(gram))


def _least_shift(gram: np.ndarray) -> float:
    size = len(gram)
    return 11 * size * (size + 1) * np.finfo(float).eps * max(float(np.trace(gram)), np.finfo(float).tiny)


def fit_whitening(rows: DataFrame, column: str, components: int = COMPONENTS) -> Whitening:
    """Fit on all vectors of ``column`` (an array of long or double), as ``finite_vectors`` leaves them.

    Components are numbered by falling variance. Those without variance are left out, so there
    are fewer than ``components`` if the vectors span less, and none for a table of no or only
    equal vectors. Only sums of the size of a covariance matrix reach the driver.
    """
    kind = "long" if "bigint" in dict(rows.dtypes)[column] else "double"
    sums = _sum_over_rows(rows, column, kind, lambda x: np.append(x.sum(axis=0), len(x)))
    if not len(sums):
        return Whitening(0, np.zeros(0), np.zeros((0, 0)), ())
    n, sums = int(sums[-1]), sums[:-1]
    size = len(sums)
    factor = np.eye(size)
    for turn in range(PASSES):
        def gram(x: np.ndarray, factor=factor) -> np.ndarray:
            q = np.linalg.solve(factor.T, _centred(x, n, sums).T)
            return q @ q.T
        found = _sum_over_rows(rows, column, "double", gram).reshape(size, size)
        if not found.any():
            return Whitening(n, sums, np.zeros((size, 0)), ())
        factor = _upper_factor(found, 0 if turn else _least_shift(found)) @ factor
    _, spread, directions = np.linalg.svd(factor)
    kept = min(components, int((spread > FLAT * spread[0]).sum()))
    explained = spread ** 2 / (spread ** 2).sum()
    return Whitening(n, sums, directions[:kept].T / (spread[:kept] / np.sqrt(n)), tuple(explained[:kept].tolist()))


def whiten(vectors: Column | str, fitted: Whitening) -> Column:
    """The components of each vector: an array of doubles with mean 0, variance 1 and no correlation."""
    @F.arrow_udf("array<double>")
    def project(rows: pa.Array) -> pa.Array:
        if not len(rows):
            return pa.array([], pa.list_(pa.float64()))
        found = _centred(_matrix(rows), fitted.n, fitted.sums) @ fitted.directions
        ends = np.arange(len(rows) + 1, dtype=np.int32) * found.shape[1]
        return pa.ListArray.from_arrays(ends, found.ravel())
    return project(vectors)


def identity_error(rows: DataFrame, column: str, fitted: Whitening) -> float:
    """How far the whitened vectors' covariance is from the identity: its largest absolute difference."""
    kept = len(fitted.explained)
    if not kept:
        return 0.0

    def gram(x: np.ndarray) -> np.ndarray:
        y = _centred(x, fitted.n, fitted.sums) @ fitted.directions
        return y.T @ y
    covariance = _sum_over_rows(rows, column, "double", gram).reshape(kept, kept) / fitted.n
    return float(np.abs(covariance - np.eye(kept)).max())


def whitened_embeddings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whitened components of every embedding, a row each, with how well the fit came out.

    Entries are first scaled to whole numbers, so that sums and each vector's squared distance
    from the mean (``deviation``, times the squared count) are exact; it is null beyond the range
    of a long. Null vectors and vectors with null or non-finite entries are left out, repeated
    ones count each time, and an empty table gives no rows.
    """
    rows = finite_vectors(read_table(spark, data_dir, "embeddings"), "embedding").select(
        "vec_id", F.transform("embedding", lambda c: F.floor(c.cast("double") * 1024) + 100_000).alias("x"))
    fitted = fit_whitening(rows, "x")
    from_mean = F.zip_with("x", F.lit([int(s) for s in fitted.sums]).cast("array<long>"),
                           lambda x, s: (x * fitted.n - s).cast("decimal(19,0)"))
    deviation = F.aggregate(from_mean, F.lit(0).cast("decimal(38,0)"),
                            lambda total, d: (total + d * d).cast("decimal(38,0)"))
    return (rows.select("vec_id", deviation.try_cast("long").alias("deviation"),
                        F.posexplode(whiten("x", fitted)).alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"),
                    "deviation", "whitened",
                    F.get(F.lit(list(fitted.explained)).cast("array<double>"), F.col("at")).alias("explained"),
                    F.lit(identity_error(rows, "x", fitted)).alias("identity_error")))
