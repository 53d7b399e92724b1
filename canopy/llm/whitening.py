"""Whitening of embeddings by shifted Cholesky QR.

The centred vectors are the rows of one tall matrix X.  A pass over them gives
its Gram matrix, whose Cholesky factor R1 makes the rows of X R1⁻¹ nearly
orthonormal columns; a small shift lets the factor exist for any X.  Further
passes repeat this on the rows so far solved, until the Gram matrix is the
identity.  The product R of all factors has the singular values and right
singular vectors of X, without the loss of precision of X'X: they are the
principal components.

Vectors stay where they are.  Each task sends one matrix of sums a pass, and
Spark adds them up before the driver reads them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

EPS = np.finfo(float).eps
#: Components whose deviation is below this share of the greatest one are noise.
NOISE = 1e-12
MOST_PASSES = 10


def whole_vectors(column: pa.Array, width: int, scale: int, offset: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the vectors without null or non-finite entries, and floor(scale * entry) + offset
    of each.  Shorter vectors are filled with entries of 0."""
    sizes = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    flat = pc.cast(column.flatten(), pa.float64()).to_numpy(zero_copy_only=False)  # nulls become NaN
    row = np.repeat(np.arange(len(sizes)), sizes)
    wrong = np.bincount(row, ~np.isfinite(flat), len(sizes)) > 0
    sound = np.flatnonzero(~wrong & pc.is_valid(column).to_numpy(zero_copy_only=False))
    entries = np.zeros((len(sizes), width))
    at = np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    entries[row, at] = np.where(np.isfinite(flat), flat, 0)
    return sound, np.floor(scale * entries[sound]).astype(np.int64) + offset


def solve_rows(rows: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """rows @ inverse(factor) for an upper triangular factor, by substitution."""
    solved = np.empty_like(rows)
    for j in range(rows.shape[1]):
        solved[:, j] = (rows[:, j] - solved[:, :j] @ factor[:j, j]) / factor[j, j]
    return solved


def cholesky(gram: np.ndarray, shift: float) -> np.ndarray:
    """Upper triangular R with R'R = gram + shift * I, with the least greater shift that allows it."""
    while True:
        try:
            return np.linalg.cholesky(gram + shift * np.eye(len(gram))).T
        except np.linalg.LinAlgError:
            shift = max(10 * shift, len(gram) * EPS * np.trace(gram))


class _Vectors:
    """The sound vectors of a table as whole numbers, with their exact centre."""

    def __init__(self, df: DataFrame, vector: str, scale: int, offset: int):
        self.column = df.select(F.col(f"`{vector}`").alias("v"))
        self.scale, self.offset = scale, offset
        self.width = df.agg(F.max(F.size(f"`{vector}`"))).first()[0] or 0
        self.width = max(self.width, 0)
        width = self.width

        def sums(batches):
            total, n = np.zeros(width, np.int64), 0
            for batch in batches:
                sound, x = whole_vectors(batch.column("v"), width, scale, offset)
                total, n = total + x.sum(0), n + len(sound)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, width)), pa.array(np.append(n, total))],
                                             names=["dimension", "total"])

        parts = self.column.mapInArrow(sums, "dimension long, total long")
        found = dict(parts.groupBy("dimension").agg(F.sum("total")).collect())
        self.n = found.pop(-1, 0)
        self.sums = np.array([found.get(i, 0) for i in range(width)], np.int64)

    def gram(self, change) -> np.ndarray:
        """Sum over all vectors of the outer products of ``change`` of their centred rows."""
        width, scale, offset, n, sums = self.width, self.scale, self.offset, self.n, self.sums

        def products(batches):
            total = 0.0
            for batch in batches:
                rows = change(centred(whole_vectors(batch.column("v"), width, scale, offset)[1], n, sums))
                total = total + rows.T @ rows
            if np.ndim(total):
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(list(total))], names=["i", "row"])

        cells = self.column.mapInArrow(products, "i long, row array<double>").select("i", F.posexplode("row").alias("j", "x"))
        found = cells.groupBy("i", "j").agg(F.sum("x").alias("x")).toPandas()
        size = int(found["i"].max()) + 1 if len(found) else 0
        total = np.zeros((size, size))
        total[found["i"], found["j"]] = found["x"]
        return total


def centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """x less its mean, rounded once."""
    return (n * x - sums) / n


def squared_deviation(x: np.ndarray, n: int, sums: np.ndarray) -> list[int | None]:
    """Exact sums of (n * x - sums) ** 2; None beyond 64 bits."""
    apart = n * x - sums
    if float(np.abs(apart).max(initial=0)) ** 2 * x.shape[1] < 2.0 ** 62:
        return (apart ** 2).sum(1).tolist()
    exact = (apart.astype(object) ** 2).sum(1).tolist()
    return [s if s < 2 ** 63 else None for s in exact]


def triangular_factor(vectors: _Vectors) -> np.ndarray:
    """R of the QR decomposition of the centred vectors."""
    factors: list[np.ndarray] = []
    whole = np.eye(vectors.width)

    def solved(rows):
        for factor in factors:
            rows = solve_rows(rows, factor)
        return rows

    for _ in range(MOST_PASSES):
        gram = vectors.gram(solved)
        if factors and np.abs(gram - np.eye(len(gram))).max() < 8 * len(gram) * EPS:
            break
        size = np.trace(gram)
        if not size > 0:
            return np.zeros_like(whole)
        # The first shift covers the rounding of the sums; later ones are only for columns that depend on others.
        d = len(gram)
        factors.append(cholesky(gram, 0 if factors else min(1e-6, 11 * d * (vectors.n + d + 1) * EPS) * size))
        whole = factors[-1] @ whole
        spread = np.abs(np.diag(whole))
        if len(factors) >= 3 and spread.min() < NOISE * spread.max():
            break  # dependent columns never become orthonormal
    return whole


def whiten(vectors: DataFrame, components: int = 8, scale: int = 1024, offset: int = 0,
           key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Whitened coordinates of every vector on the first principal components.

    Entries c count as the whole numbers floor(scale * c) + offset, so that centres
    are exact.  Vectors that are null, or hold a null or non-finite entry, are left out;
    shorter vectors are filled with zeros.  Repeated rows and null keys count.
    Directions in which the vectors do not differ are no components, so equal
    vectors, and an empty table, give no rows.

    Returns a row per vector and component: ``key``, component (from 1), n (vectors),
    deviation (sum of (n * x - sum of x) ** 2, exact; null beyond 64 bits), whitened,
    explained (share of the variance) and identity_error (how far the covariance of
    all whitened coordinates is from the identity).
    """
    found = _Vectors(vectors, vector, scale, offset)
    n, sums, width = found.n, found.sums, found.width
    names = ["component", "n", "deviation", "whitened", "explained", "identity_error"]
    kinds = [T.IntegerType(), T.LongType(), T.LongType(), T.DoubleType(), T.DoubleType(), T.DoubleType()]
    schema = T.StructType([vectors.schema[key]] + [T.StructField(c, kind) for c, kind in zip(names, kinds)])
    factor = triangular_factor(found) if n and width else np.zeros((0, 0))
    _, spread, axes = np.linalg.svd(factor)
    kept = min(components, int((spread > NOISE * spread.max(initial=0)).sum()))
    if not kept:
        return vectors.sparkSession.createDataFrame([], schema)
    axes = axes[:kept] * np.sign(axes[np.arange(kept), np.abs(axes[:kept]).argmax(1)])[:, None]
    project = axes.T / (spread[:kept] / np.sqrt(n))
    explained = spread[:kept] ** 2 / (spread ** 2).sum()
    error = float(np.abs(found.gram(lambda rows: rows @ project) / n - np.eye(kept)).max())

    def rows(batches):
        for batch in batches:
            sound, x = whole_vectors(batch.column("v"), width, scale, offset)
            each = np.repeat(np.arange(len(sound)), kept)
            yield pa.RecordBatch.from_arrays([
                batch.column("key").take(pa.array(sound[each])), pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), len(sound))),
                pa.array(np.full(len(each), n)), pa.array(squared_deviation(x, n, sums), pa.int64()).take(pa.array(each)),
                pa.array((centred(x, n, sums) @ project).ravel()), pa.array(np.tile(explained, len(sound))),
                pa.array(np.full(len(each), error))], names=schema.names)

    return vectors.select(F.col(f"`{key}`").alias("key"), F.col(f"`{vector}`").alias("v")).mapInArrow(rows, schema)
