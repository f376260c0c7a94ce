"""Whitening of embeddings: uncorrelated components of unit variance.

The principal axes come from a QR factorisation of the centred rows by shifted CholeskyQR. A pass over
the table sums the Gram matrix of the rows, whose Cholesky factor R makes them nearly orthonormal: the
next pass solves each row against the factors so far and sums a Gram matrix again. The product of the
factors is the R of the whole table, and its singular vectors and values are those of the centred rows.
Unlike a single covariance matrix, this keeps small components exact beside very large ones.

Every pass adds up one matrix per task; tasks return its cells, and Spark sums them cell by cell, so the
driver sees one matrix of dimensions squared, however many rows there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spindle.llm.tables import read

#: Gram passes: the first conditions the rows, the others make them orthonormal to rounding.
PASSES = 3
_EPS = float(np.finfo(np.float64).eps)
_TINY = 1e-290


@dataclass
class Whitening:
    """What :func:`fit_whitening` learns from ``n`` vectors."""

    n: int
    sums: np.ndarray  #: per dimension, over all vectors
    axes: np.ndarray  #: one unit vector per component, as columns
    variances: np.ndarray  #: of each component, falling
    total_variance: float

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        """Whitened components of vectors given as rows."""
        return (vectors - self.sums / self.n) @ (self.axes / np.sqrt(self.variances))


def _matrix(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(column), -1) if len(column) else np.zeros((0, 0))


def _summed(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``part(rows)`` over all batches of rows of the only column, as a flat array."""

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                found = part(_matrix(batch.column(0))).ravel()
                total = found if total is None else total + found
        if total is not None:
            yield pa.record_batch([pa.array(np.arange(len(total))), pa.array(total)], names=["cell", "value"])

    rows = vectors.mapInArrow(cells, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value")).collect()
    out = np.zeros(len(rows))
    for r in rows:
        out[r.cell] = r.value
    return out


def usable_vectors(table: DataFrame, vector: Column) -> DataFrame:
    """The rows whose vector is not null, holds no null, NaN or infinite entry and has the usual length.

    The usual length is the most frequent one, the greater of equally frequent ones; empty vectors have none.
    """
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c.cast("double")) & (F.abs(c.cast("double")) < float("inf")))
    sound = table.where(vector.isNotNull() & (F.size(vector) > 0) & finite)
    length = F.size(vector).alias("length")
    usual = sound.groupBy(length).agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), F.desc("length")).first()
    return sound.where(F.size(vector) == (usual["length"] if usual else 0))


def fit_whitening(vectors: DataFrame, components: int) -> Whitening | None:
    """The first ``components`` principal components of a table whose only column holds usable vectors.

    Components without variance are left out: there are none of them in a table of fewer different
    vectors than dimensions. None for an empty table.
    """
    counted = _summed(vectors, lambda x: np.append(x.sum(axis=0), len(x)))
    if not len(counted):
        return None
    n, sums = int(counted[-1]), counted[:-1]
    d, mean = len(sums), counted[:-1] / int(counted[-1])
    factors: list[np.ndarray] = []

    def gram(x: np.ndarray) -> np.ndarray:
        y = (x - mean).T
        for r in factors:
            y = np.linalg.solve(r.T, y)
        return y @ y.T

    for i in range(PASSES):
        g = _summed(vectors, gram).reshape(d, d)
        # The shift keeps the factor regular where dimensions depend on each other; later passes undo it.
        scale = 11 * (n * d + d * (d + 1)) if i == 0 else d
        factors.append(np.linalg.cholesky(g + max(scale * _EPS * np.trace(g), _TINY) * np.eye(d)).T)
    whole = factors[0]
    for r in factors[1:]:
        whole = r @ whole
    _, spread, axes = np.linalg.svd(whole)
    rounding = _EPS * max(spread[0] * max(n, d), 4 * np.sqrt(n * d) * np.abs(mean).max())
    kept = min(components, int((spread > rounding).sum()))
    return Whitening(n, sums, axes[:kept].T, spread[:kept] ** 2 / n, float((spread**2).sum() / n))


def whiten(table: DataFrame, vector: Column, model: Whitening) -> DataFrame:
    """``row, whitened``: every row of ``table`` as a struct, with the components of its usable ``vector``."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = model.apply(_matrix(batch.column(1))) if batch.num_rows else np.zeros((0, 1))
            ends = np.arange(len(found) + 1, dtype=np.int32) * found.shape[1]
            yield pa.record_batch([batch.column(0), pa.ListArray.from_arrays(ends, found.ravel())], names=["row", "whitened"])

    packed = table.select(F.struct(*[table[c] for c in table.columns]).alias("row"), vector.alias("vector"))
    schema = packed.select("row", F.array(F.lit(0.0)).alias("whitened")).schema
    return packed.mapInArrow(apply, schema)


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """The largest entry of the whitened vectors' covariance minus the identity, over all vectors."""
    k = len(model.variances)
    found = _summed(vectors, lambda x: np.append((z := model.apply(x)).T @ z, z.sum(axis=0))) / model.n
    covariance = found[: k * k].reshape(k, k) - np.outer(found[k * k :], found[k * k :])
    return float(np.abs(covariance - np.eye(k)).max(initial=0.0))


def whitened_embeddings_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The first eight whitened components of all embeddings, one row per vector and component.

    Entries c are taken as the whole numbers floor(1024 c) + 100000. ``deviation`` is the squared distance
    from the mean times n squared, exact, and null where that exceeds 64 bits.
    """
    table = usable_vectors(read(spark, sf_dir, "embeddings").select("vec_id", "embedding"), F.col("embedding"))
    whole = F.transform("embedding", lambda c: F.floor(c.cast("double") * 1024) + 100_000)
    numbers = table.select("vec_id", whole.alias("x"))
    model = fit_whitening(numbers.select("x"), 8)
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if model is None:
        return spark.createDataFrame([], schema)
    sums = F.array(*[F.lit(int(s)) for s in model.sums])
    apart = F.zip_with("x", sums, lambda x, s: x * F.lit(model.n) - s)
    deviation = F.aggregate(apart, F.lit(0).cast("long"), lambda total, a: F.try_add(total, F.try_multiply(a, a)))
    explained = F.array(*[F.lit(float(v / model.total_variance)) for v in model.variances])
    rows = whiten(numbers, F.col("x"), model).select("row.*", F.posexplode("whitened").alias("at", "whitened"))
    return rows.select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        deviation.alias("deviation"),
        "whitened",
        F.get(explained, F.col("at")).alias("explained"),
        F.lit(identity_error(numbers.select("x"), model)).alias("identity_error"),
    )
