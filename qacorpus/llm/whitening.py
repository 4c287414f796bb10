"""Whiten embeddings: project them on the principal components and give each unit variance.

The components come from a QR decomposition of the centred vectors, of which only the
triangle R is ever held in one place. Each pass adds up the Gram matrix of the vectors in
Spark, factors it and orthogonalises them further by a triangular solve. The first factor
is taken of a slightly shifted matrix, so that it exists however close to singular the
data are. The product of the factors is R, and its singular value decomposition gives the
components without the loss of precision of a squared matrix.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qacorpus.llm.vectors import as_matrix, whole_vectors
from qacorpus.session import scratch_path
from qacorpus.sources.tables import read_table

STEPS = 256
PASSES = 3
ROWS = 4096
GRAM = "i int, row array<double>"
WHITENED = ("vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, "
            "identity_error double")
NAMES = [c.split()[0] for c in WHITENED.split(", ")]
# Directions with less spread than this, in whole numbers or as a share of the largest, hold only rounding errors.
LEAST_SPREAD = 1e-9
# Entries of n * x - S stay whole numbers below this in 64 bits; larger ones are worked out in Python's integers.
SAFE = 2**62


@dataclass
class Whitening:
    """``components`` has one unit vector per row, by falling variance; ``sums`` are those of the n fitted vectors."""

    n: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float = 0.0

    def centred(self, x: np.ndarray) -> np.ndarray:
        return x - np.array(self.sums, float) / max(1, self.n)

    def project(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.components.T / np.sqrt(self.variances)

    def deviations(self, x: np.ndarray) -> list[int]:
        """Sum over dimensions of (n * x - S)**2 for each row, exact."""
        largest = int(np.abs(x).max(initial=0)) * self.n + max(map(abs, self.sums), default=0)
        exact = np.int64 if largest**2 * x.shape[1] < SAFE else object
        return ((x.astype(exact) * self.n - np.array(self.sums, exact)) ** 2).sum(axis=1).tolist()


def grid(vector: str = "vector", steps: int = STEPS):
    """Entries as whole numbers of 1/``steps``, rounded down; those beyond 64 bits become the nearest that fits."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * steps))


def _gram(rows: DataFrame, project) -> np.ndarray:
    """The sum over all vectors x of the outer product of ``project(x)`` with itself, added up in Spark.

    Only this matrix, whose size is the number of dimensions squared, reaches the driver.
    """
    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for b in batches:
            for at in range(0, b.num_rows, ROWS):
                q = project(as_matrix(b.slice(at, ROWS)["x"]))
                total = total + q.T @ q
        if not isinstance(total, int):
            yield _rows(range(len(total)), total)

    def add(table: pa.Table) -> pa.Table:
        return pa.Table.from_batches([_rows([table["i"][0].as_py()], as_matrix(table["row"]).sum(axis=0)[None])])

    found = rows.select("x").mapInArrow(own, GRAM).groupBy("i").applyInArrow(add, GRAM).toArrow().sort_by("i")
    return as_matrix(found["row"]) if found.num_rows else np.zeros((0, 0))


def _rows(numbers, matrix: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(numbers, pa.int32()), pa.array(list(matrix), pa.list_(pa.float64()))],
                                      names=["i", "row"])


def _factor(gram: np.ndarray, n: int, shift: bool) -> np.ndarray:
    """The upper triangle R with R'R = ``gram``, shifted where rounding would leave it without one."""
    d = len(gram)
    least = 5.5 * (n * d + d * (d + 1)) * np.finfo(float).eps * max(np.trace(gram), 1e-100)
    while True:
        try:
            return np.linalg.cholesky(gram + (least * np.eye(d) if shift else 0)).T
        except np.linalg.LinAlgError:
            least, shift = least * (10 if shift else 1), True


def fit_whitening(fitted: DataFrame, components: int, passes: int = PASSES) -> Whitening:
    """Fit on the rows of ``fitted``, column x: whole numbers, all vectors of equal length.

    Directions in which the vectors do not vary beyond rounding are no components, so
    there can be fewer than asked for. The table is read ``passes`` + 2 times.
    """
    sums = fitted.select(F.posexplode("x").alias("i", "v")).groupBy("i").agg(
        F.sum(F.col("v").cast("decimal(38)")).alias("s"), F.count(F.lit(1)).alias("n")).sort("i").collect()
    if not sums:
        return Whitening(0, [], np.zeros((0, 0)), np.zeros(0), 0.0)
    n, d = sums[0]["n"], len(sums)
    model = Whitening(n, [int(r["s"]) for r in sums], np.eye(d), np.ones(d), 0.0)
    triangles: list[np.ndarray] = []

    def orthogonal(x: np.ndarray) -> np.ndarray:
        q = model.centred(x).T
        for r in triangles:
            q = np.linalg.solve(r.T, q)
        return q.T

    for k in range(passes):
        triangles.append(_factor(_gram(fitted, orthogonal), n, shift=k == 0))
    r = np.linalg.multi_dot([np.eye(d), *triangles[::-1], np.eye(d)])
    _, spread, directions = np.linalg.svd(r)
    varied = int((spread > max(spread[0] * LEAST_SPREAD, LEAST_SPREAD)).sum())
    kept = min(components, varied)
    found = Whitening(n, model.sums, directions[:kept], spread[:kept] ** 2 / n, float((spread**2).sum() / n))
    if kept:
        found.identity_error = float(np.abs(_gram(fitted, found.project) / n - np.eye(kept)).max())
    return found


def whiten(vectors: DataFrame, components: int = 4, steps: int = STEPS, column: str = "embedding") -> DataFrame:
    """Project every vector on the ``components`` leading principal components, each scaled to unit variance.

    Takes vec_id and ``column``, an array of numbers; other columns are ignored. Vectors
    that are null, empty, of an unusual length or hold a null or non-finite entry get no
    rows. Entries are first rounded down to 1/``steps``, so that copies are recognised; the
    fit weighs each distinct vector once, however many copies there are. Repeated rows are
    projected like others. Returns one row per vector and component: vec_id, component
    (from 1, by falling variance), n (distinct vectors), deviation (the vector's squared
    distance from the mean, times n squared, exact), whitened, explained (the component's
    share of the variance) and identity_error (the largest error in the covariance of all
    whitened vectors). A table without two distinct vectors has no components and no rows.
    """
    spark = vectors.sparkSession
    rows = whole_vectors(vectors, column).select("vec_id", grid("vector", steps).alias("x"))
    path = scratch_path(spark, "distinct-vectors")
    distinct = rows.select("x").distinct()
    distinct.write.parquet(path)
    model = fit_whitening(spark.read.schema(distinct.schema).parquet(path), components)
    k = len(model.components)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for at in range(0, b.num_rows if k else 0, ROWS):
                part = b.slice(at, ROWS)
                x, n = as_matrix(part["x"]), part.num_rows
                each = pa.array(np.repeat(np.arange(n), k))
                yield pa.RecordBatch.from_arrays([
                    part["vec_id"].take(each), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), n)),
                    pa.array(np.full(n * k, model.n)), pa.array(map(Decimal, model.deviations(x)), pa.decimal128(38, 0)).take(each),
                    pa.array(model.project(x).ravel()), pa.array(np.tile(model.variances / model.total_variance, n)),
                    pa.array(np.full(n * k, model.identity_error))], names=NAMES)

    return rows.withColumn("vec_id", F.col("vec_id").cast("long")).mapInArrow(project, WHITENED)


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """All ``embeddings`` on their four leading components."""
    return whiten(read_table(spark, root, "embeddings")).withColumn("deviation", F.col("deviation").cast("long"))
