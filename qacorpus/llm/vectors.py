"""Reading tables of embeddings."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def whole_vectors(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """vec_id and vector of the rows whose vector can be compared with the others.

    Left out are null and empty vectors, those with a null or non-finite entry, and those
    that are longer or shorter than most (of equally common lengths the longest counts).
    """
    rows = vectors.select("vec_id", F.col(column).alias("vector"))
    length = rows.where("size(vector) > 0").groupBy(F.size("vector").alias("n")).count().orderBy(
        F.desc("count"), F.desc("n")).first()
    return rows.where((F.size("vector") == (length["n"] if length else 0)) & F.forall("vector", is_finite))


def is_finite(x: Column) -> Column:
    """Whether a number is neither null, NaN nor infinite."""
    return x.isNotNull() & (F.abs(x) < float("inf"))


def as_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of equal length as the rows of a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1 if len(column) else 0)
