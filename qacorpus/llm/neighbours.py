"""Find the nearest neighbours of many vectors among all vectors, by cosine.

Queries and candidates are dealt into blocks, and every pair of blocks meets in one task.
There, products of 8-bit copies of the vectors give each cosine up to a known error. Only
pairs that can still be among the nearest are worked out from the vectors themselves, so
the result is exact. A task returns the nearest of its block for every query, and heaps
merge those of all blocks.
"""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import dataclass
from functools import cached_property
from heapq import heappush, heappushpop

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from qacorpus.llm.vectors import as_matrix, whole_vectors
from qacorpus.sources.tables import read_table

BLOCK_BYTES = 64 << 20
QUERIES_AT_ONCE, CANDIDATES_AT_ONCE, PAIRS_AT_ONCE = 256, 8192, 1 << 16
# Sums of so many products of 8-bit numbers are exact in 32-bit floats.
EXACT_TERMS = 1024
# Covers the rounding of the few 32-bit operations that follow.
ROUNDING = 2e-6
ROWS_PER_MERGE = 2_000_000
PAIR = "query_id long, vec_id long, score double"


@dataclass
class Block:
    """Vectors with their 8-bit copies."""

    ids: np.ndarray
    vectors: np.ndarray

    def __getitem__(self, rows) -> Block:
        return Block(self.ids[rows], self.vectors[rows])

    @cached_property
    def coded(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Codes from -127 to 127, the size of a step, and how far the codes lie from the unit vectors."""
        unit = self.vectors.astype(float)
        unit /= np.sqrt(np.einsum("ij,ij->i", unit, unit))[:, None]
        step = np.abs(unit).max(axis=1) / 127
        codes = np.rint(unit / step[:, None])
        error = np.linalg.norm(unit - codes * step[:, None], axis=1)
        return codes.astype(np.int8), step.astype(np.float32), error.astype(np.float32)


def _read(table: pa.Table) -> Block:
    """The vectors of a block, one per id: of rows that repeat an id, that whose bytes come first counts."""
    ids, vectors = table["vec_id"].to_numpy(), np.ascontiguousarray(as_matrix(table["vector"]))
    order = np.lexsort((_which(vectors), ids))
    return Block(ids, vectors)[order[np.concatenate(([True], np.diff(ids[order]) != 0))[: len(ids)]]]


def _which(vectors: np.ndarray) -> np.ndarray:
    """A number for each vector, the same for equal ones."""
    if not len(vectors):
        return np.zeros(0, np.int64)
    return np.unique(vectors.view(np.dtype((np.void, vectors.strides[0]))).ravel(), return_inverse=True)[1].ravel()


def _without_spare_copies(block: Block, k: int) -> Block:
    """Drop copies that cannot be among the ``k`` nearest of any query: k other copies, as near, have smaller ids."""
    which = _which(block.vectors)
    order = np.lexsort((block.ids, which))
    starts = np.flatnonzero(np.diff(which[order], prepend=-1))
    rank = np.arange(len(order)) - np.repeat(starts, np.diff(np.append(starts, len(order))))
    return block[order[rank <= k]]


def cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The cosine of each row of ``a`` with the same row of ``b``, in double precision."""
    a, b = a.astype(float), b.astype(float)
    dot = lambda x, y: np.einsum("ij,ij->i", x, y)
    return dot(a, b) / np.sqrt(dot(a, a) * dot(b, b))


def _bounds(q: tuple, c: tuple) -> tuple[np.ndarray, np.ndarray]:
    """The least and the largest possible cosine of every query with every candidate, from their codes."""
    (a, step_a, error_a), (b, step_b, error_b) = q, c
    product = sum(a[:, i: i + EXACT_TERMS].astype(np.float32) @ b[:, i: i + EXACT_TERMS].astype(np.float32).T
                  for i in range(0, a.shape[1], EXACT_TERMS))
    product *= step_a[:, None]
    product *= step_b
    margin = error_a[:, None] + (1 + error_a)[:, None] * error_b + np.float32(ROUNDING)
    return product - margin, product + margin


def _best(row: np.ndarray, ids: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` highest scores of every row, ties to smaller ids."""
    order = np.lexsort((ids, -score, row))
    row, ids, score = row[order], ids[order], score[order]
    kept = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[kept], ids[kept], score[kept]


def nearest_in_block(queries: Block, candidates: Block, k: int) -> pa.Table:
    """The ``k`` nearest of ``candidates`` to each query, itself apart."""
    candidates = _without_spare_copies(candidates, k)
    parts = [candidates[at: at + CANDIDATES_AT_ONCE] for at in range(0, len(candidates.ids), CANDIDATES_AT_ONCE)]
    out = []
    for at in range(0, len(queries.ids), QUERIES_AT_ONCE):
        q = queries[at: at + QUERIES_AT_ONCE]
        found = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        # No pair below a query's mark is among its k nearest.
        mark = np.full(len(q.ids), -np.inf)
        for c in parts:
            least, most = _bounds(q.coded, c.coded)
            own = q.ids[:, None] == c.ids
            least[own] = most[own] = -np.inf
            if len(c.ids) >= k:
                mark = np.maximum(mark, np.partition(least, -k, axis=1)[:, -k])
            rows, others = np.nonzero((most >= mark[:, None]) & ~own)
            for i in range(0, len(rows), PAIRS_AT_ONCE):
                r, o = rows[i: i + PAIRS_AT_ONCE], others[i: i + PAIRS_AT_ONCE]
                exact = cosines(q.vectors[r], c.vectors[o])
                found = _best(*map(np.concatenate, zip(found, (r, c.ids[o], exact), strict=True)), k)
        out.append(pa.table([q.ids[found[0]], found[1], found[2]], names=["query_id", "vec_id", "score"]))
    return pa.concat_tables(out) if out else pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()),
                                                       "score": pa.array([], pa.float64())})


def _merge(table: pa.Table, k: int) -> pa.Table:
    """Keep the ``k`` nearest of each query in a heap whose top is the farthest of them."""
    heaps: dict[int, list] = defaultdict(list)
    for query, other, score in zip(*(table[c].to_pylist() for c in ("query_id", "vec_id", "score")), strict=True):
        heap = heaps[query]
        if len(heap) < k:
            heappush(heap, (score, -other))
        else:
            heappushpop(heap, (score, -other))
    rows = [(query, rank, -other, score) for query, heap in heaps.items()
            for rank, (score, other) in enumerate(sorted(heap, reverse=True), 1)]
    columns = list(zip(*rows, strict=True)) or [()] * 4
    return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.float64()), strict=True)],
                    names=["query_id", "rank", "vec_id", "score"])


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 5, column: str = "embedding",
                    block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The ``k`` nearest vectors by cosine to each row where ``is_query`` holds, from all other rows.

    Takes vec_id and ``column``, an array of numbers; other columns are ignored. No part
    take rows without an id and vectors that are null, empty, zero, of an unusual length
    or hold a null or non-finite entry. Of rows that repeat an id one counts. Returns
    query_id, rank (from 1, nearest first, ties to the smaller id), vec_id and score, the
    cosine in double precision. A query has fewer rows if there are fewer vectors; an
    empty table gives none. A task holds two blocks of ``block_bytes`` of vectors at most.
    """
    squares = F.aggregate("vector", F.lit(0.0), lambda sum_, x: sum_ + x.cast("double") * x.cast("double"))
    rows = whole_vectors(vectors, column).where(F.col("vec_id").isNotNull() & (squares > 0) & (squares < float("inf")))
    rows = rows.select(F.col("vec_id").cast("long").alias("vec_id"), "vector")
    size = rows.agg(F.count(F.lit(1)).alias("all"), F.count_if(is_query).alias("queries"), F.max(F.size("vector")).alias("d")).first()
    per_block = max(1, block_bytes // (4 * (size["d"] or 1)))
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    across = max(1, math.ceil(size["queries"] / per_block))
    down = max(math.ceil(size["all"] / per_block), math.ceil(2 * cores / across))
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n))
    all_of = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = rows.where(is_query).select(F.lit(True).alias("asks"), block(across).alias("i"), all_of(down).alias("j"), "vec_id", "vector")
    offered = rows.select(F.lit(False).alias("asks"), all_of(across).alias("i"), block(down).alias("j"), "vec_id", "vector")

    def meet(table: pa.Table) -> pa.Table:
        asks = table["asks"]
        return nearest_in_block(_read(table.filter(asks)), _read(table.filter(pc.invert(asks))), k)

    found = asked.unionByName(offered).groupBy("i", "j").applyInArrow(meet, PAIR)
    merges = max(cores, math.ceil(size["queries"] * down * k / ROWS_PER_MERGE))
    return found.groupBy(F.pmod(F.xxhash64("query_id"), F.lit(merges))).applyInArrow(
        lambda t: _merge(t, k), "query_id long, rank int, vec_id long, score double")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest ``embeddings`` of every fiftieth one."""
    return nearest_vectors(read_table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)
