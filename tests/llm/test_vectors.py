"""Whitening and neighbour search against plain numpy on small made-up vectors."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from qacorpus.llm.neighbours import Block, nearest_in_block, nearest_vectors
from qacorpus.llm.whitening import whiten

ROW = "vec_id long, embedding array<float>, n int, vector string, x double"
# What real tables hold besides vectors: nothing, gaps, impossible numbers, other lengths.
ODD = [None, [], [1.0, None, 2.0, 3.0], [math.nan, 1.0, 1.0, 1.0], [math.inf, 0.0, 0.0, 1.0], [1.0, 2.0]]


def table(spark, vectors):
    return spark.createDataFrame([(i, v, 1, "b", 0.5) for i, v in vectors], ROW)


def made_vectors(seed, n=300, d=4):
    rng = np.random.default_rng(seed)
    made = (rng.normal(size=(n, d)) * np.arange(1, d + 1)).astype(np.float32)
    made[100:150] = made[7]                                       # exact copies
    made[150:200] = made[8] * (1 + rng.normal(size=(50, d)) * 1e-6)     # copies that 8 bits cannot tell apart
    return [(i, v.tolist()) for i, v in enumerate(made)] + [(900 + i, v) for i, v in enumerate(ODD)]


def test_whitened_vectors_match_an_eigendecomposition(spark):
    made = made_vectors(1)
    got = whiten(table(spark, made), 3).sort("vec_id", "component").collect()
    x = np.floor(256 * np.array([v for i, v in made if i < 900])).astype(np.int64)
    fit = np.unique(x, axis=0)
    n, s = len(fit), fit.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert [(r.vec_id, r.component) for r in got] == [(i, k) for i in range(len(x)) for k in (1, 2, 3)]
    assert {(r.n, r.identity_error < 1e-12) for r in got} == {(n, True)}
    assert [int(r.deviation) for r in got[::3]] == ((n * x - s) ** 2).sum(axis=1).tolist()
    for k in (1, 2, 3):
        want = (x - s / n) @ vectors[:, -k] / math.sqrt(values[-k])
        found = np.array([r.whitened for r in got[k - 1:: 3]])
        assert np.allclose(found, want, atol=1e-10) or np.allclose(found, -want, atol=1e-10)
        assert math.isclose(got[k - 1].explained, values[-k] / values.sum(), rel_tol=1e-12)


def test_directions_without_spread_are_no_components(spark):
    flat = [(i, [float(i), 2.0 * i, 5.0, -float(i % 7)]) for i in range(60)]
    got = whiten(table(spark, flat), 4).collect()
    assert {r.component for r in got} == {1, 2} and max(r.identity_error for r in got) < 1e-9
    assert whiten(table(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])])).count() == 0
    assert whiten(table(spark, [])).count() == 0


def test_large_numbers_keep_exact_deviations(spark):
    big = [(1, [2.0**40, 0.0]), (2, [-(2.0**40), 1.0]), (3, [3.0, 2.0])]
    got = {r.vec_id: int(r.deviation) for r in whiten(table(spark, big), 1).collect()}
    x = [[256 * int(c) for c in v] for _, v in big]
    sums = [sum(c) for c in zip(*x)]
    assert got == {i: sum((3 * c - s) ** 2 for c, s in zip(v, sums)) for (i, _), v in zip(big, x)}


def brute_neighbours(vectors, queries, k):
    known = {i: np.array(v, float) for i, v in vectors if v and None not in v and np.isfinite(v).all() and any(v) and len(v) == 4}
    cosine = lambda a, b: float(np.einsum("i,i", a, b) / np.sqrt(np.einsum("i,i", a, a) * np.einsum("i,i", b, b)))
    return {q: sorted(((-cosine(known[q], v), i) for i, v in known.items() if i != q))[:k] for q in known if q in queries}


@pytest.mark.parametrize(("k", "block_bytes"), [(5, 1 << 20), (3, 1600), (60, 800)])
def test_neighbours_match_all_cosines(spark, k, block_bytes):
    made = [*made_vectors(2), (990, [0.0] * 4)]
    queries = {i for i, _ in made if i % 10 == 0}
    got = nearest_vectors(table(spark, made), F.col("vec_id") % 10 == 0, k, block_bytes=block_bytes).sort("query_id", "rank").collect()
    want = brute_neighbours(made, queries, k)
    assert [(r.query_id, r["rank"]) for r in got] == [(q, n) for q in sorted(want) for n in range(1, k + 1)]
    for q, near in want.items():
        own = [r for r in got if r.query_id == q]
        assert np.allclose([r.score for r in own], [-s for s, _ in near], atol=1e-14)
        # Ids must agree wherever cosines differ by more than rounding; exact copies come by id.
        assert [r.vec_id for r, (s, _), (t, _), (u, _) in zip(own, near, [(9, 0), *near], [*near[1:], (9, 0)], strict=False)
                if min(abs(s - t), abs(s - u)) > 1e-12] == [
            i for (s, i), (t, _), (u, _) in zip(near, [(9, 0), *near], [*near[1:], (9, 0)], strict=False)
            if min(abs(s - t), abs(s - u)) > 1e-12]


def test_exact_copies_come_by_id_and_repeated_ids_count_once(spark):
    rows = [(i, [1.0, 2.0]) for i in (9, 4, 7, 0, 5)] + [(0, [1.0, 2.0]), (4, [1.0, 2.0]), (None, [1.0, 2.0]), (3, [2.0, 1.0])]
    got = nearest_vectors(table(spark, rows), F.col("vec_id") == 0, 4).sort("rank").collect()
    assert [(r["rank"], r.vec_id) for r in got] == [(1, 4), (2, 5), (3, 7), (4, 9)]
    assert nearest_vectors(table(spark, []), F.col("vec_id") == 0).count() == 0
    assert nearest_vectors(table(spark, [(0, [1.0])]), F.col("vec_id") == 0).count() == 0


def test_long_vectors_are_multiplied_in_parts():
    rng = random.Random(3)
    vectors = np.array([[rng.gauss(0, 1) for _ in range(2500)] for _ in range(40)])
    block = Block(np.arange(40), vectors)
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    cosine = unit @ unit.T - 9 * np.eye(40)
    got = nearest_in_block(block[:10], block, 1)
    assert got["vec_id"].to_pylist() == cosine[:10].argmax(axis=1).tolist()
