"""Groups of near copies against a comparison of all pairs."""

import random
import re

import pytest
from pyspark.sql import functions as F

from qacorpus.operators.components import connected_components
from qacorpus.llm.similar_documents import (TASK_BYTES, Bands, deal_in_pairs, deal_with_pivots,
                                            group_similar_documents)
from tests.llm.conftest import DOC, ODD


def components(nodes, links):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {n: root(n) for n in nodes}


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k: k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


@pytest.mark.parametrize("task_bytes", [TASK_BYTES, 1500])
def test_groups_match_all_pairs(spark, task_bytes):
    rng, docs = random.Random(4), []
    for _ in range(45):
        base = rng.choices([f"w{k}" for k in range(300)], k=rng.choice([1, 4, 5, 7, 9, 10, 14, 20, 40, 120]))
        for _ in range(rng.randint(1, 10)):
            words = list(base)
            for _ in range(rng.randint(0, 1 + len(base) // 30)):
                words[rng.randrange(len(words))] = rng.choice(["new", "W1", "w2 w3"])
            docs.append((len(docs), " ".join(words)))
    found = {r.doc_id: (r.n_shingles, r.component_id)
             for r in group_similar_documents(spark.createDataFrame(docs, DOC), chunk_bytes=4000,
                                              task_bytes=task_bytes).collect()}
    sets = {i: shingles(t) for i, t in docs}
    links = [(i, j) for i, a in sets.items() for j, b in sets.items()
             if i < j and a and 100 * len(a & b) >= 80 * len(a | b)]
    expected = components(sets, links)
    assert len(set(expected.values())) < len(docs)
    assert found == {i: (len(s), expected[i]) for i, s in sets.items()}


def test_no_task_holds_a_whole_large_component(spark):
    members = spark.range(3000).select(F.xxhash64("id").alias("digest"), F.lit(1).alias("component"), F.lit(100).alias("bytes"),
                                       F.when(F.col("id") % 50 == 0, F.col("id")).otherwise(1).alias("class"))
    keyed = members.select("digest", F.lit(7).alias("key"))
    for dealt in (deal_with_pivots(members, keyed, 30_000), deal_in_pairs(members, 30_000)):
        assert dealt.select("digest").distinct().count() == 3000
        assert dealt.groupBy("component", "block").count().agg(F.max("count")).first()[0] < 450
        assert dealt.count() < 5000


def test_bands_bound_the_difference_of_similar_sets():
    bands = Bands(80)
    for small in range(1, 400):
        for large in range(small, small * 5 // 4 + 1):
            band = bands.of(small)
            assert bands.of(large) in (band, band + 1)
            common = next(c for c in range(small + 1) if 100 * c >= 80 * (small + large - c))
            assert small + large - 2 * common <= bands.differences(band)


def test_odd_rows(odd_docs, no_docs):
    found = group_similar_documents(odd_docs).collect()
    assert len(found) == len(ODD)
    assert {r.doc_id: r.n_shingles for r in found if r.doc_id in (1, 2, 3, 4, 5)} == {1: 0, 2: 0, 3: 0, 4: 1, 5: 1}
    assert all(r.component_id == r.doc_id for r in found)
    assert group_similar_documents(no_docs).count() == 0


def test_components_of_chains_and_loops(spark):
    links = [(k + 1, k) for k in range(30, 60)] + [(5, 5), (100, 7), (7, 200), (200, 100), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(30, 61), 30), 5: 5, 7: 7, 100: 7, 200: 7}


def test_long_words_built_to_collide_stay_apart(spark):
    # Made-up Thue-Morse words: polynomials modulo a power of two can't tell them apart.
    one = "".join("ab"[k.bit_count() % 2] for k in range(4096))
    other = one.translate(str.maketrans("ab", "ba"))
    rows = spark.createDataFrame([(1, one), (2, other), (3, one)], DOC)
    assert {r.doc_id: r.component_id for r in group_similar_documents(rows).collect()} == {1: 1, 2: 2, 3: 1}
