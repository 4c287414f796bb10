"""Removal of repeated passages and strings against versions that look at every window."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import zstandard

from qacorpus.llm.chunks import range_slices
from qacorpus.llm.repeated_passages import cut_repeated_passages
from qacorpus.llm.repeated_strings import (MAX_CONTEXTS, Shape, _describe, _judge_anchors, _send_anchors,
                                           cut_repeated_strings, find_anchors, prefix_intervals)
from tests.llm.conftest import DOC, ODD

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def covered(items, size, seen):
    gone = [False] * len(items)
    for k in range(len(items) - size + 1):
        if seen[tuple(items[k: k + size])] > 1:
            gone[k: k + size] = [True] * size
    return gone


def count(texts, size):
    return Counter(tuple(t[k: k + size]) for t in texts for k in range(len(t) - size + 1))


def runs(gone):
    return sum(1 for k, g in enumerate(gone) if g and not (k and gone[k - 1]))


def made_texts(seed, n=60):
    rng = random.Random(seed)
    parts = [" ".join(rng.choices("abcdefgh", k=25)) for _ in range(10)]
    return [" ".join(rng.choice(parts)[rng.randint(0, 20): rng.randint(20, 50)] + rng.choice(["", " x", "\n"])
                     for _ in range(rng.randint(0, 6))) for _ in range(n)]


def test_passages_match_a_count_of_all_windows(spark):
    docs = list(enumerate(made_texts(1)))
    found = {r.doc_id: r for r in cut_repeated_passages(spark.createDataFrame(docs, DOC), 7, chunk_bytes=700).collect()}
    words = {i: WORD.findall(t) for i, t in docs}
    seen = count(words.values(), 7)
    assert len(found) == len(docs)
    for i, own in words.items():
        gone = covered(own, 7, seen)
        kept = " ".join(w for w, g in zip(own, gone, strict=True) if not g)
        assert (found[i].n_words, found[i].n_removed, found[i].n_runs, bytes(found[i].kept_text).decode()) == (
            len(own), sum(gone), runs(gone), kept)


@pytest.mark.parametrize(("size", "max_contexts"), [(9, MAX_CONTEXTS), (40, MAX_CONTEXTS), (9, 3), (40, 1)])
def test_strings_match_a_count_of_all_windows(spark, size, max_contexts):
    docs = list(enumerate(made_texts(size)))
    found = {r.doc_id: r for r in cut_repeated_strings(spark.createDataFrame(docs, DOC), size, chunk_bytes=700,
                                                       max_contexts=max_contexts).collect()}
    seen = count([t.encode() for _, t in docs], size)
    assert 0 < sum(r.n_removed for r in found.values()) < sum(r.n_bytes for r in found.values())
    for i, text in docs:
        own = text.encode()
        gone = covered(own, size, seen)
        assert (found[i].n_bytes, found[i].n_removed, found[i].n_spans, bytes(found[i].kept)) == (
            len(own), sum(gone), runs(gone), bytes(b for b, g in zip(own, gone, strict=True) if not g))


def test_contexts_of_a_frequent_gram_do_not_meet():
    rng, shape = random.Random(5), Shape(40)
    passage = "".join(rng.choices("abcdefgh", k=90))
    texts = ["".join(rng.choices("ijklmnop", k=30)) + passage + "".join(rng.choices("ijklmnop", k=30)) for _ in range(300)]
    chunks = [pa.table({"chunk": pa.array([k] * 100, pa.int32()), "body": [zstandard.compress(t.encode()) for t in texts[k::3]]})
              for k in range(3)]
    judged = _judge_anchors(pa.concat_tables(_send_anchors(c, shape, 1, 150) for c in chunks), 150).to_pylist()
    described = [_describe(c, pa.Table.from_pylist([r for r in judged if r["chunk"] == k]), shape, 1) for k, c in enumerate(chunks)]
    contexts = Counter(g for t in described for g in t["gram"].to_pylist() if g is not None)
    assert max(contexts.values(), default=0) <= 150
    assert all(None in t["gram"].to_pylist() for t in described)


def test_anchors_fill_all_ranges_alike():
    data = np.random.default_rng(6).integers(0, 256, 200_000, np.uint8)
    grams = np.sort(find_anchors(data, np.array([0, len(data)]), Shape(400)).grams)
    sizes = [s.stop - s.start for _, s in range_slices(grams, 8)]
    assert len(sizes) == 8 and max(sizes) < len(grams) / 4


def test_prefix_intervals_of_a_sorted_list():
    # banana's suffixes a, ana, anana, banana, na, nana share prefixes of these lengths.
    assert list(prefix_intervals(np.array([1, 3, 0, 0, 2]))) == [(3, 1, 2), (1, 0, 2), (2, 4, 5), (0, 0, 5)]


def test_odd_rows_keep_their_count(odd_docs, no_docs):
    passages = cut_repeated_passages(odd_docs, 2).collect()
    strings = cut_repeated_strings(odd_docs, 8).collect()
    assert len(passages) == len(strings) == len(ODD)
    assert [r.n_removed for r in passages if r.doc_id == 7] == [2, 2]
    assert [(r.n_bytes, r.n_removed) for r in strings if r.doc_id == 7] == [(8, 8)] * 2
    assert [bytes(r.kept_text) for r in passages if r.doc_id in (1, 2, 3)] == [b""] * 3
    assert cut_repeated_passages(no_docs).count() == cut_repeated_strings(no_docs).count() == 0
