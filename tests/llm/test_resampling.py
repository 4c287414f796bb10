"""Importance weights and draws against a plain count of words. All texts are made up."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest

from qacorpus.llm import resampling
from qacorpus.llm.resampling import Features, Weigher, draw_like_target
from tests.llm.conftest import DOC, ODD

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features_of(text, longest):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words, [" ".join(words[i: i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def brute(docs, target, longest, buckets, percent, least_words, seed):
    count = lambda text: Counter(crc32(f.encode()) % buckets for f in features_of(text, longest)[1])
    s, t = (sum(map(count, texts), Counter()) for texts in ([d for _, d in docs], target))
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets)))) for b in range(buckets)]
    rows = []
    for i, text in docs:
        own = count(text)
        weight = sum(gain[b] * n for b, n in own.items())
        h = int(hashlib.sha256(f"{seed}:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        rows.append((i, len(features_of(text, 1)[0]), own.total(), weight,
                     weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    able = sorted((r for r in rows if r[1] >= least_words), key=lambda r: (-r[4], r[0] if r[0] is not None else -1))
    drawn = able[: percent * len(able) // 100]
    return rows, drawn


@pytest.mark.parametrize(("longest", "block"), [(1, 1 << 20), (3, 1 << 20), (3, 7), (1, 5)])
def test_draws_match_a_plain_count(spark, monkeypatch, longest, block):
    monkeypatch.setattr(resampling, "BLOCK", block)
    rng = random.Random(longest)
    words = ["Alpha", "beta", "gamma-ray", "été", "中文", "x1", "the", "THE", "a_b", "z"]
    docs = [(i, " ".join(rng.choices(words, k=rng.randint(0, 60)))) for i in range(80)] + [(i and i + 100, t) for i, t in ODD]
    target = ["beta the x1", "gamma ray beta", None, ""]
    made = spark.createDataFrame([(i, t, 1, "b", 0.5) for i, t in docs], DOC + ", bucket int, rank string, score double")
    got = draw_like_target(made, spark.createDataFrame([(t,) for t in target], "text string"), 30, 5, 7,
                           Features(longest, 97)).collect()
    rows, drawn = brute(docs, target, longest, 97, 30, 5, 7)
    key = lambda r: tuple((x is None, x or 0) for x in r)
    assert sorted(((r.doc_id, r.n_words, r.n_features, r.weight, r.score) for r in got), key=key) == sorted(rows, key=key)
    assert [(r["rank"], r.doc_id, r.score) for r in sorted((r for r in got if r["rank"]), key=lambda r: r["rank"])] == [
        (n, r[0], r[4]) for n, r in enumerate(drawn, 1)]


def test_bit_planes_give_the_exact_product():
    rng = np.random.default_rng(5)
    for size in (1, 64, 1000):
        gain, counts = rng.integers(-9000, 9000, size), rng.integers(0, 10**rng.integers(1, 9), size)
        assert Weigher(gain).weight(counts) == int(gain @ counts)
    assert Weigher(np.zeros(5, np.int64)).weight(np.zeros(5, np.int64)) == 0


def test_no_documents(spark, no_docs):
    assert draw_like_target(no_docs, no_docs).count() == 0
