"""Score how fit documents are for training, from statistics of their text."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qacorpus.llm.words import batches, few_rows, split_words
from qacorpus.sources.tables import read_table

TRAINING_ROWS = 20_000
TREES, DEPTH, BINS, RATE, MIN_WEIGHT, SHRINK = 80, 4, 32, 0.15, 2.0, 1.0
ACCEPT = 0.3

# Byte classes whose shares of a text are features.
CLASSES = {
    "lower": b"abcdefghijklmnopqrstuvwxyz", "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit": b"0123456789",
    "space": b" \t", "line": b"\n\r", "stop": b".,;:", "shout": b"!?", "bar": b"|", "quote": b"\"'()[]",
    "symbol": b"#$%&*+-/<=>@\\^_`{}~", "wide": bytes(range(128, 256)),
}
FEATURES = [*CLASSES, "log_bytes", "log_words", "word_bytes", "distinct_words", "top_word", "repeated_next",
            "line_words", "shouted_words", "symbol_words"]


def text_features(bodies: list[bytes]) -> np.ndarray:
    """One row of ``FEATURES`` per UTF-8 text; all zero for an empty one."""
    out = np.zeros((len(bodies), len(FEATURES)))
    for a, b in batches(bodies):
        part = out[a:b]
        words = split_words(bodies[a:b])
        begins = np.cumsum([1, *(len(x) + 1 for x in bodies[a:b])])
        size = np.maximum(1, np.diff(begins) - 1)
        sums = {}
        for k, (name, members) in enumerate(CLASSES.items()):
            table = np.zeros(256, np.int64)
            table[list(members)] = 1
            sums[name] = np.concatenate(([0], np.cumsum(table[words.data])))
            part[:, k] = (sums[name][begins[1:] - 1] - sums[name][begins[:-1]]) / size
        n = np.diff(words.first)
        many = np.maximum(1, n)
        total = lambda x: (lambda s: s[words.first[1:]] - s[words.first[:-1]])(np.concatenate(([0], np.cumsum(x))))
        inside = lambda name: sums[name][words.ends] - sums[name][words.starts]
        again = np.concatenate(([False], words.hashes[1:] == words.hashes[:-1]))
        k = len(CLASSES)
        part[:, k] = np.log1p(np.diff(begins) - 1)
        part[:, k + 1] = np.log1p(n)
        part[:, k + 2] = total(words.ends - words.starts) / many
        for i, (x, y) in enumerate(zip(words.first[:-1], words.first[1:], strict=True)):
            if y > x:
                counts = np.unique(words.hashes[x:y], return_counts=True)[1]
                part[i, k + 3: k + 5] = len(counts) / (y - x), counts.max() / (y - x)
        part[:, k + 5] = total(again) / many
        part[:, k + 6] = np.log1p(n / (1 + part[:, list(CLASSES).index("line")] * size))
        part[:, k + 7] = total((inside("upper") > 1) & (inside("lower") == 0)) / many
        part[:, k + 8] = total(inside("symbol") + inside("bar") > 0) / many
    return out


@dataclass
class BoostedTrees:
    """Complete trees of equal depth, flattened: node k of a tree has children 2k+1 and 2k+2."""

    feature: np.ndarray
    cut: np.ndarray
    leaf: np.ndarray
    base: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of ``x``; one numpy step per level walks all trees."""
        trees, inner = self.feature.shape
        node = np.zeros((len(x), trees), np.int64)
        tree, row = np.arange(trees), np.arange(len(x))[:, None]
        while inner and len(x) and node[0, 0] < inner:
            node = 2 * node + 1 + (x[row, self.feature[tree, node]] > self.cut[tree, node])
        return 1 / (1 + np.exp(-(self.base + self.leaf[tree, node - inner].sum(axis=1))))


def fit_trees(x: np.ndarray, y: np.ndarray) -> BoostedTrees:
    """Boost trees on the logistic loss, choosing splits from histograms of binned features.

    Without rows the score is 0.5 everywhere; with one label only, close to that label.
    """
    rate = (y.sum() + 0.5) / (len(y) + 1)
    base = float(np.log(rate / (1 - rate)))
    inner = 2**DEPTH - 1
    if len(np.unique(y)) < 2:
        return BoostedTrees(np.zeros((1, inner), np.int64), np.zeros((1, inner)), np.zeros((1, inner + 1)), base)
    cuts = np.quantile(x, np.arange(1, BINS) / BINS, axis=0).T
    binned = np.stack([np.searchsorted(c, x[:, f], side="left") for f, c in enumerate(cuts)], axis=1)
    width = x.shape[1] * BINS
    slots = binned + np.arange(x.shape[1]) * BINS
    margin = np.full(len(y), base)
    feature = np.zeros((TREES, inner), np.int64)
    cut = np.full((TREES, inner), np.inf)
    leaf = np.zeros((TREES, inner + 1))
    for t in range(TREES):
        p = 1 / (1 + np.exp(-margin))
        slope, weight = y - p, p * (1 - p)
        node = np.zeros(len(y), np.int64)
        for level in range(DEPTH):
            first, n = 2**level - 1, 2**level
            at = ((node - first)[:, None] * width + slots).ravel()
            g, h = (np.bincount(at, np.repeat(v, x.shape[1]), n * width).reshape(n, -1, BINS).cumsum(axis=2)
                    for v in (slope, weight))
            gain = g**2 / (h + SHRINK) + (g[..., -1:] - g) ** 2 / (h[..., -1:] - h + SHRINK) \
                - g[..., -1:] ** 2 / (h[..., -1:] + SHRINK)
            gain[(h < MIN_WEIGHT) | (h[..., -1:] - h < MIN_WEIGHT)] = 0
            gain[..., -1] = 0
            best = gain.reshape(n, -1).argmax(axis=1)
            useful = gain.reshape(n, -1).max(axis=1) > 1e-9
            f, b = best // BINS, np.minimum(best % BINS, BINS - 2)
            feature[t, first: first + n] = f
            cut[t, first: first + n] = np.where(useful, cuts[f, b], np.inf)
            own = node
            node = 2 * own + 1 + (x[np.arange(len(y)), feature[t, own]] > cut[t, own])
        g, h = (np.bincount(node - inner, v, inner + 1) for v in (slope, weight))
        leaf[t] = RATE * g / (h + SHRINK)
        margin += leaf[t, node - inner]
    return BoostedTrees(feature, cut, leaf, base)


def fit_quality(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> BoostedTrees:
    """Fit on about ``training_rows`` labelled documents, drawn by a hash of their id.

    ``labels`` has doc_id and quality (0 or 1). Rows with a null in either are left
    out; an id with both labels counts as 0.
    """
    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(
        F.min("quality").cast("int").alias("quality"))
    n = max(1, known.count())
    drawn = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(n)) < training_rows)
    # At most a small multiple of training_rows ids, so they fit every executor.
    rows = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("quality", "text").mapInArrow(
        _measured, "quality int, features array<double>").toArrow()
    x = np.array(rows["features"].to_pylist()).reshape(-1, len(FEATURES))
    return fit_trees(x, np.array(rows["quality"].to_pylist(), float))


def _bodies(column: pa.Array) -> list[bytes]:
    return [(t or "").encode() for t in column.to_pylist()]


def _measured(rows):
    for b in few_rows(rows):
        yield pa.RecordBatch.from_arrays(
            [b["quality"], pa.array(list(text_features(_bodies(b["text"]))), pa.list_(pa.float64()))],
            names=["quality", "features"])


def with_quality(docs: DataFrame, model: BoostedTrees, name: str = "quality_score") -> DataFrame:
    """Add column ``name``, the probability that a document is good, from its whole text.

    All columns are kept; a column called ``name`` is replaced. Null texts score as empty ones.
    """
    kept = [c for c in docs.columns if c != name]

    def score(rows):
        for b in few_rows(rows):
            scores = model.score(text_features(_bodies(b["text"])))
            yield pa.RecordBatch.from_arrays([*(b[c] for c in kept), pa.array(scores, pa.float64())],
                                             names=[*kept, name])

    docs = docs.select(*kept)
    return docs.mapInArrow(score, docs.withColumn(name, F.lit(0.0)).schema)


def is_held_out(folds: int, fold: int):
    """Whether the hash of a document's id puts it in ``fold``, which no model learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == fold


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """The quality score of every document; a fifth of the labels is held out to measure accuracy."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    model = fit_quality(docs, read_table(spark, root, "labels").where(~is_held_out(5, 0)))
    return with_quality(docs, model, "score").select(
        "doc_id", is_held_out(5, 0).alias("held_out"), "score", (F.col("score") >= ACCEPT).cast("int").alias("predicted"))
