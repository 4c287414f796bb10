"""Draw documents that read like a target collection, by importance weights.

Words, or short runs of them, are counted in hashed buckets. A bucket's gain is the
logarithm of how much more often the target uses it than the documents do, and a
document's weight is the sum of the gains of its features. The documents with the highest
weight plus random noise are drawn, which samples in proportion to the weights.

Weights are whole numbers and exact. The counts of a document become planes of bits, one
bit per bucket; so do the gains. The bits that a plane of counts shares with a plane of
gains are counted at once, and these numbers are summed by powers of two.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qacorpus.llm.words import few_rows
from qacorpus.operators.numbering import dense_index
from qacorpus.session import scratch_path
from qacorpus.sources.tables import read_table

BLOCK = 1 << 20
# Words are runs of ASCII letters and digits and of all characters beyond ASCII; capital ASCII letters count as small.
FOLD = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


@dataclass(frozen=True)
class Features:
    """Runs of 1 to ``longest`` consecutive words, each in one of ``buckets``."""

    longest: int = 1
    buckets: int = 10_000

    def count(self, text: str | None) -> tuple[int, np.ndarray]:
        """The number of words of a text and how many of its features fall into each bucket."""
        data, at, n = (text or "").encode().translate(FOLD), 0, 0
        counts, last = np.zeros(self.buckets, np.int64), []
        while at < len(data):
            end = data.find(b" ", at + BLOCK)
            end = len(data) if end < 0 else end
            new = data[at:end].split()
            words, hashes = last + new, []
            for size in range(self.longest):
                hashes = [crc32(b" " + w, h) for w, h in zip(words[size:], hashes, strict=False)] if size else list(map(crc32, words))
                # Runs that end in the words kept from the block before were counted there.
                fresh = np.array(hashes[max(0, len(last) - size):], np.int64)
                counts += np.bincount(fresh % self.buckets, minlength=self.buckets)
            last, at, n = words[len(words) - self.longest + 1:] if self.longest > 1 else [], end, n + len(new)
        return n, counts


def bucket_totals(texts: DataFrame, features: Features) -> np.ndarray:
    """How many features of all ``texts`` (column text) fall into each bucket; added up in Spark."""
    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(features.buckets, np.int64)
        for b in few_rows(batches):
            for text in b["text"].to_pylist():
                total += features.count(text)[1]
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    sums = texts.select("text").mapInArrow(own, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(features.buckets, np.int64)
    out[sums["bucket"].to_numpy()] = sums["n"].to_numpy()
    return out


def gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log ratio of a bucket's smoothed shares in the target and in the documents, rounded down."""
    s_all, t_all = int(documents.sum()) + len(documents), int(target.sum()) + len(target)
    return np.array([math.floor(1000 * math.log((t + 1) * s_all / ((s + 1) * t_all)))
                     for s, t in zip(documents.tolist(), target.tolist(), strict=True)], np.int64)


def bit_planes(values: np.ndarray, n: int) -> np.ndarray:
    """The lowest ``n`` bits of whole numbers: row i holds bit i of all of them, packed into 64-bit words."""
    bits = (values >> np.arange(n)[:, None]) & 1
    packed = np.packbits(bits.astype(np.uint8), axis=1)
    return np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8))).view(np.uint64)


class Weigher:
    """Sums gains over counts by counting shared bits. The highest plane of the gains holds their sign."""

    def __init__(self, gain: np.ndarray) -> None:
        n = int(np.abs(gain).max(initial=0)).bit_length() + 1
        self.planes = bit_planes(gain, n)
        self.powers = [*(1 << j for j in range(n - 1)), -(1 << (n - 1))]

    def weight(self, counts: np.ndarray) -> int:
        planes = bit_planes(counts, int(counts.max(initial=0)).bit_length())
        shared = np.bitwise_count(planes[:, None] & self.planes).sum(axis=2, dtype=np.int64).tolist()
        return sum(n * p << i for i, row in enumerate(shared) for n, p in zip(row, self.powers, strict=True))


def with_weights(docs: DataFrame, gain: np.ndarray, features: Features) -> DataFrame:
    """doc_id, n_words, n_features and weight of every document."""
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weigher = Weigher(gain)
        for b in few_rows(batches):
            counted = [(n, int(c.sum()), weigher.weight(c)) for n, c in map(features.count, b["text"].to_pylist())]
            yield pa.RecordBatch.from_arrays([b["doc_id"], *(pa.array(c, pa.int64()) for c in zip(*counted, strict=True))],
                                             names=["doc_id", "n_words", "n_features", "weight"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        weigh, "doc_id long, n_words long, n_features long, weight long")


def noise(seed: int):
    """1000 times a Gumbel variable that follows from the seed and the document's id, rounded down."""
    h = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    return F.floor(-1000 * F.log(-F.log((h.cast("double") + 0.5) / 2.0**32)))


def draw_like_target(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, seed: int = 2024,
                     features: Features | None = None) -> DataFrame:
    """Draw ``percent`` of the documents that have ``least_words``, preferring those that read like ``target``.

    ``docs`` has doc_id and text, ``target`` text; other columns are ignored. Texts are
    read whole; null and empty ones have no features and weight 0. Returns doc_id,
    n_words, n_features, weight, score (weight plus noise) and rank for every row: 1, 2,
    3, ... by falling score for those drawn, ties to the smaller id, null for the others.
    Repeated rows are drawn like different documents; rows without an id share their noise.
    An empty ``target`` prefers rare words; empty ``docs`` give an empty result.
    """
    features = features or Features()
    gain = gains(bucket_totals(docs, features), bucket_totals(target, features))
    scored = with_weights(docs, gain, features).withColumn("score", F.col("weight") + noise(seed))
    path = scratch_path(docs.sparkSession, "weights")
    scored.write.parquet(path)
    scored = docs.sparkSession.read.schema(scored.schema).parquet(path)
    enough = F.col("n_words") >= least_words
    drawn = percent * scored.where(enough).count() // 100
    # Those that can be drawn come first, so that their numbers are their ranks.
    numbered = dense_index(scored, (), [F.desc(enough), F.desc("score"), F.asc("doc_id")], "rank")
    return numbered.withColumn("rank", F.when(F.col("rank") < drawn, F.col("rank") + 1))


def resampled_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's weight for the benchmark's language, and the rank of the tenth that is drawn."""
    return draw_like_target(read_table(spark, root, "documents"), read_table(spark, root, "benchmark")).select(
        "doc_id", "n_features", "weight", "score", "rank")
