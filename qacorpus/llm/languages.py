"""Tell the language of documents by how well they compress with samples of each language."""

from __future__ import annotations

import re

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qacorpus.llm.quality import is_held_out
from qacorpus.llm.words import few_rows
from qacorpus.sources.tables import read_table

SAMPLE_BYTES = 256 << 10
SAMPLE_CHARS = 1_000
BLOCK_BYTES = 4 << 10
LEVEL = 6
MIN_MARGIN = 0.02
NO_LETTERS = re.compile(r"[\W\d_]+")


def letters(text: str) -> bytes:
    """The words of ``text`` in lower case, without digits and signs, which say little about a language."""
    return NO_LETTERS.sub(" ", text).lower().encode()


def sample_languages(docs: DataFrame, sample_bytes: int = SAMPLE_BYTES) -> dict[str, bytes]:
    """A sample of about ``sample_bytes`` of text for every value of lang.

    Documents are drawn by a hash of their id and give their first ``SAMPLE_CHARS``
    characters, so that many documents share a sample. Rows without lang or text are
    left out.
    """
    known = docs.where("lang is not null and length(text) > 0").select("lang", "doc_id", "text")
    counts = known.groupBy("lang").agg(F.count(F.lit(1)).alias("docs"))
    wanted = 4 * sample_bytes // SAMPLE_CHARS
    # One row per language.
    drawn = known.join(F.broadcast(counts), "lang").where(F.pmod(F.xxhash64("doc_id"), F.col("docs")) < wanted)
    samples: dict[str, bytes] = {}
    for r in drawn.select("lang", F.xxhash64("doc_id", "text").alias("order"),
                          F.substring("text", 1, SAMPLE_CHARS).alias("text")).sort("order", "text").toLocalIterator():
        if len(samples.get(r["lang"], b"")) < sample_bytes:
            samples[r["lang"]] = samples.get(r["lang"], b"") + letters(r["text"] + " ")
    return dict(sorted(samples.items()))


def with_language(docs: DataFrame, samples: dict[str, bytes], min_margin: float = MIN_MARGIN) -> DataFrame:
    """Add lang_pred, score and is_sure to doc_id, from the whole text.

    The words of a text are cut into blocks, and every block is compressed with each language's
    sample as a raw dictionary; the language with the smallest total wins, ties going
    to the first in alphabetical order. ``score`` is the share of bytes saved against
    the runner-up, and ``is_sure`` is false where that share is below ``min_margin``.
    A null text, a text without a letter, and any text when there are no samples give
    `und` with score 0. Repeated rows give repeated results.
    """

    def classify(rows):
        names = list(samples)
        packers = []
        for s in samples.values():
            d = zstandard.ZstdCompressionDict(s, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            d.precompute_compress(level=LEVEL)
            packers.append(zstandard.ZstdCompressor(dict_data=d, write_content_size=False, write_dict_id=False))
        for b in few_rows(rows):
            found = [_closest(t, names, packers) for t in b["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [b["doc_id"], pa.array([x for x, _ in found], pa.string()), pa.array([s for _, s in found], pa.float64()),
                 pa.array([x != "und" and s >= min_margin for x, s in found], pa.bool_())],
                names=["doc_id", "lang_pred", "score", "is_sure"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        classify, "doc_id long, lang_pred string, score double, is_sure boolean")


def _closest(text: str | None, names: list[str], packers: list[zstandard.ZstdCompressor]) -> tuple[str, float]:
    body = letters(text or "")
    if not names or not body.strip():
        return "und", 0.0
    blocks = [body[i: i + BLOCK_BYTES] for i in range(0, len(body), BLOCK_BYTES)]
    sizes = [sum(len(p.compress(x)) for x in blocks) for p in packers]
    best = min(range(len(sizes)), key=sizes.__getitem__)
    others = sizes[:best] + sizes[best + 1:]
    return names[best], 1 - sizes[best] / min(others) if others else 1.0


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document; a quarter of them is held out of the samples to measure accuracy."""
    docs = read_table(spark, root, "documents")
    samples = sample_languages(docs.where(~is_held_out(4, 2)))
    return with_language(docs, samples).select(
        "doc_id", is_held_out(4, 2).alias("held_out"), "lang_pred", "score", "is_sure")
