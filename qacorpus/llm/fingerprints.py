"""SimHash fingerprints of documents, and the search for those within a Hamming radius."""

from __future__ import annotations

import math
from bisect import bisect_left
from functools import reduce
from hashlib import sha256
from itertools import combinations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from qacorpus.llm.chunks import CHUNK_BYTES, unpack
from qacorpus.llm.words import batches, few_rows, mix, split_words
from qacorpus.session import scratch_path
from qacorpus.sources.tables import read_table

BITS = 128
# Fingerprints that differ in at most so many bits belong to near copies.
RADIUS = 3


def simhash(bodies: list[bytes]) -> np.ndarray:
    """One row of ``BITS`` / 8 bytes per UTF-8 text.

    Terms are the words in lower case and the pairs of neighbouring words. Every
    distinct term votes for or against each bit with the logarithm of its count, so a
    repeated line does not drown the rest. A text without words has all bits zero.
    """
    out = np.zeros((len(bodies), BITS // 8), np.uint8)
    for a, b in batches(bodies):
        words = split_words(bodies[a:b], lower=True)
        pairs = mix(words.hashes[:-1] * np.uint64(3) + words.hashes[1:])
        for i, (x, y) in enumerate(zip(words.first[:-1], words.first[1:], strict=True), start=a):
            if y > x:
                terms, counts = np.unique(np.concatenate((words.hashes[x:y], pairs[x: y - 1])), return_counts=True)
                votes = np.stack([mix(terms + np.uint64(k)) for k in range(BITS // 64)], axis=1)
                bits = np.unpackbits(votes.view(np.uint8).reshape(len(terms), -1), axis=1)
                weight = (1 + np.log(counts)).astype(np.float32)
                out[i] = np.packbits(weight @ bits > weight.sum() / 2)
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of equal bits of the fingerprints in each row."""
    return 1 - np.unpackbits(a ^ b, axis=1).sum(axis=1) / BITS


def with_fingerprint(docs: DataFrame) -> DataFrame:
    """doc_id and fingerprint (hexadecimal) of every row; a null text counts as empty."""
    def measure(rows):
        for b in few_rows(rows):
            prints = simhash([(t or "").encode() for t in b["text"].to_pylist()])
            yield pa.RecordBatch.from_arrays([b["doc_id"], pa.array([p.tobytes().hex() for p in prints], pa.string())],
                                             names=["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        measure, "doc_id long, fingerprint string")


def within_radius(queries: DataFrame, index: DataFrame, radius: int, blocks: int | None = None) -> DataFrame:
    """All distinct fingerprints of ``index`` that differ from a query's in at most ``radius`` bits.

    Both sides have a column fingerprint as made here. Fingerprints are cut into
    ``blocks`` (``radius`` + 2 if not given); two within the radius agree on at least
    ``blocks - radius`` of them, so there is one table per choice of that many blocks,
    keyed by them, and the candidates of each are checked bit by bit. Returns
    fingerprint, near_fingerprint and distance; equal fingerprints have distance 0.
    Copies meet as one fingerprint; join on it to list documents.
    """
    blocks = blocks or radius + 2
    if not radius < blocks <= BITS // 4:
        raise ValueError("blocks must be more than the radius and at most a quarter of the bits")
    cuts = [round(k * BITS / 4 / blocks) for k in range(blocks + 1)]

    def keyed(df: DataFrame, name: str) -> DataFrame:
        part = lambda k: F.substring(name, cuts[k] + 1, cuts[k + 1] - cuts[k])
        keys = [F.concat(F.lit(f"{n}:"), *map(part, chosen))
                for n, chosen in enumerate(combinations(range(blocks), blocks - radius))]
        return df.where("fingerprint is not null").select(F.col("fingerprint").alias(name)).distinct().withColumn(
            "key", F.explode(F.array(*keys)))

    halves = [(k, 8) for k in range(1, BITS // 4, 8)]
    number = lambda name, at, n: F.conv(F.substring(name, at, n), 16, 10).cast("long")
    distance = reduce(lambda x, y: x + y, (
        F.bit_count(number("fingerprint", *h).bitwiseXOR(number("near_fingerprint", *h))) for h in halves))
    return keyed(queries, "fingerprint").join(keyed(index, "near_fingerprint"), "key").select(
        "fingerprint", "near_fingerprint", distance.alias("distance")).where(F.col("distance") <= radius).distinct()


def _range_ends(docs: DataFrame, chunk_bytes: int) -> list[int]:
    """Ids that end ranges of about ``chunk_bytes`` of text each, the greatest id last."""
    n, size, last = docs.agg(F.count("doc_id"), F.sum(F.octet_length("text")), F.max("doc_id")).first()
    if last is None:
        return []
    ranges = max(1, math.ceil((size or 0) / chunk_bytes))
    drawn = docs.where(F.col("doc_id").isNotNull() & (F.pmod(F.xxhash64("doc_id"), F.lit(n)) < 32 * ranges)).select("doc_id").distinct()
    ids = sorted(r[0] for r in drawn.toLocalIterator())
    return sorted({*(ids[len(ids) * k // ranges] for k in range(1, ranges) if ids), last})


def edited_likeness(docs: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Compare every document with an edited version of itself and with its neighbour.

    The neighbour is the next row in descending order of doc_id, then ascending order
    of text, null ids last; the last row's neighbour is the first. The edited text ends
    in the neighbour's opening instead of its own last third. Returns per row doc_id,
    n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited and near_next
    (shares of equal bits). A null text counts as empty, and a lone row is its own
    neighbour. Rows are dealt by ranges of ids; the first of each range also goes to
    the range above it, so no task needs more than its range.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    ends = _range_ends(docs, chunk_bytes)
    borders = {e: (k + 1) % len(ends) for k, e in enumerate(ends)}

    def deal(rows):
        pack = zstandard.ZstdCompressor(level=3).compress
        for b in few_rows(rows):
            out = []
            for i, t in zip(b["doc_id"].to_pylist(), b["text"].to_pylist(), strict=True):
                body = pack((t or "").encode())
                out.append((0 if i is None else bisect_left(ends, i), i, False, body))
                if i in borders:
                    out.append((borders[i], i, True, body))
            yield pa.RecordBatch.from_arrays(
                [pa.array([o[k] for o in out], kind)
                 for k, kind in enumerate((pa.int32(), pa.int64(), pa.bool_(), pa.binary()))],
                names=["range", "doc_id", "is_border", "body"])

    dealt = docs.mapInArrow(deal, "range int, doc_id long, is_border boolean, body binary")
    return dealt.groupBy("range").applyInArrow(
        _compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                  "near_edited double, near_next double")


def _compare(table: pa.Table) -> pa.Table:
    rows = list(zip(table["is_border"].to_pylist(), table["doc_id"].to_pylist(), unpack(table), strict=True))
    order = lambda r: (r[1] is None, -(r[1] or 0), r[2])
    own = sorted((r for r in rows if not r[0]), key=order)
    bodies = [r[2] for r in own]
    # The row after this range; a table whose ids are all null has one range and no border.
    after = min((r for r in rows if r[0]), key=order, default=own[0])[2] if own else b""
    following = [*bodies[1:], after]
    edited, n_chars = [], []
    for body, other in zip(bodies, following, strict=True):
        text = body.decode()
        cut = len(text) // 3
        n_chars.append(len(text))
        edited.append((text[: len(text) - cut] + other[: 4 * cut].decode(errors="ignore")[:cut]).encode())
    prints = simhash([*bodies, after])
    changed = simhash(edited)
    text = lambda p: pa.array([x.tobytes().hex() for x in p], pa.string())
    return pa.table({
        "doc_id": pa.array([r[1] for r in own], pa.int64()), "n_chars": pa.array(n_chars, pa.int64()),
        "edited_sha256": pa.array([sha256(e).hexdigest() for e in edited], pa.string()),
        "fingerprint": text(prints[:-1]), "edited_fingerprint": text(changed),
        "near_edited": pa.array(likeness(prints[:-1], changed), pa.float64()),
        "near_next": pa.array(likeness(prints[:-1], prints[1:]), pa.float64())})


def with_near_counts(prints: DataFrame, is_query: Column, radius: int = RADIUS) -> DataFrame:
    """Add n_near: how many other rows have a fingerprint within ``radius`` bits, for the rows where ``is_query`` holds.

    The other rows get null. All columns are kept. Copies are counted by fingerprint, and
    never meet each other as rows. ``prints`` is read several times, so it should be a table.
    """
    spark, path = prints.sparkSession, scratch_path(prints.sparkSession, "near-fingerprints")
    queries = F.coalesce(is_query, F.lit(False))
    holders = prints.groupBy(F.col("fingerprint").alias("near_fingerprint")).agg(F.count(F.lit(1)).alias("n"))
    near = within_radius(prints.where(queries), prints, radius).join(holders, "near_fingerprint").groupBy("fingerprint").agg(
        (F.sum("n") - 1).alias("n_near"))
    near.write.parquet(path)
    near = spark.read.schema(near.schema).parquet(path)
    others = prints.where(~queries).withColumn("n_near", F.lit(None).cast("long"))
    return prints.where(queries).join(near, "fingerprint", "left").select(*prints.columns, "n_near").unionByName(others)


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all ``documents`` and of their edited texts, with how alike they are.

    For every fiftieth document, n_near says how many others are near copies by fingerprint.
    """
    prints, path = edited_likeness(read_table(spark, root, "documents")), scratch_path(spark, "fingerprints")
    prints.write.parquet(path)
    return with_near_counts(spark.read.schema(prints.schema).parquet(path), F.col("doc_id") % 50 == 0)
