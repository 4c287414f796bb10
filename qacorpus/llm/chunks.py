"""Exact search for keys that occur more than once in a corpus, without a task that holds a hot key.

Documents are dealt into chunks of bounded size. A chunk sends every key (a 64-bit
hash of a word window, say) at most once, packed into one row per range of keys. The
task of a range finds the keys that several chunks sent and returns them to those
chunks only, which then meet their texts again in the same shuffle. However often a
key occurs, it costs one entry per chunk, and nothing passes through the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qacorpus.llm.words import few_rows

CHUNK_BYTES = 8 << 20
KEYS_PER_RANGE = 1_000_000
KEY_ROWS = "range int, chunk int, keys binary"


@dataclass
class Chunks:
    """``texts`` has columns chunk, doc_id and body (zstd-compressed UTF-8), dealt by chunk."""

    texts: DataFrame
    text_bytes: int


def chunk_texts(docs: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> Chunks:
    """Deal ``docs`` (doc_id, text) into chunks of about ``chunk_bytes`` of text.

    The chunk follows from id and text, so a task that runs again gets the same
    documents. Null texts become empty ones.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_chunks = max(1, math.ceil(total / chunk_bytes))
    chunk = F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_chunks)).cast("int").alias("chunk")
    packed = docs.select(chunk, "doc_id", "text").mapInArrow(_pack, "chunk int, doc_id long, body binary")
    return Chunks(packed.repartition("chunk"), total)


def _pack(rows):
    pack = zstandard.ZstdCompressor(level=3).compress
    for b in few_rows(rows):
        bodies = pa.array([pack((t or "").encode()) for t in b.column(2).to_pylist()], pa.binary())
        yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), bodies], names=["chunk", "doc_id", "body"])


def unpack(table: pa.Table) -> list[bytes]:
    """The texts of a chunk, as UTF-8."""
    read = zstandard.ZstdDecompressor().decompress
    return [read(b) for b in table["body"].to_pylist()]


def n_ranges(n_keys: float, keys_per_range: int = KEYS_PER_RANGE) -> int:
    """How many ranges keep a range near ``keys_per_range`` keys."""
    return max(1, math.ceil(n_keys / keys_per_range))


def range_slices(keys: np.ndarray, ranges: int) -> list[tuple[int, slice]]:
    """The non-empty ranges of sorted 64-bit ``keys``, each with its slice."""
    if not len(keys):
        return []
    which = ((keys >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)
    cuts = np.flatnonzero(np.diff(which, prepend=np.uint64(2**63)))
    return [(int(which[a]), slice(a, b)) for a, b in zip(cuts, [*cuts[1:], len(keys)], strict=True)]


def key_rows(chunk: int, keys: np.ndarray, ranges: int) -> pa.Table:
    """A chunk's distinct keys as rows of ``KEY_ROWS``."""
    keys = np.unique(keys)
    rows = [(r, keys[s].tobytes()) for r, s in range_slices(keys, ranges)]
    return pa.table({"range": pa.array([r for r, _ in rows], pa.int32()),
                     "chunk": pa.array([chunk] * len(rows), pa.int32()),
                     "keys": pa.array([k for _, k in rows], pa.binary())})


def shared_keys(rows: DataFrame) -> DataFrame:
    """Return to every chunk its keys that other chunks have too, with the number of such chunks.

    ``rows`` has the columns of ``KEY_ROWS``; the result has chunk, keys (64-bit) and
    chunks (32-bit counts in the order of keys).
    """
    return rows.groupBy("range").applyInArrow(count_shared, "chunk int, keys binary, chunks binary")


def count_shared(table: pa.Table) -> pa.Table:
    """Return to each row (chunk, keys) its keys that other rows have too, with the number of such rows."""
    sent = [np.frombuffer(k, np.uint64) for k in table["keys"].to_pylist()]
    keys = np.concatenate(sent or [np.empty(0, np.uint64)])
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    first = np.flatnonzero(np.concatenate(([True], ranked[1:] != ranked[:-1]))[: len(keys)])
    counts = np.empty(len(keys), np.uint32)
    sizes = np.diff(np.append(first, len(keys)))
    counts[order] = np.repeat(sizes, sizes)
    out, at = [], 0
    for chunk, own in zip(table["chunk"].to_pylist(), sent, strict=True):
        n = counts[at: at + len(own)]
        at += len(own)
        if (n > 1).any():
            out.append((chunk, own[n > 1].tobytes(), n[n > 1].tobytes()))
    return pa.table({"chunk": pa.array([c for c, _, _ in out], pa.int32()),
                     "keys": pa.array([k for _, k, _ in out], pa.binary()),
                     "chunks": pa.array([n for _, _, n in out], pa.binary())})


def with_answers(texts: DataFrame, answers: DataFrame, apply: Callable[[pa.Table, pa.Table], pa.Table],
                 schema: str) -> DataFrame:
    """Give ``apply`` every chunk of texts together with the rows that were returned to it."""
    return texts.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(apply, schema)


def joined(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    """The packed numbers of all rows of a binary column."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype)
