"""Cut word passages that a corpus holds more than once."""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from qacorpus.llm.chunks import (CHUNK_BYTES, KEY_ROWS, chunk_texts, joined, key_rows, n_ranges, shared_keys, unpack,
                                 with_answers)
from qacorpus.llm.words import batches, split_words, window_hashes
from qacorpus.sources.tables import read_table

WINDOW_WORDS = 35
BYTES_PER_WORD = 6


def cut_repeated_passages(docs: DataFrame, window_words: int = WINDOW_WORDS,
                          chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Remove every word covered by a window of ``window_words`` words that starts anywhere else too.

    Takes doc_id and text, other columns are ignored. Every window gets a Rabin-Karp
    hash; hashes are counted over the whole corpus, same document included, and
    overlapping repeated windows merge into the longest removable runs. Windows are
    judged on the input, so all copies of a passage go. Returns one row per input
    row: doc_id, n_words, n_removed, n_runs and kept_text (kept words joined by one
    space). A null or empty text gives zero words and an empty text; repeated rows
    count as copies of each other; an empty table gives no rows.
    """
    chunks = chunk_texts(docs, chunk_bytes)
    ranges = n_ranges(chunks.text_bytes / BYTES_PER_WORD)
    rows = chunks.texts.groupBy("chunk").applyInArrow(lambda t: _window_keys(window_words, ranges, t), KEY_ROWS)
    return with_answers(chunks.texts, shared_keys(rows), lambda t, a: _cut(window_words, t, a),
                        "doc_id long, n_words long, n_removed long, n_runs long, kept_text binary")


def _all_windows(bodies: list[bytes], size: int) -> np.ndarray:
    return np.concatenate([window_hashes(split_words(bodies[a:b]), size)[1] for a, b in batches(bodies)])


def _window_keys(size: int, ranges: int, table: pa.Table) -> pa.Table:
    return key_rows(table["chunk"][0].as_py(), _all_windows(unpack(table), size), ranges)


def _cut(size: int, table: pa.Table, answers: pa.Table) -> pa.Table:
    bodies = unpack(table)
    keys, counts = np.unique(_all_windows(bodies, size), return_counts=True) if bodies else (np.empty(0, np.uint64),) * 2
    repeated = np.union1d(keys[counts > 1], joined(answers["keys"], np.uint64))
    n_words, n_removed, n_runs, kept = [], [], [], []
    for a, b in batches(bodies):
        words = split_words(bodies[a:b])
        at, hashes = window_hashes(words, size)
        at = at[_member(hashes, repeated)]
        cover = np.zeros(len(words.starts) + 1, np.int32)
        cover[at] += 1
        cover[at + size] -= 1
        gone = np.cumsum(cover[:-1]) > 0
        first = words.first
        total = np.concatenate(([0], np.cumsum(gone)))
        opens = gone & ~np.concatenate(([False], gone[:-1]))
        inner = first[:-1][first[:-1] < len(gone)]
        opens[inner] = gone[inner]
        runs = np.concatenate(([0], np.cumsum(opens)))
        n_words += np.diff(first).tolist()
        n_removed += (total[first[1:]] - total[first[:-1]]).tolist()
        n_runs += (runs[first[1:]] - runs[first[:-1]]).tolist()
        kept += _kept_texts(words.data, words.starts[~gone], words.ends[~gone], first - total[first])
    return pa.table({"doc_id": table["doc_id"], "n_words": pa.array(n_words, pa.int64()),
                     "n_removed": pa.array(n_removed, pa.int64()), "n_runs": pa.array(n_runs, pa.int64()),
                     "kept_text": pa.array(kept, pa.binary())})


def _member(values: np.ndarray, ranked: np.ndarray) -> np.ndarray:
    """Which ``values`` are in the sorted array ``ranked``."""
    if not len(ranked):
        return np.zeros(len(values), bool)
    return ranked[np.minimum(np.searchsorted(ranked, values), len(ranked) - 1)] == values


def _kept_texts(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, first: np.ndarray) -> list[bytes]:
    """Per text, its words from ``starts`` to ``ends`` joined by one space."""
    edges = np.zeros(len(data) + 2, np.int8)
    edges[starts] += 1
    edges[ends + 1] -= 1
    keep = np.cumsum(edges[: len(data)], dtype=np.int8) > 0
    spaced = data.copy()
    spaced[ends] = 0x20
    out = spaced[keep].tobytes()
    at = np.concatenate(([0], np.cumsum(ends - starts + 1)))[first]
    return [out[a: max(a, b - 1)] for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True)]


def repeated_passage_cuts(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every row of ``documents`` without its repeated passages of 35 words or more."""
    return cut_repeated_passages(read_table(spark, root, "documents")).mapInArrow(
        _digests, "doc_id long, n_words long, n_removed long, kept_sha256 string, n_runs long")


def _digests(rows):
    for b in rows:
        yield pa.RecordBatch.from_arrays(
            [b["doc_id"], b["n_words"], b["n_removed"],
             pa.array([sha256(t).hexdigest() for t in b["kept_text"].to_pylist()], pa.string()), b["n_runs"]],
            names=["doc_id", "n_words", "n_removed", "kept_sha256", "n_runs"])
