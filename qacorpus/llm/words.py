"""Words and rolling hashes of many texts at once, in numpy.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed
and carriage return. Hashes are polynomials over 64-bit integers: the hash of any
word or word window is a difference of two prefix sums, so all windows of a text
cost one pass whatever their length. Sequences of 1,024 items and more can be built to
collide, so long words get another hash; windows are shorter than that.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa

BLANK = np.zeros(256, dtype=bool)
BLANK[[0x20, *range(0x09, 0x0E)]] = True
BYTE_CODES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
BASE = 0x9E3779B97F4A7C15
LONG_WORD = 512
BATCH_BYTES = 1 << 18
ROWS = 500


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit hashes over all their bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of BASE and of its inverse, modulo 2**64."""
    out = []
    for base in (BASE, pow(BASE, -1, 2**64)):
        p = np.full(n, base, dtype=np.uint64)
        p[0] = 1
        out.append(np.cumprod(p, dtype=np.uint64))
    return out[0], out[1]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """At least ``n`` powers, shared between batches of similar size."""
    return _powers(1 << max(19, int(n).bit_length()))


def prefix_sums(codes: np.ndarray) -> np.ndarray:
    """Prefix sums of ``codes[i] * BASE**i``, one longer than ``codes``."""
    sums = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(codes * powers(len(codes))[0][: len(codes)], out=sums[1:])
    return sums


def range_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the sequences from ``starts`` to ``ends`` (exclusive), equal for equal sequences."""
    return mix((sums[ends] - sums[starts]) * powers(len(sums))[1][starts])


@dataclass
class Words:
    """The words of some texts; those of text ``i`` are ``first[i]`` to ``first[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray


def split_words(bodies: Sequence[bytes], lower: bool = False) -> Words:
    """Find and hash the words of UTF-8 ``bodies``; ``lower`` maps A-Z to a-z first."""
    data = np.frombuffer(b" " + b" ".join(bodies) + b" ", dtype=np.uint8)
    if lower:
        data = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
    inside = ~BLANK[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, ends = edges[0::2], edges[1::2]
    begins = np.cumsum([1, *(len(b) + 1 for b in bodies)])
    hashes = range_hashes(prefix_sums(BYTE_CODES[data]), starts, ends)
    for i in np.flatnonzero(ends - starts >= LONG_WORD):
        hashes[i] = int.from_bytes(blake2b(data[starts[i]: ends[i]].tobytes(), digest_size=8).digest(), "little")
    return Words(data, starts, ends, np.searchsorted(starts, begins), hashes)


def window_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every window of ``size`` words that lies within one text."""
    n = len(words.hashes)
    ends = np.repeat(words.first[1:], np.diff(words.first))
    at = np.flatnonzero(np.arange(n) + size <= ends)
    return at, range_hashes(prefix_sums(words.hashes), at, at + size)


def few_rows(record_batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut record batches into smaller ones, so that few whole texts are Python objects at a time."""
    for batch in record_batches:
        for at in range(0, batch.num_rows, ROWS):
            yield batch.slice(at, ROWS)


def batches(bodies: Sequence[bytes], limit: int = BATCH_BYTES) -> Iterator[tuple[int, int]]:
    """Cut texts into runs of about ``limit`` bytes, to bound the memory of the arrays above."""
    begin = size = 0
    for i, body in enumerate(bodies):
        if size and size + len(body) > limit:
            yield begin, i
            begin, size = i, 0
        size += len(body) + 1
    if begin < len(bodies):
        yield begin, len(bodies)
