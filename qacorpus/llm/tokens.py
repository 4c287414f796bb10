"""Byte-level BPE over a corpus: every distinct word is encoded once."""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterable
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from qacorpus.llm.chunks import CHUNK_BYTES, chunk_texts, unpack, with_answers
from qacorpus.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
# The split pattern of byte-level BPE vocabularies of this family, with Unicode's white space written out.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^" + SPACE + r"\p{L}\p{N}]+|[" + SPACE
                     + r"]+(?![^" + SPACE + r"])|[" + SPACE + r"]+")
# A space with white space on both sides, or with white space before it at the end of a text.
INNER_SPACE = re.compile("[" + SPACE + "] (?:[" + SPACE + r"]|\Z)")
WORDS_PER_RANGE = 200_000
BYTES_PER_DISTINCT_WORD = 40


def default_tokenizer() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


@lru_cache(maxsize=1)
def _load(path: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    return tokenizer


@lru_cache(maxsize=1)
def pieces(path: str) -> list[bytes]:
    """The bytes of every id.

    Vocabulary files write bytes that are printable in Latin-1 as themselves and the
    others, in order, as the characters from U+0100.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    value = {chr(b): b for b in plain} | {chr(0x100 + k): b for k, b in enumerate(sorted({*range(256)} - {*plain}))}
    tokenizer = _load(path)
    special = {i: t.content.encode() for i, t in tokenizer.get_added_tokens_decoder().items()}
    known = {i: bytes(map(value.__getitem__, t)) for t, i in tokenizer.get_vocab(with_added_tokens=False).items()
             if i not in special} | special
    return [known.get(i, b"") for i in range(max(known) + 1)]


class Splitter:
    """Cuts texts into words that BPE encodes alike on their own and in the text.

    The vocabulary's pattern never joins a space to what comes before it, so most texts
    can be cut at every space, signs staying with their words. Only a space inside a
    run of white space, or before a special token, needs the pattern itself.
    """

    def __init__(self, path: str) -> None:
        special = sorted((t.content for t in _load(path).get_added_tokens_decoder().values()), key=len, reverse=True)
        self.special = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
        self.plain = special

    def __call__(self, text: str) -> list[str]:
        if self.special and any(s in text for s in self.plain):
            return [w for k, part in enumerate(self.special.split(text)) for w in ([part] if k % 2 else WORD.findall(part))]
        if INNER_SPACE.search(text):
            return WORD.findall(text)
        first, *rest = text.split(" ")
        return [first, *[" " + w for w in rest]] if first else [" " + w for w in rest]


class Numbers(dict):
    """Numbers keys in the order in which they are first asked for."""

    def __missing__(self, key: str) -> int:
        self[key] = n = len(self)
        return n


def _by_range(words: Iterable[str], ranges: int) -> list[list[str]]:
    """Distinct words, sorted, by the range that encodes them."""
    out: list[list[str]] = [[] for _ in range(ranges)]
    for w in sorted(words):
        out[crc32(w.encode()) % ranges].append(w)
    return out


def _send(table: pa.Table, path: str, ranges: int) -> pa.Table:
    pack = zstandard.ZstdCompressor(level=3).compress
    split, words = Splitter(path), set()
    for body in unpack(table):
        words.update(split(body.decode()))
    rows = [(r, pack(json.dumps(w, ensure_ascii=False).encode())) for r, w in enumerate(_by_range(words, ranges)) if w]
    return pa.table({"range": pa.array([r for r, _ in rows], pa.int32()),
                     "chunk": pa.array([table["chunk"][0].as_py()] * len(rows), pa.int32()),
                     "words": pa.array([w for _, w in rows], pa.binary())})


def _encode(table: pa.Table, path: str) -> pa.Table:
    """Encode the distinct words of a range once, and answer each chunk in the order of its own words.

    The chunks' lists are read twice, so that only one of them is in memory at a time.
    """
    read, pack = zstandard.ZstdDecompressor().decompress, zstandard.ZstdCompressor(level=3).compress
    sent = lambda: (json.loads(read(w.as_py())) for w in table["words"])
    known: dict[str, bytes] = {}
    for own in sent():
        known.update(dict.fromkeys(own, b""))
    words = list(known)
    for k in range(0, len(words), 10_000):
        some = words[k: k + 10_000]
        for w, e in zip(some, _load(path).encode_batch(some, add_special_tokens=False), strict=True):
            known[w] = np.array(e.ids, np.uint32).tobytes()
    answers = []
    for own in sent():
        ids = [known[w] for w in own]
        sizes = np.fromiter(map(len, ids), np.uint32, len(ids)) // 4
        answers.append(pack(sizes.astype(np.uint32).tobytes() + b"".join(ids)))
    return pa.table({"chunk": table["chunk"], "range": table["range"], "ids": pa.array(answers, pa.binary())})


def _join_ids(table: pa.Table, answers: pa.Table, path: str, ranges: int, decode: bool) -> pa.Table:
    """Put the ids of every word in its place, and decode them again through the pieces of the vocabulary."""
    read, split, number = zstandard.ZstdDecompressor().decompress, Splitter(path), Numbers()
    texts = [array("I", map(number.__getitem__, split(read(body.as_py()).decode()))) for body in table["body"]]
    answer = dict(zip(answers["range"].to_pylist(), answers["ids"].to_pylist(), strict=True))
    piece, ids_of, text_of = pieces(path) if decode else [], [b""] * len(number), [b""] * len(number)
    for r, words in enumerate(_by_range(number, ranges)):
        if words:
            data = np.frombuffer(read(answer[r]), np.uint32)
            ids, at = data[len(words):], 0
            known = list(map(piece.__getitem__, ids.tolist())) if decode else []
            for w, n in zip(words, data[: len(words)].tolist(), strict=True):
                k = number[w]
                ids_of[k], text_of[k] = ids[at: at + n].tobytes(), b"".join(known[at: at + n])
                at += n
    out = {"doc_id": table["doc_id"], "ids": pa.array((b"".join(map(ids_of.__getitem__, t)) for t in texts), pa.binary())}
    if decode:
        out["decoded"] = pa.array((b"".join(map(text_of.__getitem__, t)).decode(errors="replace") for t in texts), pa.string())
    return pa.table(out)


def encode_corpus(docs: DataFrame, tokenizer_file: str | None = None, chunk_bytes: int = CHUNK_BYTES,
                  decode: bool = True) -> DataFrame:
    """Encode whole texts with a byte-level BPE vocabulary and, with ``decode``, decode the ids again.

    Takes doc_id and text; other columns are ignored. Chunks of documents send their
    distinct words to a table that encodes each word once, and put the returned ids in
    the place of the words. Returns per input row doc_id, ids (little-endian unsigned
    32-bit integers) and decoded (the text of the ids). Special tokens in a text become
    their ids; none are added. Null and empty texts have no ids, and an empty table gives
    an empty one. A long text is encoded in one task. ``tokenizer_file`` must exist on
    every executor; by default it is found through TOKENIZER_DIR.
    """
    path = tokenizer_file or default_tokenizer()
    chunks = chunk_texts(docs, chunk_bytes)
    ranges = max(1, round(chunks.text_bytes / BYTES_PER_DISTINCT_WORD / WORDS_PER_RANGE))
    sent = chunks.texts.groupBy("chunk").applyInArrow(
        lambda t: _send(t, path, ranges), "range int, chunk int, words binary")
    answers = sent.groupBy("range").applyInArrow(lambda t: _encode(t, path), "chunk int, range int, ids binary")
    return with_answers(chunks.texts, answers, lambda t, a: _join_ids(t, a, path, ranges, decode),
                        "doc_id long, ids binary" + (", decoded string" if decode else ""))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of all ``documents``, with digests of their ids and of the text decoded from them."""
    return encode_corpus(read_table(spark, root, "documents")).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
