"""Group documents whose sets of word shingles are alike, exactly.

The universe of shingles is cut into segments by hash. Two sets that are similar enough
differ in fewer shingles than there are segments, so some of their segments are equal.
How many segments depends on the size of the sets, hence on the size band. A document
may skip as many segments as the arithmetic leaves spare, and skips the ones that most
documents share, which would cost the most comparisons. A small set can have too few
segments with any shingle in them; it also uses half as many larger segments with all
their one-deletion neighbours, which meet when they differ by one shingle.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qacorpus.llm.chunks import (CHUNK_BYTES, KEY_ROWS, chunk_texts, joined, key_rows, n_ranges, shared_keys, unpack,
                                 with_answers)
from qacorpus.operators.components import connected_components
from qacorpus.llm.words import batches, mix, prefix_sums, range_hashes, split_words, window_hashes
from qacorpus.session import scratch_path
from qacorpus.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY = 80
BYTES_PER_KEY = 12
TASK_BYTES = 32 << 20
PIVOTS = 8


class Bands:
    """Size bands for a similarity in percent: a set is similar only to sets of its own band and the next ones to it."""

    def __init__(self, percent: int) -> None:
        if not 50 <= percent <= 100:
            raise ValueError("the similarity must lie between 50 and 100 percent")
        self.percent = percent
        self.tops = [1]

    def of(self, size: int) -> int:
        """The band of sets with ``size`` shingles."""
        while self.tops[-1] < size:
            self.tops.append(max(self.tops[-1] + 1, self.tops[-1] * 100 // self.percent))
        return bisect_left(self.tops, size)

    def differences(self, band: int) -> int:
        """The most shingles in which two similar sets can differ, the smaller one being in ``band``."""
        top = self.tops[band]
        return (top + top * 100 // self.percent) * (100 - self.percent) // (100 + self.percent)


def shingle_sets(bodies: list[bytes], size: int) -> Iterator[np.ndarray]:
    """Per text, the sorted hashes of its distinct shingles; a text of fewer words is one shingle."""
    for a, b in batches(bodies):
        words = split_words(bodies[a:b], lower=True)
        at, hashes = window_hashes(words, size)
        first = np.searchsorted(at, words.first)
        sums = prefix_sums(words.hashes)
        for x, y, lo, hi in zip(first[:-1], first[1:], words.first[:-1], words.first[1:], strict=True):
            yield np.unique(hashes[x:y]) if y > x or hi == lo else range_hashes(sums, np.array([lo]), np.array([hi]))


def _segments(shingles: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut a sorted set into as many segments as there are ``codes``: each shingle's segment, and all weights and sums."""
    of = (((shingles >> np.uint64(32)) * np.uint64(len(codes))) >> np.uint64(32)).astype(np.int64)
    weights = mix(shingles + codes[0])
    sums = np.zeros(len(codes), np.uint64)
    first = np.flatnonzero(np.diff(of, prepend=-1))
    sums[of[first]] = np.add.reduceat(weights, first)
    return of, weights, sums


@lru_cache(maxsize=1024)
def _codes(n: int, salt: int) -> np.ndarray:
    """A random number for each of ``n`` segments of one way to cut the universe."""
    return mix(np.arange(n, dtype=np.uint64) + np.uint64(salt << 32))


def segment_keys(shingles: np.ndarray, bands: Bands) -> list[tuple[np.ndarray, int]]:
    """Keys of a set, one list per band of the smaller set it can meet, and how many of them a similar set must share."""
    out = []
    band = bands.of(len(shingles))
    for k in (band, band - 1) if band else (band,):
        most = bands.differences(k)
        codes = _codes(most + 1 + (most + 5) // 6, 2 * k + 1)
        of, _, sums = _segments(shingles, codes)
        held = np.unique(of)
        keys = mix(sums[held] + codes[held])
        shared = len(keys) - most
        if shared < 1:
            codes = _codes((most + 2) // 2, 2 * k + 2)
            of, weights, sums = _segments(shingles, codes)
            keys = np.concatenate((keys, mix(sums + codes), mix(sums[of] - weights + codes[of])))
        out.append((np.unique(keys), shared))
    return out


def _distinct_sets(table: pa.Table, size: int) -> tuple[list[int], list[int], dict[int, np.ndarray]]:
    """Per document the digest and size of its set, and the distinct sets by digest."""
    digests, sizes, sets = [], [], {}
    for s in shingle_sets(unpack(table), size):
        digest = int.from_bytes(blake2b(s.tobytes(), digest_size=8).digest(), "little", signed=True)
        digests.append(digest)
        sizes.append(len(s))
        if len(s):
            sets.setdefault(digest, s)
    return digests, sizes, sets


def _send_keys(table: pa.Table, size: int, percent: int, ranges: int) -> pa.Table:
    bands = Bands(percent)
    keys = [k for s in _distinct_sets(table, size)[2].values() for k, _ in segment_keys(s, bands)]
    return key_rows(table["chunk"][0].as_py(), np.concatenate(keys) if keys else np.empty(0, np.uint64), ranges)


def _choose_keys(table: pa.Table, answers: pa.Table, size: int, percent: int) -> pa.Table:
    """Give each document its set's digest and size and, once per chunk, the set and the keys under which to compare it."""
    bands = Bands(percent)
    digests, sizes, sets = _distinct_sets(table, size)
    own = {d: segment_keys(s, bands) for d, s in sets.items()}
    keys = np.concatenate([k for lists in own.values() for k, _ in lists] or [np.empty(0, np.uint64)])
    here, n_here = np.unique(keys, return_counts=True)
    # Sharing documents: those of other chunks make a key common, those of this one at least shared.
    order = np.argsort(joined(answers["keys"], np.uint64))
    there = joined(answers["keys"], np.uint64)[order]
    chunks = np.ones(len(here), np.int64)
    chunks[np.searchsorted(here, there)] = joined(answers["chunks"], np.uint32)[order]
    is_shared = (chunks > 1) | (n_here > 1)
    rows, sent = [], set()
    for doc_id, digest, n in zip(table["doc_id"].to_pylist(), digests, sizes, strict=True):
        chosen: list[int] = []
        if n and digest not in sent:
            sent.add(digest)
            for k, shared in own[digest]:
                at = np.searchsorted(here, k)
                if is_shared[at].sum() >= shared:
                    rare = at[np.lexsort((k, chunks[at]))][: len(k) - max(0, shared - 1)]
                    chosen += here[rare[is_shared[rare]]].view(np.int64).tolist()
        rows.append((doc_id, n, digest, chosen, sets[digest].tobytes() if chosen else None))
    return pa.table({name: pa.array([r[i] for r in rows], kind) for i, (name, kind) in enumerate((
        ("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("digest", pa.int64()), ("keys", pa.list_(pa.int64())),
        ("shingles", pa.binary())))})


def link_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Number of the linked group of each set, found by walking from set to set.

    A set is compared, through an inverted index of shingles, only with sets that no
    group has reached yet, so a tight group costs one comparison a member.
    """
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    group = np.full(len(sets), -1)
    shingles, owners, indexed = np.empty(0, np.uint64), np.empty(0, np.int64), 0
    left = len(sets)
    for seed in range(len(sets)):
        if group[seed] >= 0:
            continue
        group[seed], queue = seed, [seed]
        left -= 1
        while queue and left:
            if indexed == 0 or left < indexed // 2:
                rest = np.flatnonzero(group < 0)
                shingles, owners = np.concatenate([sets[i] for i in rest]), np.repeat(rest, sizes[rest])
                order = np.argsort(shingles, kind="stable")
                shingles, owners, indexed = shingles[order], owners[order], left
            own = sets[queue.pop()]
            lo, hi = (np.searchsorted(shingles, own, side=s) for s in ("left", "right"))
            n = hi - lo
            met = owners[np.arange(n.sum()) + np.repeat(lo - (np.cumsum(n) - n), n)]
            met, common = np.unique(met[group[met] < 0], return_counts=True)
            linked = met[100 * common >= percent * (len(own) + sizes[met] - common)]
            group[linked] = seed
            left -= len(linked)
            queue += linked.tolist()
    return group


def _link(table: pa.Table, percent: int) -> pa.Table:
    digests = np.array(table["digest"])
    group = link_sets([np.frombuffer(s, np.uint64) for s in table["shingles"].to_pylist()], percent)
    return pa.table({"digest": pa.array(digests), "class": pa.array(digests[group])})


def _candidates(keyed: DataFrame) -> DataFrame:
    """Join the sets that share keys: digest and component, for every set that shares one."""
    first = keyed.groupBy("key").agg(F.min("digest").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    edges = keyed.join(first, "key").select(F.col("digest").alias("a"), F.col("first").alias("b"))
    return connected_components(edges).select(F.col("node").alias("digest"), "component")


def deal_with_pivots(members: DataFrame, keyed: DataFrame, task_bytes: int) -> DataFrame:
    """Deal the sets of each component into blocks of about ``task_bytes`` or less, near copies mostly together.

    Takes digest, component and bytes, and digest and key. Sets go by the smallest hash
    of their keys. A few sets, the pivots, go to all blocks of their component, and one
    of each lot that fills several blocks to all of those, so that what is found in
    different blocks is connected. Returns digest, component and block.
    """
    blocks = F.ceil(2 * F.sum("bytes") / task_bytes)
    members = members.join(keyed.groupBy("digest").agg(F.min(F.xxhash64("key")).alias("lot")), "digest")
    lots = members.groupBy("component", "lot").agg(
        blocks.alias("parts"), F.max(F.struct("bytes", "digest"))["digest"].alias("pivot"), F.sum("bytes").alias("lot_bytes"))
    lots = lots.join(members.groupBy("component").agg(blocks.alias("blocks")), "component").withColumn(
        "start", F.pmod("lot", "blocks"))
    own = members.join(lots, ["component", "lot"]).select(
        "digest", "component", F.pmod(F.col("start") + F.pmod(F.xxhash64("digest"), "parts"), "blocks").alias("block"))
    of_all = lots.groupBy("component", "blocks", F.pmod("lot", F.lit(PIVOTS))).agg(
        F.max(F.struct("lot_bytes", "pivot"))["pivot"].alias("pivot")).select(
        "pivot", "component", "blocks", F.lit(0).alias("start"), F.col("blocks").alias("parts"))
    pivots = lots.where("parts > 1").select("pivot", "component", "blocks", "start", "parts").union(of_all).select(
        "pivot", "component", "blocks", "start", F.explode(F.expr("sequence(0, parts - 1)")).alias("part"))
    return own.union(pivots.select("pivot", "component", F.pmod(F.col("start") + F.col("part"), "blocks"))).distinct()


def deal_in_pairs(members: DataFrame, task_bytes: int) -> DataFrame:
    """Deal sets so that any two of one component but of different classes meet in a block of about ``task_bytes``.

    Takes digest, component, class and bytes. Sets of a component's largest class need
    not meet each other, so they are read once for each part of the others. Returns
    digest, component and block; a set can be in several blocks.
    """
    classes = members.groupBy("component", "class").agg(F.sum("bytes").alias("bytes"))
    parts = classes.groupBy("component").agg(
        F.max(F.struct("bytes", "class"))["class"].alias("largest"), F.ceil(2 * F.max("bytes") / task_bytes).alias("large"),
        F.ceil(2 * (F.sum("bytes") - F.max("bytes")) / task_bytes).alias("others"))
    draw = F.xxhash64("digest")
    part = F.when(F.col("class") == F.col("largest"), F.col("others") + F.pmod(draw, "large")).otherwise(F.pmod(draw, "others"))
    pairs = members.join(parts, "component").select(
        "digest", "component", "others", (F.col("others") + F.col("large")).alias("all"), part.alias("part"),
        F.explode(F.expr("sequence(0, others + large - 1)")).alias("other"))
    low, high = F.least("part", "other"), F.greatest("part", "other")
    return pairs.where((low < high) & (low < F.col("others"))).select("digest", "component", (low * F.col("all") + high).alias("block"))


def _link_blocks(dealt: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    return dealt.join(sets, "digest").groupBy("component", "block").applyInArrow(
        lambda t: _link(t, percent), "digest long, class long")


def _link_large(members: DataFrame, keyed: DataFrame, sets: DataFrame, percent: int, task_bytes: int) -> DataFrame:
    """Link the sets of components that are too large for one task: digest and class.

    Blocks with common pivots connect most near copies. Similar sets that are still apart
    share a key whose sets are of several classes; only sets with such a key meet again.
    """
    def joined_classes(links: DataFrame) -> DataFrame:
        found = connected_components(links.select(F.col("digest").alias("a"), F.col("class").alias("b")))
        return found.select(F.col("node").alias("digest"), F.col("component").alias("class"))

    keyed = keyed.join(members, "digest", "left_semi")
    links = _link_blocks(deal_with_pivots(members, keyed, task_bytes), sets, percent).distinct().checkpoint()
    classes = joined_classes(links)
    apart = keyed.join(classes, "digest").groupBy("key").agg(
        F.min("class").alias("low"), F.max("class").alias("high")).where("low < high")
    rest = _candidates(keyed.join(apart, "key", "left_semi")).join(classes, "digest").join(
        members.select("digest", "bytes"), "digest")
    return joined_classes(links.union(_link_blocks(deal_in_pairs(rest, task_bytes), sets, percent)))


def group_similar_documents(docs: DataFrame, percent: int = SIMILARITY, shingle_words: int = SHINGLE_WORDS,
                            chunk_bytes: int = CHUNK_BYTES, task_bytes: int = TASK_BYTES) -> DataFrame:
    """Connect all documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Takes doc_id and text; other columns are ignored. A-Z count as a-z. Returns one row
    per input row: doc_id, n_shingles (size of the set) and component_id, the smallest
    doc_id that can be reached over similar documents, itself included. A text with
    fewer than ``shingle_words`` words is one shingle; a null, empty or blank text has
    none and stands alone. Equal sets are compared once, however many documents have
    them, and a task compares about ``task_bytes`` of sets, however many are alike.
    Intermediate sets are kept below the session's checkpoint folder.
    """
    spark = docs.sparkSession
    chunks = chunk_texts(docs, chunk_bytes)
    ranges = n_ranges(chunks.text_bytes / BYTES_PER_KEY)
    sent = chunks.texts.groupBy("chunk").applyInArrow(lambda t: _send_keys(t, shingle_words, percent, ranges), KEY_ROWS)
    path = scratch_path(spark, "similar-documents")
    with_answers(chunks.texts, shared_keys(sent), lambda t, a: _choose_keys(t, a, shingle_words, percent),
                 "doc_id long, n_shingles long, digest long, keys array<long>, shingles binary").write.parquet(path)
    found = spark.read.parquet(path)

    keyed = found.select("digest", F.explode("keys").alias("key")).distinct()
    sets = found.where("shingles is not null").groupBy("digest").agg(F.first("shingles").alias("shingles"))
    sizes = found.where("shingles is not null").select("digest", (8 * F.col("n_shingles")).alias("bytes")).distinct()
    candidates = _candidates(keyed).join(sizes, "digest")
    large = candidates.groupBy("component").agg(F.sum("bytes").alias("bytes")).where(F.col("bytes") > task_bytes).checkpoint()
    small = candidates.join(large, "component", "left_anti").select("digest", "component", F.lit(0).alias("block"))
    classes = _link_blocks(small, sets, percent)
    if not large.isEmpty():
        classes = classes.union(
            _link_large(candidates.join(large, "component", "left_semi"), keyed, sets, percent, task_bytes))

    members = found.select("doc_id", "n_shingles", "digest").join(classes, "digest", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("class", "digest")).alias("class"))
    heads = members.where("class is not null").groupBy("class").agg(F.min("doc_id").alias("component_id"))
    return members.join(heads, "class", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def similar_document_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies that every row of ``documents`` belongs to."""
    return group_similar_documents(read_table(spark, root, "documents"))
