"""Cut long strings that a corpus holds more than once, with a suffix array spread over the cluster.

Sorting every suffix of a large corpus costs far more than it tells, so the suffix
array is sparse: it holds only suffixes that begin at anchors. An anchor is the
position whose next bytes (its gram) have the smallest hash within a window, so two
equal strings of the minimum length have an anchor at the same place. Most anchors are
unique or lie deep inside copies, and counting settles those. The rest, near the ends
of copies, are sorted by what follows them; the intervals of common prefixes and what
comes before the anchors give every repeat and all its occurrences. A gram with very
many surroundings, at the ends of a passage that much of the corpus shares, would be too
much for one task: there every string of the minimum length around it is counted by hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qacorpus.llm.chunks import (CHUNK_BYTES, chunk_texts, count_shared, joined, key_rows, n_ranges, range_slices, unpack,
                                 with_answers)
from qacorpus.llm.words import BYTE_CODES, batches, mix, prefix_sums, range_hashes
from qacorpus.sources.tables import read_table

MIN_BYTES = 400
ANCHORS_PER_RANGE = 100_000
MAX_CONTEXTS = 100
# Verdicts on anchors: the first two can be combined. A frequent gram replaces both, and is sent in place of its anchors.
COPIED, VARIED, FREQUENT = 1, 2, 4
ANSWER = "chunk int, keys binary, before binary, after binary"


@dataclass(frozen=True)
class Shape:
    """Lengths that follow from the shortest repeat: of the window of anchors, and of a gram."""

    least: int

    @property
    def window(self) -> int:
        return max(1, self.least // 3)

    @property
    def gram(self) -> int:
        return self.least - self.window + 1

    @property
    def reach(self) -> int:
        """How far a shortest repeat that holds a gram can extend beyond it."""
        return self.window - 1


@dataclass
class Anchors:
    """Anchors of some texts: position, hash of the gram, hash of all a repeat around it can hold, and the text's bounds."""

    at: np.ndarray
    grams: np.ndarray
    around: np.ndarray
    first: np.ndarray
    last: np.ndarray


def _slide(values: np.ndarray, size: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over every run of ``size`` values."""
    step = 1
    while 2 * step <= size:
        values = pick(values[:-step], values[step:])
        step *= 2
    rest = size - step
    return pick(values[: len(values) - rest], values[rest:]) if rest else values


def find_anchors(data: np.ndarray, begins: np.ndarray, shape: Shape) -> Anchors:
    """Anchors of the texts that lie end to end in ``data``, text i from ``begins[i]`` to ``begins[i + 1]``."""
    n = len(data)
    if n < shape.least:
        return Anchors(*(np.empty(0, t) for t in (np.int64, np.uint64, np.uint64, np.int64, np.int64)))
    sums = prefix_sums(BYTE_CODES[data])
    start = np.arange(n - shape.gram + 1)
    grams = range_hashes(sums, start, start + shape.gram) | np.uint64(1)
    least = _slide(grams, shape.window, np.minimum)
    # Strings that run from one text into the next have no anchor.
    for b in begins[1:-1].tolist():
        least[max(0, b - shape.least + 1): b] = 0
    most = _slide(np.concatenate((np.zeros(shape.reach, np.uint64), least, np.zeros(shape.reach, np.uint64))),
                  shape.window, np.maximum)
    at = np.flatnonzero(most == grams)
    text = np.searchsorted(begins, at, side="right") - 1
    first, last = begins[text], begins[text + 1]
    lo, hi = np.maximum(first, at - shape.reach), np.minimum(last, at + shape.gram + shape.reach)
    # The hashes of anchors are small ones; mixed again, they fill all ranges alike.
    return Anchors(at, mix(grams[at]), range_hashes(sums, lo, hi) ^ (at - lo).astype(np.uint64), first, last)


def _parts(bodies: list[bytes], shape: Shape) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, Anchors]]:
    for a, b in batches(bodies):
        data = np.frombuffer(b"".join(bodies[a:b]), np.uint8)
        begins = np.cumsum([0, *map(len, bodies[a:b])])
        yield a, b, data, begins, find_anchors(data, begins, shape)


def _send_anchors(table: pa.Table, shape: Shape, ranges: int, max_contexts: int) -> pa.Table:
    """A chunk's distinct anchors by range of grams, marked where the chunk has them more than once.

    Of a gram with more than ``max_contexts`` anchors only one goes, marked as frequent.
    """
    found = [p[-1] for p in _parts(unpack(table), shape)]
    grams, around = (np.concatenate([getattr(x, k) for x in found]) if found else np.empty(0, np.uint64)
                     for k in ("grams", "around"))
    order = np.lexsort((around, grams))
    grams, around = grams[order], around[order]
    new = np.flatnonzero(np.concatenate(([True], (grams[1:] != grams[:-1]) | (around[1:] != around[:-1])))[: len(grams)])
    many = (np.diff(np.append(new, len(grams))) > 1).astype(np.uint8)
    grams, around = grams[new], around[new]
    _, first, gram, n = np.unique(grams, return_index=True, return_inverse=True, return_counts=True)
    many[n[gram] > max_contexts] = FREQUENT
    sent = np.flatnonzero((many < FREQUENT) | (first[gram] == np.arange(len(grams))))
    grams, around, many = grams[sent], around[sent], many[sent]
    rows = [(r, grams[s].tobytes(), around[s].tobytes(), many[s].tobytes()) for r, s in range_slices(grams, ranges)]
    return pa.table({"range": pa.array([r[0] for r in rows], pa.int32()),
                     "chunk": pa.array([table["chunk"][0].as_py()] * len(rows), pa.int32()),
                     **{k: pa.array([r[i] for r in rows], pa.binary()) for i, k in enumerate(("grams", "around", "many"), 1)}})


def _judge_anchors(table: pa.Table, max_contexts: int) -> pa.Table:
    """Tell each chunk which anchors lie inside copies, and which it must describe because only part may be copied."""
    grams, around, many = (joined(table[k], t) for k, t in (("grams", np.uint64), ("around", np.uint64), ("many", np.uint8)))
    sizes = [len(m) for m in table["many"].to_pylist()]
    sender = np.repeat(np.arange(len(sizes)), sizes)
    order = np.lexsort((sender, around, grams))
    g, f = grams[order], around[order]
    new_gram = np.concatenate(([True], g[1:] != g[:-1]))
    new = new_gram | np.concatenate(([True], f[1:] != f[:-1]))
    group, gram = np.cumsum(new) - 1, np.cumsum(new_gram) - 1
    copied = (np.bincount(group) + np.bincount(group, many[order]) > 1)[group]
    contexts = np.bincount(gram[new])
    frequent = ((contexts > max_contexts) | (np.bincount(gram, many[order] == FREQUENT) > 0))[gram]
    verdict = np.zeros(len(g), np.uint8)
    verdict[order] = np.where(frequent, FREQUENT, COPIED * copied + VARIED * ((contexts > 1)[gram] & new))
    named = np.where(verdict == FREQUENT, grams, around)
    out, at = [], 0
    for chunk, size in zip(table["chunk"].to_pylist(), sizes, strict=True):
        own, keys = verdict[at: at + size], named[at: at + size]
        at += size
        if own.any():
            out.append((chunk, keys[own > 0].tobytes(), own[own > 0].tobytes()))
    return pa.table({"chunk": pa.array([o[0] for o in out], pa.int32()), "keys": pa.array([o[1] for o in out], pa.binary()),
                     "verdicts": pa.array([o[2] for o in out], pa.binary())})


def _describe(table: pa.Table, answers: pa.Table, shape: Shape, ranges: int) -> pa.Table:
    """What comes before and after the gram of each anchor that the chunk was asked for.

    Around frequent grams it is the hashes of all strings of the minimum length, as rows
    without a key, and once more those that the chunk has at several places.
    """
    keys, verdicts = joined(answers["keys"], np.uint64), joined(answers["verdicts"], np.uint8)
    asked = np.sort(keys[(verdicts & VARIED) > 0])
    alone = np.sort(keys[verdicts == VARIED])
    frequent = np.unique(keys[verdicts == FREQUENT])
    rows: dict[int, tuple] = {}
    strings = [np.empty(0, np.uint64)]
    for _, _, data, _, x in _parts(unpack(table), shape) if len(asked) or len(frequent) else ():
        strings.append(_strings_around(data, x, np.flatnonzero(np.isin(x.grams, frequent)), shape))
        for k in np.flatnonzero(np.isin(x.around, asked)).tolist():
            at, key = int(x.at[k]), int(x.around[k])
            if key not in rows:
                end = at + shape.gram
                rows[key] = (int(x.grams[k]), data[max(int(x.first[k]), at - shape.reach): at].tobytes(),
                             data[end: min(int(x.last[k]), end + shape.reach)].tobytes())
    chunk = answers["chunk"][0].as_py() if answers.num_rows else 0
    own = list(rows)
    wanted = np.isin(np.array(own, np.uint64), alone)
    hashes, n = np.unique(np.concatenate(strings), return_counts=True)
    counted = pa.concat_tables([key_rows(chunk, hashes, ranges), key_rows(chunk, hashes[n > 1], ranges)])
    contexts = pa.table({
        "range": pa.array([(rows[k][0] >> 32) * ranges >> 32 for k in own], pa.int32()),
        "chunk": pa.array([chunk] * len(own), pa.int32()), "key": pa.array([_signed(k) for k in own], pa.int64()),
        "gram": pa.array([_signed(rows[k][0]) for k in own], pa.int64()), "is_open": pa.array(wanted, pa.bool_()),
        "before": pa.array([rows[k][1] for k in own], pa.binary()), "after": pa.array([rows[k][2] for k in own], pa.binary())})
    none = {k: pa.nulls(counted.num_rows, contexts.schema.field(k).type) for k in ("key", "gram", "is_open", "after")}
    counted = pa.table({"range": counted["range"], "chunk": counted["chunk"], "before": counted["keys"], **none})
    return pa.concat_tables([contexts, counted.select(contexts.column_names)])


def _strings_around(data: np.ndarray, x: Anchors, which: np.ndarray, shape: Shape) -> np.ndarray:
    """Hashes of the strings of the minimum length that hold the gram of one of the anchors ``which``, one per place."""
    if not len(which):
        return np.empty(0, np.uint64)
    first = np.maximum(x.first[which], x.at[which] - shape.reach)
    end = np.minimum(x.last[which] - shape.least, x.at[which]) + 1
    begun = np.zeros(len(data) + 1, np.int64)
    np.add.at(begun, first[end > first], 1)
    np.add.at(begun, end[end > first], -1)
    at = np.flatnonzero(np.cumsum(begun) > 0)
    return range_hashes(prefix_sums(BYTE_CODES[data]), at, at + shape.least)


def _places_of(strings: np.ndarray, data: np.ndarray, begins: np.ndarray, shape: Shape) -> np.ndarray:
    """Where the strings of the minimum length with the sorted hashes ``strings`` begin, within one text each."""
    if not len(strings) or len(data) < shape.least:
        return np.empty(0, np.int64)
    at = np.arange(len(data) - shape.least + 1)
    hashes = range_hashes(prefix_sums(BYTE_CODES[data]), at, at + shape.least)
    at = np.flatnonzero(strings[np.minimum(np.searchsorted(strings, hashes), len(strings) - 1)] == hashes)
    return at[at + shape.least <= begins[np.searchsorted(begins, at, side="right")]]


def _signed(x: int) -> int:
    return x - 2**64 if x >= 2**63 else x


def _matrix(texts: list[bytes], width: int) -> np.ndarray:
    """Texts as rows of ``width`` codes. Where a text has ended its codes are its own, so that they equal no other's."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    rows = np.frombuffer(b"".join(t.ljust(width, b"\0") for t in texts), np.uint8).reshape(len(texts), width).astype(np.int32)
    return np.where(np.arange(width) < sizes[:, None], rows, -1 - np.arange(len(texts), dtype=np.int32)[:, None])


def _common(rows: np.ndarray) -> np.ndarray:
    """Length of the common prefix of each row with the next."""
    differ = rows[1:] != rows[:-1]
    return np.where(differ.any(axis=1), differ.argmax(axis=1), rows.shape[1])


def prefix_intervals(common: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """The common-prefix interval tree of a sorted list of suffixes, from one scan with a stack.

    ``common[i]`` is the length of the prefix that suffixes i and i + 1 share, negative
    if they are unrelated. Yields (length, first, last) for each interval of suffixes
    that share that many bytes and no neighbour does, inner intervals first.
    """
    stack: list[tuple[int, int]] = []
    for i, length in enumerate([*common.tolist(), -1]):
        first = i
        while stack and stack[-1][0] > length:
            depth, first = stack.pop()
            yield depth, first, i
        if length >= 0 and (not stack or stack[-1][0] < length):
            stack.append((length, first))


def repeats_around_anchors(grams: np.ndarray, before: list[bytes], after: list[bytes],
                           shape: Shape) -> list[tuple[int, int, int]]:
    """All repeats of the minimum length or more around anchors, as (anchor, bytes before it, bytes after its gram).

    Within each interval of suffixes with a common prefix, anchors are compared by what
    comes before them. Where that is diverse, the interval splits into repeats that
    reach further back; each anchor gets the longest one it takes part in.
    """
    width = max(1, shape.reach)
    order = sorted(range(len(grams)), key=lambda i: (grams[i], after[i]))
    grams = grams[order]
    after_rows = _matrix([after[i] for i in order], width)
    backward = [before[i][::-1] for i in order]
    before_rows = _matrix(backward, width)
    rank = np.empty(len(order), np.int64)
    rank[sorted(range(len(order)), key=backward.__getitem__)] = np.arange(len(order))
    common = np.where(grams[1:] == grams[:-1], np.minimum(_common(after_rows), shape.reach), -1)
    found = []
    for length, first, last in prefix_intervals(common):
        members = first + np.argsort(rank[first: last + 1])
        back = np.minimum(_common(before_rows[members]), shape.reach)
        best = np.maximum(np.append(back, 0), np.insert(back, 0, 0))
        for m in np.flatnonzero(best + length >= shape.reach).tolist():
            found.append((order[members[m]], int(best[m]), length))
    return found


def _search_range(table: pa.Table, shape: Shape) -> pa.Table:
    """Answer each chunk how far the anchors that it described lie in repeats, and which strings around frequent grams do."""
    is_string = pc.is_null(table["key"])
    strings = table.filter(is_string)
    shared = count_shared(pa.table({"chunk": strings["chunk"], "keys": strings["before"]}))
    none = pa.nulls(shared.num_rows, pa.binary())
    found = pa.table({"chunk": shared["chunk"], "keys": shared["keys"], "before": none, "after": none})
    table = table.filter(pc.invert(is_string))
    return pa.concat_tables([found, _search_contexts(table, shape)]) if table.num_rows else found


def _search_contexts(table: pa.Table, shape: Shape) -> pa.Table:
    is_open, chunk = np.array(table["is_open"]), np.array(table["chunk"])
    key = np.array(table["key"]).view(np.uint64)
    answers: dict[int, set[tuple[int, int, int]]] = {}
    for i, back, ahead in repeats_around_anchors(np.array(table["gram"]), table["before"].to_pylist(),
                                                 table["after"].to_pylist(), shape):
        if is_open[i]:
            answers.setdefault(int(chunk[i]), set()).add((int(key[i]), back, ahead))
    rows = [(c, np.array([k for k, _, _ in a], np.uint64), np.array([(b, e) for _, b, e in a], np.int32))
            for c, a in ((c, sorted(a)) for c, a in answers.items())]
    return pa.table({"chunk": pa.array([c for c, _, _ in rows], pa.int32()),
                     "keys": pa.array([k.tobytes() for _, k, _ in rows], pa.binary()),
                     "before": pa.array([x[:, 0].tobytes() for _, _, x in rows], pa.binary()),
                     "after": pa.array([x[:, 1].tobytes() for _, _, x in rows], pa.binary())})


def _whole(rows: Iterator[pa.RecordBatch], shape: Shape) -> Iterator[pa.RecordBatch]:
    """Anchors inside copies, as answers that reach as far as a repeat can."""
    for b in rows:
        out = []
        for keys, verdicts in zip(b["keys"].to_pylist(), b["verdicts"].to_pylist(), strict=True):
            keys = np.frombuffer(keys, np.uint64)[(np.frombuffer(verdicts, np.uint8) & COPIED) > 0]
            out.append((keys.tobytes(), np.full(len(keys), shape.reach, np.int32).tobytes()))
        k, r = (pa.array([o[i] for o in out], pa.binary()) for i in (0, 1))
        yield pa.RecordBatch.from_arrays([b["chunk"], k, r, r], names=["chunk", "keys", "before", "after"])


def _cut(table: pa.Table, answers: pa.Table, shape: Shape) -> pa.Table:
    is_string = pc.is_null(answers["before"])
    strings = np.unique(joined(answers.filter(is_string)["keys"], np.uint64))
    answers = answers.filter(pc.invert(is_string))
    keys, before, after = (joined(answers[k], t) for k, t in (("keys", np.uint64), ("before", np.int32), ("after", np.int32)))
    order = np.argsort(keys, kind="stable")
    keys, before, after = keys[order], before[order], after[order]
    n_removed, n_spans, kept = [], [], []
    for _, _, data, begins, x in _parts(unpack(table), shape):
        left, right = (np.searchsorted(keys, x.around, side=s) for s in ("left", "right"))
        n = right - left
        anchor = np.repeat(np.arange(len(n)), n)
        answer = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(left, n)
        cover = np.zeros(len(data) + 1, np.int64)
        np.add.at(cover, np.maximum(x.first[anchor], x.at[anchor] - before[answer]), 1)
        np.add.at(cover, np.minimum(x.last[anchor], x.at[anchor] + shape.gram + after[answer]), -1)
        places = _places_of(strings, data, begins, shape)
        cover[places] += 1
        cover[places + shape.least] -= 1
        gone = np.cumsum(cover[:-1]) > 0
        opens = gone & ~np.concatenate(([False], gone[:-1]))
        inner = begins[:-1][begins[:-1] < len(data)]
        opens[inner] = gone[inner]
        total, spans = (np.concatenate(([0], np.cumsum(v))) for v in (gone, opens))
        n_removed += np.diff(total[begins]).tolist()
        n_spans += np.diff(spans[begins]).tolist()
        rest, at = data[~gone].tobytes(), (begins - total[begins]).tolist()
        kept += [rest[a:b] for a, b in zip(at[:-1], at[1:], strict=True)]
    return pa.table({"doc_id": table["doc_id"],
                     "n_bytes": pa.array([k + r for k, r in zip(map(len, kept), n_removed, strict=True)], pa.int64()),
                     "n_removed": pa.array(n_removed, pa.int64()), "n_spans": pa.array(n_spans, pa.int64()),
                     "kept": pa.array(kept, pa.binary())})


def cut_repeated_strings(docs: DataFrame, min_bytes: int = MIN_BYTES, chunk_bytes: int = CHUNK_BYTES,
                         max_contexts: int = MAX_CONTEXTS) -> DataFrame:
    """Remove every byte covered by a string of ``min_bytes`` that starts anywhere else too.

    Takes doc_id and text, as UTF-8; other columns are ignored. Matches lie within one
    document, may overlap, and are judged on the input, so all copies go. Returns per
    input row doc_id, n_bytes, n_removed, n_spans (longest removed runs) and kept (the
    remaining bytes, which can begin or end inside a character). A null text counts as
    empty; repeated rows are copies of each other; an empty table gives no rows. Grams in
    more than ``max_contexts`` different surroundings are settled by counting strings.
    """
    shape = Shape(min_bytes)
    chunks = chunk_texts(docs, chunk_bytes)
    ranges = n_ranges(2 * chunks.text_bytes / shape.window, ANCHORS_PER_RANGE)
    sent = chunks.texts.groupBy("chunk").applyInArrow(
        lambda t: _send_anchors(t, shape, ranges, max_contexts), "range int, chunk int, grams binary, around binary, many binary")
    judged = sent.groupBy("range").applyInArrow(
        lambda t: _judge_anchors(t, max_contexts), "chunk int, keys binary, verdicts binary").repartition("chunk")
    described = with_answers(
        chunks.texts, judged, lambda t, a: _describe(t, a, shape, ranges),
        "range int, chunk int, key long, gram long, is_open boolean, before binary, after binary")
    partial = described.groupBy("range").applyInArrow(lambda t: _search_range(t, shape), ANSWER)
    whole = judged.mapInArrow(lambda rows: _whole(rows, shape), ANSWER)
    return with_answers(chunks.texts, whole.union(partial), lambda t, a: _cut(t, a, shape),
                        "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def repeated_string_cuts(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every row of ``documents`` without its repeated strings of 400 bytes or more."""
    return cut_repeated_strings(read_table(spark, root, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
