"""Find documents that hold items of a benchmark, also with other numbers, names or units.

Numbers, names and units become typed placeholders, and neighbouring words of one kind a
single one, so that "New York" and "Paris" or "1 200" and "60" read alike. Windows of
these templates meet by hash in a join, as do windows of the plain words. Where templates
agree, the replaced values must agree one to one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qacorpus.llm.words import Words, batches, few_rows, mix, prefix_sums, range_hashes, split_words
from qacorpus.session import scratch_path
from qacorpus.sources.tables import read_table

WINDOW_WORDS = 12
# A template says enough if half of it, and at least so many of its words, are literal.
MIN_LITERALS = 4
# An item of fewer words is only found in a text that says nothing else.
MIN_WORDS = 3
# The filter of window hashes has 64 bits per window of the benchmark, up to 8 MB.
FILTER_BITS = 1 << 16, 1 << 26
UNITS = ("mm cm m km in ft yd mi mg g kg t oz lb ml l gal s sec min h hr hours minutes seconds days weeks months years "
         "meters metres kilometers kilometres miles feet inches grams kilograms pounds liters litres dollars euros cents "
         "percent degrees watts volts").split()

# Kinds of slots a word can be; 0 is a literal word.
NUMBER, NAME, UNIT = 1, 2, 3
SIGNS = np.zeros(256, bool)
SIGNS[list(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~")] = True


@dataclass
class Template:
    """The words of some texts without outer punctuation, and their tokens: literal words and placeholders.

    Token ``k`` covers the words ``begin[k]`` to ``end[k]``; those of text ``i`` are ``first[i]``
    to ``first[i + 1]``. ``codes`` hides the values of placeholders, ``values`` tells them apart.
    """

    words: Words
    begin: np.ndarray
    end: np.ndarray
    first: np.ndarray
    literal: np.ndarray
    codes: np.ndarray
    values: np.ndarray


def to_template(bodies: list[bytes]) -> Template:
    """Replace numbers, capitalised words and units of measure by typed placeholders."""
    words = split_words(bodies)
    data, starts, ends = words.data, words.starts.copy(), words.ends.copy()
    while len(trim := np.flatnonzero((ends - starts > 1) & SIGNS[data[ends - 1]])):
        ends[trim] -= 1
    while len(trim := np.flatnonzero((ends - starts > 1) & SIGNS[data[starts]])):
        starts[trim] += 1
    first, second = data[starts], data[np.minimum(starts + 1, len(data) - 1)]
    hashes = range_hashes(prefix_sums(BYTE_VALUES[data]), starts, ends)
    kind = np.zeros(len(starts), np.uint64)
    kind[np.isin(hashes, UNIT_HASHES)] = UNIT
    # In UTF-8 the capitals of Latin-1 are C3 80 to C3 9E.
    kind[((first >= 65) & (first <= 90)) | ((first == 0xC3) & (second >= 0x80) & (second <= 0x9E))] = NAME
    kind[(first >= 48) & (first <= 57)] = NUMBER
    # A word joins the placeholder before it unless a sign or the end of a text lies between them.
    joins = np.zeros(len(starts), bool)
    joins[1:] = (kind[1:] > 0) & (kind[1:] == kind[:-1]) & (ends[:-1] == words.ends[:-1]) & (starts[1:] == words.starts[1:])
    joins[words.first[:-1][words.first[:-1] < len(joins)]] = False
    begin = np.flatnonzero(~joins)
    words.starts, words.ends, words.hashes = starts, ends, hashes
    end = np.append(begin[1:], len(starts))[: len(begin)]
    return Template(words, begin, end, np.searchsorted(begin, words.first), kind[begin] == 0,
                    np.where(kind[begin] > 0, mix(kind[begin]), hashes[begin]), range_hashes(prefix_sums(hashes), begin, end))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_units = split_words([" ".join(UNITS).encode()])
UNIT_HASHES = range_hashes(prefix_sums(BYTE_VALUES[_units.data]), _units.starts, _units.ends)

WINDOW = pa.schema([("text", pa.int64()), ("key", pa.int64()), ("size", pa.int32()), ("is_template", pa.bool_()),
                    ("values", pa.binary())])


def windows(bodies: list[bytes], sizes: dict[bool, list[int]] | None, known: np.ndarray | None = None,
            length: int = WINDOW_WORDS) -> pa.Table:
    """The windows of some texts as rows of ``WINDOW``: where they are, their hash and, in templates, the values.

    ``sizes`` says which lengths to look at, for templates (True) and plain words (False);
    without it, each text has windows of ``length``, or one of its own length if it is
    shorter. Only windows that pass the filter ``known`` are returned.
    """
    t = to_template(bodies)
    parts = []
    for is_template, hashes, first in ((False, t.words.hashes, t.words.first), (True, t.codes, t.first)):
        n, sums = np.diff(first), prefix_sums(hashes)
        text, end = np.repeat(np.arange(len(n)), n), np.repeat(first[1:], n)
        literal = np.concatenate(([0], np.cumsum(t.literal))) if is_template else None
        for size in sizes[is_template] if sizes else range(1, length + 1):
            at = np.flatnonzero(np.arange(len(hashes)) + size <= end)
            if not sizes and size < length or not is_template and size < MIN_WORDS:
                at = at[n[text[at]] == size]
            if is_template:
                at = at[literal[at + size] - literal[at] >= max(MIN_LITERALS, size / 2)]
            key = mix(range_hashes(sums, at, at + size) ^ np.uint64(2 * size + is_template))
            if known is not None:
                slot = key & np.uint64(8 * len(known) - 1)
                kept = np.flatnonzero(known[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1)
                at, key = at[kept], key[kept]
            values = [_values(t, k, size) for k in at.tolist()] if is_template else [None] * len(at)
            parts.append(pa.table([pa.array(text[at]), pa.array(key.view(np.int64)), pa.array(np.full(len(at), size, np.int32)),
                                   pa.array(np.full(len(at), is_template)), pa.array(values, pa.binary())], schema=WINDOW))
    return pa.concat_tables(parts) if parts else WINDOW.empty_table()


def _values(t: Template, at: int, size: int) -> bytes:
    """The values of a window. At its edges only the nearest word counts: the placeholder can go on outside."""
    values = t.values[at: at + size].copy()
    values[0], values[-1] = t.words.hashes[t.end[at] - 1], t.words.hashes[t.begin[at + size - 1]]
    return values.tobytes()


def _same_slots(doc: np.ndarray, item: np.ndarray) -> bool:
    """Whether equal values inside one window always stand for equal values in the other."""
    doc, item = doc[1:-1].tolist(), item[1:-1].tolist()
    return len(set(zip(doc, item, strict=True))) == len(set(doc)) == len(set(item))


def _bodies(column: pa.Array) -> list[bytes]:
    return [(t or "").encode() for t in column.to_pylist()]


def _find(rows: DataFrame, id_name: str, kind: str, **options) -> DataFrame:
    """The windows of every row of ``rows`` (an id and text), with the id."""
    def find(record_batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in few_rows(record_batches):
            bodies = _bodies(b["text"])
            for x, y in batches(bodies):
                found = windows(bodies[x:y], **options)
                ids = b[id_name].slice(x).take(found["text"].combine_chunks())
                yield from found.set_column(0, id_name, ids).combine_chunks().to_batches()

    return rows.select(id_name, "text").mapInArrow(
        find, f"{id_name} {kind}, key long, size int, is_template boolean, values binary")


def _filter(found: DataFrame) -> np.ndarray:
    """A bitmap of the hashes in ``found``, of a fixed size at most however many there are."""
    least, most = FILTER_BITS
    bits = min(most, max(least, 1 << (64 * found.count()).bit_length()))
    slot = F.col("key").bitwiseAND(F.lit(bits - 1))
    words = found.select(F.shiftright(slot, 6).alias("word"), F.expr("shiftleft(1L, cast(key & 63 as int))").alias("bit")).groupBy(
        "word").agg(F.bit_or("bit").alias("bits")).toArrow()
    out = np.zeros(bits // 64, np.int64)
    out[words["word"].to_numpy()] = words["bits"].to_numpy()
    return out.view(np.uint8)


def _row_key():
    """Tells the rows of a table of documents apart, but for repeated ones."""
    return F.xxhash64(F.col("doc_id").cast("long"), F.col("text"))


def _matches(docs: DataFrame, benchmark: DataFrame, window_words: int) -> DataFrame:
    """row (see ``_row_key``), item_id, is_template and is_same (no value differs) of all windows that documents and items share."""
    spark, path = docs.sparkSession, scratch_path(docs.sparkSession, "benchmark-windows")
    items = benchmark.where("length(text) > 0").select(F.col("item_id").cast("long").alias("item_id"), "text").distinct()
    indexed = _find(items, "item_id", "long", sizes=None, length=window_words)
    indexed.write.parquet(path)
    indexed = spark.read.schema(indexed.schema).parquet(path)
    used = indexed.select("is_template", "size").distinct().collect()
    sizes = {kind: sorted(r["size"] for r in used if r["is_template"] == kind) for kind in (False, True)}
    found = _find(docs.select(_row_key().alias("row"), "text"), "row", "long", sizes=sizes, known=_filter(indexed))
    met = found.select("row", "key", F.col("values").alias("own")).join(
        indexed.select("item_id", "key", "is_template", "values").distinct(), "key").drop("key")

    def compare(record_batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in record_batches:
            pairs = [(np.frombuffer(x or b"", np.uint64), np.frombuffer(y or b"", np.uint64))
                     for x, y in zip(b["own"].to_pylist(), b["values"].to_pylist(), strict=True)]
            same = pa.array([x.tobytes() == y.tobytes() for x, y in pairs], pa.bool_())
            yield pa.RecordBatch.from_arrays([b["row"], b["item_id"], b["is_template"], same],
                                             names=["row", "item_id", "is_template", "is_same"]).filter(
                pa.array([len(x) == len(y) and _same_slots(x, y) for x, y in pairs], pa.bool_()))

    # The shuffle ends the tasks that search texts. Otherwise each would hold a second Python worker, whose memory
    # the executor keeps for later jobs.
    return met.hint("rebalance").mapInArrow(compare, "row long, item_id long, is_template boolean, is_same boolean")


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Pairs of documents and benchmark items that share a window.

    Takes doc_id and text, and item_id and text; other columns are ignored. A window has
    ``window_words`` words or template tokens; a shorter item is one window. Plain windows
    must agree word for word, punctuation around words apart. Template windows need enough
    literal words, and replaced values that agree one to one: that holds for an item with
    new numbers and names, but not for chance likeness. An item of one or two words is
    found only in a text that says nothing else. Returns doc_id, item_id, n_windows and
    is_exact (no value was replaced), one row per pair; repeated rows give one, documents
    with the same id and other texts one each. Clean documents, null and empty texts and
    empty tables give none. Long texts are read whole.
    """
    plain = F.count_if(~F.col("is_template"))
    pairs = _saved(_matches(docs, benchmark, window_words).groupBy("row", "item_id").agg(
        F.greatest(plain, F.count_if("is_template")).alias("n_windows"), ((plain > 0) & F.every("is_same")).alias("is_exact")))
    ids = docs.select(_row_key().alias("row"), F.col("doc_id").cast("long").alias("doc_id"))
    return ids.join(pairs, "row").distinct().select("doc_id", "item_id", "n_windows", "is_exact")


def _saved(rows: DataFrame) -> DataFrame:
    """``rows`` written to the work folder, so that Spark knows their size when it joins them."""
    path = scratch_path(rows.sparkSession, "contaminated-rows")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def without_contaminated(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` with all its columns, without the rows that ``contaminated_documents`` would report."""
    found = _saved(_matches(docs, benchmark, window_words).select(F.col("row").alias("row_that_matches")).distinct())
    return docs.join(found, _row_key() == found["row_that_matches"], "left_anti")


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Every document of ``documents`` that holds an item of ``benchmark``, with the items it holds."""
    return contaminated_documents(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
