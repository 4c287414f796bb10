"""One table from store documents of every shape, and what the team's users hold in common."""

from __future__ import annotations

import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from qacorpus.functions.batches import small_batches
from qacorpus.functions.json_values import parse_value, storable, with_json_digest
from qacorpus.functions.keys import DEFAULT_SUFFIX, is_source_key, key_segment, key_segments, output_key
from qacorpus.operators.components import connected_components
from qacorpus.plans.clean import by_size
from qacorpus.plans.refresh import saved
from qacorpus.session import scratch_path
from qacorpus.sources import tables

# Functions of this module run in executor-side Python workers; ship them by value so
# that executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The fields that can fill a column, best first, and whether it is an id.
COLUMNS = {"question_id": (("question_id",), True), "title": (("title",), False),
           "question": (("question_body", "question"), False), "link": (("link",), False),
           "answer_id": (("answer_id",), True), "answer": (("answer_body", "answer"), False)}
FIELDS = T.StructType([T.StructField("enriched", T.BooleanType()),
                       *(T.StructField(c, T.LongType() if is_id else T.StringType()) for c, (_, is_id) in COLUMNS.items()),
                       T.StructField("reason", T.StringType())])
TABLE = "key string, enriched boolean, question_id bigint, title string, question string, link string, answer_id bigint, answer string"


def common_fields(source: str | None, output: str | None) -> tuple:
    """The row of ``FIELDS`` that a source and its output give; ``reason`` says why there is none to keep."""
    (is_json, document), (_, enriched) = parse_value(source), parse_value(output)
    if not isinstance(document, dict):
        reason = "unreadable" if source is None else "not an object" if is_json else "not JSON"
        return *[None] * (1 + len(COLUMNS)), reason
    order = [d for d in (enriched, document) if isinstance(d, dict)]
    row = []
    for names, is_id in COLUMNS.values():
        value = next((d[n] for d in order for n in names if n in d), None)
        if is_id:
            row.append(value if type(value) is int and -2**63 <= value < 2**63 else None)
        else:
            row.append(storable(value) if isinstance(value, str) else None)
    empty = row[2] is None and row[5] is None
    return (len(order) == 2, *row, "no question or answer" if empty else None)


def _common_rows(batches):
    """Rows of key, source and output as rows of key and ``FIELDS``."""
    types = [{"boolean": pa.bool_(), "bigint": pa.int64(), "string": pa.string()}[f.dataType.simpleString()] for f in FIELDS]
    for batch in small_batches(batches):
        rows = [common_fields(*texts) for texts in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True)]
        columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["key", *FIELDS.names])


def tag_of(key: Column | str = "key") -> Column:
    """The tag folder that a store key lies in; null if it lies in none."""
    n = F.when(F.col(key).startswith("cleaned/"), 3).when(F.col(key).startswith("local/"), 4)
    return F.when(key_segments(key) > n, F.get(F.split(F.col(key), "/", -1), n - 1))


def corpus_rows(store: DataFrame, suffix: str = DEFAULT_SUFFIX) -> DataFrame:
    """Every source document of ``store`` (key, body) in the common columns, with ``reason`` where it has no row to give."""
    sources = store.filter(is_source_key("key", suffix)).select("key", "body", output_key("key", suffix).alias("output_key"))
    outputs = store.select(F.col("key").alias("output_key"), F.col("body").alias("output"))
    found = sources.join(outputs, "output_key", "left").select("key", "body", "output").mapInArrow(
        _common_rows, T.StructType([T.StructField("key", T.StringType()), *FIELDS]))
    return found.select("key", tag_of("key").alias("tag"), *FIELDS.names)


def write_corpus_table(store: DataFrame, table_root: str, suffix: str = DEFAULT_SUFFIX) -> None:
    """Write the store's documents to ``{table_root}/documents``, by tag, and those without text to ``{table_root}/quarantine``.

    The number of files of a tag follows its size.
    """
    rows = saved(corpus_rows(store, suffix), "corpus-rows")
    by_size(rows.filter("reason is null").drop("reason"), "tag").write.partitionBy("tag").parquet(f"{table_root}/documents")
    rows.filter("reason is not null").select("key", "tag", "reason").write.parquet(f"{table_root}/quarantine")


def read_corpus_table(spark: SparkSession, table_root: str) -> DataFrame:
    """The documents of a corpus table. A tag's folder can't tell an empty name from none, so tags are taken from the keys."""
    rows = spark.read.schema(TABLE).parquet(f"{table_root}/documents")
    return rows.select("key", tag_of("key").alias("tag"), "enriched", *COLUMNS)


def store_corpus_table(spark: SparkSession, root: str, suffix: str = DEFAULT_SUFFIX, table_root: str | None = None) -> DataFrame:
    """The document store as one table with common columns, enriched text first.

    Columns: key, tag, enriched, question_id, title, question, link, answer_id, answer.
    Each comes from the first field that is present, in the output if it is a JSON object
    and then in the source; values of another type than expected count as null.
    """
    table_root = table_root or scratch_path(spark, "corpus-table")
    write_corpus_table(tables.store_objects(spark, root).select("key", "body"), table_root, suffix)
    return read_corpus_table(spark, table_root)


def duplicate_documents_across_users(spark: SparkSession, root: str, suffix: str = DEFAULT_SUFFIX) -> DataFrame:
    """Team documents that several users hold with an equal JSON value under the same tag.

    Columns: key, user, tag, first_key, n_users, n_documents. Values are compared through
    a digest of one canonical spelling, so only digests and keys are shuffled.
    """
    clean = F.col("key").startswith("cleaned/") & (key_segments("key") >= 4) & is_source_key("key", suffix)
    docs = tables.read_table(spark, root, "team_objects").filter(clean & F.col("body").isNotNull()).select(
        "key", "body")
    docs = with_json_digest(docs, "value").filter(F.col("value").isNotNull()).select(
        "key", key_segment("key", 2).alias("user"), key_segment("key", 3).alias("tag"), "value")
    docs = saved(docs, "document-digests")
    groups = docs.groupBy("tag", "value", "user").agg(F.min("key").alias("first_key"), F.count(F.lit(1)).alias("n")).groupBy(
        "tag", "value").agg(F.min("first_key").alias("first_key"), F.count(F.lit(1)).alias("n_users"), F.sum("n").alias("n_documents"))
    return docs.join(groups.filter("n_users > 1"), ["tag", "value"]).select(
        "key", "user", "tag", "first_key", "n_users", "n_documents")


def same_questions(rows: DataFrame) -> DataFrame:
    """Add ``group`` to corpus rows: equal for documents of a tag that share a question id or question text, also through others.

    Documents are linked to their ids and texts rather than to each other, so a question
    that very many documents hold costs one link for each.
    """
    node = F.xxhash64(F.lit("document"), "key")
    shared = F.array(F.when(F.col("question_id").isNotNull(), F.xxhash64(F.lit("id"), F.coalesce("tag", F.lit("/")), "question_id")),
                     F.when(F.col("question") != "", F.xxhash64(F.lit("text"), F.coalesce("tag", F.lit("/")), "question")))
    links = rows.select(node.alias("a"), F.explode(shared).alias("b")).filter(F.col("b").isNotNull())
    groups = connected_components(links).select(F.col("node").alias("_node"), F.col("component").alias("group"))
    return rows.join(groups, node == groups["_node"], "left").withColumn("group", F.coalesce("group", node)).drop("_node")


def merge_team_corpus(spark: SparkSession, root: str, suffix: str = DEFAULT_SUFFIX, table_root: str | None = None) -> DataFrame:
    """What a team's users cleaned separately as one corpus: each question once per tag, in its newest version.

    Takes the documents of ``team_objects`` in the columns of ``store_corpus_table`` and
    adds n_documents and n_users of each question. Of its documents the one modified last
    counts, then the one whose key sorts first. The corpus is written to ``table_root``, by
    default a new folder in the work folder.
    """
    store = tables.read_table(spark, root, "team_objects")
    rows = saved(corpus_rows(store, suffix).filter("reason is null").drop("reason").join(
        store.select("key", "last_modified"), "key"), "team-documents")
    columns = [c for c in rows.columns if c not in ("key", "last_modified")]
    newest = F.min(F.struct((-F.unix_micros("last_modified")).alias("age"), "key", *columns)).alias("newest")
    merged = same_questions(rows).groupBy("group").agg(newest, F.count(F.lit(1)).alias("n_documents"),
                                                       F.count_distinct(key_segment("key", 2)).alias("n_users"))
    merged = merged.select("newest.key", *[f"newest.{c}" for c in columns], "n_documents", "n_users")
    path = table_root or scratch_path(spark, "team-corpus")
    merged.write.parquet(path)
    return spark.read.schema(merged.schema).parquet(path)
