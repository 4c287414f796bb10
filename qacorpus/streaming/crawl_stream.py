"""Streaming versions of the crawl-side jobs.

Envelope files arrive continuously. ``start_landing`` flattens them into item
tables and quarantines error envelopes; ``start_clean_upsert`` keeps one
document per tag and question current as copies and answers arrive;
``start_first_arrivals`` emits each question id once, at its first arrival.

Each ``stream_*`` function runs its job over the landed tables below a root as a
bounded stream (everything available, then stop) and returns the resulting table.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from qacorpus.functions.keys import document_key
from qacorpus.operators.items import flatten_items, is_error_envelope
from qacorpus.operators.pairs import document_parts
from qacorpus.plans.clean import DEFAULT_USER, KEYED_FIELDS
from qacorpus.plans.sql_common import ANSWER_ITEMS, QUESTION_ITEMS
from qacorpus.session import scratch_path
from qacorpus.sinks.files import write_json_documents, write_summary
from qacorpus.sources.schemas import envelope_schema
from qacorpus.streaming.common import AVAILABLE_NOW, latest_per_key, run_to_completion, table_stream, write_batch

# The functions for first arrivals run in executor-side Python workers; ship them by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TABLES = {"questions": "question_pages", "answers": "answer_pages"}

def _envelope_streams(spark: SparkSession, root: str, max_files: int | None):
    return {e: table_stream(spark, root, TABLES[e], envelope_schema(e), max_files) for e in TABLES}


def _start_quarantine(streams: dict, out_root: str, checkpoint: str, trigger: dict = AVAILABLE_NOW) -> list:
    """Error envelopes (error_id set or null items) copied unchanged to ``{out_root}/quarantine/{entity}``."""
    queries = []
    for e, s in streams.items():
        queries.append(s.filter(is_error_envelope(e)).writeStream.format("parquet")
                       .option("path", f"{out_root}/quarantine/{e}")
                       .option("checkpointLocation", f"{checkpoint}/quarantine_{e}")
                       .trigger(**trigger).start())
    return queries


def start_landing(streams: dict, out_root: str, checkpoint: str, trigger: dict = AVAILABLE_NOW) -> list:
    """Flatten arriving envelopes into ``{out_root}/{entity}_items`` (all item fields), partitioned by tag.

    The Parquet file sink commits each micro-batch through its log, so a restart
    from the checkpoint neither loses nor duplicates rows.
    """
    queries = _start_quarantine(streams, out_root, checkpoint, trigger)
    for e, s in streams.items():
        queries.append(flatten_items(s, e).writeStream.format("parquet").partitionBy("tag")
                       .option("path", f"{out_root}/{e}_items")
                       .option("checkpointLocation", f"{checkpoint}/{e}_items")
                       .trigger(**trigger).start())
    return queries


def stream_land_envelopes(spark: SparkSession, root: str, out_root: str | None = None,
                          checkpoint: str | None = None, max_files: int | None = None) -> DataFrame:
    """Land the envelope streams as flat item tables; returns the landed items of both crawls."""
    out_root = out_root or scratch_path(spark, "landed")
    checkpoint = checkpoint or f"{out_root}/_checkpoints"
    run_to_completion(*start_landing(_envelope_streams(spark, root, max_files), out_root, checkpoint))
    q = read_landed_items(spark, out_root, "questions").select(
        F.lit("questions").alias("entity"), "page_id", "position", "tag", "fetched_at",
        F.col("question_id").alias("id"), "question_id", "body")
    a = read_landed_items(spark, out_root, "answers").select(
        F.lit("answers").alias("entity"), "page_id", "position", "tag", "fetched_at",
        F.col("answer_id").alias("id"), "question_id", "body")
    return q.unionByName(a)


def read_landed_items(spark: SparkSession, out_root: str, entity: str) -> DataFrame:
    """A landed item table, read with its declared schema (``tag`` stays a string)."""
    schema = flatten_items(spark.createDataFrame([], envelope_schema(entity)), entity).schema
    return spark.read.schema(schema).parquet(f"{out_root}/{entity}_items")


DOC_SCHEMA = ("tag STRING, question_id BIGINT, key STRING, title STRING, question_body STRING, "
              "answer_id BIGINT, answer_body STRING")


def start_clean_upsert(streams: dict, out_root: str, docs_root: str, checkpoint: str,
                       user: str = DEFAULT_USER, trigger: dict = AVAILABLE_NOW) -> list:
    """Keep per-question documents current as envelopes arrive.

    One streaming aggregation per (tag, question_id) holds the latest question
    copy and the highest-id answer (the same max-reductions as the batch job, so
    arrival order does not matter). Each micro-batch emits the keys it touched;
    their documents are rewritten as files under ``docs_root`` and recorded in
    ``{out_root}/documents``. Error envelopes are quarantined and otherwise ignored.
    """
    agg = (document_parts(streams["questions"], streams["answers"]).groupBy("tag", "question_id")
           .agg(F.max("q").alias("q"), F.max("a").alias("a")))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        docs = batch.filter(F.col("q").isNotNull() & F.col("a").isNotNull()).select(
            "tag", "question_id", document_key(user).alias("key"), F.col("q.title").alias("title"),
            F.col("q.body").alias("question_body"), F.col("a.answer_id").alias("answer_id"),
            F.col("a.body").alias("answer_body")).cache()
        write_summary(write_json_documents(docs, docs_root, KEYED_FIELDS))
        write_batch(docs, f"{out_root}/documents", batch_id)
        docs.unpersist()

    queries = _start_quarantine(streams, out_root, checkpoint, trigger)
    queries.append(agg.writeStream.outputMode("update").foreachBatch(upsert)
                   .option("checkpointLocation", f"{checkpoint}/documents").trigger(**trigger).start())
    return queries


def stream_clean_documents(spark: SparkSession, root: str, user: str = DEFAULT_USER, out_root: str | None = None,
                           docs_root: str | None = None, checkpoint: str | None = None,
                           max_files: int | None = None) -> DataFrame:
    """Run the continuous clean job over all available envelopes; returns the final documents."""
    out_root = out_root or scratch_path(spark, "clean-stream")
    docs_root = docs_root or f"{out_root}/store"
    checkpoint = checkpoint or f"{out_root}/_checkpoints"
    run_to_completion(*start_clean_upsert(_envelope_streams(spark, root, max_files), out_root, docs_root,
                                          checkpoint, user))
    return latest_per_key(spark, f"{out_root}/documents", DOC_SCHEMA, ["tag", "question_id"])


FIRST_ARRIVAL_OUT = T.StructType([
    T.StructField("question_id", T.LongType()), T.StructField("page_id", T.LongType()),
    T.StructField("tag", T.StringType()), T.StructField("fetched_at", T.TimestampType()),
    T.StructField("title", T.StringType()), T.StructField("creation_date", T.TimestampType()),
])
ARRIVALS = T.StructType([*FIRST_ARRIVAL_OUT, T.StructField("position", T.IntegerType())])
ROWS_BETWEEN_REDUCTIONS = 50_000


def first_copies(items: pa.Table) -> pa.Table:
    """The copy of each question id with the lowest page_id, then the lowest position."""
    items = items.sort_by([(c, "ascending") for c in ("question_id", "page_id", "position")])
    ids = items["question_id"].to_numpy()
    return items.filter(pa.array(np.diff(ids, prepend=ids[:1] - 1) != 0))


def _first_copies(batches):
    """Reduce a partition's items as they come, so that repeated copies don't fill the memory."""
    kept, more = [], 0
    for batch in batches:
        kept.append(first_copies(pa.Table.from_batches([batch])))
        more += kept[-1].num_rows
        if more > max(ROWS_BETWEEN_REDUCTIONS, kept[0].num_rows):
            kept, more = [first_copies(pa.concat_tables(kept))], 0
    if kept:
        yield from first_copies(pa.concat_tables(kept)).combine_chunks().to_batches(max_chunksize=10_000)


def start_first_arrivals(stream: DataFrame, out_root: str, checkpoint: str, trigger: dict = AVAILABLE_NOW):
    """Emit each question id once, at its first arrival (lowest page_id, then position).

    Each micro-batch is first reduced to one copy per id. The ids already emitted live in
    the streaming state store, so a micro-batch touches only its own ids; the Parquet file
    sink commits each batch with the state, so a restart emits no id twice.
    """
    items = flatten_items(stream, "questions", ["question_id", "title", "creation_date"])
    items = items.filter(F.col("question_id").isNotNull()).select(*ARRIVALS.names)
    firsts = items.repartition("question_id").mapInArrow(_first_copies, ARRIVALS).dropDuplicates(
        ["question_id"]).select(*FIRST_ARRIVAL_OUT.names)
    return (firsts.writeStream.format("parquet").outputMode("append")
            .option("path", f"{out_root}/first_arrivals")
            .option("checkpointLocation", f"{checkpoint}/first_arrivals")
            .trigger(**trigger).start())


def stream_dedup_new_questions(spark: SparkSession, root: str, out_root: str | None = None,
                               checkpoint: str | None = None, max_files: int | None = None) -> DataFrame:
    """Run first-arrival dedup over the question crawl stream; returns every emitted question id."""
    out_root = out_root or scratch_path(spark, "first-arrivals")
    checkpoint = checkpoint or f"{out_root}/_checkpoints"
    stream = table_stream(spark, root, "question_pages", envelope_schema("questions"), max_files)
    run_to_completion(start_first_arrivals(stream, out_root, checkpoint))
    return spark.read.schema(FIRST_ARRIVAL_OUT).parquet(f"{out_root}/first_arrivals")


# Check SQL (DuckDB) for the final state of the bounded streams.
STREAM_CLEAN_DOCUMENTS_SQL = f"""
WITH q AS (SELECT tag, question_id, title, body AS question_body FROM (
    SELECT *, row_number() OVER (PARTITION BY tag, question_id ORDER BY fetched_at DESC, page_id DESC) rn
    FROM ({QUESTION_ITEMS}) WHERE question_id IS NOT NULL) WHERE rn = 1),
a AS (SELECT tag, question_id, answer_id, body AS answer_body FROM (
    SELECT *, row_number() OVER (PARTITION BY tag, question_id
                                 ORDER BY answer_id DESC, fetched_at DESC, page_id DESC) rn
    FROM ({ANSWER_ITEMS}) WHERE answer_id IS NOT NULL AND question_id IS NOT NULL) WHERE rn = 1)
SELECT q.tag, q.question_id,
       'cleaned/{DEFAULT_USER}/' || q.tag || '/qa_pair_' || CAST(q.question_id AS VARCHAR) || '.json' AS key,
       q.title, q.question_body, a.answer_id, a.answer_body
FROM q JOIN a USING (tag, question_id)
"""

STREAM_LAND_ENVELOPES_SQL = f"""
SELECT 'questions' AS entity, page_id, CAST(position AS INTEGER) AS position, tag, fetched_at, question_id AS id,
       question_id, body FROM ({QUESTION_ITEMS})
UNION ALL
SELECT 'answers', page_id, CAST(position AS INTEGER), tag, fetched_at, answer_id, question_id, body
FROM ({ANSWER_ITEMS})
"""

STREAM_DEDUP_NEW_QUESTIONS_SQL = f"""
SELECT question_id, page_id, tag, fetched_at, title, creation_date FROM (
  SELECT *, row_number() OVER (PARTITION BY question_id ORDER BY page_id, position) rn
  FROM ({QUESTION_ITEMS}) WHERE question_id IS NOT NULL) WHERE rn = 1
"""
