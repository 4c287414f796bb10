"""From a crawl to what a language model reads: clean, store and enrich in one run.

``run_enrichment`` is the one way to enrich a store folder and ``refresh_store`` the one
to bring it up to date with a crawl. Both take the replies from a live model or from the
log of earlier runs.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qacorpus.functions.documents import document_json
from qacorpus.functions.json_values import json_info
from qacorpus.functions.keys import DEFAULT_SUFFIX, output_key
from qacorpus.operators.calls import final_calls, unique_calls, with_call_status
from qacorpus.plans.clean import DEFAULT_TAGS, KEYED_FIELDS, Tags, clean_tag_documents
from qacorpus.plans.enrich import DEFAULT_MODEL, DEFAULT_PROMPT, DEFAULT_TEMPERATURE, write_enriched_outputs
from qacorpus.plans.enrich_live import ChatClient, RetryPolicy, enrich_with_client
from qacorpus.plans.store import pending_sources
from qacorpus.session import scratch_path
from qacorpus.sinks.files import write_json_documents, write_summary
from qacorpus.sources import tables
from qacorpus.sources.store_files import list_documents, scan_documents

STORE_USER = "user_a7k2"


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the work folder, so that later steps see it as it is now and don't repeat its work."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Replies(Protocol):
    def enrich(self, sources: DataFrame, store_root: str) -> DataFrame:
        """Write a result for each source (key, output_key, body) at its output_key below ``store_root``.

        Returns one saved row per source: key, output_key, status ('ok', 'skipped' or
        'failed'), attempts, error, result and run_id (null for a live model).
        """


@dataclass
class LiveReplies:
    """Replies of a chat model that is called now. ``client_factory`` builds a client in each task."""

    client_factory: Callable[[], ChatClient]
    prompt: str = DEFAULT_PROMPT
    model: str = DEFAULT_MODEL
    temperature: float = DEFAULT_TEMPERATURE
    concurrency: int = 8
    retry: RetryPolicy | None = None

    def enrich(self, sources: DataFrame, store_root: str) -> DataFrame:
        return enrich_with_client(sources, store_root, self.client_factory, self.prompt, self.model, self.temperature,
                                  self.concurrency, self.retry).withColumn("run_id", F.lit(None).cast("bigint"))


@dataclass
class RecordedReplies:
    """Replies as logged by earlier runs (``model_replies``): those of ``run``, or of one run after the other until one is ok."""

    log: DataFrame
    run: int | None = None

    def enrich(self, sources: DataFrame, store_root: str) -> DataFrame:
        outcomes = saved(self.outcomes(sources), "replayed-outcomes")
        write_enriched_outputs(outcomes, store_root)
        return outcomes

    def outcomes(self, sources: DataFrame) -> DataFrame:
        """How each source ended: in its first run that gave ok, else in the last that called for it."""
        log = self.log if self.run is None else self.log.filter(F.col("run_id") == F.lit(self.run))
        calls = unique_calls(log.join(sources.select("key"), "key", "left_semi"))
        end = F.struct("run_id", "status", "attempts", "error", "result")
        ended = with_call_status(final_calls(calls)).groupBy("key").agg(
            F.coalesce(F.min(F.when(F.col("status") == "ok", end)), F.max(end)).alias("end"))
        readable = F.coalesce(json_info(F.col("body"))["valid"], F.lit(False))
        found = sources.withColumn("readable", readable).join(ended, "key", "left")
        called = F.col("readable") & F.col("end").isNotNull()
        error = F.when(~F.col("readable"), "bad_source").when(~called, "no_reply").otherwise(F.col("end.error"))
        return found.select("key", "output_key", F.when(called, F.col("end.status")).otherwise("failed").alias("status"),
                            F.when(called, F.col("end.attempts")).otherwise(0).cast("int").alias("attempts"), error.alias("error"),
                            F.when(called, F.col("end.result")).alias("result"), F.when(called, F.col("end.run_id")).alias("run_id"))


def run_enrichment(spark: SparkSession, store_root: str, replies: Replies, suffix: str = DEFAULT_SUFFIX) -> DataFrame:
    """Enrich every document below ``store_root`` that has no output yet; returns one outcome row for each.

    Results are written beside their sources. Skipped and failed documents get none and
    are taken again by the next run. With nothing pending there is no call.
    """
    pending = pending_sources(list_documents(spark, store_root).select("key"), suffix)
    return replies.enrich(pending.join(scan_documents(spark, store_root, "*.json"), "key"), store_root)


def refresh_store(spark: SparkSession, input_root: str, store_root: str, replies: Replies, tags: Tags = DEFAULT_TAGS,
                  user: str = STORE_USER, suffix: str = DEFAULT_SUFFIX, outputs: DataFrame | None = None) -> DataFrame:
    """Clean the chosen tags, store their documents and enrich those without an output.

    Every document is written at its key below ``store_root``, replacing an older one. An
    output that exists stays, even if its source has changed; the others are asked for. A
    failed tag or document doesn't stop the others, and a rerun only asks for what still
    has no output. ``outputs`` (key, body) says which outputs exist; by default they are
    read from the store. Returns one row per document: key, tag, question_id, origin of
    the final version ('existing' output, 'new' result or the 'source' itself), run_id of
    a replayed result, and content, a JSON text (null for an output that can't be read).
    """
    docs = clean_tag_documents(spark, input_root, tags, user).withColumn("output_key", output_key("key", suffix))
    docs = saved(docs.withColumn("body", document_json(KEYED_FIELDS)), "clean-documents")
    if outputs is None:
        outputs = scan_documents(spark, store_root, f"*{suffix}.json")
    outputs = outputs.select(F.col("key").alias("output_key"), F.col("body").alias("output"))
    existing = saved(outputs.join(docs.select("output_key"), "output_key", "left_semi"), "existing-outputs")
    write_summary(write_json_documents(docs, store_root, KEYED_FIELDS))
    pending = docs.join(existing, "output_key", "left_anti").select("key", "output_key", "body")
    results = replies.enrich(pending, store_root).filter(F.col("status") == "ok").select("key", "result", "run_id")
    found = (docs.join(existing.withColumn("exists", F.lit(True)), "output_key", "left")
             .join(results.withColumn("is_new", F.lit(True)), "key", "left"))
    origin = F.when(F.col("exists"), "existing").when(F.col("is_new"), "new").otherwise("source")
    content = F.when(F.col("exists"), F.col("output")).when(F.col("is_new"), F.col("result")).otherwise(F.col("body"))
    return found.select("key", "tag", "question_id", origin.alias("origin"), "run_id", content.alias("content"))


def refresh_enriched_corpus(spark: SparkSession, root: str, tags: Tags = DEFAULT_TAGS, user: str = STORE_USER,
                            suffix: str = DEFAULT_SUFFIX, store_root: str | None = None) -> DataFrame:
    """``refresh_store`` over the landed tables: the store is ``store_objects``, the replies are those of the call log.

    Files go to ``store_root``, by default a new folder in the session's work folder.
    """
    return refresh_store(spark, root, store_root or scratch_path(spark, "refreshed-store"),
                         RecordedReplies(tables.model_replies(spark, root)), tags, user, suffix,
                         outputs=tables.store_objects(spark, root).select("key", "body"))
