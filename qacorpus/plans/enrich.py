"""Enrichment of stored documents through a chat model, replayed from the call log or run live.

A source document is a store key ending in '.json' that is not itself an output;
its output key replaces every '.json' with '{suffix}.json'. A source is pending
while its output key is not in the store, which makes runs resumable: a rerun only
considers what still has no output.

The replay functions compute, for a run recorded in ``model_replies``, the outcome
each pending document got: the deciding call is the one with the highest attempt
(see ``qacorpus.operators.calls``). The live path (``enrich_with_client``) calls a
caller's client from executors with bounded concurrency and retries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from qacorpus.functions.documents import build_messages
from qacorpus.functions.json_values import changed_fields, json_info
from qacorpus.functions.keys import DEFAULT_SUFFIX, is_source_key, output_key
from qacorpus.operators.calls import final_calls, unique_calls, with_call_status
from qacorpus.plans.store import pending_sources
from qacorpus.sinks.files import write_json_values, write_summary
from qacorpus.sources import tables

DEFAULT_MODEL = "chat-model"
DEFAULT_TEMPERATURE = 0.7
# The instruction sent as the system message unless the caller gives another one.
DEFAULT_PROMPT = ("You receive a JSON document holding a question and its answer. Improve the answer's "
                  "clarity without changing its technical content, keep every key, and return only the "
                  "JSON document.")

def latest_run(spark: SparkSession, root: str) -> int | None:
    """The highest run id in the call log."""
    return tables.model_replies(spark, root).agg(F.max("run_id")).first()[0]


def _source_status(sources: DataFrame) -> DataFrame:
    """Mark sources whose body is null or not JSON (they fail as 'bad_source' without a call)."""
    return sources.withColumn("_source_ok", F.coalesce(json_info(F.col("body"))["valid"], F.lit(False)))


def _outcomes(sources: DataFrame, calls: DataFrame) -> DataFrame:
    """Outcome per source from its deciding call in ``calls`` (already restricted to one run)."""
    decided = with_call_status(final_calls(calls, keys=("key",)))
    d = _source_status(sources).join(decided, "key", "left")
    has_calls = F.col("attempts").isNotNull()
    status = F.when(~F.col("_source_ok") | ~has_calls, "failed").otherwise(F.col("status"))
    error = (F.when(~F.col("_source_ok"), "bad_source").when(~has_calls, "no_reply").otherwise(F.col("error")))
    attempts = F.when(F.col("_source_ok") & has_calls, F.col("attempts")).otherwise(0).cast("int")
    result = F.when(F.col("_source_ok") & has_calls, F.col("result"))
    return d.select("key", "output_key", status.alias("status"), attempts.alias("attempts"),
                    error.alias("error"), result.alias("result"))


def _run_calls(spark: SparkSession, root: str, run: int | None) -> DataFrame:
    run = run if run is not None else latest_run(spark, root)
    return unique_calls(tables.model_replies(spark, root).filter(F.col("run_id") == F.lit(run)))


def enrich_pending_documents(spark: SparkSession, root: str, run: int | None = None,
                             suffix: str = DEFAULT_SUFFIX) -> DataFrame:
    """Outcome of one run (default: the latest) for every source without an enriched output."""
    store = tables.store_objects(spark, root).select("key", "body")
    return _outcomes(pending_sources(store, suffix), _run_calls(spark, root, run))


def enrich_preview(spark: SparkSession, root: str, run: int | None = None,
                   suffix: str = DEFAULT_SUFFIX) -> DataFrame:
    """Dry run: the outcome of one run for every source, finished or not. Writes nothing."""
    store = tables.store_objects(spark, root).select("key", "body")
    sources = store.filter(is_source_key("key", suffix)).withColumn("output_key", output_key("key", suffix))
    return _outcomes(sources, _run_calls(spark, root, run))


def enrich_until_settled(spark: SparkSession, root: str, suffix: str = DEFAULT_SUFFIX) -> DataFrame:
    """How each initially pending document settled over the recorded runs, in run order.

    A key leaves the pending set after its first run with status ok. Per key:
    status and error of the last run it was pending in and called, the run that
    gave ok, how many runs called it and the attempts they used. Computed per key
    from all runs at once (rows per key are bounded by the number of runs).
    """
    store = tables.store_objects(spark, root).select("key", "body")
    pending = _source_status(pending_sources(store, suffix))
    per_run = with_call_status(final_calls(unique_calls(tables.model_replies(spark, root))))
    d = pending.select("key", "_source_ok").join(per_run, "key", "left")
    w = Window.partitionBy("key")
    d = d.withColumn("_ok_run", F.min(F.when(F.col("_source_ok") & (F.col("status") == "ok"), F.col("run_id"))).over(w))
    in_p = F.col("run_id").isNotNull() & (F.col("_ok_run").isNull() | (F.col("run_id") <= F.col("_ok_run")))
    last = F.max(F.when(in_p, F.struct("run_id", "status", "error")))
    g = d.groupBy("key", "_source_ok").agg(
        last.alias("_last"), F.first("_ok_run").alias("ok_run"),
        F.count_if(in_p).cast("int").alias("runs_called"),
        F.sum(F.when(in_p, F.col("attempts")).otherwise(0)).cast("int").alias("_attempts"))
    status = F.when(~F.col("_source_ok") | F.col("_last").isNull(), "failed").otherwise(F.col("_last.status"))
    error = (F.when(~F.col("_source_ok"), "bad_source").when(F.col("_last").isNull(), "no_reply")
             .otherwise(F.col("_last.error")))
    attempts = F.when(F.col("_source_ok"), F.col("_attempts")).otherwise(0).cast("int")
    return g.select("key", status.alias("status"), error.alias("error"), F.col("ok_run").cast("bigint"),
                    "runs_called", attempts.alias("total_attempts"))


def enrich_request_batch(spark: SparkSession, root: str, prompt: str = DEFAULT_PROMPT, model: str = DEFAULT_MODEL,
                         temperature: float = DEFAULT_TEMPERATURE, suffix: str = DEFAULT_SUFFIX) -> DataFrame:
    """Chat requests for every pending source with a JSON body: system prompt, then the whole document."""
    store = tables.store_objects(spark, root).select("key", "body")
    p = pending_sources(store, suffix).withColumn("_i", json_info(F.col("body")))
    messages = build_messages(F.col("_i.value"), prompt)
    return p.filter(F.coalesce(F.col("_i.valid"), F.lit(False))).select(
        "key", messages.alias("messages"), F.lit(model).alias("model"),
        F.lit(float(temperature)).cast(T.DoubleType()).alias("temperature"))


def with_outputs(store: DataFrame, suffix: str = DEFAULT_SUFFIX) -> DataFrame:
    """Each source of ``store`` (key, body and other columns) that has an output, beside it.

    Columns: key, output_key, source_json, output_json and the output's other columns.
    """
    sources = store.filter(is_source_key("key", suffix)).select(
        "key", output_key("key", suffix).alias("output_key"), F.col("body").alias("source_json"))
    outputs = store.withColumnsRenamed({"key": "output_key", "body": "output_json"})
    return sources.join(outputs, "output_key", "inner")


def enriched_document_pairs(spark: SparkSession, root: str, suffix: str = DEFAULT_SUFFIX) -> DataFrame:
    """Each source beside its existing enriched output, with the top-level fields the model changed."""
    pairs = with_outputs(tables.store_objects(spark, root).select("key", "body"), suffix)
    changed = changed_fields(F.col("source_json"), F.col("output_json"))
    return (pairs.select("key", "output_key", changed.alias("changed_fields"), "source_json", "output_json")
            .filter(F.col("changed_fields").isNotNull()))


def write_enriched_outputs(outcomes: DataFrame, store_root: str) -> dict:
    """Write each ok result as its own file at ``{store_root}/{output_key}``, indent 2.

    Skipped and failed keys get no file, so the next run considers them again.
    """
    ok = outcomes.filter(F.col("status") == "ok").select(F.col("output_key").alias("key"), "result")
    return write_summary(write_json_values(ok, store_root, "result", indent=2))


def run_enrichment_replay(spark: SparkSession, root: str, store_root: str, run: int | None = None,
                          suffix: str = DEFAULT_SUFFIX) -> dict:
    """Apply one recorded run to a store folder: write the ok outputs of the pending documents.

    Does nothing when nothing is pending.
    """
    return write_enriched_outputs(enrich_pending_documents(spark, root, run, suffix), store_root)


def run_until_settled(spark: SparkSession, root: str, store_root: str, suffix: str = DEFAULT_SUFFIX) -> dict:
    """Apply the recorded runs in order: each ok result is written at its output key, indent 2.

    A key's output is written for the run that first gave ok; keys never ok get none.
    """
    settled = enrich_until_settled(spark, root, suffix).filter(F.col("status") == "ok")
    written = {"files": 0, "bytes": 0}
    store = tables.store_objects(spark, root).select("key", "body")
    calls = unique_calls(tables.model_replies(spark, root))
    # Runs in order, up to the last one that settles a key: after it the pending set
    # no longer shrinks, so later runs would write nothing.
    last_ok = settled.agg(F.max("ok_run")).first()[0]
    if last_ok is None:
        return written
    runs = [r[0] for r in calls.select("run_id").filter(F.col("run_id") <= last_ok).distinct()
            .orderBy("run_id").collect()]
    for run in runs:
        keys = settled.filter(F.col("ok_run") == run).select("key")
        pending = pending_sources(store, suffix).join(keys, "key", "left_semi")
        out = _outcomes(pending, calls.filter(F.col("run_id") == run))
        w = write_enriched_outputs(out, store_root)
        written = {k: written[k] + w[k] for k in written}
    return written
