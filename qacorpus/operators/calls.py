"""Reduction of the chat-model call log to per-key outcomes.

The log has one row per attempt; a call logged twice appears as identical rows
with the same ``call_id``. A key's attempts in a run end at its first ``ok`` or
``client_error``, after the retry limit, or when the run stopped; the call with the
highest attempt decides the key's status in that run:

* outcome other than ``ok``  -> failed, error = outcome
* ``ok`` with a null reply    -> failed, error = 'no_content'
* reply not JSON              -> failed, error = 'bad_json'
* reply a falsy JSON value    -> skipped
* otherwise                   -> ok, result = the parsed value
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qacorpus.functions.json_values import reply_info

RETRYABLE = ("rate_limit", "api_error")
MAX_ATTEMPTS = 6


def unique_calls(log: DataFrame) -> DataFrame:
    """One row per ``call_id`` (repeated log rows of a call are identical copies)."""
    return log.dropDuplicates(["call_id"])


def final_calls(calls: DataFrame, keys=("run_id", "key")) -> DataFrame:
    """Per run and key: the call with the highest attempt, and how many distinct calls there were.

    Columns: *keys, attempts, outcome, reply, n_calls.
    """
    last = F.max(F.struct(F.col("attempt"), F.col("call_id"), F.col("outcome"), F.col("reply")))
    g = calls.groupBy(*keys).agg(last.alias("_l"), F.count(F.lit(1)).alias("n_calls"))
    return g.select(*keys, F.col("_l.attempt").alias("attempts"), F.col("_l.outcome").alias("outcome"),
                    F.col("_l.reply").alias("reply"), "n_calls")


def with_call_status(final: DataFrame) -> DataFrame:
    """Add ``status``, ``error`` and ``result`` from the deciding call's outcome and reply."""
    info = reply_info(F.col("reply"))
    d = final.withColumn("_r", info)
    cls = F.col("_r.result_class")
    ok_call = F.col("outcome") == "ok"
    status = (F.when(~ok_call, "failed").when(cls == "falsy", "skipped").when(cls == "ok", "ok")
              .otherwise("failed"))
    error = F.when(~ok_call, F.col("outcome")).when(cls.isin("no_content", "bad_json"), cls)
    result = F.when(ok_call & (cls == "ok"), F.col("_r.result"))
    return d.withColumn("status", status).withColumn("error", error).withColumn("result", result).drop("_r")


def is_exhausted(outcome: Column, attempts: Column) -> Column:
    """A key whose retries ran out: a retryable failure at the last allowed attempt."""
    return outcome.isin(*RETRYABLE) & (attempts == MAX_ATTEMPTS)
