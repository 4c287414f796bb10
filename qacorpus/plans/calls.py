"""Reports over the chat-model call log: outcomes per run, reply quality, retries, usage.

Every report first drops repeated log rows of a call (same ``call_id``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qacorpus.functions.json_values import reply_info
from qacorpus.functions.time import utc_hour
from qacorpus.operators.calls import final_calls, is_exhausted, unique_calls, with_call_status
from qacorpus.sources import tables


def _calls(spark: SparkSession, root: str) -> DataFrame:
    return unique_calls(tables.model_replies(spark, root))


def run_outcome_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per run and status: keys that ended ok, skipped or failed, and their distinct calls."""
    per_key = with_call_status(final_calls(_calls(spark, root)))
    return per_key.groupBy("run_id", "status").agg(F.count(F.lit(1)).alias("n_keys"),
                                                   F.sum("n_calls").cast("bigint").alias("calls"))


def classify_replies(spark: SparkSession, root: str) -> DataFrame:
    """Every successful call's reply as ok, falsy, no_content or bad_json, and whether it was fenced."""
    ok = _calls(spark, root).filter(F.col("outcome") == "ok")
    return ok.select("call_id", "run_id", "key", reply_info(F.col("reply"))["result_class"].alias("result_class"),
                     F.coalesce(F.col("reply").contains("```"), F.lit(False)).alias("fenced"))


def retry_attempt_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Per run and number of attempts: keys, keys that ended ok, keys whose retries ran out."""
    per_key = final_calls(_calls(spark, root))
    return per_key.groupBy("run_id", "attempts").agg(
        F.count(F.lit(1)).alias("n_keys"), F.count_if(F.col("outcome") == "ok").alias("n_final_ok"),
        F.count_if(is_exhausted(F.col("outcome"), F.col("attempts"))).alias("n_exhausted"))


def call_outcomes_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC hour, model and outcome: calls, distinct keys and token totals."""
    c = _calls(spark, root)
    return c.groupBy(utc_hour("called_at").alias("hour"), "model", "outcome").agg(
        F.count(F.lit(1)).alias("n_calls"), F.count_distinct("key").alias("n_keys"),
        F.sum(F.coalesce("prompt_tokens", F.lit(0))).cast("bigint").alias("prompt_tokens"),
        F.sum(F.coalesce("completion_tokens", F.lit(0))).cast("bigint").alias("completion_tokens"))


def token_usage_by_run(spark: SparkSession, root: str) -> DataFrame:
    """Per run and model: calls, successful calls, keys, tokens and the run's time span."""
    c = _calls(spark, root)
    return c.groupBy("run_id", "model").agg(
        F.count(F.lit(1)).alias("n_calls"), F.count_if(F.col("outcome") == "ok").alias("n_ok"),
        F.count_distinct("key").alias("n_keys"),
        F.sum(F.coalesce("prompt_tokens", F.lit(0))).cast("bigint").alias("prompt_tokens"),
        F.sum(F.coalesce("completion_tokens", F.lit(0))).cast("bigint").alias("completion_tokens"),
        F.min("called_at").alias("first_call"), F.max("called_at").alias("last_call"))


def enrich_cost_per_document(spark: SparkSession, root: str) -> DataFrame:
    """Per document key: runs and calls spent on it, tokens used, and the first run with a successful call.

    Sizes what each document cost to enrich, across every recorded run.
    """
    c = _calls(spark, root)
    return c.groupBy("key").agg(
        F.count_distinct("run_id").alias("n_runs"), F.count(F.lit(1)).alias("n_calls"),
        F.count_if(F.col("outcome") == "ok").alias("n_ok"),
        F.sum(F.coalesce("prompt_tokens", F.lit(0))).cast("bigint").alias("prompt_tokens"),
        F.sum(F.coalesce("completion_tokens", F.lit(0))).cast("bigint").alias("completion_tokens"),
        F.min(F.when(F.col("outcome") == "ok", F.col("run_id"))).alias("first_ok_run"),
        F.min("called_at").alias("first_call"), F.max("called_at").alias("last_call"))


def retry_wait_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per run and attempt number (2 and up): how long keys waited since their previous attempt.

    The wait is the gap in call time between consecutive attempts of a key in a
    run, in seconds; the profile shows whether retries back off as configured.
    """
    c = _calls(spark, root).select("run_id", "key", "attempt", "call_id", "called_at")
    attempts = Window.partitionBy("run_id", "key").orderBy("attempt", "call_id")
    prev = c.withColumn("prev_called_at", F.lag("called_at").over(attempts))
    # Waits in whole microseconds: sums are exact, so the average does not depend on
    # the order rows are added in.
    wait_us = F.unix_micros("called_at") - F.unix_micros("prev_called_at")
    waits = prev.filter(F.col("prev_called_at").isNotNull()).withColumn("wait_us", wait_us)
    g = waits.groupBy("run_id", "attempt").agg(
        F.count(F.lit(1)).alias("n_keys"), F.min("wait_us").alias("_min"), F.sum("wait_us").alias("_sum"),
        F.max("wait_us").alias("_max"))
    us = F.lit(1e6)
    return g.select("run_id", "attempt", "n_keys", (F.col("_min") / us).alias("min_wait_s"),
                    (F.col("_sum") / F.col("n_keys") / us).alias("avg_wait_s"), (F.col("_max") / us).alias("max_wait_s"))


# Check SQL (DuckDB) for the reports that do not parse replies.
_UNIQUE_CALLS_SQL = "SELECT DISTINCT ON (call_id) * FROM model_replies"

RETRY_ATTEMPT_HISTOGRAM_SQL = f"""
WITH f AS (SELECT run_id, key, max(attempt) AS attempts, arg_max(outcome, attempt) AS outcome
           FROM ({_UNIQUE_CALLS_SQL}) GROUP BY run_id, key)
SELECT run_id, attempts, count(*) AS n_keys, count(*) FILTER (WHERE outcome = 'ok') AS n_final_ok,
       count(*) FILTER (WHERE outcome IN ('rate_limit', 'api_error') AND attempts = 6) AS n_exhausted
FROM f GROUP BY run_id, attempts
"""

CALL_OUTCOMES_BY_HOUR_SQL = f"""
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', called_at))) AS hour, model, outcome, count(*) AS n_calls,
       count(DISTINCT key) AS n_keys, sum(coalesce(prompt_tokens, 0))::BIGINT AS prompt_tokens,
       sum(coalesce(completion_tokens, 0))::BIGINT AS completion_tokens
FROM ({_UNIQUE_CALLS_SQL}) GROUP BY ALL
"""

TOKEN_USAGE_BY_RUN_SQL = f"""
SELECT run_id, model, count(*) AS n_calls, count(*) FILTER (WHERE outcome = 'ok') AS n_ok,
       count(DISTINCT key) AS n_keys, sum(coalesce(prompt_tokens, 0))::BIGINT AS prompt_tokens,
       sum(coalesce(completion_tokens, 0))::BIGINT AS completion_tokens, min(called_at) AS first_call,
       max(called_at) AS last_call
FROM ({_UNIQUE_CALLS_SQL}) GROUP BY ALL
"""

ENRICH_COST_PER_DOCUMENT_SQL = f"""
SELECT key, count(DISTINCT run_id) AS n_runs, count(*) AS n_calls, count(*) FILTER (WHERE outcome = 'ok') AS n_ok,
       sum(coalesce(prompt_tokens, 0))::BIGINT AS prompt_tokens,
       sum(coalesce(completion_tokens, 0))::BIGINT AS completion_tokens,
       min(run_id) FILTER (WHERE outcome = 'ok') AS first_ok_run, min(called_at) AS first_call,
       max(called_at) AS last_call
FROM ({_UNIQUE_CALLS_SQL}) GROUP BY key
"""

RETRY_WAIT_PROFILE_SQL = f"""
WITH c AS (SELECT run_id, key, attempt, called_at,
                  lag(called_at) OVER (PARTITION BY run_id, key ORDER BY attempt, call_id) AS prev
           FROM ({_UNIQUE_CALLS_SQL})),
w AS (SELECT run_id, attempt, epoch_us(called_at) - epoch_us(prev) AS wait_us FROM c WHERE prev IS NOT NULL)
SELECT run_id, attempt, count(*) AS n_keys, min(wait_us) / 1e6 AS min_wait_s,
       CAST(sum(wait_us) AS DOUBLE) / count(*) / 1e6 AS avg_wait_s, max(wait_us) / 1e6 AS max_wait_s
FROM w GROUP BY run_id, attempt
"""
