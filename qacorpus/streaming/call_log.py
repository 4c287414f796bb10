"""Streaming jobs over the chat-model call log.

The log arrives as files in ``logged_at`` order; a call can be logged hours after
it was made, and a call is sometimes logged twice (identical rows).

* ``start_key_status``: current enrichment status per document key.
* ``start_windowed_outcomes``: calls per 10-minute window of call time, per model
  and outcome, emitted once a window can no longer change; calls logged more than
  2 hours after they were made go to a side output instead.
* ``start_rate_limited_calls``: the rate-limited calls, from which bursts of rate
  limiting per model are formed, separated by quiet gaps of 5 minutes.

The ``stream_*`` functions run a job over the log below a root as a bounded
stream. Windows still open when the input ends are closed by one final batch
computation over the same input (end of input means no call can still arrive).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qacorpus.operators.calls import with_call_status
from qacorpus.operators.numbering import prefix_sum, previous_values
from qacorpus.session import scratch_path
from qacorpus.sources import tables
from qacorpus.sources.schemas import MODEL_REPLY
from qacorpus.streaming.common import AVAILABLE_NOW, latest_per_key, run_to_completion, table_stream, write_batch

WINDOW = "10 minutes"
LATE_AFTER = "2 hours"
SESSION_GAP = "5 minutes"


def _log_stream(spark: SparkSession, root: str, max_files: int | None) -> DataFrame:
    return table_stream(spark, root, "model_replies", MODEL_REPLY, max_files)


STATUS_SCHEMA = "key STRING, last_run BIGINT, last_attempt INT, status STRING, error STRING"


def start_key_status(stream: DataFrame, out_root: str, checkpoint: str, trigger: dict = AVAILABLE_NOW):
    """Per key, the call with the highest (run_id, attempt) seen so far decides its status.

    The reduction is a max, so repeated and late-arriving calls are handled
    exactly; each micro-batch records the keys it changed.
    """
    last = F.max(F.struct("run_id", "attempt", "call_id", "outcome", "reply"))
    agg = stream.groupBy("key").agg(last.alias("_l"))

    def record(batch: DataFrame, batch_id: int) -> None:
        final = batch.select("key", F.col("_l.run_id").alias("last_run"), F.col("_l.attempt").alias("last_attempt"),
                             F.col("_l.outcome").alias("outcome"), F.col("_l.reply").alias("reply"))
        status = with_call_status(final).select("key", "last_run", "last_attempt", "status", "error")
        write_batch(status, f"{out_root}/key_status", batch_id)

    return (agg.writeStream.outputMode("update").foreachBatch(record)
            .option("checkpointLocation", f"{checkpoint}/key_status").trigger(**trigger).start())


def stream_key_status(spark: SparkSession, root: str, out_root: str | None = None, checkpoint: str | None = None,
                      max_files: int | None = None) -> DataFrame:
    """Run the key-status stream over the call log; returns the final status of every key."""
    out_root = out_root or scratch_path(spark, "key-status")
    checkpoint = checkpoint or f"{out_root}/_checkpoints"
    run_to_completion(start_key_status(_log_stream(spark, root, max_files), out_root, checkpoint))
    return latest_per_key(spark, f"{out_root}/key_status", STATUS_SCHEMA, ["key"])


def is_late(logged_at="logged_at", called_at="called_at", after: str = LATE_AFTER):
    return F.col(logged_at) > F.col(called_at) + F.expr(f"INTERVAL {after}")


def window_counts(calls: DataFrame) -> DataFrame:
    """Calls per 10-minute window of call time (aligned to UTC), model and outcome."""
    return (calls.groupBy(F.window("called_at", WINDOW), "model", "outcome")
            .agg(F.count(F.lit(1)).alias("n_calls"))
            .select(F.col("window.start").alias("window_start"), "model", "outcome", "n_calls"))


def start_windowed_outcomes(stream: DataFrame, out_root: str, checkpoint: str, trigger: dict = AVAILABLE_NOW) -> list:
    """Append each window's counts once the watermark passes its end; late calls to a side output.

    With the log arriving in ``logged_at`` order, a counted call (logged at most
    2 hours after it was made) is never behind the 2-hour watermark, so no
    counted call is dropped and each window is emitted once, complete. The side
    output holds every late call as logged; ``late_calls`` removes repeats.
    """
    late = (stream.filter(is_late()).writeStream.format("parquet")
            .option("path", f"{out_root}/late_calls").option("checkpointLocation", f"{checkpoint}/late_calls")
            .trigger(**trigger).start())
    counted = (stream.filter(~is_late()).withWatermark("called_at", LATE_AFTER)
               .dropDuplicatesWithinWatermark(["call_id"]))
    windows = (window_counts(counted).writeStream.outputMode("append").format("parquet")
               .option("path", f"{out_root}/windows").option("checkpointLocation", f"{checkpoint}/windows")
               .trigger(**trigger).start())
    return [late, windows]


def late_calls(spark: SparkSession, out_root: str) -> DataFrame:
    """The calls of the side output, each once."""
    return spark.read.schema(MODEL_REPLY).parquet(f"{out_root}/late_calls").dropDuplicates(["call_id"])


def stream_call_outcomes_windowed(spark: SparkSession, root: str, out_root: str | None = None,
                                  checkpoint: str | None = None, max_files: int | None = None) -> DataFrame:
    """Run the windowed call counts over the log; returns every window's counts.

    Windows the stream emitted, in this run or an earlier one on the same
    checkpoint, are read back; the others are closed by counting their calls
    once in batch.
    """
    out_root = out_root or scratch_path(spark, "call-windows")
    checkpoint = checkpoint or f"{out_root}/_checkpoints"
    run_to_completion(*start_windowed_outcomes(_log_stream(spark, root, max_files), out_root, checkpoint))
    emitted = spark.read.schema("window_start TIMESTAMP, model STRING, outcome STRING, n_calls BIGINT").parquet(
        f"{out_root}/windows")
    calls = tables.model_replies(spark, root).filter(~is_late()).dropDuplicates(["call_id"])
    rest = window_counts(calls).join(emitted.select("window_start", "model", "outcome"),
                                     ["window_start", "model", "outcome"], "left_anti")
    return emitted.unionByName(rest)


def sessions(calls: DataFrame) -> DataFrame:
    """Sessions of calls per model, without putting one model's calls in one task: a gap of 5 minutes or more starts a new one.

    Each call looks back at the previous call of its model (``previous_values``); a
    gap of 5 minutes or more flags a new session, a prefix sum of the flags numbers
    the sessions, and sessions aggregate by (model, session number).
    """
    c = calls.select("model", "called_at", "call_id", "key")
    prev = previous_values(c, "model", ["called_at", "call_id"], ["called_at"])
    gap = F.expr(f"INTERVAL {SESSION_GAP}")
    starts = (F.col("prev_called_at").isNull() | (F.col("called_at") >= F.col("prev_called_at") + gap)).cast("int")
    numbered = prefix_sum(prev.withColumn("_start", starts), "model", ["called_at", "call_id"], "_start", "_before")
    sid = F.col("_before") + F.col("_start")
    return (numbered.groupBy("model", sid.alias("_session")).agg(
        F.min("called_at").alias("session_start"), (F.max("called_at") + gap).alias("session_end"),
        F.count(F.lit(1)).alias("n_calls"), F.count_distinct("key").alias("n_keys"))
        .drop("_session"))


def start_rate_limited_calls(stream: DataFrame, out_root: str, checkpoint: str, trigger: dict = AVAILABLE_NOW):
    """Land every rate-limited call as logged, however late; ``sessions`` are formed on reading."""
    return (stream.filter(F.col("outcome") == "rate_limit").select("call_id", "model", "called_at", "key")
            .writeStream.format("parquet").option("path", f"{out_root}/calls")
            .option("checkpointLocation", f"{checkpoint}/calls").trigger(**trigger).start())


def stream_rate_limit_sessions(spark: SparkSession, root: str, out_root: str | None = None,
                               checkpoint: str | None = None, max_files: int | None = None) -> DataFrame:
    """Bring the landed rate-limited calls up to date with the log; returns all their sessions.

    A call can join two sessions however late it is logged, so sessions are worked
    out from all landed calls, repeats removed.
    """
    out_root = out_root or scratch_path(spark, "rate-limit-sessions")
    checkpoint = checkpoint or f"{out_root}/_checkpoints"
    run_to_completion(start_rate_limited_calls(_log_stream(spark, root, max_files), out_root, checkpoint))
    landed = spark.read.schema("call_id BIGINT, model STRING, called_at TIMESTAMP, key STRING").parquet(f"{out_root}/calls")
    return sessions(landed.dropDuplicates(["call_id"]))


# Check SQL (DuckDB) for the final results.
_UNIQUE = "SELECT DISTINCT ON (call_id) * FROM model_replies"

STREAM_CALL_OUTCOMES_WINDOWED_SQL = f"""
SELECT time_bucket(INTERVAL 10 MINUTE, called_at) AS window_start, model, outcome, count(*) AS n_calls
FROM ({_UNIQUE}) WHERE logged_at <= called_at + INTERVAL 2 HOUR GROUP BY ALL
"""

STREAM_RATE_LIMIT_SESSIONS_SQL = f"""
WITH c AS (SELECT * FROM ({_UNIQUE}) WHERE outcome = 'rate_limit'),
g AS (SELECT *, CASE WHEN lag(called_at) OVER w IS NULL
                       OR called_at >= lag(called_at) OVER w + INTERVAL 5 MINUTE THEN 1 ELSE 0 END AS new_session
      FROM c WINDOW w AS (PARTITION BY model ORDER BY called_at)),
s AS (SELECT *, sum(new_session) OVER (PARTITION BY model ORDER BY called_at
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT model, min(called_at) AS session_start, max(called_at) + INTERVAL 5 MINUTE AS session_end,
       count(*) AS n_calls, count(DISTINCT key) AS n_keys
FROM s GROUP BY model, sid
"""
