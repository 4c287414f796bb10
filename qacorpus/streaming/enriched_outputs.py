"""Keep every document's newest usable reply written beside it while enrichment runs go on.

The stream keeps, per source document, the newest usable reply seen so far: the one with
the highest run, then attempt, then call id. That is a maximum, so a call that is logged
twice or late changes nothing unless it is newer. A micro-batch passes on the documents
it touched, always with their newest reply; a batch that is repeated after a stop
therefore writes the same files again, and no older reply comes back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qacorpus.functions.json_values import reply_info
from qacorpus.functions.keys import DEFAULT_SUFFIX, is_source_key, output_key
from qacorpus.session import scratch_path
from qacorpus.sinks.files import write_json_values, write_summary
from qacorpus.sources import tables
from qacorpus.sources.schemas import MODEL_REPLY
from qacorpus.streaming.common import AVAILABLE_NOW, latest_per_key, run_to_completion, table_stream, write_batch

WRITTEN = "key STRING, output_key STRING, run_id BIGINT, call_id BIGINT, result STRING"


def start_enriched_outputs(log: DataFrame, sources: DataFrame, store_root: str, out_root: str, checkpoint: str,
                           suffix: str = DEFAULT_SUFFIX, trigger: dict = AVAILABLE_NOW):
    """Write the newest usable reply of each of ``sources`` (key) at its output key below ``store_root``, indent 2.

    ``log`` is a stream of the call log. What each micro-batch wrote is kept in
    ``{out_root}/written``. Calls that are not usable never replace or remove an output.
    """
    calls = log.filter(F.col("outcome") == "ok").join(sources.select("key"), "key", "left_semi")
    usable = calls.withColumn("read", reply_info("reply")).filter(F.col("read.result_class") == "ok")
    newest = usable.groupBy("key").agg(F.max(F.struct("run_id", "attempt", "call_id", "read.result")).alias("newest"))

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select("key", output_key("key", suffix).alias("output_key"), "newest.run_id", "newest.call_id",
                                 "newest.result"), f"{out_root}/written", batch_id)
        written = batch.sparkSession.read.schema(WRITTEN).parquet(f"{out_root}/written/batch_id={batch_id}")
        write_summary(write_json_values(written, store_root, "result", "output_key", indent=2))

    return (newest.writeStream.outputMode("update").foreachBatch(write)
            .option("checkpointLocation", f"{checkpoint}/enriched_outputs").trigger(**trigger).start())


def stream_enriched_outputs(spark: SparkSession, root: str, store_root: str | None = None, out_root: str | None = None,
                            checkpoint: str | None = None, max_files: int | None = None,
                            suffix: str = DEFAULT_SUFFIX) -> DataFrame:
    """Bring the outputs up to date with the call log; returns each source's newest reply: key, output_key, run_id, call_id, result."""
    out_root = out_root or scratch_path(spark, "enriched-outputs")
    sources = tables.store_objects(spark, root).filter(is_source_key("key", suffix)).select("key")
    run_to_completion(start_enriched_outputs(
        table_stream(spark, root, "model_replies", MODEL_REPLY, max_files), sources, store_root or f"{out_root}/store",
        out_root, checkpoint or f"{out_root}/_checkpoints", suffix))
    return latest_per_key(spark, f"{out_root}/written", WRITTEN, ["key"])
