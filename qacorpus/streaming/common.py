"""Shared pieces of the streaming jobs: sources, idempotent batch tables, running to completion.

Sources are file streams: every new file in the input folder is a unit of
arrival, processed in modification-time order, ``max_files`` per micro-batch.
State and progress live in the checkpoint folder, so a restart resumes where the
last committed micro-batch ended.

Outputs that ``foreachBatch`` upserts are written per micro-batch to
``{table}/batch_id={n}`` with overwrite: replaying a batch after a failure
rewrites the same folder, which makes those sinks exactly-once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


# The trigger of every ``start_*`` function unless told otherwise: process what has arrived, then stop.
# ``{"processingTime": "1 minute"}`` keeps a stream running.
AVAILABLE_NOW = {"availableNow": True}


def file_stream(spark: SparkSession, path: str, schema, glob: str | None = None, max_files: int | None = None,
                fmt: str = "parquet") -> DataFrame:
    """A stream of the rows of files arriving below ``path`` (optionally only names matching ``glob``)."""
    r = spark.readStream.schema(schema).format(fmt)
    if glob:
        r = r.option("pathGlobFilter", glob)
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    return r.load(path)


def table_stream(spark: SparkSession, root: str, table: str, schema, max_files: int | None = None) -> DataFrame:
    """A stream over the landed table ``{root}/{table}.parquet``, a folder of part files or a single file."""
    path = f"{root}/{table}.parquet"
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    if target.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).getFileStatus(target).isDirectory():
        return file_stream(spark, path, schema, max_files=max_files)
    # A stream reads folders only, so a single file is picked out of its parent.
    return file_stream(spark, root, schema, glob=f"{table}.parquet", max_files=max_files)


def write_batch(df: DataFrame, table: str, batch_id: int, partition_by: tuple[str, ...] = ()) -> None:
    """Write one micro-batch's rows to ``{table}/batch_id={batch_id}``, replacing an earlier attempt."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(f"{table}/batch_id={batch_id}")


def latest_per_key(spark: SparkSession, table: str, schema: str, keys: list[str]) -> DataFrame:
    """The row of each key from its latest micro-batch in a batch table written by ``write_batch``."""
    t = spark.read.schema(f"{schema}, batch_id BIGINT").parquet(table)
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return t.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).drop("_r", "batch_id")


def run_to_completion(*queries: StreamingQuery) -> None:
    """Wait for queries started with ``trigger(availableNow=True)``; re-raise a failure."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(str(q.exception()))
