"""Session helpers: a tuned local session for scripts and tests, and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job of the package relies on: UTC timestamps (crawl and call times are UTC),
# adaptive execution for runtime join choice, partition coalescing and skew splitting.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Documents and replies can be tens of kilobytes: keep Arrow batches to Python small.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


# Settings for large clusters (tens of terabytes): let adaptive execution size the
# shuffles from a high initial partition count towards ~256 MB partitions, read
# Parquet in 256 MB splits, keep streaming state in RocksDB (off-heap, spills to
# local disk, checkpointed to the shared folder), and split skewed join partitions.
CLUSTER_CONF = {
    **RECOMMENDED_CONF,
    "spark.sql.shuffle.partitions": "20000",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "20000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "qacorpus") -> SparkSession:
    """A local session with the package's settings, for scripts and tests."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", "8g")
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is the cluster's ``spark.checkpoint.dir``. Only a local session without that
    setting gets a fresh temporary folder, so that tests and scripts run unchanged;
    a cluster session without it is an error, since a machine-local folder would
    not be visible to other executors.
    """
    context = spark.sparkContext
    folder = context.getConf().get("spark.checkpoint.dir")
    current = context._jsc.sc().getCheckpointDir()
    if folder:
        if not current.isDefined():
            context.setCheckpointDir(folder)
        return folder.rstrip("/")
    if not current.isDefined():
        if not context.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that need one")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="qacorpus-work-"))
        current = context._jsc.sc().getCheckpointDir()
    return current.get().rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path below the work folder for one run of one job."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def as_local_path(path: str) -> str | None:
    """The local file system path of ``path``, or None for a remote URI."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    if "://" in path:
        return None
    return os.path.abspath(path)


def ship_library(spark: SparkSession) -> str:
    """Make this package importable on executors: zip it into the work folder and add it.

    The JSON helpers, the file writers and the model client run in Python workers,
    which import them by module name; on a cluster where the package is not
    installed on every node, call this once per session.
    """
    import shutil

    package_dir = os.path.dirname(os.path.abspath(__file__))
    target = scratch_path(spark, "qacorpus-lib")
    local = as_local_path(target)
    base = local if local is not None else tempfile.mkdtemp(prefix="qacorpus-lib-")
    archive = shutil.make_archive(base, "zip", root_dir=os.path.dirname(package_dir), base_dir="qacorpus")
    spark.sparkContext.addPyFile(archive)
    return archive
