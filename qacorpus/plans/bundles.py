"""Pack a store's many small JSON files into few large ones with an index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qacorpus.functions.keys import is_json_key
from qacorpus.operators.numbering import prefix_sum
from qacorpus.session import scratch_path
from qacorpus.sinks.files import write_json_texts, write_summary
from qacorpus.sources import tables

BUNDLE_BYTES = 128 << 20


def bundle_index(store: DataFrame, bundle_bytes: int = BUNDLE_BYTES) -> DataFrame:
    """Where each JSON document of ``store`` (key, body) goes: key, bundle, start and n_bytes.

    Documents are laid end to end in byte order of their keys. A bundle begins with the
    first document at or after each multiple of ``bundle_bytes``; no document is cut.
    """
    sizes = store.filter(is_json_key("key") & F.col("body").isNotNull()).select(
        "key", F.octet_length("body").cast("bigint").alias("n_bytes"))
    placed = prefix_sum(sizes, (), ["key"], "n_bytes", "position").withColumn(
        "bundle", F.floor(F.col("position") / F.lit(bundle_bytes)).cast("bigint"))
    first = F.min("position").over(Window.partitionBy("bundle"))
    return placed.select("key", "bundle", (F.col("position") - first).alias("start"), "n_bytes")


def bundle_name(bundle="bundle"):
    return F.format_string("bundle-%012d", F.col(bundle))


def write_bundles(store: DataFrame, out_root: str, bundle_bytes: int = BUNDLE_BYTES) -> DataFrame:
    """Write each bundle as one file below ``{out_root}/bundles`` and the index to ``{out_root}/index``; returns the index.

    The store's own files stay as they are. A task holds one bundle at a time.
    """
    path = f"{out_root.rstrip('/')}/index"
    index = bundle_index(store, bundle_bytes)
    index.write.parquet(path)
    index = store.sparkSession.read.schema(index.schema).parquet(path)
    parts = F.array_sort(F.collect_list(F.struct("start", "n_bytes", "body")))
    bundles = index.join(store.select("key", "body"), "key").groupBy("bundle").agg(parts.alias("parts")).select(
        bundle_name().alias("key"), F.array_join("parts.body", "").alias("text"))
    write_summary(write_json_texts(bundles, f"{out_root.rstrip('/')}/bundles", "text"))
    return index


def compact_document_store(spark: SparkSession, root: str, bundle_bytes: int = 256 << 10, out_root: str | None = None) -> DataFrame:
    """The document store in bundles, written to ``out_root`` (by default a new folder in the work folder); returns their index."""
    store = tables.store_objects(spark, root).select("key", "body")
    return write_bundles(store, out_root or scratch_path(spark, "bundles"), bundle_bytes)
