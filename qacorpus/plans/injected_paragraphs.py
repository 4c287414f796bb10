"""Find paragraphs that enrichment put into several documents though their sources lack them."""

from __future__ import annotations

import re
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from qacorpus.functions.json_values import parse_value, storable
from qacorpus.functions.keys import DEFAULT_SUFFIX
from qacorpus.plans.enrich import with_outputs
from qacorpus.session import scratch_path
from qacorpus.sources import tables

# The comparison runs in executor-side Python workers; ship it by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PARAGRAPH = re.compile("<p>(.*?)</p>", re.S)


def paragraphs(value) -> set[str]:
    """The paragraphs of all strings in a parsed JSON value: what ``<p>`` elements hold, or else its lines."""
    found: set[str] = set()
    left = [value]
    while left:
        v = left.pop()
        if isinstance(v, dict):
            left.extend(v.values())
        elif isinstance(v, list):
            left.extend(v)
        elif isinstance(v, str):
            found.update(PARAGRAPH.findall(v) if "<p>" in v else v.split("\n"))
    return found - {""}


def new_paragraphs(source: str | None, output: str | None) -> list[str]:
    """The paragraphs that only the output has; none unless both texts are JSON."""
    (source_ok, before), (output_ok, after) = parse_value(source), parse_value(output)
    if not (source_ok and output_ok):
        return []
    return sorted(map(storable, paragraphs(after) - paragraphs(before)))


@F.pandas_udf(T.ArrayType(T.StringType()))
def injected(sources: pd.Series, outputs: pd.Series) -> pd.Series:
    return pd.Series([new_paragraphs(s, o) for s, o in zip(sources, outputs, strict=True)], dtype=object)


def find_injected_paragraphs(spark: SparkSession, root: str, min_documents: int = 2, suffix: str = DEFAULT_SUFFIX,
                             out_root: str | None = None) -> DataFrame:
    """Paragraphs that at least ``min_documents`` outputs have and their sources lack.

    Columns: paragraph, n_documents, and when the first and the last of these outputs were
    written. The outputs concerned are listed in ``{out_root}/affected_outputs``
    (output_key, paragraph), by default below a new folder in the work folder.
    """
    out_root = (out_root or scratch_path(spark, "injected-paragraphs")).rstrip("/")
    pairs = with_outputs(tables.store_objects(spark, root).select("key", "body", "last_modified"), suffix)
    added = pairs.select("output_key", "last_modified", F.explode(injected("source_json", "output_json")).alias("paragraph"))
    added.write.parquet(f"{out_root}/added")
    added = spark.read.schema(added.schema).parquet(f"{out_root}/added")
    found = added.groupBy("paragraph").agg(
        F.count(F.lit(1)).alias("n_documents"), F.min("last_modified").alias("first_written"),
        F.max("last_modified").alias("last_written")).where(F.col("n_documents") >= min_documents)
    added.join(found, "paragraph", "left_semi").select("output_key", "paragraph").write.parquet(f"{out_root}/affected_outputs")
    return found
