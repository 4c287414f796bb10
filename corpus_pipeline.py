"""Turn raw documents into token ids for training a language model.

Each stage reads what the one before it kept: low-quality documents go, one document of
each group of near copies stays, documents that hold benchmark items go, secrets are
masked, and what is left is encoded. All stages but the last return the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qacorpus.llm.contamination import without_contaminated
from qacorpus.llm.quality import ACCEPT, fit_quality, with_quality
from qacorpus.llm.secret_scan import mask_secrets
from qacorpus.llm.similar_documents import group_similar_documents
from qacorpus.llm.tokens import encode_corpus
from qacorpus.session import scratch_path
from qacorpus.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality classifier, fitted on the labelled ones, rejects."""
    score = "score_of_quality"
    scored = with_quality(docs, fit_quality(docs, read_table(spark, root, "labels")), score)
    return scored.where(F.col(score) >= ACCEPT).drop(score)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.

    Of rows that repeat an id, the one whose text sorts first stays; rows without an id stay. The ids to act on are
    written first, so that Spark knows their size and moves texts only if it must.
    """
    path = scratch_path(spark, "near-copies")
    groups = group_similar_documents(docs).where("doc_id is not null").groupBy("doc_id").agg(
        F.max(F.col("component_id") < F.col("doc_id")).alias("is_copy"), F.count(F.lit(1)).alias("rows"))
    groups.where("is_copy or rows > 1").write.partitionBy("is_copy").parquet(path)
    found = spark.read.schema("doc_id long, rows long, is_copy boolean").parquet(path)
    repeated = found.where("not is_copy").select("doc_id")
    first = F.min_by(F.struct(*docs.columns), F.struct("text")).alias("row")
    once = docs.join(repeated, "doc_id", "left_semi").groupBy("doc_id").agg(first).select("row.*")
    return docs.join(found.select("doc_id"), "doc_id", "left_anti").unionByName(once).select(*docs.columns)


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark, also with other numbers or names."""
    return without_contaminated(docs, read_table(spark, root, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Mask credentials in the texts and bring n_chars up to date."""
    masked = mask_secrets(docs)
    length = F.length("text").cast(docs.schema["n_chars"].dataType) if "n_chars" in docs.columns else None
    return masked if length is None else masked.withColumn("n_chars", F.when(F.col("text").isNotNull(), length))


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Encode the texts: doc_id, n_tokens and ids, little-endian unsigned 32-bit integers."""
    return encode_corpus(docs, decode=False).select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("quality", keep_good),
    ("near_copies", keep_one_of_each_group),
    ("benchmark", drop_benchmark_documents),
    ("secrets", hide_secrets),
    ("tokens", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is kept below the session's checkpoint folder."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, f"pipeline-{name}")
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
