"""Every version of each clean document over the crawls: what a language model could read at any time.

The history is kept in a folder with two tables. ``parts`` holds the question copies and
answers of all envelopes added so far; ``versions`` holds the versions of each question,
written anew under a higher revision whenever one of its parts arrives. An envelope
that arrives late thus corrects the versions it falls into, and only touched questions
are read again. Both tables only grow, and adding the same envelopes twice, as after a
failed run, changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qacorpus.operators.pairs import document_parts
from qacorpus.session import scratch_path
from qacorpus.sources import tables

DOCUMENT_FIELDS = ["title", "question_body", "answer_id", "answer_body"]
VERSION_COLUMNS = ["tag", "question_id", "version", *DOCUMENT_FIELDS, "valid_from", "valid_to"]
VERSIONS_SCHEMA = ("tag STRING, question_id BIGINT, version INT, title STRING, question_body STRING, answer_id BIGINT, "
                   "answer_body STRING, valid_from TIMESTAMP, valid_to TIMESTAMP, revision BIGINT")


def document_versions(parts: DataFrame) -> DataFrame:
    """The versions of each document, from the parts that ``document_parts`` gives.

    At each fetch time the document is made of the greatest question copy and the greatest
    answer so far; parts fetched at the same time count together. A version starts where
    a field differs from just before.
    """
    question = Window.partitionBy("tag", "question_id").orderBy("fetched_at")
    # The default frame ends with the last row of equal fetched_at.
    so_far = parts.withColumn("fetched_at", F.coalesce("q.fetched_at", "a.fetched_at")).select(
        "tag", "question_id", "fetched_at", F.max("q").over(question).alias("q"), F.max("a").over(question).alias("a"))
    documents = so_far.where("q is not null and a is not null").select(
        "tag", "question_id", "fetched_at", F.col("q.title").alias("title"), F.col("q.body").alias("question_body"),
        F.col("a.answer_id").alias("answer_id"), F.col("a.body").alias("answer_body"))
    changed = F.greatest(F.row_number().over(question) == 1,
                         *[~F.col(f).eqNullSafe(F.lag(f).over(question)) for f in DOCUMENT_FIELDS])
    return documents.withColumn("starts", changed).where("starts").select(
        "tag", "question_id", F.row_number().over(question).alias("version"), *DOCUMENT_FIELDS,
        F.col("fetched_at").alias("valid_from"), F.lead("fetched_at").over(question).alias("valid_to"))


def add_to_history(question_envelopes: DataFrame, answer_envelopes: DataFrame, history_root: str) -> None:
    """Add envelopes, of any age, to the history at ``history_root``; one run at a time."""
    spark = question_envelopes.sparkSession
    added = document_parts(question_envelopes, answer_envelopes)
    added.write.mode("append").parquet(f"{history_root}/parts")
    parts = spark.read.schema(added.schema).parquet(f"{history_root}/parts")
    touched = added.select("tag", "question_id").distinct()
    empty = spark.createDataFrame([], VERSIONS_SCHEMA)
    empty.write.mode("append").parquet(f"{history_root}/versions")
    last = spark.read.schema(VERSIONS_SCHEMA).parquet(f"{history_root}/versions").agg(F.max("revision")).first()[0]
    document_versions(parts.join(touched, ["tag", "question_id"], "left_semi")).withColumn(
        "revision", F.lit((last or 0) + 1).cast("long")).write.mode("append").parquet(f"{history_root}/versions")


def read_history(spark: SparkSession, history_root: str) -> DataFrame:
    """All versions in the history at ``history_root``, each question's as last revised."""
    versions = spark.read.schema(VERSIONS_SCHEMA).parquet(f"{history_root}/versions")
    newest = F.max("revision").over(Window.partitionBy("tag", "question_id"))
    return versions.withColumn("newest", newest).where("revision = newest").select(*VERSION_COLUMNS)


def document_history(spark: SparkSession, root: str, history_root: str | None = None) -> DataFrame:
    """Add the crawled envelopes to the history at ``history_root`` (by default a new one) and return it."""
    history_root = (history_root or scratch_path(spark, "document-history")).rstrip("/")
    add_to_history(tables.question_pages(spark, root), tables.answer_pages(spark, root), history_root)
    return read_history(spark, history_root)
