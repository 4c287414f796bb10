"""Readers for the landed tables below a root folder.

Each table is Parquet at ``{root}/{name}.parquet``. The readers return lazy
DataFrames; Catalyst pushes filters and column (and nested-field) selections of
the jobs down into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ENTITY_TABLES = {"questions": "question_pages", "answers": "answer_pages"}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``name`` below ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def question_pages(spark: SparkSession, root: str) -> DataFrame:
    """Question envelopes as landed: one row per envelope file of the question crawl."""
    return read_table(spark, root, "question_pages")


def answer_pages(spark: SparkSession, root: str) -> DataFrame:
    """Answer envelopes as landed: one row per envelope file of the answer crawl."""
    return read_table(spark, root, "answer_pages")


def envelopes(spark: SparkSession, root: str, entity: str) -> DataFrame:
    """Envelopes of ``entity`` ('questions' or 'answers')."""
    return read_table(spark, root, ENTITY_TABLES[entity])


def topic_tags(spark: SparkSession, root: str) -> DataFrame:
    """The crawler's configured topics (a small, fixed table)."""
    return read_table(spark, root, "topic_tags")


def store_objects(spark: SparkSession, root: str) -> DataFrame:
    """Listing and content of the document store, one row per object."""
    return read_table(spark, root, "store_objects")


def model_replies(spark: SparkSession, root: str) -> DataFrame:
    """Log of chat-model calls, one row per attempt as logged."""
    return read_table(spark, root, "model_replies")


def conversations(spark: SparkSession, root: str) -> DataFrame:
    """Chat conversations, one row per turn."""
    return read_table(spark, root, "conversations")
