"""Questions and answers derived from chat conversations, paired like the clean job.

A conversation's first user turn is its question and its assistant turns are the
answers. Questions of every tenth conversation are left out, which leaves their
answers without a question, as orphan answers in a real crawl would be.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qacorpus.sources import tables


def conversation_questions(conversations: DataFrame) -> DataFrame:
    """Question rows: user turns 0 and 1, conversations whose id mod 10 is not 9."""
    c = conversations.filter((F.col("role") == "user") & (F.col("turn") <= 1) & (F.col("conv_id") % 10 != 9))
    return c.select(F.concat(F.lit("tag"), (F.col("conv_id") % 3).cast("string")).alias("tag"),
                    F.col("conv_id").alias("question_id"),
                    F.concat(F.lit("Question "), F.col("conv_id").cast("string")).alias("title"),
                    F.col("text").alias("question_body"))


def conversation_answers(conversations: DataFrame) -> DataFrame:
    """Answer rows: every assistant turn, with answer id ``conv_id * 100 + turn``."""
    c = conversations.filter(F.col("role") == "assistant")
    return c.select(F.concat(F.lit("tag"), (F.col("conv_id") % 3).cast("string")).alias("tag"),
                    F.col("conv_id").alias("question_id"),
                    (F.col("conv_id") * 100 + F.col("turn")).alias("answer_id"),
                    F.col("text").alias("answer_body"))


def conversation_qa_documents(spark: SparkSession, root: str) -> DataFrame:
    """Per answered question: title, body and the answer with the highest id (ties: greatest body).

    Answers are reduced per question before the join (map-side combined), so a
    question with many turns does not multiply the joined rows.
    """
    conv = tables.conversations(spark, root)
    q = conversation_questions(conv)
    best = (conversation_answers(conv).groupBy("tag", "question_id")
            .agg(F.max(F.struct("answer_id", "answer_body")).alias("_b")))
    pairs = q.join(best, ["tag", "question_id"], "inner")
    return (pairs.groupBy("tag", "question_id", "title", "question_body")
            .agg(F.max("_b").alias("_b"))
            .select("tag", "question_id", "title", "question_body", F.col("_b.answer_body").alias("answer_body")))


# Check SQL (DuckDB).
CONVERSATION_QA_DOCUMENTS_SQL = """
WITH questions AS (
  SELECT 'tag' || CAST(conv_id % 3 AS VARCHAR) AS tag, conv_id AS question_id,
         'Question ' || CAST(conv_id AS VARCHAR) AS title, text AS body
  FROM conversations WHERE role = 'user' AND turn <= 1 AND conv_id % 10 <> 9),
answers AS (
  SELECT 'tag' || CAST(conv_id % 3 AS VARCHAR) AS tag, conv_id AS question_id, conv_id * 100 + turn AS answer_id,
         text AS body
  FROM conversations WHERE role = 'assistant')
SELECT q.tag, q.question_id, q.title, q.body AS question_body,
       arg_max(a.body, (a.answer_id, a.body)) AS answer_body
FROM questions q JOIN answers a ON q.tag = a.tag AND q.question_id = a.question_id
GROUP BY q.tag, q.question_id, q.title, q.body
"""
