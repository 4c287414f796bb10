"""Per-tag profiles of the crawl and of what the clean job will make of it.

Coverage counts, the answers-per-question fan-out, the most answered questions,
text size and HTML feature profiles, and cheap approximate counts and quantiles.
All counts are keyed aggregations with map-side combining; rankings use a salted
top-k so a hot tag is never ranked in one task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from qacorpus.functions.text import has_entity, has_non_ascii
from qacorpus.operators.items import ID_FIELD, flatten_items, is_error_envelope, latest_copies
from qacorpus.operators.topk import top_k_per_group
from qacorpus.plans.sql_common import ANSWER_ITEMS, QUESTION_ITEMS
from qacorpus.sources import tables


def _question_keys(spark: SparkSession, root: str) -> DataFrame:
    items = flatten_items(tables.question_pages(spark, root), "questions", ["question_id"])
    return items.filter(F.col("question_id").isNotNull()).select("tag", "question_id").distinct()


def _answer_keys(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (tag, question_id, answer_id) of answer items with an answer id."""
    items = flatten_items(tables.answer_pages(spark, root), "answers", ["answer_id", "question_id"])
    return items.filter(F.col("answer_id").isNotNull()).select("tag", "question_id", "answer_id").distinct()


def tag_coverage_report(spark: SparkSession, root: str) -> DataFrame:
    """Per tag: questions, answers, pairs, documents, unanswered questions, orphans and error envelopes."""
    q = _question_keys(spark, root)
    a = _answer_keys(spark, root)
    matched = a.join(q, ["tag", "question_id"], "left_semi")
    orphan = a.join(q, ["tag", "question_id"], "left_anti")
    metrics = [
        q.groupBy("tag").agg(F.count(F.lit(1)).alias("questions")),
        a.groupBy("tag").agg(F.count_distinct("answer_id").alias("answers")),
        matched.groupBy("tag").agg(F.count(F.lit(1)).alias("pairs"),
                                   F.count_distinct("question_id").alias("documents")),
        orphan.groupBy("tag").agg(F.count_distinct("answer_id").alias("orphans")),
    ]
    errors = []
    for entity in ("questions", "answers"):
        env = tables.envelopes(spark, root, entity)
        errors.append(env.select("tag", F.when(is_error_envelope(entity), 1).otherwise(0).alias("error_envelopes")))
    metrics.append(errors[0].unionByName(errors[1]).groupBy("tag").agg(F.sum("error_envelopes").alias("error_envelopes")))
    names = ["questions", "answers", "pairs", "documents", "orphans", "error_envelopes"]
    combined = metrics[0]
    for m in metrics[1:]:
        combined = combined.unionByName(m, allowMissingColumns=True)
    out = combined.groupBy("tag").agg(*[F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias(n) for n in names])
    return out.select("tag", "questions", "answers", "pairs", "documents",
                      (F.col("questions") - F.col("documents")).alias("unanswered"), "orphans", "error_envelopes")


def answer_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per tag and captured question: the number of distinct captured answers (0 included)."""
    q = _question_keys(spark, root)
    a = _answer_keys(spark, root).filter(F.col("question_id").isNotNull())
    n = a.groupBy("tag", "question_id").agg(F.count_distinct("answer_id").alias("n_answers"))
    return (q.join(n, ["tag", "question_id"], "left")
            .select("tag", "question_id", F.coalesce("n_answers", F.lit(0)).cast("bigint").alias("n_answers")))


def answers_per_question_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Per tag, how many questions have 0, 1, 2, ... captured answers."""
    return (answer_counts(spark, root).groupBy("tag", "n_answers")
            .agg(F.count(F.lit(1)).alias("n_questions")))


def top_answered_questions(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Per tag, the ``k`` questions with the most captured answers, ties by lower question id."""
    counts = answer_counts(spark, root)
    top = top_k_per_group(counts, ["tag"], [F.col("n_answers").desc(), F.col("question_id").asc()], k,
                          salt_cols=["question_id"])
    items = flatten_items(tables.question_pages(spark, root), "questions", ["question_id", "title"])
    # Only copies of the top questions are compared; each of those questions was captured.
    copies = items.join(top, ["tag", "question_id"])
    return latest_copies(copies, ["tag", "rank", "question_id", "n_answers"], ["title"])


def latest_measures(spark: SparkSession, root: str, measure: Callable[[str], Column]) -> DataFrame:
    """(tag, field, value): ``measure`` of the title and body of each question and the body of each answer.

    Every copy is measured where it is read and the latest copy is chosen after that,
    so no text is shuffled. Missing texts have no row.
    """
    def latest(pages: DataFrame, entity: str, names: dict[str, str]) -> DataFrame:
        key = ID_FIELD[entity]
        items = flatten_items(pages, entity, [key, *names]).filter(F.col(key).isNotNull())
        fields = F.array(*[F.when(F.col(f).isNotNull(), F.struct(F.lit(name).alias("field"), measure(f).alias("value")))
                           for f, name in names.items()])
        measured = items.select("tag", key, "fetched_at", "page_id", F.array_compact(fields).alias("fields"))
        return latest_copies(measured, ["tag", key], ["fields"]).select("tag", F.inline("fields"))

    return latest(tables.question_pages(spark, root), "questions", {"title": "title", "body": "question_body"}).unionByName(
        latest(tables.answer_pages(spark, root), "answers", {"body": "answer_body"}))


def document_size_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per tag and field: count and min, lower median and max length in code points.

    The median is exact (``percentile_disc``), aggregated from a frequency map of
    lengths, so it combines map-side and its state is bounded by distinct lengths.
    """
    lengths = latest_measures(spark, root, lambda text: F.char_length(text).cast("bigint"))
    return lengths.groupBy("tag", "field").agg(
        F.count(F.lit(1)).alias("n"), F.min("value").alias("min_chars"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY value)").cast("bigint").alias("median_chars"),
        F.max("value").alias("max_chars"))


def html_feature_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per tag and body field: bodies with code blocks, links, HTML entities or non-ASCII text."""
    def features(text: str) -> Column:
        t = F.col(text)
        return F.struct(t.contains("<pre>").alias("with_pre"), t.contains("<a ").alias("with_link"),
                        has_entity(t).alias("with_entity"), has_non_ascii(t).alias("non_ascii"))

    bodies = latest_measures(spark, root, features).filter(F.col("field") != "title")
    return bodies.groupBy("tag", "field").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.count_if(F.col(f"value.{c}")).alias(c) for c in ("with_pre", "with_link", "with_entity", "non_ascii")])


def approx_distinct_questions_per_tag(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct questions per tag (relative standard deviation ``rsd``)."""
    items = flatten_items(tables.question_pages(spark, root), "questions", ["question_id"])
    return (items.filter(F.col("question_id").isNotNull()).groupBy("tag")
            .agg(F.approx_count_distinct("question_id", rsd).cast("double").alias("approx_questions")))


def approx_body_length_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Per tag, approximate 50th/90th/99th percentiles of answer body length (rank error 1/accuracy)."""
    ai = flatten_items(tables.answer_pages(spark, root), "answers", ["answer_id", "body"])
    measured = ai.filter(F.col("answer_id").isNotNull()).withColumn("len", F.char_length("body").cast("bigint")).drop("body")
    lengths = latest_copies(measured, ["tag", "answer_id"], ["len"]).filter(F.col("len").isNotNull())
    q = F.percentile_approx("len", [0.5, 0.9, 0.99], accuracy)
    return (lengths.groupBy("tag").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("tag", "n", *[F.col("_q")[i].cast("bigint").alias(c) for i, c in enumerate(["p50", "p90", "p99"])]))


# Check SQL (DuckDB).
_KEYS_SQL = f"""
q AS (SELECT DISTINCT tag, question_id FROM ({QUESTION_ITEMS}) WHERE question_id IS NOT NULL),
a AS (SELECT DISTINCT tag, question_id, answer_id FROM ({ANSWER_ITEMS}) WHERE answer_id IS NOT NULL)
"""

TAG_COVERAGE_REPORT_SQL = f"""
WITH {_KEYS_SQL},
m AS (SELECT * FROM a WHERE EXISTS (SELECT 1 FROM q WHERE q.tag = a.tag AND q.question_id = a.question_id)),
o AS (SELECT * FROM a WHERE NOT EXISTS (SELECT 1 FROM q WHERE q.tag = a.tag AND q.question_id = a.question_id)),
e AS (SELECT tag, count(*) FILTER (WHERE error_id IS NOT NULL OR items IS NULL) AS n FROM
      (SELECT tag, error_id, items::VARCHAR AS items FROM question_pages
       UNION ALL SELECT tag, error_id, items::VARCHAR FROM answer_pages) GROUP BY tag),
t AS (SELECT tag FROM question_pages UNION SELECT tag FROM answer_pages)
SELECT t.tag,
  (SELECT count(*) FROM q WHERE q.tag = t.tag) AS questions,
  (SELECT count(DISTINCT answer_id) FROM a WHERE a.tag = t.tag) AS answers,
  (SELECT count(*) FROM m WHERE m.tag = t.tag) AS pairs,
  (SELECT count(DISTINCT question_id) FROM m WHERE m.tag = t.tag) AS documents,
  (SELECT count(*) FROM q WHERE q.tag = t.tag) - (SELECT count(DISTINCT question_id) FROM m WHERE m.tag = t.tag)
    AS unanswered,
  (SELECT count(DISTINCT answer_id) FROM o WHERE o.tag = t.tag) AS orphans,
  (SELECT coalesce(sum(n), 0) FROM e WHERE e.tag = t.tag)::BIGINT AS error_envelopes
FROM t
"""

_ANSWER_COUNTS_SQL = f"""
WITH {_KEYS_SQL}
SELECT q.tag, q.question_id, count(DISTINCT a.answer_id) AS n_answers
FROM q LEFT JOIN a ON a.tag = q.tag AND a.question_id = q.question_id GROUP BY q.tag, q.question_id
"""

ANSWERS_PER_QUESTION_HISTOGRAM_SQL = f"""
SELECT tag, n_answers, count(*) AS n_questions FROM ({_ANSWER_COUNTS_SQL}) GROUP BY ALL
"""

TOP_ANSWERED_QUESTIONS_SQL = f"""
WITH c AS ({_ANSWER_COUNTS_SQL}),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY tag ORDER BY n_answers DESC, question_id) AS INTEGER) AS rank
      FROM c),
t AS (SELECT tag, question_id, title FROM (
        SELECT *, row_number() OVER (PARTITION BY tag, question_id ORDER BY fetched_at DESC, page_id DESC) rn
        FROM ({QUESTION_ITEMS}) WHERE question_id IS NOT NULL) WHERE rn = 1)
SELECT r.tag, r.rank, r.question_id, r.n_answers, t.title FROM r JOIN t USING (tag, question_id) WHERE rank <= 10
"""

_LATEST_TEXTS_SQL = f"""
WITH q AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY tag, question_id ORDER BY fetched_at DESC, page_id DESC) rn
                          FROM ({QUESTION_ITEMS}) WHERE question_id IS NOT NULL) WHERE rn = 1),
a AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY tag, answer_id ORDER BY fetched_at DESC, page_id DESC) rn
                     FROM ({ANSWER_ITEMS}) WHERE answer_id IS NOT NULL) WHERE rn = 1)
SELECT * FROM (SELECT tag, 'title' AS field, title AS text FROM q
               UNION ALL SELECT tag, 'question_body', body FROM q
               UNION ALL SELECT tag, 'answer_body', body FROM a) WHERE text IS NOT NULL
"""

DOCUMENT_SIZE_PROFILE_SQL = f"""
WITH l AS (SELECT tag, field, length(text) AS n_chars FROM ({_LATEST_TEXTS_SQL})),
r AS (SELECT *, row_number() OVER (PARTITION BY tag, field ORDER BY n_chars) - 1 AS i,
             count(*) OVER (PARTITION BY tag, field) AS cnt FROM l)
SELECT tag, field, count(*) AS n, min(n_chars) AS min_chars,
       max(n_chars) FILTER (WHERE i = (cnt - 1) // 2) AS median_chars, max(n_chars) AS max_chars
FROM r GROUP BY tag, field
"""

HTML_FEATURE_PROFILE_SQL = f"""
SELECT tag, field, count(*) AS n, count(*) FILTER (WHERE contains(text, '<pre>')) AS with_pre,
       count(*) FILTER (WHERE contains(text, '<a ')) AS with_link,
       count(*) FILTER (WHERE regexp_matches(text, '&([A-Za-z]+|#[0-9]+);')) AS with_entity,
       count(*) FILTER (WHERE regexp_matches(text, '[^\\x00-\\x7F]')) AS non_ascii
FROM ({_LATEST_TEXTS_SQL}) WHERE field <> 'title' GROUP BY tag, field
"""
