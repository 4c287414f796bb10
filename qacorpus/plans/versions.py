"""Item versions across crawls: current state, version history and change capture.

Recrawls fetch the same question or answer again, sometimes edited. These jobs
keep one current row per id, a slowly changing history of questions (a new
version whenever title, body, score or last activity changes) and the ids that are
new or changed after a point in time.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qacorpus.functions.time import utc_date, utc_timestamp
from qacorpus.operators.items import ANSWER_FIELDS, QUESTION_FIELDS, flatten_items
from qacorpus.plans.sql_common import ANSWER_ITEMS, QUESTION_ITEMS
from qacorpus.sources import tables

# Fields whose change opens a new question version.
VERSIONED_FIELDS = ["title", "body", "score", "last_activity_date"]
DEFAULT_LOOKBACK_DAYS = 30


def current_items(items: DataFrame, id_field: str, fields: list[str]) -> DataFrame:
    """Current state per id: the latest copy across tags, its fetch time and page, and the tags it was crawled under.

    The latest copy is the one fetched last and, of those, the one with the highest page id.
    """
    values = [f for f in fields if f != id_field]
    latest = F.max(F.struct("fetched_at", "page_id", *values))
    out = (items.filter(F.col(id_field).isNotNull()).groupBy(id_field)
           .agg(latest.alias("_l"), F.array_sort(F.collect_set("tag")).alias("crawl_tags")))
    return out.select(id_field, *[F.col(f"_l.{v}").alias(v) for v in values], "crawl_tags",
                      "_l.fetched_at", "_l.page_id")


def latest_question_versions(spark: SparkSession, root: str) -> DataFrame:
    """One current row per question: its most recently fetched copy and every tag it was crawled under."""
    return current_items(flatten_items(tables.question_pages(spark, root), "questions"), "question_id",
                         QUESTION_FIELDS).drop("page_id")


def latest_answer_versions(spark: SparkSession, root: str) -> DataFrame:
    """One current row per answer: its most recently fetched copy and every tag it was crawled under."""
    return current_items(flatten_items(tables.answer_pages(spark, root), "answers"), "answer_id",
                         ANSWER_FIELDS).drop("page_id")


def upsert_current(current: DataFrame, batch: DataFrame, id_field: str) -> DataFrame:
    """Merge a batch into a current-state table, both as ``current_items`` returns them.

    The copy fetched last wins and, at equal times, the one with the highest page id,
    whatever the order of the batches; ``crawl_tags`` is the union of both sides.
    """
    cols = current.columns
    values = [c for c in cols if c not in (id_field, "crawl_tags", "fetched_at", "page_id")]
    latest = F.max(F.struct("fetched_at", "page_id", *values))
    tags = F.array_sort(F.array_distinct(F.flatten(F.collect_list("crawl_tags"))))
    out = current.unionByName(batch.select(*cols)).groupBy(id_field).agg(latest.alias("_l"), tags.alias("crawl_tags"))
    return out.select(*[c if c in (id_field, "crawl_tags") else f"_l.{c}" for c in cols])


def question_copies(spark: SparkSession, root: str) -> DataFrame:
    """Question items with a non-null id, with the fields that define a version."""
    items = flatten_items(tables.question_pages(spark, root), "questions", ["question_id", *VERSIONED_FIELDS])
    return items.filter(F.col("question_id").isNotNull())


def build_history(copies: DataFrame, start: DataFrame | None = None, id_field: str = "question_id",
                  fields: list[str] = VERSIONED_FIELDS) -> DataFrame:
    """Version history from copies ordered per id by fetched_at, page_id, position.

    A copy opens a version when any of ``fields`` differs from the previous copy (a
    null equal to a null). ``start`` optionally holds each id's open version (from
    an earlier merge): its fields seed the comparison and its number the counting.
    One shuffle by id serves all steps; an id has about one copy per crawl.
    """
    c = copies.select(id_field, *fields, "fetched_at", F.lit(1).alias("_rank"), "page_id", "position",
                      F.lit(None).cast("int").alias("_version"))
    if start is not None:
        c = c.unionByName(start.select(id_field, *fields, F.col("valid_from").alias("fetched_at"), F.lit(0).alias("_rank"),
                                       F.col("version").alias("_version")), allowMissingColumns=True)
    w = Window.partitionBy(id_field).orderBy("fetched_at", "_rank", "page_id", "position")
    opens = F.greatest(F.row_number().over(w) == 1, *[~F.col(f).eqNullSafe(F.lag(f).over(w)) for f in fields])
    first = F.coalesce(F.max("_version").over(Window.partitionBy(id_field)), F.lit(1))
    valid_to = F.lead("fetched_at").over(w)
    return c.withColumn("_opens", opens).filter("_opens").select(
        id_field, (first + F.row_number().over(w) - 1).cast("int").alias("version"), *fields,
        F.col("fetched_at").alias("valid_from"), valid_to.alias("valid_to"), valid_to.isNull().alias("is_current"))


def merge_question_history(spark: SparkSession, root: str) -> DataFrame:
    """Version history of every question over all its crawl copies."""
    return build_history(question_copies(spark, root))


# Fields whose change opens a new answer version.
ANSWER_VERSIONED_FIELDS = ["body", "score", "is_accepted", "last_activity_date"]


def answer_copies(spark: SparkSession, root: str) -> DataFrame:
    """Answer items with a non-null id, with the fields that define a version."""
    items = flatten_items(tables.answer_pages(spark, root), "answers", ["answer_id", *ANSWER_VERSIONED_FIELDS])
    return items.filter(F.col("answer_id").isNotNull())


def answer_edit_history(spark: SparkSession, root: str) -> DataFrame:
    """Version history of every answer: a new version whenever body, score, accepted flag or activity changes."""
    return build_history(answer_copies(spark, root), id_field="answer_id", fields=ANSWER_VERSIONED_FIELDS)


def merge_history_batch(history: DataFrame, batch_copies: DataFrame, id_field: str = "question_id",
                        fields: list[str] = VERSIONED_FIELDS) -> DataFrame:
    """Merge a new batch of copies (fetched after the history) into a history table.

    Closed versions of untouched questions are kept as they are; for questions in
    the batch, the open version is re-evaluated together with the new copies, so
    it is closed and new versions are appended only when content changed.
    """
    touched = batch_copies.select(id_field).distinct()
    keep = history.join(touched, id_field, "left_anti")
    old = history.join(touched, id_field, "left_semi")
    closed = old.filter(~F.col("is_current"))
    open_ = old.filter(F.col("is_current"))
    rebuilt = build_history(batch_copies, start=open_, id_field=id_field, fields=fields)
    return keep.unionByName(closed).unionByName(rebuilt)


def merge_history_into(spark: SparkSession, history_path: str, batch_copies: DataFrame, out_path: str) -> DataFrame:
    """Merge a batch into the history table at ``history_path`` and write the result to ``out_path``.

    Writing each merged version (instead of chaining merges in one plan) keeps the
    plan of every merge the same size however many batches came before.
    """
    merge_history_batch(spark.read.parquet(history_path), batch_copies).write.parquet(out_path)
    return spark.read.parquet(out_path)


def upsert_current_into(spark: SparkSession, current_path: str, batch: DataFrame, id_field: str,
                        out_path: str) -> DataFrame:
    """Upsert a batch into the current-state table at ``current_path``, writing the result to ``out_path``."""
    upsert_current(spark.read.parquet(current_path), batch, id_field).write.parquet(out_path)
    return spark.read.parquet(out_path)


def tag_drift_report(spark: SparkSession, root: str) -> DataFrame:
    """Per tag and UTC day of fetch: questions first seen, questions re-fetched with changed
    content, and answers first seen, to watch how fresh each tag's crawl is.

    A question changes on a day when one of its copies that day differs from the
    copy before it in the same tag (title, body, score or last activity). One row
    per tag and day with an envelope fetched without error.
    """
    q = flatten_items(tables.question_pages(spark, root), "questions", ["question_id", *VERSIONED_FIELDS])
    q = q.filter(F.col("question_id").isNotNull())
    first_q = (q.groupBy("tag", "question_id").agg(F.min("fetched_at").alias("_first"))
               .groupBy("tag", utc_date("_first").alias("day")).agg(F.count(F.lit(1)).alias("new_questions")))
    copies = Window.partitionBy("tag", "question_id").orderBy("fetched_at", "page_id", "position")
    differs = F.greatest(*[~F.col(f).eqNullSafe(F.lag(f).over(copies)) for f in VERSIONED_FIELDS])
    changed = (q.withColumn("_changed", (F.row_number().over(copies) > 1) & differs).filter("_changed")
               .select("tag", "question_id", utc_date("fetched_at").alias("day")).distinct()
               .groupBy("tag", "day").agg(F.count(F.lit(1)).alias("changed_questions")))
    a = flatten_items(tables.answer_pages(spark, root), "answers", ["answer_id"])
    first_a = (a.filter(F.col("answer_id").isNotNull()).groupBy("tag", "answer_id")
               .agg(F.min("fetched_at").alias("_first"))
               .groupBy("tag", utc_date("_first").alias("day")).agg(F.count(F.lit(1)).alias("new_answers")))
    days = (tables.question_pages(spark, root).select("tag", "fetched_at", "error_id")
            .unionByName(tables.answer_pages(spark, root).select("tag", "fetched_at", "error_id"))
            .filter(F.col("error_id").isNull()).select("tag", utc_date("fetched_at").alias("day")).distinct())
    names = ["new_questions", "changed_questions", "new_answers"]
    combined = days
    for m in (first_q, changed, first_a):
        combined = combined.unionByName(m, allowMissingColumns=True)
    return combined.groupBy("tag", "day").agg(
        *[F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias(n) for n in names])


def default_since(envelopes: list[DataFrame], days: int = DEFAULT_LOOKBACK_DAYS) -> datetime:
    """``days`` before the latest fetch: the default window of an incremental run."""
    latest = None
    for env in envelopes:
        v = env.agg(F.max("fetched_at")).first()[0]
        latest = v if latest is None or (v is not None and v > latest) else latest
    return (latest or datetime(1970, 1, 1)) - timedelta(days=days)


def changed_questions_since(spark: SparkSession, root: str, since: datetime | str | None = None) -> DataFrame:
    """Questions new or changed in envelopes fetched after ``since``.

    Default ``since``: 30 days before the latest question fetch. One aggregation per
    question takes the latest copy before and after ``since``.
    """
    if since is None:
        since = default_since([tables.question_pages(spark, root)])
    copies = question_copies(spark, root)
    after = F.col("fetched_at") > utc_timestamp(since)
    snap = F.struct(F.col("fetched_at").alias("_f"), F.col("page_id").alias("_p"), *VERSIONED_FIELDS)
    g = copies.groupBy("question_id").agg(F.max(F.when(after, snap)).alias("_a"),
                                          F.max(F.when(~after, snap)).alias("_b"))
    differs = F.greatest(*[~F.col(f"_a.{f}").eqNullSafe(F.col(f"_b.{f}")) for f in VERSIONED_FIELDS])
    change = F.when(F.col("_b").isNull(), "new").when(differs, "changed")
    return (g.filter(F.col("_a").isNotNull()).select("question_id", change.alias("change"))
            .filter(F.col("change").isNotNull()))


# Check SQL (DuckDB).
def _current_sql(items_sql: str, id_field: str, fields: list[str]) -> str:
    values = ", ".join(f for f in fields if f != id_field)
    return f"""
WITH i AS (SELECT * FROM ({items_sql}) WHERE {id_field} IS NOT NULL),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {id_field} ORDER BY fetched_at DESC, page_id DESC) rn
                     FROM i) WHERE rn = 1),
t AS (SELECT {id_field}, list_sort(list(DISTINCT tag)) AS crawl_tags FROM i GROUP BY {id_field})
SELECT l.{id_field}, {values}, t.crawl_tags, l.fetched_at FROM l JOIN t USING ({id_field})
"""


LATEST_QUESTION_VERSIONS_SQL = _current_sql(QUESTION_ITEMS, "question_id", QUESTION_FIELDS)
LATEST_ANSWER_VERSIONS_SQL = _current_sql(ANSWER_ITEMS, "answer_id", ANSWER_FIELDS)

def _history_sql(items_sql: str, id_field: str, fields: list[str]) -> str:
    cols = ", ".join(fields)
    lags = ", ".join(f"lag({f}) OVER w" for f in fields)
    return f"""
WITH c AS (SELECT {id_field}, {cols}, fetched_at, page_id, position FROM ({items_sql}) WHERE {id_field} IS NOT NULL),
f AS (SELECT *, lag(fetched_at) OVER w IS NULL OR ({cols}) IS DISTINCT FROM ({lags}) AS opens
      FROM c WINDOW w AS (PARTITION BY {id_field} ORDER BY fetched_at, page_id, position)),
v AS (SELECT *, CAST(row_number() OVER w AS INTEGER) AS version, lead(fetched_at) OVER w AS valid_to
      FROM f WHERE opens WINDOW w AS (PARTITION BY {id_field} ORDER BY fetched_at, page_id, position))
SELECT {id_field}, version, {cols}, fetched_at AS valid_from, valid_to, valid_to IS NULL AS is_current FROM v
"""


MERGE_QUESTION_HISTORY_SQL = _history_sql(QUESTION_ITEMS, "question_id", VERSIONED_FIELDS)
ANSWER_EDIT_HISTORY_SQL = _history_sql(ANSWER_ITEMS, "answer_id", ANSWER_VERSIONED_FIELDS)


def changed_questions_since_sql(since_sql: str) -> str:
    """Check SQL for ``changed_questions_since``; ``since_sql`` is a TIMESTAMPTZ expression."""
    return f"""
WITH c AS (SELECT *, fetched_at > ({since_sql}) AS after FROM ({QUESTION_ITEMS}) WHERE question_id IS NOT NULL),
a AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY question_id ORDER BY fetched_at DESC, page_id DESC) rn
                     FROM c WHERE after) WHERE rn = 1),
b AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY question_id ORDER BY fetched_at DESC, page_id DESC) rn
                     FROM c WHERE NOT after) WHERE rn = 1)
SELECT a.question_id, CASE WHEN b.question_id IS NULL THEN 'new' ELSE 'changed' END AS change
FROM a LEFT JOIN b USING (question_id)
WHERE b.question_id IS NULL
   OR (a.title, a.body, a.score, a.last_activity_date) IS DISTINCT FROM (b.title, b.body, b.score, b.last_activity_date)
"""


CHANGED_QUESTIONS_SINCE_SQL = changed_questions_since_sql(
    f"SELECT max(fetched_at) - INTERVAL {DEFAULT_LOOKBACK_DAYS} DAY FROM question_pages")

TAG_DRIFT_REPORT_SQL = f"""
WITH q AS (SELECT * FROM ({QUESTION_ITEMS}) WHERE question_id IS NOT NULL),
a AS (SELECT * FROM ({ANSWER_ITEMS}) WHERE answer_id IS NOT NULL),
days AS (SELECT DISTINCT tag, CAST(timezone('UTC', fetched_at) AS DATE) AS day FROM
         (SELECT tag, fetched_at FROM question_pages WHERE error_id IS NULL
          UNION ALL SELECT tag, fetched_at FROM answer_pages WHERE error_id IS NULL)),
fq AS (SELECT tag, CAST(timezone('UTC', min(fetched_at)) AS DATE) AS day FROM q GROUP BY tag, question_id),
fa AS (SELECT tag, CAST(timezone('UTC', min(fetched_at)) AS DATE) AS day FROM a GROUP BY tag, answer_id),
l AS (SELECT *, lag(fetched_at) OVER w AS pf,
             (title, body, score, last_activity_date) IS DISTINCT FROM
             (lag(title) OVER w, lag(body) OVER w, lag(score) OVER w, lag(last_activity_date) OVER w) AS differs
      FROM q WINDOW w AS (PARTITION BY tag, question_id ORDER BY fetched_at, page_id, position)),
ch AS (SELECT DISTINCT tag, question_id, CAST(timezone('UTC', fetched_at) AS DATE) AS day FROM l
       WHERE pf IS NOT NULL AND differs)
SELECT d.tag, d.day,
       (SELECT count(*) FROM fq WHERE fq.tag = d.tag AND fq.day = d.day) AS new_questions,
       (SELECT count(*) FROM ch WHERE ch.tag = d.tag AND ch.day = d.day) AS changed_questions,
       (SELECT count(*) FROM fa WHERE fa.tag = d.tag AND fa.day = d.day) AS new_answers
FROM days d
"""
