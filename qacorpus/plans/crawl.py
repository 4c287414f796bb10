"""Crawl-side jobs: landing, flattening, validation, quarantine and crawl health reports.

These read the landed envelope tables (``question_pages``, ``answer_pages``) and
either reshape their items for downstream jobs or report on the crawl itself
(errors, missing pages, quota, late files, refetched items, orphans).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qacorpus.functions.time import utc_date, whole_seconds_between
from qacorpus.operators.items import (ID_FIELD, ITEM_FIELDS, crawl_name, flatten_items, is_error_envelope,
                                      items_missing, latest_copies)
from qacorpus.operators.numbering import dense_index, prefix_sum, previous_values
from qacorpus.operators.tags import only_tags, resolve_tags
from qacorpus.plans.clean import DEFAULT_TAGS, Tags
from qacorpus.plans.sql_common import ALL_TAGS, ANSWER_ITEMS, QUESTION_ITEMS
from qacorpus.sources import tables
from qacorpus.sources.schemas import JSON_TIMESTAMP_FORMAT

ENTITIES = ("questions", "answers")


def flatten_questions(spark: SparkSession, root: str) -> DataFrame:
    """One row per crawled question item, repeats kept, with its envelope's page, tag and fetch time."""
    return flatten_items(tables.question_pages(spark, root), "questions")


def flatten_answers(spark: SparkSession, root: str) -> DataFrame:
    """One row per crawled answer item, repeats kept, with its envelope's page, tag and fetch time."""
    return flatten_items(tables.answer_pages(spark, root), "answers")


def write_flat_items(spark: SparkSession, root: str, out_root: str) -> None:
    """Write the flattened question and answer items as tables partitioned by tag.

    ``{out_root}/questions`` and ``{out_root}/answers``; the folders must not exist
    yet (existing data is never replaced).
    """
    for entity, flat in (("questions", flatten_questions), ("answers", flatten_answers)):
        (flat(spark, root).write.partitionBy("tag").parquet(f"{out_root.rstrip('/')}/{entity}"))


def _both(spark: SparkSession, root: str, build) -> DataFrame:
    """Union of ``build(envelopes, entity)`` over both crawls, with an ``entity`` column."""
    parts = [build(tables.envelopes(spark, root, e), e).select(F.lit(e).alias("entity"), "*") for e in ENTITIES]
    return parts[0].unionByName(parts[1])


def validate_envelopes(spark: SparkSession, root: str) -> DataFrame:
    """Status of every landed envelope: 'error' (error_id or null items), 'empty' or 'ok'.

    ``n_bad_items`` counts items without a body or without their ids; both counts are
    null for an envelope without items.
    """
    def build(env: DataFrame, entity: str) -> DataFrame:
        ids = ["question_id"] if entity == "questions" else ["answer_id", "question_id"]
        fields = ["body", *ids]
        zipped = F.arrays_zip(*[F.col(f"items.{f}").alias(f) for f in fields])
        bad = F.size(F.filter(zipped, lambda x: F.greatest(*[x[f].isNull() for f in fields])))
        # The length of one small nested field is that of the items, without reading them whole.
        n = F.size(F.col(f"items.{ids[0]}"))
        status = (F.when(is_error_envelope(entity), "error").when(n == 0, "empty").otherwise("ok"))
        return env.select("page_id", "tag", "fetched_at", status.alias("status"), "error_name",
                          F.when(items_missing(entity), None).otherwise(n).cast("int").alias("n_items"),
                          F.when(items_missing(entity), None).otherwise(bad).cast("int").alias("n_bad_items"))
    return _both(spark, root, build)


def error_envelopes(spark: SparkSession, root: str, entity: str) -> DataFrame:
    """Envelopes of ``entity`` with ``error_id`` set or null items, all columns unchanged."""
    return tables.envelopes(spark, root, entity).filter(is_error_envelope(entity))


def quarantine_error_envelopes(spark: SparkSession, root: str, quarantine_root: str) -> None:
    """Copy error envelopes unchanged to a new folder ``{quarantine_root}/{entity}``, partitioned by tag."""
    for entity in ENTITIES:
        (error_envelopes(spark, root, entity).write
         .partitionBy("tag").parquet(f"{quarantine_root.rstrip('/')}/{entity}"))


def _bad_items(env: DataFrame, entity: str, all_fields: bool) -> DataFrame:
    fields = ["question_id", "body"] if entity == "questions" else ["answer_id", "question_id", "body"]
    items = flatten_items(env, entity, ITEM_FIELDS[entity] if all_fields else fields)
    reason = F.concat_ws(",", *[F.when(F.col(f).isNull(), F.lit(f)) for f in
                                ("question_id", "answer_id", "body") if f in fields])
    bad = F.greatest(*[F.col(f).isNull() for f in fields])
    return items.filter(bad).withColumn("reason", reason)


def invalid_items_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Items that cannot form documents: a missing id or body, with envelope and position."""
    return _both(spark, root, lambda env, e: _bad_items(env, e, False)
                 .select("page_id", "position", "tag", "reason"))


def quarantine_invalid_items(spark: SparkSession, root: str, quarantine_root: str) -> None:
    """Write bad items unchanged (all fields, plus reason) to a new folder ``{quarantine_root}/{entity}_items``."""
    for entity in ENTITIES:
        (_bad_items(tables.envelopes(spark, root, entity), entity, True).write
         .partitionBy("tag").parquet(f"{quarantine_root.rstrip('/')}/{entity}_items"))


def _envelope_meta(spark: SparkSession, root: str) -> DataFrame:
    """Envelope metadata of both crawls: no items are read."""
    cols = ["page_id", "tag", "file_path", "fetched_at", "page", "has_more", "quota_remaining",
            "backoff", "error_id"]
    return _both(spark, root, lambda env, e: env.select(*cols).withColumn("crawl", crawl_name()))


def crawl_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Per entity, tag and crawl: envelopes, highest page, missing pages, errors and whether it finished."""
    env = _envelope_meta(spark, root)
    page_in_range = F.when(F.col("page") >= 1, F.col("page"))
    last_page = F.max(F.struct(F.col("page"), F.coalesce(~F.col("has_more"), F.lit(False)).alias("fin")))
    out = (env.groupBy("entity", "tag", "crawl").agg(
        F.count(F.lit(1)).cast("int").alias("n_envelopes"),
        last_page.alias("_last"),
        F.count_distinct(page_in_range).alias("_pages"),
        F.count(F.col("error_id")).cast("int").alias("n_errors")))
    max_page = F.col("_last.page")
    missing = F.greatest(max_page - F.col("_pages"), F.lit(0)).cast("int")
    return out.select(
        "entity", "tag", "crawl", "n_envelopes", max_page.cast("int").alias("max_page"),
        missing.alias("missing_pages"), "n_errors", F.col("_last.fin").alias("finished"),
        (F.col("_last.fin") & (missing == 0) & (F.col("n_errors") == 0)).alias("complete"))


def crawl_quota_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Per entity and UTC day: envelopes fetched, lowest remaining quota, throttling and backoffs."""
    env = _envelope_meta(spark, root)
    return (env.groupBy("entity", utc_date("fetched_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_envelopes"),
        F.min("quota_remaining").alias("min_quota_remaining"),
        F.count(F.when(F.col("error_id") == 502, 1)).alias("n_throttled"),
        F.count(F.col("backoff")).alias("n_backoff")))


def out_of_order_pages(spark: SparkSession, root: str) -> DataFrame:
    """Envelopes fetched before the previous page of the same crawl (late uploads).

    Runs over envelope metadata only (one small row per file); a very long crawl
    is split into ranges by ``previous_values``.
    """
    env = _envelope_meta(spark, root).select("entity", "tag", "crawl", "page_id", "page", "fetched_at")
    prev = previous_values(env, ["entity", "tag", "crawl"], ["page", "page_id"], ["page", "fetched_at"])
    return (prev.filter(F.col("fetched_at") < F.col("prev_fetched_at"))
            .withColumn("lag_seconds", whole_seconds_between("prev_fetched_at", "fetched_at")))


def refetched_items(spark: SparkSession, root: str) -> DataFrame:
    """Items fetched more than once, with the number of copies and tags and whether content changed.

    Content is compared through a 64-bit hash of (body, last_activity_date) with
    explicit null markers, so bodies are never held in aggregation buffers.
    """
    def build(env: DataFrame, entity: str) -> DataFrame:
        idf = ID_FIELD[entity]
        items = flatten_items(env, entity, [idf, "body", "last_activity_date"])
        h = F.xxhash64(F.col("body").isNull(), F.col("body"), F.col("last_activity_date").isNull(),
                       F.col("last_activity_date"))
        return (items.filter(F.col(idf).isNotNull())
                .groupBy(F.col(idf).alias("id")).agg(
                    F.count(F.lit(1)).cast("int").alias("n_copies"),
                    F.count_distinct("tag").cast("int").alias("n_tags"),
                    F.min("fetched_at").alias("first_fetched"), F.max("fetched_at").alias("last_fetched"),
                    (F.min(h) != F.max(h)).alias("changed"))
                .filter(F.col("n_copies") > 1))
    return _both(spark, root, build)


def cross_tag_questions(spark: SparkSession, root: str) -> DataFrame:
    """Questions crawled under two or more tags, with the sorted list of those tags."""
    items = flatten_items(tables.question_pages(spark, root), "questions", ["question_id"])
    tags = F.array_sort(F.collect_set("tag"))
    return (items.filter(F.col("question_id").isNotNull()).select("question_id", "tag").distinct()
            .groupBy("question_id").agg(tags.alias("tags"))
            .select("question_id", "tags", F.size("tags").cast("int").alias("n_tags"))
            .filter(F.col("n_tags") >= 2))


def _question_keys(spark: SparkSession, root: str) -> DataFrame:
    items = flatten_items(tables.question_pages(spark, root), "questions", ["question_id"])
    return items.filter(F.col("question_id").isNotNull()).select("tag", "question_id").distinct()


def orphan_answers(spark: SparkSession, root: str) -> DataFrame:
    """Answers whose question is not among the same tag's crawled questions.

    ``elsewhere`` tells whether the question was crawled under another tag.
    """
    items = flatten_items(tables.answer_pages(spark, root), "answers", ["answer_id", "question_id"])
    latest = latest_copies(items.filter(F.col("answer_id").isNotNull()), ["tag", "answer_id"], ["question_id"])
    qkeys = _question_keys(spark, root)
    orphans = latest.join(qkeys, ["tag", "question_id"], "left_anti")
    anywhere = qkeys.select("question_id").distinct().withColumn("elsewhere", F.lit(True))
    return (orphans.join(anywhere, "question_id", "left")
            .select("tag", "answer_id", "question_id", F.coalesce("elsewhere", F.lit(False)).alias("elsewhere")))


def unanswered_questions(spark: SparkSession, root: str) -> DataFrame:
    """Questions without a captured answer in their tag, with the site's own answer count."""
    q = flatten_items(tables.question_pages(spark, root), "questions",
                      ["question_id", "title", "answer_count", "last_activity_date"])
    latest = latest_copies(q.filter(F.col("question_id").isNotNull()), ["tag", "question_id"],
                           ["title", "answer_count", "last_activity_date"])
    a = flatten_items(tables.answer_pages(spark, root), "answers", ["answer_id", "question_id"])
    # Distinct first: a question with a huge number of answers becomes one row per
    # partition before the shuffle instead of a skewed build side.
    answered = a.filter(F.col("answer_id").isNotNull()).select("tag", "question_id").distinct()
    return (latest.join(answered, ["tag", "question_id"], "left_anti")
            .withColumn("missed", F.col("answer_count") > 0))


def ingest_answers_for_tags(spark: SparkSession, root: str, tags: Tags = DEFAULT_TAGS) -> DataFrame:
    """The answers to the chosen tags' questions, from answer envelopes of any tag.

    The second step of a crawl that fetches questions by tag and then answers by
    question id: a semi-join on the chosen question ids, then the latest copy of
    each answer.
    """
    chosen = resolve_tags(tables.topic_tags(spark, root), tags)
    q = flatten_items(only_tags(tables.question_pages(spark, root), chosen), "questions", ["question_id"])
    qids = q.filter(F.col("question_id").isNotNull()).select("question_id").distinct()
    a = flatten_items(tables.answer_pages(spark, root), "answers")
    a = a.filter(F.col("answer_id").isNotNull()).join(qids, "question_id", "left_semi")
    fields = ["question_id", "body", "score", "is_accepted", "creation_date", "last_activity_date"]
    return latest_copies(a, ["answer_id"], fields)


def request_batches(ids: DataFrame, batch_size: int = 100) -> DataFrame:
    """Cut each tag's distinct question ids (tag, question_id) into sorted lists of ``batch_size``: tag, batch_no, ids."""
    numbered = dense_index(ids, "tag", ["question_id"])
    batches = numbered.withColumn("batch_no", F.floor(F.col("idx") / batch_size).cast("int"))
    return batches.groupBy("tag", "batch_no").agg(F.array_sort(F.collect_list("question_id")).alias("ids"))


def answer_request_batches(spark: SparkSession, root: str, tags: Tags = DEFAULT_TAGS,
                           batch_size: int = 100) -> DataFrame:
    """Per tag, its distinct question ids in ascending order, cut into requests of ``batch_size`` ids."""
    chosen = resolve_tags(tables.topic_tags(spark, root), tags)
    q = flatten_items(only_tags(tables.question_pages(spark, root), chosen), "questions", ["question_id"])
    ids = q.filter(F.col("question_id").isNotNull()).select("tag", "question_id").distinct()
    batches = request_batches(ids, batch_size)
    return batches.select("tag", "batch_no", F.size("ids").cast("int").alias("n_ids"), F.col("ids")[0].alias("first_id"),
                          F.element_at("ids", -1).alias("last_id"), "ids")


def _numbered_items(env: DataFrame, entity: str, max_items: int, fields: Sequence[str] | None = None) -> DataFrame:
    """Items of error-free envelopes, or only some of their ``fields``, with a gap-free per-tag file number.

    Envelope-level prefix sums of item counts (one small row per envelope, split
    into ranges so a hot tag is not one task) give each envelope its
    offset within the tag; an item's index is offset + position, so the items
    themselves are never sorted.
    """
    ok = env.filter(F.col("error_id").isNull())
    id_field = ID_FIELD[entity]
    counts = ok.select("tag", "page_id", F.coalesce(F.size(F.col(f"items.{id_field}")), F.lit(0)).alias("_n"))
    offsets = prefix_sum(counts, "tag", ["page_id"], "_n", "_offset").select("tag", "page_id", "_offset")
    items = flatten_items(env, entity, fields)
    return (items.join(offsets, ["tag", "page_id"])
            .withColumn("file_no", F.floor((F.col("_offset") + F.col("position")) / max_items).cast("int"))
            .drop("_offset"))


def land_raw_envelopes(spark: SparkSession, root: str, max_items: int = 100) -> DataFrame:
    """Per entity and tag, the envelope files of at most ``max_items`` items the landing writes."""
    return _both(spark, root, lambda env, e: _numbered_items(env, e, max_items, [ID_FIELD[e]])
                 .groupBy("tag", "file_no").agg(F.count(F.lit(1)).cast("int").alias("n_items")))


def write_raw_envelopes(spark: SparkSession, root: str, out_root: str, max_items: int = 100) -> None:
    """Write each entity's items as JSON envelope files ``{out_root}/{entity}/tag={tag}/``.

    Every file holds one envelope ``{"file_no": n, "items": [...], "origins": [...]}`` of at
    most ``max_items`` unchanged items. ``origins`` says which page each item came from and
    when, so that the clean job picks the same copies from the files as from the tables.
    """
    for entity in ENTITIES:
        items = _numbered_items(tables.envelopes(spark, root, entity), entity, max_items)
        env = (items.groupBy("tag", "file_no")
               .agg(F.collect_list(F.struct(F.struct(*ITEM_FIELDS[entity]).alias("item"),
                                            F.struct("page_id", "fetched_at").alias("origin"))).alias("_rows"))
               .select("tag", "file_no", F.col("_rows.item").alias("items"), F.col("_rows.origin").alias("origins")))
        (env.repartition("tag", "file_no").write.option("maxRecordsPerFile", 1)
         .option("ignoreNullFields", "false").option("timestampFormat", JSON_TIMESTAMP_FORMAT)
         .partitionBy("tag").json(f"{out_root.rstrip('/')}/{entity}"))


# Check SQL (DuckDB) for the crawl reports.
FLATTEN_QUESTIONS_SQL = f"""
SELECT page_id, CAST(position AS INTEGER) AS position, tag, fetched_at, question_id, title, link, body, tags,
       score, answer_count, is_answered, creation_date, last_activity_date FROM ({QUESTION_ITEMS})
"""

FLATTEN_ANSWERS_SQL = f"""
SELECT page_id, CAST(position AS INTEGER) AS position, tag, fetched_at, answer_id, question_id, body, score,
       is_accepted, creation_date, last_activity_date FROM ({ANSWER_ITEMS})
"""

VALIDATE_ENVELOPES_SQL = """
SELECT 'questions' AS entity, page_id, tag, fetched_at,
       CASE WHEN error_id IS NOT NULL OR items IS NULL THEN 'error' WHEN len(items) = 0 THEN 'empty' ELSE 'ok' END AS status,
       error_name, CAST(len(items) AS INTEGER) AS n_items,
       CAST(len(list_filter(items, lambda x: x.body IS NULL OR x.question_id IS NULL)) AS INTEGER) AS n_bad_items
FROM question_pages
UNION ALL
SELECT 'answers', page_id, tag, fetched_at,
       CASE WHEN error_id IS NOT NULL OR items IS NULL THEN 'error' WHEN len(items) = 0 THEN 'empty' ELSE 'ok' END,
       error_name, CAST(len(items) AS INTEGER),
       CAST(len(list_filter(items, lambda x: x.body IS NULL OR x.answer_id IS NULL OR x.question_id IS NULL)) AS INTEGER)
FROM answer_pages
"""

INVALID_ITEMS_QUARANTINE_SQL = f"""
SELECT 'questions' AS entity, page_id, CAST(position AS INTEGER) AS position, tag,
       concat_ws(',', CASE WHEN question_id IS NULL THEN 'question_id' END,
                      CASE WHEN body IS NULL THEN 'body' END) AS reason
FROM ({QUESTION_ITEMS}) WHERE question_id IS NULL OR body IS NULL
UNION ALL
SELECT 'answers', page_id, CAST(position AS INTEGER), tag,
       concat_ws(',', CASE WHEN question_id IS NULL THEN 'question_id' END,
                      CASE WHEN answer_id IS NULL THEN 'answer_id' END,
                      CASE WHEN body IS NULL THEN 'body' END)
FROM ({ANSWER_ITEMS}) WHERE answer_id IS NULL OR question_id IS NULL OR body IS NULL
"""

_META_SQL = """
SELECT 'questions' AS entity, page_id, tag, split_part(file_path, '/', 4) AS crawl, fetched_at, page, has_more,
       quota_remaining, backoff, error_id FROM question_pages
UNION ALL
SELECT 'answers', page_id, tag, split_part(file_path, '/', 4), fetched_at, page, has_more,
       quota_remaining, backoff, error_id FROM answer_pages
"""

CRAWL_COMPLETENESS_SQL = f"""
WITH m AS ({_META_SQL}),
g AS (SELECT entity, tag, crawl, CAST(count(*) AS INTEGER) AS n_envelopes, max(page) AS max_page,
             count(DISTINCT CASE WHEN page >= 1 THEN page END) AS pages,
             CAST(count(error_id) AS INTEGER) AS n_errors FROM m GROUP BY ALL),
f AS (SELECT g.*, EXISTS (SELECT 1 FROM m WHERE m.entity = g.entity AND m.tag = g.tag AND m.crawl = g.crawl
                          AND m.page = g.max_page AND m.has_more = false) AS finished FROM g)
SELECT entity, tag, crawl, n_envelopes, max_page, CAST(greatest(max_page - pages, 0) AS INTEGER) AS missing_pages,
       n_errors, finished, finished AND max_page - pages <= 0 AND n_errors = 0 AS complete FROM f
"""

CRAWL_QUOTA_BY_DAY_SQL = f"""
SELECT entity, CAST(timezone('UTC', fetched_at) AS DATE) AS day, count(*) AS n_envelopes,
       min(quota_remaining) AS min_quota_remaining, count(*) FILTER (WHERE error_id = 502) AS n_throttled,
       count(backoff) AS n_backoff
FROM ({_META_SQL}) GROUP BY ALL
"""

OUT_OF_ORDER_PAGES_SQL = f"""
SELECT entity, tag, crawl, page_id, page, fetched_at, prev_page, prev_fetched_at,
       CAST(floor((epoch_us(prev_fetched_at) - epoch_us(fetched_at)) / 1000000) AS BIGINT) AS lag_seconds
FROM (SELECT *, lag(page) OVER w AS prev_page, lag(fetched_at) OVER w AS prev_fetched_at
      FROM ({_META_SQL}) WINDOW w AS (PARTITION BY entity, tag, crawl ORDER BY page, page_id))
WHERE fetched_at < prev_fetched_at
"""

REFETCHED_ITEMS_SQL = f"""
SELECT 'questions' AS entity, question_id AS id, CAST(count(*) AS INTEGER) AS n_copies,
       CAST(count(DISTINCT tag) AS INTEGER) AS n_tags, min(fetched_at) AS first_fetched,
       max(fetched_at) AS last_fetched, count(DISTINCT (body, last_activity_date)) > 1 AS changed
FROM ({QUESTION_ITEMS}) WHERE question_id IS NOT NULL GROUP BY question_id HAVING count(*) > 1
UNION ALL
SELECT 'answers', answer_id, CAST(count(*) AS INTEGER), CAST(count(DISTINCT tag) AS INTEGER), min(fetched_at),
       max(fetched_at), count(DISTINCT (body, last_activity_date)) > 1
FROM ({ANSWER_ITEMS}) WHERE answer_id IS NOT NULL GROUP BY answer_id HAVING count(*) > 1
"""

CROSS_TAG_QUESTIONS_SQL = f"""
SELECT question_id, list_sort(list(DISTINCT tag)) AS tags, CAST(count(DISTINCT tag) AS INTEGER) AS n_tags
FROM ({QUESTION_ITEMS}) WHERE question_id IS NOT NULL GROUP BY question_id HAVING count(DISTINCT tag) >= 2
"""

ORPHAN_ANSWERS_SQL = f"""
WITH q AS (SELECT DISTINCT tag, question_id FROM ({QUESTION_ITEMS}) WHERE question_id IS NOT NULL),
a AS (SELECT tag, answer_id, question_id FROM (
        SELECT *, row_number() OVER (PARTITION BY tag, answer_id ORDER BY fetched_at DESC, page_id DESC) AS rn
        FROM ({ANSWER_ITEMS}) WHERE answer_id IS NOT NULL) WHERE rn = 1)
SELECT a.tag, a.answer_id, a.question_id,
       coalesce(a.question_id IN (SELECT question_id FROM q), false) AS elsewhere
FROM a WHERE NOT EXISTS (SELECT 1 FROM q WHERE q.tag = a.tag AND q.question_id = a.question_id)
"""

UNANSWERED_QUESTIONS_SQL = f"""
WITH q AS (SELECT tag, question_id, title, answer_count, last_activity_date FROM (
        SELECT *, row_number() OVER (PARTITION BY tag, question_id ORDER BY fetched_at DESC, page_id DESC) AS rn
        FROM ({QUESTION_ITEMS}) WHERE question_id IS NOT NULL) WHERE rn = 1),
a AS (SELECT DISTINCT tag, question_id FROM ({ANSWER_ITEMS}) WHERE answer_id IS NOT NULL)
SELECT q.*, q.answer_count > 0 AS missed FROM q
WHERE NOT EXISTS (SELECT 1 FROM a WHERE a.tag = q.tag AND a.question_id = q.question_id)
"""

INGEST_ANSWERS_FOR_TAGS_SQL = f"""
WITH qids AS (SELECT DISTINCT question_id FROM ({QUESTION_ITEMS})
              WHERE question_id IS NOT NULL AND tag IN ({ALL_TAGS}))
SELECT answer_id, question_id, body, score, is_accepted, creation_date, last_activity_date FROM (
  SELECT *, row_number() OVER (PARTITION BY answer_id ORDER BY fetched_at DESC, page_id DESC) AS rn
  FROM ({ANSWER_ITEMS}) WHERE answer_id IS NOT NULL AND question_id IN (SELECT question_id FROM qids))
WHERE rn = 1
"""

ANSWER_REQUEST_BATCHES_SQL = f"""
WITH ids AS (SELECT DISTINCT tag, question_id FROM ({QUESTION_ITEMS})
             WHERE question_id IS NOT NULL AND tag IN ({ALL_TAGS})),
n AS (SELECT *, CAST((row_number() OVER (PARTITION BY tag ORDER BY question_id) - 1) // 100 AS INTEGER) AS batch_no
      FROM ids)
SELECT tag, batch_no, CAST(count(*) AS INTEGER) AS n_ids, min(question_id) AS first_id,
       max(question_id) AS last_id, list(question_id ORDER BY question_id) AS ids
FROM n GROUP BY tag, batch_no
"""

LAND_RAW_ENVELOPES_SQL = f"""
WITH n AS (SELECT 'questions' AS entity, tag, count(*) AS n FROM ({QUESTION_ITEMS}) GROUP BY tag
           UNION ALL SELECT 'answers', tag, count(*) FROM ({ANSWER_ITEMS}) GROUP BY tag),
f AS (SELECT entity, tag, n, CAST(unnest(range(0, CAST(ceil(n / 100) AS BIGINT))) AS INTEGER) AS file_no FROM n)
SELECT entity, tag, file_no, CAST(least(100, n - file_no * 100) AS INTEGER) AS n_items FROM f
"""
