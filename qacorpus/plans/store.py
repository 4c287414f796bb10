"""Checks and reports over the document store (``store_objects``: key, size, body, ...).

Output layout and required keys (the output contract), document shapes, enriched
outputs without a source, stale per-question documents, an upsert plan for the
next clean run, enrichment progress per folder and reconciliation with the model
call log. Keys compare exactly, byte for byte.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from qacorpus.functions.documents import document_json
from qacorpus.functions.json_values import json_equal, json_info
from qacorpus.functions.keys import (DEFAULT_SUFFIX, is_json_key, is_output_key, is_source_key,
                                     key_segment, key_segments, output_key, source_key_of_output)
from qacorpus.operators.listings import union_key_listings
from qacorpus.operators.tags import failed_tags
from qacorpus.plans import clean
from qacorpus.plans.sql_common import FAILED_TAGS, clean_docs
from qacorpus.sinks.files import write_json_documents, write_summary
from qacorpus.sources import tables

# Top-level keys the output contract requires of every document, in order.
REQUIRED_KEYS = ("question_id", "question", "title", "link", "answer_id", "answer")

# Known document shapes by their exact top-level key sets.
KEYED_SHAPE = ("question_id", "title", "question_body", "answer_body")
TEXT_SHAPE = ("title", "question_body", "answer_body")


def _keys(spark: SparkSession, root: str) -> DataFrame:
    return tables.store_objects(spark, root).select("key")


def expected_folders(spark: SparkSession, root: str) -> DataFrame:
    """``cleaned/{user}/{tag}`` for every user seen under ``cleaned/`` and every tag of the 'all' selection.

    The tag list is the small, fixed topic configuration; users are expanded with
    a bounded generator rather than a join.
    """
    tags = sorted(r.tag for r in tables.topic_tags(spark, root).filter(F.col("in_all")).select("tag").collect())
    users = (_keys(spark, root).filter(F.col("key").startswith("cleaned/"))
             .select(key_segment("key", 2).alias("user")).filter(F.col("user").isNotNull()).distinct())
    tag_array = F.array(*[F.lit(t) for t in tags]) if tags else F.array().cast("array<string>")
    per_tag = users.select("user", F.explode(tag_array).alias("tag"))
    return per_tag.select(F.concat(F.lit("cleaned/"), F.col("user"), F.lit("/"), F.col("tag")).alias("prefix"))


def _folder_of(key: Column) -> Column:
    """The ``cleaned/{user}/{tag}`` folder a key lies in (at any depth), else null."""
    parts = F.split(key, "/", -1)
    return F.when(key.startswith("cleaned/") & (F.size(parts) >= 4),
                  F.concat_ws("/", F.slice(parts, 1, 3)))


def check_output_layout(spark: SparkSession, root: str) -> DataFrame:
    """Each expected folder must hold objects and must not hold exactly one JSON file."""
    per_folder = (_keys(spark, root).select(_folder_of(F.col("key")).alias("prefix"), "key")
                  .filter(F.col("prefix").isNotNull()).groupBy("prefix")
                  .agg(F.count(F.lit(1)).alias("n_objects"), F.count_if(is_json_key("key")).alias("n_json")))
    out = expected_folders(spark, root).join(per_folder, "prefix", "left")
    n_obj = F.coalesce("n_objects", F.lit(0)).cast("bigint")
    n_json = F.coalesce("n_json", F.lit(0)).cast("bigint")
    return out.select("prefix", n_obj.alias("n_objects"), n_json.alias("n_json"),
                      ((n_obj > 0) & (n_json != 1)).alias("ok"))


def _missing(info: Column, required: Sequence[str]) -> Column:
    """Required keys absent from a parsed object's top level; all of them if it is not an object."""
    req = F.array(*[F.lit(k) for k in required])
    is_object = F.coalesce(info["kind"] == "object", F.lit(False))
    present = F.coalesce(info["keys"], F.array().cast("array<string>"))
    return F.when(is_object, F.filter(req, lambda k: ~F.array_contains(present, k))).otherwise(req)


def check_required_keys(spark: SparkSession, root: str, required: Sequence[str] = REQUIRED_KEYS) -> DataFrame:
    """Every JSON document of the store checked for the required top-level keys."""
    docs = tables.store_objects(spark, root).select("key", "body").filter(is_json_key("key"))
    info = json_info(F.col("body"))
    out = docs.select("key", info.alias("_i"))
    missing = _missing(F.col("_i"), required)
    return out.select("key", F.coalesce(F.col("_i.kind") == "object", F.lit(False)).alias("is_object"),
                      missing.alias("missing"), (F.size(missing) == 0).alias("ok"))


def check_first_document(spark: SparkSession, root: str, required: Sequence[str] = REQUIRED_KEYS) -> DataFrame:
    """Per expected folder, the first JSON file in key order checked for the required keys.

    Only the first key of each folder is parsed: a min-aggregation picks it, then
    its body is joined back.
    """
    store = tables.store_objects(spark, root)
    firsts = (store.filter(is_json_key("key")).select(_folder_of(F.col("key")).alias("prefix"), "key")
              .filter(F.col("prefix").isNotNull()).groupBy("prefix").agg(F.min("key").alias("first_key")))
    bodies = store.select(F.col("key").alias("first_key"), "body").join(firsts.select("first_key"), "first_key",
                                                                      "left_semi")
    checked = bodies.select("first_key", json_info(F.col("body")).alias("_i"))
    checked = checked.select("first_key", _missing(F.col("_i"), required).alias("_m"))
    out = expected_folders(spark, root).join(firsts, "prefix", "left").join(checked, "first_key", "left")
    missing = F.when(F.col("first_key").isNull(), F.array().cast("array<string>")).otherwise(F.col("_m"))
    return out.select("prefix", "first_key", missing.alias("missing"), (F.size(missing) == 0).alias("ok"))


def classify_document_shapes(spark: SparkSession, root: str, suffix: str = DEFAULT_SUFFIX) -> DataFrame:
    """Every JSON file sorted into keyed, text, contract, enriched, other, not_object, invalid or unreadable."""
    docs = tables.store_objects(spark, root).select("key", "body").filter(is_json_key("key"))
    d = docs.select("key", "body", json_info(F.col("body")).alias("_i"))
    keys = F.array_sort(F.array_distinct(F.col("_i.keys")))

    def exactly(shape):
        return keys == F.array(*[F.lit(k) for k in sorted(shape)])
    contains_contract = F.size(F.array_except(F.array(*[F.lit(k) for k in REQUIRED_KEYS]), F.col("_i.keys"))) == 0
    shape = (F.when(F.col("body").isNull(), "unreadable")
             .when(~F.col("_i.valid"), "invalid")
             .when(F.col("_i.kind") != "object", "not_object")
             .when(is_output_key("key", suffix), "enriched")
             .when(exactly(KEYED_SHAPE), "keyed")
             .when(exactly(TEXT_SHAPE), "text")
             .when(contains_contract, "contract")
             .otherwise("other"))
    return d.select("key", shape.alias("shape"))


def orphan_outputs(spark: SparkSession, root: str, suffix: str = DEFAULT_SUFFIX) -> DataFrame:
    """Enriched outputs whose source document is no longer in the store."""
    store = tables.store_objects(spark, root)
    outputs = store.filter(is_output_key("key", suffix)).select(
        "key", source_key_of_output("key", suffix).alias("source_key"), "last_modified")
    return outputs.join(store.select(F.col("key").alias("source_key")), "source_key", "left_anti").select(
        "key", "source_key", "last_modified")


def pending_sources(store: DataFrame, suffix: str = DEFAULT_SUFFIX) -> DataFrame:
    """Source documents without an enriched output, with the key their output will get."""
    sources = store.filter(is_source_key("key", suffix)).withColumn("output_key", output_key("key", suffix))
    return sources.join(store.select(F.col("key").alias("output_key")), "output_key", "left_anti")


def pending_documents(spark: SparkSession, root: str, suffix: str = DEFAULT_SUFFIX) -> DataFrame:
    """The store's source documents that still have no enriched output, to size the next run."""
    store = tables.store_objects(spark, root).select("key", "size", "last_modified")
    return pending_sources(store, suffix).select("key", "output_key", "size", "last_modified")


_QA_PAIR_PATTERN = r"^cleaned/([^/]+)/([^/]+)/qa_pair_([0-9]+)\.json$"


def stale_documents(spark: SparkSession, root: str, user: str | None = None) -> DataFrame:
    """Per-question documents that the current crawl no longer produces.

    Candidates are keys ``cleaned/{user}/{tag}/qa_pair_{n}.json``; ``user=None``
    checks every user's folder. A candidate is stale when its tag did not fail in
    a clean run over every configured tag and the run does not write its exact key.
    """
    every_tag = [r.tag for r in tables.topic_tags(spark, root).select("tag").collect()]
    store = tables.store_objects(spark, root).select("key", "last_modified")
    k = F.col("key")
    cand = store.filter(k.rlike(_QA_PAIR_PATTERN)).select(
        "key", F.regexp_extract(k, _QA_PAIR_PATTERN, 1).alias("_user"),
        F.regexp_extract(k, _QA_PAIR_PATTERN, 2).alias("tag"),
        F.regexp_extract(k, _QA_PAIR_PATTERN, 3).alias("_n"), "last_modified")
    if user is not None:
        cand = cand.filter(F.col("_user") == user)
    cand = cand.withColumn("question_id", F.expr("try_cast(_n AS BIGINT)"))
    q_env = tables.question_pages(spark, root).filter(F.col("tag").isin(every_tag))
    a_env = tables.answer_pages(spark, root).filter(F.col("tag").isin(every_tag))
    failed = failed_tags(q_env, a_env)
    docs = clean.clean_tag_documents(spark, root, tags=every_tag).select("tag", "question_id")
    # The run writes exactly ``qa_pair_{question_id}.json``: a number with leading zeros is another key.
    canonical = F.col("_n") == F.col("question_id").cast("string")
    live = cand.filter(canonical).join(docs, ["tag", "question_id"], "left_semi").select("key")
    return (cand.join(failed, "tag", "left_anti").join(live, "key", "left_anti")
            .select("key", "tag", "question_id", "last_modified"))


def main_user(spark: SparkSession, root: str) -> str | None:
    """The user owning the most keys under ``cleaned/`` (ties: smallest name)."""
    r = (_keys(spark, root).filter(F.col("key").startswith("cleaned/"))
         .groupBy(key_segment("key", 2).alias("user")).count()
         .orderBy(F.col("count").desc(), F.col("user")).first())
    return r.user if r else None


def plan_document_upsert(spark: SparkSession, root: str, user: str | None = None,
                         tags: clean.Tags = clean.DEFAULT_TAGS) -> DataFrame:
    """Per document a clean run would write: 'create', 'update' or 'keep' against the store.

    ``user=None`` plans for the store's main user (see ``main_user``). Stored bodies
    are compared as JSON values with the new documents.
    """
    user = user if user is not None else (main_user(spark, root) or clean.DEFAULT_USER)
    docs = clean.clean_tag_documents(spark, root, tags, user)
    new_doc = document_json(clean.KEYED_FIELDS)
    store = tables.store_objects(spark, root).select("key", F.col("body").alias("_stored"), F.lit(True).alias("_in"))
    d = docs.select("key", "tag", "question_id", new_doc.alias("_new")).join(store, "key", "left")
    action = (F.when(F.col("_in").isNull(), "create")
              .when(json_equal(F.col("_stored"), F.col("_new")), "keep").otherwise("update"))
    return d.select("key", "tag", "question_id", action.alias("action"))


def apply_document_upsert(spark: SparkSession, root: str, store_root: str, user: str | None = None,
                          tags: clean.Tags = clean.DEFAULT_TAGS) -> dict:
    """Write the documents the plan marks 'create' or 'update' at their keys; kept files are not touched."""
    user = user if user is not None else (main_user(spark, root) or clean.DEFAULT_USER)
    plan = plan_document_upsert(spark, root, user, tags).filter(F.col("action") != "keep").select("key")
    docs = clean.clean_tag_documents(spark, root, tags, user).join(plan, "key", "left_semi")
    return write_summary(write_json_documents(docs, store_root, clean.KEYED_FIELDS))


def store_progress_by_prefix(spark: SparkSession, root: str, suffix: str = DEFAULT_SUFFIX) -> DataFrame:
    """Per user and tag folder: objects, bytes, sources, enriched outputs, pending sources, last change."""
    store = tables.store_objects(spark, root).select("key", "size", "last_modified")
    pending = pending_sources(store.select("key"), suffix).select("key", F.lit(1).alias("_pending"))
    k = F.col("key")
    inside = store.filter(k.startswith("cleaned/") & (key_segments(k) >= 4))
    rows = inside.join(pending, "key", "left").select(
        key_segment(k, 2).alias("user"), key_segment(k, 3).alias("tag"), "size", "last_modified",
        is_source_key(k, suffix).alias("_src"), is_output_key(k, suffix).alias("_out"), "_pending")
    return rows.groupBy("user", "tag").agg(
        F.count(F.lit(1)).alias("n_objects"), F.sum("size").cast("bigint").alias("total_bytes"),
        F.count_if("_src").alias("n_sources"), F.count_if("_out").alias("n_outputs"),
        F.count("_pending").alias("n_pending"), F.max("last_modified").alias("last_modified"))


def store_log_key_union(spark: SparkSession, root: str) -> DataFrame:
    """Every key of the store or the call log: where it is seen and its call history."""
    store = union_key_listings(_keys(spark, root)).withColumn("in_store", F.lit(True))
    log = (tables.model_replies(spark, root).groupBy("key")
           .agg(F.count_distinct("call_id").alias("n_calls"), F.max("called_at").alias("last_called"))
           .withColumn("in_log", F.lit(True)))
    out = store.join(log, "key", "full_outer")
    return out.select("key", F.coalesce("in_store", F.lit(False)).alias("in_store"),
                      F.coalesce("in_log", F.lit(False)).alias("in_log"),
                      F.coalesce("n_calls", F.lit(0)).cast("bigint").alias("n_calls"), "last_called")


# Check SQL (DuckDB) for the checks that do not need JSON parsing.
_FOLDERS_SQL = """
SELECT DISTINCT 'cleaned/' || split_part(key, '/', 2) || '/' || t.tag AS prefix
FROM store_objects, (SELECT tag FROM topic_tags WHERE in_all) t
WHERE starts_with(key, 'cleaned/') AND len(string_split(key, '/')) >= 2
"""

CHECK_OUTPUT_LAYOUT_SQL = f"""
SELECT f.prefix, count(s.key) AS n_objects, count(s.key) FILTER (WHERE ends_with(s.key, '.json')) AS n_json,
       count(s.key) > 0 AND count(s.key) FILTER (WHERE ends_with(s.key, '.json')) <> 1 AS ok
FROM ({_FOLDERS_SQL}) f LEFT JOIN store_objects s ON starts_with(s.key, f.prefix || '/') GROUP BY f.prefix
"""

ORPHAN_OUTPUTS_SQL = """
SELECT key, replace(key, '_better_response.json', '.json') AS source_key, last_modified FROM store_objects o
WHERE contains(key, '_better_response.json')
  AND NOT EXISTS (SELECT 1 FROM store_objects s WHERE s.key = replace(o.key, '_better_response.json', '.json'))
"""

PENDING_DOCUMENTS_SQL = """
SELECT key, replace(key, '.json', '_better_response.json') AS output_key, size, last_modified FROM store_objects s
WHERE ends_with(key, '.json') AND NOT contains(key, '_better_response.json')
  AND NOT EXISTS (SELECT 1 FROM store_objects o WHERE o.key = replace(s.key, '.json', '_better_response.json'))
"""

_STALE_SQL = f"""
WITH c AS (SELECT key, regexp_extract(key, '{_QA_PAIR_PATTERN}', 2) AS tag,
                  TRY_CAST(regexp_extract(key, '{_QA_PAIR_PATTERN}', 3) AS BIGINT) AS question_id,
                  regexp_extract(key, '{_QA_PAIR_PATTERN}', 3) AS n, last_modified
           FROM store_objects WHERE regexp_matches(key, '{_QA_PAIR_PATTERN}')),
d AS (SELECT tag, question_id FROM ({{DOCS}}))
SELECT key, tag, question_id, last_modified FROM c
WHERE tag NOT IN ({{FAILED}})
  AND NOT (n = CAST(question_id AS VARCHAR)
           AND EXISTS (SELECT 1 FROM d WHERE d.tag = c.tag AND d.question_id = c.question_id))
"""

STALE_DOCUMENTS_SQL = _STALE_SQL.replace(
    "{DOCS}", clean_docs(clean.DEFAULT_USER, "SELECT tag FROM topic_tags")).replace("{FAILED}", FAILED_TAGS)

STORE_PROGRESS_BY_PREFIX_SQL = """
SELECT split_part(key, '/', 2) AS "user", split_part(key, '/', 3) AS tag, count(*) AS n_objects,
       sum(size)::BIGINT AS total_bytes,
       count(*) FILTER (WHERE ends_with(key, '.json') AND NOT contains(key, '_better_response.json')) AS n_sources,
       count(*) FILTER (WHERE contains(key, '_better_response.json')) AS n_outputs,
       count(*) FILTER (WHERE ends_with(key, '.json') AND NOT contains(key, '_better_response.json')
                          AND NOT EXISTS (SELECT 1 FROM store_objects o
                                          WHERE o.key = replace(s.key, '.json', '_better_response.json')))
         AS n_pending,
       max(last_modified) AS last_modified
FROM store_objects s WHERE starts_with(key, 'cleaned/') AND len(string_split(key, '/')) >= 4 GROUP BY ALL
"""

STORE_LOG_KEY_UNION_SQL = """
WITH k AS (SELECT key FROM store_objects UNION SELECT key FROM model_replies),
l AS (SELECT key, count(DISTINCT call_id) AS n, max(called_at) AS last_called FROM model_replies GROUP BY key)
SELECT k.key, k.key IN (SELECT key FROM store_objects) AS in_store, l.key IS NOT NULL AS in_log,
       coalesce(l.n, 0) AS n_calls, l.last_called FROM k LEFT JOIN l USING (key)
"""
