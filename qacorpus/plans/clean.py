"""The clean job: crawled envelopes to one JSON document per answered question.

For the chosen tags the job flattens question and answer envelopes, keeps the
latest copy of every item, joins questions to their answers within a tag and keeps
the answer with the highest id. A tag with an error envelope (``error_id`` set or
``items`` null) in either crawl gives no rows; other tags go on.

Variants below produce the other document shapes and layouts: every pair under a
stable hashed name, numbered exports, the six-key contract shape, a table
partitioned by tag, incremental reruns and a reproducible review sample.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from qacorpus.functions.keys import document_key
from qacorpus.functions.time import utc_timestamp
from qacorpus.operators.items import flatten_items
from qacorpus.operators.numbering import dense_index
from qacorpus.operators.pairs import all_pairs, pair_documents, pair_ids
from qacorpus.operators.tags import drop_failed, failed_tags, only_tags, resolve_tags
from qacorpus.plans.sql_common import ANSWER_ITEMS, QUESTION_ITEMS, clean_docs, clean_pairs
from qacorpus.session import scratch_path
from qacorpus.sinks.files import write_json_documents, write_summary
from qacorpus.sources import tables

DEFAULT_TAGS = "all"
ALL_TAGS_WORD = "all"
DEFAULT_USER = "analyst"

# Keys of a per-question document, in file order.
KEYED_FIELDS = ["question_id", "title", "question_body", "answer_body"]
# Keys of a pair document without ids.
TEXT_FIELDS = ["title", "question_body", "answer_body"]
# Keys the output check requires, in file order.
CONTRACT_FIELDS = ["question_id", "question", "title", "link", "answer_id", "answer"]

Tags = str | Iterable[str] | None


def clean_inputs(spark: SparkSession, root: str, tags: Tags = DEFAULT_TAGS,
                 question_fields=("question_id", "title", "link", "body"),
                 answer_fields=("answer_id", "question_id", "body")) -> tuple[DataFrame, DataFrame]:
    """Question and answer items of the chosen tags that did not fail.

    The tag filter and the item field selection reach the Parquet scans.
    """
    chosen = resolve_tags(tables.topic_tags(spark, root), tags)
    return items_of_good_tags(tables.question_pages(spark, root), tables.answer_pages(spark, root), chosen,
                              question_fields, answer_fields)


def items_of_good_tags(question_envelopes: DataFrame, answer_envelopes: DataFrame, chosen: list[str] | None,
                       question_fields=("question_id", "title", "link", "body"),
                       answer_fields=("answer_id", "question_id", "body")) -> tuple[DataFrame, DataFrame]:
    """Question and answer items of the ``chosen`` tags (None: all) whose envelopes all succeeded."""
    q_env = only_tags(question_envelopes, chosen)
    a_env = only_tags(answer_envelopes, chosen)
    failed = failed_tags(q_env, a_env)
    q_items = drop_failed(flatten_items(q_env, "questions", question_fields), failed)
    a_items = drop_failed(flatten_items(a_env, "answers", answer_fields), failed)
    return q_items, a_items


def documents_from_envelopes(question_envelopes: DataFrame, answer_envelopes: DataFrame,
                             user: str = DEFAULT_USER, tags: list[str] | None = None) -> DataFrame:
    """The clean job over envelope DataFrames (landed tables or ``scan_envelope_files``)."""
    q_items, a_items = items_of_good_tags(question_envelopes, answer_envelopes, tags)
    return pair_documents(q_items, a_items).select(
        "tag", "question_id", document_key(user).alias("key"), "title", "question_body", "answer_id",
        "answer_body")


def pairs_from_envelopes(question_envelopes: DataFrame, answer_envelopes: DataFrame,
                         tags: list[str] | None = None) -> DataFrame:
    """Every distinct question-answer pair over envelope DataFrames."""
    q_items, a_items = items_of_good_tags(question_envelopes, answer_envelopes, tags,
                                          question_fields=("question_id", "title", "body"))
    return all_pairs(q_items, a_items)


def clean_tag_documents(spark: SparkSession, root: str, tags: Tags = DEFAULT_TAGS,
                        user: str = DEFAULT_USER) -> DataFrame:
    """One document per tag and answered question, with the highest-id answer.

    Columns: tag, question_id, key, title, question_body, answer_id, answer_body.
    ``key`` is ``cleaned/{user}/{tag}/qa_pair_{question_id}.json``. Text is unchanged.
    """
    q_items, a_items = clean_inputs(spark, root, tags)
    docs = pair_documents(q_items, a_items)
    return docs.select("tag", "question_id", document_key(user).alias("key"), "title",
                       "question_body", "answer_id", "answer_body")


def clean_contract_documents(spark: SparkSession, root: str, tags: Tags = DEFAULT_TAGS,
                             user: str = DEFAULT_USER) -> DataFrame:
    """The clean job's documents in the six-key shape the output check requires."""
    q_items, a_items = clean_inputs(spark, root, tags)
    docs = pair_documents(q_items, a_items)
    return docs.select("tag", "question_id", document_key(user).alias("key"),
                       F.col("question_body").alias("question"), "title", "link", "answer_id",
                       F.col("answer_body").alias("answer"))


def pair_name(tag="tag", question_id="question_id", answer_id="answer_id"):
    """A stable, collision-free file name for a pair: SHA-256 of its ids as JSON."""
    return F.sha2(F.to_json(F.struct(F.col(tag).alias("tag"), F.col(question_id).alias("question_id"),
                                     F.col(answer_id).alias("answer_id"))), 256)


def clean_unique_pair_files(spark: SparkSession, root: str, tags: Tags = DEFAULT_TAGS,
                            user: str = DEFAULT_USER) -> DataFrame:
    """Every question-answer pair of the chosen tags under its own stable file name.

    ``key`` is ``cleaned/{user}/{tag}/pair_{sha256}.json``: the same on every run for
    the same ids, so reruns and task retries rewrite the same files.
    """
    q_items, a_items = clean_inputs(spark, root, tags, question_fields=("question_id", "title", "body"))
    pairs = all_pairs(q_items, a_items)
    key = F.concat(F.lit(f"cleaned/{user}/"), F.col("tag"), F.lit("/pair_"), pair_name(), F.lit(".json"))
    return pairs.select("tag", "question_id", "answer_id", key.alias("key"), "title", "question_body",
                        "answer_body")


def clean_numbered_pair_files(spark: SparkSession, root: str, tags: Tags = DEFAULT_TAGS,
                              user: str = DEFAULT_USER, export_root: str | None = None) -> DataFrame:
    """Each tag's pairs numbered ``pair_0`` .. ``pair_{n-1}`` by question id, then answer id.

    The numbering is gap-free per tag without sorting a whole tag in one task
    (see ``dense_index``). ``key`` is ``{export_root}/{tag}/pair_{idx}.json`` with
    ``export_root`` defaulting to ``local/{user}/export``.
    """
    export_root = export_root or f"local/{user}/export"
    q_items, a_items = clean_inputs(spark, root, tags, question_fields=("question_id", "title", "body"))
    # Only ids are numbered; the texts join them afterwards.
    ids = dense_index(pair_ids(q_items, a_items), "tag", ["question_id", "answer_id"])
    numbered = all_pairs(q_items, a_items).join(ids, ["tag", "question_id", "answer_id"])
    key = F.concat(F.lit(f"{export_root}/"), F.col("tag"), F.lit("/pair_"), F.col("idx").cast("string"),
                   F.lit(".json"))
    return numbered.select("tag", F.col("idx").cast("int").alias("idx"), "question_id", "answer_id",
                           key.alias("key"), "title", "question_body", "answer_body")


def touched_questions(spark: SparkSession, root: str, since: datetime | str, tags: Tags = DEFAULT_TAGS) -> DataFrame:
    """``(tag, question_id)`` with an item in an envelope fetched strictly after ``since``."""
    chosen = resolve_tags(tables.topic_tags(spark, root), tags)
    ts = utc_timestamp(since)
    q = only_tags(tables.question_pages(spark, root), chosen).filter(F.col("fetched_at") > ts)
    a = only_tags(tables.answer_pages(spark, root), chosen).filter(F.col("fetched_at") > ts)
    qi = flatten_items(q, "questions", ["question_id"]).select("tag", "question_id")
    ai = flatten_items(a, "answers", ["question_id"]).select("tag", "question_id")
    return qi.unionByName(ai).filter(F.col("question_id").isNotNull()).distinct()


def incremental_clean_since(spark: SparkSession, root: str, since: datetime | str = "1970-01-01 00:00:00",
                            tags: Tags = DEFAULT_TAGS, user: str = DEFAULT_USER) -> DataFrame:
    """Documents whose question or answers arrived after ``since``, rebuilt from all envelopes.

    Only items of touched questions are aggregated; their documents are computed from
    old and new input.
    """
    touched = touched_questions(spark, root, since, tags)
    items = (i.join(touched, ["tag", "question_id"], "left_semi") for i in clean_inputs(spark, root, tags))
    return pair_documents(*items).select("tag", "question_id", document_key(user).alias("key"), "title", "question_body",
                                         "answer_id", "answer_body")


def sample_documents_for_review(spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 7,
                                tags: Tags = DEFAULT_TAGS, user: str = DEFAULT_USER) -> DataFrame:
    """A reproducible Bernoulli sample of the clean job's documents.

    Each row is kept when a hash of ``(seed, tag, question_id)`` falls below
    ``fraction``: independent per row, and the same on every run and for any
    partitioning of the input (unlike a row-order based sampler).
    """
    docs = clean_tag_documents(spark, root, tags, user)
    h = F.xxhash64(F.lit(seed), F.col("tag"), F.col("question_id"))
    u = (F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53))
    return docs.filter(u < F.lit(fraction))


DOCUMENT_TABLE_SCHEMA = ("question_id BIGINT, title STRING, question_body STRING, answer_id BIGINT, "
                         "answer_body STRING, tag STRING")


def by_size(df: DataFrame, *columns: str) -> DataFrame:
    """Deal rows out by ``columns`` before a partitioned write, so that a value's number of files follows its size."""
    return df.hint("rebalance", *columns)


def write_tag_partitions(docs: DataFrame, table_root: str, processed_tags: list[str] | None = None) -> None:
    """Write documents as a Parquet table partitioned by tag, replacing only the tags present.

    Dynamic partition overwrite: partitions of tags absent from ``docs`` (not run,
    or failed in this run) stay as they were. Tags in ``processed_tags`` that
    produced no rows get an empty partition, since the run replaced them with
    nothing. Which tags were written is observed during the write itself.
    """
    seen = Observation("written_tags")
    observed = by_size(docs.observe(seen, F.collect_set("tag").alias("tags")), "tag")
    (observed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("tag").parquet(table_root))
    written = set(seen.get["tags"] or [])
    empty = docs.sparkSession.createDataFrame([], docs.drop("tag").schema)
    for tag in sorted(set(processed_tags or []) - written):
        empty.write.mode("overwrite").parquet(f"{table_root.rstrip('/')}/tag={partition_path_value(tag)}")


# Characters Spark escapes in partition folder names (as %XX), besides control characters.
_PATH_SPECIAL = set('"#%\'*/:=?\\\x7f{[]^')


def partition_path_value(value: str) -> str:
    """A partition value as Spark writes it in a folder name."""
    return "".join(f"%{ord(c):02X}" if c in _PATH_SPECIAL or ord(c) < 0x20 else c for c in value)


def read_tag_partitions(spark: SparkSession, table_root: str) -> DataFrame:
    """The document table, with ``tag`` read as a string whatever the tag names look like."""
    t = spark.read.schema(DOCUMENT_TABLE_SCHEMA).parquet(table_root)
    return t.select("tag", "question_id", "title", "question_body", "answer_id", "answer_body")


def clean_tag_partition_table(spark: SparkSession, root: str, tags: Tags = DEFAULT_TAGS,
                              user: str = DEFAULT_USER, table_root: str | None = None) -> DataFrame:
    """The clean job's documents kept as a table partitioned by tag.

    Runs the job over ``all`` and then over ``tags`` into the same table and
    returns the table as read back. Each run replaces only the partitions of the
    tags that succeeded in it. Without ``table_root`` a new table is made in the
    session's work folder.
    """
    table_root = table_root or scratch_path(spark, "clean-tag-table")
    for run_tags in (ALL_TAGS_WORD, tags):
        chosen = resolve_tags(tables.topic_tags(spark, root), run_tags)
        failed = {r.tag for r in failed_tags(only_tags(tables.question_pages(spark, root), chosen),
                                             only_tags(tables.answer_pages(spark, root), chosen)).collect()}
        processed = [t for t in (chosen or []) if t not in failed]
        write_tag_partitions(clean_tag_documents(spark, root, run_tags, user).drop("key"), table_root, processed)
    return read_tag_partitions(spark, table_root)


# Document builders and the keys each writes, in file order.
SHAPES = {
    "keyed": (clean_tag_documents, KEYED_FIELDS),
    "contract": (clean_contract_documents, CONTRACT_FIELDS),
    "pairs": (clean_unique_pair_files, TEXT_FIELDS),
    "numbered": (clean_numbered_pair_files, TEXT_FIELDS),
}


def run_clean_job(spark: SparkSession, input_root: str, output_root: str, tags: Tags = DEFAULT_TAGS,
                  user: str = DEFAULT_USER, shape: str = "keyed") -> dict:
    """The clean job: build the chosen tags' documents and write one JSON file per document.

    Files go to ``{output_root}/{key}``, indent 4, non-ASCII escaped, nulls kept.
    Existing files at the same keys are overwritten and nothing is deleted, so a
    rerun on the same input writes the same files. A failed tag writes nothing;
    the other tags still run. Returns the number of files and bytes written.
    """
    build, fields = SHAPES[shape]
    return write_summary(write_json_documents(build(spark, input_root, tags, user), output_root, fields))


def run_incremental_clean(spark: SparkSession, input_root: str, output_root: str, since: datetime | str,
                          tags: Tags = DEFAULT_TAGS, user: str = DEFAULT_USER) -> dict:
    """Rewrite only the documents touched after ``since``; other files are left alone.

    A restart with the same ``since`` rewrites the same files and no others.
    """
    docs = incremental_clean_since(spark, input_root, since, tags, user)
    return write_summary(write_json_documents(docs, output_root, KEYED_FIELDS))


# Check SQL (DuckDB) for the default parameters: tags 'all', the default user.
CLEAN_TAG_DOCUMENTS_SQL = f"""
SELECT tag, question_id, key, title, question_body, answer_id, answer_body FROM ({clean_docs(DEFAULT_USER)})
"""

CLEAN_CONTRACT_DOCUMENTS_SQL = f"""
SELECT tag, question_id, key, question_body AS question, title, link, answer_id, answer_body AS answer
FROM ({clean_docs(DEFAULT_USER)})
"""

CLEAN_UNIQUE_PAIR_FILES_SQL = f"""
SELECT tag, question_id, answer_id,
       'cleaned/{DEFAULT_USER}/' || tag || '/pair_' ||
       sha256('{{"tag":"' || tag || '","question_id":' || CAST(question_id AS VARCHAR) ||
              ',"answer_id":' || CAST(answer_id AS VARCHAR) || '}}') || '.json' AS key,
       title, question_body, answer_body
FROM ({clean_pairs()})
"""

CLEAN_NUMBERED_PAIR_FILES_SQL = f"""
SELECT tag, idx, question_id, answer_id,
       'local/{DEFAULT_USER}/export/' || tag || '/pair_' || CAST(idx AS VARCHAR) || '.json' AS key,
       title, question_body, answer_body
FROM (SELECT *, CAST(row_number() OVER (PARTITION BY tag ORDER BY question_id, answer_id) - 1 AS INTEGER) AS idx
      FROM ({clean_pairs()}))
"""

CLEAN_TAG_PARTITION_TABLE_SQL = f"""
SELECT tag, question_id, title, question_body, answer_id, answer_body FROM ({clean_docs(DEFAULT_USER)})
"""


def incremental_clean_since_sql(since: str) -> str:
    """Check SQL for ``incremental_clean_since`` with the given ``since``."""
    return f"""
WITH touched AS (
  SELECT DISTINCT tag, question_id FROM ({QUESTION_ITEMS})
  WHERE fetched_at > TIMESTAMPTZ '{since}+00' AND question_id IS NOT NULL
  UNION
  SELECT DISTINCT tag, question_id FROM ({ANSWER_ITEMS})
  WHERE fetched_at > TIMESTAMPTZ '{since}+00' AND question_id IS NOT NULL)
SELECT d.tag, d.question_id, d.key, d.title, d.question_body, d.answer_id, d.answer_body
FROM ({clean_docs(DEFAULT_USER)}) d JOIN touched USING (tag, question_id)
"""


INCREMENTAL_CLEAN_SINCE_SQL = incremental_clean_since_sql("1970-01-01 00:00:00")
