"""Crawl a question-and-answer site: the chosen tags' questions, then their answers by question id.

Tasks ask the site and land every response unchanged as a file of its own, in the layout
the clean job reads. A repeated task asks again and writes the same files, so a lost
executor costs requests but no items.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Callable, Iterator
from datetime import UTC, datetime
from typing import Protocol

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qacorpus.operators.items import flatten_items
from qacorpus.operators.pairs import latest_answers, latest_questions
from qacorpus.operators.tags import resolve_tags
from qacorpus.plans.clean import DEFAULT_TAGS, DEFAULT_USER, Tags, partition_path_value
from qacorpus.plans.crawl import request_batches
from qacorpus.plans.enrich_live import RetryPolicy
from qacorpus.sinks.files import write_json_texts, write_summary
from qacorpus.sources.envelope_files import scan_envelope_files

# Requests run in executor-side Python workers; ship them by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

IDS_PER_REQUEST = 100


class SiteClient(Protocol):
    """Returns responses as JSON text: an envelope with ``items`` and ``has_more``, or with ``error_id``."""

    def questions(self, tag: str, page: int) -> str:
        """A page, counted from 1, of the questions under ``tag``."""

    def answers(self, question_ids: list[int], page: int) -> str:
        """A page, counted from 1, of the answers to ``question_ids``."""


def fetch_pages(ask: Callable[[int], str], retry: RetryPolicy) -> Iterator[str]:
    """All pages that ``ask`` gives, as received; refused ones are asked for again.

    A page that is refused to the end comes last, as an error envelope: the clean job then
    leaves the tag out instead of taking half of it.
    """
    page, more = 1, True
    while more:
        for attempt in range(1, retry.attempts + 1):
            response = ask(page)
            envelope = json.loads(response)
            refused = envelope.get("error_id") is not None
            if envelope.get("backoff"):
                retry.sleep(envelope["backoff"])
            if not refused:
                break
            if attempt < retry.attempts:
                retry.sleep(retry.wait(attempt))
        yield response
        more = not refused and bool(envelope.get("has_more"))
        page += 1


def _land(requests: DataFrame, client_factory: Callable[[], SiteClient], retry: RetryPolicy, output_root: str) -> dict:
    """Send ``requests`` (tag, ids, prefix) and write each response to ``{prefix}-page-N.json``; null ids ask for questions."""
    def fetch(batches):
        client = client_factory()
        for batch in batches:
            for r in batch.to_pylist():
                def ask(page, r=r):
                    return client.questions(r["tag"], page) if r["ids"] is None else client.answers(r["ids"], page)

                for n, response in enumerate(fetch_pages(ask, retry), 1):
                    yield pa.RecordBatch.from_pydict({"key": [f"{r['prefix']}-page-{n:05}.json"], "response": [response]})

    responses = requests.select("tag", "ids", "prefix").mapInArrow(fetch, "key string, response string")
    return write_summary(write_json_texts(responses, output_root, "response"))


def crawl_site(spark: SparkSession, topic_tags: DataFrame, output_root: str, client_factory: Callable[[], SiteClient],
               tags: Tags = DEFAULT_TAGS, user: str = DEFAULT_USER, retry: RetryPolicy | None = None,
               concurrency: int = 8, crawl: str | None = None) -> DataFrame:
    """Crawl the chosen tags and return the items landed: entity, tag, id, question_id, title and body.

    Responses go to ``{output_root}/input/{user}/{tag}``, which ``run_clean_files_job`` reads.
    ``client_factory`` makes one client per task, ``concurrency`` bounds the requests at a
    time, and ``crawl`` names the files, by default by the time: later crawls add to
    earlier ones.
    """
    retry = retry or RetryPolicy()
    crawl = crawl or f"crawl-{datetime.now(UTC):%Y%m%dT%H%M%S}"
    folders = {t: partition_path_value(t) for t in resolve_tags(topic_tags, tags) or []}
    requests = spark.createDataFrame([(t, None, f"input/{user}/{f}/questions/tag={f}/{crawl}") for t, f in folders.items()],
                                     "tag string, ids array<long>, prefix string")
    _land(requests.repartition(concurrency, "tag"), client_factory, retry, output_root)
    input_root = f"{output_root.rstrip('/')}/input/{user}"

    def landed(entity: str) -> DataFrame:
        files = scan_envelope_files(spark, input_root, entity).where(F.contains("file_path", F.lit(f"/{crawl}-")))
        return flatten_items(files, entity)

    ids = landed("questions").where("question_id is not null").select("tag", "question_id").distinct()
    folder = spark.createDataFrame(list(folders.items()), "tag string, folder string")
    prefix = F.format_string(f"input/{user}/%s/answers/tag=%s/{crawl}-batch-%07d", "folder", "folder", "batch_no")
    requests = request_batches(ids, IDS_PER_REQUEST).join(F.broadcast(folder), "tag").withColumn("prefix", prefix)
    _land(requests.repartition(concurrency), client_factory, retry, output_root)
    questions = latest_questions(landed("questions"), ["title", "body"]).select(
        F.lit("questions").alias("entity"), "tag", F.col("question_id").alias("id"), "question_id", "title", "body")
    answers = latest_answers(landed("answers")).select(
        F.lit("answers").alias("entity"), "tag", F.col("answer_id").alias("id"), "question_id",
        F.lit(None).cast("string").alias("title"), "body")
    return questions.unionByName(answers)
