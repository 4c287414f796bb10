"""Crawl-side jobs against check SQL over the same tables."""

import json
import os
import tempfile

import pytest

from qacorpus.plans import crawl
from tests.oracle import assert_same

CASES = [
    ("flatten_questions", crawl.FLATTEN_QUESTIONS_SQL),
    ("flatten_answers", crawl.FLATTEN_ANSWERS_SQL),
    ("validate_envelopes", crawl.VALIDATE_ENVELOPES_SQL),
    ("invalid_items_quarantine", crawl.INVALID_ITEMS_QUARANTINE_SQL),
    ("crawl_completeness", crawl.CRAWL_COMPLETENESS_SQL),
    ("crawl_quota_by_day", crawl.CRAWL_QUOTA_BY_DAY_SQL),
    ("out_of_order_pages", crawl.OUT_OF_ORDER_PAGES_SQL),
    ("refetched_items", crawl.REFETCHED_ITEMS_SQL),
    ("cross_tag_questions", crawl.CROSS_TAG_QUESTIONS_SQL),
    ("orphan_answers", crawl.ORPHAN_ANSWERS_SQL),
    ("unanswered_questions", crawl.UNANSWERED_QUESTIONS_SQL),
    ("ingest_answers_for_tags", crawl.INGEST_ANSWERS_FOR_TAGS_SQL),
    ("answer_request_batches", crawl.ANSWER_REQUEST_BATCHES_SQL),
    ("land_raw_envelopes", crawl.LAND_RAW_ENVELOPES_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_against_sql(spark, root, name, sql):
    assert_same(getattr(crawl, name)(spark, root), root, sql)


def test_quarantine_and_flat_item_tables(spark, sf0001):
    from qacorpus.sources import tables
    out = tempfile.mkdtemp(prefix="quarantine-")
    crawl.quarantine_error_envelopes(spark, sf0001, f"{out}/q")
    crawl.quarantine_invalid_items(spark, sf0001, f"{out}/q")
    crawl.write_flat_items(spark, sf0001, f"{out}/flat")
    for entity in ("questions", "answers"):
        env = tables.envelopes(spark, sf0001, entity)
        want = crawl.error_envelopes(spark, sf0001, entity)
        got = spark.read.schema(env.schema).parquet(f"{out}/q/{entity}")
        assert sorted(map(str, got.collect())) == sorted(map(str, want.select(*got.columns).collect()))
        flat = spark.read.parquet(f"{out}/flat/{entity}")
        expect_bad = crawl.invalid_items_quarantine(spark, sf0001).filter(f"entity = '{entity}'").count()
        bad_dir = f"{out}/q/{entity}_items"
        has_rows = any(f.endswith(".parquet") for _, _, fs in os.walk(bad_dir) for f in fs)
        assert (spark.read.parquet(bad_dir).count() if has_rows else 0) == expect_bad
        whole = crawl.flatten_questions(spark, sf0001) if entity == "questions" else crawl.flatten_answers(spark, sf0001)
        assert flat.count() == whole.count()


def test_counting_items_reads_no_texts(spark, sf0001):
    plan = crawl.land_raw_envelopes(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "items" in plan and "title" not in plan and "body" not in plan
    plan = crawl.validate_envelopes(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert "title" not in plan.split("Relation")[0]
