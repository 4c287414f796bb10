"""Day and hour buckets are UTC whatever the session time zone."""

import pytest

from qacorpus.plans import calls, clean, crawl
from qacorpus.streaming import call_log
from tests.oracle import assert_same


@pytest.fixture
def new_york(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


def test_reports_bucket_by_utc(new_york, sf0001):
    spark = new_york
    assert_same(crawl.crawl_quota_by_day(spark, sf0001), sf0001, crawl.CRAWL_QUOTA_BY_DAY_SQL)
    assert_same(calls.call_outcomes_by_hour(spark, sf0001), sf0001, calls.CALL_OUTCOMES_BY_HOUR_SQL)
    assert_same(call_log.window_counts(
        spark.read.parquet(f"{sf0001}/model_replies.parquet").filter(~call_log.is_late()).dropDuplicates(["call_id"])),
        sf0001, call_log.STREAM_CALL_OUTCOMES_WINDOWED_SQL)


def test_since_text_is_utc(new_york, sf0001):
    spark = new_york
    since = "2026-09-01 00:00:00"
    assert_same(clean.incremental_clean_since(spark, sf0001, since=since), sf0001,
                clean.incremental_clean_since_sql(since))
