"""Version tracking and per-tag profiles against check SQL, plus approximation bounds."""

import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from qacorpus.plans import profiles, versions
from tests.oracle import assert_same, duck

CASES = [
    (versions, "latest_question_versions", versions.LATEST_QUESTION_VERSIONS_SQL),
    (versions, "latest_answer_versions", versions.LATEST_ANSWER_VERSIONS_SQL),
    (versions, "merge_question_history", versions.MERGE_QUESTION_HISTORY_SQL),
    (versions, "answer_edit_history", versions.ANSWER_EDIT_HISTORY_SQL),
    (versions, "tag_drift_report", versions.TAG_DRIFT_REPORT_SQL),
    (versions, "changed_questions_since", versions.CHANGED_QUESTIONS_SINCE_SQL),
    (profiles, "tag_coverage_report", profiles.TAG_COVERAGE_REPORT_SQL),
    (profiles, "answers_per_question_histogram", profiles.ANSWERS_PER_QUESTION_HISTOGRAM_SQL),
    (profiles, "top_answered_questions", profiles.TOP_ANSWERED_QUESTIONS_SQL),
    (profiles, "document_size_profile", profiles.DOCUMENT_SIZE_PROFILE_SQL),
    (profiles, "html_feature_profile", profiles.HTML_FEATURE_PROFILE_SQL),
]


@pytest.mark.parametrize("mod,name,sql", CASES, ids=[c[1] for c in CASES])
def test_against_sql(spark, root, mod, name, sql):
    assert_same(getattr(mod, name)(spark, root), root, sql)


@pytest.mark.parametrize("since", ["2026-01-01 00:00:00", "2026-09-15 00:00:00", "2030-01-01 00:00:00"])
def test_changed_since_parameter(spark, root, since):
    assert_same(versions.changed_questions_since(spark, root, since), root,
                versions.changed_questions_since_sql(f"TIMESTAMPTZ '{since}+00'"))


def test_history_merged_in_batches_equals_one_run(spark, root):
    copies = versions.question_copies(spark, root).cache()
    cuts = copies.select(F.percentile_approx("fetched_at", [0.3, 0.7])).first()[0]
    full = versions.build_history(copies)
    hist = versions.build_history(copies.filter(F.col("fetched_at") <= cuts[0]))
    hist = versions.merge_history_batch(hist, copies.filter((F.col("fetched_at") > cuts[0]) &
                                                            (F.col("fetched_at") <= cuts[1])))
    hist = versions.merge_history_batch(hist, copies.filter(F.col("fetched_at") > cuts[1]))
    assert sorted(hist.collect()) == sorted(full.select(*hist.columns).collect())


def test_upsert_current_keeps_newest(spark, root):
    from qacorpus.operators.items import QUESTION_FIELDS, flatten_items
    from qacorpus.sources import tables
    items = flatten_items(tables.question_pages(spark, root), "questions")
    cut = items.select(F.percentile_approx("fetched_at", 0.5)).first()[0]
    new_first = versions.current_items(items.filter(F.col("fetched_at") > cut), "question_id", QUESTION_FIELDS)
    old = versions.current_items(items.filter(F.col("fetched_at") <= cut), "question_id", QUESTION_FIELDS)
    # Merging an older batch into a newer table must not replace newer rows.
    merged = versions.upsert_current(new_first, old, "question_id")
    want = versions.latest_question_versions(spark, root)
    assert sorted(merged.drop("page_id").collect()) == sorted(want.collect())


def test_upsert_current_takes_the_higher_page_at_equal_times(spark):
    schema = "question_id long, title string, crawl_tags array<string>, fetched_at timestamp, page_id long"
    at = datetime(2026, 1, 1)
    older = spark.createDataFrame([(1, "z", ["a"], at, 1)], schema)
    newer = spark.createDataFrame([(1, "b", ["c"], at, 2)], schema)
    for x, y in ((older, newer), (newer, older)):
        assert versions.upsert_current(x, y, "question_id").collect() == [(1, "b", ["a", "c"], at, 2)]


def test_approx_distinct_within_five_percent(spark, root):
    got = {r.tag: r.approx_questions for r in profiles.approx_distinct_questions_per_tag(spark, root).collect()}
    exact = dict(duck(root).execute(
        "SELECT tag, count(DISTINCT it.question_id) FROM (SELECT tag, unnest(items) it FROM question_pages "
        "WHERE error_id IS NULL) WHERE it.question_id IS NOT NULL GROUP BY tag").fetchall())
    assert set(got) == set(exact)
    for t, v in exact.items():
        assert abs(got[t] - v) <= 0.05 * v


def test_approx_quantiles_rank_error(spark, root):
    got = profiles.approx_body_length_quantiles(spark, root).collect()
    con = duck(root)
    lengths = {}
    for tag, ln in con.execute(
            "SELECT tag, length(body) FROM (SELECT *, row_number() OVER (PARTITION BY tag, answer_id "
            "ORDER BY fetched_at DESC, page_id DESC) rn FROM (SELECT tag, page_id, fetched_at, unnest(items, "
            "recursive := true) FROM answer_pages WHERE error_id IS NULL) WHERE answer_id IS NOT NULL) "
            "WHERE rn = 1 AND body IS NOT NULL").fetchall():
        lengths.setdefault(tag, []).append(ln)
    assert {r.tag for r in got} == set(lengths)
    for r in got:
        xs = sorted(lengths[r.tag])
        n = len(xs)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


def test_history_tables_merge_batch_by_batch(spark, sf0001):
    import tempfile
    copies = versions.question_copies(spark, sf0001)
    cut = copies.select(F.percentile_approx("fetched_at", 0.5)).first()[0]
    base = tempfile.mkdtemp(prefix="history-")
    versions.build_history(copies.filter(F.col("fetched_at") <= cut)).write.parquet(f"{base}/v1")
    merged = versions.merge_history_into(spark, f"{base}/v1", copies.filter(F.col("fetched_at") > cut), f"{base}/v2")
    full = versions.build_history(copies)
    assert sorted(merged.collect()) == sorted(full.select(*merged.columns).collect())


def test_history_of_copies_that_change_and_return(spark):
    times = [datetime(2026, 1, d) for d in range(1, 6)]
    rows = [(1, text, times[i], i, 0) for i, text in enumerate(["a", "a", None, "a", "b"])]
    copies = spark.createDataFrame(rows, "question_id long, body string, fetched_at timestamp, page_id long, position int")
    want = [(1, 1, "a", times[0], times[2], False), (1, 2, None, times[2], times[3], False),
            (1, 3, "a", times[3], times[4], False), (1, 4, "b", times[4], None, True)]
    whole = versions.build_history(copies, fields=["body"])
    assert sorted(whole.collect(), key=lambda r: r.version) == want
    first = versions.build_history(copies.filter("page_id < 2"), fields=["body"])
    merged = versions.merge_history_batch(first, copies.filter("page_id >= 2"), fields=["body"])
    assert sorted(merged.collect(), key=lambda r: r.version) == want
