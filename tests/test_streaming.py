"""Streaming jobs: final state against check SQL, and resume from a checkpoint."""

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from qacorpus.streaming import call_log, crawl_stream
from tests.oracle import assert_same

CASES = [
    (crawl_stream, "stream_clean_documents", crawl_stream.STREAM_CLEAN_DOCUMENTS_SQL),
    (crawl_stream, "stream_land_envelopes", crawl_stream.STREAM_LAND_ENVELOPES_SQL),
    (crawl_stream, "stream_dedup_new_questions", crawl_stream.STREAM_DEDUP_NEW_QUESTIONS_SQL),
    (call_log, "stream_call_outcomes_windowed", call_log.STREAM_CALL_OUTCOMES_WINDOWED_SQL),
    (call_log, "stream_rate_limit_sessions", call_log.STREAM_RATE_LIMIT_SESSIONS_SQL),
]


@pytest.mark.parametrize("mod,name,sql", CASES, ids=[c[1] for c in CASES])
def test_against_sql(spark, root, mod, name, sql):
    assert_same(getattr(mod, name)(spark, root), root, sql)


def test_key_status_matches_batch_rules(spark, root):
    from tests import brute
    got = {r.key: r for r in call_log.stream_key_status(spark, root).collect()}
    best = {}
    for c in brute.unique_calls(root):
        k = c["key"]
        if k not in best or (c["run_id"], c["attempt"], c["call_id"]) > best[k][0]:
            best[k] = ((c["run_id"], c["attempt"], c["call_id"]), c)
    assert set(got) == set(best)
    for k, (_, c) in best.items():
        st, err, _ = brute.call_status(c["outcome"], c["reply"])
        g = got[k]
        assert (g.last_run, g.last_attempt, g.status, g.error) == (c["run_id"], c["attempt"], st, err)


def _split_table(root, table, n_parts, where):
    """Write the table's rows as n_parts files ordered by page_id (test input only)."""
    t = pq.read_table(f"{root}/{table}.parquet").sort_by("page_id")
    size = -(-t.num_rows // n_parts)
    for i in range(n_parts):
        part = t.slice(i * size, size)
        if part.num_rows:
            pq.write_table(part, f"{where}/{table}-{i:03d}.parquet")
            os.utime(f"{where}/{table}-{i:03d}.parquet", (1_000_000 + i, 1_000_000 + i))


def test_sessions_split_at_gaps_of_five_minutes(spark):
    # Made-up calls: gaps of exactly 5 minutes and one second less.
    rows = [(1, "m", "2026-01-01 10:00:00", "a"), (2, "m", "2026-01-01 10:05:00", "a"), (3, "m", "2026-01-01 10:09:59", "b"),
            (4, "n", "2026-01-01 10:00:00", "a")]
    calls = spark.createDataFrame(rows, "call_id long, model string, called_at string, key string").withColumn(
        "called_at", F.col("called_at").cast("timestamp"))
    got = sorted((r.model, r.session_start.minute, r.n_calls, r.n_keys) for r in call_log.sessions(calls).collect())
    assert got == [("m", 0, 1, 1), ("m", 5, 2, 2), ("n", 0, 1, 1)]


@pytest.mark.parametrize("mod,name,sql", CASES, ids=[c[1] for c in CASES])
def test_streams_read_tables_of_part_files(spark, sf0001, mod, name, sql):
    folder = tempfile.mkdtemp(prefix="parts-")
    for table in ("question_pages", "answer_pages", "model_replies"):
        spark.read.parquet(f"{sf0001}/{table}.parquet").repartitionByRange(
            3, "logged_at" if table == "model_replies" else "fetched_at").write.parquet(f"{folder}/{table}.parquet")
    assert_same(getattr(mod, name)(spark, folder), sf0001, sql)


def test_a_second_run_repeats_no_window(spark, sf0001):
    out = tempfile.mkdtemp(prefix="windows-")
    first = sorted(call_log.stream_call_outcomes_windowed(spark, sf0001, out_root=out).collect())
    assert sorted(call_log.stream_call_outcomes_windowed(spark, sf0001, out_root=out).collect()) == first


def test_first_copies_across_batches(monkeypatch):
    monkeypatch.setattr(crawl_stream, "ROWS_BETWEEN_REDUCTIONS", 2)
    rows = [{"question_id": i % 7, "page_id": (i * 5) % 11, "position": i % 3, "title": str(i)} for i in range(60)]
    batches = [pa.RecordBatch.from_pylist(rows[at:at + 4]) for at in range(0, 60, 4)]
    got = [r for b in crawl_stream._first_copies(batches) for r in b.to_pylist()]
    order = [(r["question_id"], r["page_id"], r["position"]) for r in got]
    assert order == [min((r["question_id"], r["page_id"], r["position"]) for r in rows if r["question_id"] == q) for q in range(7)]


def test_late_calls_side_output(spark, root):
    out = tempfile.mkdtemp(prefix="windows-")
    call_log.stream_call_outcomes_windowed(spark, root, out_root=out)
    from tests.oracle import duck
    want = duck(root).execute("SELECT count(DISTINCT call_id) FROM model_replies "
                              "WHERE logged_at > called_at + INTERVAL 2 HOUR").fetchone()[0]
    assert call_log.late_calls(spark, out).count() == want
