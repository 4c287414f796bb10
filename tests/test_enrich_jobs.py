"""Enrichment jobs that write files: replay of recorded runs and the live client path."""

import json
import os
import sys
import tempfile

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from qacorpus.plans import enrich, enrich_live
from qacorpus.plans.store import pending_sources
from qacorpus.sources import tables
from tests import brute


# Ship this module's fake client to the Python workers by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _files(root):
    return {os.path.relpath(os.path.join(d, f), root): open(os.path.join(d, f), encoding="utf-8").read()
            for d, _, fs in os.walk(root) for f in fs}


def test_replay_writes_ok_results_indent_2(spark, root):
    out = tempfile.mkdtemp(prefix="replay-")
    enrich.run_enrichment_replay(spark, root, out)
    want = {r["output_key"]: r["result"] for r in brute.enrich_pending_documents(root) if r["status"] == "ok"}
    files = _files(out)
    assert set(files) == set(want)
    for k, text in files.items():
        assert json.loads(text) == want[k]
        assert text == json.dumps(want[k], indent=2)


def test_until_settled_writes_each_settled_key_once(spark, root):
    out = tempfile.mkdtemp(prefix="settle-")
    enrich.run_until_settled(spark, root, out)
    settled = [r for r in brute.enrich_until_settled(root) if r["status"] == "ok"]
    assert set(_files(out)) == {brute.out_key(r["key"]) for r in settled}


class FakeClient:
    """Made-up model for the test: echoes the document with a marker; one key is rate limited twice."""

    def __init__(self):
        self.seen = {}

    def complete(self, messages, model, temperature):
        assert [m["role"] for m in messages] == ["system", "user"] and model == "m"
        doc = json.loads(messages[1]["content"])
        n = self.seen[messages[1]["content"]] = self.seen.get(messages[1]["content"], 0) + 1
        if isinstance(doc, dict) and doc.get("flaky") and n < 3:
            raise enrich_live.RetryableError("rate_limit")
        if isinstance(doc, dict) and doc.get("broken"):
            raise RuntimeError("model refused")
        if isinstance(doc, dict) and doc.get("empty"):
            return "```json\n{}\n```"
        return "```json\n" + json.dumps({"answer": "better", "source": doc}) + "\n```"


@pytest.fixture
def small_store(spark):
    # Made-up store rows for the test, including odd ones: a bad body, a null body,
    # an output that already exists, a non-source key and an upper-case suffix.
    rows = [
        ("t/a.json", '{"q": 1}'),
        ("t/b.json", '{"q": 2, "flaky": true}'),
        ("t/c.json", '{"q": 3, "broken": true}'),
        ("t/d.json", '{"q": 4, "empty": true}'),
        ("t/e.json", "{not json"),
        ("t/f.json", None),
        ("t/g.json", '{"q": 7}'),
        ("t/g_better_response.json", '{"done": true}'),
        ("t/notes.txt", "x"),
        ("t/h.JSON", '{"q": 8}'),
    ]
    return spark.createDataFrame(rows, "key string, body string")


def test_live_enrichment_outcomes_and_files(spark, small_store):
    out = tempfile.mkdtemp(prefix="live-")
    retry = enrich_live.RetryPolicy(sleep=lambda s: None)
    res = {r.key: r for r in enrich_live.enrich_store(spark, small_store, out, FakeClient, prompt="p", model="m",
                                                      retry=retry, concurrency=2).collect()}
    assert set(res) == {"t/a.json", "t/b.json", "t/c.json", "t/d.json", "t/e.json", "t/f.json"}
    assert (res["t/a.json"].status, res["t/a.json"].attempts) == ("ok", 1)
    assert (res["t/b.json"].status, res["t/b.json"].attempts) == ("ok", 3)
    assert (res["t/c.json"].status, res["t/c.json"].error) == ("failed", "client_error")
    assert res["t/d.json"].status == "skipped"
    assert res["t/e.json"].error == res["t/f.json"].error == "bad_source"
    files = _files(out)
    assert set(files) == {"t/a_better_response.json", "t/b_better_response.json"}
    assert json.loads(files["t/a_better_response.json"]) == {"answer": "better", "source": {"q": 1}}
    # A rerun finds the finished outputs and does not call for them again.
    again = {r.key: r for r in enrich_live.enrich_with_client(
        pending_sources(small_store), out, FakeClient, prompt="p", model="m", retry=retry).collect()}
    assert again["t/a.json"].attempts == 0 and again["t/a.json"].status == "ok"


def test_retry_gives_up_after_six_attempts():
    class AlwaysLimited:
        calls = 0

        def complete(self, messages, model, temperature):
            AlwaysLimited.calls += 1
            raise enrich_live.RetryableError("rate_limit")
    waits = []
    reply, attempts, error = enrich_live.call_with_retry(AlwaysLimited(), [], "m", 0.7,
                                                         enrich_live.RetryPolicy(sleep=waits.append))
    assert (reply, attempts, error, AlwaysLimited.calls) == (None, 6, "rate_limit", 6)
    assert len(waits) == 5 and all(1 <= w <= 60 for w in waits)


def test_request_messages_hold_the_whole_document(spark, sf0001):
    got = enrich.enrich_request_batch(spark, sf0001).select("key", F.col("messages")[1]["content"].alias("c"))
    bodies = {r.key: r.body for r in tables.store_objects(spark, sf0001).collect()}
    for r in got.collect():
        assert json.loads(r.c) == json.loads(bodies[r.key])


def test_nothing_pending_opens_no_client(spark):
    # Made-up store where every source already has its output.
    store = spark.createDataFrame([("t/a.json", "{}"), ("t/a_better_response.json", "{}")], "key string, body string")

    def refuse():
        raise AssertionError("no client may be built when nothing is pending")
    out = tempfile.mkdtemp(prefix="idle-")
    assert enrich_live.enrich_store(spark, store, out, refuse).count() == 0


def test_unreadable_documents_stop_no_other(spark):
    # Made-up files: a good document, bad UTF-8, half an emoji, a broken output of an earlier run.
    root = tempfile.mkdtemp(prefix="folder-")
    files = {"a.json": b'{"q": 1}', "b.json": b'{"q": "\xff"}', "c.json": b'{"q": "\\ud83d"}', "d.json": b'{"q": 4}',
             "d_out.json": b"{broken"}
    for name, data in files.items():
        with open(os.path.join(root, name), "wb") as f:
            f.write(data)
    run = lambda docs: {r.key: (r.status, r.error) for r in docs.collect()}
    retry = enrich_live.RetryPolicy(sleep=lambda s: None)
    assert run(enrich_live.enrich_folder(spark, root, FakeClient, "_out", model="m", retry=retry)) == {
        "a.json": ("ok", None), "b.json": ("failed", "bad_source"), "c.json": ("ok", None)}
    asked = spark.createDataFrame([("gone.json", "gone_out.json"), ("d.json", "d_out.json")], "key string, output_key string")
    assert run(enrich_live.enrich_with_client(asked, root, FakeClient, model="m", retry=retry, body_root=root)) == {
        "gone.json": ("failed", "bad_source"), "d.json": ("failed", "bad_output")}
