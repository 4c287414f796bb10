"""Live enrichment when documents are odd or tasks run twice. Documents and replies are made up."""

import json
import os
import tempfile
import time

from qacorpus.plans.enrich_live import _Claims, _Store, enrich_folder, enrich_with_client
from qacorpus.plans.enrich import enriched_document_pairs


def client_that_notes_calls(folder):
    class Client:
        def complete(self, messages, model, temperature):
            time.sleep(0.3)
            with open(tempfile.mkstemp(dir=folder)[1], "w") as f:
                f.write(messages[-1]["content"])
            return json.dumps({"answer": json.loads(messages[-1]["content"])})
    return Client


def test_two_tasks_with_the_same_document_make_one_call(spark):
    store, calls = tempfile.mkdtemp(prefix="store-"), tempfile.mkdtemp(prefix="calls-")
    rows = [("a.json", "a_better_response.json", '{"a": 1}')] * 4
    got = enrich_with_client(spark.createDataFrame(rows, "key string, output_key string, body string"), store,
                             client_that_notes_calls(calls), concurrency=4).collect()
    assert {(r.status, r.attempts, r.result) for r in got} == {("ok", 1, '{"answer":{"a":1}}')} and len(got) == 4
    assert len(os.listdir(calls)) == 1


def test_a_lost_claim_is_taken_over_once():
    root = tempfile.mkdtemp(prefix="claims-")
    assert _Claims(f"file:{root}", 60)._claim("x") and not _Claims(f"file:{root}", 60)._claim("x")
    time.sleep(0.3)
    assert _Claims(f"file:{root}", 0.2)._claim("x") and not _Claims(f"file:{root}", 0.2)._claim("x")
    assert not _Store(f"file:{root}").write("x/claim-0", "", replace=False)
