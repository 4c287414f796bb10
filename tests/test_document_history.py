"""The history of documents and the paragraphs that enrichment added, against plain models of the tables."""

import tempfile
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from qacorpus.plans.document_history import add_to_history, document_history, read_history
from qacorpus.plans.injected_paragraphs import find_injected_paragraphs, new_paragraphs
from qacorpus.sources import tables
from qacorpus.streaming.crawl_stream import stream_clean_documents
from tests import brute


def copies(root, table):
    for page in brute.load(root, table):
        if page["error_id"] is None:
            for item in page["items"] or []:
                yield page["tag"], page["fetched_at"], page["page_id"], item


def expected_history(root):
    """Build each document anew at every fetch time."""
    questions, answers = defaultdict(list), defaultdict(list)
    for tag, at, page, i in copies(root, "question_pages"):
        questions[tag, i["question_id"]].append((at, page, i["title"], i["body"]))
    for tag, at, page, i in copies(root, "answer_pages"):
        if i["answer_id"] is not None:
            answers[tag, i["question_id"]].append((i["answer_id"], at, page, i["body"]))
    rows = {}
    for key in questions.keys() & answers.keys():
        if key[1] is None:
            continue
        last, n = None, 0
        for t in sorted({q[0] for q in questions[key]} | {a[1] for a in answers[key]}):
            q = [x for x in questions[key] if x[0] <= t]
            a = [x for x in answers[key] if x[1] <= t]
            if q and a:
                q = max(q, key=lambda x: (x[0], x[1], x[2] or "", x[3] or ""))
                a = max(a, key=lambda x: (*x[:3], x[3] or ""))
                now = (q[2], q[3], a[0], a[3])
                if now != last:
                    last, n = now, n + 1
                    rows[*key, n] = (*now, t)
    return rows


def as_dict(history):
    return {(r.tag, r.question_id, r.version): (r.title, r.question_body, r.answer_id, r.answer_body, r.valid_from)
            for r in history}


def test_history_holds_every_version(spark, root):
    rows = document_history(spark, root).withColumns(
        {c: F.to_timestamp_ntz(F.col(c).cast("string")) for c in ("valid_from", "valid_to")}).collect()
    got, want = as_dict(rows), {k: (*v[:4], v[4].replace(tzinfo=None)) for k, v in expected_history(root).items()}
    assert got == want and len(rows) == len(want)
    for r in rows:
        following = got.get((r.tag, r.question_id, r.version + 1))
        assert r.valid_to == (following and following[4])


def test_late_and_repeated_envelopes_correct_the_history(spark, sf0001):
    out = tempfile.mkdtemp(prefix="history-")
    questions, answers = tables.question_pages(spark, sf0001), tables.answer_pages(spark, sf0001)
    for batch in (2, 0, 1, 1):
        part = F.pmod(F.xxhash64("page_id"), F.lit(3)) == batch
        add_to_history(questions.where(part), answers.where(part), out)
    got = sorted(read_history(spark, out).collect(), key=str)
    assert got == sorted(document_history(spark, sf0001).collect(), key=str)
    last = {(r.tag, r.question_id): (r.title, r.question_body, r.answer_id, r.answer_body) for r in got if r.valid_to is None}
    assert last == {(r.tag, r.question_id): (r.title, r.question_body, r.answer_id, r.answer_body)
                    for r in stream_clean_documents(spark, sf0001).collect()}


@pytest.mark.parametrize(("source", "output", "added"), [
    ('{"a": "x"}', '{"a": "x\\n\\ny", "b": ["z", {"c": "x"}]}', ["y", "z"]),
    ('{"a": "<p>x</p>"}', '{"a": "<p>x</p> out <p></p><p>one<p>two\\nthree</p><p>open"}', ["one<p>two\nthree"]),
    ('{"a": 1}', '{"a": "old", "a": "new", "<p>k</p>": null}', ["new"]),
    ('{', '{"a": "x"}', []), (None, '"x"', []), ('""', '"\\ud83d"', ["\\ud83d"]),
])
def test_new_paragraphs(source, output, added):
    assert new_paragraphs(source, output) == added


def test_injected_paragraphs_and_their_outputs(spark, root):
    store = {o["key"]: o for o in brute.load(root, "store_objects")}
    having = defaultdict(set)
    for key, o in store.items():
        if brute.is_source(key) and (output := store.get(brute.out_key(key))):
            for p in new_paragraphs(o["body"], output["body"]):
                having[p].add(output["key"])
    want = {p: keys for p, keys in having.items() if len(keys) > 1}
    out = tempfile.mkdtemp(prefix="paragraphs-")
    got = find_injected_paragraphs(spark, root, out_root=out).collect()
    assert {r.paragraph: r.n_documents for r in got} == {p: len(keys) for p, keys in want.items()}
    assert all(r.first_written <= r.last_written for r in got)
    affected = {(r.paragraph, r.output_key) for r in spark.read.parquet(f"{out}/affected_outputs").collect()}
    assert affected == {(p, k) for p, keys in want.items() for k in keys}
