"""Refreshing a store, the corpus table, copies across users and streamed outputs against plain models of the tables."""

import json
import math
import os
import re
import shutil
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from qacorpus.plans import bundles, clean, corpus_table, refresh
from qacorpus.plans.enrich_live import RetryPolicy
from qacorpus.streaming import enriched_outputs
from tests import brute


def value(text):
    """A JSON text's value in a form that compares: NaN equals itself, true isn't 1."""
    return None if text is None else json.dumps(json.loads(text), sort_keys=True)


def newest_ok(root, first):
    """Per key its usable calls' (run, attempt, call, result): of the first run that ends ok, or the newest of all."""
    best = {}
    if first:
        for (run, key), (_, outcome, reply, *_) in brute.deciding(brute.unique_calls(root)).items():
            status, _, result = brute.call_status(outcome, reply)
            if status == "ok" and (key not in best or run < best[key][0]):
                best[key] = (run, None, None, result)
        return best
    for c in brute.unique_calls(root):
        status, _, result = brute.call_status(c["outcome"], c["reply"])
        rank = (c["run_id"], c["attempt"], c["call_id"], result)
        if status == "ok" and (c["key"] not in best or rank[:3] > best[c["key"]][:3]):
            best[c["key"]] = rank
    return best


def test_refreshed_corpus_follows_the_rules(spark, root):
    users = sorted({o["key"].split("/")[1] for o in brute.load(root, "store_objects") if o["key"].startswith("cleaned/")})
    store = {o["key"]: o["body"] for o in brute.load(root, "store_objects")}
    replies, origins = newest_ok(root, first=True), set()
    for user in users[:2]:
        out = tempfile.mkdtemp(prefix="refresh-")
        got = {r.key: r for r in refresh.refresh_enriched_corpus(spark, root, user=user, store_root=out).collect()}
        docs = {r.key: r for r in clean.clean_tag_documents(spark, root, user=user).collect()}
        assert set(got) == set(docs)
        for key, doc in docs.items():
            output = brute.out_key(key)
            source = {f: doc[f] for f in clean.KEYED_FIELDS}
            if output in store:
                want = ("existing", None, store[output])
            elif key in replies:
                want = ("new", replies[key][0], json.dumps(replies[key][3]))
                with open(f"{out}/{output}") as f:
                    assert f.read() == json.dumps(replies[key][3], indent=2)
            else:
                want = ("source", None, json.dumps(source))
            origins.add(want[0])
            r = got[key]
            assert (r.tag, r.question_id, r.origin, r.run_id) == (doc.tag, doc.question_id, *want[:2])
            assert r.content == want[2] or value(r.content) == value(want[2])
            with open(f"{out}/{key}") as f:
                assert f.read() == json.dumps(source, indent=4)
            assert os.path.exists(f"{out}/{output}") == (want[0] == "new")
    assert "source" in origins


def made_up_client():
    class Client:
        """Every third document fails, the others get a field."""

        def complete(self, messages, model, temperature):
            document = json.loads(messages[-1]["content"])
            if document["question_id"] % 3 == 0:
                raise ValueError("refused")
            return json.dumps({**document, "prompt": messages[0]["content"], "model": model})
    return Client


def test_a_live_refresh_takes_up_where_the_last_one_ended(spark, sf0001):
    out = tempfile.mkdtemp(prefix="refresh-")
    live = refresh.LiveReplies(made_up_client(), "be brief", "m1", retry=RetryPolicy(sleep=lambda s: None))
    first = {r.key: r for r in refresh.refresh_store(spark, sf0001, out, live).collect()}
    assert {r.origin for r in first.values()} == {"new", "source"}
    assert all((r.origin == "source") == (r.question_id % 3 == 0) for r in first.values())
    changed = next(r.key for r in first.values() if r.origin == "new")
    with open(f"{out}/{changed}", "w") as f:
        f.write('{"old": true}')
    again = {r.key: r for r in refresh.refresh_store(
        spark, sf0001, out, refresh.LiveReplies(made_up_client(), "be long", "m2", retry=RetryPolicy(sleep=lambda s: None))).collect()}
    for key, r in first.items():
        assert again[key].origin == ("existing" if r.origin == "new" else "source")
        assert value(again[key].content) == value(r.content)
    with open(f"{out}/{changed}") as f:
        assert "old" not in json.load(f)
    left = refresh.run_enrichment(spark, out, live)
    assert {(r.key, r.status, r.error) for r in left.collect()} == {
        (k, "failed", "client_error") for k, r in first.items() if r.origin == "source"}


def corpus_row(key, store):
    def read(k):
        ok, v = brute.parse(store.get(k))
        return v if ok and isinstance(v, dict) else None
    source, output = read(key), read(brute.out_key(key))
    if source is None:
        return None

    def pick(kind, *names):
        for d in (output, source):
            for n in names:
                if d is not None and n in d:
                    v = d[n]
                    if type(v) is not kind or (kind is int and abs(v) >= 2**63):
                        return None
                    # No column can hold half a character; it stays as the escape it is in the file.
                    return re.sub("[\ud800-\udfff]", lambda m: f"\\u{ord(m[0]):04x}", v) if kind is str else v
        return None
    parts = key.split("/")
    at = {"cleaned": 2, "local": 3}.get(parts[0], 99)
    row = (key, parts[at] if len(parts) > at + 1 else None, output is not None, pick(int, "question_id"), pick(str, "title"),
           pick(str, "question_body", "question"), pick(str, "link"), pick(int, "answer_id"), pick(str, "answer_body", "answer"))
    return None if row[5] is None and row[8] is None else row


def test_corpus_table_holds_every_shape(spark, root):
    out = tempfile.mkdtemp(prefix="corpus-")
    got = {r.key: tuple(r) for r in corpus_table.store_corpus_table(spark, root, table_root=f"{out}/t").collect()}
    store = {o["key"]: o["body"] for o in brute.load(root, "store_objects")}
    want = {k: corpus_row(k, store) for k in store if brute.is_source(k)}
    assert got == {k: r for k, r in want.items() if r is not None}
    left = spark.read.parquet(f"{out}/t/quarantine").collect()
    assert sorted(r.key for r in left) == sorted(k for k, r in want.items() if r is None) and all(r.reason for r in left)


def test_corpus_table_prefers_the_output_and_checks_types(spark):
    # Made-up documents: present but null fields, ids of the wrong type or size, repeated fields, odd keys.
    bodies = {
        "cleaned/u/c++/a.json": '{"question_id": 1, "question_body": "old", "question": "x", "title": "t", "answer": "kept"}',
        "cleaned/u/c++/a_better_response.json": '{"question": "new", "title": null, "question_id": 2.0}',
        "cleaned/u/b.json": '{"question_id": 9223372036854775807, "answer_id": 9223372036854775808, "answer_body": "a", "answer_body": "b"}',
        "local/u/e/t/c.json": '{"question_id": true, "question": "q", "answer": 5}',
        "cleaned/u//d.json": '{"answer": "d"}', "x/e.json": '{"title": "no text"}', "x/f.json": "[1]", "x/g.json": None, "x/h.json": "{"}
    rows = corpus_table.corpus_rows(spark.createDataFrame(list(bodies.items()), "key string, body string")).collect()
    got = {r.key: tuple(r)[1:] for r in rows}
    assert got == {
        "cleaned/u/c++/a.json": ("c++", True, None, None, "new", None, None, "kept", None),
        "cleaned/u/b.json": (None, False, 2**63 - 1, None, None, None, None, "b", None),
        "local/u/e/t/c.json": ("t", False, None, None, "q", None, None, None, None),
        "cleaned/u//d.json": ("", False, None, None, None, None, None, "d", None),
        "x/e.json": (None, False, None, "no text", None, None, None, None, "no question or answer"),
        "x/f.json": (None,) * 8 + ("not an object",), "x/g.json": (None,) * 8 + ("unreadable",), "x/h.json": (None,) * 8 + ("not JSON",)}


def equal(a, b):
    if isinstance(a, dict) and isinstance(b, dict):
        return set(a) == set(b) and all(equal(a[k], b[k]) for k in a)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(equal(x, y) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool) and not isinstance(b, bool):
        return a == b or (math.isnan(a) and math.isnan(b))
    return type(a) is type(b) and a == b


def test_copies_across_users_match_pairwise_comparison(spark, root):
    docs = []
    for o in brute.load(root, "team_objects"):
        parts, (ok, v) = o["key"].split("/"), brute.parse(o["body"])
        if ok and parts[0] == "cleaned" and len(parts) >= 4 and brute.is_source(o["key"]):
            docs.append((o["key"], parts[1], parts[2], v))
    want = set()
    for key, user, tag, v in docs:
        group = [(k, u) for k, u, t, w in docs if t == tag and equal(v, w)]
        if len({u for _, u in group}) > 1:
            want.add((key, user, tag, min(k for k, _ in group), len({u for _, u in group}), len(group)))
    got = [tuple(r) for r in corpus_table.duplicate_documents_across_users(spark, root).collect()]
    assert set(got) == want and len(got) == len(want)


def test_team_corpus_holds_each_question_once(spark, root):
    store = {o["key"]: o for o in brute.load(root, "team_objects")}
    bodies = {k: o["body"] for k, o in store.items()}
    rows = [r for k in store if brute.is_source(k) and (r := corpus_row(k, bodies)) is not None]
    group = {r[0]: {r[0]} for r in rows}
    for a in rows:
        for b in rows:
            if a[1] == b[1] and ((a[3] is not None and a[3] == b[3]) or (a[5] and a[5] == b[5])) and group[a[0]] is not group[b[0]]:
                joined = group[a[0]] | group[b[0]]
                group.update(dict.fromkeys(joined, joined))
    by_key, want = {r[0]: r for r in rows}, set()
    for members in {id(g): g for g in group.values()}.values():
        last = max(store[k]["last_modified"] for k in members)
        newest = min(k for k in members if store[k]["last_modified"] == last)
        want.add((*by_key[newest], len(members), len({k.split("/")[1] for k in members})))
    got = [tuple(r) for r in corpus_table.merge_team_corpus(spark, root).collect()]
    assert set(got) == want and len(got) == len(want) and max(r[-1] for r in got) > 1


def python_steps_of_saved_tables(monkeypatch):
    """Collects the number of Python steps in the plan of every table that ``corpus_table`` saves."""
    counts, save = [], corpus_table.saved

    def saved(df, name):
        plan = df._jdf.queryExecution().executedPlan().toString()
        counts.append(len(re.findall(r"MapInArrow|ArrowEvalPython", plan)))
        return save(df, name)
    monkeypatch.setattr(corpus_table, "saved", saved)
    return counts


def test_team_documents_are_parsed_once(spark, sf0001, monkeypatch):
    counts = python_steps_of_saved_tables(monkeypatch)
    corpus_table.merge_team_corpus(spark, sf0001)
    assert counts == [1]


def test_documents_are_digested_once(spark, sf0001, monkeypatch):
    counts = python_steps_of_saved_tables(monkeypatch)
    corpus_table.duplicate_documents_across_users(spark, sf0001)
    assert counts == [1]


def test_bundles_hold_every_document(spark, root):
    out = tempfile.mkdtemp(prefix="bundles-")
    docs = {o["key"].encode(): o["body"].encode() for o in brute.load(root, "store_objects")
            if o["key"].endswith(".json") and o["body"] is not None}
    position, first, want = 0, {}, {}
    for key in sorted(docs):
        bundle = position // 5000
        want[key.decode()] = (bundle, position - first.setdefault(bundle, position), len(docs[key]))
        position += len(docs[key])
    got = bundles.compact_document_store(spark, root, 5000, f"{out}/b").collect()
    assert {r.key: tuple(r)[1:] for r in got} == want and len(got) == len(want) > 1
    for r in got:
        with open(f"{out}/b/bundles/bundle-{r.bundle:012d}", "rb") as f:
            assert f.read()[r.start: r.start + r.n_bytes] == docs[r.key.encode()]


def test_streamed_outputs_hold_the_newest_usable_reply(spark, root):
    out = tempfile.mkdtemp(prefix="stream-")
    got = {r.key: r for r in enriched_outputs.stream_enriched_outputs(spark, root, f"{out}/store", out).collect()}
    sources = {o["key"] for o in brute.load(root, "store_objects") if brute.is_source(o["key"])}
    want = {k: r for k, r in newest_ok(root, first=False).items() if k in sources}
    assert {k: (r.output_key, r.run_id, r.call_id, value(r.result)) for k, r in got.items()} == {
        k: (brute.out_key(k), run, call, value(json.dumps(v))) for k, (run, _, call, v) in want.items()}
    for k, (*_, v) in want.items():
        with open(f"{out}/store/{brute.out_key(k)}") as f:
            assert f.read() == json.dumps(v, indent=2)


def test_a_restarted_stream_brings_back_no_older_reply(spark, sf0001):
    # Made-up calls, in the order in which they are logged: an old run's call comes last.
    calls = [[(1, 102, 1, "new"), (2, 101, 1, "older")], [(3, 102, 2, None), (4, 101, 3, "late")], [(5, 103, 1, "newest"), (1, 102, 1, "new")],
             [(6, 102, 9, "late again")]]
    root, out = tempfile.mkdtemp(prefix="log-"), tempfile.mkdtemp(prefix="stream-")
    os.mkdir(f"{root}/model_replies.parquet")
    shutil.copy(f"{sf0001}/store_objects.parquet", root)
    key = min(o["key"] for o in brute.load(root, "store_objects") if brute.is_source(o["key"]))
    schema = pq.read_schema(f"{sf0001}/model_replies.parquet")
    seen = []
    for n, batch in enumerate(calls):
        rows = [dict.fromkeys(schema.names) | {"call_id": c, "run_id": run, "attempt": a, "key": key, "outcome": "ok",
                                               "reply": r and json.dumps({"v": r})} for c, run, a, r in batch]
        pq.write_table(pa.Table.from_pylist(rows, schema), f"{root}/model_replies.parquet/{n}.parquet")
        (row,) = enriched_outputs.stream_enriched_outputs(spark, root, f"{out}/store", out).collect()
        with open(f"{out}/store/{row.output_key}") as f:
            seen.append((json.load(f)["v"], json.loads(row.result)["v"], row.call_id))
    assert seen == [("new", "new", 1), ("new", "new", 1), ("newest", "newest", 5), ("newest", "newest", 5)]


def test_a_partitioned_table_has_files_by_size_not_by_task(spark, sf0001):
    out = tempfile.mkdtemp(prefix="tags-")
    clean.write_tag_partitions(clean.clean_tag_documents(spark, sf0001).drop("key").repartition(20, F.rand(1)), f"{out}/t")
    files = [len([f for f in os.listdir(f"{out}/t/{d}") if f.endswith(".parquet")]) for d in os.listdir(f"{out}/t") if "=" in d]
    assert set(files) == {1}
