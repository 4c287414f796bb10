"""Brute-force, single-process models of the JSON-dependent store and enrichment queries.

They read the Parquet tables with pyarrow and follow the rules literally with
Python's ``json`` module, as an independent check of the Spark jobs.
"""

from __future__ import annotations

import json
import re

import pyarrow.parquet as pq

SUFFIX = "_better_response"
REQUIRED = ["question_id", "question", "title", "link", "answer_id", "answer"]


def load(root, name):
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


def parse(text):
    if text is None:
        return False, None
    try:
        return True, json.loads(text)
    except ValueError:
        return False, None


def is_source(k):
    return k.endswith(".json") and f"{SUFFIX}.json" not in k


def out_key(k):
    return k.replace(".json", f"{SUFFIX}.json")


def call_status(outcome, reply):
    if outcome != "ok":
        return "failed", outcome, None
    if reply is None:
        return "failed", "no_content", None
    ok, v = parse(reply.replace("```json", "").replace("```", "").strip())
    if not ok:
        return "failed", "bad_json", None
    if not v:
        return "skipped", None, None
    return "ok", None, v


def unique_calls(root):
    seen = {}
    for r in load(root, "model_replies"):
        seen[r["call_id"]] = r
    return list(seen.values())


def deciding(calls):
    """(run, key) -> (attempts, outcome, reply, n_calls)."""
    out = {}
    for c in calls:
        k = (c["run_id"], c["key"])
        cur = out.get(k)
        n = (cur[3] if cur else 0) + 1
        if cur is None or (c["attempt"], c["call_id"]) > (cur[0], cur[4]):
            out[k] = (c["attempt"], c["outcome"], c["reply"], n, c["call_id"])
        else:
            out[k] = (*cur[:3], n, cur[4])
    return out


def check_required_keys(root):
    rows = []
    for o in load(root, "store_objects"):
        if not o["key"].endswith(".json"):
            continue
        ok, v = parse(o["body"])
        is_obj = ok and isinstance(v, dict)
        missing = [k for k in REQUIRED if not is_obj or k not in v]
        rows.append({"key": o["key"], "is_object": is_obj, "missing": missing, "ok": not missing})
    return rows


def classify_document_shapes(root):
    rows = []
    for o in load(root, "store_objects"):
        k = o["key"]
        if not k.endswith(".json"):
            continue
        ok, v = parse(o["body"])
        if o["body"] is None:
            s = "unreadable"
        elif not ok:
            s = "invalid"
        elif not isinstance(v, dict):
            s = "not_object"
        elif f"{SUFFIX}.json" in k:
            s = "enriched"
        elif set(v) == {"question_id", "title", "question_body", "answer_body"}:
            s = "keyed"
        elif set(v) == {"title", "question_body", "answer_body"}:
            s = "text"
        elif set(REQUIRED) <= set(v):
            s = "contract"
        else:
            s = "other"
        rows.append({"key": k, "shape": s})
    return rows


def check_first_document(root):
    tags = [t["tag"] for t in load(root, "topic_tags") if t["in_all"]]
    store = load(root, "store_objects")
    users = {o["key"].split("/")[1] for o in store if o["key"].startswith("cleaned/")}
    bodies = {o["key"]: o["body"] for o in store}
    rows = []
    for u in users:
        for t in tags:
            p = f"cleaned/{u}/{t}"
            js = sorted(k for k in bodies if k.startswith(p + "/") and k.endswith(".json"))
            if not js:
                rows.append({"prefix": p, "first_key": None, "missing": [], "ok": True})
                continue
            ok, v = parse(bodies[js[0]])
            is_obj = ok and isinstance(v, dict)
            missing = [k for k in REQUIRED if not is_obj or k not in v]
            rows.append({"prefix": p, "first_key": js[0], "missing": missing, "ok": not missing})
    return rows


def enriched_document_pairs(root):
    store = {o["key"]: o["body"] for o in load(root, "store_objects")}
    rows = []
    for k, b in store.items():
        if not is_source(k) or out_key(k) not in store:
            continue
        ob = store[out_key(k)]
        ok1, v1 = parse(b)
        ok2, v2 = parse(ob)
        if not (ok1 and ok2):
            continue
        if isinstance(v1, dict) and isinstance(v2, dict):
            ch = sorted(x for x in set(v1) | set(v2) if x not in v1 or x not in v2 or v1[x] != v2[x])
        else:
            ch = [] if v1 == v2 else ["*"]
        rows.append({"key": k, "output_key": out_key(k), "changed_fields": ch, "source_json": b, "output_json": ob})
    return rows


def _outcomes(root, keys, run):
    store = {o["key"]: o["body"] for o in load(root, "store_objects")}
    dec = deciding(unique_calls(root))
    rows = []
    for k in keys:
        ok, _ = parse(store[k])
        if not ok:
            rows.append({"key": k, "output_key": out_key(k), "status": "failed", "attempts": 0,
                         "error": "bad_source", "result": None})
            continue
        d = dec.get((run, k))
        if d is None:
            rows.append({"key": k, "output_key": out_key(k), "status": "failed", "attempts": 0,
                         "error": "no_reply", "result": None})
            continue
        st, err, val = call_status(d[1], d[2])
        rows.append({"key": k, "output_key": out_key(k), "status": st, "attempts": d[0], "error": err,
                     "result": None if st != "ok" else val})
    return rows


def pending_keys(root):
    keys = {o["key"] for o in load(root, "store_objects")}
    return [k for k in keys if is_source(k) and out_key(k) not in keys]


def latest_run(root):
    return max(r["run_id"] for r in load(root, "model_replies"))


def enrich_pending_documents(root, run=None):
    return _outcomes(root, pending_keys(root), run if run is not None else latest_run(root))


def enrich_preview(root, run=None):
    keys = [o["key"] for o in load(root, "store_objects") if is_source(o["key"])]
    return _outcomes(root, keys, run if run is not None else latest_run(root))


def enrich_until_settled(root):
    runs = sorted({r["run_id"] for r in load(root, "model_replies")})
    dec = deciding(unique_calls(root))
    store = {o["key"]: o["body"] for o in load(root, "store_objects")}
    rows = []
    for k in pending_keys(root):
        good, _ = parse(store[k])
        status, error, ok_run, called, attempts = None, None, None, 0, 0
        first = None
        for r in runs:
            d = dec.get((r, k))
            if not good:
                st, err, att = "failed", "bad_source", 0
            elif d is None:
                st, err, att = "failed", "no_reply", 0
            else:
                st, err, _ = call_status(d[1], d[2])
                att = d[0]
            if first is None:
                first = (st, err)
            if d is not None:
                called += 1
                attempts += att
                status, error = st, err
            if st == "ok":
                ok_run = r
                break
        if status is None:
            status, error = first if first else ("failed", "no_reply")
        rows.append({"key": k, "status": status, "error": error, "ok_run": ok_run, "runs_called": called,
                     "total_attempts": attempts})
    return rows


def run_outcome_summary(root):
    agg = {}
    for (run, _k), d in deciding(unique_calls(root)).items():
        st, _, _ = call_status(d[1], d[2])
        n, c = agg.get((run, st), (0, 0))
        agg[(run, st)] = (n + 1, c + d[3])
    return [{"run_id": r, "status": s, "n_keys": n, "calls": c} for (r, s), (n, c) in agg.items()]


def classify_replies(root):
    rows = []
    for c in unique_calls(root):
        if c["outcome"] != "ok":
            continue
        st, err, _ = call_status("ok", c["reply"])
        cls = {"ok": "ok", "skipped": "falsy"}.get(st, err)
        rows.append({"call_id": c["call_id"], "run_id": c["run_id"], "key": c["key"], "result_class": cls,
                     "fenced": c["reply"] is not None and "```" in c["reply"]})
    return rows


def enrich_request_batch(root, prompt, model, temperature):
    store = {o["key"]: o["body"] for o in load(root, "store_objects")}
    rows = []
    for k in pending_keys(root):
        ok, v = parse(store[k])
        if ok:
            rows.append({"key": k, "value": v, "prompt": prompt, "model": model, "temperature": temperature})
    return rows


QA_PAIR = re.compile(r"^cleaned/([^/]+)/([^/]+)/qa_pair_([0-9]+)\.json$")
