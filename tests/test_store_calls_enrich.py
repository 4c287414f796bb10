"""Store checks, call-log reports and enrichment replay: SQL where it can state the
result, a brute-force Python model (Python json rules) where it cannot."""

import json

import pytest

from qacorpus.plans import calls, enrich, store
from tests import brute
from tests.oracle import assert_same, rows

SQL_CASES = [
    (store, "check_output_layout", store.CHECK_OUTPUT_LAYOUT_SQL),
    (store, "orphan_outputs", store.ORPHAN_OUTPUTS_SQL),
    (store, "pending_documents", store.PENDING_DOCUMENTS_SQL),
    (store, "stale_documents", store.STALE_DOCUMENTS_SQL),
    (store, "store_progress_by_prefix", store.STORE_PROGRESS_BY_PREFIX_SQL),
    (store, "store_log_key_union", store.STORE_LOG_KEY_UNION_SQL),
    (calls, "retry_attempt_histogram", calls.RETRY_ATTEMPT_HISTOGRAM_SQL),
    (calls, "call_outcomes_by_hour", calls.CALL_OUTCOMES_BY_HOUR_SQL),
    (calls, "token_usage_by_run", calls.TOKEN_USAGE_BY_RUN_SQL),
    (calls, "enrich_cost_per_document", calls.ENRICH_COST_PER_DOCUMENT_SQL),
    (calls, "retry_wait_profile", calls.RETRY_WAIT_PROFILE_SQL),
]


@pytest.mark.parametrize("mod,name,sql", SQL_CASES, ids=[c[1] for c in SQL_CASES])
def test_against_sql(spark, root, mod, name, sql):
    assert_same(getattr(mod, name)(spark, root), root, sql)


def _norm_result(r):
    r = dict(r)
    if r.get("result") is not None:
        r["result"] = json.dumps(json.loads(r["result"]) if isinstance(r["result"], str) else r["result"],
                                 sort_keys=True)
    return r


def same(df, want, columns=None):
    columns = columns or df.columns
    got = rows([_norm_result(r.asDict(recursive=True)) for r in df.collect()], columns)
    exp = rows([_norm_result(w) for w in want], columns)
    assert len(got) == len(exp)
    for g, w in zip(got, exp):
        assert g == w, f"\n spark {g}\n model {w}"


BRUTE_CASES = [
    (store, "check_required_keys"), (store, "classify_document_shapes"), (store, "check_first_document"),
    (enrich, "enriched_document_pairs"), (enrich, "enrich_pending_documents"), (enrich, "enrich_preview"),
    (enrich, "enrich_until_settled"), (calls, "run_outcome_summary"), (calls, "classify_replies"),
]


@pytest.mark.parametrize("mod,name", BRUTE_CASES, ids=[c[1] for c in BRUTE_CASES])
def test_against_brute_force(spark, root, mod, name):
    same(getattr(mod, name)(spark, root), getattr(brute, name)(root))


@pytest.mark.parametrize("run", [101, 102])
def test_enrich_earlier_runs(spark, root, run):
    same(enrich.enrich_pending_documents(spark, root, run=run), brute.enrich_pending_documents(root, run))


def test_request_batch(spark, root):
    got = enrich.enrich_request_batch(spark, root, prompt="p", model="m", temperature=0.5).collect()
    want = {w["key"]: w for w in brute.enrich_request_batch(root, "p", "m", 0.5)}
    assert {g.key for g in got} == set(want)
    for g in got:
        (sys_msg, user_msg) = g.messages
        assert (sys_msg.role, sys_msg.content, user_msg.role) == ("system", "p", "user")
        assert json.loads(user_msg.content) == want[g.key]["value"]
        assert (g.model, g.temperature) == ("m", 0.5)


def test_plan_document_upsert(spark, root):
    from pyspark.sql import functions as F
    user = store.main_user(spark, root)
    got = {r.key: r.action for r in store.plan_document_upsert(spark, root, user=user).collect()}
    from qacorpus.plans import clean
    docs = clean.clean_tag_documents(spark, root, user=user).collect()
    stored = {o["key"]: o["body"] for o in brute.load(root, "store_objects")}
    assert set(got) == {d.key for d in docs}
    for d in docs:
        new = {"question_id": d.question_id, "title": d.title, "question_body": d.question_body,
               "answer_body": d.answer_body}
        if d.key not in stored:
            want = "create"
        else:
            ok, v = brute.parse(stored[d.key])
            want = "keep" if ok and v == new else "update"
        assert got[d.key] == want, d.key
    assert F is not None


def test_apply_upsert_writes_only_creates_and_updates(spark, sf0001):
    import os
    import tempfile
    from qacorpus.plans import clean
    out = tempfile.mkdtemp(prefix="upsert-")
    user = store.main_user(spark, sf0001)
    plan = {r.key: r.action for r in store.plan_document_upsert(spark, sf0001, user=user).collect()}
    docs = clean.clean_tag_documents(spark, sf0001, user=user).collect()
    # Seed the folder with the stored bodies of kept documents, marked so a rewrite would show.
    kept = [k for k, a in plan.items() if a == "keep"]
    for k in kept:
        os.makedirs(os.path.dirname(f"{out}/{k}"), exist_ok=True)
        open(f"{out}/{k}", "w").write("untouched")
    summary = store.apply_document_upsert(spark, sf0001, out, user=user)
    assert summary["files"] == sum(1 for a in plan.values() if a != "keep")
    for d in docs:
        text = open(f"{out}/{d.key}").read()
        assert (text == "untouched") == (plan[d.key] == "keep")
