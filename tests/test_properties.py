"""Property tests: the clean job against a literal Python model on generated crawls.

The crawls are made up by Hypothesis for the test: a few tags, envelopes fetched at
a few times (so copies tie and refetches overwrite), repeated and missing ids,
null bodies, error envelopes and envelopes without items.
"""

import datetime as dt
from hypothesis import strategies as st

from qacorpus.plans import clean

TAGS = ["t1", "t2", "t3"]
BASE = dt.datetime(2026, 1, 1)

q_item = st.fixed_dictionaries({
    "question_id": st.one_of(st.none(), st.integers(1, 6)),
    "title": st.sampled_from(["a", "b", None]),
    "link": st.just("l"),
    "body": st.one_of(st.none(), st.sampled_from(["<p>x</p>", "y &amp; z", "é"])),
})
a_item = st.fixed_dictionaries({
    "answer_id": st.one_of(st.none(), st.integers(10, 20)),
    "question_id": st.one_of(st.none(), st.integers(1, 6)),
    "body": st.one_of(st.none(), st.sampled_from(["<pre>1</pre>", "two", "3"])),
})


def envelopes(item):
    return st.lists(st.fixed_dictionaries({
        "tag": st.sampled_from(TAGS),
        "minute": st.integers(0, 3),
        "kind": st.sampled_from(["ok", "ok", "ok", "ok", "error", "null_items"]),
        "items": st.lists(item, max_size=4),
    }), max_size=6)


def rows(envs, entity, first_page):
    out = []
    for i, e in enumerate(envs):
        err = e["kind"] == "error"
        out.append({"page_id": first_page + i, "tag": e["tag"], "file_path": f"input/{e['tag']}/{entity}/c/p{i}.json",
                    "fetched_at": BASE + dt.timedelta(minutes=e["minute"]), "page": i + 1, "has_more": False,
                    "quota_max": None, "quota_remaining": None, "backoff": None,
                    "error_id": 502 if err else None, "error_name": "throttle_violation" if err else None,
                    "error_message": None,
                    "items": None if e["kind"] != "ok" else [
                        {**it, **({"tags": None, "score": None, "answer_count": None, "is_answered": None,
                                   "creation_date": None, "last_activity_date": None} if entity == "questions"
                                  else {"score": None, "is_accepted": None, "creation_date": None,
                                        "last_activity_date": None})} for it in e["items"]]})
    return out


def key(v):
    return tuple((x is not None, x if x is not None else 0) for x in v)


def model(q_rows, a_rows, user):
    failed = {r["tag"] for r in q_rows + a_rows if r["error_id"] is not None or r["items"] is None}
    latest, best = {}, {}
    for r in q_rows:
        if r["error_id"] is not None or r["tag"] in failed:
            continue
        for it in r["items"] or []:
            if it["question_id"] is None:
                continue
            k = (r["tag"], it["question_id"])
            cand = (r["fetched_at"], r["page_id"], it["title"], it["link"], it["body"])
            if k not in latest or key(cand) > key(latest[k]):
                latest[k] = cand
    for r in a_rows:
        if r["error_id"] is not None or r["tag"] in failed:
            continue
        for it in r["items"] or []:
            if it["answer_id"] is None or it["question_id"] is None:
                continue
            k = (r["tag"], it["question_id"])
            cand = (it["answer_id"], r["fetched_at"], r["page_id"], it["body"])
            if k not in best or key(cand) > key(best[k]):
                best[k] = cand
    return sorted(
        (t, q, f"cleaned/{user}/{t}/qa_pair_{q}.json", latest[(t, q)][2], latest[(t, q)][4], best[(t, q)][0],
         best[(t, q)][3]) for (t, q) in latest if (t, q) in best)


def test_results_do_not_depend_on_partitioning(spark, sf0001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = sorted(clean.clean_tag_documents(spark, sf0001).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = sorted(clean.clean_tag_documents(spark, sf0001).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many
