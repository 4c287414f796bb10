"""Documents found for unanswered questions, against a plain ranking of all documents."""

import math
import unicodedata
from collections import Counter, defaultdict

import pyarrow as pa
from pyspark.sql import functions as F

from qacorpus.plans.clean import clean_tag_documents
from qacorpus.plans.context_documents import match_documents, retrieve_context_documents, word_postings, words
from qacorpus.plans.crawl import unanswered_questions


def split(*texts):
    text = " ".join(t for t in texts if t is not None)
    return "".join(c if unicodedata.category(c)[0] in "LMN" else " " for c in text).lower().split()


def ranking(title, documents, k):
    """BM25 of every document (id: words), as the formula is written."""
    mean = sum(map(len, documents.values())) / len(documents)
    counts = {d: Counter(w) for d, w in documents.items()}
    scores = defaultdict(float)
    for word in sorted(set(split(title))):
        n = sum(word in c for c in counts.values())
        for d, c in counts.items():
            if c[word]:
                rarity = math.log(1 + (len(documents) - n + 0.5) / (n + 0.5))
                scores[d] += rarity * 2.2 * c[word] / (c[word] + 0.3 + 0.9 * len(documents[d]) / mean)
    return sorted(((-s, d) for d, s in scores.items()))[:k]


def test_context_of_unanswered_questions(spark, root):
    documents = defaultdict(dict)
    for r in clean_tag_documents(spark, root).collect():
        documents[r.tag][r.question_id] = split(r.title, r.question_body, r.answer_body)
    want = {}
    for q in unanswered_questions(spark, root).collect():
        if q.tag in documents:
            for rank, (score, _) in enumerate(ranking(q.title, documents[q.tag], 5), 1):
                want[q.tag, q.question_id, rank] = -score
    got = {(r.tag, r.question_id, r.rank): r for r in retrieve_context_documents(spark, root).collect()}
    assert got.keys() == want.keys() and want
    for key, r in got.items():
        assert abs(r.score - want[key]) < 2e-6
        following = got.get((*key[:2], key[2] + 1))
        assert following is None or (-r.score, r.document_id) < (-following.score, following.document_id)


def test_blocks_change_no_match(spark):
    texts = ["Join two streams", "join, JOIN!", "Élan vital", None, "", "two two two", "join two streams"]
    rows = [(t, i, text) for t in ("a", "b") for i, text in enumerate(texts * 3)]
    documents = spark.createDataFrame(rows, "tag string, document_id long, text string").select(
        "tag", "document_id", words("text").alias("words"))
    questions = spark.createDataFrame([("a", 1, "streams to join"), ("a", 2, "élan"), ("b", 1, "nothing"), ("b", 2, None), ("c", 3, "join")],
                                      "tag string, question_id long, text string").select(
        "tag", "question_id", F.array_distinct(words("text")).alias("words"))
    whole = match_documents(questions, documents, 4).collect()
    assert sorted(whole) == sorted(match_documents(questions, documents, 4, 2, 1).collect())
    assert [r.document_id for r in sorted(whole) if r.question_id == 1] == [0, 6, 7, 13]
    assert [r.document_id for r in sorted(whole) if r.question_id == 2] == [2, 9, 16]
    assert len(whole) == 7


def test_a_block_is_indexed_with_one_row_per_word():
    texts = ["join two join", "join", "two streams"] * 100
    block = pa.table({"tag": ["a"] * 300, "document_block": [0] * 300, "document_id": range(1, 301), "text": texts, "norm": [1.2] * 300})
    rows = {r["word"]: r for r in word_postings(block).to_pylist()}
    assert word_postings(block).num_rows == len(rows) == 3
    assert rows["join"]["documents"] == [i for i in range(1, 301) if i % 3]
    assert [round(g, 6) for g in rows["join"]["gains"][:2]] == [1.375, 1.0]
    assert rows["streams"]["documents"] == list(range(3, 301, 3))
