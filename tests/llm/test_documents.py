"""Scores, languages, fingerprints, contamination and page texts on small tables with known answers."""

import math
import os
import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from qacorpus.llm.contamination import _matches, contaminated_documents, without_contaminated
from qacorpus.llm.fingerprints import edited_likeness, simhash, with_fingerprint, with_near_counts, within_radius
from qacorpus.llm.languages import document_languages, sample_languages, with_language
from qacorpus.llm.page_text import extract_main_text, main_text
from qacorpus.llm.quality import BoostedTrees, fit_trees, quality_scores, with_quality
from qacorpus.llm.words import mix, split_words
from tests.llm.conftest import DOC, ODD


@pytest.fixture(scope="module")
def small():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


def test_quality_on_held_out_labels(spark, small):
    labels = spark.read.parquet(f"{small}/labels.parquet")
    rows = quality_scores(spark, small).where("held_out").join(labels, "doc_id").collect()
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.9


def test_trees_learn_an_interaction_and_survive_one_label():
    x = np.random.default_rng(1).random((2000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)
    assert np.mean((fit_trees(x, y).score(x) > 0.5) == y) > 0.95
    assert fit_trees(x, np.ones(2000)).score(x[:1])[0] > 0.9
    assert fit_trees(np.empty((0, 3)), np.empty(0)).score(x[:1])[0] == 0.5


def test_quality_keeps_columns_of_odd_rows(odd_docs):
    model = BoostedTrees(np.zeros((1, 1), np.int64), np.zeros((1, 1)), np.zeros((1, 2)), 0.0)
    scored = with_quality(odd_docs, model, "score")
    assert set(scored.columns) == set(odd_docs.columns) and [r.score for r in scored.collect()] == [0.5] * len(ODD)


def test_languages_on_held_out_documents(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    rows = document_languages(spark, small).where("held_out").join(docs, "doc_id").collect()
    assert np.mean([r.lang_pred == r.lang for r in rows]) > 0.95


def test_languages_of_odd_rows(odd_docs, no_docs):
    found = {r.doc_id: (r.lang_pred, r.score) for r in with_language(odd_docs, {"a": b"word word", "b": b"zzz"}).collect()}
    assert found[1] == found[2] == found[3] == ("und", 0.0) and found[5][0] == "a"
    assert {r.lang_pred for r in with_language(odd_docs, {}).collect()} == {"und"}
    assert sample_languages(no_docs.selectExpr("*", "'x' AS lang")) == {}


def test_neighbours_do_not_depend_on_ranges(spark):
    rng = random.Random(3)
    docs = [(7 * i, " ".join(rng.choices(["ab", "cde", "é", "x"], k=rng.randint(0, 60)))) for i in range(70)]
    df = spark.createDataFrame(docs, DOC)
    found = {r.doc_id: r for r in edited_likeness(df, chunk_bytes=500).collect()}
    assert found == {r.doc_id: r for r in edited_likeness(df).collect()} and len(found) == len(docs)
    by_id = dict(docs)
    for i, text in docs:
        cut = len(text) // 3
        edited = text[: len(text) - cut] + by_id[i - 7 if i else 7 * 69][:cut]
        assert found[i].edited_fingerprint == simhash([edited.encode()])[0].tobytes().hex()


def test_fingerprints_of_odd_rows(odd_docs, no_docs):
    assert edited_likeness(odd_docs).count() == len(ODD) and edited_likeness(no_docs).count() == 0
    same = with_fingerprint(odd_docs).where("doc_id = 7").collect()
    assert same[0].fingerprint == same[1].fingerprint


def test_block_tables_find_all_within_the_radius(spark):
    rng = random.Random(5)
    base = [rng.getrandbits(128) for _ in range(40)]
    prints = sorted({b ^ sum(1 << k for k in rng.sample(range(128), rng.randint(0, 5))) for b in base for _ in range(4)})
    df = spark.createDataFrame([(f"{p:032x}",) for p in prints], "fingerprint string")
    found = {(r.fingerprint, r.near_fingerprint, r.distance) for r in within_radius(df, df, 4).collect()}
    assert found == {(f"{a:032x}", f"{b:032x}", (a ^ b).bit_count()) for a in prints for b in prints if (a ^ b).bit_count() <= 4}


def plain_simhash(text):
    """Votes of the distinct words and word pairs, bit by bit; the hash of a term is the library's."""
    words = split_words([text.encode()], lower=True).hashes.tolist()
    if not words:
        return 0
    terms = Counter(words + mix(np.array([(3 * a + b) % 2**64 for a, b in zip(words, words[1:], strict=False)], np.uint64)).tolist())
    votes = [0.0] * 128
    for term, n in terms.items():
        bits = b"".join(int(mix(np.array([(term + k) % 2**64], np.uint64))[0]).to_bytes(8, "little") for k in range(2))
        for i in range(128):
            votes[i] += (1 + math.log(n)) * (1 if bits[i // 8] >> (7 - i % 8) & 1 else -1)
    return sum(1 << (127 - i) for i, v in enumerate(votes) if v > 1e-3)


def test_all_fingerprint_columns_match_a_plain_version(spark):
    rng = random.Random(8)
    base = " ".join(rng.choices([f"w{k}" for k in range(50)], k=80))
    docs = [(i, base if i % 5 == 0 else " ".join(rng.choices("abcdefgh", k=rng.randint(0, 30))) + " é") for i in range(120)]
    got = {r.doc_id: r for r in with_near_counts(edited_likeness(spark.createDataFrame(docs, DOC), chunk_bytes=2000).persist(),
                                                 F.col("doc_id") % 50 == 0).collect()}
    texts, prints = dict(docs), {i: plain_simhash(t) for i, t in docs}
    for i, text in docs:
        other = texts[(i - 1) % 120]
        cut = len(text) // 3
        edited = text[: len(text) - cut] + other[:cut]
        alike = lambda a, b: 1 - (a ^ b).bit_count() / 128
        r, changed = got[i], plain_simhash(edited)
        assert (r.n_chars, r.edited_sha256) == (len(text), sha256(edited.encode()).hexdigest())
        assert (r.fingerprint, r.edited_fingerprint) == (f"{prints[i]:032x}", f"{changed:032x}")
        assert (r.near_edited, r.near_next) == (alike(prints[i], changed), alike(prints[i], prints[(i - 1) % 120]))
        assert r.n_near == (None if i % 50 else sum((prints[i] ^ p).bit_count() <= 3 for p in prints.values()) - 1)
    assert got[50].n_near >= 23


def test_contamination_with_new_numbers_and_names(spark, odd_docs):
    item = "Anna buys 12 apples and 7 pears at the market while Anna sells her old bicycle for 12 coins today"
    docs = [(1, f"Before. {item}! After."), (2, item.replace("Anna", "Boris").replace("12", "31").replace("7", "5")),
            (3, item.replace("Anna", "Boris", 1).replace("apples", "plums").replace("market", "shop")), (4, "clean text " * 20)]
    benchmark = spark.createDataFrame([(5, item), (6, None), (7, ""), (8, "short but exact sentence")], "item_id long, text string")
    df = spark.createDataFrame(docs, DOC)
    found = {(r.doc_id, r.item_id): r.is_exact for r in contaminated_documents(df, benchmark).collect()}
    assert found == {(1, 5): True, (2, 5): False}
    assert sorted(r.doc_id for r in without_contaminated(df, benchmark).collect()) == [3, 4]
    kept = without_contaminated(odd_docs, benchmark)
    assert kept.columns == odd_docs.columns and kept.count() == len(ODD)


def test_contamination_holds_one_python_worker_a_task(spark):
    df = spark.createDataFrame([(1, "some words that an item has too")], DOC)
    plan = _matches(df, df.withColumnRenamed("doc_id", "item_id"), 13)._jdf.queryExecution().executedPlan().toString()
    assert re.findall(r"\b(?:MapInArrow|Exchange)\b", plan)[:3] == ["MapInArrow", "Exchange", "MapInArrow"]


def test_contamination_with_items_of_few_literal_words(spark):
    items = ["Anna has 12 kg, Boris 7 kg, Carla 9 kg", "WHICH OF THESE RIVERS FLOWS INTO THE BLACK SEA NEAR THE TOWN OF SULINA",
             "Ada Lovelace 1815, Alan Turing 1912, Grace Hopper 1906, Edsger Dijkstra 1930, Barbara Liskov 1939"]
    docs = [(k, f"some words before ({item}) and after") for k, item in enumerate(items)]
    docs += [(3, items[0].replace("12", "13")), (4, items[1].replace("RIVERS", "STREAMS").replace("SEA", "LAKE")), (5, items[2][::-1])]
    benchmark, df = spark.createDataFrame(list(enumerate(items)), "item_id long, text string"), spark.createDataFrame(docs, DOC)
    found = sorted((r.doc_id, r.item_id, r.is_exact) for r in contaminated_documents(df, benchmark).collect())
    assert found == [(0, 0, True), (1, 1, True), (2, 2, True)]
    assert sorted(r.doc_id for r in without_contaminated(df, benchmark).collect()) == [3, 4, 5]


def test_contamination_by_runs_of_words_and_short_items(spark, no_docs):
    benchmark = spark.createDataFrame([(1, "How many people live in Paris if 60 of them leave the old town every day?"), (2, "Paris")],
                                      "item_id long, text string")
    docs = [(1, "Well. How many people live in New York if 1 200 of them leave the old town every day? Yes"), (2, "I like Paris in spring"),
            (3, "Paris"), (4, "How many people live in Rome if some of them leave the old town every day?"), (4, None)]
    df = spark.createDataFrame(docs, DOC)
    assert {(r.doc_id, r.item_id, r.is_exact) for r in contaminated_documents(df, benchmark).collect()} == {(1, 1, False), (3, 2, True)}
    assert contaminated_documents(no_docs, benchmark).count() == contaminated_documents(df, benchmark.limit(0)).count() == 0
    assert without_contaminated(df, benchmark.limit(0)).count() == 5


def test_contamination_recall_on_items_with_new_values(spark, small):
    """Items whose numbers and names are replaced are found; documents without an item are left alone."""
    items = [(r.item_id, r.text) for r in spark.read.parquet(f"{small}/benchmark.parquet").collect() if r.text]
    rng = random.Random(4)

    def changed(text):
        values = {}
        new = lambda m: values.setdefault(m[0], f"{rng.randint(2, 9)} {rng.randint(100, 999)}" if m[0][0].isdigit()
                                          else " ".join(rng.sample(["Oslo", "Maria", "Lopez", "Karl", "Vega", "Ottawa"], 2)))
        head, _, rest = text.partition(" ")
        return f"{head} {re.sub(r'[0-9]+|[A-Z][a-z]+', new, rest)}"

    varied = [(i, changed(text)) for i, text in items if changed(text) != text and len(text.split()) > 8]
    docs = spark.createDataFrame([(i, f"Some talk before it. {t} And some after.") for i, t in varied], DOC)
    found = {(r.doc_id, r.item_id) for r in contaminated_documents(docs, spark.read.parquet(f"{small}/benchmark.parquet")).collect()}
    print(len(varied), "items with new values, found", len(found & {(i, i) for i, _ in varied}))
    assert varied and len(found & {(i, i) for i, _ in varied}) >= 0.9 * len(varied)

    words = lambda text: " ".join(re.findall(r"\w+", text or ""))
    real = {r.doc_id: words(r.text) for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    holding = {i for i, text in real.items() if any(words(item) in text for _, item in items)}
    got = {r.doc_id for r in contaminated_documents(*(spark.read.parquet(f"{small}/{t}.parquet") for t in ("documents", "benchmark"))).collect()}
    assert holding and got == holding


PAGE = """<html><head><title>t</title></head><body><div class="main-menu">Menu</div><div id="cookie-notice">Cookies</div>
<div class="page has-sidebar"><h2>Title &amp; more</h2><p>One<br>two&nbsp; three <a href="x>y">link</a><p class="ad">Buy</p><p>Four</p>
<ul><li>a<li>b</ul><!-- c > d --><script>var x="</p>"</script></div><section id="comments"><p>reader</p></section>
<form><p>Name</p></form><footer>f</footer>"""


def test_page_text_without_site_parts():
    assert main_text(PAGE, frozenset()) == "Title & more\n\nOne two three link\n\nFour\n\na\n\nb"
    assert main_text("<p>x</p><article><header><h1>T</h1></header>y<footer>z</footer></article>", frozenset()) == "T\n\ny"
    assert main_text(None, frozenset()) == main_text("<<>", frozenset())[:0] == ""


def test_visible_parts_of_an_article_stay():
    page = """<article><p>Area <math><mi>x</mi><annotation encoding="tex">\\x</annotation></math> is here</p>
    <section class="discussion"><p>We discuss</p></section><div class="comments"><p>First!</p></div></article>
    <div class="discussion">Me too</div>"""
    assert main_text(page, frozenset()) == "Area x is here\n\nWe discuss"


def test_style_tree_alone_drops_a_menu_inside_articles(spark):
    page = "<article><div class=box><ul><li>Home<li>Prices</ul></div><p>Text {0}</p><div class=box><p>More {0}</p></div></article>"
    rows = [(k % 40, f"https://a.example/{k}", page.format(k % 40), 1, "x") for k in range(50)]
    rows += [(99, "https://b.example", page.format(99), 1, "x"), (None, "https://a.example", None, None, None)]
    schema = "page_id long, url string, html string, page int, host string"
    found = extract_main_text(spark.createDataFrame(rows, schema)).collect()
    assert len(found) == 52
    for r in found:
        n = r.page_id
        assert r.text == ("" if n is None else f"Text {n}\n\nMore {n}" if n < 99 else f"Home\n\nPrices\n\nText {n}\n\nMore {n}")
    assert extract_main_text(spark.createDataFrame([], schema)).collect() == []


def test_style_tree_drops_what_every_page_of_a_host_says(spark):
    page = "<div class=top><p>Welcome to our site</p></div><div class=text><p>{0} is number {0}</p></div>"
    rows = [(k, f"https://a.example/{k}", page.format(k)) for k in range(9)] + [(10, None, page.format(10)), (11, "bad", None)]
    found = {r.page_id: (r.text, r.n_chars) for r in extract_main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[3] == ("3 is number 3", 13)
    assert found[10][0] == "Welcome to our site\n\n10 is number 10" and found[11] == ("", 0)
