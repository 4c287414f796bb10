"""The clean job and its variants against check SQL over the same tables."""

import pytest
from pyspark.sql import functions as F

from qacorpus.plans import clean
from tests.oracle import assert_same, duck


def test_clean_tag_documents(spark, root):
    assert_same(clean.clean_tag_documents(spark, root), root, clean.CLEAN_TAG_DOCUMENTS_SQL)


def test_clean_contract_documents(spark, root):
    assert_same(clean.clean_contract_documents(spark, root), root, clean.CLEAN_CONTRACT_DOCUMENTS_SQL)


def test_clean_unique_pair_files(spark, root):
    assert_same(clean.clean_unique_pair_files(spark, root), root, clean.CLEAN_UNIQUE_PAIR_FILES_SQL)


def test_clean_numbered_pair_files(spark, root):
    assert_same(clean.clean_numbered_pair_files(spark, root), root, clean.CLEAN_NUMBERED_PAIR_FILES_SQL)


def test_numbering_with_many_buckets_per_tag(spark, root):
    # Few rows per bucket: offsets carry the numbering across buckets.
    from qacorpus.operators.numbering import dense_index
    pairs = clean.clean_unique_pair_files(spark, root).select("tag", "question_id", "answer_id")
    got = dense_index(pairs, "tag", ["question_id", "answer_id"], "idx", ranges=7)
    from pyspark.sql import Window
    want = pairs.withColumn("idx", F.row_number().over(
        Window.partitionBy("tag").orderBy("question_id", "answer_id")) - 1)
    assert sorted(got.collect()) == sorted(want.select(*got.columns).collect())


@pytest.mark.parametrize("since", ["1970-01-01 00:00:00", "2026-09-01 00:00:00"])
def test_incremental_clean_since(spark, root, since):
    assert_same(clean.incremental_clean_since(spark, root, since=since), root,
                clean.incremental_clean_since_sql(since))


def test_selected_tags_and_failed_tag(spark, sf0001):
    con = duck(sf0001)
    failed = [r[0] for r in con.execute(
        "SELECT DISTINCT tag FROM question_pages WHERE error_id IS NOT NULL OR items IS NULL").fetchall()]
    some = con.execute("SELECT tag FROM question_pages WHERE error_id IS NULL LIMIT 1").fetchone()[0]
    tags = [some] + failed[:1]
    got = clean.clean_tag_documents(spark, sf0001, tags=tags, user="u1")
    assert {r.tag for r in got.select("tag").distinct().collect()} <= {some}
    assert all(k.startswith(f"cleaned/u1/{some}/qa_pair_") for (k,) in got.select("key").collect())


def test_sample_is_reproducible_and_near_fraction(spark):
    from tests.conftest import data_root
    root = f"{data_root()}/sf0.01"
    full = clean.clean_tag_documents(spark, root)
    n = full.count()
    a = clean.sample_documents_for_review(spark, root, fraction=0.2, seed=3)
    b = clean.sample_documents_for_review(spark, root, fraction=0.2, seed=3)
    ka = sorted(r.key for r in a.collect())
    assert ka == sorted(r.key for r in b.collect())
    k = len(ka)
    assert abs(k - 0.2 * n) <= 4 * (n * 0.2 * 0.8) ** 0.5 + 1
    assert a.exceptAll(full).count() == 0


def _files(root):
    import os
    out = {}
    for d, _, fs in os.walk(root):
        for f in fs:
            p = os.path.join(d, f)
            out[os.path.relpath(p, root)] = open(p, encoding="utf-8").read()
    return out


def test_clean_job_writes_one_file_per_document(spark, sf0001):
    import json
    import tempfile
    out = tempfile.mkdtemp(prefix="clean-")
    summary = clean.run_clean_job(spark, sf0001, out, user="u1")
    docs = {r.key: r for r in clean.clean_tag_documents(spark, sf0001, user="u1").collect()}
    files = _files(out)
    assert summary["files"] == len(docs) == len(files) and set(files) == set(docs)
    for key, text in files.items():
        d = docs[key]
        assert text == json.dumps({"question_id": d.question_id, "title": d.title, "question_body": d.question_body,
                                   "answer_body": d.answer_body}, indent=4)
        assert list(json.loads(text)) == clean.KEYED_FIELDS
    # A rerun writes the same files and adds none.
    clean.run_clean_job(spark, sf0001, out, user="u1")
    assert _files(out) == files


@pytest.mark.parametrize("shape", ["contract", "pairs", "numbered"])
def test_other_shapes_write_their_keys(spark, sf0001, shape):
    import json
    import tempfile
    out = tempfile.mkdtemp(prefix=f"clean-{shape}-")
    clean.run_clean_job(spark, sf0001, out, user="u2", shape=shape)
    files = _files(out)
    build, fields = clean.SHAPES[shape]
    assert set(files) == {r.key for r in build(spark, sf0001, user="u2").select("key").collect()}
    assert all(list(json.loads(t)) == fields for t in files.values())


def test_partition_table_replaces_only_run_tags(spark, sf0001):
    import tempfile
    table = tempfile.mkdtemp(prefix="table-") + "/docs"
    full = clean.clean_tag_partition_table(spark, sf0001, table_root=table)
    columns, full = full.columns, sorted(full.collect())
    some = sorted({r.tag for r in full})[:2]
    again = clean.clean_tag_partition_table(spark, sf0001, tags=some, table_root=table)
    assert sorted(again.collect()) == full
    want = clean.clean_tag_documents(spark, sf0001).drop("key")
    assert full == sorted(want.select(*columns).collect())


def test_processed_tag_without_documents_gets_an_empty_partition(spark):
    import os
    import tempfile
    # Made-up document rows; one tag name needs escaping in folder names.
    schema = "question_id bigint, title string, question_body string, answer_id bigint, answer_body string, tag string"
    first = spark.createDataFrame([(1, "t", "q", 10, "a", "keep"), (2, "t", "q", 20, "a", "gone"),
                                   (3, "t", "q", 30, "a", "odd/na=me")], schema)
    table = tempfile.mkdtemp(prefix="table-") + "/docs"
    clean.write_tag_partitions(first, table)
    folders = sorted(d for d in os.listdir(table) if d.startswith("tag="))
    assert folders == sorted(["tag=keep", "tag=gone", f"tag={clean.partition_path_value('odd/na=me')}"])
    second = spark.createDataFrame([(4, "t", "q", 40, "a", "keep")], schema)
    clean.write_tag_partitions(second, table, processed_tags=["keep", "gone", "odd/na=me"])
    got = sorted((r.tag, r.question_id) for r in clean.read_tag_partitions(spark, table).collect())
    assert got == [("keep", 4)]
