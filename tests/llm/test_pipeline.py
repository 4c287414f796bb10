"""The pipeline's stages on a few rows. Texts and the credential are made up for the test."""

import corpus_pipeline


def test_near_copies_leave_one_document_each(spark):
    text = " ".join(f"w{k}" for k in range(60))
    rows = [(4, text, "a"), (2, text + " end", "b"), (9, "other words in this text", "c"), (9, "other words in this text", "c"),
            (None, "no id at all here", "d"), (5, None, "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.source) for r in kept.collect()) == [(0, "d"), (2, "b"), (5, "e"), (9, "c")]


def test_masked_texts_have_their_new_length(spark):
    docs = spark.createDataFrame([(1, "token=abcdef0123 end", 20), (2, None, None)], "doc_id long, text string, n_chars long")
    assert [tuple(r) for r in corpus_pipeline.hide_secrets(spark, docs, "").sort("doc_id").collect()] == [
        (1, "[secret] end", 12), (2, None, None)]
