"""JSON rules of replies and documents on hand-built odd values (all made up for the test)."""

import json

import pytest
from pyspark.sql import functions as F

from qacorpus.functions import json_values as jv
from qacorpus.functions.json_values import json_equal, json_info, reply_info, strip_code_fences

REPLIES = [
    ('{"a":1}', "ok", {"a": 1}),
    ('```json\n{"a":1}\n```', "ok", {"a": 1}),
    ("  [1]  ", "ok", [1]),
    ('{"code": "```json x```"}', "ok", {"code": " x"}),
    ('{"a":1,"a":2}', "ok", {"a": 2}),
    ('{"a":NaN}', "ok", None),
    ("{}", "falsy", None), ("[]", "falsy", None), ("null", "falsy", None), ("false", "falsy", None),
    ("0", "falsy", None), ("0.0", "falsy", None), ('""', "falsy", None), ("```json\n{}\n```", "falsy", None),
    ('Sure: {"a":1}', "bad_json", None), ('{"a":1} done', "bad_json", None), ("", "bad_json", None),
    ("```", "bad_json", None), ('{"a":', "bad_json", None),
    (None, "no_content", None),
]


def test_reply_classes(spark):
    df = spark.createDataFrame([(i, r) for i, (r, _, _) in enumerate(REPLIES)], "i int, reply string")
    got = {r.i: (r.info.result_class, r.info.result)
           for r in df.select("i", reply_info(F.col("reply")).alias("info")).collect()}
    for i, (reply, cls, value) in enumerate(REPLIES):
        assert got[i][0] == cls, reply
        if cls == "ok" and value is not None:
            assert json.loads(got[i][1]) == value
        if cls != "ok":
            assert got[i][1] is None


@pytest.mark.parametrize("text,valid,kind,keys", [
    ('{"question_id": 1, "title": null}', True, "object", ["question_id", "title"]),
    ('{"a": 1, "a": 2}', True, "object", ["a"]),
    ("[1, 2]", True, "array", None),
    (' "x" ', True, "string", None),
    ("NaN", True, "number", None),
    ("{'a': 1}", False, None, None),
    ('{"a": 1}}', False, None, None),
    (None, False, None, None),
])
def test_document_facts(spark, text, valid, kind, keys):
    r = spark.createDataFrame([(text,)], "t string").select(json_info(F.col("t")).alias("i")).first().i
    assert (r.valid, r.kind, r.keys) == (valid, kind, keys)


def test_json_equality_ignores_key_order_and_spacing(spark):
    rows = [('{"a": 1, "b": [1, 2]}', '{"b":[1,2],"a":1}', True), ('{"a": 1}', '{"a": 2}', False),
            ('{"a": 1}', "not json", False), (None, "{}", False)]
    df = spark.createDataFrame(rows, "x string, y string, want boolean")
    assert all(r.got == r.want for r in df.select(json_equal("x", "y").alias("got"), "want").collect())


def test_jvm_fence_stripping(spark):
    df = spark.createDataFrame([('```json\n{"a": "```x```"}\n```',)], "r string")
    r = df.select(strip_code_fences(F.col("r")).alias("all"),
                  strip_code_fences(F.col("r"), outer_only=True).alias("outer")).first()
    assert r["all"] == '{"a": "x"}'
    assert r["outer"] == '{"a": "```x```"}'


def test_half_characters_and_strict_equality(spark):
    # Made-up texts with half an emoji, as cut-off replies have them.
    half = '{"a\\ud83d":"\\ud83d"}'
    df = spark.createDataFrame([(half, '{"x":true,"y":NaN,"z":1}', '{"x":1,"y":NaN,"z":1.0}')], "a string, b string, c string")
    row = df.select(jv.json_info("a").alias("info"), jv.reply_info("a").alias("reply"),
                    jv.changed_fields("b", "c").alias("changed"), jv.json_equal("b", "c").alias("equal")).first()
    assert row.info.valid and row.info["keys"] == ["a\\ud83d"] and row.info.value == half == row.reply.result
    assert row.changed == ["x"] and row.equal is False
