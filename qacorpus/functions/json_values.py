"""JSON validity, shape and equality of stored documents and model replies.

The rules are those of Python's ``json`` module, which the enrichment job uses:
``NaN``, ``Infinity`` and ``-Infinity`` are accepted, a repeated key keeps its last
value, surrounding white space is allowed, and trailing or empty text is invalid.
Spark's JSON parsers differ on all of these, so the parse runs as Arrow-batched
pandas UDFs: one vectorised call per batch, a small per-value helper inside.
"""

from __future__ import annotations

import json
import re
import sys
from hashlib import sha256

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from qacorpus.functions.batches import small_batches

# Functions of this module run in executor-side Python workers; ship them by value so
# that executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


HALF_CHARACTER = re.compile("[\ud800-\udfff]")

JSON_INFO = T.StructType([
    T.StructField("valid", T.BooleanType()),
    T.StructField("kind", T.StringType()),
    T.StructField("falsy", T.BooleanType()),
    T.StructField("keys", T.ArrayType(T.StringType())),
    T.StructField("value", T.StringType()),
])

REPLY_INFO = T.StructType([
    T.StructField("result_class", T.StringType()),
    T.StructField("result", T.StringType()),
])


def _kind(v) -> str:
    if isinstance(v, dict):
        return "object"
    if isinstance(v, list):
        return "array"
    if isinstance(v, str):
        return "string"
    if isinstance(v, bool):
        return "boolean"
    if v is None:
        return "null"
    return "number"


def parse_value(text):
    """(ok, value) under Python's json rules."""
    if text is None:
        return False, None
    try:
        return True, json.loads(text)
    except (ValueError, RecursionError):
        return False, None


def storable(text: str) -> str:
    """Write half characters (lone surrogates) as JSON escapes: no column can hold them as they are."""
    return HALF_CHARACTER.sub(lambda m: f"\\u{ord(m[0]):04x}", text)


def _dump(v) -> str:
    return storable(json.dumps(v, ensure_ascii=False, separators=(",", ":")))


def same_value(a, b) -> bool:
    """Whether two parsed JSON values are equal: numbers by value, true apart from 1, NaN equal to itself."""
    left = [(a, b)]
    while left:
        a, b = left.pop()
        if isinstance(a, dict) and isinstance(b, dict) and a.keys() == b.keys():
            left.extend((v, b[k]) for k, v in a.items())
        elif isinstance(a, list) and isinstance(b, list) and len(a) == len(b):
            left.extend(zip(a, b, strict=True))
        elif isinstance(a, (dict, list, bool)) or isinstance(b, (dict, list, bool)):
            if a is not b:
                return False
        elif a != b and (a == a or b == b):
            return False
    return True


def _number(text: str) -> int | float:
    """A JSON number with a fraction or exponent; whole ones become integers, as which they are equal."""
    x = float(text)
    return int(x) if x.is_integer() else x


def canonical(text) -> str | None:
    """One spelling for all JSON texts with an equal value: keys sorted, numbers by value; null if not JSON."""
    if text is None:
        return None
    try:
        return json.dumps(json.loads(text, parse_float=_number), sort_keys=True, separators=(",", ":"))
    except (ValueError, RecursionError):
        return None


def _digests(batches):
    for batch in small_batches(batches):
        spelled = map(canonical, batch.column(1).to_pylist())
        digests = pa.array([None if c is None else sha256(c.encode()).digest() for c in spelled], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column(0), digests], names=["key", "digest"])


def with_json_digest(texts: DataFrame, name: str) -> DataFrame:
    """Replace the JSON text of rows (key, text) by ``name``, a SHA-256 digest; null if not JSON.

    Two texts share a digest if and only if their values are equal. Each text is parsed
    once, also where a filter on the digest follows.
    """
    return texts.mapInArrow(_digests, "key string, digest binary").withColumnRenamed("digest", name)


def describe(text):
    """Validity, kind, falsiness, top-level keys and compact form of one JSON text."""
    ok, v = parse_value(text)
    if not ok:
        return (False, None, None, None, None)
    keys = [storable(k) for k in v] if isinstance(v, dict) else None
    return (True, _kind(v), not v, keys, _dump(v))


@F.pandas_udf(JSON_INFO)
def json_info(texts: pd.Series) -> pd.DataFrame:
    """Per text: valid, kind, falsy, keys (objects only) and the compact re-serialised value."""
    rows = [describe(t) for t in texts]
    return pd.DataFrame(rows, columns=["valid", "kind", "falsy", "keys", "value"])


def strip_fences_py(reply: str) -> str:
    """Remove every '```json', then every '```', then outer white space."""
    return reply.replace("```json", "").replace("```", "").strip()


def classify_reply(reply):
    """(result_class, result) of a model reply: no_content, bad_json, falsy or ok."""
    if reply is None:
        return ("no_content", None)
    ok, v = parse_value(strip_fences_py(reply))
    if not ok:
        return ("bad_json", None)
    if not v:
        return ("falsy", None)
    return ("ok", _dump(v))


@F.pandas_udf(REPLY_INFO)
def reply_info(replies: pd.Series) -> pd.DataFrame:
    """Per reply: its class and, for usable replies, the parsed value as compact JSON."""
    return pd.DataFrame([classify_reply(r) for r in replies], columns=["result_class", "result"])


def changed_fields_py(a: str, b: str):
    ok_a, va = parse_value(a)
    ok_b, vb = parse_value(b)
    if not (ok_a and ok_b):
        return None
    if isinstance(va, dict) and isinstance(vb, dict):
        keys = set(va) | set(vb)
        return sorted(storable(k) for k in keys if k not in va or k not in vb or not same_value(va[k], vb[k]))
    return [] if same_value(va, vb) else ["*"]


@F.pandas_udf(T.ArrayType(T.StringType()))
def changed_fields(a: pd.Series, b: pd.Series) -> pd.Series:
    """Top-level keys that differ between two JSON objects; ['*'] when non-objects differ."""
    return pd.Series([changed_fields_py(x, y) for x, y in zip(a, b)])


def equal_py(a: str, b: str):
    ok_a, va = parse_value(a)
    ok_b, vb = parse_value(b)
    return ok_a and ok_b and same_value(va, vb)


@F.pandas_udf(T.BooleanType())
def json_equal(a: pd.Series, b: pd.Series) -> pd.Series:
    """True when both texts are valid JSON with equal values."""
    return pd.Series([equal_py(x, y) for x, y in zip(a, b)])


def strip_code_fences(reply: Column, outer_only: bool = False) -> Column:
    """JVM-side fence removal for display: every '```json' and '```', then outer white space.

    With ``outer_only`` only a fence around the whole reply is removed, keeping
    fences inside string values (code samples) intact.
    """
    if outer_only:
        inner = F.regexp_extract(reply, r"(?s)^\s*```(?:json)?\s*(.*?)\s*```\s*$", 1)
        return F.when(inner != "", inner).otherwise(F.regexp_replace(reply, r"(?U)^\s+|\s+$", ""))
    cleaned = F.replace(F.replace(reply, F.lit("```json"), F.lit("")), F.lit("```"), F.lit(""))
    return F.regexp_replace(cleaned, r"(?U)^\s+|\s+$", "")
