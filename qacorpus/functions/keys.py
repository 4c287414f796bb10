"""Column expressions for document-store keys.

Keys compare exactly, byte for byte; every test here is case-sensitive.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The marker the enrichment job appends to a source key's '.json' to name its output.
DEFAULT_SUFFIX = "_better_response"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def document_key(user: str, tag: Column | str = "tag", question_id: Column | str = "question_id") -> Column:
    """``cleaned/{user}/{tag}/qa_pair_{question_id}.json``; a null id gives ``qa_pair_unknown``."""
    qid = F.coalesce(_c(question_id).cast("string"), F.lit("unknown"))
    return F.concat(F.lit(f"cleaned/{user}/"), _c(tag), F.lit("/qa_pair_"), qid, F.lit(".json"))


def output_key(key: Column | str = "key", suffix: str = DEFAULT_SUFFIX) -> Column:
    """The enriched output's key: every '.json' in the key becomes '{suffix}.json'."""
    return F.replace(_c(key), F.lit(".json"), F.lit(f"{suffix}.json"))


def source_key_of_output(key: Column | str = "key", suffix: str = DEFAULT_SUFFIX) -> Column:
    """The source of an enriched output: every '{suffix}.json' becomes '.json'."""
    return F.replace(_c(key), F.lit(f"{suffix}.json"), F.lit(".json"))


def is_json_key(key: Column | str = "key") -> Column:
    return _c(key).endswith(".json")


def is_output_key(key: Column | str = "key", suffix: str = DEFAULT_SUFFIX) -> Column:
    return _c(key).contains(f"{suffix}.json")


def is_source_key(key: Column | str = "key", suffix: str = DEFAULT_SUFFIX) -> Column:
    """A source document: ends in '.json' and is not an enriched output."""
    return is_json_key(key) & ~is_output_key(key, suffix)


def key_segment(key: Column | str, n: int) -> Column:
    """The n-th (1-based) '/'-separated segment of a key, null past its end."""
    return F.get(F.split(_c(key), "/", -1), n - 1)


def key_segments(key: Column | str) -> Column:
    return F.size(F.split(_c(key), "/", -1))
