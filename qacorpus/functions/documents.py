"""Document and chat-request columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def document_json(fields: Sequence[str]) -> Column:
    """The row's ``fields`` as one compact JSON object, in order, nulls kept."""
    return F.to_json(F.struct(*[F.col(f) for f in fields]), {"ignoreNullFields": "false"})


def build_messages(document: Column, prompt: str) -> Column:
    """Two chat messages: the system instruction, then the whole document as the user message."""
    return F.array(F.struct(F.lit("system").alias("role"), F.lit(prompt).alias("content")),
                   F.struct(F.lit("user").alias("role"), document.alias("content")))
