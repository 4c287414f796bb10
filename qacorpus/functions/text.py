"""Text predicates over HTML bodies, evaluated as JVM regular expressions.

Bodies pass unchanged into documents; these only describe them.
"""

from __future__ import annotations

from pyspark.sql import Column

# An HTML entity: '&', then ASCII letters or '#' and ASCII digits, then ';'.
ENTITY_PATTERN = r"&([A-Za-z]+|#[0-9]+);"
# Any code point above 127.
NON_ASCII_PATTERN = r"[^\x00-\x7F]"


def has_entity(text: Column) -> Column:
    return text.rlike(ENTITY_PATTERN)


def has_non_ascii(text: Column) -> Column:
    return text.rlike(NON_ASCII_PATTERN)
