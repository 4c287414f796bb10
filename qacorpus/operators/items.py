"""Envelope-level operators: validity, flattening of items, latest copies.

An envelope is one landed API response file: wrapper fields plus ``items``.
Everything here is a narrow transformation or a keyed aggregation, so the work
splits by file and by item id, never by tag.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ID_FIELD = {"questions": "question_id", "answers": "answer_id"}

QUESTION_FIELDS = ["question_id", "title", "link", "body", "tags", "score", "answer_count",
                   "is_answered", "creation_date", "last_activity_date"]
ANSWER_FIELDS = ["answer_id", "question_id", "body", "score", "is_accepted", "creation_date",
                 "last_activity_date"]
ITEM_FIELDS = {"questions": QUESTION_FIELDS, "answers": ANSWER_FIELDS}


def items_missing(entity: str) -> Column:
    """True when the envelope's ``items`` is null.

    Tested through one small nested field (null exactly when the array is null)
    so that the scan does not read whole item bodies for this check.
    """
    return F.col(f"items.{ID_FIELD[entity]}").isNull()


def is_error_envelope(entity: str) -> Column:
    """An envelope that carries an API error or no items at all."""
    return F.col("error_id").isNotNull() | items_missing(entity)


def flatten_items(envelopes: DataFrame, entity: str, fields: Sequence[str] | None = None,
                  envelope_cols: Sequence[str] = ("page_id", "tag", "fetched_at")) -> DataFrame:
    """One row per element of ``items`` of the envelopes without ``error_id``.

    ``position`` is the element's 0-based index. Null or empty ``items`` give no rows.
    Item fields are copied unchanged; only ``fields`` are selected, which lets the
    Parquet scan prune the other nested fields.
    """
    fields = list(fields) if fields is not None else ITEM_FIELDS[entity]
    ok = envelopes.filter(F.col("error_id").isNull())
    # Zipping the per-field arrays ``items.f`` (instead of exploding whole structs)
    # lets the scan read only the selected nested fields.
    zipped = F.arrays_zip(*[F.col(f"items.{f}").alias(f) for f in fields])
    exploded = ok.select(*envelope_cols, F.posexplode(zipped).alias("position", "item"))
    return exploded.select(*envelope_cols, "position", *[F.col(f"item.{f}").alias(f) for f in fields])


def latest_copies(items: DataFrame, keys: Sequence[str], values: Sequence[str],
                  keep_fetched_at: bool = False) -> DataFrame:
    """The copy of each key from the latest ``fetched_at``, then highest ``page_id``.

    A single keyed aggregation of ``max(struct(fetched_at, page_id, values...))``:
    it combines map-side, so repeated copies of an item shrink before the shuffle,
    and a hot tag is spread over its many ids.
    """
    ordered = F.struct(F.col("fetched_at").alias("_f"), F.col("page_id").alias("_p"),
                       *[F.col(v) for v in values])
    out = items.groupBy(*keys).agg(F.max(ordered).alias("_latest"))
    cols = [*keys, *[F.col(f"_latest.{v}").alias(v) for v in values]]
    if keep_fetched_at:
        cols.append(F.col("_latest._f").alias("fetched_at"))
    return out.select(*cols)


def with_entity(df: DataFrame, entity: str) -> DataFrame:
    return df.select(F.lit(entity).alias("entity"), *df.columns)


def crawl_name(file_path: Column | str = "file_path") -> Column:
    """The crawl folder of an envelope path ``input/{tag}/{entity}/{crawl}/page-N.json``."""
    c = F.col(file_path) if isinstance(file_path, str) else file_path
    return F.element_at(F.split(c, "/"), -2)
