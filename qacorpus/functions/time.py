"""UTC calendar arithmetic that does not depend on the session time zone.

Crawl and call times are UTC instants. Days and hours are computed from epoch
microseconds, so a session in another zone still buckets by UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY_US = 86_400_000_000
_HOUR_US = 3_600_000_000


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_c(ts)) / F.lit(_DAY_US)).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """The timestamp truncated to its UTC hour."""
    us = F.unix_micros(_c(ts))
    return F.timestamp_micros(us - F.pmod(us, F.lit(_HOUR_US)))


def whole_seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in whole seconds, rounded down."""
    diff = F.unix_micros(_c(later)) - F.unix_micros(_c(earlier))
    return F.floor(diff / F.lit(1_000_000)).cast("bigint")


def utc_timestamp(value) -> Column:
    """A timestamp literal; a string without a zone is read as UTC, a date as its midnight."""
    if isinstance(value, str):
        text = value.strip()
        if len(text) == 10:
            text += "T00:00:00"
        has_zone = text.endswith("Z") or "+" in text[10:] or text[10:].count("-") > 0
        return F.lit(text if has_zone else text + "Z").cast("timestamp")
    return F.lit(value).cast("timestamp")
