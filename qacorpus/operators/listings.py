"""Key listings of document stores."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame


def union_key_listings(*listings: DataFrame) -> DataFrame:
    """One row per distinct key across several listings (each with a ``key`` column)."""
    keys = [df.select("key") for df in listings]
    return reduce(DataFrame.unionByName, keys).distinct()
