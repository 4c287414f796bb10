"""Top-k per group without ranking a whole group in one task.

A plain ``row_number().over(Window.partitionBy(group))`` sends a hot group (a tag
with a third of the rows) to one task. Here each group is first split into
``salt`` sub-groups by a hash of the row; each sub-group keeps its own top k, and
the final ranking runs over at most ``salt * k`` candidates per group. The result
is exact: every global top-k row is in its sub-group's top k.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank", salt_cols: Sequence[str] | None = None,
                    salt: int = 64) -> DataFrame:
    """Rows ranked 1..k per ``group`` by ``order``; ``order`` must be a total order."""
    group = list(group)
    salt_cols = list(salt_cols) if salt_cols else [c for c in df.columns if c not in group]
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*salt_cols), F.lit(salt)))
    local = Window.partitionBy(*group, "_salt").orderBy(*order)
    candidates = (salted.withColumn("_r", F.row_number().over(local)).filter(F.col("_r") <= k)
                  .drop("_r", "_salt"))
    final = Window.partitionBy(*group).orderBy(*order)
    return (candidates.withColumn(rank_col, F.row_number().over(final).cast("int"))
            .filter(F.col(rank_col) <= k))
