"""Gap-free numbers, running sums and look-backs within groups, without a task that holds a group.

A window over a whole group puts all its rows into one task. Here the rows are dealt
into ranges of ``(group, order)`` instead and written once, each row with its place in
its range. A small table with one row per group and range then carries what a range
needs from those before it: how many rows they hold, their sum or their last row.
Since the ranges are written, a task that runs again sees the same ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from qacorpus.session import scratch_path

# monotonically_increasing_id() keeps the partition above these bits and the row's position below them.
_POSITION_BITS = 33
_PLACE, _RANGE = "_seq_place", "_seq_range"


def _ordered_rows(df: DataFrame, group: Sequence[str], order_by: Sequence[str | Column], ranges: int | None) -> DataFrame:
    """``df`` written in order, with each row's place in that order and its range."""
    spark, keys = df.sparkSession, [*group, *order_by]
    path = scratch_path(spark, "ordered-rows")
    dealt = df.repartitionByRange(ranges, *keys) if ranges else df.repartitionByRange(*keys)
    placed = dealt.sortWithinPartitions(*keys).withColumn(_PLACE, F.monotonically_increasing_id())
    placed.write.parquet(path)
    return spark.read.schema(placed.schema).parquet(path).withColumn(_RANGE, F.shiftright(_PLACE, _POSITION_BITS))


def _with_carry(rows: DataFrame, group: Sequence[str], carried: DataFrame) -> DataFrame:
    """Add the columns that ``carried`` holds per group and range; groups may be null."""
    keys = [*group, _RANGE]
    named = carried.select(*[F.col(k).alias(f"_seq_key{i}") for i, k in enumerate(keys)],
                           *[c for c in carried.columns if c not in keys])
    same = [rows[k].eqNullSafe(named[f"_seq_key{i}"]) for i, k in enumerate(keys)]
    return rows.join(named, same, "inner").drop(*[f"_seq_key{i}" for i in range(len(keys))])


def _groups(group: str | Sequence[str]) -> list[str]:
    return [group] if isinstance(group, str) else list(group)


def dense_index(df: DataFrame, group: str | Sequence[str], order_by: Sequence[str | Column], out: str = "idx",
                ranges: int | None = None) -> DataFrame:
    """Add ``out``: 0, 1, 2, ... within each ``group`` (``()``: all rows) in ascending ``order_by``.

    ``order_by`` takes names or sort expressions. Ties on all of it are numbered in an
    unspecified order. ``ranges`` fixes the number of ranges; by default it follows the
    size of ``df``. Pass ids only and join wide columns afterwards.
    """
    group = _groups(group)
    rows = _ordered_rows(df, group, order_by, ranges)
    sizes = rows.groupBy(*group, _RANGE).agg(F.min(_PLACE).alias("_seq_first"), F.count(F.lit(1)).alias("_seq_n"))
    before = F.coalesce(F.sum("_seq_n").over(_earlier_ranges(group)), F.lit(0))
    shift = sizes.select(*group, _RANGE, (F.col("_seq_first") - before).alias("_seq_shift"))
    return (_with_carry(rows, group, shift).withColumn(out, F.col(_PLACE) - F.col("_seq_shift"))
            .drop(_PLACE, _RANGE, "_seq_shift"))


def prefix_sum(df: DataFrame, group: str | Sequence[str], order_by: Sequence[str | Column], weight: str, out: str,
               ranges: int | None = None) -> DataFrame:
    """Add ``out``: the sum of ``weight`` over the rows before each row in its ``group``; nulls count as 0."""
    group = _groups(group)
    rows = _ordered_rows(df, group, order_by, ranges)
    sums = rows.groupBy(*group, _RANGE).agg(F.sum(F.col(weight).cast("bigint")).alias("_seq_sum"))
    offsets = sums.select(*group, _RANGE, F.coalesce(F.sum("_seq_sum").over(_earlier_ranges(group)), F.lit(0)).alias("_seq_offset"))
    own = Window.partitionBy(*group, _RANGE).orderBy(_PLACE).rowsBetween(Window.unboundedPreceding, -1)
    running = rows.withColumn(out, F.coalesce(F.sum(F.col(weight).cast("bigint")).over(own), F.lit(0)))
    return (_with_carry(running, group, offsets).withColumn(out, F.col(out) + F.col("_seq_offset"))
            .drop(_PLACE, _RANGE, "_seq_offset"))


def previous_values(df: DataFrame, group: str | Sequence[str], order_by: Sequence[str | Column], cols: Sequence[str],
                    prefix: str = "prev_", ranges: int | None = None) -> DataFrame:
    """Add ``{prefix}{col}``: each column's value on the row just before, in the group's order.

    The first row of a group gets nulls. ``order_by`` must order the rows of a group totally.
    """
    group = _groups(group)
    rows = _ordered_rows(df, group, order_by, ranges)
    own = Window.partitionBy(*group, _RANGE).orderBy(_PLACE)
    looked = rows.select("*", *[F.lag(c).over(own).alias(prefix + c) for c in cols],
                         (F.row_number().over(own) == 1).alias("_seq_first"))
    last = rows.groupBy(*group, _RANGE).agg(F.max_by(F.struct(*cols), _PLACE).alias("_seq_last"))
    by_range = Window.partitionBy(*group).orderBy(_RANGE)
    carry = last.select(*group, _RANGE, F.lag("_seq_last").over(by_range).alias("_seq_carry"))
    out = _with_carry(looked, group, carry)
    for c in cols:
        out = out.withColumn(prefix + c, F.when(F.col("_seq_first"), F.col(f"_seq_carry.{c}")).otherwise(F.col(prefix + c)))
    return out.drop(_PLACE, _RANGE, "_seq_first", "_seq_carry")


def _earlier_ranges(group: Sequence[str]):
    return Window.partitionBy(*group).orderBy(_RANGE).rowsBetween(Window.unboundedPreceding, -1)
