"""Random order and running totals over groups of any size, without one task per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Each group's keys fall into so many equal ranges; the totals of ranges are what meets per group.
RANGES = 4096


def random_key(*columns: str | Column) -> Column:
    """A hash that orders rows at random but the same way in every run."""
    return F.xxhash64(*columns)


def range_of(key: Column) -> Column:
    """The range that a key lies in, ascending with the key."""
    return F.shiftright(key, 52).cast("int") + F.lit(RANGES // 2)


def totals_before(rows: DataFrame, group: str, key: str, value: Column) -> DataFrame:
    """Per group and range: ``before`` (total of the lower ranges) and ``total`` of the range.

    ``value`` is summed map-side first, so a window never sees more than one row per range.
    """
    sums = rows.groupBy(group, range_of(F.col(key)).alias("range")).agg(F.sum(value).alias("total"))
    lower = Window.partitionBy(group).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    return sums.withColumn("before", F.coalesce(F.sum("total").over(lower), F.lit(0)))
