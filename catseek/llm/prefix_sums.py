"""Running totals over groups of any size, without one task per group.

The rows of a group are ordered by a hash.  Its leading bits cut every group
into ranges of about equal size, so a group that holds most of all rows is still
spread over many tasks: totals of whole ranges give the start of each range, and
rows are summed one by one only inside a range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Each group is cut into 2**RANGE_BITS ranges.
RANGE_BITS = 12


def range_of(key: str) -> Column:
    """The range of a 64-bit hash; ranges have the order of their keys."""
    return F.shiftright(key, 64 - RANGE_BITS).cast("int")


def range_starts(totals: DataFrame, group: str) -> DataFrame:
    """Add ``start``, the sum of ``total`` over the earlier ranges of each group.

    ``totals`` has one row for each ``group`` and ``range``.
    """
    earlier = Window.partitionBy(group).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    return totals.withColumn("start", F.coalesce(F.sum("total").over(earlier), F.lit(0)))
