"""Running totals within groups of any size."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_offsets(df: DataFrame, group: str, order: str, value: str, out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows that stand before each row in its group.

    Rows of a group stand in a fixed pseudorandom order of ``order``. The group is cut into
    about as many slices as a slice has rows, so that no task sorts a whole group: totals
    run within slices, then over the slices of each group. ``group`` may be null. ``df`` is
    read three times and should be a narrow stored table.
    """
    slices = max(1, math.isqrt(df.count()))
    sliced = df.withColumn("_slice", F.pmod(F.xxhash64(order), F.lit(slices)))
    within = Window.partitionBy(group, "_slice").orderBy(order)
    rows = sliced.withColumn("_within", F.sum(value).over(
        within.rowsBetween(Window.unboundedPreceding, 0)) - F.col(value))
    before = Window.partitionBy("_group").orderBy("_slice_id")
    totals = (sliced.groupBy(F.col(group).alias("_group"), F.col("_slice").alias("_slice_id"))
              .agg(F.sum(value).alias("_total"))
              .withColumn("_before", F.sum("_total").over(
                  before.rowsBetween(Window.unboundedPreceding, 0)) - F.col("_total")))
    return (rows.join(totals, F.col(group).eqNullSafe(F.col("_group"))
                      & (F.col("_slice") == F.col("_slice_id")))
            .withColumn(out, F.col("_before") + F.col("_within"))
            .drop("_slice", "_slice_id", "_group", "_total", "_before", "_within"))
