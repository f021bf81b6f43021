"""Frequent values in bounded memory, by Spark's own frequent-items sketch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TRACKED = 10_000


def frequent_items(df: DataFrame, column: str, support: float = 0.01) -> DataFrame:
    """Values of ``column`` that hold at least ``support`` of the non-null rows.

    The sketch tracks ``TRACKED`` values per task, whatever the number of distinct ones. It
    never reports less than the true count, and at most 0.05% of all rows more, so no value
    with a true share of ``support`` is missed. Output: ``item, est_total`` (double).
    """
    asked = int(2 / support)
    found = df.where(F.col(column).isNotNull()).agg(
        F.expr(f"approx_top_k(`{column}`, {asked}, {TRACKED})").alias("items"),
        F.count(F.lit(1)).alias("n"))
    return (found.select("n", F.inline("items"))
            .where(F.col("count") >= F.lit(support) * F.col("n"))
            .select("item", F.col("count").cast("double").alias("est_total")))
