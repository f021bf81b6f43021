"""Running totals over an ordered key, computed without a single-task window.

A plain ``sum(...).over(Window.orderBy(k))`` moves every row into one task. Here
rows are grouped into blocks of consecutive keys: block totals are small (one
row per block) and get their own running sum, which is then added to a running
sum inside each block, partitioned by block.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Consecutive key values per block.
BLOCK = 4096

_COMBINE = {"sum": F.sum, "max": F.max}


def running(df: DataFrame, order: str, measures: Mapping[str, str], include_current: bool = True,
            block: int = BLOCK) -> DataFrame:
    """Add ``running_<name>`` for each ``name -> "sum" | "max"`` over rows ordered by ``order``.

    ``order`` must be an integer column, unique per row. With ``include_current``
    false the running value covers earlier rows only (null before the first).
    """
    blocked = df.withColumn("_block", F.floor(F.col(order) / block))
    totals = blocked.groupBy("_block").agg(
        *[_COMBINE[how](name).alias(f"_block_{name}") for name, how in measures.items()])
    earlier = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_block", *[
        _COMBINE[how](f"_block_{name}").over(earlier).alias(f"_before_{name}")
        for name, how in measures.items()])
    upto = -1 if not include_current else 0
    inside = Window.partitionBy("_block").orderBy(order).rowsBetween(Window.unboundedPreceding, upto)
    out = blocked.join(offsets, "_block")
    cols: dict[str, Column] = {}
    for name, how in measures.items():
        local = _COMBINE[how](name).over(inside)
        before = F.col(f"_before_{name}")
        if how == "sum":
            value = F.when(local.isNull() & before.isNull(), None).otherwise(
                F.coalesce(local, F.lit(0)) + F.coalesce(before, F.lit(0)))
        else:
            value = F.greatest(local, before)
        cols[f"running_{name}"] = value
    return out.withColumns(cols).drop("_block", *[f"_before_{n}" for n in measures])


def admitted_until_quota(per_batch: DataFrame, batch: str, limit: int) -> DataFrame:
    """Batches admitted in ascending order while the ``n_units`` of earlier ones total at most ``limit``.

    The first refused batch ends admission, so the result is a prefix of the
    batches holding at least one unit. Output: ``batch, n_units``.
    """
    with_before = running(per_batch, batch, {"n_units": "sum"}, include_current=False)
    return (with_before.where(F.coalesce(F.col("running_n_units"), F.lit(0)) <= limit)
            .select(batch, "n_units"))
