"""Plan helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def parsed_once(parsed: DataFrame) -> DataFrame:
    """Keep later filters from re-running an expensive parse.

    A filter on parsed columns is pushed below the projection that computes
    them, with the parse inlined once per reference. Passing each row through a
    one-row ``inline`` leaves such filters above it, so every input row is
    parsed once.
    """
    return parsed.select(F.inline(F.array(F.struct(*parsed.columns))))


def newest_rows(rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Per key the row that is highest by ``order``."""
    ranked = Window.partitionBy(*keys).orderBy(*[F.desc(c) for c in order])
    return rows.withColumn("_rank", F.row_number().over(ranked)).where("_rank = 1").drop("_rank")
