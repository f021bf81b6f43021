"""Profile cells stored in key order, for reads that touch only the keys they ask for.

The store is a Parquet table, sorted by key over all its files, in small row groups with Bloom
filters on the key. A range of keys is found by the least and greatest key of each row group,
single keys by the filters too, so a read costs in proportion to what it returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.operators.profiles import cells_to_rows, current_cells
from riverbed.operators.reviews import enrich

ROW_GROUP_BYTES = 1 << 20
MOST_KEYS = 10_000


def write_store(cells: DataFrame, path: str, row_group_bytes: int = ROW_GROUP_BYTES) -> None:
    """Write the current cells as a new store; versions that newer ones replace are left out."""
    (current_cells(cells).repartitionByRange("row_key")
     .sortWithinPartitions("row_key", "family", "qualifier").write
     .option("parquet.block.size", row_group_bytes)
     .option("parquet.bloom.filter.enabled#row_key", "true").parquet(path))


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """All cells of a store. Filters on ``row_key`` reach its row groups."""
    return spark.read.parquet(path)


def cells_of(store: DataFrame, asked: DataFrame, key: str, most_keys: int = MOST_KEYS) -> DataFrame:
    """Cells of the keys in column ``key`` of ``asked``.

    Up to ``most_keys`` keys become a filter that the store's files answer by their indexes. More
    keys are joined, as reading the whole store then costs less than so many lookups.
    """
    wanted = asked.select(F.col(key).alias("row_key")).where("row_key IS NOT NULL").distinct()
    some = [r["row_key"] for r in wanted.limit(most_keys + 1).collect()]
    if len(some) > most_keys:
        return store.join(wanted, "row_key", "left_semi")
    return store.where(F.col("row_key").isin(some))


def enrich_from_store(reviews: DataFrame, store: DataFrame, most_keys: int = MOST_KEYS) -> DataFrame:
    """Attach the current profiles to ``reviews``, reading only those of their customers.

    Returns the same rows as ``enrich`` with the profiles of the whole store. ``reviews`` is read
    twice and should be stored or a micro-batch.
    """
    return enrich(reviews, cells_to_rows(cells_of(store, reviews, "customer_id", most_keys)))
