"""Sharding documents into parts of nearly equal bytes, equal texts together."""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverbed.llm.offsets import running_offsets
from riverbed.session import materialise

ATOMS = 1 << 16


def contiguous_cuts(sizes: list[int], parts: int) -> list[int]:
    """Cut ``sizes`` into ``parts`` runs so that the largest run is as small as possible.

    Returns the first index of every run but the first. The smallest feasible capacity is
    found by binary search, each candidate checked by filling runs greedily. Within that
    capacity the cuts then lie as close as they can to an even share of what is left.
    """
    ends = [0, *accumulate(sizes)]
    n, total = len(sizes), ends[-1]

    def furthest(start: int, capacity: int) -> int:
        return bisect_right(ends, ends[start] + capacity) - 1

    def feasible(capacity: int) -> bool:
        at = 0
        for _ in range(parts):
            at = furthest(at, capacity)
        return at == n

    low, high = max([0, *sizes, -(-total // parts)]), total
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if feasible(middle) else (middle + 1, high)

    earliest = [n]  # earliest[k]: the first index from which k runs can hold all the rest
    for _ in range(parts - 1):
        least = ends[earliest[-1]] - low
        earliest.append(next_at_least(ends, least))
    cuts, at = [], 0
    for left in range(parts, 1, -1):
        even = ends[at] + (total - ends[at]) / left
        near = bisect_right(ends, even) - 1
        if near < n and ends[near + 1] - even < even - ends[near]:
            near += 1
        at = min(max(near, earliest[left - 1], at), furthest(at, low))
        cuts.append(at)
    return cuts


def next_at_least(ends: list[int], least: int) -> int:
    """First index whose running total is ``least`` or more."""
    return bisect_right(ends, least - 1) if least > 0 else 0


def shard_by_bytes(docs: DataFrame, shards: int, id_col: str = "doc_id",
                   text_col: str = "text", overhead: int = 8) -> DataFrame:
    """Assign every document to one of ``shards`` parts of nearly equal bytes.

    Texts are ordered by a hash and gathered into 65,536 atoms, so equal texts share an atom
    and a shard; the atoms' sizes, a table of fixed length, are cut by ``contiguous_cuts``.
    A group of copies larger than an even share makes its shard larger, and the others stay
    even. A size is the text's UTF-8 bytes plus ``overhead``; null counts as an empty text.

    Returns one row per document: the id, ``size``, ``text_crc32``, ``shard`` and ``slot``,
    which numbers the documents of a shard from 0 without gaps. Other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    sized = materialise(docs.select(
        F.col(id_col), (F.octet_length(text) + F.lit(overhead)).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.pmod(F.xxhash64(text), F.lit(ATOMS)).cast("int").alias("_atom")), "shard-sizes")
    sizes = [0] * ATOMS
    for atom, size in sized.groupBy("_atom").agg(F.sum("size")).collect():
        sizes[atom] = size
    cuts = contiguous_cuts(sizes, shards)
    shard = sum((F.when(F.col("_atom") >= c, 1).otherwise(0) for c in cuts), F.lit(0))
    placed = sized.withColumn("shard", shard).drop("_atom").withColumn("_one", F.lit(1).cast("long"))
    return running_offsets(placed, "shard", id_col, "_one", "slot").drop("_one")
