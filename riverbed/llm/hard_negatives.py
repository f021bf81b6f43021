"""Hard negatives: vectors of another label that score almost as high as a vector of the same label.

Scores are exact inner products of integer vectors, by Kronecker packing: the components of
several candidates, made non-negative by a bias, stand in separate fields of one wide integer.
One multiplication by an anchor's component then serves all of them, and as no field can
overflow into the next, the sums are read from the fields at the end.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riverbed.session import materialise

BLOCK_VECTORS = 8192
BLOCK_ANCHORS = 4096
ANCHORS_AT_ONCE = 256
EXACT_BITS = 53
LONG_FIELDS = 8


def pack(values: np.ndarray, fields: int, width: int) -> np.ndarray:
    """Put each ``fields`` consecutive rows into one row of wide integers, ``width`` bits apart."""
    missing = -len(values) % fields
    rows = np.concatenate([values, np.zeros((missing, values.shape[1]), values.dtype)])
    parts = rows.reshape(-1, fields, values.shape[1])
    return sum(parts[:, j] * (1 << width * j) for j in range(fields))


def packed_products(anchors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Inner product of every anchor with every candidate, exact, as longs.

    Wide integers of up to 53 bits are held in doubles, which represent them exactly, so that
    fast matrix products apply. Where one field needs more bits, they are Python's integers.
    """
    low_a, low_c = int(anchors.min(initial=0)), int(candidates.min(initial=0))
    most = anchors.shape[1] * (int(anchors.max(initial=0)) - low_a) * (int(candidates.max(initial=0)) - low_c)
    width = max(1, most.bit_length())
    kind, whole, fields = ((np.float64, np.int64, EXACT_BITS // width) if width <= EXACT_BITS
                           else (object, object, LONG_FIELDS))
    a, c = anchors.astype(kind) - low_a, candidates.astype(kind) - low_c
    sums = (a @ pack(c, fields, width).T).astype(whole)
    mask = (1 << width) - 1
    biased = np.stack([sums >> width * j & mask for j in range(fields)], axis=2).reshape(len(a), -1)
    own_a, own_c = a.sum(axis=1).astype(whole), candidates.astype(whole).sum(axis=1)
    return (biased[:, :len(c)] + low_c * own_a[:, None] + low_a * own_c).astype(np.int64)


def in_order(scores: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row, column and score of the wanted entries, each row's by falling score, then column.

    The last array says where the entries of each row begin, with their total at the end.
    """
    row, column = np.nonzero(wanted)
    found = scores[row, column]
    order = np.lexsort((column, -found, row))
    return row[order], column[order], found[order], np.searchsorted(row, np.arange(len(scores) + 1))


def positives_in(scores: np.ndarray, same: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """Row, column and score of the ``k`` highest entries of each row where ``same`` holds."""
    held = np.where(same, scores, np.iinfo(np.int64).min)
    least = np.partition(held, -min(k, held.shape[1]), axis=1)[:, -min(k, held.shape[1])]
    row, column, found, begin = in_order(scores, same & (scores >= least[:, None]))
    best = np.arange(len(row)) - begin[row] < k
    return row[best], column[best], found[best]


def negatives_in(scores: np.ndarray, other: np.ndarray, limits: np.ndarray, k: int,
                 percent: int) -> tuple[np.ndarray, ...]:
    """For each row and each of its ``limits``, the ``k`` highest entries from ``percent`` of the limit up to it.

    Missing limits are -1. Returns row, number of the limit, column and score.
    """
    floors = -(-limits * percent // 100)
    lowest = np.where(limits >= 0, floors, np.iinfo(np.int64).max).min(axis=1)
    row, column, found, begin = in_order(
        scores, other & (scores >= lowest[:, None]) & (scores <= limits.max(axis=1)[:, None]))
    out = []
    for n, (limit, floor) in enumerate(zip(limits.T, floors.T)):
        above = np.bincount(row[found > limit[row]], minlength=len(scores))
        first = begin[:-1] + above
        place = np.arange(len(row)) - first[row]
        take = (place >= 0) & (place < k) & (found >= floor[row]) & (limit[row] >= 0)
        out.append((row[take], np.full(take.sum(), n), column[take], found[take]))
    return tuple(map(np.concatenate, zip(*out)))


def table_of(column: pa.ChunkedArray) -> np.ndarray:
    """One row of integers per list."""
    lists = column.combine_chunks()
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def against_anchors(rows: DataFrame, blocks: int, anchors: DataFrame, parts: int,
                    find: Callable[..., Iterator[tuple]], schema: str) -> DataFrame:
    """Compare every block of candidates with every part of the anchors, in a task of their own.

    ``find`` gets the scores, the columns of the anchors and the ids and labels of the block,
    in the order of ids; it yields the columns of ``schema``.
    """
    names = [field.split()[0] for field in schema.split(", ")]

    def run(key: tuple, block: pa.Table, asked: pa.Table) -> pa.Table:
        found = []
        if block.num_rows and asked.num_rows:
            block = block.sort_by("id")
            ids, labels, vectors = (block["id"].to_numpy(), block["label"].to_numpy(), table_of(block["vector"]))
            for at in range(0, asked.num_rows, ANCHORS_AT_ONCE):
                some = asked.slice(at, ANCHORS_AT_ONCE)
                scores = packed_products(table_of(some["vector"]), vectors)
                found.append(find(scores, some, ids, labels))
        columns = [np.concatenate(x) for x in zip(*found)] if found else [np.empty(0, np.int64)] * len(names)
        return pa.table(dict(zip(names, columns)))

    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    stored = rows.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")).withColumn(
        "part", every(parts))
    asked = anchors.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")).withColumn(
        "block", every(blocks))
    return stored.groupBy("block", "part").cogroup(asked.groupBy("block", "part")).applyInArrow(run, schema)


def hard_negatives(vectors: DataFrame, is_anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label", scale: int = 256, positives: int = 5, negatives: int = 5,
                   percent: int = 80) -> DataFrame:
    """For each anchor and each of its nearest vectors of the same label, the hardest of other labels.

    Components are multiplied by ``scale`` and rounded down, and a score is the inner product of
    the resulting integers. An anchor's positives are the ``positives`` other rows of its label
    with the highest scores. The negatives of a positive are rows of other labels that score at
    least ``percent`` per cent of it and no more than it; the ``negatives`` highest are returned.
    Ties go to the smaller id.

    Rows with a null id, label or vector, or with a null or non-finite component, take no part,
    nor do empty vectors. Vectors must have one length, and scores must fit a long. Rows that share an id count as
    one, the least by label and vector. An anchor without positives, or a positive without
    negatives, has no rows; a positive with a negative score has none either.

    Returns ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score`` and ``negative_score``.
    """
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale))
    rows = materialise(
        vectors.filter(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & (F.size(vector_col) > 0) & finite)
        .select(F.col(id_col).cast("long").alias("id"),
                F.struct(F.col(label_col).alias("label"), whole.alias("vector"), is_anchor.alias("anchor")).alias("row"))
        .groupBy("id").agg(F.min("row").alias("row")).select(
            "id", F.xxhash64("row.label").alias("label"), "row.vector", "row.anchor"), "labelled-vectors")
    anchors = rows.filter("anchor").select("id", "label", "vector")
    blocks = max(1, -(-rows.count() // BLOCK_VECTORS))
    parts = max(1, -(-anchors.count() // BLOCK_ANCHORS))
    candidates = rows.select("id", "label", "vector")

    def same_label(scores: np.ndarray, asked: pa.Table, ids: np.ndarray, labels: np.ndarray) -> tuple:
        own, kind = asked["id"].to_numpy(), asked["label"].to_numpy()
        row, column, found = positives_in(
            scores, (kind[:, None] == labels) & (own[:, None] != ids), positives)
        return own[row], ids[column], found

    near = against_anchors(candidates, blocks, anchors, parts, same_label,
                           "anchor_id long, positive_id long, score long")
    order = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "positive_id")
    chosen = (near.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= positives)
              .groupBy(F.col("anchor_id").alias("_anchor"))
              .agg(F.sort_array(F.collect_list(F.struct("place", "positive_id", "score"))).alias("found")))
    padded = lambda field: F.slice(F.concat(F.col(f"found.{field}"), F.array_repeat(
        F.lit(-1).cast("long"), positives)), 1, positives)
    asked = materialise(anchors.join(chosen, F.col("id") == F.col("_anchor")).select(
        "id", "label", "vector", padded("positive_id").alias("positives"), padded("score").alias("limits")), "positives")

    def other_labels(scores: np.ndarray, asked: pa.Table, ids: np.ndarray, labels: np.ndarray) -> tuple:
        own, kind = asked["id"].to_numpy(), asked["label"].to_numpy()
        pairs, limits = table_of(asked["positives"]), table_of(asked["limits"])
        row, n, column, found = negatives_in(scores, kind[:, None] != labels, np.maximum(limits, -1), negatives, percent)
        return own[row], pairs[row, n], ids[column], limits[row, n], found

    hard = against_anchors(candidates, blocks, asked, parts, other_labels,
                           "anchor_id long, positive_id long, negative_id long, positive_score long, "
                           "negative_score long")
    hardest = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return (hard.withColumn("rank", F.row_number().over(hardest)).filter(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
