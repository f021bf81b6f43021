"""Nearest neighbours by an inverted multi-index: vectors in cells of two half-vector codebooks."""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riverbed.session import materialise


SAMPLE = 20_000
VECTORS_A_CELL = 12.5
VECTORS_A_CENTROID = 20
BLOCK_VECTORS = 16_384
BLOCK_QUERIES = 20_000


def usable(vector: Column) -> Column:
    """Whether a vector is not null, not zero, and holds finite numbers only."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def codebook(points: np.ndarray, size: int, rounds: int = 12) -> np.ndarray:
    """Centroids of ``points`` by k-means from a fixed start."""
    points = np.unique(points, axis=0)
    centres = points[np.random.default_rng(7).permutation(len(points))[:size]]
    for _ in range(rounds):
        nearest = assign(points, centres)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        counts = np.bincount(nearest, minlength=len(centres))
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
    return centres


def assign(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Index of the centroid nearest to each point."""
    return np.argmin((centres ** 2).sum(1) - 2 * points @ centres.T, axis=1)


def centroids_for(size: int, sample: int) -> int:
    """Centroids of each half, for some 12 vectors a cell, as far as ``sample`` vectors can place them."""
    return max(1, round(min(math.sqrt(size / VECTORS_A_CELL), sample / VECTORS_A_CENTROID)))


def share_for(centroids: int) -> float:
    """Share of the index to visit: the finer the cells, the less. Keeps recall near 0.94 without clusters."""
    return min(1.0, 2.4 * centroids ** -0.4)


def stop_score(left: np.ndarray, right: np.ndarray, counts: np.ndarray, needed: int) -> float:
    """Score of the last centroid pair visited when ``needed`` vectors have been passed.

    ``left`` and ``right`` hold the query's inner products with the centroids of each half. A
    heap yields pairs by falling sum: a pair enters when a neighbour of it has been visited.
    """
    a, b = np.argsort(-left, kind="stable"), np.argsort(-right, kind="stable")
    x, y, sizes = left[a].tolist(), right[b].tolist(), counts[np.ix_(a, b)].tolist()
    heap, found, score = [(-x[0] - y[0], 0, 0)], 0, -math.inf
    while heap and found < needed:
        negative, i, j = heapq.heappop(heap)
        score = -negative
        found += sizes[i][j]
        if i + 1 < len(x):
            heapq.heappush(heap, (-x[i + 1] - y[j], i + 1, j))
        if i == 0 and j + 1 < len(y):
            heapq.heappush(heap, (-x[0] - y[j + 1], 0, j + 1))
    return score


def matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten() if hasattr(column, "flatten") else column
    return flat.to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def nearest(vectors: DataFrame, is_query: Column, k: int, id_col: str, vector_col: str,
            visit_share: float | None = None, centroids: int | None = None,
            sample: int = SAMPLE) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query, other than itself.

    ``is_query`` marks the rows that are queries. Codebooks are fitted on at most ``sample``
    vectors; all vectors are indexed. A query visits centroid pairs until they hold
    ``visit_share`` of the index, and at least ``k`` + 1 vectors, and the entries there are ranked
    by exact inner products in double precision. The share sets the balance of recall and work.
    By default ``centroids`` grow with the square root of the index and the share falls with
    them: 45% of 50,000 vectors, 28% of 600,000. Of equal vectors only the
    ``k`` + 1 smallest ids are indexed, as no others can be among the nearest.

    Null, zero or non-finite vectors and rows without an id take no part; vectors must have one
    length. Rows that share an id are never each other's neighbours, and what they find is ranked
    together, so such an id can be listed more than once. Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the smaller id.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_col).cast("long").alias("id"),
                          F.col(vector_col).alias("vector"), is_query.alias("query")
                          ).filter(usable(F.col("vector")) & F.col("id").isNotNull())
    copies = Window.partitionBy("vector").orderBy("id")
    entries = rows.withColumn("_n", F.row_number().over(copies)).filter(F.col("_n") <= k + 1)
    seen = rows.select("vector").orderBy(F.xxhash64("id"), "id").limit(sample).toArrow()
    if not seen.num_rows:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    centroids = centroids or centroids_for(rows.count(), sample)
    visit_share = visit_share or share_for(centroids)
    points = matrix(seen["vector"].combine_chunks())
    half = points.shape[1] // 2
    left, right = codebook(points[:, :half], centroids), codebook(points[:, half:], centroids)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = matrix(batch["vector"])
                cells = assign(x[:, :half], left) * len(right) + assign(x[:, half:], right)
                yield pa.RecordBatch.from_arrays(
                    [batch["id"], batch["vector"], pa.array(cells, pa.int32())],
                    ["id", "vector", "cell"])

    kind = rows.schema["vector"].dataType.simpleString()
    index = materialise(entries.select("id", "vector").mapInArrow(
        place, f"id long, vector {kind}, cell int"), "vector-index")
    counts = np.zeros(len(left) * len(right), np.int64)
    for cell, n in index.groupBy("cell").count().collect():
        counts[cell] = n
    needed = max(math.ceil(visit_share * counts.sum()), k + 1)

    # Cells follow each other in blocks of bounded size; a cell beyond that has several blocks.
    parts = np.maximum(1, -(-counts // BLOCK_VECTORS))
    block, at, room = np.zeros(len(counts), np.int64), 0, BLOCK_VECTORS
    for cell, n in enumerate(counts.tolist()):
        if n > room:
            at, room = at + 1, BLOCK_VECTORS
        block[cell] = at
        at, room = (at + int(parts[cell]), BLOCK_VECTORS) if parts[cell] > 1 else (at, room - n)
    queries = rows.filter("query").select("id", "vector")
    groups = max(1, -(-queries.count() // BLOCK_QUERIES))

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                some = batch.slice(start, 500)
                x = matrix(some["vector"])
                a, b = x[:, :half] @ left.T, x[:, half:] @ right.T
                stops = [stop_score(p, q, counts.reshape(len(left), -1), needed) for p, q in zip(a, b)]
                visited = []
                for p, q, stop in zip(a, b, stops):
                    cells = np.flatnonzero(((p[:, None] + q).ravel() >= stop) & (counts > 0))
                    visited.append(np.unique(np.concatenate(
                        [block[cells]] + [block[c] + np.arange(parts[c]) for c in cells[parts[cells] > 1]])))
                yield pa.RecordBatch.from_arrays(
                    [some["id"], some["vector"], pa.array(stops, pa.float64()),
                     pa.array(visited, pa.list_(pa.int64()))], ["id", "vector", "stop", "blocks"])

    def rank(key: tuple, entries: pa.Table, asked: pa.Table) -> pa.Table:
        out = []
        if entries.num_rows and asked.num_rows:
            ids, cells = entries["id"].to_numpy(), entries["cell"].to_numpy()
            x = matrix(entries["vector"].combine_chunks())
            for start in range(0, asked.num_rows, 128):
                some = asked.slice(start, 128)
                q, own, stop = (matrix(some["vector"].combine_chunks()), some["id"].to_numpy(),
                                some["stop"].to_numpy())
                a, b = q[:, :half] @ left.T, q[:, half:] @ right.T
                near = a[:, cells // len(right)] + b[:, cells % len(right)]
                scores = q @ x.T
                scores[(near < stop[:, None] - 1e-9) | (ids == own[:, None])] = -np.inf
                cut = np.partition(scores, -min(k, len(ids)), axis=1)[:, -min(k, len(ids))]
                cut = cut - 1e-9 * (1 + np.abs(np.where(np.isfinite(cut), cut, 0)))
                r, c = np.nonzero((scores >= cut[:, None]) & np.isfinite(scores))
                exact = np.einsum("ij,ij->i", q[r], x[c])
                order = np.lexsort((ids[c], -exact, r))
                r, c, exact = r[order], c[order], exact[order]
                place = np.arange(len(r)) - np.searchsorted(r, r)
                best = place < k
                out.append((own[r[best]], ids[c[best]], exact[best]))
        found = [np.concatenate(x) for x in zip(*out)] if out else [[], [], []]
        return pa.table({"query_id": pa.array(found[0], pa.int64()),
                         "vec_id": pa.array(found[1], pa.int64()),
                         "score": pa.array(found[2], pa.float64())})

    asked = (queries.mapInArrow(visit, f"id long, vector {kind}, stop double, blocks array<long>")
             .select("id", "vector", "stop", F.explode("blocks").alias("block"),
                     F.pmod(F.xxhash64("id"), F.lit(groups)).alias("part")))
    blocks = spark.createDataFrame(
        [(c, int(block[c]), int(parts[c])) for c in np.flatnonzero(counts).tolist()],
        "cell int, first long, parts long")
    stored = (index.join(F.broadcast(blocks), "cell")  # at most centroids ** 2 rows
              .withColumn("block", F.col("first") + F.pmod(F.xxhash64("id"), F.col("parts")))
              .select("id", "vector", "cell", "block",
                      F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))).alias("part")))
    found = (stored.groupBy("block", "part").cogroup(asked.groupBy("block", "part"))
             .applyInArrow(rank, "query_id long, vec_id long, score double"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
