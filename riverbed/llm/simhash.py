"""Near-duplicate texts by SimHash fingerprints, joined on a grid of segment popcounts.

A fingerprint has 64 bits. Each pair of neighbouring bits is a segment, and the number of bits
set in each segment places the fingerprint in a space of 32 small coordinates. A bit that
differs moves one coordinate by at most one, so the Manhattan distance of two points never
exceeds the number of differing bits. The join gathers points in grid cells, drops pairs whose
Manhattan distance is too large, and counts the differing bits of the others.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riverbed.llm.components import closures, components
from riverbed.session import materialise

SHINGLE_WORDS = 3
HASH_SEED = 42
BITS = 3
SHARED_PARTS = 3
BLOCK_POINTS = 1024
SLICE = 1 << 14

EVEN_BITS = 0x5555555555555555


def shingle_hashes(text: bytes, length: int = SHINGLE_WORDS) -> np.ndarray:
    """XXH64 of every run of ``length`` words, repeats included; a shorter text is one run."""
    words = text.lower().split()
    if not words:
        return np.empty(0, np.uint64)
    runs = zip(*(words[i:] for i in range(length))) if len(words) >= length else [words]
    joined = map(b" ".join, runs)
    return np.fromiter(map(xxhash.xxh64_intdigest, joined, repeat(HASH_SEED)), np.uint64,
                       max(1, len(words) - length + 1))


def fingerprint(hashes: np.ndarray) -> int:
    """The bits that are set in over half of ``hashes``, as an unsigned number."""
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), SLICE):
        part = hashes[at:at + SLICE].astype("<u8")
        bits = np.unpackbits(part.view(np.uint8), bitorder="little").reshape(-1, 64)
        for row in range(0, len(bits), 255):  # so many bits add up within a byte
            counts += np.add.reduce(bits[row:row + 255], axis=0, dtype=np.uint8)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(texts: DataFrame) -> DataFrame:
    """``id`` and ``fingerprint`` (as a signed long) of rows with ``id`` and binary ``text``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(shingle_hashes(text.as_py() or b"")) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(np.array(found, np.uint64).view(np.int64))], ["id", "fingerprint"])

    return texts.mapInArrow(run, "id long, fingerprint long")


def segment_counts(bits: Column) -> Column:
    """Popcounts of all two-bit segments, in unary: 0, 1 or 3 in place of each segment.

    Written so, the Manhattan distance of two points is the number of bits that differ.
    """
    low, high = bits.bitwiseAND(EVEN_BITS), F.shiftrightunsigned(bits, 1).bitwiseAND(EVEN_BITS)
    return low.bitwiseOR(high).bitwiseOR(F.shiftleft(low.bitwiseAND(high), 1))


def grid_masks(bits: int, shared: int) -> list[int]:
    """Signed masks of the coordinates that make up a cell, one for each way to choose them.

    The coordinates fall into ``bits + shared`` parts. Points at most ``bits`` apart differ in
    at most so many parts, so they agree in all coordinates of ``shared`` parts.
    """
    edges = [32 * i // (bits + shared) * 2 for i in range(bits + shared + 1)]
    parts = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(parts, shared)]
    return [mask - (1 << 64) if mask >> 63 else mask for mask in masks]


def links(points: DataFrame, bits: int, shared: int = SHARED_PARTS) -> DataFrame:
    """Edges ``a``, ``b`` that connect all points whose fingerprints differ in at most ``bits`` bits.

    ``points`` has distinct ``id`` and ``fingerprint``. A cell with more than ``BLOCK_POINTS``
    points is cut into blocks, and every two blocks are compared in a group of their own. Each
    group returns only as many edges as connect its points.
    """
    masks = F.array(*map(F.lit, grid_masks(bits, shared)))
    cells = points.withColumn("counts", segment_counts(F.col("fingerprint"))).select(
        "id", "fingerprint", "counts", F.posexplode(masks).alias("grid", "mask")).select(
        "id", "fingerprint", "counts", "grid", F.col("counts").bitwiseAND(F.col("mask")).alias("cell"))
    sizes = cells.groupBy(F.col("grid").alias("_grid"), F.col("cell").alias("_cell")).agg(
        F.count("*").alias("size")).filter("size > 1")
    blocks = F.ceil(F.col("size") / BLOCK_POINTS).cast("int")
    groups = (cells.join(sizes, (F.col("grid") == F.col("_grid")) & (F.col("cell") == F.col("_cell")))
              .withColumn("blocks", blocks)
              .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .groupBy("grid", "cell", F.least("block", "other").alias("low"),
                       F.greatest("block", "other").alias("high"))
              .agg(F.sort_array(F.collect_list(F.struct("id", "fingerprint", "counts"))).alias("points")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, prints, counts = (x.to_numpy() for x in batch["points"].flatten().flatten())
            prints, counts = prints.view(np.uint64), counts.view(np.uint64)
            ends = np.cumsum([0, *batch["points"].value_lengths().to_pylist()])
            a, b = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            for start, end in zip(ends, ends[1:]):
                own, marks, places = ids[start:end], prints[start:end], counts[start:end]
                near = np.bitwise_count(places[:, None] ^ places) <= bits
                row, column = np.nonzero(near)
                near[row, column] = np.bitwise_count(marks[row] ^ marks[column]) <= bits
                first = closures(near)
                joined = np.flatnonzero(first != np.arange(len(own)))
                a.append(own[first[joined]])
                b.append(own[joined])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(x), pa.int64()) for x in (a, b)], ["a", "b"])

    return groups.select("points").mapInArrow(run, "a long, b long")


def similar_fingerprints(docs: DataFrame, bits: int = BITS, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """Fingerprint of every document, and the smallest id it is linked to.

    A fingerprint bit is the majority vote of the hashes of all three-word shingles, the letters
    A to Z lower-cased. Documents are linked if their fingerprints differ in at most ``bits``
    bits. Returns a row per row of ``docs``: the id, ``fingerprint`` as 16 hexadecimal digits,
    and ``component_id``, the smallest id reachable over any number of links, its own included.

    A null text, like one without words, has the fingerprint zero and is linked like any other.
    Rows that share an id keep their own fingerprints, and may be linked through the id. A null
    id links nothing and has a null component.
    """
    prints = materialise(fingerprints(docs.select(
        F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))), "fingerprints")
    points = materialise(prints.filter("id IS NOT NULL").groupBy("fingerprint").agg(
        F.min("id").alias("id")), "distinct-fingerprints")
    classes = components(links(points, bits))
    known = points.join(classes, F.col("id") == F.col("node"), "left").select(
        F.col("fingerprint").alias("_print"), F.coalesce("label", "id").alias("component_id"))
    return prints.join(known, F.col("fingerprint") == F.col("_print"), "left").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.when(F.col("id").isNotNull(), F.col("component_id")).alias("component_id"))
