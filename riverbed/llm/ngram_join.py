"""Near-duplicate texts by a Jaccard join on word n-grams, after the chosen-path method.

Every text is the set of its five-word shingles, embedded by min-hashing. Sets that share a
sampled coordinate meet in a bucket; large buckets are split again on further coordinates,
chosen by the path so far, until they are small enough to compare all sets in them. Several
roots repeat the search, so that a pair missed on one path is found on another. What is found
are candidates; whether two texts are linked is decided on their whole shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riverbed.llm.components import closures, components
from riverbed.llm.passages import mixed, window_hashes
from riverbed.session import materialise

SHINGLE_WORDS = 5
SIMILARITY = 0.8
TARGET_RECALL = 0.9995
COORDINATES = 64
BUCKET_SETS = 4096
UNLIKE_SETS = 64
BLOCK_SETS = 256
MARGIN = 0.25

MULTIPLIERS = np.random.default_rng(5).integers(1, 1 << 63, COORDINATES, dtype=np.uint64) * 2 + 1


def shingles(text: bytes, length: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted 64-bit hashes of the text's distinct runs of ``length`` words.

    A shorter text is one shingle; a text without words has none.
    """
    words = text.split()
    if not words:
        return np.empty(0, np.uint64)
    codes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    return np.unique(mixed(window_hashes(codes, min(length, len(codes)))))


def roots_for(recall: float, similarity: float) -> int:
    """Number of root coordinates that finds a pair of ``similarity`` with ``recall``.

    A split sends a set down one path for sure and down a second one half of the time, so a
    pair survives any number of splits with the probability solved for here.
    """
    survival = (1.5 * similarity - 1) / (0.5 * similarity ** 2)
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity * survival))


def embed(docs: DataFrame, roots: int) -> DataFrame:
    """One row per text with words: ``id``, ``set_hash``, ``n``, ``sketch`` and root ``paths``.

    ``sketch`` has a byte for each min-hash coordinate.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["id"].to_pylist(), batch["text"], strict=True):
                found = shingles(text.as_py() or b"")
                if doc_id is None or not len(found):
                    continue
                least = np.full(COORDINATES, ~np.uint64(0))
                for at in range(0, len(found), 2048):
                    part = found[at:at + 2048, None] * MULTIPLIERS
                    least = np.minimum(least, part.min(axis=0))
                least = mixed(least)
                paths = mixed(least[:roots] + np.arange(roots, dtype=np.uint64)).view(np.int64)
                rows.append((doc_id, int(mixed(found).sum().view(np.int64)), len(found),
                             (least >> np.uint64(56)).astype(np.uint8).tobytes(), paths))
            if rows:
                ids, sets, sizes, sketches, paths = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, pa.int64()), pa.array(sets, pa.int64()), pa.array(sizes, pa.int32()),
                     pa.array(sketches, pa.binary()), pa.array(paths, pa.list_(pa.int64()))],
                    ["id", "set_hash", "n", "sketch", "paths"])

    return docs.mapInArrow(run, "id long, set_hash long, n int, sketch binary, paths array<long>")


def agreements(sketches: np.ndarray) -> np.ndarray:
    """Number of equal bytes of every two sketches."""
    columns = np.ascontiguousarray(sketches.T)
    counts = np.zeros((len(sketches), len(sketches)), np.uint8)
    for at in range(0, len(sketches), 256):
        part = counts[at:at + 256]
        for column in columns:
            part += column[at:at + 256, None] == column
    return counts


def sketch_table(sketches: pa.BinaryArray) -> np.ndarray:
    """One row of bytes per sketch, without a copy."""
    _, offsets, data = sketches.buffers()
    if not len(sketches):
        return np.empty((0, COORDINATES), np.uint8)
    start = np.frombuffer(offsets, np.int32)[sketches.offset]
    return np.frombuffer(data, np.uint8, len(sketches) * COORDINATES, start).reshape(-1, COORDINATES)


def listed_sets(lists: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and sketches of each list of sets."""
    ids, sketches = lists.flatten().flatten()
    ids, table = ids.to_numpy(), sketch_table(sketches)
    ends = np.cumsum([0, *lists.value_lengths().to_pylist()])
    for start, end in zip(ends, ends[1:]):
        yield ids[start:end], table[start:end]


def compare_sketches(buckets: DataFrame, least: float) -> DataFrame:
    """Edges that connect the sets of each small bucket whose sketches agree enough."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            for ids, sketches in listed_sets(batch["sets"]):
                agree = agreements(sketches) >= least * COORDINATES
                first = closures(agree)
                joined = first != np.arange(len(ids))
                a.append(ids[first[joined]])
                b.append(ids[joined])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(x), pa.int64()) for x in (a, b)], ["a", "b"])

    return buckets.mapInArrow(run, "a long, b long")


def agreement(left: Column, right: Column) -> Column:
    """Share of equal bytes of two sketches."""
    same = F.aggregate(F.sequence(F.lit(1), F.lit(COORDINATES)), F.lit(0), lambda n, i: n + (
        F.substring(left, i, 1) == F.substring(right, i, 1)).cast("int"))
    return same / COORDINATES


def candidate_edges(sets: DataFrame, similarity: float) -> DataFrame:
    """Search the tree of buckets; edges connect all sets that may be similar.

    ``sets`` has ``id``, ``sketch`` and ``paths``. In buckets of up to ``BUCKET_SETS`` all sets
    are compared. A larger one links its sets to one drawn by a hash, its first, where their
    sketches agree but for ``MARGIN``. What is left to find are partners among the sets unlike the
    first. The share of differing bytes obeys the triangle inequality, so two sketches agree by at
    most 1 less the difference of their agreements with the first. A set that can thus agree enough
    with none of the unlike ones is done. The others are compared with the unlike sets if these are
    at most ``UNLIKE_SETS``, so that a group of near copies ends in one bucket; else the bucket is split.
    The first stands for all sets linked to it, so that a large group adds few edges.
    """
    least = similarity - MARGIN
    nodes = sets.select("id", "sketch", F.explode("paths").alias("path"))
    edges = None
    while True:
        sizes = materialise(nodes.groupBy("path").agg(
            F.count("*").alias("size"), F.min_by("id", F.xxhash64("id")).alias("first"))
            .filter("size > 1")
            .withColumnRenamed("path", "_path"), "bucket-sizes")
        shared = materialise(nodes.join(sizes, F.col("path") == F.col("_path")).drop("_path"), "buckets")
        small = shared.filter(F.col("size") <= BUCKET_SETS).groupBy("path").agg(
            F.collect_list(F.struct("id", "sketch")).alias("sets"))
        found = compare_sketches(materialise(small.select("sets"), "small-buckets"), least)
        edges = found if edges is None else edges.union(found)
        if not sizes.filter(F.col("size") > BUCKET_SETS).head(1):
            return edges
        firsts = sizes.filter(F.col("size") > BUCKET_SETS).join(
            sets.select(F.col("id").alias("_id"), F.col("sketch").alias("first_sketch")),
            F.col("first") == F.col("_id")).select("_path", "first_sketch")
        judged = materialise(
            shared.filter(F.col("size") > BUCKET_SETS).join(
                firsts, F.col("path") == F.col("_path"))
            .withColumn("alike", agreement(F.col("sketch"), F.col("first_sketch")))
            .select("id", "sketch", "path", "first", "alike"), "large-buckets")
        edges = edges.union(judged.filter((F.col("alike") >= least) & (F.col("id") != F.col("first"))).select(
            F.col("first").alias("a"), F.col("id").alias("b")))
        unlike = materialise(judged.filter(F.col("alike") < least).groupBy("path").agg(
            F.count("*").alias("unlike"), F.max("alike").alias("closest"))
            .withColumnRenamed("path", "_path"), "unlike-sets")
        if not unlike.head(1):
            return edges
        rest = judged.join(unlike, F.col("path") == F.col("_path")).filter(
            1 - (F.col("alike") - F.col("closest")) >= least)
        few = rest.filter(F.col("unlike") <= UNLIKE_SETS)
        lists = few.filter(F.col("alike") < least).groupBy("_path").agg(
            F.collect_list(F.struct("id", "sketch")).alias("sets"))
        edges = edges.union(compare_with_lists(materialise(
            few.drop("_path").join(lists, F.col("path") == F.col("_path")).select(
                F.when(F.col("alike") >= least, F.col("first")).otherwise(F.col("id")).alias("id"), "sketch", "sets"),
            "few-unlike"), least))
        if not unlike.filter(F.col("unlike") > UNLIKE_SETS).head(1):
            return edges
        nodes = split(rest.filter(F.col("unlike") > UNLIKE_SETS))


def compare_with_lists(rows: DataFrame, least: float) -> DataFrame:
    """Edges from each row's ``id`` to those of its ``sets`` whose sketches agree enough, once a batch."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            for own, sketch, (ids, sketches) in zip(
                    batch["id"].to_numpy(), sketch_table(batch["sketch"]), listed_sets(batch["sets"]), strict=True):
                near = ids[(sketches == sketch).mean(axis=1) >= least]
                a.append(np.full(len(near), own))
                b.append(near)
            edges = np.unique([np.concatenate(a), np.concatenate(b)], axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in edges], ["a", "b"])

    return rows.mapInArrow(run, "a long, b long").filter("a != b")


def split(nodes: DataFrame) -> DataFrame:
    """Send each set to the buckets of one or two coordinates that its path chooses."""
    one = F.pmod(F.xxhash64("path", F.lit(1)), F.lit(COORDINATES)).cast("int")
    two = F.pmod(one + 1 + F.pmod(F.xxhash64("path", F.lit(2)), F.lit(COORDINATES - 1)).cast("int"),
                 F.lit(COORDINATES))
    second = F.xxhash64("path", F.lit(3)).bitwiseAND(F.lit(1)) == 0
    chosen = F.when(second, F.array(one, two)).otherwise(F.array(one))
    return (nodes.select("id", "sketch", "path", F.explode(chosen).alias("coordinate"))
            .select("id", "sketch", F.xxhash64(
                "path", "coordinate", F.expr("substring(sketch, coordinate + 1, 1)")).alias("path")))


def exact_links(texts: DataFrame, similarity: float) -> DataFrame:
    """Compare the whole shingle sets of each candidate group.

    ``texts`` has ``id``, ``text``, ``label`` and ``size`` of its group. A group beyond
    ``BLOCK_SETS`` is cut into blocks, and every two blocks are compared in a task of their own.
    Returns ``id``, ``first`` (an id it is connected to) and ``links``, counted per block pair.
    """
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingles(text.as_py() or b"").tobytes() for text in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["label"], batch["size"], pa.array(found, pa.binary())],
                ["id", "label", "size", "shingles"])

    blocks = F.ceil(F.col("size") / BLOCK_SETS).cast("int")
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    groups = (texts.mapInArrow(sets, "id long, label long, size long, shingles binary")
              .withColumn("blocks", blocks).withColumn("block", own)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .groupBy("label", F.least("block", "other").alias("low"),
                       F.greatest("block", "other").alias("high"))
              .agg(F.collect_list(F.struct("id", "block", "shingles")).alias("sets")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in batch["sets"]:
                rows = sorted(group.as_py(), key=lambda r: r["id"])
                if len(rows) > 1:
                    yield compare(rows)

    def compare(rows: list[dict]) -> pa.RecordBatch:
        ids, block = np.array([r["id"] for r in rows]), np.array([r["block"] for r in rows])
        found = [np.frombuffer(r["shingles"], np.uint64) for r in rows]
        lengths = np.array([len(f) for f in found])
        _, terms, uses = np.unique(np.concatenate(found), return_inverse=True, return_counts=True)
        shared = np.flatnonzero(uses > 1)
        place = np.full(len(uses), -1)
        place[shared] = np.arange(len(shared))
        holders = np.repeat(np.arange(len(rows)), lengths)
        common = np.zeros((len(rows), len(rows)))
        for at in range(0, len(shared), 16_384):
            some = (place[terms] >= at) & (place[terms] < at + 16_384)
            table = np.zeros((len(rows), min(16_384, len(shared) - at)), np.float32)
            table[holders[some], place[terms[some]] - at] = 1
            common += table @ table.T
        union = lengths[:, None] + lengths - common
        near = common >= similarity * union - 1e-9
        near &= ids[:, None] != ids
        first = closures(near)
        if block.min() != block.max():  # pairs within one block are counted by that block's own task
            near &= block[:, None] != block
        return pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(ids[first], pa.int64()), pa.array(near.sum(1), pa.int64())],
            ["id", "first", "links"])

    return groups.select("sets").mapInArrow(run, "id long, first long, links long")


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY, recall: float = TARGET_RECALL,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose sets of five-word shingles have a Jaccard similarity of at least ``similarity``.

    Returns one row per row of ``docs``: the id; ``class_id``, the smallest id among the
    documents it is linked to directly or through others; ``copy_of``, the smallest id with
    the same shingle set; and ``n_links``, how many other shingle sets are similar. Copies
    of a text count once and are never paired with each other. Texts without words, null
    texts and null ids are linked to nothing. ``recall`` is the chance to find a pair that is
    just similar enough; more similar pairs are found more surely.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    embedded = materialise(embed(texts, roots_for(recall, similarity)), "embedded")
    single = materialise(embedded.groupBy(F.col("set_hash").alias("_set"), F.col("n").alias("_n")).agg(
        F.min("id").alias("id"), F.min_by(F.struct("sketch", "paths"), "id").alias("_embedding"))
        .select("_set", "_n", "id", "_embedding.*"), "distinct-sets")
    copies = single.select("_set", "_n", F.col("id").alias("copy_of"))
    groups = components(candidate_edges(single, similarity))
    sizes = materialise(groups.groupBy("label").agg(F.count("*").alias("size"))
                        .withColumnRenamed("label", "_label"), "group-sizes")
    sized = materialise(groups.join(sizes, F.col("label") == F.col("_label"))
                        .select("node", "label", "size"), "groups")
    links = materialise(exact_links(
        texts.join(sized, F.col("id") == F.col("node")).select("id", "text", "label", "size"),
        similarity), "links")
    classes = components(links.filter("first != id").select(F.col("first").alias("a"), F.col("id").alias("b")))
    counts = links.groupBy("id").agg(F.sum("links").alias("n_links"))
    known = materialise(
        copies.join(classes, F.col("copy_of") == F.col("node"), "left")
        .join(counts, F.col("copy_of") == F.col("id"), "left")
        .select("_set", "_n", "copy_of", F.coalesce("label", "copy_of").alias("class_id"),
                F.coalesce("n_links", F.lit(0)).alias("n_links")), "classes")
    found = embedded.select(F.col("id").alias("_id"), "set_hash", "n").join(
        known, (F.col("set_hash") == F.col("_set")) & (F.col("n") == F.col("_n")))
    own = docs.select(F.col(id_col))
    return own.join(found.dropDuplicates(["_id"]), F.col(id_col).cast("long") == F.col("_id"), "left").select(
        id_col, F.coalesce("class_id", F.col(id_col).cast("long")).alias("class_id"),
        F.coalesce("copy_of", F.col(id_col).cast("long")).alias("copy_of"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))
