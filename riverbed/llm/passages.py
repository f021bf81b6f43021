"""Removal of passages that repeat anywhere in the corpus, exact to the word.

Every window of a fixed number of words gets a Rabin-Karp hash. The hashes are counted by
bucket; each window but the first of its kind is repeated, and repeated windows merge into
maximal intervals of words to remove.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverbed.llm.planes import pack_arrays, unpack_arrays

WINDOW = 20
BASE = 0x9E3779B97F4A7C15 | 1
CHUNK_WORDS = 1_500_000
BUCKET_BYTES = 16 << 20


def window_hashes(codes: np.ndarray, window: int) -> np.ndarray:
    """Rabin-Karp hash, modulo 2**64, of every run of ``window`` codes.

    Hashes of runs of 1, 2, 4 ... codes join to the length wanted, so the cost per window
    grows with the logarithm of its length. Windows that differ in one word never collide.
    """
    mask = (1 << 64) - 1
    doubled, length, power = codes, 1, BASE
    joined, have = None, 0
    while True:
        if window & length:
            if joined is None:
                joined, have = doubled, length
            else:
                n = len(codes) - have - length + 1
                joined = joined[:n] * np.uint64(power) + doubled[have:have + n]
                have += length
        if have == window:
            return joined
        n = max(0, len(doubled) - length)
        doubled = doubled[:n] * np.uint64(power) + doubled[length:length + n]
        length, power = 2 * length, power * power & mask


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread values over all 64 bits, one to one."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


def bucket_of(values: np.ndarray, buckets: int) -> np.ndarray:
    return ((mixed(values) >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)


def pack_places(docs: np.ndarray, starts: np.ndarray) -> list[np.ndarray]:
    """Places in document order as document ids, windows per document and steps between starts."""
    first = np.flatnonzero(np.r_[True, docs[1:] != docs[:-1]]) if len(docs) else np.empty(0, int)
    steps = np.diff(starts, prepend=0)
    steps[first] = starts[first]
    return [docs[first].astype("<i8"), np.diff(np.r_[first, len(docs)]).astype("<u4"),
            steps.astype("<u4")]


def unpack_places(docs: np.ndarray, counts: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    total = np.cumsum(steps.astype(np.int64))
    first = np.r_[0, np.cumsum(counts.astype(np.int64))[:-1]] if len(counts) else np.empty(0, int)
    base = total[first] - steps[first]
    return np.repeat(docs.view(np.int64), counts), total - np.repeat(base, counts)


def split_by(keys: np.ndarray, *columns: np.ndarray) -> Iterator[tuple]:
    """Each distinct key with its rows of ``columns``, rows in their order."""
    if not len(keys):
        return
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    cuts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    for a, b in zip(cuts, [*cuts[1:], len(keys)], strict=True):
        yield int(keys[a]), *(c[order[a:b]] for c in columns)


def later_ones(hashes: np.ndarray, docs: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Mask of the windows whose hash also occurs at an earlier place; rows in any order."""
    order = np.lexsort((starts, docs, hashes))
    h, d, s = hashes[order], docs[order], starts[order]
    first = np.maximum.accumulate(np.where(np.r_[True, h[1:] != h[:-1]], np.arange(len(h)), 0))
    later = np.empty(len(h), bool)
    later[order] = (d != d[first]) | (s != s[first])
    return later


def hash_windows(docs: DataFrame, window: int, buckets: int) -> DataFrame:
    """Windows by hash bucket: places of those first seen in their chunk, and of the repeats.

    A window that occurs many times in one chunk travels once, with its earliest place.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, codes, held = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch["id"].to_pylist(), batch["text"], strict=True):
                words = (text.as_py() or b"").split()
                if doc_id is None or len(words) < window:
                    continue
                ids.append(doc_id)
                codes.append(np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)))
                held += len(words)
                if held > CHUNK_WORDS:
                    yield chunk(ids, codes)
                    ids, codes, held = [], [], 0
        if ids:
            yield chunk(ids, codes)

    def chunk(ids: list[int], codes: list[np.ndarray]) -> pa.RecordBatch:
        lengths = np.array([len(c) for c in codes])
        hashes = window_hashes(np.concatenate(codes), window)
        doc = np.repeat(np.array(ids, np.int64), lengths)[:len(hashes)]
        start = (np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths))[:len(hashes)]
        whole = start + window <= np.repeat(lengths, lengths)[:len(hashes)]
        hashes, doc, start = hashes[whole], doc[whole], start[whole]
        later = later_ones(hashes, doc, start)
        rows = {b: [pack_arrays(h, *pack_places(d, s)), None] for b, h, d, s in split_by(
            bucket_of(hashes[~later], buckets), hashes[~later], doc[~later], start[~later])}
        for b, d, s in split_by(bucket_of(hashes[later], buckets), doc[later], start[later]):
            rows.setdefault(b, [None, None])[1] = pack_arrays(*pack_places(d, s))
        return pa.RecordBatch.from_arrays(
            [pa.array(list(rows), pa.int32()), pa.array([r[0] for r in rows.values()], pa.binary()),
             pa.array([r[1] for r in rows.values()], pa.binary())], ["bucket", "first", "repeats"])

    return docs.mapInArrow(run, "bucket int, first binary, repeats binary")


def repeated_windows(windows: DataFrame, buckets: int) -> DataFrame:
    """Places of all windows that occur earlier too, gathered by bucket of their document."""
    def run(table: pa.Table) -> pa.Table:
        firsts = [unpack_arrays(x) for x in table["first"].drop_null().to_pylist()]
        found = [unpack_places(*unpack_arrays(x)) for x in table["repeats"].drop_null().to_pylist()]
        if firsts:
            hashes = np.concatenate([x[0] for x in firsts])
            places = [unpack_places(*x[1:]) for x in firsts]
            doc, start = (np.concatenate(x) for x in zip(*places, strict=True))
            del firsts, places
            later = later_ones(hashes, doc, start)
            found.append((doc[later], start[later]))
        doc, start = (np.concatenate(x) for x in zip(*found, strict=True))
        order = np.lexsort((start, doc))
        doc, start = doc[order], start[order]
        rows = [(b, pack_arrays(*pack_places(d, s)))
                for b, d, s in split_by(bucket_of(doc.view(np.uint64), buckets), doc, start)]
        return pa.table({"bucket": pa.array([r[0] for r in rows], pa.int32()),
                         "places": pa.array([r[1] for r in rows], pa.binary())})

    return windows.groupBy("bucket").applyInArrow(run, "bucket int, places binary")


def merge_windows(places: DataFrame, window: int) -> DataFrame:
    """Merge repeated windows into maximal intervals: ``_id``, ``_from`` and ``_to`` lists."""
    def run(table: pa.Table) -> pa.Table:
        parts = [unpack_places(*unpack_arrays(x)) for x in table["places"].to_pylist()]
        doc, start = (np.concatenate(x) for x in zip(*parts, strict=True))
        order = np.lexsort((start, doc))
        doc, start = doc[order], start[order]
        opens = np.r_[True, (doc[1:] != doc[:-1]) | (start[1:] > start[:-1] + window)]
        first = np.flatnonzero(opens)
        last = np.r_[first[1:], len(doc)] - 1
        span_doc, begin, end = doc[first], start[first], start[last] + window
        heads = np.flatnonzero(np.r_[True, span_doc[1:] != span_doc[:-1]])
        bounds = pa.array(np.r_[heads, len(span_doc)], pa.int32())
        return pa.table({"_id": pa.array(span_doc[heads], pa.int64()),
                         "_from": pa.ListArray.from_arrays(bounds, pa.array(begin, pa.int32())),
                         "_to": pa.ListArray.from_arrays(bounds, pa.array(end, pa.int32()))})

    return places.groupBy("bucket").applyInArrow(run, "_id long, _from array<int>, _to array<int>")


def repeated_intervals(docs: DataFrame, window: int = WINDOW, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """Word intervals of each document that repeat an earlier passage of ``window`` words.

    Earlier means a smaller document id, or the same document and an earlier start. Rows that
    share an id count as one document; a null id or text has no windows. Returns a row per
    document with repeats: ``_id`` and the parallel lists ``_from`` and ``_to`` (exclusive).
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"),
                        F.col(text_col).cast("binary").alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")),
                  math.ceil(size / BUCKET_BYTES))
    return merge_windows(repeated_windows(hash_windows(texts, window, buckets), buckets), window)


def cut_words(text: bytes, begins: list[int], ends: list[int]) -> tuple[int, int, bytes]:
    """Number of words, of words removed, and the words kept, joined by single spaces."""
    words, kept, at = text.split(), [], 0
    for begin, end in zip(begins, ends, strict=True):
        kept += words[at:begin]
        at = end
    kept += words[at:]
    return len(words), len(words) - len(kept), b" ".join(kept)


def remove_repeats(docs: DataFrame, window: int = WINDOW, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Every document with ``n_words``, ``n_removed`` and ``kept_text``, beside its own columns.

    ``kept_text`` is what is left after ``repeated_intervals`` are cut, its words joined by
    single spaces. Columns of these names are replaced; documents keep their rows even if
    nothing is left.
    """
    own = docs.drop("n_words", "n_removed", "kept_text")
    spans = repeated_intervals(docs, window, id_col, text_col)
    marked = own.join(spans, F.col(id_col).cast("long") == F.col("_id"), "left").drop("_id")
    schema = own.select("*", F.lit(0).cast("long").alias("n_words"),
                        F.lit(0).cast("long").alias("n_removed"), F.lit("").alias("kept_text")).schema
    names = own.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                cut = [cut_words((text or "").encode(), begins or [], ends or []) for text, begins, ends
                       in zip(*(batch[c].to_pylist() for c in (text_col, "_from", "_to")), strict=True)]
                columns = {c: batch[c] for c in names}
                yield pa.RecordBatch.from_pydict(columns | {
                    "n_words": pa.array([c[0] for c in cut], pa.int64()),
                    "n_removed": pa.array([c[1] for c in cut], pa.int64()),
                    "kept_text": pa.array([c[2] for c in cut], pa.binary()).cast(pa.string())})

    return marked.mapInArrow(run, schema)
