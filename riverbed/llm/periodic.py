"""Periodic runs in texts: stretches of words that repeat with a period, and their removal.

The suffixes of a text fall into classes with a common prefix of at least some length. As that
length decreases, classes unite, as in Kruskal's algorithm. Where uniting makes two positions
neighbours within a class and they lie no further apart than their common prefix is long, the
words between them repeat at once: they begin a run whose period is their distance. Every run
is found so exactly once, with its smallest period.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverbed.llm.passages import mixed, window_hashes

LEAST_WORDS = 24
LEAST_REPEATS = 3
CHUNK_WORDS = 400_000

RUNS = "array<struct<start:long,length:long,period:long>>"


def repeats_within(codes: np.ndarray, texts: np.ndarray, window: int) -> np.ndarray:
    """Numbers of the texts in which some window of codes may occur twice; none that has one is left out."""
    hashes = window_hashes(codes, window)
    own = texts[:len(hashes)]
    inside = own == texts[window - 1:]
    own = own[inside]
    hashes = mixed(hashes[inside] + own.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    ordered = np.sort(hashes)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    return np.unique(own[np.isin(hashes, twice)])


def refine(rank: np.ndarray, active: np.ndarray, then: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rank positions ``active`` by their old rank and then by ``then``; returns new ranks and those still shared.

    A rank is the place of the first suffix that has it in the sorted order.
    """
    order = np.lexsort((then, rank[active]))
    active, old, then = active[order], rank[active[order]], then[order]
    opens = np.r_[True, old[1:] != old[:-1]]
    splits = opens | np.r_[True, then[1:] != then[:-1]]
    at = np.arange(len(active))
    group = np.maximum.accumulate(np.where(opens, at, 0))
    part = np.maximum.accumulate(np.where(splits, at, 0))
    new = rank.copy()
    new[active] = old + part - group
    alone = splits & np.r_[splits[1:], True]
    return new, active[~alone]


def common_prefixes(codes: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Neighbours in the sorted order of suffixes that share ``least`` codes or more, and how many they share.

    Every text ends in a code that occurs nowhere else.
    """
    _, first, inverse = np.unique(codes, return_index=True, return_inverse=True)
    sizes = np.bincount(inverse)
    rank = (np.cumsum(sizes) - sizes)[inverse]
    levels, active, step = [rank], np.flatnonzero(sizes[inverse] > 1), 1
    while len(active):
        rank, active = refine(rank, active, rank[active + step])
        levels.append(rank)
        step *= 2
    order = np.empty(len(codes), np.int64)
    order[rank] = np.arange(len(codes))
    left, right = order[:-1], order[1:]
    shared = np.zeros(len(left), np.int64)
    for level in range(len(levels) - 1, -1, -1):
        same = levels[level][left + shared] == levels[level][right + shared]
        shared += same * (1 << level)
    long = shared >= least
    return left[long], right[long], shared[long]


def periodic_runs(codes: np.ndarray, least_words: int, least_repeats: int) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every maximal run of enough words and repeats.

    ``codes`` holds any number of texts, each after a code that occurs nowhere else; one more
    such code ends the last.
    """
    least = max(1, math.ceil(least_words * (least_repeats - 1) / least_repeats))
    left, right, shared = common_prefixes(codes, least)
    order = np.argsort(-shared, kind="stable")
    words, parent, members, runs = codes.tolist(), {}, {}, []

    def find(x: int) -> int:
        while (up := parent.setdefault(x, x)) != x:
            parent[x] = x = parent[up]
        return x

    for a, b, prefix in zip(left[order].tolist(), right[order].tolist(), shared[order].tolist()):
        a, b = find(a), find(b)
        large, small = members.pop(a, None) or [a], members.pop(b, None) or [b]
        if len(large) < len(small):
            a, b, large, small = b, a, small, large
        parent[b] = a
        for place, before, after in zip(small, [-1, *small], [*small[1:], len(words)]):
            at = bisect_left(large, place)
            below, above = large[at - 1] if at else -1, large[at] if at < len(large) else len(words)
            for i, j in ((below, place), (place, above)):
                if before < i and j < after and j - i <= prefix and words[i - 1] != words[j - 1] \
                        and j - i + prefix >= max(least_words, least_repeats * (j - i)):
                    runs.append((i, j - i + prefix, j - i))
        for place in small:
            insort(large, place)
        members[a] = large
    return runs


def runs_of_texts(texts: list[list[bytes]], least_words: int, least_repeats: int) -> dict[int, list[tuple]]:
    """Runs by number of the text, in order of start and period; texts without runs are left out."""
    numbers = defaultdict(count().__next__)
    codes = np.fromiter((numbers[word] for words in texts for word in words), np.int64,
                        sum(map(len, texts)))
    lengths = np.array([len(words) for words in texts])
    begins = np.cumsum(lengths) - lengths
    least = max(1, math.ceil(least_words * (least_repeats - 1) / least_repeats))
    if len(codes) < least:
        return {}
    chosen = repeats_within(codes.astype(np.uint64), np.repeat(np.arange(len(texts)), lengths), least)
    if not len(chosen):
        return {}
    # Codes of their own for each text keep the classes of different texts apart.
    parts, starts, at = [], [], 0
    for n, text in enumerate(chosen.tolist()):
        own = codes[begins[text]:begins[text] + lengths[text]]
        parts += [np.array([-1 - n]), own + n * len(numbers)]
        starts.append(at + 1)
        at += 1 + len(own)
    found = periodic_runs(np.concatenate([*parts, np.array([-1 - len(chosen)])]), least_words, least_repeats)
    out = defaultdict(list)
    for start, length, period in sorted(found, key=lambda run: (run[0], run[2])):
        n = int(np.searchsorted(starts, start, side="right")) - 1
        out[int(chosen[n])].append((start - starts[n], length, period))
    return out


def without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words that no run repeats, joined by single spaces: each run leaves its first period."""
    kept, at = [], 0
    for begin, end in sorted((start + period, start + length) for start, length, period in runs):
        kept += words[at:begin]
        at = max(at, end)
    return b" ".join([*kept, *words[at:]])


def collapse_runs(docs: DataFrame, least_words: int = LEAST_WORDS, least_repeats: int = LEAST_REPEATS,
                  text_col: str = "text") -> DataFrame:
    """Find the periodic runs of every document's words and leave one period of each.

    A run is a stretch of consecutive words in which words one period apart are equal, for the
    smallest such period, and that no neighbouring word extends. It counts if it has at least
    ``least_words`` words and ``least_repeats`` periods. Returns the documents with ``n_words``;
    ``runs``, by start and period, words numbered from 0; and ``kept_text``, the words that
    are outside of all runs or within the first period of those they are in, joined by single
    spaces. Columns of these names are replaced. A null or empty text has no words and no runs;
    each row is judged alone, whatever its id.
    """
    own = docs.drop("n_words", "runs", "kept_text")
    schema = own.select("*", F.lit(0).cast("long").alias("n_words"), F.lit(None).cast(RUNS).alias("runs"),
                        F.lit("").alias("kept_text")).schema
    names = own.columns
    kind = pa.list_(pa.struct([(field, pa.int64()) for field in ("start", "length", "period")]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.binary_length(batch[text_col]).fill_null(0).to_numpy()
            chunks = np.cumsum(sizes) // (4 * CHUNK_WORDS)
            edges = np.flatnonzero(np.r_[True, chunks[1:] != chunks[:-1], True])
            for start, end in zip(edges, edges[1:]):
                yield collapsed(batch.slice(start, end - start))

    def collapsed(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [text.split() for text in batch[text_col].fill_null("").cast(pa.binary()).to_pylist()]
        found = runs_of_texts(texts, least_words, least_repeats)
        kept = [without_repeats(words, found.get(n, [])) for n, words in enumerate(texts)]
        runs = [[dict(zip(("start", "length", "period"), r)) for r in found.get(n, [])] for n in range(len(texts))]
        return pa.RecordBatch.from_pydict({c: batch[c] for c in names} | {
            "n_words": pa.array([len(words) for words in texts], pa.int64()), "runs": pa.array(runs, kind),
            "kept_text": pa.array(kept, pa.binary()).cast(pa.string())})

    return own.mapInArrow(run, schema)
