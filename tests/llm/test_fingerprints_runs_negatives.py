"""Fingerprint links, periodic runs and hard negatives against brute force; all inputs are made up."""

import random
from itertools import pairwise

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from riverbed.llm import hard_negatives, periodic, simhash


def brute_fingerprint(text):
    words = (text or "").encode().lower().split()
    runs = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(run, 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def brute_links(rows, bits=3):
    """Component of each (id, fingerprint) pair by comparing all with all."""
    label = {i: i for i, _ in rows if i is not None}
    prints = {(i, p) for i, p in rows if i is not None}
    while True:
        new = {i: min(label[j] for j, q in prints for own, p in prints if own == i
                      and (i == j or (p ^ q).bit_count() <= bits)) for i in label}
        if new == label:
            return label
        label = new


def test_fingerprints_and_components_equal_brute_force(spark, docs, no_docs, texts):
    found = {r["doc_id"]: (r["fingerprint"], r["component_id"])
             for r in simhash.similar_fingerprints(docs).collect()}
    prints = {i: brute_fingerprint(t) for i, t in texts.items()}
    label = brute_links(list(prints.items()))
    assert found == {i: (f"{p:016x}", label[i]) for i, p in prints.items()}
    assert simhash.similar_fingerprints(no_docs).count() == 0


def test_rows_without_an_id_link_nothing(spark):
    rows = [(None, "a b c d"), (5, "a b c d"), (5, "A B C D"), (7, None), (8, " ")]
    found = simhash.similar_fingerprints(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"]) for r in found if r["doc_id"]) == [(5, 5), (5, 5), (7, 7), (8, 7)]
    assert [r["component_id"] for r in found if r["doc_id"] is None] == [None]


@pytest.mark.parametrize("block", [4, 1024])
def test_links_find_every_close_pair(spark, monkeypatch, block):
    """Chains and dense groups of fingerprints, some in cells that are cut into blocks."""
    monkeypatch.setattr(simhash, "BLOCK_POINTS", block)
    rng = random.Random(3)
    prints = {rng.getrandbits(64) for _ in range(60)}
    for start in list(prints)[:10]:
        step = start
        for _ in range(12):
            for bit in rng.sample(range(64), rng.randint(1, 4)):
                step ^= 1 << bit
            prints.add(step)
    rows = [(i, p) for i, p in enumerate(sorted(prints))]
    points = spark.createDataFrame([(i, p - (p >> 63 << 64)) for i, p in rows], "id long, fingerprint long")
    found = {r["node"]: r["label"] for r in simhash.components(simhash.links(points, 3)).collect()}
    assert {i: found.get(i, i) for i, _ in rows} == brute_links(rows)


def test_manhattan_distance_is_a_lower_bound(spark):
    rng = random.Random(4)
    values = [0, -1, 1, -(1 << 63)] + [rng.getrandbits(64) - (1 << 63) for _ in range(200)]
    rows = spark.createDataFrame([(v,) for v in values], "v long").select(
        "v", simhash.segment_counts(F.col("v")).alias("counts")).collect()
    for a, b in pairwise(rows):
        pairs = [[(x["v"] >> 2 * i & 3).bit_count() for i in range(32)] for x in (a, b)]
        distance = sum(abs(p - q) for p, q in zip(*pairs, strict=True))
        mask = (1 << 64) - 1
        assert distance == ((a["counts"] ^ b["counts"]) & mask).bit_count() <= ((a["v"] ^ b["v"]) & mask).bit_count()


def brute_runs(words, least_words, least_repeats):
    found = []
    for period in range(1, len(words)):
        same = [words[i] == words[i + period] for i in range(len(words) - period)] + [False]
        start = None
        for i, equal in enumerate(same):
            if equal and start is None:
                start = i
            elif not equal and start is not None:
                length = i + period - start
                smaller = any(all(words[k] == words[k + p] for k in range(start, start + length - p))
                              for p in range(1, period))
                if length >= max(least_words, least_repeats * period) and not smaller:
                    found.append((start, length, period))
                start = None
    return sorted(found, key=lambda run: (run[0], run[2]))


def periodic_text(rng):
    words = rng.choices("ab" if rng.random() < 0.5 else "abcd", k=rng.randint(0, 50))
    for _ in range(rng.randint(0, 2)):
        unit = rng.choices("abcd", k=rng.randint(1, 9))
        at = rng.randint(0, len(words))
        words[at:at] = (unit * 12)[:rng.randint(1, 40)]
    return words


@pytest.mark.parametrize(("least_words", "least_repeats"), [(24, 3), (4, 2), (2, 2), (7, 4)])
def test_periodic_runs_equal_brute_force(least_words, least_repeats):
    rng = random.Random(least_words)
    for _ in range(150):
        texts = [periodic_text(rng) for _ in range(3)]
        found = periodic.runs_of_texts(texts, least_words, least_repeats)
        assert [found.get(n, []) for n in range(3)] == [brute_runs(t, least_words, least_repeats) for t in texts]


def test_collapsed_texts(spark, no_docs, monkeypatch):
    monkeypatch.setattr(periodic, "CHUNK_WORDS", 60)
    rng = random.Random(9)
    texts = {i: "  ".join(periodic_text(rng)) for i in range(60)} | {60: None, 61: "", 62: "x\ty " * 5000}
    rows = [(i, t, "own", "own") for i, t in texts.items()] + [(None, "a " * 30, "own", "own")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, other string")
    found = {r["doc_id"]: r for r in periodic.collapse_runs(docs).collect()}
    assert found[None]["kept_text"] == "a" and found[None]["other"] == "own"
    for i, text in texts.items():
        words = (text or "").split()
        runs = [(0, 10_000, 2)] if i == 62 else brute_runs(words, 24, 3)
        repeated = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert [tuple(r) for r in found[i]["runs"]] == runs
        assert found[i]["n_words"] == len(words)
        assert found[i]["kept_text"] == " ".join(w for k, w in enumerate(words) if k not in repeated)
    assert periodic.collapse_runs(no_docs).count() == 0


def test_packed_products_are_exact():
    rng = np.random.default_rng(1)
    for most in (1, 40, 300, 10 ** 6, 10 ** 8):
        anchors, candidates = rng.integers(-most, most, (5, 64)), rng.integers(-most // 3, most + 1, (11, 64))
        assert (hard_negatives.packed_products(anchors, candidates) == anchors @ candidates.T).all()


def brute_negatives(rows, is_anchor):
    whole = {i: (label, np.floor(256 * np.array(v, np.float64)).astype(np.int64)) for i, v, label in rows
             if i is not None and label is not None and v is not None
             and all(x is not None and np.isfinite(x) for x in v)}
    found = set()
    for anchor, (label, vector) in whole.items():
        if not is_anchor(anchor):
            continue
        order = sorted((-int(vector @ v), i, kind) for i, (kind, v) in whole.items() if i != anchor)
        for score, positive, _ in [x for x in order if x[2] == label][:5]:
            hard = [(i, -s) for s, i, kind in order if kind != label and 80 * -score <= 100 * -s <= 100 * -score]
            found |= {(anchor, positive, n + 1, i, -score, s) for n, (i, s) in enumerate(hard[:5])}
    return found


@pytest.mark.parametrize("blocks", [(8192, 4096), (37, 7)])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, blocks):
    """Vectors with many ties, copies of one vector, nulls, infinite numbers and rare labels."""
    monkeypatch.setattr(hard_negatives, "BLOCK_VECTORS", blocks[0])
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", blocks[1])
    rng = np.random.default_rng(5)
    vectors = np.round(rng.normal(size=(300, 6)) + 0.4, 1).tolist()
    vectors[100:180] = [vectors[100]] * 80
    rows = [(i, v, int(rng.integers(3)) if i else 9) for i, v in enumerate(vectors)]
    rows += [(301, None, 1), (305, [0.5] * 6, None), (310, [float("nan"), *[1.0] * 5], 1), (None, [1.0] * 6, 1),
             (315, [None, *[1.0] * 5], 1), (320, [float("inf")] * 6, 2), (325, [0.0] * 6, 2)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").withColumn("rank", F.lit("own"))
    found = hard_negatives.hard_negatives(table, F.col("vec_id") % 5 == 0)
    exact = [(i, None if v is None else [None if x is None else float(np.float32(x)) for x in v], k) for i, v, k in rows]
    assert {tuple(r) for r in found.collect()} == brute_negatives(exact, lambda i: i % 5 == 0)
    assert hard_negatives.hard_negatives(table.limit(0), F.col("vec_id") % 5 == 0).count() == 0
