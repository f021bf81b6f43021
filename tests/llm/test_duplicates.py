"""Near duplicates and repeated passages against brute force."""

import random

import numpy as np
import pytest

from riverbed.llm import ngram_join, passages
from riverbed.llm.components import components


def shingle_sets(texts):
    sets = {}
    for i, t in texts.items():
        words = (t or "").encode().split()
        sets[i] = frozenset(tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))) if words else None
    return sets


def expected_classes(texts, similarity=0.8):
    sets = shingle_sets(texts)
    first = {}
    for i in sorted(sets):
        if sets[i]:
            first.setdefault(sets[i], i)
    reps, links = sorted(first.values()), {i: set() for i in first.values()}
    for n, a in enumerate(reps):
        for b in reps[n + 1:]:
            if len(sets[a] & sets[b]) >= similarity * len(sets[a] | sets[b]) - 1e-9:
                links[a].add(b)
                links[b].add(a)
    label = {i: i for i in reps}
    for _ in reps:
        label = {i: min([label[i], *(label[j] for j in links[i])]) for i in reps}
    return {i: (label[first[s]], first[s], len(links[first[s]])) if s else (i, i, 0) for i, s in sets.items()}


def classes(docs):
    return {r["doc_id"]: (r["class_id"], r["copy_of"], r["n_links"])
            for r in ngram_join.near_duplicates(docs).collect()}


def test_near_duplicates_equal_brute_force(docs, no_docs, texts):
    assert classes(docs) == expected_classes(texts)
    assert ngram_join.near_duplicates(no_docs).count() == 0


def test_large_groups_are_split_and_compared_in_blocks(spark, monkeypatch):
    """Many near copies, and many unrelated texts that share a long passage (all made up)."""
    monkeypatch.setattr(ngram_join, "BUCKET_SETS", 8)
    monkeypatch.setattr(ngram_join, "BLOCK_SETS", 16)
    rng = random.Random(8)
    base, shared = [f"b{i}" for i in range(120)], [f"s{i}" for i in range(60)]
    texts = {}
    for i in range(50):
        copy = list(base)
        for _ in range(i % 3):
            copy[rng.randrange(120)] = f"n{i}"
        texts[i] = " ".join(copy)
    for i in range(50, 110):
        texts[i] = " ".join([*shared, *(f"u{i}-{k}" for k in range(50))])
    texts[110] = texts[60] + " end"
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert classes(docs) == expected_classes(texts)


@pytest.mark.parametrize("unlike_sets", [64, 0])
def test_partner_beside_a_large_group_is_found(spark, monkeypatch, unlike_sets):
    """One set is like a group of copies and like a set that is unlike the group (sketches made up)."""
    monkeypatch.setattr(ngram_join, "BUCKET_SETS", 8)
    monkeypatch.setattr(ngram_join, "UNLIKE_SETS", unlike_sets)
    sketches = [bytes(64)] * 300 + [b"\1" * 12 + bytes(52), b"\1" * 29 + bytes(35)]
    rows = [(i, bytearray(sketch), list(range(11))) for i, sketch in enumerate(sketches)]
    sets = spark.createDataFrame(rows, "id long, sketch binary, paths array<long>")
    found = components(ngram_join.candidate_edges(sets, 0.8)).collect()
    assert {r["node"]: r["label"] for r in found} == dict.fromkeys(range(302), 0)


def test_components(spark):
    edges = spark.createDataFrame([(1, 2), (3, 2), (3, 4), (4, 5), (9, 8), (7, 7)], "a long, b long")
    assert {r["node"]: r["label"] for r in components(edges).collect()} == {
        1: 1, 2: 1, 3: 1, 4: 1, 5: 1, 8: 8, 9: 8, 7: 7}


def brute_force_cut(texts, window):
    seen, out = set(), {}
    for i in sorted(texts):
        words = (texts[i] or "").encode().split()
        removed = [False] * len(words)
        for k in range(len(words) - window + 1):
            run = tuple(words[k:k + window])
            if run in seen:
                removed[k:k + window] = [True] * window
            seen.add(run)
        kept = [w for w, r in zip(words, removed, strict=True) if not r]
        out[i] = (len(words), sum(removed), b" ".join(kept).decode())
    return out


def test_repeats_equal_brute_force(docs, no_docs, texts, monkeypatch):
    monkeypatch.setattr(passages, "CHUNK_WORDS", 3000)
    for window in (5, 20):
        cut = passages.remove_repeats(docs, window)
        found = {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_text"]) for r in cut.collect()}
        assert found == brute_force_cut(texts, window)
    assert passages.remove_repeats(no_docs).count() == 0


def test_rows_of_one_id_keep_their_text(spark):
    text = " ".join(f"w{i}" for i in range(30))
    docs = spark.createDataFrame([(1, text), (1, text), (2, text), (None, text)], "doc_id long, text string")
    removed = sorted((r["doc_id"] or 0, r["n_removed"]) for r in passages.remove_repeats(docs).collect())
    assert removed == [(0, 0), (1, 0), (1, 0), (2, 30)]


def test_window_hashes_join_to_any_length():
    codes = np.random.default_rng(1).integers(0, 1 << 63, 50, dtype=np.uint64)
    for window in (1, 2, 5, 20, 31):
        expected = [sum(int(c) * passages.BASE ** (window - 1 - k) for k, c in enumerate(codes[i:i + window]))
                    % (1 << 64) for i in range(51 - window)]
        assert passages.window_hashes(codes, window).tolist() == expected
    assert len(passages.window_hashes(codes[:3], 20)) == 0
