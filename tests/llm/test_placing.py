"""Sharding and mixing: balance, completeness and repeatability."""

import random

from pyspark.sql import functions as F

from riverbed.llm import jobs
from riverbed.llm.mixing import mix, mixed_texts, permuted, source_targets
from riverbed.llm.sharding import contiguous_cuts, shard_by_bytes


def largest(sizes: list[int], cuts: list[int]) -> int:
    bounds = [0, *cuts, len(sizes)]
    return max(sum(sizes[a:b]) for a, b in zip(bounds, bounds[1:], strict=False))


def best(sizes: list[int], parts: int) -> int:
    """Smallest possible largest run, by trying every first run."""
    if parts == 1 or not sizes:
        return sum(sizes)
    return min(max(sum(sizes[:k]), best(sizes[k:], parts - 1)) for k in range(len(sizes) + 1))


def test_cuts_are_minimax():
    rng = random.Random(4)
    for _ in range(200):
        sizes = [rng.choice([0, 1, 2, 5, 30]) for _ in range(rng.randint(0, 9))]
        parts = rng.randint(1, 4)
        cuts = contiguous_cuts(sizes, parts)
        assert len(cuts) == parts - 1 and cuts == sorted(cuts)
        assert largest(sizes, cuts) == best(sizes, parts)


def test_shards_are_whole(docs, no_docs, texts):
    rows = shard_by_bytes(docs, 5).collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(texts)
    assert all(r["size"] == len((texts[r["doc_id"]] or "").encode()) + 8 for r in rows)
    shard_of_text = {}
    for r in rows:
        assert shard_of_text.setdefault(texts[r["doc_id"]] or "", r["shard"]) == r["shard"]
    for shard in {r["shard"] for r in rows}:
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    assert shard_by_bytes(no_docs, 5).count() == 0


def test_permutation(spark):
    for n in (1, 2, 7, 100):
        found = spark.range(n).select(permuted(F.col("id"), F.lit(n).cast("long"), F.lit(9))).collect()
        assert sorted(r[0] for r in found) == list(range(n))


def test_targets_reshare_the_excess(spark):
    sources = spark.createDataFrame([("a", 100, 3), ("b", 1000, 1), (None, 1000, 1), ("z", 0, 2)],
                                    "source string, source_size long, weight int")
    targets = {r["source"]: r["target"] for r in source_targets(sources, 1.5).collect()}
    assert targets == {"a": 200.0, "b": 1475.0 + 87.5 * 0, None: 1475.0, "z": 0.0}


def test_mix_takes_words_near_their_targets(docs, no_docs, texts):
    taken, sizes, sources = mix(docs, [3, 1, 2], 1.5, block_words=8)
    words = {i: len((t or "").split()) for i, t in texts.items() if i != 6}
    assert all(r["size"] == words.get(r["doc_id"], r["size"]) for r in sizes.collect())
    rows = taken.collect()
    used = {}
    for r in rows:
        used[r["doc_id"]] = used.get(r["doc_id"], 0) + r["n_words"]
    size = {r["doc_id"]: r["size"] for r in sizes.collect()}
    assert all(n <= 2 * size[i] for i, n in used.items())
    for s in sources.collect():
        total = sum(r["n_words"] for r in rows if r["source"] == s["source"])
        assert abs(total - s["target"]) <= 8 + 0.02 * s["target"]
    again = mix(docs.repartition(5), [3, 1, 2], 1.5, block_words=8)[0].collect()
    assert sorted(map(str, rows)) == sorted(map(str, again))
    assert mix(no_docs, [1], 1.5)[0].count() == 0


def test_mixed_texts_hold_the_words_taken(docs, texts):
    taken = mix(docs, [3, 1, 2], 1.5, block_words=8)[0]
    spans = {}
    for r in taken.collect():
        spans.setdefault((r["doc_id"], r["repeat"]), []).append((r["first_word"], r["n_words"]))
    found = mixed_texts(docs, taken)
    assert found.columns == docs.columns
    expected = []
    for (doc_id, _), parts in spans.items():
        words = [w for w in texts[doc_id].replace(" ", "~").replace("　", "^").split()]
        expected.append((doc_id, [w for a, n in sorted(parts) for w in words[a:a + n]]))
    got = [(r["doc_id"], r["text"].replace(" ", "~").replace("　", "^").split())
           for r in found.collect()]
    assert sorted(got) == sorted(expected)


def test_rows_that_share_an_id_are_taken_one_by_one(spark, tmp_path):
    """The job reports for each row no more than twice its words, whatever its id (rows made up)."""
    rows = [(i, "w " * 273, "s") for i in (1, 1, 1, None, None)] + [(2, "x " * 900, "s"), (3, None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    found = jobs.mix_sources(spark, str(tmp_path)).collect()
    assert sorted((r["doc_id"] or 0, r["size"]) for r in found) == sorted(
        (i or 0, len((t or "").split())) for i, t, _ in rows)
    assert all(r["taken"] <= 2 * r["size"] for r in found)
    assert abs(sum(r["taken"] for r in found) - 1.5 * (5 * 273 + 900)) < 128
