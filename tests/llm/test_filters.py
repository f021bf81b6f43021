"""Quality rules and the quality classifier."""

import re
from collections import Counter

from pyspark.sql import functions as F

from riverbed.llm.quality_model import score_documents
from riverbed.llm.quality_rules import host_rates, judge_documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def figures(text: str) -> tuple:
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    counts, covered = Counter(windows), set()
    for i, w in enumerate(windows):
        if counts[w] > 1:
            covered |= {i, i + 1, i + 2}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(covered),
            len(words) < 50 or 100 * len(covered) > 50 * len(words))


def test_rule_figures_equal_brute_force(docs, no_docs, texts):
    rows = judge_documents(docs, "source", max_host_failures=1.0).collect()
    assert len(rows) == len(texts)
    for r in rows:
        found = tuple(r[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines",
                                     "n_repeat_words", "base_failed"))
        assert found == figures(texts[r["doc_id"]] or ""), r["doc_id"]
        assert r["kept"] == (not r["base_failed"])
    assert judge_documents(no_docs, "source").count() == 0


def test_failing_hosts_lose_their_documents(spark):
    good, bad = " ".join(f"w{i}" for i in range(60)), "short"
    rows = [(i, good if i % 10 else bad, "fine") for i in range(100)]
    rows += [(100 + i, bad if i % 10 else good, None) for i in range(100)]
    rows += [(200, bad, "small")]
    kept = {r["doc_id"]: r["kept"] for r in judge_documents(
        spark.createDataFrame(rows, "doc_id long, text string, host string"), "host").collect()}
    assert sum(kept[i] for i in range(100)) == 90
    assert not any(kept[i] for i in range(100, 201))


def test_small_hosts_shrink_to_the_common_rate(spark):
    rows = [(h, i < f) for h, n, f in (("a", 200, 20), ("b", 200, 60), ("c", 1, 1)) for i in range(n)]
    rates = {r["host"]: r["rate"] for r in host_rates(
        spark.createDataFrame(rows, "h string, base_failed boolean"), "h").collect()}
    assert abs(rates["a"] - 0.1) < 0.02 and abs(rates["b"] - 0.3) < 0.02 and rates["c"] < 0.6


def test_classifier_tells_symbols_from_prose(spark, no_docs):
    rows = [(i, " ".join(f"word{i}{k}" + ("###" if i % 4 == 0 else "") for k in range(30))) for i in range(200)]
    rows += [(200, None), (201, ""), (202, "x " * 30_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("score", F.lit("own"))
    labels = docs.filter("doc_id < 100").select("doc_id", (F.col("doc_id") % 4 != 0).cast("int").alias("good"))
    labels = labels.union(spark.createDataFrame([(5, None), (None, 1), (999, 0)], "doc_id long, good int"))
    scores = {r["doc_id"]: r["score"] for r in score_documents(docs, labels, "good").collect()}
    assert len(scores) == 203 and all(0 <= s <= 1 for s in scores.values())
    assert all((scores[i] >= 0.5) == (i % 4 != 0) for i in range(100, 200))
    assert score_documents(no_docs, labels, "good").count() == 0
    unlabelled = score_documents(docs, labels.limit(0), "good").select("score").distinct().collect()
    assert [r[0] for r in unlabelled] == [0.5]
