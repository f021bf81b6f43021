"""Rule-based quality filtering that also judges the hosts documents come from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riverbed.llm.text import SPACES, let, words
from riverbed.session import materialise

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_HOST_FAILURES = 0.5


def repeated_words(tokens: Column) -> Column:
    """Number of words that lie in a three-word window found at least twice in the array.

    Windows are compared by a 64-bit hash: sorting (hash, position) brings equal ones
    together, and the positions found then add the words they cover beyond the last one.
    """
    def covered(found: Column) -> Column:
        start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
        return F.aggregate(found, start, lambda acc, p: F.struct(
            (acc["n"] + p + 3 - F.greatest(acc["end"], p)).alias("n"), (p + 3).alias("end")),
            lambda acc: acc["n"])

    def repeated(windows: Column) -> Column:
        hits = F.filter(windows, lambda w, i: (w["h"] == F.get(windows, i - 1)["h"])
                        | (w["h"] == F.get(windows, i + 1)["h"]))
        return covered(F.sort_array(F.transform(hits, lambda w: w["at"])))

    def counted(t: Column) -> Column:
        windows = F.transform(F.sequence(F.lit(0), F.size(t) - 3), lambda i: F.struct(
            F.xxhash64(F.get(t, i), F.get(t, i + 1), F.get(t, i + 2)).alias("h"), i.alias("at")))
        return F.when(F.size(t) < 4, F.lit(0)).otherwise(let(F.sort_array(windows), repeated))

    return let(tokens, counted).cast("long")


def duplicate_lines(text: Column) -> Column:
    """Lines holding a word that equal an earlier line of the text."""
    lines = F.filter(F.split(text, "\n", -1), lambda line: F.translate(line, SPACES, "") != "")
    return let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def rule_figures(docs: DataFrame, keep: list[str], text_col: str = "text") -> DataFrame:
    """Figures of each text and whether the text fails the rules; ``keep`` columns stay."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    dense = F.translate(text, SPACES, "")
    measured = docs.select(
        *keep,
        let(words(text), lambda t: F.struct(
            F.size(t).cast("long").alias("n_words"),
            repeated_words(t).alias("n_repeat_words"))).alias("_w"),
        F.length(dense).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        duplicate_lines(text).alias("n_dup_lines"))
    n, repeated = F.col("_w.n_words"), F.col("_w.n_repeat_words")
    return measured.select(
        *keep, n, "word_chars", "n_symbols", "n_dup_lines", repeated,
        ((n < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * n)).alias("base_failed"))


def host_rates(figures: DataFrame, host_col: str) -> DataFrame:
    """Failure rate of each host, shrunk towards the rate of all hosts.

    The beta prior's mean and weight come from the hosts themselves, by the method of
    moments: the less their rates differ beyond chance, the more the prior weighs, so a
    host of few documents is judged mostly by the others.
    """
    hosts = figures.groupBy(F.col(host_col).alias("host")).agg(
        F.count("*").alias("n"), F.sum(F.col("base_failed").cast("long")).alias("failed"))
    total = hosts.agg(F.sum("n").alias("n"), F.sum("failed").alias("failed"),
                      F.count("*").alias("hosts"), F.sum(F.col("n") * F.col("n")).alias("nn"),
                      F.sum(F.col("failed") * F.col("failed") / F.col("n")).alias("ff")).first()
    if not total["n"]:
        return hosts.withColumn("rate", F.lit(0.0))
    mean = total["failed"] / total["n"]
    chance = mean * (1 - mean)
    spread = total["ff"] - total["n"] * mean ** 2 - (total["hosts"] - 1) * chance
    between = spread / max(total["n"] - total["nn"] / total["n"], 1e-9)
    weight = min(max(chance / between - 1, 1.0), 1e6) if between > 0 and chance > 0 else 1e6
    return hosts.withColumn("rate", (F.col("failed") + mean * weight) / (F.col("n") + weight))


def judge_documents(docs: DataFrame, host_col: str, id_col: str = "doc_id",
                    text_col: str = "text", max_host_failures: float = MAX_HOST_FAILURES) -> DataFrame:
    """Keep documents that pass the rules and whose host mostly passes them.

    A text fails with under 50 words, or with more than half of its words in repeated
    three-word windows. A host whose shrunk failure rate exceeds ``max_host_failures``
    loses all its documents. A null host is a host of its own; a null text has no words.
    """
    figures = materialise(rule_figures(
        docs.select(id_col, F.col(host_col).alias("_host"), F.col(text_col).alias("_text")),
        [id_col, "_host"], "_text"), "rule-figures")
    failing = materialise(host_rates(figures, "_host")
                          .filter(F.col("rate") > max_host_failures)
                          .select("host", F.lit(True).alias("_rejected")), "failing-hosts")
    return (figures.join(failing, F.col("_host").eqNullSafe(F.col("host")), "left")
            .withColumn("kept", ~F.col("base_failed") & F.col("_rejected").isNull())
            .drop("_host", "host", "_rejected"))
