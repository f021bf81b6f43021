"""Text operators: tokens with positions, characters, lengths, counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverbed.functions.text import characters, code_points, letters_only, tokens, utf16_length
from riverbed.operators.windows import top_k
from riverbed.session import materialise

NORMALISE = {
    "none": lambda word: word,
    "lower": F.lower,
    "letters": letters_only,
}


def tokenize(df: DataFrame, text: str = "value", keep: Sequence[str] = (),
             normalize: str = "none") -> DataFrame:
    """One row per token of ``text``: ``*keep, pos`` (0-based, int) and ``word``.

    ``normalize``: ``none`` keeps tokens as they are, ``lower`` lower-cases them
    with the full Unicode mapping, ``letters`` lower-cases and keeps only a-z.
    """
    exploded = df.select(*keep, F.posexplode(tokens(F.col(text))).alias("pos", "word"))
    return exploded.select(*keep, F.col("pos").cast("int").alias("pos"),
                           NORMALISE[normalize](F.col("word")).alias("word"))


def explode_chars(df: DataFrame, text: str = "value", keep: Sequence[str] = ()) -> DataFrame:
    """One row per code point of ``text``: ``*keep, pos`` (0-based) and ``ch``; empty text gives none."""
    exploded = df.select(*keep, F.posexplode(characters(F.col(text))).alias("pos", "ch"))
    return exploded.select(*keep, F.col("pos").cast("int").alias("pos"), "ch")


def with_lengths(df: DataFrame, text: str = "value") -> DataFrame:
    """Add ``utf16_length`` and ``code_points`` of ``text``."""
    return df.withColumns({"utf16_length": utf16_length(F.col(text)),
                           "code_points": code_points(F.col(text))})


def count_by(df: DataFrame, key: str, total: str = "total") -> DataFrame:
    """Occurrences of each value of ``key`` (partial counts per task, then final)."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(total))


def by_frequency(counts: DataFrame, key: str, total: str = "total") -> DataFrame:
    """Total order: most frequent first, ties by key ascending (code-point order)."""
    return counts.orderBy(F.desc(total), F.asc(key))


def distinctive_words(words: DataFrame, group: str, n_groups: int, k: int = 10) -> DataFrame:
    """The ``k`` words that set each group apart: ``group, rank, word, total, files, score``.

    A word's score is its number of occurrences in the group times the logarithm of ``n_groups`` over
    the number of groups with it (``files``). Words of all groups are dropped before anything is joined.
    """
    counts = materialise(words.groupBy(group, "word").agg(F.count(F.lit(1)).alias("total")), "word-counts")
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("files")).where(F.col("files") < n_groups)
    score = F.round(F.col("total") * F.log(F.lit(n_groups) / F.col("files")), 6)
    ranked = top_k(counts.join(spread, "word").withColumn("score", score), [group], [F.desc("score"), F.asc("word")], k)
    return ranked.select(group, "rank", "word", "total", "files", "score")
