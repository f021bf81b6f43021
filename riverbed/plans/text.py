"""Batch jobs over ``text_lines``: tokens, word counts, lengths and characters.

Counts are partial per task and final after one shuffle on the counted value;
the distinct values, not the rows, cross the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.operators.text import by_frequency, count_by, explode_chars, tokenize, with_lengths
from riverbed.operators.text import distinctive_words as most_distinctive
from riverbed.sources.files import read_lines
from riverbed.sources.tables import read_table

# How many entries of the count table the sample shows.
SAMPLE_SIZE = 20


def text_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "text_lines")


def _tokens(spark: SparkSession, tables_dir: str, normalize: str) -> DataFrame:
    return tokenize(text_lines(spark, tables_dir), keep=["file_name", "line_no"], normalize=normalize)


def tokenize_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every line split at single spaces, case and punctuation kept."""
    return _tokens(spark, tables_dir, "none")


def tokenize_lower(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens lower-cased with the full Unicode mapping."""
    return _tokens(spark, tables_dir, "lower")


def tokenize_letters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens lower-cased and stripped to the letters a to z (empty tokens kept)."""
    return _tokens(spark, tables_dir, "letters")


def raw_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each raw token, most frequent first."""
    return by_frequency(count_by(tokenize_words(spark, tables_dir), "word"), "word")


def count_words(lines: DataFrame) -> DataFrame:
    """Word count of lines (``value``) after lower-casing and keeping a to z, most frequent first."""
    words = tokenize(lines, normalize="letters")
    return by_frequency(count_by(words, "word"), "word")


def word_count_files(spark: SparkSession, folder: str) -> DataFrame:
    """Word count of every line of every text file in ``folder``."""
    return count_words(read_lines(spark, folder))


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word count over the lines of ``text_lines``, most frequent first."""
    return count_words(text_lines(spark, tables_dir).select("value"))


def sample_counts(lines: DataFrame, n: int = SAMPLE_SIZE) -> DataFrame:
    """The first ``n`` lower-cased tokens in code-point order, with their full counts."""
    counts = count_by(tokenize(lines, normalize="lower"), "word")
    return counts.orderBy("word").limit(n)


def word_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twenty entries of the lower-cased word count table, first by code point."""
    return sample_counts(text_lines(spark, tables_dir).select("value"))


def line_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """UTF-16 length and code points of every line."""
    return with_lengths(text_lines(spark, tables_dir)).select(
        "file_name", "line_no", "utf16_length", "code_points")


def file_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line count and summed UTF-16 length per file."""
    lengths = with_lengths(text_lines(spark, tables_dir))
    return lengths.groupBy("file_name").agg(F.count(F.lit(1)).alias("n_lines"),
                                            F.sum("utf16_length").cast("long").alias("n_chars"))


def character_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every code point over all lines."""
    return count_by(explode_chars(text_lines(spark, tables_dir)), "ch")


def distinctive_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten words that set each file apart from the others."""
    files = text_lines(spark, tables_dir).agg(F.count_distinct("file_name")).first()[0]
    return most_distinctive(tokenize_letters(spark, tables_dir).where("word != ''"), "file_name", files)
