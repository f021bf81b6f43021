"""Batch jobs over ``post_messages`` (and ``tracked_terms``).

A micro-batch of the feed is its ``batch_id``; redelivered posts count each time
they arrive. Sliding reports use five-minute windows refreshed every second of
arrival time, computed from per-second panes (see ``operators.windows``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.functions.text import code_points, utf16_length
from riverbed.operators.influence import influence, mention_counts
from riverbed.operators.posts import (
    admitted_posts,
    archive_lines,
    batch_figures,
    mentions,
    parse_posts as parse_feed,
    running_lengths,
    standing_posts,
    track,
)
from riverbed.operators.text import explode_chars, tokenize
from riverbed.operators.windows import sliding_top_k, top_k, tumbling
from riverbed.sources.tables import read_table

# The archive stops once more than this many posts (or characters) are saved.
ARCHIVE_LIMIT = 1000
# Posts shown per micro-batch.
PREVIEW_ROWS = 10
SLIDING_SIZE = "300 seconds"
SLIDING_SLIDE = "1 second"


def posts(spark: SparkSession, tables_dir: str, keep_raw: bool = False) -> DataFrame:
    return parse_feed(read_table(spark, tables_dir, "post_messages"), keep_raw)


def terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "tracked_terms")


def parse_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts of the feed: id, time and text, without keep-alives, notices or broken messages."""
    return posts(spark, tables_dir)


def text_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """UTF-16 length and code points of every post."""
    return posts(spark, tables_dir).select(
        "msg_id", utf16_length(F.col("text")).alias("utf16_length"),
        code_points(F.col("text")).alias("code_points"))


def explode_characters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per code point of every post."""
    return explode_chars(posts(spark, tables_dir), "text", keep=["msg_id"])


def batch_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts and summed UTF-16 length per micro-batch."""
    return batch_figures(posts(spark, tables_dir)).select("batch_id", "n_rows", "n_chars")


def post_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running count, total, mean and maximum length after each micro-batch."""
    return running_lengths(posts(spark, tables_dir))


def post_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten lowest-id posts of every micro-batch."""
    shown = top_k(posts(spark, tables_dir), ["batch_id"], [F.asc("msg_id")], PREVIEW_ROWS)
    return shown.select("batch_id", "msg_id", "text")


def post_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archived posts, whole batches in order, until more than 1000 posts are saved."""
    return archive_lines(posts(spark, tables_dir), ARCHIVE_LIMIT)


def post_archive_chars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archive with one character per line and the quota counted in characters."""
    kept = admitted_posts(posts(spark, tables_dir), code_points(F.col("text")), ARCHIVE_LIMIT)
    return explode_chars(kept, "text", keep=["batch_id", "msg_id"]).select("batch_id", "msg_id", "pos", "ch")


def _post_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tokenize(posts(spark, tables_dir), "text", keep=["msg_id", "arrival_ts", "ts"])


def _trending(words: DataFrame) -> DataFrame:
    return sliding_top_k(words, "arrival_ts", SLIDING_SIZE, SLIDING_SLIDE, "word", 10)


def trending_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten words of every five-minute window of arrival time, one window per second."""
    return _trending(_post_words(spark, tables_dir))


def trending_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten hashtags of every five-minute window of arrival time, one window per second."""
    return _trending(_post_words(spark, tables_dir).where(F.col("word").startswith("#")))


def hashtag_counts_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uses of each hashtag per hour of posting time."""
    tags = _post_words(spark, tables_dir).where(F.col("word").startswith("#"))
    return tumbling(tags.withColumnRenamed("word", "hashtag"), "ts", "1 hour", ["hashtag"])


def track_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts mentioning a tracked term as a whole word, any case, with the term ids."""
    return track(posts(spark, tables_dir), terms(spark, tables_dir)).select("msg_id", "id", "term_ids")


def keyword_mentions_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts mentioning each tracked term per hour of posting time."""
    found = mentions(posts(spark, tables_dir), terms(spark, tables_dir))
    return tumbling(found, "ts", "1 hour", ["term_id", "term"], {"posts": F.count(F.lit(1))})


def influential_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users of the feed with how often others mention them and their share of attention."""
    standing = standing_posts(read_table(spark, tables_dir, "post_messages"), {"author": "$.user.screen_name"})
    ranked = influence(mention_counts(standing.select("author", "text")))
    return ranked.select(F.col("user").alias("screen_name"), "mentions", "score")
