"""Batch jobs over ``review_messages``, ``profile_cells`` and ``profile_changes``.

Repeated deliveries of a review count each time, as they would on the topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.functions.reviews import decode, message_status
from riverbed.operators.common import newest_rows
from riverbed.operators.history import as_of_join, profile_periods
from riverbed.operators.posts import mentions
from riverbed.operators.profiles import PROFILE_QUALIFIERS, cells_to_rows, lookup, scan_range
from riverbed.operators.reviews import average_rating as mean_rating
from riverbed.operators.reviews import enrich, flatten, hourly_ratings, nest, rating_summary, with_review
from riverbed.operators.together import chosen_together
from riverbed.operators.windows import top_k, tumbling
from riverbed.session import materialise
from riverbed.sources.tables import read_table

# Keys fetched by the lookup report: present, absent, zero-padded and non-numeric ones.
LOOKUP_KEYS = ["1", "7", "30", "31", "1000001", "07", "abc", ""]
# Half-open key range of the range-scan report, compared as bytes.
RANGE_START, RANGE_STOP = "10", "11"
TOP_PRODUCTS = 10
ALSO_REVIEWED = 10


def messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "review_messages")


def cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "profile_cells")


def decode_review_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic position and payload of every message, decoded as UTF-8."""
    return messages(spark, tables_dir).select("topic", "partition", "offset",
                                              decode(F.col("value")).alias("value"))


def review_message_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message with its status: ok, malformed, empty or null."""
    return messages(spark, tables_dir).select("topic", "partition", "offset",
                                              message_status(decode(F.col("value"))).alias("status"))


def flatten_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Well-formed reviews as flat typed rows with the customer id as text."""
    return flatten(messages(spark, tables_dir))


def average_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean star rating over all messages, half-up to two decimals."""
    return mean_rating(with_review(messages(spark, tables_dir), ["star_rating"], []))


def rating_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Well-formed reviews per star rating value, unusable ratings under null."""
    return flatten(messages(spark, tables_dir), ["star_rating"]).groupBy("star_rating").agg(
        F.count(F.lit(1)).alias("total"))


def average_rating_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews, ratings and mean rating of every product."""
    reviews = flatten(messages(spark, tables_dir), ["product_id", "star_rating"]).where(
        F.col("product_id").isNotNull())
    return rating_summary(reviews, ["product_id"])


def average_rating_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean rating and review count per hour of review time."""
    return hourly_ratings(flatten(messages(spark, tables_dir), ["star_rating", "review_date"]))


def hourly_review_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews per product category and hour of review time."""
    reviews = flatten(messages(spark, tables_dir), ["product_category", "review_date"])
    return tumbling(reviews, "review_date", "1 hour", ["product_category"])


def top_products_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most reviewed products of each UTC day."""
    reviews = flatten(messages(spark, tables_dir), ["product_id", "review_date"]).where(
        F.col("review_date").isNotNull() & F.col("product_id").isNotNull())
    day = F.date_from_unix_date(F.floor(F.unix_seconds("review_date") / 86400).cast("int"))
    counts = reviews.groupBy(day.alias("day"), "product_id").agg(F.count(F.lit(1)).alias("total"))
    ranked = top_k(counts, ["day"], [F.desc("total"), F.asc("product_id")], TOP_PRODUCTS)
    return ranked.select("day", F.col("rank").cast("int"), "product_id", "total")


def cells_to_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current profile row per customer key."""
    return cells_to_rows(cells(spark, tables_dir))


def profile_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current cells of a fixed set of keys, including absent and look-alike ones."""
    return lookup(cells(spark, tables_dir), LOOKUP_KEYS)


def profile_range_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current cells of the keys from ``10`` up to, not including, ``11`` in byte order."""
    return scan_range(cells(spark, tables_dir), RANGE_START, RANGE_STOP)


def enrich_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every well-formed review with its customer's current profile, or nulls."""
    return enrich(flatten_reviews(spark, tables_dir), cells_to_profiles(spark, tables_dir))


def review_customer_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every well-formed review and its customer's profile as two nested records."""
    return nest(enrich_reviews(spark, tables_dir))


def reviews_without_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviewing customers with no profile row, with their review counts."""
    reviews = flatten(messages(spark, tables_dir), ["customer_id"]).where(F.col("customer_id").isNotNull())
    # Counting first leaves one row per customer, however many reviews a hot one has.
    per_customer = reviews.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n_reviews"))
    keys = cells_to_profiles(spark, tables_dir).select(F.col("row_key").alias("customer_id"))
    return per_customer.join(keys, "customer_id", "left_anti")


def profile_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which profile each customer had, from when until when, by all writes to the profile store."""
    return profile_periods(cells(spark, tables_dir), read_table(spark, tables_dir, "profile_changes"))


def enrich_reviews_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every well-formed review with the profile its customer had when it was sent, or nulls."""
    sent = materialise(flatten(messages(spark, tables_dir), ["review_id", "customer_id"],
                               keep=["topic", "partition", "offset", "timestamp"]), "reviews-sent")
    periods = materialise(profile_history(spark, tables_dir), "profile-periods")
    found = as_of_join(sent, "customer_id", "timestamp", periods, "row_key", "valid_from", into="period")
    in_force = F.col("period.valid_to").isNull() | (F.col("timestamp") < F.col("period.valid_to"))
    return found.select(*sent.columns, *[F.when(in_force, F.col(f"period.{q}")).alias(q) for q in PROFILE_QUALIFIERS])


def also_reviewed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each product the ten others that most of its reviewers have reviewed too."""
    reviews = flatten(messages(spark, tables_dir), ["customer_id", "product_id"]).dropna()
    pairs = chosen_together(reviews, "customer_id", "product_id", ALSO_REVIEWED)
    return pairs.select(F.col("item").alias("product_id"), "rank", F.col("other").alias("other_product_id"),
                        F.col("people").alias("customers"))


def product_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product titles with the number of reviews of other products that mention them."""
    order = ["timestamp", "topic", "partition", "offset"]
    sent = flatten(messages(spark, tables_dir), ["review_id", "product_title", "review_body"], keep=order)
    latest = materialise(newest_rows(sent.where("review_id IS NOT NULL"), ["review_id"], order).select(
        "product_title", F.col("review_body").alias("text")), "latest-reviews")
    titles = latest.select(F.col("product_title").alias("term")).distinct().where(F.rlike("term", F.lit(r"[\p{L}\p{N}]")))
    found = mentions(latest, titles.withColumn("term_id", F.xxhash64("term")))
    others = found.where(~F.col("term").eqNullSafe(F.col("product_title")))
    return others.groupBy(F.col("term").alias("product_title")).agg(F.count(F.lit(1)).alias("reviews"))
