"""Review parsing, validation, rating means, profiles and enrichment."""

import json

from pyspark.sql import functions as F

from riverbed.functions.reviews import mean_half_up

# Review messages rated 5, 1 and 5; products, customers and words are made up for the test.
REVIEWS = [
    {"marketplace": "DE", "customer_id": 40 + i, "review_id": f"review-{i}", "product_id": f"lamp-{i}",
     "product_title": "Desk lamp", "product_category": "Home", "star_rating": rating,
     "helpful_votes": 0, "total_votes": 2, "vine": "N", "verified_purchase": "Y",
     "review_headline": "On the lamp", "review_body": text, "review_date": "2026-03-02T00:00:00.000-06:00"}
    for i, (rating, text) in enumerate([(5, "Bright."), (1, "Broke at once."), (5, "Warm light.")])
]


def _messages(spark, texts):
    rows = [(None if t is None else t.encode("utf-8"), "product-reviews", 0, i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "value binary, topic string, partition int, offset long")


def test_mean_rounds_half_up_exactly(spark):
    df = spark.createDataFrame([(201, 200), (733, 200), (-201, 200), (11, 3), (5, 0)], "s long, n long")
    got = [r.m for r in df.select(mean_half_up(F.col("s"), F.col("n")).alias("m")).collect()]
    assert got == [1.01, 3.67, -1.01, 3.67, None]


def _cells(spark):
    rows = [
        ("7", "f1", "name", 1, b"Old"), ("7", "f1", "name", 2, "Zoë".encode()), ("7", "f1", "mail", 2, b"z@x"),
        ("7", "f2", "segment", 5, b"gold"), ("100", "f1", "sex", 1, b"F"), ("1000001", "f1", "name", 3, b"N"),
        ("11", "f1", "name", 1, b"E"), ("9", "f1", "name", 1, b"Nine"), ("10", "f1", "phone", 1, b"1"),
        ("10", "f1", "username", 4, b"ten"),
    ]
    return spark.createDataFrame(rows, "row_key string, family string, qualifier string, version long, value binary")


def _reviews(spark, rows):
    reviews = spark.createDataFrame(rows, "customer_id string, review_id string")
    for name in ["marketplace", "product_id", "product_title", "product_category", "vine",
                 "verified_purchase", "review_headline", "review_body"]:
        reviews = reviews.withColumn(name, F.lit(None).cast("string"))
    for name in ["product_parent", "star_rating", "helpful_votes", "total_votes"]:
        reviews = reviews.withColumn(name, F.lit(None).cast("int"))
    return reviews.withColumn("review_date", F.lit(None).cast("timestamp"))
