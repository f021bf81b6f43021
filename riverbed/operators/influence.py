"""Who is heard: mentions between the users of a feed, and the attention that flows along them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riverbed.session import materialise

# An at sign after anything but a name's characters, and the name.
MENTION = "(?<![A-Za-z0-9_])@([A-Za-z0-9_]+)"


def mentioned(text: Column) -> Column:
    """The lower-cased names a text mentions, each once."""
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(MENTION), 1), F.lower))


def mention_counts(posts: DataFrame) -> DataFrame:
    """``source, target, weight``: in how many posts each author mentions each user.

    ``posts`` has ``author`` and ``text``. Every user has a row with a null target, so that none is missing.
    """
    named = materialise(posts.where("author IS NOT NULL").select(
        F.lower("author").alias("source"), mentioned(F.col("text")).alias("names")), "authors")
    pairs = named.select("source", F.explode("names").alias("target")).groupBy("source", "target").agg(
        F.count(F.lit(1)).alias("weight"))
    pairs = materialise(pairs, "mentions")
    users = named.select("source").union(pairs.select("target")).distinct()
    return pairs.where("source != target").unionByName(users, allowMissingColumns=True)


def influence(links: DataFrame, damping: float = 0.85, tolerance: float = 1e-5, rounds_per_job: int = 6) -> DataFrame:
    """Share of attention of every user: ``user, mentions, score``, scores summing to 1.

    A reader at a user goes on to one they mention, in proportion to ``weight``, with probability
    ``damping``, and else to any user; so does a reader at a user who mentions nobody. ``links`` is as from
    ``mention_counts``.

    The score is a series: 1 for each user, and in each round what the last round's share passes on
    along the links. Jumps to any user raise all scores alike, so scaling the sum to 1 at the end
    covers them. Rounds stop once the last adds at most ``tolerance`` to each score, relative to it; all
    later ones together then add about ``damping / (1 - damping)`` times as much. Only that figure and the sum reach the
    driver, and the scores are stored every ``rounds_per_job`` rounds.
    """
    weights = links.where("target IS NOT NULL")
    totals = weights.groupBy("source").agg(F.sum("weight").alias("all"))
    passes = weights.join(totals, "source").select("source", "target", (damping * F.col("weight") / F.col("all")).alias("share"))
    users = links.where("target IS NULL").select("source")
    # A link without a share, from each user to themself, keeps the score so far.
    steps = materialise(passes.unionByName(users.withColumn("target", F.col("source")), allowMissingColumns=True), "steps")

    scores = users.select(F.col("source").alias("user"), F.lit(1.0).alias("score"), F.lit(1.0).alias("last"))
    change = 1.0
    while change > tolerance:
        for _ in range(rounds_per_job):
            passed = F.coalesce(F.col("share") * F.col("last"), F.lit(0.0))
            kept = F.when(F.col("share").isNull(), F.col("score")).otherwise(passed)
            scores = steps.join(scores, steps["source"] == scores["user"]).groupBy(F.col("target").alias("user")).agg(
                F.sum(kept).alias("score"), F.sum(passed).alias("last"))
        scores = materialise(scores, "scores")
        change = scores.agg(F.max(F.col("last") / F.col("score"))).first()[0] or 0.0
    total = scores.agg(F.sum("score")).first()[0]
    heard = weights.groupBy(F.col("target").alias("user")).agg(F.sum("weight").alias("mentions"))
    return scores.join(heard, "user", "left").select(
        "user", F.coalesce("mentions", F.lit(0)).alias("mentions"), (F.col("score") / F.lit(total)).alias("score"))
