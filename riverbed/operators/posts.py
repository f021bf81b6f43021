"""Post operators: parsing the feed, keyword tracking, batch figures and the archive quota."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riverbed.functions.posts import member_type, message_variant, post_fields
from riverbed.operators.common import newest_rows, parsed_once
from riverbed.functions.text import folded, one_line, term_keys, utf16_length, whole_word_pattern
from riverbed.operators.running import admitted_until_quota, running
from riverbed.operators.terms import contained
from riverbed.session import materialise

# Text of tracked terms from which one automaton is built; it takes about 50 times as much memory.
AUTOMATON_BYTES = 4 << 20
# A pass over the posts is worth its cost only for at least this much text of terms.
LEAST_PASS_BYTES = 32 << 10


def parse_posts(messages: DataFrame, keep_raw: bool = False) -> DataFrame:
    """Posts of a feed: ``msg_id, batch_id, arrival_ts, id, ts, text`` (and ``value`` if asked).

    Null values, keep-alives, malformed JSON, delete notices and messages whose
    text is missing or not a string are dropped; redeliveries stay.
    """
    fields = post_fields(F.col("_doc"))
    raw = ["value"] if keep_raw else []
    docs = messages.withColumn("_doc", message_variant(F.col("value")))
    parsed = docs.select("msg_id", "batch_id", "arrival_ts", *raw,
                         *[expr.alias(name) for name, expr in fields.items()])
    return parsed_once(parsed).where("is_post").drop("is_post")


def post_events(messages: DataFrame, members: Mapping[str, str] | None = None) -> DataFrame:
    """Posts with an id, and delete notices: ``id, msg_id, arrival_ts, ts, text, deleted``.

    A notice is one JSON object whose member ``delete`` is an object with an integer ``id``.
    ``members`` names more columns and the JSON paths of the strings in them; they follow.
    """
    members = dict(members or {})
    fields = post_fields(F.col("_doc"))
    notice = F.when(member_type(F.col("_doc"), "$.delete").startswith("OBJECT")
                    & (member_type(F.col("_doc"), "$.delete.id") == "BIGINT"),
                    F.variant_get("_doc", "$.delete.id", "bigint"))
    docs = messages.withColumn("_doc", message_variant(F.col("value")))
    strings = [F.when(member_type(F.col("_doc"), path) == "STRING", F.variant_get("_doc", path, "string")).alias(name)
               for name, path in members.items()]
    parsed = parsed_once(docs.select("msg_id", "arrival_ts", notice.alias("gone"),
                                     *[expr.alias(name) for name, expr in fields.items()], *strings))
    posts = parsed.where("is_post AND id IS NOT NULL").select(
        "id", "msg_id", "arrival_ts", "ts", "text", F.lit(False).alias("deleted"), *members)
    notices = parsed.where("gone IS NOT NULL").select(
        F.col("gone").alias("id"), "msg_id", "arrival_ts", F.lit(None).cast("timestamp").alias("ts"),
        F.lit(None).cast("string").alias("text"), F.lit(True).alias("deleted"))
    return posts.unionByName(notices, allowMissingColumns=True)


def standing_posts(messages: DataFrame, members: Mapping[str, str] | None = None) -> DataFrame:
    """The newest delivery of every post that no notice deletes, with the columns of ``post_events``."""
    return newest_rows(post_events(messages, members), ["id"], ["deleted", "msg_id"]).where("NOT deleted").drop("deleted")


def mentions(posts: DataFrame, terms: DataFrame) -> DataFrame:
    """One row per post and term that its text mentions as a whole word, in any case.

    Columns: those of the post, ``term_id`` and ``term``. Terms without a visible character match
    nothing. The list of terms may have any length: each post is searched in one pass for as many
    terms as make ``AUTOMATON_BYTES`` of text, some 200,000 of them, and longer lists take several
    passes. Posts are never shuffled, and only the pairs found are matched against the whole term.
    """
    keyed = terms.select("term_id", "term", whole_word_pattern(F.col("term")).alias("_pattern"),
                         folded(F.col("term")).alias("_folded")).where(F.size(term_keys(F.col("term"))) > 0)
    n_bytes = keyed.agg(F.sum(F.octet_length("_folded"))).first()[0]
    passes = max(1, ceil((n_bytes or 0) / max(AUTOMATON_BYTES, LEAST_PASS_BYTES)))
    if passes > 1:
        posts, keyed = materialise(posts, "searched-posts"), materialise(keyed, "search-terms")

    def search(number: int) -> DataFrame:
        some = keyed.where(F.pmod(F.xxhash64("_folded"), F.lit(passes)) == number)
        known = [row[0] for row in some.select("_folded").distinct().collect()]
        found = posts.withColumn("_folded", F.explode(contained(folded(F.col("text")), known)))
        return found.join(F.broadcast(some), "_folded")
    pairs = reduce(DataFrame.unionByName, map(search, range(passes)))
    return pairs.where(F.rlike(F.col("text"), F.col("_pattern"))).drop("_pattern", "_folded")


def track(posts: DataFrame, terms: DataFrame) -> DataFrame:
    """Posts mentioning at least one term, with ``term_ids``: the ids ascending, each once.

    ``msg_id`` must be unique in ``posts``.
    """
    others = [c for c in posts.columns if c != "msg_id"]
    return mentions(posts, terms).groupBy("msg_id").agg(
        *[F.any_value(c).alias(c) for c in others],
        F.sort_array(F.collect_set("term_id")).alias("term_ids"))


def batch_figures(posts: DataFrame) -> DataFrame:
    """Per batch: posts, summed UTF-16 length and longest post."""
    lengths = posts.withColumn("length", utf16_length(F.col("text")))
    return lengths.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("length").cast("long").alias("n_chars"),
        F.max("length").cast("long").alias("max_length"))


def running_lengths(posts: DataFrame) -> DataFrame:
    """Running count, total, mean and maximum of post lengths after each batch."""
    figures = batch_figures(posts)
    runs = running(figures, "batch_id", {"n_rows": "sum", "n_chars": "sum", "max_length": "max"})
    return runs.select(
        "batch_id",
        F.col("running_n_rows").alias("n_rows"),
        F.col("running_n_chars").alias("total_chars"),
        (F.col("running_n_chars") / F.col("running_n_rows")).alias("avg_length"),
        F.col("running_max_length").alias("max_length"))


def admitted_posts(posts: DataFrame, units: Column, limit: int) -> DataFrame:
    """Posts of the batches admitted under a quota of ``limit`` units, ``units`` counting a post's.

    Batches are admitted in order, so the archive is all posts up to the last one, and the
    second read of the feed can stop there.
    """
    per_batch = posts.groupBy("batch_id").agg(F.sum(units).alias("n_units")).where("n_units > 0")
    last = admitted_until_quota(per_batch, "batch_id", limit).agg(F.max("batch_id")).first()[0]
    return posts.where(F.col("batch_id") <= F.lit(last))


def archive_lines(posts: DataFrame, limit: int) -> DataFrame:
    """Posts of the batches admitted under a quota of ``limit`` posts: ``batch_id, msg_id, line``."""
    kept = admitted_posts(posts, F.lit(1), limit)
    return kept.select("batch_id", "msg_id", one_line(F.col("text")).alias("line"))
