"""Items that the same people choose."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverbed.operators.windows import top_k
from riverbed.session import materialise

PAIRS_PER_TASK = 250_000


def chosen_together(choices: DataFrame, person: str, item: str, k: int = 10, busy: int = 200) -> DataFrame:
    """For each item the ``k`` others with which it shares most people, two at least: ``item, rank, other, people``.

    All pairs of items are listed only for people with at most ``busy`` items. One with more, whose pairs
    would grow with the square of their items, only adds to pairs that others have listed. What then
    remains are pairs of items that several busy people share and nobody else does; the busiest of them
    need not list these. The counts are exact.
    """
    distinct = materialise(choices.select(F.col(person).alias("person"), F.col(item).alias("item")).distinct(), "choices")
    shared = distinct.join(_with_several_people(distinct), "item", "left_semi")
    sizes = shared.groupBy("person").agg(F.count(F.lit(1)).alias("items"))
    sized = materialise(shared.join(sizes, "person"), "sized-choices")
    quiet, active = sized.where(F.col("items") <= busy), sized.where(F.col("items") > busy)

    listed = materialise(_pairs(quiet), "pairs")
    first = active.select("person", F.col("item").alias("a"))
    second = active.select("person", F.col("item").alias("b"))
    added = (listed.select("a", "b").join(first, "a").join(second, ["person", "b"])
             .groupBy("a", "b").agg(F.count(F.lit(1)).alias("more")))
    counted = listed.join(added, ["a", "b"], "left").select(
        "a", "b", (F.col("people") + F.coalesce("more", F.lit(0))).alias("people"))
    others = _shared_pairs(active).join(listed, ["a", "b"], "left_anti")

    pairs = materialise(counted.unionByName(others).where("people > 1"), "counted-pairs")
    both = pairs.select(F.col("a").alias("item"), F.col("b").alias("other"), "people").union(
        pairs.select("b", "a", "people"))
    return top_k(both, ["item"], [F.desc("people"), F.asc("other")], k).select("item", "rank", "other", "people")


def _with_several_people(choices: DataFrame) -> DataFrame:
    return choices.groupBy("item").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("item")


def _shared_pairs(choices: DataFrame) -> DataFrame:
    """Pairs of items that two or more people have, with the number of people who have both.

    People do not list the items of which they are the busiest owner, so the busiest of all list nothing.
    Of those who share a pair, only the busiest can be left out that way: as the busiest owner of ``a`` who
    also has ``b``, or the reverse. That person is added afterwards.
    """
    owners = materialise(choices.groupBy("item").agg(F.max(F.struct("items", "person"))["person"].alias("owner")), "owners")
    rest = materialise(choices.join(owners, "item").where("person != owner").select("person", "item"), "lesser-choices")
    pairs = materialise(_pairs(rest), "busy-pairs")
    for one, other in (("a", "b"), ("b", "a")):
        held = choices.select(F.col("person").alias("owner"), F.col("item").alias(other), F.lit(1).alias(f"{one}_owner"))
        owned = materialise(pairs.join(owners.withColumnRenamed("item", one), one), "owned-pairs")
        pairs = materialise(owned.join(held, ["owner", other], "left").drop("owner"), "checked-pairs")
    left_out = F.coalesce("a_owner", "b_owner", F.lit(0))
    return pairs.select("a", "b", (F.col("people") + left_out).alias("people")).where("people > 1")


def _pairs(choices: DataFrame) -> DataFrame:
    """Pairs of items ``a < b`` of one person, with the number of people who have both.

    The pairs are dealt to as many tasks as their number asks for, since they outgrow the choices.
    """
    sizes = choices.groupBy("person").agg(F.count(F.lit(1)).alias("n"))
    expected = sizes.agg(F.sum(F.expr("n * (n - 1) / 2"))).first()[0] or 0
    first = choices.select("person", F.col("item").alias("a"))
    second = choices.select("person", F.col("item").alias("b"))
    return (first.join(second, "person").where("a < b").select("a", "b")
            .repartition(1 + int(expected) // PAIRS_PER_TASK, "a", "b")
            .groupBy("a", "b").agg(F.count(F.lit(1)).alias("people")))
