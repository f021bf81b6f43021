"""Connected components of small relations in memory and of graphs held as tables of edges."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverbed.session import materialise


def closures(near: np.ndarray) -> np.ndarray:
    """For each row of a symmetric relation, the first row it is connected to."""
    labels = np.arange(len(near))
    while True:
        lower = labels.copy()
        for at in range(0, len(near), 512):
            lower[at:at + 512] = np.minimum(lower[at:at + 512], np.where(
                near[at:at + 512], labels, len(near)).min(axis=1))
        if (lower == labels).all():
            return labels
        labels = lower[lower]


def components(edges: DataFrame) -> DataFrame:
    """The smallest id that each node of ``edges`` (``a``, ``b``) can reach: ``node``, ``label``.

    In each round a node joins the one among itself and its neighbours that a hash puts first,
    and edges then lead between the nodes joined, without repeats and loops. As the order is
    another one each time, a fixed share of the nodes is expected to go in every round, even in
    long chains, and later rounds have few edges. Nothing but the question whether edges are
    left reaches the driver.
    """
    links = materialise(edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "edges")
    joined = []
    while not joined or links.head(1):
        place = lambda node: F.struct(F.xxhash64(node, F.lit(len(joined))).alias("order"), F.col(node).alias("node"))
        around = links.union(links.select("b", "a")).groupBy("a").agg(F.min(place("b")).alias("first"))
        joined.append(materialise(around.select(
            F.col("a").alias("node"), F.least("first", place("a"))["node"].alias("next")), "joined"))
        to = lambda end: joined[-1].select(F.col("node").alias(f"_{end}"), F.col("next").alias(f"to_{end}"))
        links = materialise(
            links.join(to("a"), F.col("a") == F.col("_a")).join(to("b"), F.col("b") == F.col("_b"))
            .filter("to_a != to_b").select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b"))
            .distinct(), "edges")
    ends = joined.pop()
    while joined:
        further = ends.select(F.col("node").alias("_node"), F.col("next").alias("_next"))
        ends = joined.pop().join(further, F.col("next") == F.col("_node"), "left").select(
            "node", F.coalesce("_next", "next").alias("next"))
    ends = materialise(ends, "component-members")
    least = ends.groupBy(F.col("next").alias("_next")).agg(F.min("node").alias("label"))
    return ends.join(least, F.col("next") == F.col("_next")).select("node", "label")
