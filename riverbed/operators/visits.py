"""Grouping events over time: client visits and alarm incidents.

Events of a busy client are ordered within one-hour slots only; what crosses a slot's edge
travels in one row per client and slot, so no task holds all events of a client.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riverbed.operators.running import running

SLOT_SECONDS = 3600


def client_visits(requests: DataFrame, silence_seconds: int = 1800) -> DataFrame:
    """Visits of each client: runs of requests with gaps of at most ``silence_seconds``.

    ``requests`` has ``line_id``, ``ip``, ``ts`` and ``url``, each request once. Output: ``ip,
    visit_start, visit_end, requests, urls, entry_url``; the entry is the url of the lowest
    ``line_id`` at the visit's start.
    """
    micros = F.unix_micros("ts")
    slotted = requests.select("line_id", "ip", "url", micros.alias("at"), F.floor(
        micros / (SLOT_SECONDS * 1_000_000)).alias("slot"))
    own = Window.partitionBy("ip", "slot").orderBy("at")
    slots = slotted.groupBy("ip", "slot").agg(F.max("at").alias("last"))
    over_slots = Window.partitionBy("ip").orderBy("slot")
    previous = slots.select("ip", "slot", F.lag("last").over(over_slots).alias("before"))
    gap = F.col("at") - F.coalesce(F.lag("at").over(own), F.col("before"))
    opened = F.when(gap.isNull() | (gap > silence_seconds * 1_000_000), F.col("at"))
    marked = slotted.join(previous, ["ip", "slot"]).withColumn("opened", opened)
    carried = (marked.groupBy("ip", "slot").agg(F.max("opened").alias("latest"))
               .select("ip", "slot", F.max("latest").over(
                   over_slots.rowsBetween(Window.unboundedPreceding, -1)).alias("carried")))
    upto = own.rangeBetween(Window.unboundedPreceding, 0)
    placed = marked.join(carried, ["ip", "slot"]).withColumn(
        "start", F.coalesce(F.max("opened").over(upto), F.col("carried")))
    by_url = placed.groupBy("ip", "start", "url").agg(
        F.max("at").alias("end"), F.count(F.lit(1)).alias("n"), F.min(F.struct("at", "line_id")).alias("first"))
    return by_url.groupBy("ip", "start").agg(
        F.max("end").alias("end"), F.sum("n").alias("requests"), F.count(F.lit(1)).alias("urls"),
        F.min_by("url", "first").alias("entry_url")).select(
        "ip", F.timestamp_micros("start").alias("visit_start"), F.timestamp_micros("end").alias("visit_end"),
        "requests", "urls", "entry_url")


def log_incidents(alarms: DataFrame, failures: DataFrame, window_seconds: int = 300) -> DataFrame:
    """Longest runs of alarm windows that end one second apart, with the failures behind them.

    ``alarms`` has ``window_end`` (whole seconds, unique) and ``failures``; ``failures`` has the
    ``arrival_ts`` and ``url`` of every failed request. Output: ``first_alarm, last_alarm, alarms,
    peak_failures, failures, worst_url``, ties of the worst url going to the first by text.
    """
    seconds = alarms.select(F.unix_seconds("window_end").alias("at"), F.col("failures").alias("peak"))
    earlier = seconds.select((F.col("at") + 1).alias("at"), F.lit(0).alias("follows"))
    starts = seconds.join(earlier, "at", "left").withColumn("opens", F.coalesce("follows", F.lit(1)))
    runs = running(starts.drop("follows"), "at", {"opens": "sum"}).groupBy("running_opens").agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.count(F.lit(1)).alias("alarms"),
        F.max("peak").alias("peak_failures"))
    covered = runs.select("first", "last", "alarms", "peak_failures", F.explode(
        F.sequence(F.col("first") - window_seconds, F.col("last") - 1)).alias("second"))
    per_url = (failures.groupBy(F.floor(F.unix_micros("arrival_ts") / 1_000_000).alias("second"), "url")
               .agg(F.count(F.lit(1)).alias("n")).join(covered, "second")
               .groupBy("first", "last", "alarms", "peak_failures", "url").agg(F.sum("n").alias("n")))
    return per_url.groupBy("first", "last", "alarms", "peak_failures").agg(
        F.sum("n").alias("failures"), F.min_by("url", F.struct(-F.col("n"), "url")).alias("worst_url")).select(
        F.timestamp_seconds("first").alias("first_alarm"), F.timestamp_seconds("last").alias("last_alarm"),
        "alarms", "peak_failures", "failures", "worst_url")
