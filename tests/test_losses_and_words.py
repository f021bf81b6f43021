"""Watermark losses and distinctive words on small rows, worked out by hand."""

import datetime as dt
import math

from riverbed.operators.logs import watermark_losses
from riverbed.operators.text import distinctive_words

T0 = dt.datetime(2026, 3, 2, 10, 0, 0)


def test_an_event_is_lost_once_the_watermark_reaches_the_end_of_its_hour(spark):
    at = lambda minutes: T0 + dt.timedelta(minutes=minutes)
    second = lambda n, ms=0: T0 + dt.timedelta(seconds=n, milliseconds=ms)
    # The first second loses nothing, though 11:00 is seen in it before the event of 10:59.
    rows = [(second(0), at(60)), (second(0, 900), at(59)), (second(1), at(59)), (second(1), at(70)), (second(2), at(0))]
    found = watermark_losses(spark.createDataFrame(rows, "arrival_ts timestamp, ts timestamp"), [0, 10, 11])
    assert [tuple(r) for r in found.orderBy("delay_minutes").collect()] == [(0, 5, 2, 0.4), (10, 5, 1, 0.2), (11, 5, 0, 0.0)]
    none = watermark_losses(spark.createDataFrame([], "arrival_ts timestamp, ts timestamp"), [0, 10])
    assert [tuple(r) for r in none.orderBy("delay_minutes").collect()] == [(0, 0, 0, None), (10, 0, 0, None)]


def test_words_of_every_group_set_none_apart(spark):
    words = {"a": "the sea the sea sky", "b": "the sky oak elm", "c": "the"}
    rows = spark.createDataFrame([(g, w) for g, text in words.items() for w in text.split()], "group string, word string")
    found = [tuple(r) for r in distinctive_words(rows, "group", 3, k=2).orderBy("group", "rank").collect()]
    once = round(math.log(3), 6)
    assert found == [("a", 1, "sea", 2, 1, round(2 * math.log(3), 6)), ("a", 2, "sky", 1, 2, round(math.log(1.5), 6)),
                     ("b", 1, "elm", 1, 1, once), ("b", 2, "oak", 1, 1, once)]
    assert distinctive_words(rows.limit(0), "group", 0).count() == 0
