"""Profiles over time: periods, and events joined with what was in force at their time."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from riverbed.plans import reviews
from tests.conftest import SF

T0 = dt.datetime(2026, 3, 2, 10, 0, 0)
NAMES = ["row_key", "valid_from", "valid_to", "name", "mail"]


def _at(ms):
    return None if ms is None else dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms)


def test_reviews_get_the_profile_of_their_time(spark):
    found = reviews.enrich_reviews_as_of(spark, SF)
    periods, r = reviews.profile_history(spark, SF).alias("p"), found.alias("r")
    fields = ["name", "birthdate", "mail", "sex", "username"]
    in_force = F.expr("r.customer_id = p.row_key AND p.valid_from <= r.timestamp "
                      "AND (p.valid_to IS NULL OR r.timestamp < p.valid_to)")
    expected = r.join(periods, in_force, "left").select(*[f"r.{c}" for c in found.columns[:6]], *[f"p.{c}" for c in fields])
    assert sorted(map(str, found.collect())) == sorted(map(str, expected.collect()))
    assert found.count() == reviews.flatten_reviews(spark, SF).count()
    assert found.where("name IS NOT NULL").count() > 100
