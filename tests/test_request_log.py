"""The request table: each request once and under its day, unusable lines apart, across restarts and replays."""

import datetime as dt
from riverbed.session import work_path
from riverbed.sources.tables import read_table
from riverbed.streaming.request_log import  add_once, read_days


def test_a_replayed_batch_writes_the_same_again(spark):
    table = work_path(spark, "test-days")
    schema = "id long, day date"
    rows = lambda *ids: spark.createDataFrame([(i, dt.date(2026, 3, 1 + i % 3)) for i in ids], schema)
    add_once(rows(), table, "day", "id", 0)
    add_once(rows(1, 2, 2), table, "day", "id", 1)
    for _ in range(2):
        add_once(rows(2, 3, 4, 5), table, "day", "id", 2)
    assert sorted(r["id"] for r in read_days(spark, table, schema).collect()) == [1, 2, 3, 4, 5]
