"""Streaming jobs: restarts read only new files, stream results equal batch results."""

import datetime as dt
import json

from riverbed.operators.logs import timed_valid_events
from riverbed.operators.posts import parse_posts
from riverbed.session import work_path
from riverbed.sources.files import stream_files
from riverbed.sources.tables import POST_MESSAGES
from riverbed.streaming import jobs

T0 = dt.datetime(2026, 3, 2, 10, 0, 0)


def _line(i, when, status=200, agent="agent/1"):
    # Made-up access-log line for the test.
    stamp = when.strftime("%d/%b/%Y:%H:%M:%S")
    return f'10.0.0.{i % 250} - - [{stamp} +0000] "GET /p{i % 3} HTTP/1.1" {status} {i} "-" "{agent}"'


def _log_rows(start, count, late=False):
    rows = []
    for i in range(start, start + count):
        when = T0 + dt.timedelta(minutes=7 * i) - (dt.timedelta(hours=5) if late else dt.timedelta())
        rows.append((i, T0 + dt.timedelta(seconds=i), "web/a.log", _line(i, when, 200 + (i % 4) * 100)))
    return rows


def _feed_rows(batch, n, start):
    return [(start + i, T0 + dt.timedelta(seconds=start + i), batch,
             json.dumps({"id": start + i, "ts": "2026-03-02T10:00:00Z", "text": f"post {start + i}\nnext"}))
            for i in range(n)]


def test_archive_ends_its_query_once_closed(spark):
    root = work_path(spark, "test-archive-stop")
    spark.createDataFrame(_feed_rows(0, 6, 0) + _feed_rows(1, 5, 6) + _feed_rows(2, 5, 11), POST_MESSAGES) \
        .write.parquet(f"{root}/in/w1")
    run = lambda: jobs.archive_posts(stream_files(spark, f"{root}/in/w*", POST_MESSAGES), f"{root}/archive",
                                     f"{root}/ledger", f"{root}/ckpt", limit=10, trigger="1 second")
    for _ in range(2):
        query = run()
        assert query.awaitTermination(60) and query.exception() is None
        assert {r.msg_id for r in jobs.archived(spark, f"{root}/ledger").collect()} == set(range(11))
