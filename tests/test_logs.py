"""Access-log grammar, request times, request records, outcomes, windows and alarms."""

import datetime as dt
import random

import pandas as pd
from pyspark.sql import functions as F

from riverbed.operators.logs import parse_logs, with_log_time, with_outcome, with_request_record, with_request_url
from riverbed.operators.sketches import frequent_items
from riverbed.operators.visits import client_visits, log_incidents
from riverbed.operators.windows import sliding_sums, sliding_top_k, tumbling
from riverbed.plans.logs import failure_alarm, status_mix_by_agent, top_referers_hourly

# Log lines below are made up for the test.
GOOD = '10.0.0.1 - u1 [02/Mar/2026:10:00:00 +0000] "GET /a HTTP/1.1" 200 512 "-" "agent/1"'


def _logs(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "line_id long, value string")


def _parsed(spark, values, **kw):
    df = with_log_time(parse_logs(_logs(spark, values)), **kw)
    return [r.asDict() for r in df.orderBy("line_id").collect()]


def test_grammar_rejects_hosts_ipv6_and_missing_fields(spark):
    bad = [
        GOOD.replace("10.0.0.1", "host.example.com"),
        GOOD.replace("10.0.0.1", "2001:db8::1"),
        '10.0.0.1 - - [02/Mar/2026:10:00:00 +0000] "GET / HTTP/1.1" 200 5',
        GOOD + " trailing",
        "", "   ", "garbage",
    ]
    rows = _parsed(spark, bad)
    assert [r["matched"] for r in rows] == [False] * len(bad)
    assert all(r["ip"] is None and r["status"] is None and r["agent"] is None for r in rows)


def test_grammar_accepts_missing_ip_odd_octets_and_dash_bytes(spark):
    rows = _parsed(spark, [GOOD.replace("10.0.0.1", ""), GOOD.replace("10.0.0.1", "999.1.1.1"),
                           GOOD.replace(" 512 ", " - ")])
    assert [r["matched"] for r in rows] == [True, True, True]
    assert rows[0]["ip"] is None and rows[1]["ip"] == "999.1.1.1" and rows[2]["bytes"] == "-"
    assert rows[0]["time_raw"] == "[02/Mar/2026:10:00:00 +0000]" and rows[0]["request"] == "GET /a HTTP/1.1"


def test_request_time_offset_is_dropped_or_applied(spark):
    lines = [GOOD, GOOD.replace("+0000", "-0600")]
    plain = [r["ts"] for r in _parsed(spark, lines)]
    true = [r["ts"] for r in _parsed(spark, lines, honor_offset=True)]
    assert plain[0] == plain[1] == dt.datetime(2026, 3, 2, 10, 0)
    assert true[1] - true[0] == dt.timedelta(hours=6)


def test_bad_request_times_are_null(spark):
    lines = [GOOD.replace("02/Mar/2026:10:00:00 +0000", t) for t in [
        "02/Mar/2026:10:00:00", "32/Mar/2026:10:00:00 +0000", "2/Mar/2026:10:00:00 +0000",
        "02/March/2026:10:00:00 +0000", "30/Feb/2026:10:00:00 +0000", "02/Mar/2026:24:00:00 +0000"]]
    assert [r["ts"] for r in _parsed(spark, lines)] == [None] * 6
    assert _parsed(spark, [GOOD.replace("+0000", "+00:00")], honor_offset=True)[0]["ts"] is None


def test_urls_records_and_sentinels(spark):
    lines = [GOOD, GOOD.replace("GET /a HTTP/1.1", "GET /a"), GOOD.replace("GET /a HTTP/1.1", "-"), "junk"]
    df = with_request_url(with_request_record(parse_logs(_logs(spark, lines)))).orderBy("line_id")
    rows = df.select("url", "status_code", "agent_text", F.col("url").alias("u")).collect()
    strict = [r.url for r in with_request_url(parse_logs(_logs(spark, lines))).orderBy("line_id").collect()]
    records = [r.url for r in with_request_record(parse_logs(_logs(spark, lines))).orderBy("line_id").collect()]
    assert strict == ["/a", "error!", "error!", "error!"]
    assert records == ["/a", "/a", "[error]", "error"]
    assert [r.status_code for r in rows] == [200, 200, 200, 0]
    assert [r.agent_text for r in rows][-1] == "error"
    as_written = with_request_record(parse_logs(_logs(spark, lines)), "request").orderBy("line_id").collect()
    assert as_written[0].agent_text == "GET /a HTTP/1.1" and as_written[3].agent_text == "error"


def test_status_classes(spark):
    codes = [199, 200, 299, 300, 404, 500, 599, 600]
    lines = [GOOD.replace(" 200 ", f" {c} ") for c in codes] + ["junk"]
    out = [r.outcome for r in with_outcome(parse_logs(_logs(spark, lines))).orderBy("line_id").collect()]
    assert out == ["Other", "Success", "Success", "Other", "Other", "Failure", "Failure", "Other", "Other"]


def test_status_mix_by_agent_counts_classes_per_agent(spark, tmp_path):
    codes = [200, 204, 404, 500, 301]
    lines = ([GOOD.replace(" 200 ", f" {c} ") for c in codes]
             + [GOOD.replace('"agent/1"', '"bot/2"').replace(" 200 ", " 503 "),
                GOOD.replace('"agent/1"', '""'), GOOD, "junk"])
    _logs(spark, lines).write.parquet(str(tmp_path / "log_lines.parquet"))
    rows = [r.asDict() for r in status_mix_by_agent(spark, str(tmp_path)).collect()]
    assert [r["agent"] for r in rows] == ["agent/1", "", "bot/2"]
    first = rows[0]
    assert (first["requests"], first["success"], first["client_errors"], first["server_errors"]) == (6, 3, 1, 1)
    assert first["success_share"] == 0.5 and abs(first["client_error_share"] - 1 / 6) < 1e-12
    assert rows[2]["server_error_share"] == 1.0 and rows[2]["success"] == 0


def test_top_referers_hourly_keeps_ten_and_breaks_ties_by_text(spark, tmp_path):
    refs = [f"http://r{i:02d}/" for i in range(12)]
    lines = ([GOOD.replace('"-"', f'"{r}"') for r in refs] + [GOOD] * 3
             + [GOOD.replace('"-"', '"http://r05/"'), GOOD.replace("10:00:00", "11:00:00"), "junk"])
    _logs(spark, lines).write.parquet(str(tmp_path / "log_lines.parquet"))
    rows = top_referers_hourly(spark, str(tmp_path)).orderBy("window_start", "rank").collect()
    first = [(r["rank"], r["referer"], r["total"]) for r in rows if r["window_start"].hour == 10]
    assert first[:2] == [(1, "-", 3), (2, "http://r05/", 2)]
    assert [r for _, r, _ in first[2:]] == [f"http://r{i:02d}/" for i in (0, 1, 2, 3, 4, 6, 7, 8)]
    assert [(r["rank"], r["referer"], r["total"]) for r in rows if r["window_start"].hour == 11] == [(1, "-", 1)]


def test_alarm_states(spark):
    windows = spark.createDataFrame(
        [(dt.datetime(2026, 3, 2), dt.datetime(2026, 3, 2, 0, 5), s, f) for s, f in
         [(50, 50), (68, 34), (67, 34), (0, 101)]],
        "window_start timestamp, window_end timestamp, successes long, failures long")
    rows = failure_alarm(windows).collect()
    assert [r.state for r in rows] == ["INSUFFICIENT", "OK", "ALARM", "ALARM"]
    assert rows[3].ratio is None and abs(rows[1].ratio - 0.5) < 1e-12
    as_written = failure_alarm(windows, count_successes=False).collect()
    assert [r.state for r in as_written] == ["INSUFFICIENT", "INSUFFICIENT", "INSUFFICIENT", "ALARM"]
    assert all(r.successes == 0 and r.ratio is None for r in as_written)


def _events(spark, rows):
    return spark.createDataFrame(rows, "ts timestamp, key string")


def test_window_ends_are_exclusive(spark):
    t0 = dt.datetime(2026, 3, 2, 0, 0, 0)
    df = _events(spark, [(t0 + dt.timedelta(seconds=300), "a"), (t0 + dt.timedelta(hours=1), "b")])
    hourly = tumbling(df, "ts", "1 hour", ["key"]).orderBy("key").collect()
    assert hourly[1].window_start == t0 + dt.timedelta(hours=1)
    sliding = sliding_sums(df, "ts", 300, 1, ["key"], {"total": F.lit(1)}).where("key = 'a'")
    ends = sorted(r.window_end for r in sliding.collect())
    assert ends[0] == t0 + dt.timedelta(seconds=301) and ends[-1] == t0 + dt.timedelta(seconds=600)
    assert len(ends) == 300


def _brute_top(rows, k=10):
    out = []
    secs = [(int(ts.replace(tzinfo=dt.timezone.utc).timestamp() // 1), key) for ts, key in rows]
    ends = sorted({s + i for s, _ in secs for i in range(1, 301)})
    for e in ends:
        counts = {}
        for s, key in secs:
            if e - 300 <= s < e:
                counts[key] = counts.get(key, 0) + 1
        ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:k]
        out += [(e, i + 1, key, n) for i, (key, n) in enumerate(ranked)]
    return sorted(out)


def test_sliding_top_k_equals_brute_force(spark):
    rnd = random.Random(7)
    t0 = dt.datetime(2026, 3, 2, 0, 0, 0)
    rows = []
    for i in range(400):
        t = t0 + dt.timedelta(seconds=rnd.randrange(0, 1500), microseconds=rnd.randrange(10 ** 6))
        key = rnd.choice(["hot", "hot", "warm", "w1", "w2"]) if i % 3 else f"rare{rnd.randrange(10 ** 6):06d}"
        rows.append((t, key))
    expected = _brute_top(rows, 3)
    df = _events(spark, rows)
    for prune in (True, False):
        got = sliding_top_k(df, "ts", 300, 1, "key", 3, prune_lone=prune).collect()
        actual = sorted((int(r.window_end.replace(tzinfo=dt.timezone.utc).timestamp()), r.rank, r.key, r.total)
                        for r in got)
        assert actual == expected


def test_sliding_top_k_is_exact_around_midnight(spark):
    """More single values than places on either side of a day's end."""
    midnight = dt.datetime(2026, 3, 3, 0, 0, 0)
    rows = [(midnight + dt.timedelta(seconds=side * (1 + i % 7)), f"{name}{i:02d}")
            for side, name in ((-1, "z"), (1, "a"), (1, "z")) for i in range(25)]
    got = sliding_top_k(_events(spark, rows), "ts", 300, 1, "key", 3).collect()
    assert sorted((int(r.window_end.replace(tzinfo=dt.timezone.utc).timestamp()), r.rank, r.key, r.total)
                  for r in got) == _brute_top(rows, 3)


def test_frequent_items_bounds_on_skewed_data(spark):
    rnd = random.Random(3)
    values = ["hot"] * 3000 + [f"m{i % 40}" for i in range(2000)] + [f"u{rnd.randrange(10 ** 9)}" for _ in range(4000)]
    rnd.shuffle(values)
    df = spark.createDataFrame([(v,) for v in values], "url string").repartition(6)
    got = {r.item: r.est_total for r in frequent_items(df, "url", 0.01).collect()}
    truth = pd.Series(values).value_counts()
    n = len(values)
    for item, count in truth.items():
        if count >= 0.01 * n:
            assert item in got and abs(got[item] - count) <= 0.001 * n
        if count < 0.009 * n:
            assert item not in got


def test_lines_holding_the_separator_parse_field_by_field(spark):
    lines = [GOOD.replace('"agent/1"', '"agent\u0000x"'), "junk\u0000", GOOD]
    rows = _parsed(spark, lines)
    assert [r["matched"] for r in rows] == [True, False, True]
    assert rows[0]["agent"] == "agent\u0000x" and rows[0]["status"] == "200"
    assert rows[0]["ts"] == rows[2]["ts"] == dt.datetime(2026, 3, 2, 10, 0)
    assert rows[1]["agent"] is None and rows[1]["ts"] is None


def test_sliding_top_k_equals_brute_force_on_dense_keys(spark):
    rnd = random.Random(11)
    t0 = dt.datetime(2026, 3, 2, 0, 0, 0)
    words = ["the", "the", "the", "and", "and", "of", "to", "a", "in"] + [f"w{i}" for i in range(30)]
    rows = [(t0 + dt.timedelta(seconds=rnd.randrange(0, 1000)), rnd.choice(words)) for _ in range(1500)]
    expected = _brute_top(rows, 4)
    got = sliding_top_k(_events(spark, rows), "ts", 300, 1, "key", 4).collect()
    actual = sorted((int(r.window_end.replace(tzinfo=dt.timezone.utc).timestamp()), r.rank, r.key, r.total)
                    for r in got)
    assert actual == expected


def test_visits_split_after_silence_and_cross_slots(spark):
    t0 = dt.datetime(2026, 3, 2, 23, 40)
    minutes = {"a": [0, 30, 61, 61, 100, 130, 160, 190], "b": [5]}
    rows = [(n * 10 + (ip == "b"), ip, t0 + dt.timedelta(minutes=m), f"/{n % 3}")
            for ip, times in minutes.items() for n, m in enumerate(times)]
    found = client_visits(spark.createDataFrame(rows, "line_id long, ip string, ts timestamp, url string"))
    at = lambda m: t0 + dt.timedelta(minutes=m)
    assert sorted(map(tuple, found.collect())) == [
        ("a", at(0), at(30), 2, 2, "/0"), ("a", at(61), at(61), 2, 2, "/2"),
        ("a", at(100), at(190), 4, 3, "/1"), ("b", at(5), at(5), 1, 1, "/0")]


def test_incidents_join_alarms_one_second_apart(spark):
    t0 = dt.datetime(2026, 3, 2, 12, 0)
    at = lambda s: t0 + dt.timedelta(seconds=s)
    alarms = spark.createDataFrame([(at(s), f) for s, f in [(10, 3), (11, 9), (12, 4), (14, 2)]],
                                   "window_end timestamp, failures long")
    times = [(-290, "/b"), (-291, "/x"), (11.9, "/a"), (12, "/z"), (13.5, "/z")]
    failures = spark.createDataFrame([(at(s), u) for s, u in times], "arrival_ts timestamp, url string")
    assert sorted(map(tuple, log_incidents(alarms, failures).collect())) == [
        (at(10), at(12), 3, 9, 2, "/a"), (at(14), at(14), 1, 2, 3, "/z")]
