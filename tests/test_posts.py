"""Feed parsing, keyword tracking, running figures and the archive quota."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from riverbed.operators import posts as post_operators
from riverbed.operators.posts import admitted_posts, archive_lines, mentions, parse_posts, running_lengths, track
from riverbed.operators.running import admitted_until_quota

T0 = dt.datetime(2026, 3, 2)


def _feed(spark, values, batches=None):
    rows = [(i, T0 + dt.timedelta(seconds=i), (batches or [0] * len(values))[i], v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "msg_id long, arrival_ts timestamp, batch_id long, value string")


def _post(text, **extra):
    return json.dumps({"id": extra.pop("id", 1), "ts": extra.pop("ts", "2026-03-02T00:11:40Z"),
                       "text": text, **extra}, ensure_ascii=False)


def test_only_posts_with_string_text_survive(spark):
    values = [_post("hello\nworld"), None, "", "   ", '{"id": 1, "text": "cut', '{"delete": {"id": 3}}',
              _post(None), '{"id": 2, "text": 5}', _post("x", id="7"), _post("y", ts=1772409600000)]
    rows = parse_posts(_feed(spark, values)).orderBy("msg_id").collect()
    assert [r.msg_id for r in rows] == [0, 8, 9]
    assert rows[0].text == "hello\nworld" and rows[0].ts == dt.datetime(2026, 3, 2, 0, 11, 40)
    assert rows[1].id is None and rows[2].ts is None


@pytest.fixture(params=[0, 4 << 20], ids=["by-word", "automaton"])
def way_to_search(request, monkeypatch):
    monkeypatch.setattr(post_operators, "AUTOMATON_BYTES", request.param)


def test_keywords_match_whole_words_in_any_case(spark, way_to_search):
    # Post texts are made up for the test.
    texts = ["I love C++ and Solar!", "c+ only", "solaris", "a Night Market tonight", "night  market",
             "cafe crema", "café crema please", "quasarphones", "_solar", "solar_", "(solar)"]
    terms = spark.createDataFrame([(1, "solar"), (2, "c++"), (3, "night market"), (4, "café crema"),
                                   (5, "quasarphone"), (6, None), (7, " ")], "term_id int, term string")
    rows = track(parse_posts(_feed(spark, [_post(t) for t in texts])), terms).orderBy("msg_id").collect()
    assert [(r.msg_id, r.term_ids) for r in rows] == [(0, [1, 2]), (3, [3]), (6, [4]), (10, [1])]


def test_any_number_of_terms_and_terms_of_signs(spark, way_to_search):
    terms = [(i, f"Term{i} x") for i in range(5000)] + [(9001, "++"), (9002, "\U0001f680"), (9003, "STRASSE"), (9004, ".*"),
                                                          (9005, "\u0307")]
    texts = ["see TERM4321 X now", "term4321 xy", "a ++ b", "a++", "go \U0001f680\U0001f680", "straße strasse", "term7 x term8 x", ".*", "\u0307", None]
    found = mentions(parse_posts(_feed(spark, [_post(t) for t in texts])),
                     spark.createDataFrame(terms, "term_id int, term string"))
    assert sorted((r.msg_id, r.term_id) for r in found.collect()) == [
        (0, 4321), (2, 9001), (4, 9002), (5, 9003), (6, 7), (6, 8), (7, 9004), (8, 9005)]


def test_long_term_lists_take_passes_and_do_not_pair_posts_by_word(spark, monkeypatch, capsys):
    monkeypatch.setattr(post_operators, "AUTOMATON_BYTES", 0)
    terms = spark.createDataFrame([(i, f"the of the {i:05}") for i in range(5000)], "term_id int, term string")
    found = mentions(parse_posts(_feed(spark, [_post("of the of the 00042 the"), _post("The Of The 04999")])), terms)
    found.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") > 1
    assert sorted((r.msg_id, r.term_id) for r in found.collect()) == [(0, 42), (1, 4999)]


def test_only_one_whole_json_object_is_a_post(spark):
    good = _post("a")
    values = [good, good + "\n", good + " junk", good + good, good + ", 1", good + "] junk", "[" + good + "]"]
    assert [r.msg_id for r in parse_posts(_feed(spark, values)).orderBy("msg_id").collect()] == [0, 1]


def test_quota_admits_whole_batches_until_passed(spark):
    units = spark.createDataFrame([(1, 600), (2, 400), (3, 1), (4, 5)], "batch_id long, n_units long")
    admitted = sorted(r.batch_id for r in admitted_until_quota(units, "batch_id", 1000).collect())
    assert admitted == [1, 2, 3]
    posts = spark.createDataFrame([(b,) for b in [5, 9, 9, 12]], "batch_id long")
    assert sorted(r.batch_id for r in admitted_posts(posts, F.lit(1), 1).collect()) == [5, 9, 9]
    assert admitted_posts(posts.limit(0), F.lit(1), 1).count() == 0


def test_running_lengths_never_decrease(spark):
    texts = ["aa", "b", "😀😀😀", "c", "dddd"]
    posts = parse_posts(_feed(spark, [_post(t) for t in texts], batches=[3, 3, 8, 9000, 9001]))
    rows = running_lengths(posts).orderBy("batch_id").collect()
    assert [(r.batch_id, r.n_rows, r.total_chars, r.max_length) for r in rows] == [
        (3, 2, 3, 2), (8, 3, 9, 6), (9000, 4, 10, 6), (9001, 5, 14, 6)]
    assert abs(rows[-1].avg_length - 14 / 5) < 1e-12


def test_archive_lines_replace_line_breaks(spark):
    posts = parse_posts(_feed(spark, [_post("a\r\nb"), _post("c")], batches=[1, 2]))
    rows = archive_lines(posts, 0).collect()
    assert [(r.batch_id, r.line) for r in rows] == [(1, "a  b")]
