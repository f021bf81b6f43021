"""Laws that tie the jobs together, checked on the sf0.01 tables."""

from pyspark.sql import functions as F

from riverbed.plans import logs, posts, reviews, text
from tests.conftest import SF


def test_quarantine_and_valid_events_cover_all_lines(spark):
    valid = logs.valid_log_events(spark, SF).where(F.col("ts").isNotNull()).count()
    quarantined = logs.log_line_quarantine(spark, SF)
    assert valid + quarantined.count() == logs.log_lines(spark, SF).count()
    assert {r.reason for r in quarantined.select("reason").distinct().collect()} <= {"no_match", "bad_time"}


def test_as_written_records_differ_only_in_agent(spark):
    a = logs.request_records(spark, SF).drop("agent")
    b = logs.request_records_as_written(spark, SF).drop("agent")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_offset_law(spark):
    plain = logs.parse_log_times(spark, SF).withColumnRenamed("ts", "plain")
    true = logs.parse_log_times_with_offset(spark, SF).withColumnRenamed("ts", "true")
    offsets = logs.parse_access_logs(spark, SF).select(
        "line_id", F.regexp_extract("time_raw", r" ([+-]\d{4})\]$", 1).alias("off"))
    joined = plain.join(true, "line_id").join(offsets, "line_id").where(
        F.col("plain").isNotNull() & F.col("true").isNotNull()).dropDuplicates(["line_id"]).collect()
    assert joined
    for r in joined:
        sign = 1 if r.off[0] == "+" else -1
        minutes = sign * (int(r.off[1:3]) * 60 + int(r.off[3:5]))
        assert (r.true - r.plain).total_seconds() == -minutes * 60


def test_url_totals_and_outcomes_sum_to_all_lines(spark):
    n = logs.log_lines(spark, SF).count()
    assert logs.url_totals(spark, SF).agg(F.sum("total")).first()[0] == n
    windows = logs.sliding_outcome_counts(spark, SF)
    assert windows.where("successes + failures + others = 0").count() == 0


def test_as_written_alarm_fires_only_on_failures(spark):
    rows = logs.log_alarm_as_written(spark, SF)
    assert rows.where("state = 'OK' OR successes != 0 OR ratio IS NOT NULL").count() == 0
    assert rows.where("(state = 'ALARM') != (failures > 100)").count() == 0


def test_approximate_clients_within_five_percent(spark):
    approx = {r.window_start: r.distinct_clients for r in logs.approx_distinct_clients_hourly(spark, SF).collect()}
    events = logs.timed_valid_events(logs.log_lines(spark, SF), ["ip"]).where(F.col("ip").isNotNull())
    exact = events.groupBy(F.window("ts", "1 hour").start.alias("w")).agg(F.countDistinct("ip").alias("n")).collect()
    assert len(exact) == len(approx)
    for r in exact:
        assert abs(approx[r.w] - r.n) <= 0.05 * r.n


def test_heavy_hitters_against_exact_counts(spark):
    urls = logs.request_urls(spark, SF).toPandas()["url"]
    n, truth = len(urls), urls.value_counts()
    got = {r.url: r.est_total for r in logs.approx_url_heavy_hitters(spark, SF).collect()}
    for url, count in truth.items():
        if count >= 0.01 * n:
            assert abs(got[url] - count) <= 0.001 * n
        elif count < 0.009 * n:
            assert url not in got


def test_character_and_token_laws(spark):
    chars = text.character_counts(spark, SF).agg(F.sum("total")).first()[0]
    assert chars == text.line_lengths(spark, SF).agg(F.sum("code_points")).first()[0]
    words = text.tokenize_words(spark, SF).count()
    assert text.raw_token_counts(spark, SF).agg(F.sum("total")).first()[0] == words
    assert text.tokenize_letters(spark, SF).where(~F.col("word").rlike("^[a-z]*$")).count() == 0
    lengths = text.line_lengths(spark, SF)
    assert lengths.where("code_points > utf16_length OR utf16_length > 2 * code_points").count() == 0


def test_review_laws(spark):
    checks = reviews.review_message_checks(spark, SF)
    ok = checks.where("status = 'ok'").count()
    assert reviews.rating_histogram(spark, SF).agg(F.sum("total")).first()[0] == ok
    assert reviews.flatten_reviews(spark, SF).count() == ok
    assert reviews.enrich_reviews(spark, SF).count() == ok
    profiles = reviews.cells_to_profiles(spark, SF)
    assert profiles.count() == profiles.select("row_key").distinct().count()
    missing = reviews.reviews_without_profile(spark, SF)
    assert missing.join(profiles, missing.customer_id == profiles.row_key).count() == 0


def test_post_laws(spark):
    lengths = posts.post_lengths(spark, SF).orderBy("batch_id").toPandas()
    for col in ["n_rows", "total_chars", "max_length"]:
        assert lengths[col].is_monotonic_increasing
    assert (lengths["avg_length"] <= lengths["max_length"]).all()
    per_post = posts.explode_characters(spark, SF).groupBy("msg_id").count()
    code_points = posts.text_lengths(spark, SF).where("code_points > 0").select("msg_id", "code_points")
    assert per_post.join(code_points, "msg_id").where("count != code_points").count() == 0
    assert per_post.count() == code_points.count()
    archive = posts.post_archive(spark, SF).groupBy("batch_id").count().orderBy("batch_id").toPandas()
    before = archive["count"].cumsum() - archive["count"]
    assert (before <= 1000).all() and archive["count"].sum() > 1000
