"""Each batch job against its reference SQL, run by DuckDB over the same tables."""

import pytest

from riverbed.plans import logs, posts, reference_sql as ref, reviews, text
from tests.conftest import SF, assert_same_rows

CASES = [
    (logs.parse_access_logs, ref.PARSE_ACCESS_LOGS_SQL),
    (logs.parse_log_times, ref.PARSE_LOG_TIMES_SQL),
    (logs.valid_log_events, ref.VALID_LOG_EVENTS_SQL),
    (logs.request_records, ref.REQUEST_RECORDS_SQL),
    (logs.request_urls, ref.REQUEST_URLS_SQL),
    (logs.classify_status, ref.CLASSIFY_STATUS_SQL),
    (logs.url_totals, ref.URL_TOTALS_SQL),
    (logs.status_mix_by_agent, ref.STATUS_MIX_BY_AGENT_SQL),
    (logs.top_referers_hourly, ref.TOP_REFERERS_HOURLY_SQL),
    (logs.hourly_status_counts_table, ref.HOURLY_STATUS_COUNTS_SQL),
    (logs.hourly_traffic, ref.HOURLY_TRAFFIC_SQL),
    (logs.sliding_outcome_counts, ref.SLIDING_OUTCOME_COUNTS_SQL),
    (text.tokenize_words, ref.TOKENIZE_WORDS_SQL),
    (text.tokenize_letters, ref.TOKENIZE_LETTERS_SQL),
    (text.raw_token_counts, ref.RAW_TOKEN_COUNTS_SQL),
    (text.word_count, ref.WORD_COUNT_SQL),
    (text.line_lengths, ref.LINE_LENGTHS_SQL),
    (text.file_totals, ref.FILE_TOTALS_SQL),
    (reviews.cells_to_profiles, ref.CELLS_TO_PROFILES_SQL),
    (reviews.profile_range_scan, ref.PROFILE_RANGE_SCAN_SQL),
    (reviews.profile_lookup, ref.PROFILE_LOOKUP_SQL),
    (reviews.profile_history, ref.PROFILE_HISTORY_SQL),
    (logs.watermark_losses, ref.WATERMARK_LOSSES_SQL),
    (text.distinctive_words, ref.DISTINCTIVE_WORDS_SQL),
    (posts.batch_totals, ref.BATCH_TOTALS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_matches_reference_sql(spark, duck, job, sql):
    actual = job(spark, SF).toPandas()
    expected = duck.sql(sql).df()
    assert_same_rows(actual, expected)
