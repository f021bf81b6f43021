"""Batch jobs over ``log_lines``: parsing, request records, outcomes, hourly and sliding reports.

Each job asks the parser only for the grammar fields it uses, so a report on
status and time evaluates two extractions, not nine. Repeated deliveries of a
line are counted as they come (the input is what was ingested).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.functions.logs import LOG_FIELDS
from riverbed.functions.text import utf16_length
from riverbed.operators.logs import (
    parse_logs,
    record_url,
    timed_valid_events,
    unusable_lines,
    watermark_losses as losses_by_delay,
    with_log_time,
    with_outcome,
    with_request_record,
    with_request_url,
)
from riverbed.operators import visits
from riverbed.operators.common import parsed_once
from riverbed.operators.sketches import frequent_items
from riverbed.operators.windows import sliding_sums, sliding_top_k, top_k, tumbling
from riverbed.sources.tables import read_table

# Alarm parameters: a window needs more than MIN_EVENTS successes plus failures,
# and alarms when failures exceed MAX_RATIO times the successes.
MIN_EVENTS = 100
MAX_RATIO = 0.5
# Sliding report windows: five minutes, refreshed every second.
SLIDING_SIZE = "300 seconds"
SLIDING_SLIDE = "1 second"
# Watermark delays to compare, in minutes.
DELAYS = [0, 10, 60, 180, 360, 720, 1440]


def log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "log_lines")


def parse_access_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line with ``matched`` and its nine grammar fields."""
    return parse_logs(log_lines(spark, tables_dir)).select("line_id", "matched", *LOG_FIELDS)


def parse_log_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request time of every line, zone offset discarded (clock time read as UTC)."""
    parsed = with_log_time(parse_logs(log_lines(spark, tables_dir), ["time_raw"]))
    return parsed.select("line_id", "ts")


def parse_log_times_with_offset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request time of every line as a true instant, zone offset applied."""
    parsed = with_log_time(parse_logs(log_lines(spark, tables_dir), ["time_raw"]), honor_offset=True)
    return parsed.select("line_id", "ts")


def valid_log_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matched lines with their status text and request time (which may be null)."""
    parsed = with_log_time(parse_logs(log_lines(spark, tables_dir), ["status", "time_raw"]))
    return parsed_once(parsed).where("matched").select("line_id", "status", "ts")


def _request_records(spark: SparkSession, tables_dir: str, agent_from: str) -> DataFrame:
    fields = ["request", "status"] + (["agent"] if agent_from == "agent" else [])
    records = with_request_record(parse_logs(log_lines(spark, tables_dir), fields), agent_from)
    return records.select("line_id", "url", F.col("status_code").alias("status"),
                          F.col("agent_text").alias("agent"))


def request_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One request record per line: URL, numeric status and user agent, sentinels for bad lines."""
    return _request_records(spark, tables_dir, "agent")


def request_records_as_written(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request records whose agent field holds the request line (the legacy record layout)."""
    return _request_records(spark, tables_dir, "request")


def classify_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Success, Failure or Other for every line."""
    return with_outcome(parse_logs(log_lines(spark, tables_dir), ["status"])).select("line_id", "outcome")


def request_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """URL of every line when its request has exactly three tokens, else ``error!``."""
    return with_request_url(parse_logs(log_lines(spark, tables_dir), ["request"])).select("line_id", "url")


def log_line_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unusable lines with the reason: ``no_match`` or ``bad_time``."""
    return unusable_lines(log_lines(spark, tables_dir))


def log_file_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, UTF-16 characters and grammar matches per ingested file."""
    parsed = parse_logs(log_lines(spark, tables_dir), [])
    return parsed.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(utf16_length(F.col("value"))).cast("long").alias("n_chars"),
        F.count_if(F.col("matched")).alias("n_matched"))


def url_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per URL of the request records, most requested first."""
    records = request_records(spark, tables_dir)
    return (records.groupBy("url").agg(F.count(F.lit(1)).alias("total"))
            .orderBy(F.desc("total"), F.asc("url")))


def status_mix_by_agent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answers per user agent over the whole log: 2xx, 4xx and 5xx counts and shares, busiest first.

    A client whose share of 4xx or 5xx answers stands out from the rest is
    probing, misconfigured or hitting a broken path. Only matched lines count.
    The grouping combines map-side, so an agent holding most of the traffic
    reaches the shuffle as one row per input partition.
    """
    parsed = parse_logs(log_lines(spark, tables_dir), ["status", "agent"]).select("matched", "status", "agent")
    parsed = parsed_once(parsed).where("matched")
    code = F.col("status").cast("int")
    counts = parsed.groupBy("agent").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(code.between(200, 299)).alias("success"),
        F.count_if(code.between(400, 499)).alias("client_errors"),
        F.count_if(code.between(500, 599)).alias("server_errors"))
    requests = F.col("requests").cast("double")
    return (counts.select(
        "agent", "requests", "success", "client_errors", "server_errors",
        (F.col("success") / requests).alias("success_share"),
        (F.col("client_errors") / requests).alias("client_error_share"),
        (F.col("server_errors") / requests).alias("server_error_share"))
        .orderBy(F.desc("requests"), F.asc("agent")))


def hourly_failures_by_url(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Server failures and all requests per URL and hour of request time, where failures occurred."""
    events = timed_valid_events(log_lines(spark, tables_dir), ["request", "status"])
    records = with_outcome(events).withColumn("url", record_url(F.col("matched"), F.col("request")))
    hourly = tumbling(records, "ts", "1 hour", ["url"], {
        "failures": F.count_if(F.col("outcome") == "Failure"),
        "requests": F.count(F.lit(1)),
    })
    return hourly.where(F.col("failures") > 0)


def hourly_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests, bytes sent and lines without a byte count, per hour of request time."""
    events = timed_valid_events(log_lines(spark, tables_dir), ["bytes"])
    whole = F.col("bytes").rlike(r"^[0-9]+$")
    return tumbling(events, "ts", "1 hour", [], {
        "requests": F.count(F.lit(1)),
        "bytes_total": F.coalesce(F.sum(F.when(whole, F.col("bytes").try_cast("long"))), F.lit(0)),
        "unknown_bytes": F.count_if(~whole),
    })


def top_clients_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten busiest client addresses per hour of request time."""
    events = timed_valid_events(log_lines(spark, tables_dir), ["ip"]).where(F.col("ip").isNotNull())
    counts = tumbling(events, "ts", "1 hour", ["ip"])
    ranked = top_k(counts, ["window_start"], [F.desc("total"), F.asc("ip")], 10)
    return ranked.select("window_start", F.col("rank").cast("int"), "ip", "total")


def top_referers_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most frequent referers per hour of request time, to see where traffic comes from.

    The referer is taken as written, so ``-`` (no referer: typed-in or direct
    traffic) ranks like any page. Counts combine map-side and the ranking limit
    runs before its shuffle, so a dominant referer never gathers in one task.
    """
    events = timed_valid_events(log_lines(spark, tables_dir), ["referer"])
    counts = tumbling(events, "ts", "1 hour", ["referer"])
    ranked = top_k(counts, ["window_start"], [F.desc("total"), F.asc("referer")], 10)
    return ranked.select("window_start", F.col("rank").cast("int"), "referer", "total")


def approx_distinct_clients_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct client addresses per hour (HyperLogLog++, about 1% error)."""
    events = timed_valid_events(log_lines(spark, tables_dir), ["ip"]).where(F.col("ip").isNotNull())
    hourly = tumbling(events, "ts", "1 hour", [], {
        "distinct_clients": F.approx_count_distinct("ip", rsd=0.01).cast("double")})
    return hourly.select("window_start", "distinct_clients")


def approx_url_heavy_hitters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """URLs with at least 1% of requests, counts within 0.1% of all requests, bounded memory."""
    urls = request_urls(spark, tables_dir)
    return frequent_items(urls, "url", support=0.01).withColumnRenamed("item", "url")


def top_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten URLs of every five-minute window of arrival time, one window per second."""
    urls = with_request_url(parse_logs(log_lines(spark, tables_dir), ["request"]))
    return sliding_top_k(urls, "arrival_ts", SLIDING_SIZE, SLIDING_SLIDE, "url", 10)


def top_urls_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten URLs of every five-minute window of request time, one window per second."""
    parsed = with_log_time(parse_logs(log_lines(spark, tables_dir), ["request", "time_raw"]))
    return sliding_top_k(with_request_url(parsed), "ts", SLIDING_SIZE, SLIDING_SLIDE, "url", 10)


def outcome_windows(logs: DataFrame, ts: str = "arrival_ts") -> DataFrame:
    """Successes, failures and others per five-minute window sliding by one second."""
    labelled = with_outcome(parse_logs(logs, ["status"]))
    return sliding_sums(labelled, ts, SLIDING_SIZE, SLIDING_SLIDE, [], {
        "successes": (F.col("outcome") == "Success").cast("long"),
        "failures": (F.col("outcome") == "Failure").cast("long"),
        "others": (F.col("outcome") == "Other").cast("long"),
    })


def sliding_outcome_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome counts of all lines over five-minute windows of arrival time, every second."""
    return outcome_windows(log_lines(spark, tables_dir))


def failure_alarm(windows: DataFrame, min_events: int = MIN_EVENTS, max_ratio: float = MAX_RATIO,
                  count_successes: bool = True) -> DataFrame:
    """State of each window: INSUFFICIENT traffic, ALARM or OK.

    With ``count_successes=False`` successes are taken as zero (the legacy rule):
    the alarm then fires on failures alone and never reports OK.
    """
    s = F.col("successes") if count_successes else F.lit(0).cast("long")
    f = F.col("failures")
    state = (F.when(s + f <= min_events, F.lit("INSUFFICIENT"))
             .when(f > F.lit(max_ratio) * s, F.lit("ALARM"))
             .otherwise(F.lit("OK")))
    return windows.select("window_start", "window_end", s.alias("successes"), f.alias("failures"),
                          F.try_divide(f.cast("double"), F.nullif(s, F.lit(0))).alias("ratio"),
                          state.alias("state"))


def log_alarm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failure-ratio alarm state of every five-minute window."""
    return failure_alarm(sliding_outcome_counts(spark, tables_dir))


def log_alarm_as_written(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The alarm with successes never tallied, firing on more than 100 failures."""
    return failure_alarm(sliding_outcome_counts(spark, tables_dir), count_successes=False)


# Count of requests per user agent within one micro-batch, exposed to SQL as ``requests``.
AGENT_COUNT_SQL = """
SELECT batch_start, agent, count(*) AS total
FROM {requests}
GROUP BY batch_start, agent
"""


def agents_per_batch(spark: SparkSession, requests: DataFrame) -> DataFrame:
    """Run the per-batch agent count over ``requests`` (columns ``batch_start, agent``)."""
    return spark.sql(AGENT_COUNT_SQL, requests=requests)


def _agent_counts(spark: SparkSession, tables_dir: str, agent_from: str) -> DataFrame:
    fields = ["request", "status"] + (["agent"] if agent_from == "agent" else [])
    records = with_request_record(parse_logs(log_lines(spark, tables_dir), fields), agent_from)
    requests = records.select(F.date_trunc("second", "arrival_ts").alias("batch_start"),
                              F.col("agent_text").alias("agent"))
    return agents_per_batch(spark, requests)


def agent_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per user agent in every one-second arrival batch."""
    return _agent_counts(spark, tables_dir, "agent")


def agent_counts_as_written(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-batch counts grouped by the request line (the legacy record layout)."""
    return _agent_counts(spark, tables_dir, "request")


def hourly_status_counts_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per status and hour of request time, ordered by window then status."""
    events = timed_valid_events(log_lines(spark, tables_dir), ["status"])
    return tumbling(events, "ts", "1 hour", ["status"]).orderBy("window_start", "status")


def client_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits of each client, closed by half an hour of silence, with their length and entry page."""
    parsed = with_log_time(parse_logs(log_lines(spark, tables_dir), ["ip", "request", "time_raw"]),
                           honor_offset=True)
    requests = parsed.select("line_id", "matched", "ip", "ts",
                             record_url(F.col("matched"), F.col("request")).alias("url"))
    usable = parsed_once(requests).where("matched AND ip IS NOT NULL AND ts IS NOT NULL")
    return visits.client_visits(usable.dropDuplicates(["line_id"]))


def log_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of failure alarms with their length, peak, failed requests and most failing URL."""
    parsed = parse_logs(log_lines(spark, tables_dir), ["request", "status"])
    failures = parsed_once(with_outcome(parsed).select(
        "arrival_ts", "outcome", record_url(F.col("matched"), F.col("request")).alias("url")))
    alarms = log_alarm(spark, tables_dir).where("state = 'ALARM'").select("window_end", "failures")
    return visits.log_incidents(alarms, failures.where("outcome = 'Failure'"))


def watermark_losses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log lines that hourly status counts would lose under watermark delays of up to a day."""
    timed = with_log_time(parse_logs(log_lines(spark, tables_dir), ["time_raw"]))
    return losses_by_delay(parsed_once(timed.select("arrival_ts", "ts")).where("ts IS NOT NULL"), DELAYS)
