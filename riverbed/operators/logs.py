"""Access-log operators: grammar matching, request times, request records, outcomes.

Every operator is a projection of built-in expressions, so it runs inside
whole-stage code generation and works unchanged on a stream. Unmatched lines are
never dropped here; each record type keeps its own sentinel for them.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riverbed.functions.logs import LOG_FIELDS, line_time, log_fields, log_groups, log_time
from riverbed.functions.text import tokens
from riverbed.operators.common import parsed_once
from riverbed.operators.running import running
from riverbed.session import materialise


def parse_logs(df: DataFrame, fields: Iterable[str] = LOG_FIELDS, line: str = "value") -> DataFrame:
    """Add ``matched`` and the requested grammar fields (null when unmatched).

    All requested fields come from one regex evaluation per line.
    """
    names = list(dict.fromkeys(fields))
    with_groups = df.withColumn("_log_groups", log_groups(F.col(line), names))
    matched, values = log_fields(F.col(line), names, F.col("_log_groups"))
    return with_groups.select("*", matched.alias("matched"),
                              *[values[n].alias(n) for n in names]).drop("_log_groups")


def with_log_time(df: DataFrame, honor_offset: bool = False, out: str = "ts",
                  line: str = "value") -> DataFrame:
    """Add the request instant of each line (see ``log_time``), from ``time_raw`` when parsed."""
    if "time_raw" in df.columns:
        return df.withColumn(out, log_time(F.col("time_raw"), honor_offset))
    return df.withColumn(out, line_time(F.col(line), honor_offset))


def status_code(matched: Column, status: Column) -> Column:
    """HTTP status as an integer, 0 for an unmatched line."""
    return F.when(matched, status.cast("int")).otherwise(F.lit(0))


def outcome(code: Column) -> Column:
    """``Success`` for 2xx, ``Failure`` for 5xx, ``Other`` for everything else."""
    return (F.when(code.between(200, 299), F.lit("Success"))
            .when(code.between(500, 599), F.lit("Failure"))
            .otherwise(F.lit("Other")))


def record_url(matched: Column, request: Column) -> Column:
    """URL of a request record: the second request token, ``[error]`` if none, ``error`` if unmatched."""
    url = F.coalesce(F.get(tokens(request), 1), F.lit("[error]"))
    return F.when(matched, url).otherwise(F.lit("error"))


def with_request_record(df: DataFrame, agent_from: str = "agent") -> DataFrame:
    """Add ``url``, ``status_code`` and ``agent_text`` of a request record.

    The URL is the second token of the request, ``[error]`` when there is none;
    an unmatched line gives ``error``, status 0 and agent ``error``. With
    ``agent_from="request"`` the agent holds the whole request text instead.
    """
    matched = F.col("matched")
    return df.select(
        "*",
        record_url(matched, F.col("request")).alias("url"),
        status_code(matched, F.col("status")).alias("status_code"),
        F.when(matched, F.col(agent_from)).otherwise(F.lit("error")).alias("agent_text"),
    )


def with_request_url(df: DataFrame) -> DataFrame:
    """Add ``url``: the second token only when the request has exactly three tokens, else ``error!``."""
    parts = tokens(F.col("request"))
    strict = F.when(F.col("matched") & (F.size(parts) == 3), F.get(parts, 1))
    return df.withColumn("url", F.coalesce(strict, F.lit("error!")))


def with_outcome(df: DataFrame) -> DataFrame:
    """Add ``outcome`` from the status of each line (unmatched lines are ``Other``)."""
    return df.withColumn("outcome", outcome(status_code(F.col("matched"), F.col("status"))))


def unusable_lines(logs: DataFrame) -> DataFrame:
    """Lines without a match or a readable request time, with the reason: ``no_match`` or ``bad_time``."""
    parsed = with_log_time(parse_logs(logs, ["time_raw"]))
    reason = (F.when(~F.col("matched"), F.lit("no_match"))
              .when(F.col("ts").isNull(), F.lit("bad_time")))
    return (parsed_once(parsed.select("line_id", "source_file", "value", reason.alias("reason")))
            .where(F.col("reason").isNotNull()))


def timed_valid_events(logs: DataFrame, fields: Iterable[str] = ()) -> DataFrame:
    """Matched lines with a readable request time: ``matched``, ``ts`` and the requested fields.

    Only those columns pass the parse-once step, so the raw line is not copied
    through it and the other input columns are pruned at the scan.
    """
    names = list(dict.fromkeys(["matched", "ts", *fields]))
    parsed = parsed_once(with_log_time(parse_logs(logs, ["time_raw", *fields])).select(*names))
    # A null time_raw means no match, so a non-null time implies a matched line.
    return parsed.where(F.col("ts").isNotNull())


def request_log_rows(logs: DataFrame) -> DataFrame:
    """Every line as a typed request, with ``reason`` set (see ``unusable_lines``) if it is none.

    ``ts`` is the true instant of the request and ``day`` its UTC date; ``arrival_day``, ``source_file`` and
    ``value`` stay for unusable lines. A hyphen stands for an absent text. A request that is not three tokens has
    no ``method``, ``url`` and ``protocol``, and bytes that are no number are null.
    """
    parsed = parsed_once(with_log_time(parse_logs(logs), honor_offset=True))
    parts = F.when(F.size(tokens(F.col("request"))) == 3, tokens(F.col("request")))
    reason = F.when(~F.col("matched"), F.lit("no_match")).when(F.col("ts").isNull(), F.lit("bad_time"))
    given = lambda name: F.nullif(F.col(name), F.lit("-")).alias(name)
    utc_day = lambda ts: F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))
    return parsed.select(
        "line_id", "ts", utc_day("ts").alias("day"), "ip", given("client"), given("user"),
        *[F.get(parts, i).alias(name) for i, name in enumerate(["method", "url", "protocol"])],
        F.col("status").cast("int").alias("status"),
        F.when(F.col("bytes").rlike("^[0-9]+$"), F.col("bytes").try_cast("bigint")).alias("bytes"),
        given("referer"), given("agent"), reason.alias("reason"), utc_day("arrival_ts").alias("arrival_day"),
        "source_file", "value")


def watermark_losses(arrivals: DataFrame, delays: Sequence[int]) -> DataFrame:
    """How many events an hourly count would lose under each watermark delay, in minutes.

    ``arrivals`` has ``arrival_ts`` and the event time ``ts``. All events of one second of arrival are a
    micro-batch. One is lost if the watermark, the latest event time of earlier micro-batches less the
    delay, has reached the end of its hour. One row per delay: ``delay_minutes, total, lost, lost_share``.
    """
    hour_end = (F.floor(F.unix_seconds("ts") / 3600) + 1) * 3600
    hours = materialise(arrivals.groupBy(F.unix_seconds("arrival_ts").alias("second"), hour_end.alias("hour_end")).agg(
        F.count(F.lit(1)).alias("n"), F.max(F.unix_micros("ts")).alias("newest")), "arrivals")
    seen = running(hours.groupBy("second").agg(F.max("newest").alias("newest")), "second", {"newest": "max"},
                   include_current=False).select("second", F.col("running_newest").alias("seen"))
    behind = F.col("seen") - F.col("hour_end") * 1_000_000
    sums = hours.join(seen, "second").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("total"),
        *[F.coalesce(F.sum(F.when(behind >= d * 60_000_000, F.col("n"))), F.lit(0)).alias(f"lost_{d}") for d in delays])
    rows = sums.select("total", F.inline(F.array(*[
        F.struct(F.lit(d).alias("delay_minutes"), F.col(f"lost_{d}").alias("lost")) for d in delays])))
    return rows.select("delay_minutes", "total", "lost", (F.col("lost") / F.nullif("total", F.lit(0))).alias("lost_share"))
