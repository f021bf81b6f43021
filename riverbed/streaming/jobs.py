"""Streaming jobs: ingest, windowed reports, per-batch SQL, relays and enrichment.

Each job takes a streaming DataFrame (from ``sources``) plus output and
checkpoint locations, starts the query and returns it. With the default
``trigger=None`` the query processes everything available and stops
(``availableNow``); a processing-time trigger such as ``"5 seconds"`` keeps it
running. Restarting any job with the same checkpoint reads only new input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from riverbed.functions.text import one_line
from riverbed.operators.logs import (
    parse_logs,
    timed_valid_events,
    unusable_lines,
    with_outcome,
    with_request_record,
    with_request_url,
)
from riverbed.operators.posts import parse_posts, post_events, running_lengths, track
from riverbed.operators.running import admitted_until_quota
from riverbed.operators.reviews import average_rating, flatten, hourly_ratings, with_review
from riverbed.operators.text import explode_chars, tokenize
from riverbed.operators.windows import seconds, top_k, top_k_of_steps, tumbling
from riverbed.plans.logs import failure_alarm
from riverbed.session import materialise
from riverbed.sources.profile_store import enrich_from_store
from riverbed.streaming.keyed import keep_newest
from riverbed.streaming.sliding import sliding_count_steps
from riverbed.streaming.sinks import append_parquet, per_batch, print_pages
from riverbed.streaming.tables import latest_snapshot, newest_version, read_version, write_version


def land(stream: DataFrame, table: str, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Append the stream unchanged to a Parquet table: every input row once, across restarts."""
    return append_parquet(stream, table, checkpoint, trigger)


def quarantine_lines(logs: DataFrame, table: str, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Append log lines that no report can use to a Parquet table, each with its reason."""
    return append_parquet(unusable_lines(logs), table, checkpoint, trigger)


def hourly_status_counts(lines: DataFrame, snapshot: str, checkpoint: str,
                         trigger: str | None = None) -> StreamingQuery:
    """Requests per status and hour of request time from streamed log lines (``value``).

    Complete mode with no watermark: a line arriving hours late still updates its
    old hour, and every trigger replaces the snapshot with all hours, ordered by
    window then status.
    """
    events = timed_valid_events(lines, ["status"])
    counts = tumbling(events, "ts", "1 hour", ["status"]).orderBy("window_start", "status")
    return latest_snapshot(counts, snapshot, checkpoint, "complete", trigger)


def hourly_status_counts_watermarked(lines: DataFrame, table: str, checkpoint: str,
                                     lateness: str = "2 hours",
                                     trigger: str | None = None) -> StreamingQuery:
    """Hourly status counts for an endless stream: each hour emitted once, when final.

    The watermark trails the latest request time by ``lateness``; an hour is
    appended once the watermark passes its end, and lines arriving after that
    are dropped, so state stays bounded.
    """
    events = timed_valid_events(lines, ["status"]).withWatermark("ts", lateness)
    counts = tumbling(events, "ts", "1 hour", ["status"])
    return append_parquet(counts, table, checkpoint, trigger)


def running_average_rating(messages: DataFrame, snapshot: str, checkpoint: str,
                           trigger: str | None = None) -> StreamingQuery:
    """Mean rating over every review message seen so far, re-emitted after each trigger."""
    return latest_snapshot(average_rating(with_review(messages)), snapshot, checkpoint,
                           "complete", trigger)


def hourly_average_rating(messages: DataFrame, snapshot: str, checkpoint: str,
                          trigger: str | None = None) -> StreamingQuery:
    """Reviews, ratings and mean rating per hour of review time; late reviews update old hours."""
    return latest_snapshot(hourly_ratings(flatten(messages)), snapshot, checkpoint, "complete", trigger)


def agent_counts_per_batch(lines: DataFrame, output: str, checkpoint: str, sql: str,
                           agent_from: str = "agent", trigger: str | None = None) -> StreamingQuery:
    """Run ``sql`` over each micro-batch exposed as the view ``requests``.

    The batch rows carry ``batch_start`` (their arrival second) and ``agent``.
    Each batch's result goes to ``output/batch_id=N``, overwritten on replay;
    counts never carry from one batch to the next.
    """
    fields = ["request", "status"] + (["agent"] if agent_from == "agent" else [])
    records = with_request_record(parse_logs(lines, fields), agent_from).select(
        F.date_trunc("second", "arrival_ts").alias("batch_start"),
        F.col("agent_text").alias("agent"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        result = batch.sparkSession.sql(sql, requests=batch)
        result.write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")
    return per_batch(records, handle, checkpoint, trigger)


def relay_messages(feed: DataFrame, terms: DataFrame, output: str, checkpoint: str,
                   trigger: str | None = None, options: dict[str, str] | None = None) -> StreamingQuery:
    """Forward raw messages that mention a tracked term: null ``key``, original ``value`` bytes.

    With ``options`` for the Kafka connector, ``output`` is a topic; without, each micro-batch
    goes to ``output/batch_id=N`` as Parquet with the same two columns.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        records = track(batch, terms).select(F.lit(None).cast("binary").alias("key"),
                                             F.col("value").cast("binary").alias("value"))
        if options:
            records.write.format("kafka").options(**options).option("topic", output).save()
        else:
            records.write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")
    return per_batch(parse_posts(feed, keep_raw=True), handle, checkpoint, trigger)


def enrich_with_live_profiles(messages: DataFrame, load_cells, output: str, checkpoint: str,
                              trigger: str | None = None) -> StreamingQuery:
    """Attach to each micro-batch of reviews the profiles as they stand when the batch runs.

    ``load_cells(spark)`` returns the profile cells, read anew for every batch, so profile changes
    show up in later batches. Only the profiles of the batch's customers are read, by their
    keys; a store in key order (``sources.profile_store``) answers that from a few row groups.
    """
    reviews = flatten(messages)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = materialise(batch, "reviews")
        enriched = enrich_from_store(batch, load_cells(batch.sparkSession))
        enriched.write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")
    return per_batch(reviews, handle, checkpoint, trigger)


def archive_posts(feed: DataFrame, root: str, ledger: str, checkpoint: str, limit: int = 1000,
                  unit: str = "post", trigger: str | None = None) -> StreamingQuery:
    """Write posts as text under ``root/batch_id=N``, feed batch by feed batch, up to a quota, then stop.

    A feed batch is saved whole when the posts (or characters, ``unit="char"``) of those saved
    before it total at most ``limit``; the archive then has one post (or one character) per
    line, line breaks replaced by spaces. The first batch refused closes the archive: nothing
    more is written and the query stops. ``archived`` tells which line is of which message.

    A feed batch must arrive within one trigger. The ledger notes what each trigger saved, so
    the quota survives restarts, and a replayed trigger rewrites its own folders and entries.
    """
    size = F.length("text") if unit == "char" else F.lit(1)
    closed = False

    def handle(batch: DataFrame, trigger_id: int) -> None:
        nonlocal closed
        if closed:
            return
        entries = ledger_entries(batch.sparkSession, ledger, trigger_id)
        closed = entries is not None and bool(entries.where("NOT saved").head(1))
        if closed:
            return
        before = 0 if entries is None else entries.agg(F.sum("n_units")).first()[0] or 0
        posts = materialise(batch.select("batch_id", "msg_id", "text"), "archive-feed")
        sizes = posts.groupBy("batch_id").agg(F.sum(size).cast("long").alias("n_units")).where("n_units > 0")
        admitted = admitted_until_quota(sizes, "batch_id", limit - before).select(
            "batch_id", F.lit(True).alias("saved"))
        kept = posts.join(admitted, "batch_id", "left_semi")
        rows = (explode_chars(kept, "text", keep=["batch_id", "msg_id"]).select("batch_id", "msg_id", "pos", "ch")
                if unit == "char" else kept)
        write_version(rows, f"{ledger}/rows", trigger_id)
        written = batch.sparkSession.read.schema(rows.schema).parquet(f"{ledger}/rows/version={trigger_id}")
        (written.select("batch_id", one_line(F.col(rows.columns[-1])).alias("line"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").text(root))
        write_version(sizes.join(admitted, "batch_id", "left").select(
            "batch_id", "n_units", F.coalesce("saved", F.lit(False)).alias("saved")), f"{ledger}/batches", trigger_id)
    query = per_batch(parse_posts(feed), handle, checkpoint, trigger)
    listener = StopWhenClosed(feed.sparkSession, query, ledger)
    feed.sparkSession.streams.addListener(listener)
    if not query.isActive:  # it ended before the listener could hear of it
        feed.sparkSession.streams.removeListener(listener)
    return query


def ledger_entries(spark: SparkSession, ledger: str, before: int | None = None) -> DataFrame | None:
    """Feed batches that triggers (those under ``before``) noted in a ledger; None if nothing yet."""
    if newest_version(f"{ledger}/batches", before) is None:
        return None
    entries = spark.read.parquet(f"{ledger}/batches")
    return entries if before is None else entries.where(F.col("version") < before)


def archived(spark: SparkSession, ledger: str) -> DataFrame:
    """What the archive holds: ``batch_id, msg_id, text``, or ``pos`` and ``ch`` for characters."""
    return spark.read.parquet(f"{ledger}/rows").drop("version")


def archive_closed(spark: SparkSession, ledger: str) -> bool:
    """Whether a batch has been refused."""
    entries = ledger_entries(spark, ledger)
    return entries is not None and bool(entries.where("NOT saved").head(1))


class StopWhenClosed(StreamingQueryListener):
    """Stop an archiving query after the trigger that closed its archive."""

    def __init__(self, spark: SparkSession, query: StreamingQuery, ledger: str):
        self.spark, self.query, self.run, self.ledger = spark, query, str(query.runId), ledger

    def check(self, run: object) -> None:
        if str(run) == self.run and self.query.isActive and archive_closed(self.spark, self.ledger):
            self.query.stop()

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        self.check(event.progress.runId)

    def onQueryIdle(self, event) -> None:
        self.check(event.runId)

    def onQueryTerminated(self, event) -> None:
        if str(event.runId) == self.run:
            self.spark.streams.removeListener(self)


def sliding_top_k_stream(stream: DataFrame, ts: str, key: str, output: str, checkpoint: str,
                         k: int = 10, size: str = "300 seconds", slide: str = "1 second",
                         lateness: str = "10 minutes", trigger: str | None = None) -> StreamingQuery:
    """Report the top ``k`` values of ``key`` of each sliding window as the window closes.

    A window closes when the watermark (latest ``ts`` less ``lateness``) reaches its end; its
    counts then arrive in one micro-batch, where they are ranked (count descending, then value)
    and written to ``output/batch_id=N``, overwritten on replay. See ``sliding_count_steps`` for
    the state held and for heartbeats, which close the last windows.
    """
    counts = sliding_count_steps(stream, ts, key, seconds(size), seconds(slide), lateness)

    def handle(batch: DataFrame, batch_id: int) -> None:
        ranked = top_k_of_steps(materialise(batch, "closed-windows"), "key", size, slide, k)
        ranked.withColumnRenamed("key", key).write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")
    return per_batch(counts, handle, checkpoint, trigger)


def top_urls(lines: DataFrame, ts: str, output: str, checkpoint: str, **options) -> StreamingQuery:
    """The most requested URLs of each sliding window, as it closes; a null line only lets time pass."""
    urls = with_request_url(parse_logs(lines, ["request"]))
    asked = urls.select(ts, F.when(F.col("value").isNotNull(), F.col("url")).alias("url"))
    return sliding_top_k_stream(asked, ts, "url", output, checkpoint, **options)


def trending_terms(feed: DataFrame, output: str, checkpoint: str, **options) -> StreamingQuery:
    """The most used words of posts of each sliding window, as it closes; keep-alives only let time pass."""
    words = tokenize(parse_posts(feed), "text", keep=["arrival_ts"]).select("arrival_ts", "word")
    keep_alives = feed.where("value IS NULL").select("arrival_ts", F.lit(None).cast("string").alias("word"))
    return sliding_top_k_stream(words.union(keep_alives), "arrival_ts", "word", output, checkpoint, **options)


def failure_alarm_stream(lines: DataFrame, ts: str, table: str, checkpoint: str,
                         lateness: str = "10 minutes", trigger: str | None = None,
                         **alarm_options) -> StreamingQuery:
    """Alarm state of every five-minute window sliding by one second, written as windows close.

    ``ts`` is the arrival time of the lines, for instance the Kafka message time or
    ``_metadata.file_modification_time`` of a folder stream. A null line only lets time pass.
    Each micro-batch goes to ``table/batch_id=N``, overwritten on replay.
    """
    kind = F.when(F.col("value").isNotNull(), F.col("outcome"))
    labelled = with_outcome(parse_logs(lines, ["status"])).select(ts, kind.alias("outcome"))
    counts = sliding_count_steps(labelled, ts, "outcome", 300, 1, lateness)
    measures = {"successes": "Success", "failures": "Failure", "others": "Other"}

    def handle(batch: DataFrame, batch_id: int) -> None:
        ends = batch.select("key", "total", F.explode(F.sequence("first_end", "last_end")).alias("end"))
        sums = ends.groupBy("end").agg(*[
            F.coalesce(F.sum(F.when(F.col("key") == kind, F.col("total"))), F.lit(0)).alias(name)
            for name, kind in measures.items()])
        windows = sums.select(F.timestamp_seconds(F.col("end") - 300).alias("window_start"),
                              F.timestamp_seconds("end").alias("window_end"), *measures)
        failure_alarm(windows, **alarm_options).write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")
    return per_batch(counts, handle, checkpoint, trigger)


def post_lengths(feed: DataFrame, table: str, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Running count, total, mean and maximum of post lengths after each feed batch with posts.

    Each trigger writes the figures of its own feed batches to ``table/version=N``. They go on from
    the last figures of the newest version before it, so neither a trigger nor
    ``latest_lengths`` reads more than one version, and a restart or replay changes nothing. Feed
    batches must arrive in order, each within one trigger.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        runs = running_lengths(batch)
        before = latest_lengths(batch.sparkSession, table, batch_id)
        if before:
            total = F.col("total_chars") + before["total_chars"]
            count = F.col("n_rows") + before["n_rows"]
            runs = runs.select("batch_id", count.alias("n_rows"), total.alias("total_chars"),
                               (total / count).alias("avg_length"),
                               F.greatest("max_length", F.lit(before["max_length"])).alias("max_length"))
        runs = materialise(runs, "post-lengths")
        if runs.head(1):
            write_version(runs, table, batch_id)
    return per_batch(parse_posts(feed), handle, checkpoint, trigger)


def latest_lengths(spark: SparkSession, table: str, before: int | None = None) -> Row | None:
    """The newest running figures, of triggers below ``before`` if given; None if there are none."""
    newest = read_version(spark, table, before)
    return None if newest is None else newest.orderBy(F.desc("batch_id")).first()


def preview_posts(feed: DataFrame, table: str, checkpoint: str, rows: int = 10,
                  trigger: str | None = None) -> StreamingQuery:
    """Print, for each micro-batch, the ``rows`` lowest-id posts of every feed batch in it.

    What was printed stays in ``table/version=N``. A feed batch must arrive within one trigger.
    A trigger may hold any number of feed batches; they are fetched for printing page by page.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        shown = top_k(batch, ["batch_id"], [F.asc("msg_id")], rows).select("batch_id", "msg_id", "text")
        write_version(shown, table, batch_id)
        printed = batch.sparkSession.read.schema(shown.schema).parquet(f"{table}/version={batch_id}")
        print_pages(printed, ["batch_id", "msg_id"])
    return per_batch(parse_posts(feed), handle, checkpoint, trigger)


def latest_reviews(messages: DataFrame, table: str, checkpoint: str,
                   trigger: str | None = None) -> StreamingQuery:
    """Keep each review once, in the form of its latest message; reviews without an id are left out.

    The table also holds the message's ``timestamp``, ``topic``, ``partition`` and ``offset``.
    """
    order = ["timestamp", "topic", "partition", "offset"]
    reviews = flatten(messages, keep=order).where(F.col("review_id").isNotNull())
    return keep_newest(reviews, ["review_id"], order, table, checkpoint, trigger=trigger)


def current_posts(feed: DataFrame, table: str, checkpoint: str,
                  trigger: str | None = None) -> StreamingQuery:
    """Keep the newest delivery of every post, and a row with ``deleted`` for every delete notice.

    A deletion outranks all deliveries, whether they arrive before or after it.
    """
    events = post_events(feed)
    return keep_newest(events, ["id"], ["deleted", "msg_id"], table, checkpoint, trigger=trigger)


def profile_sync(changes: DataFrame, cells: DataFrame, table: str, checkpoint: str,
                 trigger: str | None = None) -> StreamingQuery:
    """Apply cell changes to the profile store; a row with a null ``value`` is a deleted cell.

    The highest version decides; on equal versions a change beats a stored cell, and a later
    change an earlier one.
    """
    columns = ["row_key", "family", "qualifier", "version", "value", "change_id"]
    stored = cells.withColumn("change_id", F.lit(None).cast("long")).select(columns)
    return keep_newest(changes.select(columns), ["row_key", "family", "qualifier"],
                       ["version", "change_id"], table, checkpoint, initial=stored, trigger=trigger)
