"""A clean request table kept from the raw log stream: each request once, filed under its day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riverbed.operators.logs import request_log_rows
from riverbed.session import materialise
from riverbed.streaming.sinks import per_batch
from riverbed.streaming.tables import file_store, folder_names

# Columns of the request table.
REQUEST_LOG = ("line_id bigint, ts timestamp, day date, ip string, client string, user string, method string, url string, "
               "protocol string, status int, bytes bigint, referer string, agent string")
# Columns of the table of unusable lines.
QUARANTINE = "line_id bigint, source_file string, value string, reason string, arrival_day date"


def keep_requests(lines: DataFrame, table: str, quarantine: str, checkpoint: str,
                  trigger: str | None = None) -> StreamingQuery:
    """File requests under the UTC day they were made, unusable lines under the day they arrived.

    A line delivered again, with the same ``line_id`` and content, is written once, whenever it comes;
    a late line goes to its own day. ``quarantine`` tells the reason: ``no_match`` or ``bad_time``.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = materialise(batch, "requests")
        add_once(rows.where("reason IS NULL").drop("reason", "arrival_day", "source_file", "value"),
                 table, "day", "line_id", batch_id)
        add_once(rows.where("reason IS NOT NULL").select("line_id", "source_file", "value", "reason", "arrival_day"),
                 quarantine, "arrival_day", "line_id", batch_id)
    return per_batch(request_log_rows(lines), handle, checkpoint, trigger)


def add_once(rows: DataFrame, table: str, day: str, key: str, batch_id: int) -> None:
    """Append the rows whose ``key`` the table lacks, to ``table/<day>=.../batch_id=<batch_id>``.

    Rows with equal keys must be of the same day. Only the days of ``rows`` are searched for their keys,
    and there only files whose keys lie in the same range. A replayed micro-batch ignores what it wrote before
    and writes the same again.
    """
    spark = rows.sparkSession
    extent = rows.agg(F.collect_set(F.col(day).cast("string")).alias("days"),
                      F.min(key).alias("low"), F.max(key).alias("high")).first()
    new = rows.dropDuplicates([key])
    store, folder = file_store(table)
    held = sorted({f"{day}={d}" for d in extent["days"]} & set(folder_names(store, folder)))
    if held:
        known = spark.read.option("basePath", table).schema(_with_batch(rows)).parquet(*[f"{table}/{d}" for d in held])
        earlier = known.where((F.col("batch_id") < batch_id) & F.col(key).between(extent["low"], extent["high"]))
        new = new.join(earlier.select(key), key, "left_anti")
    # Most lines are of one day: adaptive execution gathers small days and splits large ones over tasks.
    (new.withColumn("batch_id", F.lit(batch_id).cast("long")).hint("rebalance", day).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(day, "batch_id").parquet(table))


def read_days(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """A table written by ``add_once``, with the columns of ``schema``; a filter on the day prunes folders."""
    empty = spark.createDataFrame([], schema)
    return spark.read.schema(_with_batch(empty)).parquet(table).select(empty.columns)


def _with_batch(rows: DataFrame) -> str:
    return ", ".join(f"`{name}` {kind}" for name, kind in [*rows.dtypes, ("batch_id", "bigint")])
