"""Named Parquet tables in a folder, ``<folder>/<name>.parquet``, with their schemas.

Schemas are declared rather than inferred so that streaming readers over the same
layout need no sampling pass and batch readers prune columns at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LOG_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("value", T.StringType()),
])

REVIEW_MESSAGES = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

PROFILE_CELLS = T.StructType([
    T.StructField("row_key", T.StringType()),
    T.StructField("family", T.StringType()),
    T.StructField("qualifier", T.StringType()),
    T.StructField("version", T.LongType()),
    T.StructField("value", T.BinaryType()),
])

POST_MESSAGES = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("value", T.StringType()),
])

TEXT_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
])

TRACKED_TERMS = T.StructType([
    T.StructField("term_id", T.IntegerType()),
    T.StructField("term", T.StringType()),
    T.StructField("added_ts", T.TimestampType()),
])

PROFILE_CHANGES = T.StructType([
    T.StructField("change_id", T.LongType()),
    T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("row_key", T.StringType()),
    T.StructField("family", T.StringType()),
    T.StructField("qualifier", T.StringType()),
    T.StructField("version", T.LongType()),
    T.StructField("value", T.BinaryType()),
])

SCHEMAS = {
    "log_lines": LOG_LINES,
    "review_messages": REVIEW_MESSAGES,
    "profile_cells": PROFILE_CELLS,
    "post_messages": POST_MESSAGES,
    "text_lines": TEXT_LINES,
    "tracked_terms": TRACKED_TERMS,
    "profile_changes": PROFILE_CHANGES,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir``; columns not used later are pruned at the scan."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))
