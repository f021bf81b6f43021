"""Folders of plain-text files, read as one row per line, in batch or as a stream.

Lines end at ``\\n`` only, so a carriage return before the newline stays part of
the line, as it would for a program splitting the file on newlines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LINE_SEPARATOR = "\n"


def read_lines(spark: SparkSession, folder: str, with_file: bool = False) -> DataFrame:
    """Every line of every file under ``folder``: ``value`` (and ``file_name``)."""
    df = (spark.read.option("lineSep", LINE_SEPARATOR).option("recursiveFileLookup", "true")
          .text(folder))
    return df.withColumn("file_name", F.input_file_name()) if with_file else df


def stream_lines(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None,
                 with_file: bool = False) -> DataFrame:
    """New files appearing in ``folder``, streamed as lines (``value``; optionally ``file_name``)."""
    reader = spark.readStream.option("lineSep", LINE_SEPARATOR)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    df = reader.text(folder)
    return df.withColumn("file_name", F.col("_metadata.file_path")) if with_file else df


def stream_files(spark: SparkSession, folder: str, schema, fmt: str = "parquet",
                 max_files_per_trigger: int | None = None, glob: str | None = None) -> DataFrame:
    """New files of a declared schema appearing in ``folder``, as a stream."""
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(folder)
