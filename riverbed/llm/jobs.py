"""Named jobs over the tables of a folder, each ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.llm import (
    byte_bpe,
    id_files,
    mixing,
    ngram_join,
    passages,
    quality_model,
    quality_rules,
    sharding,
    simhash,
    vector_search,
    warc,
)
from riverbed.session import work_path
from riverbed.sources.tables import read_table


def tokenizer_file(name: str) -> bytes:
    """A vocabulary file of the folder that TOKENIZER_DIR names."""
    return Path(os.environ["TOKENIZER_DIR"], name).read_bytes()


def write_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the token ids of all documents to id files and read back their places and checksums.

    Ids come from the 49k word-level vocabulary; id 2 ends each document.
    """
    folder = work_path(spark, "token-ids")
    manifest = id_files.write_ids(read_table(spark, tables_dir, "documents"), folder,
                                  tokenizer_file("word_bpe_49k.json").decode(), end_id=2)
    return id_files.read_ids(manifest, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix takes in which sources weigh 3, 1 and 2 in turn.

    The mix has one and a half times the words of all documents.
    """
    taken, sizes, sources = mixing.mix(read_table(spark, tables_dir, "documents"), [3, 1, 2], 1.5)
    words = taken.groupBy(F.col("doc_id").alias("_id"), F.col("copy").alias("_copy")).agg(
        F.sum("n_words").alias("_taken"))
    figures = sources.select(F.col("source").alias("_source"), "source_size", "target")
    return (sizes.join(figures, F.col("source").eqNullSafe(F.col("_source")))
            .join(words, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("copy") == F.col("_copy")), "left")
            .select("doc_id", "size", "source_size", "target",
                    F.coalesce("_taken", F.lit(0)).cast("long").alias("taken")))


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place all documents in 24 shards of nearly equal bytes, copies together."""
    placed = sharding.shard_by_bytes(read_table(spark, tables_dir, "documents"), 24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"),
                         F.col("shard").cast("int").alias("shard"), "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def judge_by_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule figures of every document and whether it and its source pass."""
    judged = quality_rules.judge_documents(read_table(spark, tables_dir, "documents"), "source")
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         "n_repeat_words", "base_failed", "kept")


def encode_and_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Byte-level BPE ids of all documents, decoded again, as counts and digests."""
    encoded = byte_bpe.encode_documents(read_table(spark, tables_dir, "documents"),
                                        tokenizer_file("byte_bpe_50k.tiktoken"), decode=True)
    return encoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document, those removed as repeats of an earlier passage, and what is kept."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return passages.remove_repeats(docs).select(
        "doc_id", "n_words", "n_removed",
        F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, equal payloads once, and read the archives back with every payload checked."""
    folder = work_path(spark, "archives")
    warc.write_archives(warc.mark_revisits(read_table(spark, tables_dir, "pages"),
                                           "page_id", "url", "html"), folder)
    records = warc.read_archives(
        spark, folder, "record_id string, record_type string, refers_to string, "
        "payload_digest string, payload_bytes long", verify=True)
    page = lambda column: F.substring_index(column, ":", -1).cast("long")
    return records.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest",
                          "record_type", page("refers_to").alias("refers_to"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors, by inner product, of every vector whose id 20 divides."""
    return vector_search.nearest(read_table(spark, tables_dir, "embeddings"),
                                 F.col("vec_id") % 20 == 0, 20, "vec_id", "embedding")


def held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def training_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels of the documents that classifiers may learn from."""
    return read_table(spark, tables_dir, "labels").filter(~held_out())


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learnt from the labels of two thirds of the ids.

    The other third, by a checksum of the id, is held out to measure accuracy on.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = quality_model.score_documents(docs, training_labels(spark, tables_dir), "quality")
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def join_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class of near-duplicate texts and number of similar texts of every document."""
    return ngram_join.near_duplicates(read_table(spark, tables_dir, "documents"))


def link_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest id among those linked to it."""
    return simhash.similar_fingerprints(read_table(spark, tables_dir, "documents"))
