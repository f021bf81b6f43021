"""From raw documents to token ids: filter, deduplicate, mix and encode a training corpus.

``STAGES`` are applied in turn. Each takes ``(spark, docs, tables_dir)`` and works on all
documents that the stage before it kept; all but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.llm import byte_bpe, jobs, mixing, ngram_join, passages, quality_model
from riverbed.session import materialise
from riverbed.sources.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    scored = quality_model.score_documents(docs, jobs.training_labels(spark, tables_dir),
                                           "quality", out="_score")
    return scored.filter("_score >= 0.5").drop("_score")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of near-duplicate documents keep the one with the smallest id."""
    groups = ngram_join.near_duplicates(docs)
    others = materialise(groups.filter("doc_id != class_id").select("doc_id"), "near-duplicates")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; drop documents of which nothing is left."""
    cut = passages.remove_repeats(docs)
    changed = F.col("n_removed") > 0
    text = F.when(changed, F.col("kept_text")).otherwise(F.col("text"))
    return (cut.filter(~changed | (F.col("n_removed") < F.col("n_words")))
            .withColumn("text", text)
            .withColumn("n_chars", F.when(changed, F.length("text")).otherwise(F.col("n_chars"))
                        .cast(docs.schema["n_chars"].dataType))
            .select(docs.columns))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take each source in its weight, one and a half times all words; a document may come twice."""
    taken, _, _ = mixing.mix(docs, [3, 1, 2], 1.5)
    return mixing.mixed_texts(docs, taken).withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Byte-level BPE ids of every text, and the text decoded from them again."""
    return byte_bpe.encode_documents(docs, jobs.tokenizer_file("byte_bpe_50k.tiktoken"), decode=True)


STAGES = [
    ("quality classifier", keep_good_texts),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("substring dedup", cut_repeated_passages),
    ("mixing sources to target weights", mix_sources),
    ("byte-level BPE encoding and decoding", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``, each stage's result stored for the next."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialise(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
