"""The corpus pipeline over small tables written by the test."""

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_columns_and_take_effect(spark, docs, texts, tmp_path):
    folder = str(tmp_path)
    labels = docs.select("doc_id", F.when(F.col("text").contains("#"), 0).otherwise(1).alias("quality"))
    labels.write.parquet(f"{folder}/labels.parquet")
    docs.drop("n_words").write.parquet(f"{folder}/documents.parquet")
    table = spark.read.parquet(f"{folder}/documents.parquet")
    kept = corpus_pipeline.keep_one_of_each_group(spark, table, folder)
    assert kept.columns == table.columns
    ids = {r["doc_id"] for r in kept.collect()}
    assert 8 not in ids and 14 not in ids and {7, 13, 0, 1} <= ids
    cut = {r["doc_id"]: r for r in corpus_pipeline.cut_repeated_passages(spark, table, folder).collect()}
    assert 8 not in cut and len(cut[12]["text"].split()) == 30 and cut[12]["n_chars"] == len(cut[12]["text"])
    assert cut[4]["text"] == texts[4]
    rows = corpus_pipeline.run(spark, folder)
    assert rows.columns == ["doc_id", "n_tokens", "ids", "decoded"] and rows.count() > 20
    encoded = corpus_pipeline.encode_texts(spark, table, folder)
    assert {r["doc_id"]: r["decoded"] for r in encoded.collect()} == {i: t or "" for i, t in texts.items()}
