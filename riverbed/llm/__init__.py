"""Preparing training corpora at scale: filtering, deduplication, mixing, sharding and tokens.

Each module holds one operator over a DataFrame of documents, pages or vectors; ``jobs`` has
the named jobs, each ``(spark, tables_dir) -> DataFrame``.
"""
