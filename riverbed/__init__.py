"""riverbed: Spark-native analytics for access logs, product reviews, short posts and text.

The package is organised by layer:

* ``sources``   -- reading tables, folders of files and topics (batch and streaming).
* ``functions`` -- column expressions (tokenising, log grammar, JSON, lengths).
* ``operators`` -- DataFrame -> DataFrame transforms shared by batch and streaming.
* ``plans``     -- named batch jobs over a folder of Parquet tables.
* ``streaming`` -- Structured Streaming jobs: ingest, windowed aggregates, per-batch sinks.
"""

__version__ = "0.1.0"
