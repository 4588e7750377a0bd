"""Batch ingestion, data-quality and curation jobs on Spark.

The package reads relational extracts (Parquet files or JDBC sources), checks
them, and curates them through raw (bronze), cleansed (silver) and presentation
(gold) layers that are published as external tables.

Subpackages:

* ``functions`` - column expressions (text cleansing, audit stamps, money).
* ``operators`` - DataFrame-to-DataFrame building blocks (dedupe, checks,
  sketches, graph and matching operators, change-feed merges).
* ``sources`` - readers and writers: source tables, JDBC, layers, catalog.
* ``plans`` - the curated jobs built from the operators.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
