"""Batch and streaming data-processing patterns on Spark DataFrames.

Operators take DataFrames and column names and return lazy DataFrames, so
Catalyst plans the whole chain: filters reach the Parquet scan, aggregations
run partially before every shuffle, and nothing passes through the Python
process row by row.

Subpackages:

* ``sources``   readers and writers for text lines, keyed lines, CSV exports
                and Parquet tables.
* ``functions`` column expressions: tokenizers, record parsers, strict casts,
                map formatting.
* ``operators`` reusable relational, set, join, aggregate, ranking, text,
                basket, graph and sketch operators.
* ``plans``     the named queries, one function ``(spark, tables_dir)`` each,
                that bind the operators to the project tables.
* ``streaming`` restartable Structured Streaming versions of the ingest,
                selection, dedup and hourly-count jobs.
"""

__version__ = "0.1.0"
