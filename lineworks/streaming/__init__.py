"""Restartable Structured Streaming jobs.

Every job reads a streaming DataFrame (any ``readStream`` source; the helpers
here read Parquet files landing in a folder), keeps its progress and state in
a checkpoint folder, and writes its output so that a re-run micro-batch
replaces, never duplicates, what it wrote before:

* selection and ingest use the Parquet file sink (exactly-once by its log);
* running state counts run in update mode and write each micro-batch's
  changed rows to ``batch=<id>``; the current table is the latest row per key;
* hourly unique users run in append mode: each hour is written once, when the
  watermark closes it, and at the end of an input the hours still open are
  read from the checkpointed aggregation state;
* event dedup runs per micro-batch with a checkpointed table of seen ids, so
  the earliest copy wins even inside one micro-batch; a variant on Spark's
  own deduplication state (``dropDuplicatesWithinWatermark``) is available
  when any copy within a micro-batch will do.
"""
