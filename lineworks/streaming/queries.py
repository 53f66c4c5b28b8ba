"""The streaming jobs run over a table folder until everything present is processed.

Each function streams ``<tables_dir>/<table>.parquet`` (a file or a folder of
part files, see :func:`table_stream`) with an ``availableNow`` trigger,
keeps output and checkpoint in a new folder below the session's checkpoint
root, waits for the run to finish and returns the job's output table.  What
is present when the run starts is one arrival, processed as one micro-batch;
continuous deployments call the ``start_*`` jobs with their own source and
trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lineworks.plans.visits import EVENT_COLUMNS
from lineworks.session import scratch_path
from lineworks.streaming.common import latest_rows, read_optional, run_to_end, table_stream
from lineworks.streaming.jobs import (
    open_hours,
    start_campaign_ingest,
    start_event_dedup,
    start_hourly_unique_users,
    start_state_distribution,
    start_year_selection,
)


def _folders(spark: SparkSession, name: str) -> tuple[str, str]:
    base = scratch_path(spark, name)
    return f"{base}/out", f"{base}/checkpoint"


def stream_year_selection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year selection over ``archive_lines`` read as a stream: ``line_id, line``."""
    out, ck = _folders(spark, "stream-year-selection")
    run_to_end(start_year_selection(table_stream(spark, tables_dir, "archive_lines"), out, ck))
    return spark.read.parquet(out).select("line_id", "line")


def stream_campaign_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed campaign ingest over ``campaign_lines`` read as a stream."""
    out, ck = _folders(spark, "stream-campaign-ingest")
    run_to_end(start_campaign_ingest(table_stream(spark, tables_dir, "campaign_lines"), out, ck))
    return spark.read.parquet(out)


def stream_state_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running campaign counts per state over ``campaign_lines`` read as a stream."""
    out, ck = _folders(spark, "stream-state-distribution")
    run_to_end(start_state_distribution(table_stream(spark, tables_dir, "campaign_lines"), out, ck))
    return latest_rows(spark, out, ["state"]).select("state", "count")


def stream_event_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-arrived copy of every event of ``visit_events`` read as a stream."""
    out, ck = _folders(spark, "stream-event-dedup")
    run_to_end(start_event_dedup(table_stream(spark, tables_dir, "visit_events"), out, ck))
    return spark.read.parquet(out).select(*EVENT_COLUMNS)


def stream_hourly_unique_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct visitors and events per event-time hour of ``visit_events`` read as a stream.

    The job runs in append mode, so each hour is written once, when the
    watermark shows it can no longer change.  Once everything present has
    been read the input is complete, and the hours still open in the
    checkpointed state are added to give the final table.
    """
    out, ck = _folders(spark, "stream-hourly-unique-users")
    run_to_end(start_hourly_unique_users(table_stream(spark, tables_dir, "visit_events"), out, ck,
                                         output_mode="append"))
    emitted = read_optional(spark, out)
    finished = open_hours(spark, ck)
    if emitted is None:
        return finished
    return emitted.select("window_start", "n_users", "n_events").unionByName(finished)
