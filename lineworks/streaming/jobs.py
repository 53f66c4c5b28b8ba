"""The streaming jobs.

Each ``start_*`` function takes a streaming DataFrame and output and
checkpoint folders and returns the running query; stopping it and starting it
again with the same folders resumes where it left off.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lineworks.plans.archive import select_by_year
from lineworks.plans.campaigns import typed_campaigns
from lineworks.plans.visits import EVENT_COLUMNS, first_deliveries
from lineworks.streaming.common import batch_partition_sink, read_optional, wall_clock_instant, with_trigger


def start_year_selection(
    lines: DataFrame, out: str, checkpoint: str, available_now: bool = True, interval: str | None = None
) -> StreamingQuery:
    """Append archive lines whose embedded year is at least 1895 to ``out``.

    Stateless; the file sink's log makes each line land exactly once across
    stops and restarts.
    """
    kept = select_by_year(lines.select("line_id", "line"))
    writer = kept.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
    return with_trigger(writer.outputMode("append"), available_now, interval).start()


def start_campaign_ingest(
    lines: DataFrame, out: str, checkpoint: str, available_now: bool = True, interval: str | None = None
) -> StreamingQuery:
    """Append typed campaigns parsed from arriving export lines to the table at ``out``.

    Header copies are dropped in every file and field counts validated, as in
    the batch ingest; the file sink gives exactly-once output.
    """
    typed = typed_campaigns(lines)
    writer = typed.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
    return with_trigger(writer.outputMode("append"), available_now, interval).start()


def start_state_distribution(
    lines: DataFrame, out: str, checkpoint: str, available_now: bool = True, interval: str | None = None
) -> StreamingQuery:
    """Keep a running campaign count per exact state text.

    The counts live in the checkpointed state store; each micro-batch writes
    the states whose count changed (update mode) to ``out/batch=<id>``.
    """
    counts = typed_campaigns(lines).groupBy("state").agg(F.count(F.lit(1)).alias("count"))
    writer = (
        counts.writeStream.outputMode("update")
        .foreachBatch(batch_partition_sink(out))
        .option("checkpointLocation", checkpoint)
    )
    return with_trigger(writer, available_now, interval).start()


def start_hourly_unique_users(
    events: DataFrame,
    out: str,
    checkpoint: str,
    lateness: str = "4 days",
    available_now: bool = True,
    interval: str | None = None,
    output_mode: str = "update",
) -> StreamingQuery:
    """Distinct visitors and events per event-time hour of an arriving visit feed.

    Event time is the stored wall-clock ``ts``.  Rows more than ``lateness``
    behind the latest event time seen may be dropped.  Distinct counts are
    built from two deduplications, (hour, visitor) and (hour, event), whose
    state expires with the watermark; their union feeds one running count
    per hour.

    ``output_mode="update"`` writes the hours whose counts changed in each
    micro-batch to ``out/batch=<id>``; the current table is the latest row per
    hour (:func:`lineworks.streaming.common.latest_rows`), complete as soon as
    the input has been read.  ``output_mode="append"`` writes each hour once,
    when the watermark has passed its end and it can no longer change.  The
    watermark runs on the wall-clock time read as UTC, so the session time
    zone (and its daylight-saving changes) does not affect the hours.
    """
    if output_mode not in ("update", "append"):
        raise ValueError("output_mode must be 'update' or 'append'")
    timed = events.withColumn("_event_time", wall_clock_instant("ts")).withWatermark("_event_time", lateness)
    timed = timed.withColumn("_hour", F.window(F.col("ts"), "1 hour")["start"])
    users = (
        timed.where(F.col("user_id").isNotNull())
        .dropDuplicatesWithinWatermark(["_hour", "user_id"])
        .select("_event_time", "_hour", F.lit(1).alias("_u"), F.lit(0).alias("_e"))
    )
    evts = timed.dropDuplicatesWithinWatermark(["_hour", "event_id"]).select(
        "_event_time", "_hour", F.lit(0).alias("_u"), F.lit(1).alias("_e")
    )
    sums = [F.sum("_u").cast("long").alias("n_users"), F.sum("_e").cast("long").alias("n_events")]
    both = users.unionByName(evts)
    if output_mode == "append":
        # Grouping by the event-time window lets the watermark close each hour;
        # the wall-clock hour rides along as the key that names it.
        counts = both.groupBy(F.window("_event_time", "1 hour").alias("_w"), F.col("_hour")).agg(*sums).select(
            F.col("_hour").alias("window_start"), "n_users", "n_events")
    else:
        counts = both.groupBy(F.col("_hour").alias("window_start")).agg(*sums)
    writer = (
        counts.writeStream.outputMode(output_mode)
        .foreachBatch(batch_partition_sink(out))
        .option("checkpointLocation", checkpoint)
    )
    return with_trigger(writer, available_now, interval).start()


def start_event_dedup(
    events: DataFrame,
    out: str,
    checkpoint: str,
    horizon: datetime.timedelta = datetime.timedelta(days=1),
    available_now: bool = True,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each event's first-arrived copy to ``out``; drop re-deliveries.

    Within a micro-batch the copy with the earliest ``received_at`` wins
    (a partial ``min_by`` per event id).  Ids already emitted are kept in a
    seen table below the checkpoint folder, partitioned by arrival day, and a
    copy is dropped when its id was seen no more than ``horizon`` before it;
    only the day folders inside the horizon are read, so the state that
    matters is bounded by one horizon of traffic.  A replayed micro-batch
    overwrites its own output folder and ignores seen rows it wrote before
    (they carry its batch id); appending them again is harmless.
    """
    seen_dir = f"{checkpoint}/seen"

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        first = first_deliveries(batch)
        earliest = batch.agg(F.min("received_at")).first()[0]
        seen = read_optional(spark, seen_dir)
        if seen is not None and earliest is not None:
            oldest_day = (earliest - horizon).date()
            seen = seen.where((F.col("day") >= F.lit(oldest_day)) & (F.col("batch") < batch_id)).select(
                F.col("event_id").alias("_id"), F.col("received_at").alias("_seen_at")
            )
            redelivered = (first["event_id"] == seen["_id"]) & (
                seen["_seen_at"] >= first["received_at"] - F.lit(horizon)
            )
            first = first.join(seen, redelivered, "left_anti")
        target = f"{out}/batch={batch_id}"
        first.select(*EVENT_COLUMNS).write.mode("overwrite").parquet(target)
        emitted = spark.read.parquet(target).select(
            "event_id", "received_at", F.lit(batch_id).cast("long").alias("batch"),
            F.col("received_at").cast("date").alias("day"),
        )
        # Range-partitioned by arrival time, each task writes one or two day folders.
        emitted = emitted.repartitionByRange("received_at")
        emitted.write.mode("append").partitionBy("day").parquet(seen_dir)

    writer = events.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return with_trigger(writer, available_now, interval).start()


def start_event_dedup_in_state_store(
    events: DataFrame,
    out: str,
    checkpoint: str,
    horizon: str = "1 day",
    available_now: bool = True,
    interval: str | None = None,
) -> StreamingQuery:
    """Drop re-delivered events with Spark's own deduplication state.

    ``dropDuplicatesWithinWatermark`` keeps each event id in the checkpointed
    state store until the arrival-time watermark passes it by ``horizon``, and
    appends the first copy it meets to the Parquet table at ``out``.  Across
    micro-batches that is the first-arrived copy; within one micro-batch any
    copy may win, so ``received_at`` can differ from :func:`start_event_dedup`
    (all other columns of copies are equal).
    """
    arrived = events.withColumn("_arrival", wall_clock_instant("received_at")).withWatermark("_arrival", horizon)
    firsts = arrived.dropDuplicatesWithinWatermark(["event_id"]).select(*EVENT_COLUMNS)
    writer = firsts.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
    return with_trigger(writer.outputMode("append"), available_now, interval).start()


def open_hours(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Hours an append-mode :func:`start_hourly_unique_users` run has not emitted yet.

    When the input is known to be complete, these rows finish the table:
    the job's output plus the open hours is every hour with rows.  The counts
    are the running sums held in the checkpointed aggregation state.
    """
    from pyspark.errors import AnalysisException

    from lineworks.streaming.common import aggregation_state

    try:
        state = aggregation_state(spark, checkpoint)
    except AnalysisException:  # no micro-batch has committed state yet
        return spark.createDataFrame([], "window_start timestamp_ntz, n_users bigint, n_events bigint")
    # The key is (event-time window, wall-clock hour); the two running sums
    # share the field name "sum", so a struct cast renames them by position.
    sums = F.col("value").cast("struct<n_users:bigint,n_events:bigint>")
    return state.select(F.col("key._hour").alias("window_start"), sums.alias("v")).select(
        "window_start", "v.n_users", "v.n_events")
