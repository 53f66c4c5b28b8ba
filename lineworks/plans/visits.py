"""Shop visit feed: unique-user counts, per-user event sequences, dedup, sessions.

``visit_events`` is an event feed with re-deliveries: copies of one event
share its ``event_id`` and differ at most in ``received_at``.  A crawler user
and a hot product hold large shares of the rows, so every query here avoids
sending one key's rows to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lineworks.operators.aggregates import distinct_count_by_key, earliest_by
from lineworks.operators.baskets import also_bought
from lineworks.operators.ranking import number_in_parts, secondary_sort
from lineworks.operators.sketches import approx_distinct
from lineworks.session import scratch_path
from lineworks.sources.files import read_table, write_table

EVENT_COLUMNS = ["event_id", "user_id", "ts", "received_at", "event_type", "item", "session_id", "value", "props"]


def visit_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw ``visit_events`` feed."""
    return read_table(spark, tables_dir, "visit_events")


def user_event_sequence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secondary sort: each known visitor's events numbered in (ts, event_id, received_at) order.

    Re-deliveries are numbered too.  The numbering splits a heavy visitor
    over many tasks (see :func:`secondary_sort`).
    """
    rows = visit_events(spark, tables_dir).select("user_id", "event_id", "ts", "received_at")
    rows = rows.where(F.col("user_id").isNotNull())
    numbered = secondary_sort(rows, "user_id", ["ts", "event_id", "received_at"], "seq")
    return numbered.select("user_id", "seq", "event_id", "ts", "received_at")


EVENT_ORDER = ["ts", "event_id", "received_at"]


def write_user_event_files(spark: SparkSession, tables_dir: str, out: str, rows_per_file: int = 1_000_000) -> None:
    """Write known visitors' events to files sorted by visitor and time, inside each file and from file to file.

    There is one file for about ``rows_per_file`` events, so their number grows with the feed.  The
    rows are split at sampled bounds of (visitor, time), so a heavy visitor continues over several files
    instead of filling one task.  Fails if ``out`` exists.
    """
    rows = visit_events(spark, tables_dir).where(F.col("user_id").isNotNull()).select(*EVENT_COLUMNS)
    files = -(-rows.count() // rows_per_file) or 1
    order = ["user_id", *EVENT_ORDER]
    rows.repartitionByRange(files, *order).sortWithinPartitions(*order).write.mode("errorifexists").parquet(out)


def read_user_event_files(spark: SparkSession, folder: str) -> DataFrame:
    """The events of :func:`write_user_event_files` with ``file_no`` and each visitor's event number ``seq``.

    Files are numbered from 1 in the order of their names, which is that of their rows.
    """
    rows = spark.read.parquet(folder).withColumn("_name", F.col("_metadata.file_name"))
    # Names begin with the number of the task that wrote them, padded to five digits or longer.
    task = F.regexp_extract("_name", r"^part-(\d+)", 1).cast("long")
    names = rows.select("_name").distinct().withColumn("file_no", F.row_number().over(Window.orderBy(task, "_name")))
    rows = rows.join(names, "_name").drop("_name")
    return number_in_parts(rows, "file_no", "user_id", EVENT_ORDER)


def user_event_files(spark: SparkSession, tables_dir: str, rows_per_file: int = 1_000_000) -> DataFrame:
    """Every known visitor's events, read back from sorted files with their number and file number."""
    out = scratch_path(spark, "user-events")
    write_user_event_files(spark, tables_dir, out, rows_per_file)
    events = read_user_event_files(spark, out)
    return events.select("user_id", "seq", "event_id", "ts", "received_at", "event_type", "item", "session_id", "value", "props", "file_no")


def distinct_users_per_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``item, n_users``: distinct known visitors with any event on the product."""
    rows = visit_events(spark, tables_dir).where(F.col("item").isNotNull())
    return distinct_count_by_key(rows, "item", "user_id", "n_users")


def approx_distinct_users_per_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``item, n_users`` estimated from mergeable HLL sketches."""
    rows = visit_events(spark, tables_dir).where(F.col("item").isNotNull())
    return approx_distinct(rows, "item", "user_id", "n_users")


def daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``day, n_users, n_events`` per calendar day of the event time as stored."""
    rows = visit_events(spark, tables_dir).withColumn("day", F.col("ts").cast("date"))
    return rows.groupBy("day").agg(
        F.count_distinct("user_id").alias("n_users"), F.count_distinct("event_id").alias("n_events")
    )


def distinct_users_per_event_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``event_type, n_users, n_events`` per exact event type text."""
    return visit_events(spark, tables_dir).groupBy("event_type").agg(
        F.count_distinct("user_id").alias("n_users"), F.count_distinct("event_id").alias("n_events")
    )


def first_deliveries(events: DataFrame) -> DataFrame:
    """One row per ``event_id``: the copy with the earliest ``received_at``."""
    return earliest_by(events.select(*EVENT_COLUMNS), "event_id", ["received_at"]).select(*EVENT_COLUMNS)


def event_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed without re-deliveries, each event as first received."""
    return first_deliveries(visit_events(spark, tables_dir))


def write_event_dedup(spark: SparkSession, tables_dir: str, out: str) -> None:
    """Write the deduplicated events table as Parquet; fails if ``out`` exists."""
    write_table(event_dedup(spark, tables_dir), out)


def session_also_bought(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``item, other, n``: sessions in which both products were purchased."""
    rows = visit_events(spark, tables_dir).where(
        (F.col("event_type") == "purchase") & F.col("item").isNotNull()
    )
    return also_bought(rows, "session_id", "item")


USER_EVENT_SEQUENCE_SQL = """
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY ts, event_id, received_at) AS seq,
       event_id, ts, received_at
FROM visit_events WHERE user_id IS NOT NULL
"""

DISTINCT_USERS_PER_ITEM_SQL = """
SELECT item, count(DISTINCT user_id) AS n_users FROM visit_events WHERE item IS NOT NULL GROUP BY item
"""

DAILY_ACTIVE_USERS_SQL = """
SELECT CAST(ts AS DATE) AS day, count(DISTINCT user_id) AS n_users, count(DISTINCT event_id) AS n_events
FROM visit_events GROUP BY 1
"""

DISTINCT_USERS_PER_EVENT_TYPE_SQL = """
SELECT event_type, count(DISTINCT user_id) AS n_users, count(DISTINCT event_id) AS n_events
FROM visit_events GROUP BY event_type
"""

EVENT_DEDUP_SQL = """
SELECT event_id, user_id, ts, received_at, event_type, item, session_id, value, props FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at) AS rn FROM visit_events)
WHERE rn = 1
"""

SESSION_ALSO_BOUGHT_SQL = """
WITH b AS (SELECT DISTINCT session_id, item FROM visit_events WHERE event_type = 'purchase' AND item IS NOT NULL)
SELECT x.item, y.item AS other, count(*) AS n
FROM b x JOIN b y ON x.session_id = y.session_id AND x.item <> y.item GROUP BY 1, 2
"""

HOURLY_UNIQUE_USERS_SQL = """
SELECT CAST(date_trunc('hour', ts) AS TIMESTAMP) AS window_start, count(DISTINCT user_id) AS n_users,
       count(DISTINCT event_id) AS n_events
FROM visit_events GROUP BY 1
"""
