"""Streaming jobs fed in pieces, stopped and restarted, against their batch results."""

import datetime
import os
from collections import Counter

from pyspark.sql import functions as F

from lineworks.plans import archive, campaigns, visits
from lineworks.streaming.common import latest_rows, parquet_stream, run_to_end
from lineworks.streaming.jobs import (
    start_campaign_ingest,
    start_event_dedup,
    start_hourly_unique_users,
    start_state_distribution,
    start_year_selection,
)


def land(df, folder, name):
    df.coalesce(1).write.parquet(os.path.join(folder, f"tmp_{name}"))
    (part,) = [p for p in os.listdir(os.path.join(folder, f"tmp_{name}")) if p.endswith(".parquet")]
    os.rename(os.path.join(folder, f"tmp_{name}", part), os.path.join(folder, f"{name}.parquet"))


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def run_in_two_parts(spark, scratch, pieces, start, max_files=1):
    """Land the first half of ``pieces``, run, land the rest, run again on the same checkpoint."""
    landing, out, ck = (os.path.join(scratch, x) for x in ("landing", "out", "ck"))
    os.makedirs(landing)
    half = len(pieces) // 2
    for i, piece in enumerate(pieces[:half]):
        land(piece, landing, f"part{i:03d}")
    run_to_end(start(parquet_stream(spark, landing, "part*.parquet", max_files), out, ck))
    for i, piece in enumerate(pieces[half:], start=half):
        land(piece, landing, f"part{i:03d}")
    run_to_end(start(parquet_stream(spark, landing, "part*.parquet", max_files), out, ck))
    return out


def test_year_selection_stream_restarts(spark, sf001, scratch):
    table = spark.read.parquet(f"{sf001}/archive_lines.parquet")
    pieces = [table.where(F.pmod("line_id", F.lit(4)) == i) for i in range(4)]
    out = run_in_two_parts(spark, scratch, pieces, start_year_selection)
    assert rows(spark.read.parquet(out).select("line_id", "line")) == rows(archive.year_selection(spark, sf001))


def test_campaign_streams_restart(spark, sf001, scratch):
    table = spark.read.parquet(f"{sf001}/campaign_lines.parquet")
    files = sorted(r[0] for r in table.select("file_name").distinct().collect())
    pieces = [table.where(F.col("file_name") == f) for f in files]
    out = run_in_two_parts(spark, os.path.join(scratch, "ingest"), pieces, start_campaign_ingest)
    assert rows(spark.read.parquet(out)) == rows(campaigns.campaign_ingest(spark, sf001))
    out = run_in_two_parts(spark, os.path.join(scratch, "states"), pieces, start_state_distribution)
    got = latest_rows(spark, out, ["state"]).select("state", "count")
    assert rows(got) == rows(campaigns.state_distribution(spark, sf001))


def test_event_dedup_stream_restarts_without_reemitting(spark, sf001, scratch):
    table = spark.read.parquet(f"{sf001}/visit_events.parquet")
    days = [r[0] for r in table.select(F.to_date("received_at").alias("d")).distinct().orderBy("d").collect()]
    cuts = days[:: max(1, len(days) // 8)]
    pieces = []
    for lo, hi in zip(cuts, cuts[1:] + [None]):
        cond = F.to_date("received_at") >= F.lit(lo)
        if hi is not None:
            cond = cond & (F.to_date("received_at") < F.lit(hi))
        pieces.append(table.where(cond))
    out = run_in_two_parts(spark, scratch, pieces, start_event_dedup)
    got = spark.read.parquet(out).select(*visits.EVENT_COLUMNS)
    assert rows(got) == rows(visits.event_dedup(spark, sf001))


def test_hourly_unique_users_stream(spark, sf001, scratch):
    table = spark.read.parquet(f"{sf001}/visit_events.parquet")
    months = [table.where(F.month("received_at") == m) for m in range(1, 8)]
    out = run_in_two_parts(spark, scratch, months, start_hourly_unique_users)
    got = latest_rows(spark, out, ["window_start"]).select("window_start", "n_users", "n_events")
    want = table.groupBy(F.window("ts", "1 hour")["start"].alias("window_start")).agg(
        F.count_distinct("user_id").alias("n_users"), F.count_distinct("event_id").alias("n_events"))
    assert rows(got) == rows(want)


def test_hourly_unique_users_append_emits_closed_hours_once(spark, sf001, scratch):
    table = spark.read.parquet(f"{sf001}/visit_events.parquet")
    months = [table.where(F.month("received_at") == m) for m in range(1, 8)]
    landing, out, ck = (os.path.join(scratch, x) for x in ("landing", "out", "ck"))
    os.makedirs(landing)
    for i, piece in enumerate(months):
        land(piece, landing, f"part{i:03d}")
    run_to_end(start_hourly_unique_users(parquet_stream(spark, landing, "part*.parquet", 1), out, ck,
                                         output_mode="append"))
    got = spark.read.parquet(out).select("window_start", "n_users", "n_events")
    assert got.groupBy("window_start").count().where("count > 1").count() == 0
    # Rows more than four days behind the newest event of earlier batches may be dropped.
    kept, newest = None, None
    for piece in months:
        part = piece if newest is None else piece.where(F.col("ts") > F.lit(newest - datetime.timedelta(days=4)))
        kept = part if kept is None else kept.unionByName(part)
        top = piece.agg(F.max("ts")).first()[0]
        newest = top if newest is None or (top is not None and top > newest) else newest
    want = kept.groupBy(F.window("ts", "1 hour")["start"].alias("window_start")).agg(
        F.count_distinct("user_id").alias("n_users"), F.count_distinct("event_id").alias("n_events"))
    final_mark = newest - datetime.timedelta(days=4, hours=2)
    closed = rows(want.where(F.col("window_start") < F.lit(final_mark)))
    emitted = rows(got)
    assert closed - emitted == Counter()
    assert emitted - rows(want) == Counter()
    # At the end of input the hours still open in the state complete the table.
    from lineworks.streaming.jobs import open_hours

    assert emitted + rows(open_hours(spark, ck)) == rows(want)


def test_stream_queries_read_tables_stored_as_folders(spark, sf001, scratch):
    from lineworks.streaming import queries

    tables = os.path.join(scratch, "tables")
    for name in ("archive_lines", "visit_events"):
        spark.read.parquet(f"{sf001}/{name}.parquet").repartition(3).write.parquet(f"{tables}/{name}.parquet")
    assert rows(queries.stream_year_selection(spark, tables)) == rows(archive.year_selection(spark, sf001))
    assert rows(queries.stream_event_dedup(spark, tables)) == rows(visits.event_dedup(spark, sf001))


def test_event_dedup_in_state_store(spark, sf001, scratch):
    from lineworks.streaming.jobs import start_event_dedup_in_state_store

    table = spark.read.parquet(f"{sf001}/visit_events.parquet")
    pieces = [table.where(F.month("received_at") == m) for m in range(1, 8)]
    out = run_in_two_parts(spark, scratch, pieces, start_event_dedup_in_state_store)
    got = spark.read.parquet(out)
    assert got.groupBy("event_id").count().where("count > 1").count() == 0
    others = [c for c in visits.EVENT_COLUMNS if c != "received_at"]
    assert rows(got.select(*others)) == rows(visits.event_dedup(spark, sf001).select(*others))


def test_stream_starts_on_an_empty_landing_folder_with_a_schema(spark, sf001, scratch):
    from lineworks.streaming.common import parquet_stream

    table = spark.read.parquet(f"{sf001}/archive_lines.parquet")
    landing, out, ck = (os.path.join(scratch, x) for x in ("landing", "out", "ck"))
    os.makedirs(landing)
    run_to_end(start_year_selection(parquet_stream(spark, landing, "part*.parquet", schema=table.schema), out, ck))
    land(table, landing, "part000")
    run_to_end(start_year_selection(parquet_stream(spark, landing, "part*.parquet", schema=table.schema), out, ck))
    assert rows(spark.read.parquet(out).select("line_id", "line")) == rows(archive.year_selection(spark, sf001))


def test_event_dedup_replayed_batch_changes_nothing(spark, sf001, scratch):
    table = spark.read.parquet(f"{sf001}/visit_events.parquet")
    pieces = [table.where(F.month("received_at") == m) for m in range(1, 4)]
    landing, out, ck = (os.path.join(scratch, x) for x in ("landing", "out", "ck"))
    os.makedirs(landing)
    for i, piece in enumerate(pieces):
        land(piece, landing, f"part{i:03d}")
    run_to_end(start_event_dedup(parquet_stream(spark, landing, "part*.parquet", 1), out, ck))
    before = rows(spark.read.parquet(out).select(*visits.EVENT_COLUMNS))
    last = max(int(n) for n in os.listdir(os.path.join(ck, "commits")) if n.isdigit())
    # Forget that the last micro-batch finished, as after a crash, so the restart replays it.
    os.remove(os.path.join(ck, "commits", str(last)))
    crc = os.path.join(ck, "commits", f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    run_to_end(start_event_dedup(parquet_stream(spark, landing, "part*.parquet", 1), out, ck))
    after = rows(spark.read.parquet(out).select(*visits.EVENT_COLUMNS))
    assert after == before
    seen = spark.read.parquet(os.path.join(ck, "seen")).where(F.col("batch") == last)
    assert seen.count() == 2 * seen.distinct().count() > 0  # the replay ran and appended its ids again
    assert spark.read.parquet(out).groupBy("event_id").count().where("count > 1").count() == 0


def test_hourly_unique_users_ignores_the_session_time_zone(spark, sf001):
    from lineworks.streaming import queries

    table = spark.read.parquet(f"{sf001}/visit_events.parquet")
    want = rows(table.groupBy(F.window("ts", "1 hour")["start"].alias("window_start")).agg(
        F.count_distinct("user_id").alias("n_users"), F.count_distinct("event_id").alias("n_events")))
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        # A zone with a daylight-saving jump inside the data (2025-03-09 02:00 does not exist there).
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = rows(queries.stream_hourly_unique_users(spark, sf001))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == want
