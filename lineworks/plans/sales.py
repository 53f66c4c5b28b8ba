"""Purchases of the shop visit feed: a table by day, a quarantine table, sales and their referrers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lineworks.operators.aggregates import earliest_by
from lineworks.plans.visits import visit_events
from lineworks.session import scratch_path, stored
from lineworks.sources.files import read_optional

PURCHASES = "event_id long, user_id long, ts timestamp_ntz, item string, value double, day date"


def _first_copies(events: DataFrame, *columns: str) -> DataFrame:
    """The first delivery of every event, with a few of its columns."""
    return earliest_by(events.select("event_id", "received_at", "event_type", *columns), "event_id", ["received_at"])


def fault_of_purchase() -> Column:
    """Why a purchase can't be counted; NULL for a good one."""
    unreadable = F.isnan("value") | (F.abs("value") == float("inf"))
    return F.when(F.col("item").isNull(), "no item").when(F.col("value").isNull(), "no value").when(unreadable, "value is not finite")


def load_purchases(events: DataFrame, out: str) -> None:
    """Add the feed's purchases to the tables ``out/accepted``, split by day, and ``out/rejected``, with the reason.

    Each event counts once, as first delivered.  Events that either table holds are
    left out, so a repeated or resumed run adds nothing twice.
    """
    spark = events.sparkSession
    purchases = _first_copies(events, "user_id", "ts", "item", "value").where(F.lower("event_type") == "purchase")
    purchases = purchases.select("event_id", "user_id", "ts", "item", "value", F.col("ts").cast("date").alias("day"), fault_of_purchase().alias("reason"))
    for name in ("accepted", "rejected"):
        held = read_optional(spark, f"{out}/{name}")
        if held is not None:
            purchases = purchases.join(held.select("event_id"), "event_id", "left_anti")
    purchases = stored(purchases, "purchases")
    # Ranges of time let each task write the folders of one or two days.
    accepted = purchases.where("reason is null").drop("reason").repartitionByRange("ts", "event_id")
    accepted.write.mode("append").partitionBy("day").parquet(f"{out}/accepted")
    purchases.where("reason is not null").write.mode("append").parquet(f"{out}/rejected")


def daily_sales(purchases: DataFrame) -> DataFrame:
    """``day, item, n_sold, revenue, n_buyers`` over accepted purchases."""
    return purchases.groupBy("day", "item").agg(
        F.count("*").alias("n_sold"), F.sum("value").alias("revenue"), F.count_distinct("user_id").alias("n_buyers")
    )


def daily_sales_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the feed's purchases and report sales per day and product from the accepted ones."""
    out = scratch_path(spark, "daily-sales")
    load_purchases(visit_events(spark, tables_dir), out)
    return daily_sales(spark.read.schema(PURCHASES).parquet(f"{out}/accepted"))


def referrer(props: Column) -> Column:
    """The string under ``ref`` of a JSON object; NULL for other texts and other kinds of value."""
    found = F.try_variant_get(F.try_parse_json(props), "$.ref", "variant")
    return F.when(F.schema_of_variant(found) == "STRING", F.try_variant_get(found, "$", "string"))


def credited(events: DataFrame) -> DataFrame:
    """``referrer, n_purchases, revenue`` from ``user_id, ts, event_id, ref, n, value`` rows, one per event.

    ``n`` is 1 for purchases, else 0.  A purchase belongs to its visitor's latest referrer up to its time; at equal
    times the greatest ``event_id`` counts.  Without a visitor, only its own counts.  Events are added up by
    visitor and time first.  A visitor's days are worked on side by side, each beginning with the
    referrer that the days before it left.
    """
    known = events.where("user_id is not null").withColumn("day", F.col("ts").cast("date"))
    last = F.max_by("ref", F.when(F.col("ref").isNotNull(), F.col("event_id"))).alias("ref")
    times = known.groupBy("user_id", "day", "ts").agg(last, F.sum("n").alias("n"), F.sum("value").alias("value"))
    times = stored(times, "visitor-times")
    days = times.where("ref is not null").groupBy("user_id", "day").agg(F.max_by("ref", "ts").alias("ref"))
    bought = times.where("n > 0").select("user_id", "day", F.lit(None).cast("string").alias("ref")).distinct()
    days = days.unionByName(bought).groupBy("user_id", "day").agg(F.max("ref").alias("ref"))
    earlier = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("user_id", "day", F.last("ref", ignorenulls=True).over(earlier).alias("left_ref"))
    same_day = Window.partitionBy("user_id", "day").orderBy("ts").rowsBetween(Window.unboundedPreceding, 0)
    times = times.withColumn("own_ref", F.last("ref", ignorenulls=True).over(same_day)).where("n > 0")
    by_visitor = times.join(days, ["user_id", "day"]).select(F.coalesce("own_ref", "left_ref").alias("referrer"), "n", "value")
    alone = events.where("user_id is null and n > 0").select(F.col("ref").alias("referrer"), "n", "value")
    return by_visitor.unionByName(alone).groupBy("referrer").agg(F.sum("n").alias("n_purchases"), F.sum("value").alias("revenue"))


def revenue_by_referrer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``referrer, n_purchases, revenue``: accepted purchases by the referrer that last brought their visitor."""
    first = _first_copies(visit_events(spark, tables_dir), "user_id", "ts", "item", "value", "props")
    counts = (F.lower("event_type") == "purchase") & fault_of_purchase().isNull()
    return credited(first.select(
        "event_id", "user_id", "ts", referrer(F.col("props")).alias("ref"), F.when(counts, 1).otherwise(0).cast("long").alias("n"), F.when(counts, F.col("value")).alias("value")
    ))


_FIRST = """
WITH first AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at) AS rn FROM visit_events) WHERE rn = 1),
accepted AS (
  SELECT * FROM first WHERE lower(event_type) = 'purchase' AND item IS NOT NULL AND value IS NOT NULL AND isfinite(value))
"""

DAILY_SALES_LOAD_SQL = _FIRST + """
SELECT CAST(ts AS DATE) AS day, item, count(*) AS n_sold, sum(value) AS revenue, count(DISTINCT user_id) AS n_buyers
FROM accepted GROUP BY 1, 2
"""

REVENUE_BY_REFERRER_SQL = _FIRST + """
, refs AS (
  SELECT event_id, user_id, ts, json_extract_string(props, '$.ref') AS ref FROM first
  WHERE json_valid(props) AND json_type(props) = 'OBJECT' AND json_type(props, '$.ref') = 'VARCHAR'),
credit AS (
  SELECT a.event_id, any_value(a.value) AS value,
         CASE WHEN any_value(a.user_id) IS NULL THEN (SELECT o.ref FROM refs o WHERE o.event_id = a.event_id)
              ELSE arg_max(r.ref, (r.ts, r.event_id)) END AS referrer
  FROM accepted a LEFT JOIN refs r ON r.user_id = a.user_id AND r.ts <= a.ts GROUP BY a.event_id)
SELECT referrer, count(*) AS n_purchases, sum(value) AS revenue FROM credit GROUP BY referrer
"""
