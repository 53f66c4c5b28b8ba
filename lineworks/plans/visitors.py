"""What visitors of the shop do over time: the way to a purchase, and whether they come back."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lineworks.plans.visits import visit_events
from lineworks.session import stored

STAGES = ["view", "click", "add_to_cart", "purchase"]
SALTS = 16


def funnel(events: DataFrame, stages: Sequence[str] = STAGES) -> list[DataFrame]:
    """For each stage, ``user_id, began, ts`` of the visitors that reach it: their first event of stage 1, and when they got there.

    A visitor is at a stage with the earliest event of its kind that isn't before the stage above.  Any
    later choice could only lose stages, so this finds all that can be reached.  A visitor's
    events are spread over ``SALTS`` joins, and each task reduces them to one time before they meet.
    """
    kinds = events.where("user_id is not null").select("user_id", F.lower("event_type").alias("kind"), "ts")
    first = kinds.where(F.col("kind") == stages[0]).groupBy("user_id").agg(F.min("ts").alias("ts"))
    reached = [stored(first.select("user_id", F.col("ts").alias("began"), "ts"))]
    salts = F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt")
    for stage in stages[1:]:
        later = kinds.where(F.col("kind") == stage).select("user_id", "ts", F.pmod(F.xxhash64("ts"), F.lit(SALTS)).cast("int").alias("salt"))
        above = reached[-1].select("user_id", "began", F.col("ts").alias("after"), salts)
        found = later.join(above, ["user_id", "salt"]).where("ts >= after")
        reached.append(stored(found.groupBy("user_id", "began").agg(F.min("ts").alias("ts"))))
    return reached


def visitor_purchase_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``month, n_view, n_click, n_cart, n_purchase``: visitors by the month of their first view, and how far they got."""
    names = ["n_view", "n_click", "n_cart", "n_purchase"]
    counts = None
    for place, users in enumerate(funnel(visit_events(spark, tables_dir))):
        part = users.groupBy(F.trunc("began", "month").alias("month")).agg(F.count("*").alias("n")).withColumn("place", F.lit(place))
        counts = part if counts is None else counts.unionByName(part)
    return counts.groupBy("month").agg(*[F.sum(F.when(F.col("place") == i, F.col("n")).otherwise(0)).alias(name) for i, name in enumerate(names)])


def weekly_visitor_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``cohort_week, weeks_after, n_users, retention``: how many of each week's new visitors are active in later weeks.

    Events are reduced to the distinct weeks of each visitor before a visitor's first week is looked up.
    """
    events = visit_events(spark, tables_dir).where("user_id is not null")
    weeks = events.select("user_id", F.trunc("ts", "week").alias("week")).distinct()
    weeks = weeks.withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
    after = F.floor(F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_after")
    counts = weeks.groupBy("cohort_week", after).agg(F.count("*").alias("n_users"))
    size = F.max(F.when(F.col("weeks_after") == 0, F.col("n_users"))).over(Window.partitionBy("cohort_week"))
    return counts.withColumn("retention", F.col("n_users") / size)


VISITOR_PURCHASE_FUNNEL_SQL = """
WITH e AS (SELECT user_id, lower(event_type) AS kind, ts FROM visit_events WHERE user_id IS NOT NULL),
v AS (SELECT user_id, min(ts) AS t FROM e WHERE kind = 'view' GROUP BY user_id),
c AS (SELECT user_id, min(ts) AS t FROM e JOIN v USING (user_id) WHERE kind = 'click' AND ts >= t GROUP BY user_id),
a AS (SELECT user_id, min(ts) AS t FROM e JOIN c USING (user_id) WHERE kind = 'add_to_cart' AND ts >= t GROUP BY user_id),
p AS (SELECT user_id, min(ts) AS t FROM e JOIN a USING (user_id) WHERE kind = 'purchase' AND ts >= t GROUP BY user_id)
SELECT CAST(date_trunc('month', v.t) AS DATE) AS month, count(*) AS n_view, count(c.t) AS n_click, count(a.t) AS n_cart,
       count(p.t) AS n_purchase
FROM v LEFT JOIN c USING (user_id) LEFT JOIN a USING (user_id) LEFT JOIN p USING (user_id) GROUP BY 1
"""

WEEKLY_VISITOR_RETENTION_SQL = """
WITH w AS (SELECT DISTINCT user_id, CAST(date_trunc('week', ts) AS DATE) AS week FROM visit_events WHERE user_id IS NOT NULL),
c AS (SELECT user_id, min(week) AS cohort_week FROM w GROUP BY user_id),
s AS (SELECT cohort_week, count(*) AS size FROM c GROUP BY cohort_week)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS weeks_after, count(*) AS n_users, count(*) / any_value(size) AS retention
FROM w JOIN c USING (user_id) JOIN s USING (cohort_week) GROUP BY 1, 2
"""
