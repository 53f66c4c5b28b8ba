"""Tables kept over successive campaign exports: every version of a campaign, and one summary for all reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lineworks.operators.aggregates import latest_by, rounded_ratio
from lineworks.plans.campaigns import FAILURE, SUCCESS, TEXT_COLUMNS, TYPED_CAMPAIGNS_CTE, TYPED_COLUMNS, campaign_snapshot_upsert, campaigns
from lineworks.session import scratch_path
from lineworks.sources.files import write_table

CONTENT = [*TEXT_COLUMNS[1:], *[name for name, _, _ in TYPED_COLUMNS]]


def merge_history(history: DataFrame | None, rows: DataFrame) -> DataFrame:
    """Merge typed campaigns (with ``file_name, line_no, line_id``) into a table of versions.

    ``ID, version``, the content, and the exports ``valid_from`` and ``valid_to`` between which it held.  Exports
    follow each other by name, and an export says of an ID what its last row says.  A version starts
    where the content differs from that before.  Exports merged before may be merged
    again without any change; new ones must be later than those in ``history``.
    """
    said = latest_by(rows.select("ID", "file_name", "line_no", "line_id", *CONTENT), ["ID", "file_name"], ["line_no", "line_id"]).select("ID", "file_name", *CONTENT)
    if history is not None:
        said = history.select("ID", F.col("valid_from").alias("file_name"), *CONTENT).unionByName(said)
    by_export = Window.partitionBy("ID").orderBy("file_name")
    content = F.struct(*CONTENT)
    said = said.withColumns({"_nth": F.row_number().over(by_export), "_same": F.lag(content).over(by_export).eqNullSafe(content)})
    starts = said.where("_nth = 1 or not _same")
    return starts.select(
        "ID", F.row_number().over(by_export).cast("long").alias("version"), *CONTENT,
        F.col("file_name").alias("valid_from"), F.lead("file_name").over(by_export).alias("valid_to"),
    )


def write_campaign_history(spark: SparkSession, tables_dir: str, out: str, current: str | None = None) -> None:
    """Merge the exports into the history stored at ``current``, if any, and write it to ``out``, which must not exist."""
    rows = campaigns(spark, tables_dir, carry=("line_id", "file_name", "line_no"))
    write_table(merge_history(spark.read.parquet(current) if current else None, rows), out)


def campaign_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every campaign, with the exports between which it held."""
    out = scratch_path(spark, "campaign-history")
    write_campaign_history(spark, tables_dir, out)
    return spark.read.parquet(out)


KEYS = ["main_category", "country", "launch_year"]


def summary_cube(current: DataFrame) -> DataFrame:
    """Counts, success rate, pledges and median goal of typed campaigns at every level of ``KEYS``.

    Campaigns are first added up by key and goal.  These sums, far fewer, are then repeated for the eight
    levels, and a median is found where the running count over a group's goals passes its half.
    """
    goal = F.col("usd_goal_real_int").alias("goal")
    sums = current.groupBy("main_category", "country", F.year("launched_date").alias("launch_year"), goal).agg(
        F.count("*").alias("n"), F.count_if(F.col("state") == SUCCESS).alias("succ"),
        F.count_if(F.col("state").isin(SUCCESS, FAILURE)).alias("ttl"), F.sum("usd_pledged_real_int").alias("usd_pledged"),
    )
    used = [f"by_{key}" for key in KEYS]
    levels = F.explode(F.array(*[F.struct(*[F.lit(bool(i >> k & 1)).alias(name) for k, name in enumerate(used)]) for i in range(8)]))
    rows = sums.withColumn("level", levels).select("*", "level.*")
    rows = rows.withColumns({key: F.when(F.col(name), F.col(key)) for key, name in zip(KEYS, used, strict=True)})
    added = rows.groupBy(*used, *KEYS, "goal").agg(*[F.sum(c).alias(c) for c in ("n", "succ", "ttl", "usd_pledged")])
    group = Window.partitionBy(*used, *KEYS)
    known = F.when(F.col("goal").isNotNull(), F.col("n"))
    added = added.withColumns({"_known": F.sum(known).over(group), "_upto": F.sum(known).over(group.orderBy("goal"))})
    low = F.min(F.when(F.col("_upto") * 2 >= F.col("_known"), F.col("goal")))
    high = F.min(F.when(F.col("_upto") * 2 > F.col("_known"), F.col("goal")))
    return added.groupBy(*used, *KEYS).agg(
        F.sum("n").alias("n_campaigns"), F.sum("succ").alias("succ"), F.sum("ttl").alias("ttl"),
        rounded_ratio(F.sum("succ"), F.nullif(F.sum("ttl"), F.lit(0))).alias("percentage"),
        F.sum("usd_pledged").alias("usd_pledged"), ((low + high) / 2).alias("median_usd_goal"),
    )


def campaign_summary_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One summary of the current campaigns for every combination of main category, country and launch year, with all subtotals."""
    return summary_cube(campaign_snapshot_upsert(spark, tables_dir))


_CONTENT_SQL = ", ".join(f'"{c}"' for c in CONTENT)

CAMPAIGN_HISTORY_SQL = TYPED_CAMPAIGNS_CTE + f"""
, said AS (
  SELECT *, ROW({_CONTENT_SQL}) AS content FROM typed
  QUALIFY row_number() OVER (PARTITION BY "ID", file_name ORDER BY line_no DESC, line_id DESC) = 1),
marked AS (
  SELECT *, lag(content) OVER w IS NOT DISTINCT FROM content AS same, row_number() OVER w AS nth
  FROM said WINDOW w AS (PARTITION BY "ID" ORDER BY file_name))
SELECT "ID", row_number() OVER w AS version, {_CONTENT_SQL}, file_name AS valid_from, lead(file_name) OVER w AS valid_to
FROM marked WHERE nth = 1 OR NOT same WINDOW w AS (PARTITION BY "ID" ORDER BY file_name)
"""

CAMPAIGN_SUMMARY_CUBE_SQL = TYPED_CAMPAIGNS_CTE + """
, snapshot AS (
  SELECT *, CAST(year(launched_date) AS INTEGER) AS launch_year FROM typed
  QUALIFY row_number() OVER (PARTITION BY "ID" ORDER BY file_name DESC, line_no DESC) = 1)
SELECT grouping(main_category) = 0 AS by_main_category, grouping(country) = 0 AS by_country, grouping(launch_year) = 0 AS by_launch_year,
       main_category, country, launch_year, count(*) AS n_campaigns,
       count(*) FILTER (WHERE state = 'successful') AS succ, count(*) FILTER (WHERE state IN ('successful', 'failed')) AS ttl,
       CASE WHEN ttl > 0 THEN ((200 * succ + ttl) // (2 * ttl)) / 100 END AS percentage,
       sum(usd_pledged_real_int) AS usd_pledged, median(usd_goal_real_int) AS median_usd_goal
FROM snapshot GROUP BY CUBE (main_category, country, launch_year)
"""
