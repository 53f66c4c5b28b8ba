"""Crowdfunding export analysis.

Raw export lines (``campaign_lines``: file, line number, text) become a typed
campaign table, and the reports run on that table: latest launch, state
distribution, top countries, success rates, top categories and category
shares.  Header copies are dropped wherever they sit in a file, and lines
whose field count is wrong go to a quarantine table with their origin.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lineworks.functions.csv import plain_fields
from lineworks.functions.records import strict_date, strict_double, strict_int, strip_one_cr
from lineworks.operators.aggregates import global_max, latest_by, success_rate, value_counts
from lineworks.operators.ranking import top_n_per_group, share_of_parent, sort_by_measure, top_k, top_k_by_count
from lineworks.session import scratch_path
from lineworks.sources.files import read_delimited, read_table, write_table

# Column names of a campaign export, in file order (the header line).
CAMPAIGN_COLUMNS = [
    "ID", "name", "category", "main_category", "currency", "deadline", "goal", "launched", "pledged",
    "state", "backers", "country", "usd pledged", "usd_pledged_real", "usd_goal_real",
]
CAMPAIGN_HEADER = ",".join(CAMPAIGN_COLUMNS)

# Text columns kept as they are, in output order.
TEXT_COLUMNS = ["ID", "name", "category", "main_category", "currency", "state", "country"]
# Typed columns: (output name, export column, kind), in output order.
TYPED_COLUMNS = [
    ("deadline_date", "deadline", "date"),
    ("launched_date", "launched", "date"),
    ("goal_int", "goal", "double"),
    ("pledged_int", "pledged", "double"),
    ("backers_int", "backers", "int"),
    ("usd_pledged_int", "usd pledged", "double"),
    ("usd_pledged_real_int", "usd_pledged_real", "double"),
    ("usd_goal_real_int", "usd_goal_real", "double"),
]
SUCCESS, FAILURE = "successful", "failed"

_CASTS = {"date": strict_date, "double": strict_double, "int": strict_int}


def cast_campaigns(df: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Typed campaign columns from the string columns of an export.

    Dates accept ``yyyy-mm-dd`` optionally followed by a time; numbers must be
    plain decimals and backers a plain integer.  Anything else becomes NULL.
    """
    typed = [_CASTS[kind](F.col(f"`{src}`")).alias(name) for name, src, kind in TYPED_COLUMNS]
    return df.select(*carry, *TEXT_COLUMNS, *typed)


def typed_campaigns(lines: DataFrame, quoted: bool = False, carry: Sequence[str] = ("line_id",)) -> DataFrame:
    """Typed campaigns from raw export lines (column ``line``).

    One trailing CR is removed, every header copy is dropped, and only lines
    with exactly 15 fields stay (commas inside quotes count as separators
    unless ``quoted``).  Repeated lines give repeated rows.
    """
    fields = read_delimited(lines.sparkSession, lines, CAMPAIGN_COLUMNS, "line", quoted=quoted, keep=carry)
    return cast_campaigns(fields, carry)


def campaign_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw ``campaign_lines`` table: line_id, file_name, line_no, line."""
    return read_table(spark, tables_dir, "campaign_lines")


def campaigns(spark: SparkSession, tables_dir: str, carry: Sequence[str] = ("line_id",)) -> DataFrame:
    """Typed campaigns of the export lines, with the ``carry`` columns of each line."""
    return typed_campaigns(campaign_lines(spark, tables_dir), carry=carry)


def campaign_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed campaign table, one row per valid export line, with ``line_id``."""
    return campaigns(spark, tables_dir)


def write_campaign_table(spark: SparkSession, tables_dir: str, out: str) -> None:
    """Write the typed campaign table as Parquet; fails if ``out`` exists."""
    write_table(campaign_ingest(spark, tables_dir), out)


def campaign_ingest_quoted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As :func:`campaign_ingest`, but fields honour double quotes.

    Lines with an unclosed quote or a parsed field count other than 15 are
    dropped; a name like ``"Alpha, Beta"`` is kept as ``Alpha, Beta``.
    """
    return typed_campaigns(campaign_lines(spark, tables_dir), quoted=True)


def campaign_rejected_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine: non-header lines that do not split into exactly 15 fields.

    ``line_id, file_name, line_no, n_fields, line`` (line without its CR).
    Together with the ingested rows and the header copies these account for
    every input line exactly once.
    """
    df = campaign_lines(spark, tables_dir)
    text = strip_one_cr("line")
    n = F.size(plain_fields(text))
    out = df.select("line_id", "file_name", "line_no", n.cast("int").alias("n_fields"), text.alias("line"))
    return out.where((F.col("line") != CAMPAIGN_HEADER) & (F.col("n_fields") != len(CAMPAIGN_COLUMNS)))


def write_rejected_lines(spark: SparkSession, tables_dir: str, out: str) -> None:
    """Write the quarantine table as Parquet; fails if ``out`` exists."""
    write_table(campaign_rejected_lines(spark, tables_dir), out)


def campaign_header_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column names each file declares on its line 1: ``file_name, position, column_name``."""
    first = campaign_lines(spark, tables_dir).where(F.col("line_no") == 1)
    cols = first.select("file_name", F.posexplode(plain_fields(strip_one_cr("line"))).alias("_p", "column_name"))
    return cols.select("file_name", (F.col("_p") + 1).cast("int").alias("position"), "column_name").distinct()


# --- the seven notebook reports -------------------------------------------

def latest_launch_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest non-NULL launch date over all campaigns (one row)."""
    return global_max(campaigns(spark, tables_dir), "launched_date", "max_launched_date")


def state_counts(df: DataFrame) -> DataFrame:
    """Campaigns per state over typed campaigns, most frequent first, then by state."""
    return sort_by_measure(value_counts(df, "state"), "count", ["state"])


def state_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Campaigns per exact state text, most frequent first, then by state."""
    return state_counts(campaigns(spark, tables_dir))


def top_launch_countries(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` countries with the most campaigns; ties broken by country."""
    return top_k_by_count(campaigns(spark, tables_dir), "country", k)


def country_success(df: DataFrame) -> DataFrame:
    """Success rate per country over typed campaigns, highest share first."""
    return sort_by_measure(success_rate(df, "country", "state", SUCCESS, FAILURE), "percentage")


def success_rate_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country among decided campaigns: successes, total and rounded share."""
    return country_success(campaigns(spark, tables_dir))


def successful(df: DataFrame) -> DataFrame:
    """Campaigns whose state is exactly 'successful'."""
    return df.where(F.col("state") == SUCCESS)


def top_successful_main_categories(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` main categories with the most successful campaigns."""
    return top_k_by_count(successful(campaigns(spark, tables_dir)), "main_category", k)


def category_shares(df: DataFrame) -> DataFrame:
    """``main_category, category, count, percentage`` over successful campaigns."""
    counts = value_counts(successful(df), ["main_category", "category"])
    return share_of_parent(counts, "main_category")


def category_shares_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sub-category's share of its main category's successful campaigns."""
    return category_shares(campaigns(spark, tables_dir))


def publishing_shares(df: DataFrame, main_category: str = "Publishing", k: int = 10) -> DataFrame:
    """The ``k`` largest sub-category shares of one main category's successes."""
    shares = category_shares(df).where(F.col("main_category") == main_category)
    return top_k(shares, "percentage", ["category"], k)


def publishing_category_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publishing's ten sub-categories with the largest shares of its successes."""
    return publishing_shares(campaigns(spark, tables_dir))


def top_two_per_main(df: DataFrame, n: int = 2) -> DataFrame:
    """Sub-categories with dense rank at most ``n`` by share within each main category."""
    return top_n_per_group(category_shares(df), "main_category", "percentage", n)


def top_two_categories_per_main(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per main category, sub-categories with dense rank 1 or 2 by share; ties stay."""
    return top_two_per_main(campaigns(spark, tables_dir))


def campaign_reports(df: DataFrame) -> DataFrame:
    """The seven reports over one typed campaign table, as one long table.

    ``report, position, key, subkey, count, total, percentage, rank``:
    ``position`` is the row's place in its report's order.
    """
    def shape(name, part, key, subkey=None, count=None, total=None, pct=None, rank=None):
        lit_null = F.lit(None)
        cols = [
            F.lit(name).alias("report"),
            F.col(key).cast("string").alias("key"),
            (F.col(subkey) if subkey else lit_null).cast("string").alias("subkey"),
            (F.col(count) if count else lit_null).cast("long").alias("count"),
            (F.col(total) if total else lit_null).cast("long").alias("total"),
            (F.col(pct) if pct else lit_null).cast("double").alias("percentage"),
            (F.col(rank) if rank else lit_null).cast("int").alias("rank"),
            # A share orders its report, else the count does.
            (F.col(pct or count) if pct or count else lit_null).cast("double").alias("_measure"),
        ]
        return part.select(*cols)

    reports = [
        shape("latest_launch_date", global_max(df, "launched_date", "d"), "d"),
        shape("state_distribution", value_counts(df, "state"), "state", count="count"),
        shape("top_launch_countries", top_k_by_count(df, "country", 10), "country", count="count"),
        shape("success_rate_by_country", success_rate(df, "country"), "country", count="succ", total="ttl",
              pct="percentage"),
        shape("top_successful_main_categories", top_k_by_count(successful(df), "main_category", 10),
              "main_category", count="count"),
        shape("publishing_category_shares", publishing_shares(df), "main_category", "category", count="count",
              pct="percentage"),
        shape("top_two_categories_per_main", top_two_per_main(df), "main_category", "category", count="count",
              pct="percentage", rank="rank"),
    ]
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    order = Window.partitionBy("report").orderBy(
        F.col("_measure").desc_nulls_last(), "key", "subkey"
    )
    return out.withColumn("position", F.row_number().over(order)).drop("_measure")


def campaign_analysis_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the export lines once, store the typed table, then build the reports.

    The typed table is written below the checkpoint folder and read back, so
    the seven reports scan one stored table instead of re-parsing the lines.
    """
    stored = scratch_path(spark, "campaign-analysis")
    write_table(campaign_ingest(spark, tables_dir), stored)
    return campaign_reports(spark.read.parquet(stored))


def write_campaign_reports(spark: SparkSession, tables_dir: str, out: str) -> None:
    """Write the typed table and each report to ``out/<name>`` as Parquet."""
    write_table(campaign_ingest(spark, tables_dir), f"{out}/campaigns")
    table = spark.read.parquet(f"{out}/campaigns")
    reports = campaign_reports(table)
    write_table(reports, f"{out}/reports", partition_by=["report"])


# --- further rollups on the typed table ------------------------------------

def success_rate_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """True success rate per (main_category, category) among decided campaigns."""
    return success_rate(campaigns(spark, tables_dir), ["main_category", "category"])


def success_rate_by_launch_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Success rate per launch year; NULL launch dates form one group."""
    df = campaigns(spark, tables_dir).withColumn("launch_year", F.year("launched_date"))
    return success_rate(df, "launch_year")


def goal_band(goal: Column) -> Column:
    """Order of magnitude of a US-dollar goal: 0 for under 10, 1 for 10 to 99, and so on.

    Zero and cents fall in band 0, unreadable and negative amounts in none.
    """
    band = F.when(goal < 10, F.lit(0)).otherwise(F.floor(F.log10(goal)))
    return F.when(goal >= 0, band).cast("int")


def success_rate_by_goal_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Success rate per order of magnitude of the US-dollar goal (``goal_band``).

    ``goal_band`` k holds goals from 10^k up to (not including) 10^(k+1)
    dollars (band 0 also holds goals under 1); unreadable goals form the
    NULL band.
    """
    df = campaigns(spark, tables_dir).withColumn("goal_band", goal_band(F.col("usd_goal_real_int")))
    return success_rate(df, "goal_band")


def success_rate_by_duration_weeks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Success rate per campaign length in whole weeks (``duration_weeks``).

    Length is days from launch date to deadline, floored to weeks; a missing
    or unreadable date puts the campaign in the NULL group.
    """
    days = F.datediff("deadline_date", "launched_date")
    df = campaigns(spark, tables_dir).withColumn("duration_weeks", F.floor(days / 7).cast("int"))
    return success_rate(df, "duration_weeks")


def state_counts_by_main_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Campaigns per (main_category, state), exact texts."""
    return value_counts(campaigns(spark, tables_dir), ["main_category", "state"])


def backers_and_pledges_by_main_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Campaign count, backers, US-dollar pledges and goals per main category."""
    return campaigns(spark, tables_dir).groupBy("main_category").agg(
        F.count(F.lit(1)).alias("n_campaigns"),
        F.sum("backers_int").cast("long").alias("total_backers"),
        F.sum("usd_pledged_real_int").alias("total_usd_pledged"),
        F.sum("usd_goal_real_int").alias("total_usd_goal"),
    )


def repeated_campaign_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """IDs on more than one typed row: rows, files and distinct states."""
    df = campaigns(spark, tables_dir, carry=("line_id", "file_name"))
    agg = df.groupBy("ID").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("file_name").alias("n_files"),
        F.count_distinct("state").alias("n_states"),
    )
    return agg.where(F.col("n_rows") > 1)


# --- snapshot table: later exports replace earlier rows ----------------------

SNAPSHOT_ORDER = ["file_name", "line_no"]


def merge_snapshot(current: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Merge typed rows (with ``file_name, line_no``) into a snapshot keyed by ID.

    For every ID the row from the greatest file name wins, and within that
    file the greatest line number.  New IDs are inserted, restated IDs are
    replaced, and merging the same exports again changes nothing.  The pick is
    a partial ``max_by`` aggregate, so an ID restated very often is reduced
    inside each task.
    """
    cols = [*TEXT_COLUMNS, *[name for name, _, _ in TYPED_COLUMNS], *SNAPSHOT_ORDER]
    rows = incoming.select(*cols)
    if current is not None:
        rows = current.select(*cols).unionByName(rows)
    return latest_by(rows, "ID", SNAPSHOT_ORDER).select(*cols)


def campaign_snapshot_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current row per campaign ID over all exports: typed columns plus ``file_name``."""
    incoming = campaigns(spark, tables_dir, carry=("line_id", "file_name", "line_no"))
    return merge_snapshot(None, incoming).drop("line_no")


def write_campaign_snapshot(spark: SparkSession, tables_dir: str, current: str | None, out: str) -> DataFrame:
    """Merge the exports into the snapshot stored at ``current`` and write it to ``out``.

    ``current`` may be None for the first run.  The merged table keeps
    ``line_no`` so later merges can order rows within a file.
    """
    incoming = campaigns(spark, tables_dir, carry=("line_id", "file_name", "line_no"))
    existing = spark.read.parquet(current) if current else None
    write_table(merge_snapshot(existing, incoming), out)
    return spark.read.parquet(out)


# --- the same queries stated in SQL, for DuckDB ----------------------------------

TYPED_CAMPAIGNS_CTE = """
WITH c AS (
  SELECT line_id, file_name, line_no,
         CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS l
  FROM campaign_lines),
f AS (
  SELECT *, string_split(l, ',') AS a FROM c
  WHERE l <> 'ID,name,category,main_category,currency,deadline,goal,launched,pledged,state,backers,country,usd pledged,usd_pledged_real,usd_goal_real'
    AND len(string_split(l, ',')) = 15),
typed AS (
  SELECT line_id, file_name, line_no,
    a[1] AS "ID", a[2] AS name, a[3] AS category, a[4] AS main_category, a[5] AS currency,
    a[10] AS state, a[12] AS country,
    CASE WHEN regexp_full_match(a[6], '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{1,2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?)?')
         THEN TRY_CAST(substr(a[6], 1, 10) AS DATE) END AS deadline_date,
    CASE WHEN regexp_full_match(a[8], '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{1,2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?)?')
         THEN TRY_CAST(substr(a[8], 1, 10) AS DATE) END AS launched_date,
    CASE WHEN regexp_full_match(a[7], '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(a[7] AS DOUBLE) END AS goal_int,
    CASE WHEN regexp_full_match(a[9], '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(a[9] AS DOUBLE) END AS pledged_int,
    CASE WHEN regexp_full_match(a[11], '[+-]?[0-9]+') THEN TRY_CAST(a[11] AS INTEGER) END AS backers_int,
    CASE WHEN regexp_full_match(a[13], '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(a[13] AS DOUBLE) END AS usd_pledged_int,
    CASE WHEN regexp_full_match(a[14], '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(a[14] AS DOUBLE) END AS usd_pledged_real_int,
    CASE WHEN regexp_full_match(a[15], '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(a[15] AS DOUBLE) END AS usd_goal_real_int
  FROM f)
"""

CAMPAIGN_INGEST_SQL = TYPED_CAMPAIGNS_CTE + """
SELECT line_id, "ID", name, category, main_category, currency, state, country, deadline_date, launched_date,
       goal_int, pledged_int, backers_int, usd_pledged_int, usd_pledged_real_int, usd_goal_real_int FROM typed
"""

LATEST_LAUNCH_DATE_SQL = TYPED_CAMPAIGNS_CTE + "SELECT max(launched_date) AS max_launched_date FROM typed"

STATE_DISTRIBUTION_SQL = TYPED_CAMPAIGNS_CTE + "SELECT state, count(*) AS count FROM typed GROUP BY state"

TOP_LAUNCH_COUNTRIES_SQL = TYPED_CAMPAIGNS_CTE + """
SELECT country, count(*) AS count FROM typed GROUP BY country ORDER BY count DESC, country LIMIT 10
"""

SUCCESS_RATE_BY_COUNTRY_SQL = TYPED_CAMPAIGNS_CTE + """
SELECT country, succ, ttl, ((200 * succ + ttl) // (2 * ttl)) / 100 AS percentage FROM (
  SELECT country, count(*) FILTER (WHERE state = 'successful') AS succ, count(*) AS ttl
  FROM typed WHERE state IN ('successful', 'failed') GROUP BY country)
"""

TOP_SUCCESSFUL_MAIN_CATEGORIES_SQL = TYPED_CAMPAIGNS_CTE + """
SELECT main_category, count(*) AS count FROM typed WHERE state = 'successful'
GROUP BY main_category ORDER BY count DESC, main_category LIMIT 10
"""

_SHARES = """
shares AS (
  SELECT main_category, category, count(*) AS count,
         count(*) / sum(count(*)) OVER (PARTITION BY main_category) AS percentage
  FROM typed WHERE state = 'successful' GROUP BY main_category, category)
"""

CATEGORY_SHARES_ALL_SQL = TYPED_CAMPAIGNS_CTE + ", " + _SHARES + "SELECT * FROM shares"

PUBLISHING_CATEGORY_SHARES_SQL = TYPED_CAMPAIGNS_CTE + ", " + _SHARES + """
SELECT * FROM shares WHERE main_category = 'Publishing' ORDER BY percentage DESC, category LIMIT 10
"""

TOP_TWO_CATEGORIES_PER_MAIN_SQL = TYPED_CAMPAIGNS_CTE + ", " + _SHARES + """
SELECT * FROM (
  SELECT *, CAST(dense_rank() OVER (PARTITION BY main_category ORDER BY percentage DESC) AS INTEGER) AS rank
  FROM shares) WHERE rank <= 2
"""

CAMPAIGN_INGEST_QUOTED_SQL = """
WITH c AS (
  SELECT line_id, CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS l
  FROM campaign_lines),
q AS (
  SELECT line_id, l,
    regexp_extract_all(',' || l, ',("(?:[^"]|"")*"|[^,"][^,]*|)', 1) AS raw
  FROM c
  WHERE l <> 'ID,name,category,main_category,currency,deadline,goal,launched,pledged,state,backers,country,usd pledged,usd_pledged_real,usd_goal_real'
    AND regexp_full_match(',' || l, '(,("(?:[^"]|"")*"|[^,"][^,]*|))+')),
f AS (
  SELECT line_id, list_transform(raw, lambda x: CASE WHEN starts_with(x, '"') THEN replace(x[2:-2], '""', '"') ELSE x END) AS a
  FROM q WHERE len(raw) = 15)
SELECT line_id, a[1] AS "ID", a[2] AS name, a[3] AS category, a[4] AS main_category, a[5] AS currency,
    a[10] AS state, a[12] AS country,
    CASE WHEN regexp_full_match(a[6], '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{1,2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?)?')
         THEN TRY_CAST(substr(a[6], 1, 10) AS DATE) END AS deadline_date,
    CASE WHEN regexp_full_match(a[8], '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{1,2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?)?')
         THEN TRY_CAST(substr(a[8], 1, 10) AS DATE) END AS launched_date,
    CASE WHEN regexp_full_match(a[7], '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(a[7] AS DOUBLE) END AS goal_int,
    CASE WHEN regexp_full_match(a[9], '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(a[9] AS DOUBLE) END AS pledged_int,
    CASE WHEN regexp_full_match(a[11], '[+-]?[0-9]+') THEN TRY_CAST(a[11] AS INTEGER) END AS backers_int,
    CASE WHEN regexp_full_match(a[13], '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(a[13] AS DOUBLE) END AS usd_pledged_int,
    CASE WHEN regexp_full_match(a[14], '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(a[14] AS DOUBLE) END AS usd_pledged_real_int,
    CASE WHEN regexp_full_match(a[15], '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(a[15] AS DOUBLE) END AS usd_goal_real_int
FROM f
"""

CAMPAIGN_REJECTED_LINES_SQL = """
WITH c AS (
  SELECT line_id, file_name, line_no,
         CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS l
  FROM campaign_lines)
SELECT line_id, file_name, line_no, CAST(len(string_split(l, ',')) AS INTEGER) AS n_fields, l AS line FROM c
WHERE l <> 'ID,name,category,main_category,currency,deadline,goal,launched,pledged,state,backers,country,usd pledged,usd_pledged_real,usd_goal_real'
  AND len(string_split(l, ',')) <> 15
"""

CAMPAIGN_HEADER_COLUMNS_SQL = """
SELECT DISTINCT file_name, CAST(p AS INTEGER) AS position, column_name FROM (
  SELECT file_name, generate_subscripts(a, 1) AS p, unnest(a) AS column_name FROM (
    SELECT file_name,
           string_split(CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END, ',') AS a
    FROM campaign_lines WHERE line_no = 1))
"""

SUCCESS_RATE_BY_CATEGORY_SQL = TYPED_CAMPAIGNS_CTE + """
SELECT main_category, category, succ, ttl, ((200 * succ + ttl) // (2 * ttl)) / 100 AS percentage FROM (
  SELECT main_category, category, count(*) FILTER (WHERE state = 'successful') AS succ, count(*) AS ttl
  FROM typed WHERE state IN ('successful', 'failed') GROUP BY main_category, category)
"""

SUCCESS_RATE_BY_LAUNCH_YEAR_SQL = TYPED_CAMPAIGNS_CTE + """
SELECT launch_year, succ, ttl, ((200 * succ + ttl) // (2 * ttl)) / 100 AS percentage FROM (
  SELECT CAST(year(launched_date) AS INTEGER) AS launch_year,
         count(*) FILTER (WHERE state = 'successful') AS succ, count(*) AS ttl
  FROM typed WHERE state IN ('successful', 'failed') GROUP BY 1)
"""

STATE_COUNTS_BY_MAIN_CATEGORY_SQL = TYPED_CAMPAIGNS_CTE + """
SELECT main_category, state, count(*) AS count FROM typed GROUP BY main_category, state
"""

BACKERS_AND_PLEDGES_BY_MAIN_CATEGORY_SQL = TYPED_CAMPAIGNS_CTE + """
SELECT main_category, count(*) AS n_campaigns, CAST(sum(backers_int) AS BIGINT) AS total_backers,
       sum(usd_pledged_real_int) AS total_usd_pledged,
       sum(usd_goal_real_int) AS total_usd_goal
FROM typed GROUP BY main_category
"""

REPEATED_CAMPAIGN_IDS_SQL = TYPED_CAMPAIGNS_CTE + """
SELECT "ID", count(*) AS n_rows, count(DISTINCT file_name) AS n_files, count(DISTINCT state) AS n_states
FROM typed GROUP BY "ID" HAVING count(*) > 1
"""

CAMPAIGN_SNAPSHOT_UPSERT_SQL = TYPED_CAMPAIGNS_CTE + """
SELECT "ID", name, category, main_category, currency, state, country, deadline_date, launched_date,
       goal_int, pledged_int, backers_int, usd_pledged_int, usd_pledged_real_int, usd_goal_real_int, file_name
FROM (SELECT *, row_number() OVER (PARTITION BY "ID" ORDER BY file_name DESC, line_no DESC) AS rn FROM typed)
WHERE rn = 1
"""

SUCCESS_RATE_BY_GOAL_BAND_SQL = TYPED_CAMPAIGNS_CTE + """
SELECT goal_band, succ, ttl, ((200 * succ + ttl) // (2 * ttl)) / 100 AS percentage FROM (
  SELECT CASE WHEN usd_goal_real_int IS NULL OR usd_goal_real_int < 0 THEN NULL
              WHEN usd_goal_real_int < 10 THEN 0
              ELSE floor(log10(usd_goal_real_int)) END::INTEGER AS goal_band,
         count(*) FILTER (WHERE state = 'successful') AS succ, count(*) AS ttl
  FROM typed WHERE state IN ('successful', 'failed') GROUP BY 1)
"""

SUCCESS_RATE_BY_DURATION_WEEKS_SQL = TYPED_CAMPAIGNS_CTE + """
SELECT duration_weeks, succ, ttl, ((200 * succ + ttl) // (2 * ttl)) / 100 AS percentage FROM (
  SELECT CAST(floor((deadline_date - launched_date) / 7) AS INTEGER) AS duration_weeks,
         count(*) FILTER (WHERE state = 'successful') AS succ, count(*) AS ttl
  FROM typed WHERE state IN ('successful', 'failed') GROUP BY 1)
"""
