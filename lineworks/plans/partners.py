"""Campaign exports of partner sites, whose columns and separators differ from file to file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lineworks.session import scratch_path
from lineworks.sources.files import name_fields, read_table, write_table

PARTNER_COLUMNS = ["id", "title", "category", "country", "launched", "days", "goal", "state"]


def write_partner_campaigns(spark: SparkSession, tables_dir: str, out: str) -> None:
    """Load every partner's export lines into one Parquet table; fails if ``out`` exists."""
    write_table(name_fields(read_table(spark, tables_dir, "partner_lines"), PARTNER_COLUMNS), out)


def partner_campaign_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The loaded partner campaigns: ``line_id, file_name``, the common columns as text, and ``other`` by name."""
    out = scratch_path(spark, "partner-campaigns")
    write_partner_campaigns(spark, tables_dir, out)
    return spark.read.parquet(out)


PARTNER_CAMPAIGN_LOAD_SQL = """
WITH t AS (
  SELECT line_id, file_name, line_no,
         CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS l,
         CASE WHEN suffix(file_name, '.tsv') THEN chr(9) WHEN suffix(file_name, '.psv') THEN '|' ELSE ',' END AS sep
  FROM partner_lines),
h AS (SELECT file_name, arg_min(l, line_id) AS header FROM t WHERE line_no = 1 GROUP BY file_name),
f AS (
  SELECT line_id, file_name, string_split(l, sep) AS a, string_split(header, sep) AS names
  FROM t JOIN h USING (file_name) WHERE l <> header)
SELECT line_id, file_name, a[list_position(names, 'id')] AS id, a[list_position(names, 'title')] AS title,
       a[list_position(names, 'category')] AS category, a[list_position(names, 'country')] AS country,
       a[list_position(names, 'launched')] AS launched, a[list_position(names, 'days')] AS days,
       a[list_position(names, 'goal')] AS goal, a[list_position(names, 'state')] AS state,
       map_from_entries(list_transform(
         list_filter(list_distinct(names), lambda n: n NOT IN ('id', 'title', 'category', 'country', 'launched', 'days', 'goal', 'state')),
         lambda n: struct_pack(k := n, v := a[list_position(names, n)]))) AS other
FROM f WHERE len(a) = len(names)
"""
