"""Catalogue records on shelves: year selection and line set operations.

Each shelf is a file of text records; ``archive_lines`` holds every line with
its ``file_name``.  Selection keeps records whose embedded year is recent
enough, and the set queries compare whole lines across shelves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineworks.functions.records import year_after_marker
from lineworks.operators.relational import filter_embedded_year
from lineworks.operators.sets import occurs_exactly, present_in_all, union_all, union_distinct
from lineworks.sources.files import read_table, write_lines

# Smallest embedded year that a selected record may carry.
MIN_YEAR = 1895


def archive_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw ``archive_lines`` table: line_id, file_name, line."""
    return read_table(spark, tables_dir, "archive_lines")


def select_by_year(df: DataFrame, line: str = "line", min_year: int = MIN_YEAR) -> DataFrame:
    """Rows whose year, read 6 characters after the first 'year', is at least ``min_year``.

    The marker is case-sensitive ('Year' does not match, 'yearly' does).  The
    four characters read may be fewer at the line's end and are trimmed of
    spaces; unreadable years drop the row.
    """
    return filter_embedded_year(df, line, min_year)


def year_selection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive lines whose embedded year is 1895 or later: ``line_id, line``."""
    return select_by_year(archive_lines(spark, tables_dir).select("line_id", "line"))


def write_year_selection(spark: SparkSession, tables_dir: str, out: str) -> None:
    """Write the selected lines as a text folder; fails if ``out`` exists."""
    write_lines(year_selection(spark, tables_dir), out, "line")


YEAR_SELECTION_SQL = """
SELECT line_id, line FROM archive_lines
WHERE strpos(line, 'year') > 0
  AND regexp_full_match(substr(line, strpos(line, 'year') + 6, 4), ' *[+-]?[0-9]+ *')
  AND TRY_CAST(trim(substr(line, strpos(line, 'year') + 6, 4), ' ') AS INTEGER) >= 1895
"""


def year_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Selected lines per embedded year: ``year, n``."""
    df = archive_lines(spark, tables_dir).select(year_after_marker("line").alias("year"))
    return df.where(F.col("year") >= MIN_YEAR).groupBy("year").agg(F.count(F.lit(1)).alias("n"))


YEAR_HISTOGRAM_SQL = """
SELECT CAST(y AS INTEGER) AS year, count(*) AS n FROM (
  SELECT CASE WHEN strpos(line, 'year') > 0
               AND regexp_full_match(substr(line, strpos(line, 'year') + 6, 4), ' *[+-]?[0-9]+ *')
              THEN TRY_CAST(trim(substr(line, strpos(line, 'year') + 6, 4), ' ') AS INTEGER) END AS y
  FROM archive_lines) WHERE y >= 1895 GROUP BY 1
"""


def union_all_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All lines of all shelves, repeats kept: ``line``."""
    return union_all(archive_lines(spark, tables_dir).select("line"))


UNION_ALL_LINES_SQL = "SELECT line FROM archive_lines"


def union_distinct_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct line of all shelves once: ``line``."""
    return union_distinct(archive_lines(spark, tables_dir).select("line"))


UNION_DISTINCT_LINES_SQL = "SELECT DISTINCT line FROM archive_lines"


def lines_occurring_twice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines whose total number of rows over all shelves is exactly two."""
    return occurs_exactly(archive_lines(spark, tables_dir).select("line"), times=2)


LINES_OCCURRING_TWICE_SQL = "SELECT line FROM archive_lines GROUP BY line HAVING count(*) = 2"


def lines_in_every_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines present at least once on every shelf (true intersection)."""
    return present_in_all(archive_lines(spark, tables_dir), "line", "file_name")


LINES_IN_EVERY_FILE_SQL = """
SELECT line FROM archive_lines GROUP BY line
HAVING count(DISTINCT file_name) = (SELECT count(DISTINCT file_name) FROM archive_lines)
"""


def write_line_set(df: DataFrame, out: str) -> None:
    """Write the ``line`` column of a set query as a text folder."""
    write_lines(df, out, "line")


def write_union_all_lines(spark: SparkSession, tables_dir: str, out: str) -> None:
    """Write every line of all shelves as a text folder."""
    write_line_set(union_all_lines(spark, tables_dir), out)


def write_union_distinct_lines(spark: SparkSession, tables_dir: str, out: str) -> None:
    """Write each distinct line of all shelves once as a text folder."""
    write_line_set(union_distinct_lines(spark, tables_dir), out)


def write_lines_occurring_twice(spark: SparkSession, tables_dir: str, out: str) -> None:
    """Write the lines occurring exactly twice as a text folder."""
    write_line_set(lines_occurring_twice(spark, tables_dir), out)
