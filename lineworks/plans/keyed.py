"""Keyed lines: account and payment files joined on their leading key.

A keyed line is ``key,rest``: the key is the text before the first comma and
the value the text after it (empty when there is no comma).  Keys are
compared exactly, untrimmed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineworks.functions.records import first_split, strict_double
from lineworks.operators.joins import join_bucketed, join_inner
from lineworks.session import scratch_path
from lineworks.sources.files import read_table, split_key_value, write_key_value



def keyed(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A keyed-lines table with ``key`` and ``value`` split off each line."""
    return split_key_value(read_table(spark, tables_dir, name), "line")


def keyed_line_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``line_id, key, value`` for every account line."""
    return keyed(spark, tables_dir, "account_lines").select("line_id", "key", "value")


def keyed_inner_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``key, value`` with value = account value + ',' + payment value, for every match."""
    return join_inner(keyed(spark, tables_dir, "account_lines"), keyed(spark, tables_dir, "payment_lines"))


def write_keyed_inner_join(spark: SparkSession, tables_dir: str, out: str) -> None:
    """Write ``key<TAB>value`` lines of the join; fails if ``out`` exists."""
    write_key_value(keyed_inner_join(spark, tables_dir), out, "key", "value")


def bucketed_keyed_join(
    spark: SparkSession, tables_dir: str, folder: str | None = None, buckets: int | None = None, salts: int = 4
) -> DataFrame:
    """The keyed inner join over copies of both inputs bucketed and sorted by key.

    Both parsed inputs are stored once (below ``folder``, by default a new
    folder under the checkpoint root) with the same bucket count, bucketed by
    key and a small salt; the join of the stored tables needs no shuffle, and
    an account key with a large share of the payments spans ``salts`` buckets.
    ``buckets`` is by default the session's number of shuffle partitions, which is
    what sizes a join's tasks to the data elsewhere.
    """
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    target = folder or scratch_path(spark, "bucketed-keyed-join")
    return join_bucketed(
        spark, keyed(spark, tables_dir, "account_lines"), keyed(spark, tables_dir, "payment_lines"),
        "key", buckets, target, salts=salts,
    )


def payment_totals_per_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``key, n_payments, total_amount`` for keys present in both files.

    Payments are aggregated per key first (partially, inside every task), and
    only then matched against the distinct account keys, so a key holding a
    large share of the payments reaches the join as a single row.  The amount
    is the value's text before its first comma; unreadable amounts are
    skipped.
    """
    payments = keyed(spark, tables_dir, "payment_lines")
    amount = strict_double(first_split(F.col("value"), ",")[0])
    per_key = payments.groupBy("key").agg(
        F.count(F.lit(1)).alias("n_payments"),
        F.sum(amount).alias("total_amount"),
    )
    accounts = keyed(spark, tables_dir, "account_lines").select("key").distinct()
    # An inner join with distinct keys filters like a semi-join, but the
    # optimizer does not move it below the aggregation, so payments are
    # reduced before they shuffle.
    return per_key.join(accounts, "key").select("key", "n_payments", "total_amount")


_KEYED = """
WITH acc AS (
  SELECT line_id, CASE WHEN strpos(line, ',') > 0 THEN substr(line, 1, strpos(line, ',') - 1) ELSE line END AS key,
         CASE WHEN strpos(line, ',') > 0 THEN substr(line, strpos(line, ',') + 1) ELSE '' END AS value
  FROM account_lines),
pay AS (
  SELECT line_id, CASE WHEN strpos(line, ',') > 0 THEN substr(line, 1, strpos(line, ',') - 1) ELSE line END AS key,
         CASE WHEN strpos(line, ',') > 0 THEN substr(line, strpos(line, ',') + 1) ELSE '' END AS value
  FROM payment_lines)
"""

KEYED_LINE_SPLIT_SQL = _KEYED + "SELECT line_id, key, value FROM acc"

KEYED_INNER_JOIN_SQL = _KEYED + "SELECT a.key, a.value || ',' || p.value AS value FROM acc a JOIN pay p ON a.key = p.key"

BUCKETED_KEYED_JOIN_SQL = KEYED_INNER_JOIN_SQL

PAYMENT_TOTALS_PER_ACCOUNT_SQL = _KEYED + """
, amt AS (
  SELECT key, CASE WHEN regexp_full_match(split_part(value, ',', 1), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
                   THEN CAST(split_part(value, ',', 1) AS DOUBLE) END AS a FROM pay)
SELECT key, count(*) AS n_payments,
       sum(a) AS total_amount
FROM amt WHERE key IN (SELECT key FROM acc) GROUP BY key
"""
