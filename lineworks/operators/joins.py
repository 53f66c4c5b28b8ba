"""Keyed joins: a plain inner equi-join and a shuffle-free bucketed join."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def join_inner(left: DataFrame, right: DataFrame, key: str = "key", value: str = "value", sep: str = ",") -> DataFrame:
    """Inner equi-join on ``key`` emitting ``key`` and ``left value + sep + right value``.

    Every combination of equal keys is emitted; NULL keys never match, the
    empty key matches the empty key.  Spark chooses the strategy: with
    adaptive execution a side measured small at run time becomes a broadcast,
    and a key holding a large share of one side is split into several tasks.
    """
    l = left.select(F.col(key).alias("_k"), F.col(value).alias("_lv"))
    r = right.select(F.col(key).alias("_k"), F.col(value).alias("_rv"))
    joined = l.join(r, "_k")
    return joined.select(F.col("_k").alias(key), F.concat(F.col("_lv"), F.lit(sep), F.col("_rv")).alias(value))


def write_bucketed(df: DataFrame, keys: str | list[str], buckets: int, path: str, sort: bool = True) -> DataFrame:
    """Store ``df`` at ``path``, bucketed (and sorted) by ``keys``, and return the stored rows.

    Two tables bucketed alike on the join keys join without an exchange on either side.  Spark
    writes buckets through a catalog entry; it is dropped again, while the files and what
    is known about their buckets stay with the returned DataFrame.
    """
    table = f"bucketed_{uuid.uuid4().hex}"
    cols = [keys] if isinstance(keys, str) else list(keys)
    # One task writes each bucket, so a table has as many files as buckets.
    df = df.repartition(buckets, *cols)
    writer = df.write.mode("errorifexists").option("path", path).bucketBy(buckets, *cols)
    if sort:
        writer = writer.sortBy(*cols)
    writer.saveAsTable(table)
    stored = df.sparkSession.table(table)
    stored.schema  # resolves the table while its entry exists
    df.sparkSession.sql(f"DROP TABLE {table}")
    return stored


def join_bucketed(
    spark: SparkSession,
    left: DataFrame,
    right: DataFrame,
    key: str,
    buckets: int,
    folder: str,
    value: str = "value",
    sep: str = ",",
    salts: int = 1,
) -> DataFrame:
    """The keyed inner join of :func:`join_inner` over bucketed copies of both sides.

    Both inputs are written once, bucketed and sorted by ``key`` with the
    same bucket count, below ``folder``; the join of the stored tables is
    requested as a sort-merge join, which reads matching buckets side by side
    with no shuffle (a broadcast would copy one side to every task instead).

    A key holding a large share of ``right`` would fill one bucket.  With
    ``salts > 1`` each ``right`` row gets a salt from a hash of the row, every
    ``left`` row is stored once per salt value, and both tables are bucketed
    by ``(key, salt)``: the hot key spreads over up to ``salts`` buckets at
    the cost of storing ``left`` ``salts`` times.  The rows joined are the same.
    """
    l_rows, r_rows, cols = left.select(key, value), right.select(key, value), [key]
    if salts > 1:
        l_rows = l_rows.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
        r_rows = r_rows.withColumn("_salt", F.pmod(F.xxhash64(key, value), F.lit(salts)).cast("int"))
        cols = [key, "_salt"]
    lt = write_bucketed(l_rows, cols, buckets, f"{folder}/left")
    rt = write_bucketed(r_rows, cols, buckets, f"{folder}/right")
    l = lt.select(*cols, F.col(value).alias("_lv")).hint("merge")
    r = rt.select(*cols, F.col(value).alias("_rv"))
    return l.join(r, cols).select(key, F.concat(F.col("_lv"), F.lit(sep), F.col("_rv")).alias(value))
