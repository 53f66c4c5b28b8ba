"""Shares, ranks, top-k reports and secondary sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lineworks.session import materialize


def _cols(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def share_of_parent(df: DataFrame, parent: str, count: str = "count", name: str = "percentage") -> DataFrame:
    """Each row's ``count`` divided by the total ``count`` of its ``parent`` group.

    Input is already aggregated (one row per parent and child), so the window
    holds one row per child, never raw data.
    """
    return df.withColumn(name, F.col(count) / F.sum(count).over(Window.partitionBy(parent)))


def top_n_per_group(
    df: DataFrame, group: str | Sequence[str], order: Column | str, n: int, name: str = "rank"
) -> DataFrame:
    """Rows whose dense rank by ``order`` (descending) in their group is at most ``n``.

    Ties share a rank and all stay, so a group can return more than ``n`` rows.
    Spark runs a partial group limit before the shuffle for this pattern.
    """
    o = F.col(order) if isinstance(order, str) else order
    w = Window.partitionBy(*_cols(group)).orderBy(o.desc())
    return df.withColumn(name, F.dense_rank().over(w)).where(F.col(name) <= n)


def sort_by_measure(df: DataFrame, measure: str, ties: Sequence[str] = ()) -> DataFrame:
    """Global sort by ``measure`` descending, then ``ties`` ascending."""
    return df.orderBy(F.col(measure).desc(), *[F.col(t).asc() for t in ties])


def top_k(df: DataFrame, measure: str, ties: Sequence[str], k: int) -> DataFrame:
    """The ``k`` rows with the largest ``measure``; ``ties`` (ascending) decide the cut.

    Planned as a per-task top-k followed by a merge of ``k`` rows per task.
    """
    return sort_by_measure(df, measure, ties).limit(k)


def top_k_by_count(df: DataFrame, keys: str | Sequence[str], k: int = 10, name: str = "count") -> DataFrame:
    """The ``k`` most frequent keys with their row counts, ties broken by key."""
    key_cols = _cols(keys)
    counts = df.groupBy(*key_cols).agg(F.count(F.lit(1)).alias(name))
    return top_k(counts, name, key_cols, k)


def secondary_sort(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    name: str = "seq",
    partitions: int | None = None,
) -> DataFrame:
    """Number each ``key``'s rows 1, 2, ... in ``order`` (secondary sort).

    A plain ``row_number`` window sends every row of a key to one task, so a
    key with a third of all rows would be sorted by a single task.  Instead
    the rows are range-partitioned on ``(key, *order)``: the sampled bounds
    split a hot key over many partitions.  The partitioned rows are stored
    once in the checkpoint folder, so every later step sees the same
    partitions.  Each partition numbers its own slice of every key, and a
    small per-partition summary (at most one row per key slice) supplies how
    many rows of the same key precede the slice in earlier partitions.  All
    steps are built-in operators; the numbering is exact (a long, so a key
    may hold more than 2^31 rows), and rows equal in ``key`` and ``order``
    are interchangeable.
    """
    n = int(partitions or df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Range bounds come from sampling; storing the partitioned rows once makes
    # the numbering and the slice summary below read the same partitions.
    ranged = materialize(df.repartitionByRange(n, key, *order).withColumn("_part", F.spark_partition_id()))
    return number_in_parts(ranged, "_part", key, order, name).drop("_part")


def number_in_parts(ranged: DataFrame, part: str, key: str, order: Sequence[str], name: str = "seq") -> DataFrame:
    """Number each ``key``'s rows in ``order`` over parts that follow each other in that order (see :func:`secondary_sort`)."""
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy(part, key).orderBy(*order)))
    slices = ranged.groupBy(part, key).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(key).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    before = slices.select(F.col(part).alias("_bpart"), F.col(key).alias("_bkey"), F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    same_slice = (local[part] == before["_bpart"]) & local[key].eqNullSafe(before["_bkey"])
    numbered = local.join(before, same_slice).withColumn(name, F.col("_local").cast("long") + F.col("_before"))
    return numbered.drop("_local", "_before", "_bpart", "_bkey")
