"""Grouped counts, sums, distinct counts, rates and latest-row selection.

Every aggregate here is decomposable, so Spark runs a partial aggregation in
each task before the shuffle: a key that holds a third of all rows reaches
the reducer as one partial row per task, not as a third of the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _cols(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def distinct_pairs(df: DataFrame, a: str, b: str) -> DataFrame:
    """Distinct ``(a, b)`` pairs."""
    return df.select(a, b).distinct()


def sum_by_key(df: DataFrame, keys: str | Sequence[str], value: str, name: str = "total") -> DataFrame:
    """Sum of ``value`` per key."""
    return df.groupBy(*_cols(keys)).agg(F.sum(value).alias(name))


def distinct_count_by_key(
    df: DataFrame, keys: str | Sequence[str], entity: str, name: str = "n_distinct"
) -> DataFrame:
    """Exact number of distinct non-NULL ``entity`` values per key.

    Spark plans this as two aggregations: distinct ``(key, entity)`` pairs,
    partially deduplicated per task and shuffled on both columns, then a
    partially aggregated count per key, so a hot key is spread by entity.
    """
    return df.groupBy(*_cols(keys)).agg(F.count_distinct(entity).alias(name))


def value_counts(df: DataFrame, keys: str | Sequence[str], name: str = "count") -> DataFrame:
    """Number of rows per key (NULL keys form their own group)."""
    return df.groupBy(*_cols(keys)).agg(F.count(F.lit(1)).alias(name))


def global_max(df: DataFrame, column: str, name: str | None = None) -> DataFrame:
    """One row with the largest non-NULL value (NULL if there is none)."""
    return df.agg(F.max(column).alias(name or f"max_{column}"))


def rounded_ratio(num: Column, den: Column, scale: int = 2) -> Column:
    """``num / den`` for non-negative integers, rounded half up to ``scale`` decimals.

    Integer arithmetic keeps the rounding exact: 29/200 is 0.145 and gives
    0.15, whatever the binary value of the double quotient.
    """
    unit = 10**scale
    return F.floor((num * (2 * unit) + den) / (den * 2)).cast("double") / F.lit(float(unit))


def success_rate(
    df: DataFrame,
    keys: str | Sequence[str],
    state: str = "state",
    success: str = "successful",
    failure: str = "failed",
    scale: int = 2,
) -> DataFrame:
    """Among rows whose state is exactly ``success`` or ``failure``, per key:
    ``succ`` successes, ``ttl`` decided rows, ``percentage`` = succ/ttl rounded.

    Groups with neither outcome do not appear.
    """
    decided = df.where(F.col(state).isin(success, failure))
    counts = decided.groupBy(*_cols(keys)).agg(
        F.count_if(F.col(state) == success).alias("succ"), F.count(F.lit(1)).alias("ttl")
    )
    return counts.withColumn("percentage", rounded_ratio(F.col("succ"), F.col("ttl"), scale))


def latest_by(df: DataFrame, keys: str | Sequence[str], order: Sequence[str]) -> DataFrame:
    """For each key, the whole row with the greatest ``order`` tuple.

    ``max_by`` is a partial aggregate, so a key repeated in a third of the
    rows is reduced inside every task before the shuffle; no window sorts a
    hot key in one task.  Ties on ``order`` keep one of the tied rows.
    """
    key_cols = _cols(keys)
    rest = [c for c in df.columns if c not in key_cols]
    picked = F.max_by(F.struct(*rest), F.struct(*order)).alias("_row")
    return df.groupBy(*key_cols).agg(picked).select(*key_cols, *[F.col(f"_row.{c}").alias(c) for c in rest])


def earliest_by(df: DataFrame, keys: str | Sequence[str], order: Sequence[str]) -> DataFrame:
    """For each key, the whole row with the least ``order`` tuple (see :func:`latest_by`)."""
    key_cols = _cols(keys)
    rest = [c for c in df.columns if c not in key_cols]
    picked = F.min_by(F.struct(*rest), F.struct(*order)).alias("_row")
    return df.groupBy(*key_cols).agg(picked).select(*key_cols, *[F.col(f"_row.{c}").alias(c) for c in rest])
