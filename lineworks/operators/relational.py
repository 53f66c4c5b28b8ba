"""Projections, row filters and flags."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lineworks.functions.records import strict_date, strict_double, strict_int, year_after_marker


def project(df: DataFrame, keep: Sequence[str] | None = None, drop: Sequence[str] = ()) -> DataFrame:
    """Keep the named columns (in that order) and/or drop others."""
    out = df.select(*keep) if keep is not None else df
    return out.drop(*drop) if drop else out


def select_rows(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows where ``predicate`` is true (NULL counts as false)."""
    return df.where(predicate)


def select_in(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Rows whose ``column`` equals one of ``values`` exactly."""
    return df.where(F.col(column).isin(list(values)))


def add_flag(df: DataFrame, name: str, predicate: Column) -> DataFrame:
    """Add a 0/1 integer column; a NULL predicate gives 0."""
    return df.withColumn(name, F.when(predicate, F.lit(1)).otherwise(F.lit(0)))


def rebalance(df: DataFrame, partitions: int) -> DataFrame:
    """Spread rows evenly over ``partitions`` partitions without changing them."""
    return df.repartition(partitions)


def filter_embedded_year(df: DataFrame, column: str, min_year: int = 1895, marker: str = "year") -> DataFrame:
    """Rows whose year, read at a fixed offset after the first ``marker``, is at least ``min_year``.

    See :func:`lineworks.functions.records.year_after_marker`; unreadable years drop the row.
    """
    return df.where(year_after_marker(column, marker) >= min_year)


def validate_field_count(df: DataFrame, column: str, n: int, sep: str = ",") -> DataFrame:
    """Rows whose text splits at every ``sep`` (quotes ignored) into exactly ``n`` fields."""
    return df.where(F.size(F.split(F.col(column), "\\" + sep if not sep.isalnum() else sep, -1)) == n)


_KINDS = {"date": strict_date, "double": strict_double, "int": strict_int}


def cast_columns(df: DataFrame, spec: dict[str, tuple[str, str]], drop_sources: bool = True) -> DataFrame:
    """Add typed columns ``{new: (source, kind)}`` with kind 'date', 'double' or 'int'.

    Values that are not a plain date, decimal or integer become NULL instead
    of failing the job.  The source columns are dropped unless asked not to.
    """
    typed = df.withColumns({new: _KINDS[kind](F.col(f"`{src}`")) for new, (src, kind) in spec.items()})
    return typed.drop(*[src for src, _ in spec.values()]) if drop_sources else typed


def sort_by_key(df: DataFrame, keys: list[str], within_partitions: bool = False) -> DataFrame:
    """Order rows by ``keys`` (byte order for strings), globally or only inside each partition.

    The per-partition form adds no shuffle; use it before writing files whose
    rows only need to be ordered file by file.
    """
    return df.sortWithinPartitions(*keys) if within_partitions else df.orderBy(*keys)
