"""Set operations over whole rows.

All operators compare complete rows exactly (case and spaces matter).  They
are hash aggregations or unions in Spark, so every one of them partially
aggregates before it shuffles and none funnels rows through a single task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(*dfs: DataFrame) -> DataFrame:
    """Every row of every input, repeats kept, columns matched by name."""
    if not dfs:
        raise ValueError("union_all needs at least one DataFrame")
    return reduce(lambda a, b: a.unionByName(b), dfs)


def union_distinct(*dfs: DataFrame) -> DataFrame:
    """Each distinct row of all inputs once."""
    return union_all(*dfs).distinct()


def intersect(*dfs: DataFrame) -> DataFrame:
    """Distinct rows present in every input."""
    if not dfs:
        raise ValueError("intersect needs at least one DataFrame")
    cols = dfs[0].columns
    return reduce(lambda a, b: a.intersect(b.select(*cols)), dfs[1:], dfs[0].select(*cols).distinct())


def occurs_exactly(*dfs: DataFrame, times: int = 2) -> DataFrame:
    """Distinct rows whose total number of copies over all inputs is ``times``.

    A row twice in one input counts like a row once in each of two inputs.
    """
    rows = union_all(*dfs)
    cols = rows.columns
    return rows.groupBy(*cols).count().where(F.col("count") == times).select(*cols)


def present_in_all(df: DataFrame, value: str, source: str) -> DataFrame:
    """Distinct ``value`` rows found under every distinct ``source`` of ``df``.

    The sources are not listed on the driver: the number of sources is a
    scalar subquery, so the job scales to any number of files.
    """
    n_sources = df.select(F.count_distinct(source)).scalar()
    per_value = df.groupBy(value).agg(F.count_distinct(source).alias("_n"))
    return per_value.where(F.col("_n") == n_sources).select(value)
