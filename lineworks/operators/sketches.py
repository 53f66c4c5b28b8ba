"""Approximate aggregates with stated error bounds.

* :func:`approx_distinct` keeps a HyperLogLog sketch per key (Spark's
  built-in DataSketches functions).  Sketches are small, fixed-size and
  mergeable, so partial aggregation before the shuffle sends one sketch per
  key and task.  With ``lg_k = 14`` the relative standard error is about
  0.8%, and small sets are counted almost exactly.
* :func:`heavy_hitters` is a Misra–Gries summary.  Every task reduces its
  rows to at most ``counters`` (item, count) entries, so the shuffle carries
  ``counters`` rows per task whatever the number of distinct items.  Summed
  summaries undercount each item by at most N / (counters + 1), where N is the
  number of rows (Agarwal et al., "Mergeable Summaries", 2012).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(
    df: DataFrame, keys: str | Sequence[str], entity: str, name: str = "n_distinct", lg_k: int = 14
) -> DataFrame:
    """Estimated number of distinct non-NULL ``entity`` values per key."""
    key_cols = [keys] if isinstance(keys, str) else list(keys)
    # The sketch ignores empty strings, so it gets hashes.
    sketch = F.hll_sketch_agg(F.when(F.col(entity).isNotNull(), F.xxhash64(entity)), lg_k)
    return df.groupBy(*key_cols).agg(F.hll_sketch_estimate(sketch).cast("long").alias(name))


def heavy_hitters(df: DataFrame, item: str, counters: int = 2000) -> DataFrame:
    """``item, est_count``: a mergeable Misra–Gries summary of ``item``.

    Each reported count is at most the true count and at least the true count
    minus N / (counters + 1).  Any item with more than N / (counters + 1)
    occurrences is reported.  NULL items are ignored.
    """

    # Everything the tasks run is defined here, so it is shipped with the task
    # and the executors need nothing but pandas.
    def reduce_to(counts: pd.Series, size: int) -> pd.Series:
        """One Misra-Gries step: keep the ``size`` largest entries, none below 0."""
        if len(counts) <= size:
            return counts
        largest = counts.nlargest(size + 1)
        return largest.iloc[:-1] - largest.iloc[-1]

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        for batch in batches:
            counts = batch["item"].value_counts()
            summary = summary.add(counts, fill_value=0).astype("int64")
            if len(summary) > 4 * counters:
                summary = reduce_to(summary, counters)
        summary = reduce_to(summary, counters)
        yield pd.DataFrame({"item": summary.index.astype(str), "est_count": summary.values.astype("int64")})

    rows = df.select(F.col(item).cast("string").alias("item")).where(F.col("item").isNotNull())
    partial = rows.mapInPandas(summarize, schema="item string, est_count long")
    return partial.groupBy("item").agg(F.sum("est_count").alias("est_count"))
