"""Bounded, repeatable samples of labelled rows for fitting models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_sample(df: DataFrame, label: str, per_label: int, key: str, seed: int = 7) -> DataFrame:
    """About ``per_label`` rows of each label (all, if a label has fewer), chosen by a hash of ``key``.

    The same rows are chosen in every run, however the table is partitioned.
    ``label`` must have few distinct values; rows with a NULL label are left out.
    """
    df = df.where(F.col(label).isNotNull())
    counts = {row[0]: row[1] for row in df.groupBy(label).count().collect()}
    steps = 1 << 40
    chosen = F.lit(False)
    for value, n in counts.items():
        limit = steps if n <= per_label else steps * per_label // n
        place = F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(steps))
        chosen = chosen | ((F.col(label) == F.lit(value)) & (place < limit))
    return df.where(chosen)
