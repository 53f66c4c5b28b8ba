"""Session-level helpers: reliable scratch storage and the spread of small tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Scans with more splits than this are never spread: their reshuffle would cost more than it saves.
NARROW_SPLITS = 16


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder the cluster names in ``spark.checkpoint.dir``.

    Iterative jobs cut their lineage there and streaming jobs keep their
    progress there, so it must be reliable storage visible to every executor.
    A local session without the setting gets a fresh folder of its own; a
    cluster session without it is an error, because a machine-local folder
    would not survive the loss of that machine.
    """
    try:
        sc = spark.sparkContext
    except Exception:  # Spark Connect sessions have no SparkContext
        sc = None
    if sc is not None and sc.getCheckpointDir():
        return sc.getCheckpointDir()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        master = sc.master if sc is not None else spark.conf.get("spark.master", "")
        if not master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a shared folder before running iterative or streaming jobs"
            )
        configured = tempfile.mkdtemp(prefix="lineworks-checkpoints-")
        if sc is None:
            spark.conf.set("spark.checkpoint.dir", configured)
    if sc is None:
        return configured
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path below the checkpoint root for one job's outputs."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def bound_python_batches(spark: SparkSession, rows: int = 1_000) -> None:
    """Have Spark hand rows to Python in batches of at most ``rows``, for tables with long texts.

    A task holds several batches at once, in the JVM and in Python.  The session keeps the setting, as
    plans read it when they run; a smaller one stays.
    """
    _keep_under(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", rows)


def bound_scan_batches(spark: SparkSession, rows: int = 256) -> None:
    """Have Spark read Parquet files in batches of at most ``rows``, for tables with long texts.

    A scan holds the values of a whole batch in one array per column, which grows by doubling.  With thousands of
    long texts in it, such arrays fill an executor's heap with gaps.  The session keeps the setting; a smaller one stays.
    """
    _keep_under(spark, "spark.sql.parquet.columnarReaderBatchSize", rows)


def _keep_under(spark: SparkSession, name: str, most: int) -> None:
    if not 0 < int(spark.conf.get(name)) <= most:
        spark.conf.set(name, most)


def spread_if_narrow(df: DataFrame, factor: int = 2) -> DataFrame:
    """Round-robin ``df`` over the cluster when its scan has too few partitions.

    A small table stored as one row group is read by one task; before a
    per-row expansion (tokens, pairs) that single task would do all the work.
    Scans of more than ``NARROW_SPLITS`` splits pass through unchanged, however
    large the cluster, so no shuffle is added at scale.  Only the plan is inspected; no job runs.
    """
    try:
        target = df.sparkSession.sparkContext.defaultParallelism * factor
        partitions = df.rdd.getNumPartitions()
    except Exception:  # Spark Connect: leave the split decision to the scan
        return df
    if partitions <= NARROW_SPLITS and partitions * factor < target:
        return df.repartition(target)
    return df


def spread_text(df: DataFrame, text: str, chars: int = 4 << 20) -> DataFrame:
    """Deal the rows of ``df`` out so that a task gets about ``chars`` characters of the column ``text``.

    For steps that make many more rows or counters than they read: their memory then depends on
    ``chars``, not on how large the files' splits are.  One pass adds up the lengths.  Tables of fewer characters are
    only spread over the cluster (:func:`spread_if_narrow`).
    """
    total = df.agg(F.sum(F.length(text))).first()[0] or 0
    if total <= chars:
        return spread_if_narrow(df)
    return df.repartition(max(-(-total // chars), 2 * NARROW_SPLITS))


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the checkpoint folder and continue from the stored copy.

    Cuts the lineage (a lost executor recomputes from the stored rows) and
    guarantees that every later branch reads exactly the same rows in the
    same partitions.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str = "stored") -> DataFrame:
    """Write ``df`` once as Parquet below the checkpoint root and continue from the files.

    Like :func:`materialize`, but ``df`` is computed in a single pass, and neither its plan nor its
    rows stay in memory: the right way to end each round of a loop.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
