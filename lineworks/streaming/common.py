"""Sources, sinks and views shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from lineworks.sources.files import read_optional


def parquet_stream(
    spark: SparkSession,
    folder: str,
    pattern: str = "*.parquet",
    max_files_per_trigger: int | None = None,
    schema: StructType | str | None = None,
) -> DataFrame:
    """Stream the Parquet files matching ``pattern`` that land in ``folder``.

    Without ``schema`` it is taken from the files present now (so at least
    one must exist) and fixed for the life of the query.  New files are
    picked up oldest first.
    """
    if schema is None:
        schema = spark.read.option("pathGlobFilter", pattern).parquet(folder).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def table_stream(
    spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the table ``<tables_dir>/<name>.parquet``, stored as one file or as a folder.

    A folder is streamed as a whole (new part files landing in it are picked
    up).  A single file is streamed from ``tables_dir`` by its exact name, so
    tables with similar names beside it are left alone.
    """
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    files = spark.read.parquet(path).inputFiles()
    single = len(files) == 1 and files[0].rstrip("/").endswith(f"/{name}.parquet")
    if single:
        return parquet_stream(spark, tables_dir, f"{name}.parquet", max_files_per_trigger)
    return parquet_stream(spark, path, "*.parquet", max_files_per_trigger)


def with_trigger(writer: DataStreamWriter, available_now: bool, interval: str | None) -> DataStreamWriter:
    """``availableNow`` processes what has landed and stops; otherwise poll every ``interval``."""
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval or "1 minute")


def batch_partition_sink(out: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each micro-batch to ``out/batch=<id>``.

    A micro-batch replayed after a failure overwrites its own folder, so the
    output never holds a batch twice.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    return write


def latest_rows(spark: SparkSession, out: str, keys: Sequence[str]) -> DataFrame:
    """The current table of an update-mode job: the newest row per key over all batches."""
    rows = spark.read.parquet(out)
    rest = [c for c in rows.columns if c not in (*keys, "batch")]
    picked = rows.groupBy(*keys).agg(F.max_by(F.struct(*rest), F.col("batch")).alias("_row"))
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in rest])


def run_to_end(query: StreamingQuery) -> None:
    """Block until an ``availableNow`` query has processed everything and stopped."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def aggregation_state(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The rows still held by the one streaming aggregation of a query's checkpoint.

    Read through Spark's state data source (``state-metadata`` to find the
    aggregation operator, ``statestore`` to read it) as of the last
    committed micro-batch: ``key`` holds the grouping columns and ``value``
    the running aggregates in the order they were declared.
    """
    meta = spark.read.format("state-metadata").load(checkpoint)
    ops = [r["operatorId"] for r in meta.where(F.col("operatorName") == "stateStoreSave").collect()]
    if len(ops) != 1:
        raise ValueError(f"expected one streaming aggregation in {checkpoint}, found {len(ops)}")
    return spark.read.format("statestore").option("operatorId", ops[0]).load(checkpoint)


def wall_clock_instant(ts: Column | str) -> Column:
    """A ``timestamp`` (instant) whose UTC reading equals the wall-clock ``timestamp_ntz`` value.

    Watermarks need an instant; building it field by field as UTC keeps it
    independent of the session time zone, so daylight-saving gaps and
    repeats in that zone cannot shift or merge hours.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.make_timestamp_ltz(
        F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c), F.date_part(F.lit("SECOND"), c), F.lit("UTC")
    )
