"""Restartable sinks for streaming queries, and readers of what they wrote.

Every micro-batch is written by the executors to its own folder named by
batch id, replacing that folder if the batch is replayed after a failure.
Upserted tables are read by keeping, for each key, the row of the newest
batch; appended tables are read whole.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from flightdeck.session import path_exists

BatchWriter = Callable[[DataFrame, int], None]


def batch_folder_writer(target: str) -> BatchWriter:
    """A writer that stores each non-empty micro-batch as ``<target>/batch_id=<id>``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        # The micro-batch is computed once and reused for the emptiness test and the write.
        batch.persist()
        try:
            if not batch.isEmpty():
                batch.write.mode("overwrite").parquet(f"{target}/batch_id={batch_id}")
        finally:
            batch.unpersist()
    return write


def keyed_batch_writer(target: str, keys: list[str], order: str) -> BatchWriter:
    """As ``batch_folder_writer``, with only the row of the largest ``order`` for each key of a batch."""
    write = batch_folder_writer(target)
    return lambda batch, batch_id: write(latest_by(batch, keys, order), batch_id)


def flatten_window(df: DataFrame) -> DataFrame:
    """Replace a ``window`` struct column with its start, ``window_start``."""
    if "window" not in df.columns:
        return df
    return df.withColumn("window_start", F.col("window.start")).drop("window")


def run_foreach_batch(stream: DataFrame, checkpoint: str, writer: BatchWriter, mode: str = "update",
                      available_now: bool = True, name: str | None = None,
                      processing_time: str | None = None) -> StreamingQuery:
    """Start a streaming query that hands each micro-batch to ``writer``.

    With ``available_now`` the query drains what is available and stops;
    otherwise it keeps running, one micro-batch per ``processing_time``
    interval (or back to back when not given), and the caller owns the handle.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        writer(flatten_window(batch), batch_id)

    w = stream.writeStream.outputMode(mode).foreachBatch(handle).option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    if available_now:
        w = w.trigger(availableNow=True)
    elif processing_time:
        w = w.trigger(processingTime=processing_time)
    return w.start()


def upsert_stream(stream: DataFrame, target: str, checkpoint: str, mode: str = "update",
                  writer: BatchWriter | None = None, available_now: bool = True,
                  processing_time: str | None = None) -> StreamingQuery:
    """Write every non-empty micro-batch to a keyed store (Parquet batch folders by default)."""
    return run_foreach_batch(stream, checkpoint, writer or batch_folder_writer(target), mode, available_now,
                             processing_time=processing_time)


def _batches(spark: SparkSession, target: str, schema: StructType | None) -> DataFrame:
    if schema is not None and not path_exists(spark, target):
        # No micro-batch had rows, so nothing was written.
        return spark.createDataFrame([], StructType([*schema.fields, StructField("batch_id", LongType())]))
    return spark.read.parquet(target)


def output_schema(stream: DataFrame) -> StructType:
    """Schema of what a sink writes for ``stream`` (the window flattened to its start)."""
    return flatten_window(stream).schema


def latest_by(df: DataFrame, keys: list[str], order: str) -> DataFrame:
    """The row of each key with the largest ``order``."""
    values = [c for c in df.columns if c not in keys]
    latest = df.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(order)).alias("_row"))
    return latest.select(*keys, *[F.col("_row")[c].alias(c) for c in values])


def read_latest(spark: SparkSession, target: str, keys: list[str], schema: StructType | None = None,
                order: str = "batch_id") -> DataFrame:
    """Newest row per key across the batch folders of an upserted table.

    The newest row is that of the last batch, or the one with the largest
    ``order``, such as a message id.  With ``schema``, a table no batch has
    written yet reads as empty.
    """
    return latest_by(_batches(spark, target, schema), keys, order).drop("batch_id")


def read_appended(spark: SparkSession, target: str, schema: StructType | None = None) -> DataFrame:
    """All rows of an appended table, without the batch id (empty with ``schema`` if never written)."""
    return _batches(spark, target, schema).drop("batch_id")


def preview_sink(stream: DataFrame, mode: str = "append", rows: int = 20, sink: str = "console",
                 name: str | None = None) -> StreamingQuery:
    """Show a stream's output in append, complete or update mode.

    ``sink="console"`` prints each micro-batch; ``sink="memory"`` keeps the
    output in an in-memory table named ``name`` for inspection.
    """
    w = stream.writeStream.outputMode(mode).format(sink)
    if sink == "console":
        w = w.option("numRows", rows).option("truncate", "false")
    if name:
        w = w.queryName(name)
    return w.start()


def compact_latest(spark: SparkSession, target: str, keys: list[str], out: str) -> DataFrame:
    """Write the newest row per key of an upserted table to a new folder ``out`` and read it back.

    A long-running update stream adds a batch folder per micro-batch; a
    periodic compaction gives readers one small table instead.
    """
    read_latest(spark, target, keys).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)
