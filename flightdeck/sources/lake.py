"""The flight lake: decoded messages in Parquet, partitioned by flight year, month and day."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.functions.dates import with_date_parts
from flightdeck.schema import FLIGHT_COLUMNS
from flightdeck.session import short_scans
from flightdeck.sources.compaction import read_lake
from flightdeck.sources.messages import FILE_MEGABYTES, decode_messages

PARTITION_COLUMNS = ["year", "month", "day"]


def lake_rows(messages: DataFrame) -> DataFrame:
    """Decoded flights with partition columns from the parsed flight date.

    The derived ``year`` and ``month`` replace the fields of the same name;
    a date that does not parse lands in the NULL partition.
    """
    return with_date_parts(decode_messages(messages, keep=[]))


def lake_ingest(message_stream: DataFrame, lake_path: str, checkpoint: str) -> int:
    """Drain the available messages into the lake and stop; a rerun resumes from the checkpoint.

    Rows are brought together by date before they are written, so a date gets
    few files however many tasks read the messages; adaptive execution splits
    dates that are too large for one task.  Returns the number of
    micro-batches that wrote rows.
    """
    by_date = lake_rows(message_stream).hint("rebalance", *PARTITION_COLUMNS)
    with short_scans(message_stream.sparkSession, FILE_MEGABYTES):
        query = (by_date.writeStream.format("parquet")
                 .partitionBy(*PARTITION_COLUMNS)
                 .option("checkpointLocation", checkpoint)
                 .trigger(availableNow=True)
                 .start(lake_path))
        query.awaitTermination()
    return sum(1 for p in query.recentProgress if p.get("numInputRows", 0) > 0)


def lake_scan(spark: SparkSession, lake_path: str, start: datetime.date | str | None = None,
              end: datetime.date | str | None = None, where: Column | None = None) -> DataFrame:
    """The lake as flight rows; a date range becomes predicates on the partition columns.

    ``where`` may be any other condition on them: year, month and day.
    """
    df = read_lake(spark, lake_path)
    if where is not None:
        df = df.where(where)
    day = F.make_date(F.col("year"), F.col("month"), F.col("day"))
    if start is not None:
        df = df.where(day >= F.lit(start).cast("date"))
    if end is not None:
        df = df.where(day <= F.lit(end).cast("date"))
    return df.select(*[c for c in FLIGHT_COLUMNS if c in df.columns])
