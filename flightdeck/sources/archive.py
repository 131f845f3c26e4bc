"""A headed CSV archive of the reduced (56-field) flight record, appended by a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.schema import REDUCED_FIELDS, REDUCED_SCHEMA
from flightdeck.session import short_scans
from flightdeck.sources.messages import FILE_MEGABYTES, decode_messages

# Stands for a quoted empty field while reading, which Spark would otherwise take for NULL.
_EMPTY = "\x00"
# CSV dialect of the archive: RFC 4180 quoting, empty field for NULL, quoted empty text, blanks kept.
CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "nullValue": "", "emptyValue": _EMPTY,
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
_WRITE_OPTIONS = {**CSV_OPTIONS, "emptyValue": '""'}


def reduced_rows(messages: DataFrame) -> DataFrame:
    """Decoded messages as the 56-field record, in its types and order."""
    flights = decode_messages(messages, keep=[])
    return flights.select(*[F.col(name).cast(kind).alias(name) for name, kind in REDUCED_FIELDS])


def csv_archive(message_stream: DataFrame, path: str, checkpoint: str) -> None:
    """Append every available message to the archive as CSV files with a header, then stop.

    Earlier files are never rewritten; the checkpoint makes a rerun add
    only messages not yet archived.
    """
    with short_scans(message_stream.sparkSession, FILE_MEGABYTES):
        query = (reduced_rows(message_stream).writeStream.format("csv").options(**_WRITE_OPTIONS)
                 .option("checkpointLocation", checkpoint).trigger(availableNow=True).outputMode("append")
                 .start(path))
        query.awaitTermination()


def _with_empty_text(rows: DataFrame) -> DataFrame:
    """Rows as read, with empty text where the archive has quoted empty fields."""
    texts = [name for name, kind in rows.dtypes if kind == "string"]
    return rows.withColumns({name: F.when(F.col(name) == _EMPTY, "").otherwise(F.col(name)) for name in texts})


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The archive read back with its header and the reduced types."""
    return _with_empty_text(spark.read.options(**CSV_OPTIONS).option("multiLine", "true").schema(REDUCED_SCHEMA)
                            .option("enforceSchema", "false").csv(path))


def csv_stream(spark: SparkSession, folder: str, files_per_trigger: int = 1) -> DataFrame:
    """A stream of headed flight CSV files in the reduced record, ``files_per_trigger`` files per batch."""
    return _with_empty_text(spark.readStream.schema(REDUCED_SCHEMA).options(**CSV_OPTIONS)
                            .option("maxFilesPerTrigger", files_per_trigger).csv(folder))
