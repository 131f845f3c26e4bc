"""Watching the message stream itself: messages no flight can be made of, and congested airports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flightdeck.functions.dates import parse_flight_date
from flightdeck.functions.keys import flight_code
from flightdeck.sources.messages import flight_columns, message_fields
from flightdeck.streaming import sinks
from flightdeck.streaming.live import live_flights

IDENTIFYING_FIELDS = ["op_unique_carrier", "op_carrier_fl_num", "origin", "dest", "crs_dep_time"]
USUAL_PERCENT = 95
MESSAGES_PER_PARTITION = 50_000
"""Decoded messages are kept while both tables are written, and take a few kilobytes each."""


def judged_messages(messages: DataFrame) -> DataFrame:
    """Messages with their flight columns and a ``reason`` why no flight can be told from them, if there is one.

    The first that applies: ``malformed`` (no JSON object), ``bad_date`` (no
    readable flight date), ``incomplete`` (a field missing that identifies a
    flight).  Delays and actual times may be missing, as cancelled flights have none.
    """
    parsed = messages.select("msg_id", "topic", "msg_value", message_fields(F.col("msg_value")).alias("_fields"))
    flights = parsed.select("*", *flight_columns(F.col("_fields")))
    missing = F.lit(False)
    for name in IDENTIFYING_FIELDS:
        missing = missing | F.col(name).isNull()
    reason = (F.when(F.col("_fields").isNull(), "malformed")
              .when(parse_flight_date(F.col("fl_date")).isNull(), "bad_date")
              .when(missing, "incomplete"))
    return flights.withColumn("reason", reason).drop("_fields")


def split_messages(messages: DataFrame, quarantine: str, accepted: str, checkpoint: str) -> None:
    """Drain the message stream into two tables: ``quarantine`` with the original bytes, ``accepted`` decoded.

    Both tables get a folder for each micro-batch, which a repeated batch
    replaces, so every message ends in exactly one of them and only once.
    """
    quarantined, flights = sinks.batch_folder_writer(quarantine), sinks.batch_folder_writer(accepted)

    def write(arrived: DataFrame, batch_id: int) -> None:
        wanted = -(-arrived.select("msg_id").count() // MESSAGES_PER_PARTITION)
        # Small batches stay as they were read.
        batch = judged_messages(arrived.repartition(wanted) if wanted > arrived.rdd.getNumPartitions() else arrived).persist()
        try:
            quarantined(batch.where("reason IS NOT NULL").select("msg_id", "topic", "reason", "msg_value"), batch_id)
            flights(batch.where("reason IS NULL").drop("reason", "msg_value"), batch_id)
        finally:
            batch.unpersist()

    sinks.run_foreach_batch(messages, checkpoint, write, mode="append").awaitTermination()


def usual_taxi_out(flights: DataFrame, percent: int = USUAL_PERCENT) -> DataFrame:
    """Per origin the smallest taxi-out time that ``percent`` of its flights do not exceed.

    Flights are counted per minute value first, so an airport is a short list
    however many flights it has.  Unknown taxi-out times are left out.
    """
    counts = flights.where("taxi_out IS NOT NULL AND NOT isnan(taxi_out)").groupBy("origin", "taxi_out").count()
    reached = F.sum("count").over(Window.partitionBy("origin").orderBy("taxi_out"))
    total = F.sum("count").over(Window.partitionBy("origin"))
    enough = counts.withColumn("enough", 100 * reached >= percent * total).where("enough")
    return enough.groupBy("origin").agg(F.min("taxi_out").alias("usual_taxi_out"))


def taxi_out_alerts(messages: DataFrame, usual: DataFrame) -> DataFrame:
    """Live messages of flights that taxied longer than is usual at their origin (``usual_taxi_out``)."""
    flights = live_flights(messages).select("msg_id", flight_code().alias("flight_code"), "fl_date", "origin", "tail_num", "taxi_out")
    return flights.join(usual, "origin").where("taxi_out > usual_taxi_out").select(
        "msg_id", "flight_code", "fl_date", "origin", "tail_num", "taxi_out", "usual_taxi_out")


def watch_taxi_out(messages: DataFrame, usual: DataFrame, target: str, checkpoint: str) -> StructType:
    """Append the alerts of the messages that arrived since the last run to ``target``; returns its schema.

    ``usual`` should be a stored table, since every micro-batch reads it.
    """
    alerts = taxi_out_alerts(messages, usual)
    sinks.run_foreach_batch(alerts, checkpoint, sinks.batch_folder_writer(target), mode="append").awaitTermination()
    return alerts.schema


def read_split(spark: SparkSession, folder: str, messages: DataFrame, quarantined: bool) -> DataFrame:
    """One of the tables ``split_messages`` wrote, empty if no message went there."""
    judged = judged_messages(messages)
    columns = judged.select("msg_id", "topic", "reason", "msg_value") if quarantined else judged.drop("reason", "msg_value")
    return sinks.read_appended(spark, folder, columns.schema)
