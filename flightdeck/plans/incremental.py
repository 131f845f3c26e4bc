"""Keeping the daily reports current by rebuilding only the dates that new messages touch.

All records of a flight carry the same date, so a date's rows in all four reports
follow from its partition of the lake.  Rebuilt dates are appended to one
published table with the time of their rebuild; readers take the newest version of
each date.  A date appears whole or not at all, since the table's list of folders
is replaced in one step.
"""

from __future__ import annotations

import os
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.functions.dates import parse_flight_date
from flightdeck.operators.clean import clean_flights
from flightdeck.plans.jobs import all_reports, split_report
from flightdeck.session import job_dir
from flightdeck.sources import lake, messages, serving
from flightdeck.sources.tables import MESSAGE_TABLE, read_table
from flightdeck.streaming import sinks

TABLE = "dated_reports"


def touched_dates(batch: DataFrame) -> list:
    """Flight dates of some messages, None among them if a date can't be read; malformed messages have none."""
    parsed = batch.select(messages.parsed_message(F.col("msg_value")).alias("fields"))
    day = parse_flight_date(messages.text_value(F.col("fields")["FL_DATE"]))
    days = parsed.select(F.col("fields").isNotNull().alias("readable"), day.alias("day")).distinct()
    return [row.day for row in days.collect() if row.readable]


def rebuild_dates(spark: SparkSession, lake_path: str, target: str, dates: list) -> None:
    """Compute the reports of ``dates`` from their partitions of the lake and publish them together."""
    known = [date for date in dates if date is not None]
    day = F.make_date("year", "month", "day")
    wanted = day.isin(known) | day.isNull() if None in dates else day.isin(known)
    rows = lake.lake_scan(spark, lake_path, where=wanted)
    # A row without a report marks each date, so that one without flights left is known to be rebuilt.
    marks = spark.createDataFrame([(date,) for date in dates], "flight_date date")
    built = all_reports(clean_flights(rows)).unionByName(marks, allowMissingColumns=True).withColumn("built_at", F.lit(time.time_ns()))
    serving.publish_table(built, target, TABLE, "append", check_empty=False)


def refresh_new_dates(message_stream: DataFrame, lake_path: str, target: str, checkpoint_root: str) -> None:
    """Ingest new messages into the lake, then rebuild the dates they touch.

    A batch whose rebuild did not finish is taken up again by the next run.
    Without new messages nothing is read or written.
    """
    lake.lake_ingest(message_stream, lake_path, os.path.join(checkpoint_root, "ingest"))

    def rebuild(batch: DataFrame, batch_id: int) -> None:
        if dates := touched_dates(batch):
            rebuild_dates(batch.sparkSession, lake_path, target, dates)

    sinks.run_foreach_batch(message_stream, os.path.join(checkpoint_root, "refresh"), rebuild, "append").awaitTermination()


def current_reports(spark: SparkSession, target: str) -> DataFrame:
    """All reports in one frame, as ``split_report`` takes them, with the time ``built_at`` of each date."""
    table = serving.serving_scan(spark, target, TABLE)
    newest = table.groupBy("flight_date").agg(F.max("built_at").alias("built_at"))
    current = table.alias("t").join(newest.alias("n"), F.expr("t.flight_date <=> n.flight_date AND t.built_at = n.built_at"))
    return current.where("_set IS NOT NULL").select("t.*")


def incremental_refresh_report(spark: SparkSession, data_dir: str, second_run_from: str = "2025-06-01") -> DataFrame:
    """The daily report after two runs, and which dates the second one had to rebuild."""
    root = job_dir(spark, "incremental_refresh")
    log, lake_path, target = (os.path.join(root, name) for name in ("log", "lake", "serving"))
    table, second = read_table(spark, data_dir, MESSAGE_TABLE), F.lit(f"{second_run_from} 00:00:00 UTC").cast("timestamp")
    for part in (table.where(F.col("publish_ts") < second), table.where(F.col("publish_ts") >= second)):
        started = time.time_ns()
        messages.write_message_log(part, log)
        refresh_new_dates(messages.message_stream(spark, log), lake_path, target, os.path.join(root, "checkpoints"))
    current = current_reports(spark, target)
    dates = current.select("flight_date", (F.col("built_at") >= started).alias("rebuilt")).distinct().alias("d")
    report = split_report(current, "daily_stats").alias("r").join(dates, F.expr("r.flight_date <=> d.flight_date"))
    return report.select("r.flight_date", "total_flights", "delayed_flights", "cancelled_flights", "on_time_flights", "rebuilt")
