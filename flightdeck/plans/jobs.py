"""Scheduled batch jobs: publish the daily reports, and ingest then publish.

The refresh cleans the flights once and computes all four reports in one
aggregation over grouping sets: every flight row is expanded to its four
groups and partially aggregated before the single shuffle, and the small
combined result is written once to shared storage before being split
into the four published tables.
"""

from __future__ import annotations

import os
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.operators import measures
from flightdeck.schema import DIVERSION_WIRE_ALIASES, FLIGHT_FIELDS, REDUCED_FIELDS
from flightdeck.operators.clean import clean_flights
from flightdeck.session import job_dir, path_exists, short_scans, stable_dir
from flightdeck.sources import compaction, lake, messages, serving
from flightdeck.sources.tables import MESSAGE_TABLE, read_flights, read_table

REPORTS = ["daily_stats", "airline_daily_stats", "origin_daily_stats", "dest_daily_stats"]

_GROUP_COLUMNS = ["flight_date", "op_unique_carrier", "origin", "dest"]
# grouping_id of each report's grouping set over _GROUP_COLUMNS (1 bits mark columns left out).
_GROUPING_IDS = {"daily_stats": 0b0111, "airline_daily_stats": 0b0011, "origin_daily_stats": 0b0101,
                 "dest_daily_stats": 0b0110}
_REPORT_KEYS = {"daily_stats": [], "airline_daily_stats": ["op_unique_carrier"],
                "origin_daily_stats": ["origin"], "dest_daily_stats": ["dest"]}

# Read in a task that sorts whole flight records to find those of the same flight.
_LAKE_MEGABYTES = 16


def all_reports(clean: DataFrame) -> DataFrame:
    """The four daily reports in one frame, told apart by the ``_set`` grouping id."""
    narrow = clean.select(*_GROUP_COLUMNS, "arr_delay", "cancellation_code", "carrier_delay", "weather_delay",
                          "nas_delay", "security_delay", "late_aircraft_delay")
    sets = [[F.col("flight_date")], [F.col("flight_date"), F.col("op_unique_carrier")],
            [F.col("flight_date"), F.col("origin")], [F.col("flight_date"), F.col("dest")]]
    return narrow.groupingSets(sets, *_GROUP_COLUMNS).agg(
        *measures.measure_columns(False), *measures.cause_flight_columns(),
        F.grouping_id().alias("_set"))


def split_report(combined: DataFrame, name: str) -> DataFrame:
    """One report's rows and columns from the combined frame."""
    rows = combined.where(F.col("_set") == _GROUPING_IDS[name])
    zero_filled = name in ("origin_daily_stats", "dest_daily_stats")
    cols = []
    for m in measures.MEASURES:
        c = F.col(m)
        cols.append((F.coalesce(c, F.lit(0.0)) if zero_filled and m.endswith("minutes") else c).alias(m))
    if name == "daily_stats":
        cols += [F.col(c) for c in measures.CAUSE_FLIGHT_COUNTS]
    return rows.select("flight_date", *_REPORT_KEYS[name], *cols)


def refresh_reports(flights: DataFrame, target: str, staging: str) -> DataFrame:
    """Clean once, publish the four reports to ``target``, and return rows per published report.

    Nothing is published when no flight survives cleaning, and a report with
    no rows leaves its old table; either way the old tables stay.  Every
    report is attempted; the job fails afterwards if any of them failed.
    """
    spark = flights.sparkSession
    published = {}
    failures = {}
    # One pass over the flights: clean, aggregate all four reports, stage the small result in a
    # folder of this run's own.  Whether anything survived cleaning is read from that result, so
    # the flights are never scanned a second time just to test for emptiness.
    run_staging = os.path.join(staging, uuid.uuid4().hex)
    with short_scans(spark, _LAKE_MEGABYTES):
        all_reports(clean_flights(flights)).write.mode("errorifexists").parquet(run_staging)
    combined = spark.read.parquet(run_staging)
    # Rows per report, from one small aggregation over the staged result.
    sizes = {r["_set"]: r["count"] for r in combined.groupBy("_set").count().collect()}
    staged_rows = {name: sizes.get(_GROUPING_IDS[name], 0) for name in REPORTS}
    to_publish = [name for name in REPORTS if staged_rows["daily_stats"] > 0 and staged_rows[name] > 0]

    def publish(name: str) -> None:
        serving.publish_table(split_report(combined, name), target, name, "overwrite", check_empty=False)

    # The four writes are independent Spark jobs; submit them together.
    with ThreadPoolExecutor(max_workers=len(REPORTS)) as pool:
        outcomes = {name: pool.submit(publish, name) for name in to_publish}
    for name in REPORTS:
        error = outcomes[name].exception() if name in outcomes else None
        if error is not None:
            failures[name] = error
        if name in outcomes and error is None:
            published[name] = staged_rows[name]
        else:
            # Nothing survived cleaning, this report is empty, or its write failed: the old table stays.
            published[name] = _published_rows(spark, target, name)
    if failures:
        raise RuntimeError(f"reports failed to publish: {', '.join(sorted(failures))}") from next(
            iter(failures.values()))
    return spark.createDataFrame([(n, published[n]) for n in REPORTS], "report string, rows_written bigint")


def _published_rows(spark: SparkSession, target: str, name: str) -> int:
    """Rows of a published table, 0 if it was never published."""
    return serving.serving_scan(spark, target, name).count() if serving.is_published(spark, target, name) else 0


def hourly_refresh(message_stream: DataFrame, lake_path: str, checkpoint: str, target: str,
                   staging: str) -> DataFrame:
    """Ingest new messages into the lake, then rebuild and publish the reports from the whole lake."""
    spark = message_stream.sparkSession
    lake.lake_ingest(message_stream, lake_path, checkpoint)
    return refresh_reports(lake.lake_scan(spark, lake_path), target, staging)


# ------------------------------------------------------------ runnable queries

def message_log_folder(spark: SparkSession, data_dir: str) -> str:
    """The message table of ``data_dir`` as an ordered log a stream can read, brought up to date.

    Each call appends the messages that the log does not hold yet, so streams
    that resume from a checkpoint see new messages and nothing twice.  Which
    ones are missing is decided by id, so an interrupted export is completed.
    """
    folder = stable_dir(spark, "message_log", data_dir)
    table = read_table(spark, data_dir, MESSAGE_TABLE)
    if path_exists(spark, folder):
        logged = spark.read.schema(messages.MESSAGE_SCHEMA).parquet(folder).select("msg_id")
        table = table.join(logged, "msg_id", "left_anti").select(*table.columns)
    if not table.select("msg_id").isEmpty():
        messages.write_message_log(table, folder)
    return folder


def refresh_daily_reports_report(spark: SparkSession, data_dir: str) -> DataFrame:
    target = stable_dir(spark, "serving", data_dir)
    return refresh_reports(read_flights(spark, data_dir), target, job_dir(spark, "report_staging"))


def hourly_refresh_report(spark: SparkSession, data_dir: str) -> DataFrame:
    root = stable_dir(spark, "hourly", data_dir)
    stream = messages.message_stream(spark, message_log_folder(spark, data_dir))
    return hourly_refresh(stream, os.path.join(root, "lake"), os.path.join(root, "checkpoint"),
                          os.path.join(root, "serving"), job_dir(spark, "report_staging"))


def replay_messages_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the on-time records as keyed JSON message files and read them back."""
    folder = job_dir(spark, "replay_messages")
    messages.write_messages(messages.encode_messages(read_flights(spark, data_dir)), folder)
    return messages.read_messages(spark, folder)


def csv_archive_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the messages not archived yet to the CSV archive and read the whole archive back."""
    from flightdeck.sources import archive

    root = stable_dir(spark, "csv_archive", data_dir)
    stream = messages.message_stream(spark, message_log_folder(spark, data_dir))
    archive.csv_archive(stream, os.path.join(root, "archive"), os.path.join(root, "checkpoint"))
    return archive.read_archive(spark, os.path.join(root, "archive"))


def lake_ingest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the whole message log into a fresh lake and return the lake's flight rows."""
    root = job_dir(spark, "lake_ingest")
    stream = messages.message_stream(spark, message_log_folder(spark, data_dir))
    lake.lake_ingest(stream, os.path.join(root, "lake"), os.path.join(root, "checkpoint"))
    return spark.read.parquet(os.path.join(root, "lake"))


def compact_lake_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill a fresh lake in two runs, as hourly ingestion does, and merge its files."""
    root = job_dir(spark, "compact_lake")
    log, lake_path, checkpoint = (os.path.join(root, name) for name in ("log", "lake", "checkpoint"))
    table = read_table(spark, data_dir, MESSAGE_TABLE)
    middle = table.select(F.expr("min(msg_id) + (max(msg_id) - min(msg_id)) div 2")).first()[0]
    for part in (table.where(F.col("msg_id") <= middle), table.where(F.col("msg_id") > middle)):
        messages.write_message_log(part, log)
        lake.lake_ingest(messages.message_stream(spark, log), lake_path, checkpoint)
    return compaction.compact_lake(spark, lake_path)


def decode_flight_messages_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message of the log decoded into flight columns, malformed ones as all-NULL rows."""
    return messages.decode_messages(read_table(spark, data_dir, MESSAGE_TABLE))


# ---------------------------------------------------------------- DuckDB SQL

def _decoded_field_sql(name: str, kind: str) -> str:
    if name == "div_airport_landings":
        text = " , ".join(f"json_extract_string(j, '$.{alias}')" for alias in DIVERSION_WIRE_ALIASES)
        text = f"coalesce({text})"
    else:
        text = f"json_extract_string(j, '$.{name.upper()}')"
    if kind == "string":
        return f"{text} AS {name}"
    number = f"CAST({text} AS DOUBLE)"
    return f"{number} AS {name}" if kind == "double" else f"CAST(trunc({number}) AS INTEGER) AS {name}"


# Every message decoded: NaN tokens become null; malformed or non-UTF-8 messages read as all NULL.
DECODE_FLIGHT_MESSAGES_SQL = f"""
WITH raw AS (
  SELECT msg_id, topic, publish_ts,
         regexp_replace(try(decode(msg_value)), ':\\s*NaN\\s*([,}}])', ':null\\1', 'g') AS text
  FROM flight_messages),
valid AS (SELECT msg_id, topic, publish_ts, CASE WHEN json_valid(text) THEN text END AS j FROM raw)
SELECT msg_id, topic, publish_ts,
  {", ".join(_decoded_field_sql(n, k) for n, k in FLIGHT_FIELDS)}
FROM valid
"""

# The archive read back: every message decoded into the 56-field record in its types.
CSV_ARCHIVE_SQL = f"""
WITH d AS ({DECODE_FLIGHT_MESSAGES_SQL})
SELECT {", ".join(f"CAST({n} AS {'DOUBLE' if k == 'double' else 'INTEGER' if k == 'int' else 'VARCHAR'}) AS {n}"
                  for n, k in REDUCED_FIELDS)}
FROM d
"""


def _rows_per_report_sql(flights_sql: str | None) -> str:
    from flightdeck.plans import reports

    prefix = f"WITH flight_legs AS ({flights_sql}) " if flights_sql else ""
    parts = [f"SELECT '{name}' AS report, (SELECT count(*) FROM ({sql})) AS rows_written"
             for name, sql in (("daily_stats", reports.DAILY_STATS_SQL),
                               ("airline_daily_stats", reports.AIRLINE_DAILY_STATS_SQL),
                               ("origin_daily_stats", reports.ORIGIN_DAILY_STATS_SQL),
                               ("dest_daily_stats", reports.DEST_DAILY_STATS_SQL))]
    return prefix + " UNION ALL ".join(parts)


# Rows of each published report when the flight table is refreshed.
REFRESH_DAILY_REPORTS_SQL = _rows_per_report_sql(None)

# Rows of each published report when the lake, fed by every message, is refreshed.
HOURLY_REFRESH_SQL = _rows_per_report_sql(f"SELECT * EXCLUDE (msg_id, topic, publish_ts) FROM ({DECODE_FLIGHT_MESSAGES_SQL})")


def _lake_ingest_sql() -> str:
    from flightdeck.plans.reports import STRICT_DATE_SQL

    data = [n for n, _ in FLIGHT_FIELDS if n not in ("year", "month")]
    return f"""
WITH d AS ({DECODE_FLIGHT_MESSAGES_SQL}),
p AS (SELECT *, {STRICT_DATE_SQL} AS lake_date FROM d)
SELECT {", ".join(data)}, CAST(year(lake_date) AS INTEGER) AS year, CAST(month(lake_date) AS INTEGER) AS month,
       CAST(day(lake_date) AS INTEGER) AS day
FROM p
"""


# The lake after ingesting every message: record columns, then the year, month and day partitions.
LAKE_INGEST_SQL = _lake_ingest_sql()
