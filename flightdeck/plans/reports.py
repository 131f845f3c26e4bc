"""Daily punctuality reports over the flight records.

Each ``*_report(spark, data_dir)`` reads the tables in ``data_dir``, cleans
the flights and returns one report.  The ``*_SQL`` constants state the same
reports in DuckDB SQL over tables registered under their own names; they
serve as an independent check of the Spark plans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.operators import measures
from flightdeck.operators.clean import REQUIRED_FIELDS, clean_flights
from flightdeck.schema import FLIGHT_COLUMNS, FLIGHT_KEY, FLIGHT_TYPES
from flightdeck.sources.tables import read_flights


def clean_report_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean flights of ``data_dir``, narrowed to what the reports use."""
    return clean_flights(read_flights(spark, data_dir))


def clean_flights_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean flights every daily report counts."""
    return clean_report_flights(spark, data_dir)


def daily_stats_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.daily_stats(clean_report_flights(spark, data_dir))


def airline_daily_stats_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.airline_daily_stats(clean_report_flights(spark, data_dir))


def origin_daily_stats_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.origin_daily_stats(clean_report_flights(spark, data_dir))


def dest_daily_stats_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.dest_daily_stats(clean_report_flights(spark, data_dir))


def overall_stats_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.overall_stats(clean_report_flights(spark, data_dir))


def carrier_days_by_volume(airline_daily: DataFrame) -> DataFrame:
    """Carrier-days of the carrier report, busiest first, with their position."""
    from pyspark.sql import Window

    order = Window.orderBy(
        F.col("total_flights").desc(), F.col("flight_date").asc_nulls_last(), F.col("op_unique_carrier").asc()
    )
    return airline_daily.select(F.row_number().over(order).cast("long").alias("position"), "*")


def carrier_days_by_volume_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return carrier_days_by_volume(airline_daily_stats_report(spark, data_dir))


# ---------------------------------------------------------------- DuckDB SQL

STRICT_DATE_SQL = (
    "CASE WHEN regexp_full_match(fl_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}:[0-9]{2} (AM|PM)') "
    "THEN CAST(try_strptime(fl_date, '%m/%d/%Y %I:%M:%S %p') AS DATE) END"
)


def _present(name: str) -> str:
    if FLIGHT_TYPES[name] == "double":
        return f"({name} IS NOT NULL AND NOT isnan({name}))"
    return f"{name} IS NOT NULL"


_REST = [c for c in FLIGHT_COLUMNS if c not in FLIGHT_KEY]

# Clean flights: complete rows, one per flight key (first by the other columns, NULLs last).
CLEAN_FLIGHTS_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
      PARTITION BY {", ".join(FLIGHT_KEY)}
      ORDER BY {", ".join(c + " ASC NULLS LAST" for c in _REST)}) AS rn
  FROM (SELECT *, {STRICT_DATE_SQL} AS flight_date FROM flight_legs
        WHERE {" AND ".join(_present(c) for c in REQUIRED_FIELDS)})
) WHERE rn = 1
"""

_MEASURES_SQL = """
  count(*) AS total_flights,
  count(*) FILTER (WHERE arr_delay > 0) AS delayed_flights,
  count(*) FILTER (WHERE cancellation_code IS NOT NULL) AS cancelled_flights,
  count(*) - count(*) FILTER (WHERE arr_delay > 0) - count(*) FILTER (WHERE cancellation_code IS NOT NULL) AS on_time_flights,
  count(*) FILTER (WHERE cancellation_code = 'A') AS carrier_cancel_total,
  count(*) FILTER (WHERE cancellation_code = 'B') AS weather_cancel_total,
  count(*) FILTER (WHERE cancellation_code = 'C') AS national_air_system_cancel_total,
  count(*) FILTER (WHERE cancellation_code = 'D') AS security_cancel_total,
  {fill}(sum(carrier_delay){close} AS carrier_delay_total_minutes,
  {fill}(sum(weather_delay){close} AS weather_delay_total_minutes,
  {fill}(sum(nas_delay){close} AS nas_delay_total_minutes,
  {fill}(sum(security_delay){close} AS security_delay_total_minutes,
  {fill}(sum(late_aircraft_delay){close} AS late_aircraft_delay_total_minutes,
  coalesce(sum(coalesce(carrier_delay, 0) + coalesce(weather_delay, 0) + coalesce(nas_delay, 0)
      + coalesce(security_delay, 0) + coalesce(late_aircraft_delay, 0)), 0) AS all_delay_total_minutes"""

_RAW_MEASURES = _MEASURES_SQL.format(fill="", close=")")
_FILLED_MEASURES = _MEASURES_SQL.format(fill="coalesce", close=", 0)")

CLEAN_FLIGHTS_REPORT_SQL = CLEAN_FLIGHTS_SQL

DAILY_STATS_SQL = f"""
WITH clean_flights AS ({CLEAN_FLIGHTS_SQL})
SELECT flight_date, {_RAW_MEASURES},
  count(*) FILTER (WHERE carrier_delay > 0) AS carrier_delay_flights,
  count(*) FILTER (WHERE weather_delay > 0) AS weather_delay_flights,
  count(*) FILTER (WHERE nas_delay > 0) AS nas_delay_flights,
  count(*) FILTER (WHERE security_delay > 0) AS security_delay_flights,
  count(*) FILTER (WHERE late_aircraft_delay > 0) AS late_aircraft_delay_flights
FROM clean_flights GROUP BY flight_date
"""

AIRLINE_DAILY_STATS_SQL = f"""
WITH clean_flights AS ({CLEAN_FLIGHTS_SQL})
SELECT flight_date, op_unique_carrier, {_RAW_MEASURES}
FROM clean_flights GROUP BY flight_date, op_unique_carrier
"""

ORIGIN_DAILY_STATS_SQL = f"""
WITH clean_flights AS ({CLEAN_FLIGHTS_SQL})
SELECT flight_date, origin, {_FILLED_MEASURES}
FROM clean_flights GROUP BY flight_date, origin
"""

DEST_DAILY_STATS_SQL = f"""
WITH clean_flights AS ({CLEAN_FLIGHTS_SQL})
SELECT flight_date, dest, {_FILLED_MEASURES}
FROM clean_flights GROUP BY flight_date, dest
"""

OVERALL_STATS_SQL = f"""
WITH clean_flights AS ({CLEAN_FLIGHTS_SQL}),
one AS (
  SELECT CAST(count(*) AS DOUBLE) AS total_flights,
         CAST(count(*) FILTER (WHERE dep_delay >= 15) AS DOUBLE) AS total_delayed_flights,
         floor(avg(dep_delay) * 100 + 0.5) / 100 AS avg_delay_minutes
  FROM clean_flights)
SELECT 'total_flights' AS statistic, total_flights AS value FROM one
UNION ALL SELECT 'total_delayed_flights', total_delayed_flights FROM one
UNION ALL SELECT 'avg_delay_minutes', avg_delay_minutes FROM one
"""

CARRIER_DAYS_BY_VOLUME_SQL = f"""
WITH report AS ({AIRLINE_DAILY_STATS_SQL})
SELECT row_number() OVER (ORDER BY total_flights DESC, flight_date ASC NULLS LAST, op_unique_carrier ASC) AS position,
       *
FROM report
"""
