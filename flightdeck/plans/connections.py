"""Passengers who change planes: planned connections and how many of them delays break."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.functions.schedule import scheduled_arrival, scheduled_departure
from flightdeck.operators.clean import stored_clean_flights
from flightdeck.plans.reports import CLEAN_FLIGHTS_SQL
from flightdeck.sources.tables import read_flights

SHORTEST_MINUTES, LONGEST_MINUTES = 45, 180
"""Planned time between arrival and departure for a connection to be sold."""
LEAST_MINUTES = 30
"""Actual time below which a connection is missed."""
COLUMNS = ["flight_date", "op_unique_carrier", "origin", "dest", "crs_dep_time", "crs_arr_time", "dep_delay", "arr_delay"]
"""What ``connections`` needs of a clean flight."""


def connections(flights: DataFrame, shortest: int = SHORTEST_MINUTES, longest: int = LONGEST_MINUTES) -> DataFrame:
    """Pairs of flights of one carrier between which passengers are planned to change, back to the start excluded.

    Takes clean flights.  Each pair meets where the second departs: by carrier,
    airport and a stretch of time no longer than the window, so the hub of a
    large carrier never has more than a few hours' flights in one group.
    Returns airport, flight_date of the first flight, and for both sides the
    minutes (since 1970) of the ``planned`` and actual arrival and departure.
    """
    timed = flights.where("flight_date IS NOT NULL").select(
        "flight_date", "op_unique_carrier", "origin", "dest",
        scheduled_departure(F.col("flight_date")).alias("departure"), scheduled_arrival(F.col("flight_date")).alias("arrival"),
        "dep_delay", F.when(~F.isnan("arr_delay"), F.col("arr_delay")).alias("arr_delay"))
    stretches = F.sequence(F.floor((F.col("arrival") + shortest) / longest), F.floor((F.col("arrival") + longest) / longest))
    first = timed.select(
        "flight_date", "op_unique_carrier", F.col("dest").alias("airport"), F.col("origin").alias("start"), "arrival",
        (F.col("arrival") + F.col("arr_delay")).alias("arrived"), F.explode(stretches).alias("stretch"))
    second = timed.select(
        "op_unique_carrier", F.col("origin").alias("airport"), F.col("dest").alias("end"), "departure",
        (F.col("departure") + F.col("dep_delay")).alias("departed"), F.floor(F.col("departure") / longest).alias("stretch"))
    met = first.join(second, ["op_unique_carrier", "airport", "stretch"])
    return met.where((F.col("departure") - F.col("arrival")).between(shortest, longest) & (F.col("start") != F.col("end"))).select(
        "airport", "flight_date", "arrival", "arrived", "departure", "departed")


def missed_connections(flights: DataFrame, least: int = LEAST_MINUTES) -> DataFrame:
    """Planned connections per airport and day, and how many left less than ``least`` minutes to change.

    A connection is missed too if the first flight's arrival delay is unknown.
    """
    held = F.coalesce(F.col("departed") - F.col("arrived") >= least, F.lit(False))
    counted = connections(flights).groupBy("airport", "flight_date").agg(
        F.count("*").alias("connections"), F.count(F.when(~held, 1)).alias("missed"))
    return counted.withColumn("missed_share", F.col("missed") / F.col("connections"))


def missed_connections_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which airports lose connecting passengers to delays, day by day."""
    return missed_connections(stored_clean_flights(read_flights(spark, data_dir), COLUMNS))


# ---------------------------------------------------------------- DuckDB SQL

MISSED_CONNECTIONS_SQL = f"""
WITH timed AS (
  SELECT *, epoch(flight_date) / 60 + crs_dep_time // 100 * 60 + crs_dep_time % 100 AS departure,
         epoch(flight_date) / 60 + crs_arr_time // 100 * 60 + crs_arr_time % 100
           + CASE WHEN crs_arr_time < crs_dep_time THEN 1440 ELSE 0 END AS arrival
  FROM ({CLEAN_FLIGHTS_SQL}) WHERE flight_date IS NOT NULL),
pairs AS (
  SELECT a.dest AS airport, a.flight_date,
         a.arr_delay IS NOT NULL AND NOT isnan(a.arr_delay)
           AND b.departure + b.dep_delay - a.arrival - a.arr_delay >= 30 AS held
  FROM timed a JOIN timed b ON a.op_unique_carrier = b.op_unique_carrier AND a.dest = b.origin
    AND b.departure - a.arrival BETWEEN 45 AND 180 AND b.dest <> a.origin)
SELECT airport, flight_date, count(*) AS connections, count(*) FILTER (WHERE NOT held) AS missed,
       count(*) FILTER (WHERE NOT held) / count(*) AS missed_share
FROM pairs GROUP BY airport, flight_date
"""
