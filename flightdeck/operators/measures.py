"""The additive punctuality measures behind the daily reports.

Every report row carries the same 14 measures, so any roll-up of report
rows (over dates, carriers or airports) is a plain sum and ratios are
taken last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightdeck.functions.numeric import half_up
from flightdeck.schema import CAUSE_COLUMNS

# Cancellation codes and the measure that counts each.
CANCEL_CODES = [
    ("A", "carrier_cancel_total"),
    ("B", "weather_cancel_total"),
    ("C", "national_air_system_cancel_total"),
    ("D", "security_cancel_total"),
]

# Delay cause column and the measure that sums its minutes.
CAUSE_TOTALS = [
    ("carrier_delay", "carrier_delay_total_minutes"),
    ("weather_delay", "weather_delay_total_minutes"),
    ("nas_delay", "nas_delay_total_minutes"),
    ("security_delay", "security_delay_total_minutes"),
    ("late_aircraft_delay", "late_aircraft_delay_total_minutes"),
]

COUNT_MEASURES = [
    "total_flights", "delayed_flights", "cancelled_flights", "on_time_flights",
    *[name for _, name in CANCEL_CODES],
]
MINUTE_MEASURES = [name for _, name in CAUSE_TOTALS] + ["all_delay_total_minutes"]
MEASURES = COUNT_MEASURES + MINUTE_MEASURES

CAUSE_FLIGHT_COUNTS = [f"{cause}_flights" for cause in CAUSE_COLUMNS]


def _count_if(cond: Column) -> Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("long")


def _count_if_sql(cond: str) -> str:
    return f"CAST(sum(CASE WHEN {cond} THEN 1 ELSE 0 END) AS BIGINT)"


def measure_columns(causes_zero_filled: bool) -> list[Column]:
    """Aggregate expressions for the 14 measures over flight rows.

    Delayed means arrival delay > 0; cancelled means a cancellation code is
    present, whatever the flag says; on time is the remainder and may be
    negative.  A cause total is NULL when all its values are NULL, unless
    ``causes_zero_filled``.
    """
    delayed = _count_if_sql("arr_delay > 0")
    cancelled = _count_if_sql("cancellation_code IS NOT NULL")
    exprs = [
        "count(1) AS total_flights",
        f"{delayed} AS delayed_flights",
        f"{cancelled} AS cancelled_flights",
        f"count(1) - {delayed} - {cancelled} AS on_time_flights",
    ]
    exprs += [f"{_count_if_sql(f'cancellation_code = {code!r}')} AS {name}" for code, name in CANCEL_CODES]
    for cause, name in CAUSE_TOTALS:
        total = f"sum({cause})"
        exprs.append(f"{f'coalesce({total}, 0D)' if causes_zero_filled else total} AS {name}")
    all_causes = " + ".join(f"coalesce({c}, 0D)" for c, _ in CAUSE_TOTALS)
    exprs.append(f"coalesce(sum({all_causes}), 0D) AS all_delay_total_minutes")
    return [F.expr(e) for e in exprs]


def cause_flight_columns() -> list[Column]:
    """Counts of flights with positive minutes for each cause."""
    return [F.expr(f"{_count_if_sql(f'{c} > 0')} AS {c}_flights") for c in CAUSE_COLUMNS]


def daily_stats(flights: DataFrame) -> DataFrame:
    """Per flight date: the 14 measures and the five cause flight counts."""
    return flights.groupBy("flight_date").agg(*measure_columns(False), *cause_flight_columns())


def airline_daily_stats(flights: DataFrame) -> DataFrame:
    """The 14 measures per flight date and operating carrier."""
    return flights.groupBy("flight_date", "op_unique_carrier").agg(*measure_columns(False))


def origin_daily_stats(flights: DataFrame) -> DataFrame:
    """The 14 measures per flight date and departure airport, cause totals zero-filled."""
    return flights.groupBy("flight_date", "origin").agg(*measure_columns(True))


def dest_daily_stats(flights: DataFrame) -> DataFrame:
    """The 14 measures per flight date and arrival airport, cause totals zero-filled."""
    return flights.groupBy("flight_date", "dest").agg(*measure_columns(True))


def overall_stats(flights: DataFrame) -> DataFrame:
    """Three ``(statistic, value)`` rows: flights, departures 15+ minutes late, mean departure delay."""
    one = flights.agg(
        F.count(F.lit(1)).cast("double").alias("total_flights"),
        _count_if(F.col("dep_delay") >= 15).cast("double").alias("total_delayed_flights"),
        half_up(F.avg(F.col("dep_delay")), 2).alias("avg_delay_minutes"),
    )
    one = one.withColumn("total_delayed_flights", F.coalesce("total_delayed_flights", F.lit(0.0)))
    return one.unpivot(
        [], ["total_flights", "total_delayed_flights", "avg_delay_minutes"], "statistic", "value"
    )
