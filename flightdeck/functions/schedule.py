"""Scheduled departure and arrival as minutes since 1970, for comparing flights in time."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clock_minutes(hhmm: Column) -> Column:
    """Minutes of an HHMM clock value; 2400 is the end of the day."""
    return F.floor(hhmm / 100).cast("long") * 60 + hhmm % 100


def scheduled_departure(day: Column) -> Column:
    """Minute of the scheduled departure on ``day``."""
    return F.unix_date(day).cast("long") * 1440 + clock_minutes(F.col("crs_dep_time"))


def scheduled_arrival(day: Column) -> Column:
    """Minute of the scheduled arrival; a clock before that of the departure is on the next day."""
    overnight = F.when(F.col("crs_arr_time") < F.col("crs_dep_time"), 1440).otherwise(0)
    return F.unix_date(day).cast("long") * 1440 + clock_minutes(F.col("crs_arr_time")) + overnight


def calendar_day() -> Column:
    """The flight's date from its year, month and day fields; NULL if there is no such day."""
    return F.to_date(F.try_make_timestamp(F.col("year"), F.col("month"), F.col("day_of_month"), F.lit(0), F.lit(0), F.lit(0)))


def present(name: str) -> Column:
    """A floating column with NaN taken as NULL."""
    return F.when(~F.isnan(name), F.col(name))
