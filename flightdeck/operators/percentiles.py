"""Departure delay percentiles over any dates, from one small summary per airport and day.

A summary is a quantile sketch.  Sketches merge, and the error of a merged one is
as small as that of a sketch of all its flights, however many days it spans.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightdeck.functions.schedule import calendar_day, present

SKETCH_SIZE = 1000
"""Ranks are off by about 0.3 percent; up to about so many flights are summed up without any error."""
PERCENTILES = {"p50": 0.5, "p90": 0.9, "p95": 0.95}

FLIGHT = ["year", "month", "day_of_month", "op_carrier", "op_carrier_fl_num", "origin", "dest", "crs_dep_time"]


def daily_delay_summaries(flights: DataFrame) -> DataFrame:
    """Per origin and flight_date a sketch of the departure delays.

    Repeated records of a flight count once, with the smallest delay.  Records
    without an origin or a delay are left out.
    """
    known = flights.withColumn("dep_delay", present("dep_delay")).where("origin IS NOT NULL AND dep_delay IS NOT NULL")
    once = known.groupBy(*FLIGHT).agg(F.min("dep_delay").alias("dep_delay"))
    return once.groupBy("origin", calendar_day().alias("flight_date")).agg(
        F.kll_sketch_agg_double("dep_delay", SKETCH_SIZE).alias("delays"))


def delay_percentiles(summaries: DataFrame, start: datetime.date | str, end: datetime.date | str) -> DataFrame:
    """Flights and delay percentiles of each origin from ``start`` to ``end``, both included, from daily summaries."""
    days = summaries.where(F.col("flight_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    merged = days.groupBy("origin").agg(F.kll_merge_agg_double("delays", SKETCH_SIZE).alias("delays"))
    return merged.select(
        "origin", F.kll_sketch_get_n_double("delays").alias("flights"),
        *[F.kll_sketch_get_quantile_double("delays", F.lit(q)).alias(name) for name, q in PERCENTILES.items()])
