"""Identifiers of a flight leg used by the training, store and board jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _text(c: str) -> Column:
    return F.col(c).cast("string")


def flight_id() -> Column:
    """Date text before its first blank, carrier, origin, destination and number, joined by ``_``.

    NULL when any part is NULL.
    """
    return F.concat(
        F.substring_index(F.col("fl_date"), " ", 1), F.lit("_"),
        F.col("op_unique_carrier"), F.lit("_"),
        F.col("origin"), F.lit("_"),
        F.col("dest"), F.lit("_"),
        _text("op_carrier_fl_num"),
    )


def leg_key() -> Column:
    """Year, month, day, date text, flight number and tail, joined by ``_``; NULL parts skipped."""
    return F.concat_ws(
        "_", _text("year"), _text("month"), _text("day_of_month"), F.col("fl_date"),
        _text("op_carrier_fl_num"), F.col("tail_num"),
    )


def aircraft_day_key() -> Column:
    """Date text and tail number joined by ``_``; NULL parts skipped."""
    return F.concat_ws("_", F.col("fl_date"), F.col("tail_num"))


def flight_code() -> Column:
    """Carrier, a blank and the flight number; NULL when either is NULL."""
    return F.concat(F.col("op_carrier"), F.lit(" "), _text("op_carrier_fl_num"))
