"""Date handling for the flight date text and report months."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The export writes flight dates as month/day/year text with a 12-hour time.
FLIGHT_DATE_PATTERN = "M/d/yyyy h:mm:ss a"


def parse_flight_date(text: Column) -> Column:
    """Date of an export date text; NULL when the text does not match the pattern exactly."""
    return F.to_date(F.try_to_timestamp(text, F.lit(FLIGHT_DATE_PATTERN)))


def event_time(text: Column) -> Column:
    """Timestamp of a date text after collapsing runs of white space and trimming."""
    tidy = F.trim(F.regexp_replace(text, r"\s+", " "))
    return F.try_to_timestamp(tidy, F.lit(FLIGHT_DATE_PATTERN))


def month_start(day: Column) -> Column:
    """First day of the month of a date."""
    return F.trunc(day, "month")


def month_label(day: Column) -> Column:
    """``MM/yyyy`` label of a date's month."""
    return F.date_format(day, "MM/yyyy")


def with_date_parts(df, text: str = "fl_date"):
    """Add ``year``, ``month`` and ``day`` of the parsed flight date (NULL when it does not parse).

    The derived ``year`` and ``month`` replace columns of the same name.
    """
    day = parse_flight_date(F.col(text))
    return df.withColumns({"year": F.year(day), "month": F.month(day), "day": F.dayofmonth(day)})
