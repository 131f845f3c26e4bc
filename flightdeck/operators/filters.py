"""Row filters of the dashboard: date ranges, code lists and flight status."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def filter_dates(df: DataFrame, start: str | datetime.date | None = None,
                 end: str | datetime.date | None = None, column: str = "flight_date") -> DataFrame:
    """Inclusive date range; either bound may be omitted.  NULL dates fall outside a bounded range."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(column) >= F.lit(start).cast("date"))
    if end is not None:
        cond = cond & (F.col(column) <= F.lit(end).cast("date"))
    return df.where(cond)


def filter_codes(df: DataFrame, column: str, codes: list[str] | None = None) -> DataFrame:
    """Membership in a code list; an empty or missing list keeps every row."""
    if not codes:
        return df
    return df.where(F.col(column).isin(list(codes)))


def filter_status(df: DataFrame, statuses: list[str], column: str = "realtime_status") -> DataFrame:
    return df.where(F.col(column).isin(list(statuses)))
