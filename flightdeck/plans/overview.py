"""Overview page of the dashboard: headline cards, ratios, monthly trends and cancellations.

All of these roll up rows of the daily report, which holds one row per
date; the roll-ups are single global aggregations with map-side partial
sums, so their cost does not depend on how flights are spread.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.functions.dates import month_label, month_start
from flightdeck.functions.numeric import half_up, safe_ratio
from flightdeck.operators.filters import filter_dates
from flightdeck.plans import reports
from flightdeck.plans.airlines import DEFAULT_END, DEFAULT_START
from flightdeck.plans.reports import DAILY_STATS_SQL

# Cancellation reasons: display name and the report measure that counts them, in chart order.
CANCELLATION_REASONS = [
    ("Weather", "weather"),
    ("Airline/Carrier", "carrier"),
    ("National Air System", "nas"),
    ("Security", "security"),
]


def _sum0(c: str, kind: str = "long"):
    return F.coalesce(F.sum(c), F.lit(0)).cast(kind)


def main_kpis(daily: DataFrame, start=None, end=None) -> DataFrame:
    """Total, on-time, delayed and cancelled flights over a range; zeros when empty."""
    rows = filter_dates(daily, start, end)
    return rows.agg(*[_sum0(c).alias(c) for c in
                      ("total_flights", "on_time_flights", "delayed_flights", "cancelled_flights")])


def total_delay_minutes(daily: DataFrame, start=None, end=None) -> DataFrame:
    """All-cause delay minutes over a range; 0 when empty."""
    return filter_dates(daily, start, end).agg(
        _sum0("all_delay_total_minutes", "double").alias("total_delay_minutes"))


def summary_ratios(daily: DataFrame, start=None, end=None) -> DataFrame:
    """Percentages of flights by outcome and average delays, rounded as the page shows them."""
    rows = filter_dates(daily, start, end)
    sums = rows.agg(
        _sum0("total_flights").alias("t"), _sum0("on_time_flights").alias("o"),
        _sum0("delayed_flights").alias("d"), _sum0("cancelled_flights").alias("c"),
        _sum0("all_delay_total_minutes", "double").alias("m"),
    )
    t, o, d, c, m = (F.col(x) for x in "todcm")
    return sums.select(
        half_up(safe_ratio(o, t, 100.0), 2).alias("on_time_pct"),
        half_up(safe_ratio(d, t, 100.0), 2).alias("delayed_pct"),
        half_up(safe_ratio(c, t, 100.0), 2).alias("cancelled_pct"),
        half_up(safe_ratio(m, d), 1).alias("avg_delay_per_delayed"),
        half_up(safe_ratio(m, t), 2).alias("avg_delay_per_flight"),
    )


def _by_month(daily: DataFrame, aggs) -> DataFrame:
    keyed = daily.withColumn("month_start", month_start(F.col("flight_date")))
    out = keyed.groupBy("month_start").agg(*aggs)
    return out.select("month_start", month_label(F.col("month_start")).alias("month_label"),
                      *[c for c in out.columns if c != "month_start"]).orderBy(
        F.col("month_start").asc_nulls_last())


def monthly_trends(daily: DataFrame) -> DataFrame:
    """On-time, delayed and cancelled flights per month, ascending, NULL month last."""
    return _by_month(daily, [_sum0(c).alias(c) for c in ("on_time_flights", "delayed_flights",
                                                            "cancelled_flights")])


def monthly_delay_causes(daily: DataFrame) -> DataFrame:
    """Minutes per delay cause per month, ascending, NULL month last."""
    causes = ["carrier", "weather", "nas", "security", "late_aircraft"]
    return _by_month(daily, [_sum0(f"{c}_delay_total_minutes", "double").alias(c) for c in causes])


def cancellation_totals(daily: DataFrame) -> DataFrame:
    """All-time cancellations per reason; zeros when there are no rows."""
    return daily.agg(
        _sum0("carrier_cancel_total").alias("carrier"),
        _sum0("weather_cancel_total").alias("weather"),
        _sum0("national_air_system_cancel_total").alias("nas"),
        _sum0("security_cancel_total").alias("security"),
    )


def cancellation_shares(totals: DataFrame) -> DataFrame:
    """The four reasons as named rows with their share of all cancellations; zero rows kept."""
    with_all = totals.withColumn("all", sum((F.col(c) for _, c in CANCELLATION_REASONS), F.lit(0)))
    stack = ", ".join(f"'{name}', {col}" for name, col in CANCELLATION_REASONS)
    rows = with_all.selectExpr(f"stack({len(CANCELLATION_REASONS)}, {stack}) AS (reason, cancellations)", "all")
    return rows.select(
        "reason", F.col("cancellations").cast("long").alias("cancellations"),
        half_up(safe_ratio(F.col("cancellations"), F.col("all"), 100.0), 2).alias("pct"),
    )


# ------------------------------------------------------------ runnable queries

def main_kpis_report(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    return main_kpis(reports.daily_stats_report(spark, data_dir), start, end)


def total_delay_minutes_report(spark: SparkSession, data_dir: str, start=DEFAULT_START,
                               end=DEFAULT_END) -> DataFrame:
    return total_delay_minutes(reports.daily_stats_report(spark, data_dir), start, end)


def summary_ratios_report(spark: SparkSession, data_dir: str, start=DEFAULT_START,
                          end=DEFAULT_END) -> DataFrame:
    return summary_ratios(reports.daily_stats_report(spark, data_dir), start, end)


def monthly_trends_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_trends(reports.daily_stats_report(spark, data_dir))


def monthly_delay_causes_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_delay_causes(reports.daily_stats_report(spark, data_dir))


def cancellation_totals_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return cancellation_totals(reports.daily_stats_report(spark, data_dir))


def cancellation_shares_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return cancellation_shares(cancellation_totals_report(spark, data_dir))


# ---------------------------------------------------------------- DuckDB SQL

_RANGE = f"flight_date >= DATE '{DEFAULT_START}' AND flight_date <= DATE '{DEFAULT_END}'"

MAIN_KPIS_SQL = f"""
WITH daily AS ({DAILY_STATS_SQL})
SELECT CAST(coalesce(sum(total_flights), 0) AS BIGINT) AS total_flights,
       CAST(coalesce(sum(on_time_flights), 0) AS BIGINT) AS on_time_flights,
       CAST(coalesce(sum(delayed_flights), 0) AS BIGINT) AS delayed_flights,
       CAST(coalesce(sum(cancelled_flights), 0) AS BIGINT) AS cancelled_flights
FROM daily WHERE {_RANGE}
"""

TOTAL_DELAY_MINUTES_SQL = f"""
WITH daily AS ({DAILY_STATS_SQL})
SELECT CAST(coalesce(sum(all_delay_total_minutes), 0) AS DOUBLE) AS total_delay_minutes
FROM daily WHERE {_RANGE}
"""

SUMMARY_RATIOS_SQL = f"""
WITH daily AS ({DAILY_STATS_SQL}),
s AS (SELECT coalesce(sum(total_flights), 0) AS t, coalesce(sum(on_time_flights), 0) AS o,
             coalesce(sum(delayed_flights), 0) AS d, coalesce(sum(cancelled_flights), 0) AS c,
             coalesce(sum(all_delay_total_minutes), 0) AS m
      FROM daily WHERE {_RANGE})
SELECT CASE WHEN t = 0 THEN 0 ELSE floor(CAST(100 AS DOUBLE) * o / t * 100 + 0.5) / 100 END AS on_time_pct,
       CASE WHEN t = 0 THEN 0 ELSE floor(CAST(100 AS DOUBLE) * d / t * 100 + 0.5) / 100 END AS delayed_pct,
       CASE WHEN t = 0 THEN 0 ELSE floor(CAST(100 AS DOUBLE) * c / t * 100 + 0.5) / 100 END AS cancelled_pct,
       CASE WHEN d = 0 THEN 0 ELSE floor(m / d * 10 + 0.5) / 10 END AS avg_delay_per_delayed,
       CASE WHEN t = 0 THEN 0 ELSE floor(m / t * 100 + 0.5) / 100 END AS avg_delay_per_flight
FROM s
"""

MONTHLY_TRENDS_SQL = f"""
WITH daily AS ({DAILY_STATS_SQL})
SELECT CAST(date_trunc('month', flight_date) AS DATE) AS month_start,
       strftime(date_trunc('month', flight_date), '%m/%Y') AS month_label,
       CAST(sum(on_time_flights) AS BIGINT) AS on_time_flights,
       CAST(sum(delayed_flights) AS BIGINT) AS delayed_flights,
       CAST(sum(cancelled_flights) AS BIGINT) AS cancelled_flights
FROM daily GROUP BY 1, 2 ORDER BY 1 ASC NULLS LAST
"""

MONTHLY_DELAY_CAUSES_SQL = f"""
WITH daily AS ({DAILY_STATS_SQL})
SELECT CAST(date_trunc('month', flight_date) AS DATE) AS month_start,
       strftime(date_trunc('month', flight_date), '%m/%Y') AS month_label,
       coalesce(sum(carrier_delay_total_minutes), 0) AS carrier,
       coalesce(sum(weather_delay_total_minutes), 0) AS weather,
       coalesce(sum(nas_delay_total_minutes), 0) AS nas,
       coalesce(sum(security_delay_total_minutes), 0) AS security,
       coalesce(sum(late_aircraft_delay_total_minutes), 0) AS late_aircraft
FROM daily GROUP BY 1, 2 ORDER BY 1 ASC NULLS LAST
"""

CANCELLATION_TOTALS_SQL = f"""
WITH daily AS ({DAILY_STATS_SQL})
SELECT CAST(coalesce(sum(carrier_cancel_total), 0) AS BIGINT) AS carrier,
       CAST(coalesce(sum(weather_cancel_total), 0) AS BIGINT) AS weather,
       CAST(coalesce(sum(national_air_system_cancel_total), 0) AS BIGINT) AS nas,
       CAST(coalesce(sum(security_cancel_total), 0) AS BIGINT) AS security
FROM daily
"""

CANCELLATION_SHARES_SQL = f"""
WITH t AS ({CANCELLATION_TOTALS_SQL}),
r AS (SELECT 'Weather' AS reason, weather AS cancellations, carrier + weather + nas + security AS total FROM t
      UNION ALL SELECT 'Airline/Carrier', carrier, carrier + weather + nas + security FROM t
      UNION ALL SELECT 'National Air System', nas, carrier + weather + nas + security FROM t
      UNION ALL SELECT 'Security', security, carrier + weather + nas + security FROM t)
SELECT reason, cancellations,
       CASE WHEN total = 0 THEN 0 ELSE floor(CAST(100 AS DOUBLE) * cancellations / total * 100 + 0.5) / 100 END AS pct
FROM r
"""
