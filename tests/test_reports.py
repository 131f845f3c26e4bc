from flightdeck.plans import reports
from tests.helpers import assert_same_rows


def test_daily_stats_matches_sql(spark, small_dir, duck_small):
    assert_same_rows(reports.daily_stats_report(spark, small_dir), duck_small, reports.DAILY_STATS_SQL)


def test_airline_daily_stats_matches_sql(spark, small_dir, duck_small):
    assert_same_rows(reports.airline_daily_stats_report(spark, small_dir), duck_small,
                     reports.AIRLINE_DAILY_STATS_SQL)


def test_origin_daily_stats_matches_sql(spark, small_dir, duck_small):
    assert_same_rows(reports.origin_daily_stats_report(spark, small_dir), duck_small,
                     reports.ORIGIN_DAILY_STATS_SQL)


def test_dest_daily_stats_matches_sql(spark, small_dir, duck_small):
    assert_same_rows(reports.dest_daily_stats_report(spark, small_dir), duck_small,
                     reports.DEST_DAILY_STATS_SQL)


def test_overall_stats_matches_sql(spark, small_dir, duck_small):
    assert_same_rows(reports.overall_stats_report(spark, small_dir), duck_small, reports.OVERALL_STATS_SQL)


def test_carrier_days_by_volume_matches_sql(spark, small_dir, duck_small):
    assert_same_rows(reports.carrier_days_by_volume_report(spark, small_dir), duck_small,
                     reports.CARRIER_DAYS_BY_VOLUME_SQL, ordered=False)


def test_reports_on_odd_rows(spark, odd_dir, duck_odd):
    assert_same_rows(reports.daily_stats_report(spark, odd_dir), duck_odd, reports.DAILY_STATS_SQL)
    assert_same_rows(reports.origin_daily_stats_report(spark, odd_dir), duck_odd,
                     reports.ORIGIN_DAILY_STATS_SQL)


def test_carrier_report_sums_to_daily(spark, small_dir):
    from pyspark.sql import functions as F

    daily = reports.daily_stats_report(spark, small_dir)
    by_carrier = reports.airline_daily_stats_report(spark, small_dir).groupBy("flight_date").agg(
        F.sum("total_flights").alias("t"), F.sum("delayed_flights").alias("d"),
        F.sum(F.coalesce("carrier_delay_total_minutes", F.lit(0.0))).alias("c"))
    joined = daily.join(by_carrier, daily.flight_date.eqNullSafe(by_carrier.flight_date))
    bad = joined.where((F.col("t") != F.col("total_flights")) | (F.col("d") != F.col("delayed_flights"))
                       | (F.abs(F.col("c") - F.coalesce("carrier_delay_total_minutes", F.lit(0.0))) > 1e-6))
    assert bad.count() == 0


def test_reports_do_not_depend_on_partitioning(spark, small_dir):
    from flightdeck.operators import measures
    from flightdeck.operators.clean import clean_flights
    from flightdeck.sources.tables import read_flights

    flights = read_flights(spark, small_dir)
    baseline = measures.origin_daily_stats(clean_flights(flights)).collect()
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        reshuffled = measures.origin_daily_stats(clean_flights(flights.repartition(5))).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    keys = {(str(r.flight_date), r.origin) for r in baseline}
    assert sorted(map(tuple, baseline), key=str) == sorted(map(tuple, reshuffled), key=str)
    assert len(keys) == len(baseline)


def test_cleaning_is_idempotent(spark, odd_dir):
    from flightdeck.operators.clean import clean_flights
    from flightdeck.sources.tables import read_flights

    once = clean_flights(read_flights(spark, odd_dir))
    twice = clean_flights(once)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_airport_reports_sum_to_daily(spark, odd_dir):
    from pyspark.sql import functions as F

    daily = reports.daily_stats_report(spark, odd_dir).select(
        "flight_date", "total_flights", "cancelled_flights", "all_delay_total_minutes")
    for report in (reports.origin_daily_stats_report, reports.dest_daily_stats_report):
        sums = report(spark, odd_dir).groupBy("flight_date").agg(
            F.sum("total_flights").alias("t"), F.sum("cancelled_flights").alias("c"),
            F.sum("all_delay_total_minutes").alias("m"))
        joined = daily.join(sums, daily.flight_date.eqNullSafe(sums.flight_date))
        assert joined.count() == daily.count()
        bad = joined.where((F.col("t") != F.col("total_flights")) | (F.col("c") != F.col("cancelled_flights"))
                           | (F.abs(F.col("m") - F.col("all_delay_total_minutes")) > 1e-6))
        assert bad.count() == 0
