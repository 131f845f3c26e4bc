"""Business rules of cleaning and the report measures, on small rows built here (made up for the tests)."""

import math

from flightdeck.operators import clean as cleaning
from flightdeck.operators import measures
from flightdeck.operators.clean import clean_flights
from flightdeck.schema import FLIGHT_SCHEMA
from flightdeck.sources.tables import read_flights


def _flights(spark, rows):
    """Rows given as dicts of a few fields; every other field is NULL."""
    full = [tuple(r.get(f.name) for f in FLIGHT_SCHEMA.fields) for r in rows]
    return spark.createDataFrame(full, FLIGHT_SCHEMA)


BASE = {"fl_date": "3/5/2025 12:00:00 AM", "op_unique_carrier": "AA", "origin": "AAA", "dest": "BBB",
        "dep_delay": 5.0, "distance": 100.0, "op_carrier_fl_num": 1, "crs_dep_time": 900}


def _row(**changes):
    return {**BASE, **changes}


def test_cleaning_rules(spark):
    rows = [
        _row(),                                              # kept
        _row(op_carrier_fl_num=2, dep_delay=float("nan")),   # NaN departure delay: dropped
        _row(op_carrier_fl_num=3, distance=None),            # missing distance: dropped
        _row(op_carrier_fl_num=4, fl_date=" 3/5/2025  12:00:00 AM "),  # kept, date does not parse
        _row(op_carrier_fl_num=5, fl_date="2025-03-05"),     # kept, date does not parse
        _row(op_carrier_fl_num=6, fl_date=None),             # missing date text: dropped
        _row(op_carrier_fl_num=7, fl_date="03/05/2025 12:00:00 AM"),   # zero-padded: parses
    ]
    clean = {r.op_carrier_fl_num: r for r in clean_flights(_flights(spark, rows)).collect()}
    assert set(clean) == {1, 4, 5, 7}
    assert str(clean[1].flight_date) == "2025-03-05" and str(clean[7].flight_date) == "2025-03-05"
    assert clean[4].flight_date is None and clean[5].flight_date is None


def test_survivor_is_first_by_remaining_columns_nulls_last(spark):
    rows = [
        _row(taxi_out=None, arr_delay=50.0),
        _row(taxi_out=12.0, arr_delay=40.0),
        _row(taxi_out=12.0, arr_delay=30.0),
        _row(taxi_out=12.0, arr_delay=30.0),   # exact copy
    ]
    out = clean_flights(_flights(spark, rows)).collect()
    assert len(out) == 1 and out[0].taxi_out == 12.0 and out[0].arr_delay == 30.0


def test_measures_follow_the_report_definitions(spark):
    rows = [
        _row(op_carrier_fl_num=1, arr_delay=10.0, carrier_delay=None),
        _row(op_carrier_fl_num=2, arr_delay=float("nan")),                    # NaN counts as delayed
        _row(op_carrier_fl_num=3, arr_delay=-5.0, cancellation_code="B", cancelled=0),  # code without flag
        _row(op_carrier_fl_num=4, arr_delay=20.0, cancellation_code="A", cancelled=1,
             carrier_delay=15.0, nas_delay=5.0),                               # delayed and cancelled
        _row(op_carrier_fl_num=5, arr_delay=None, cancelled=1),               # flag without code
    ]
    clean = clean_flights(_flights(spark, rows))
    day = measures.daily_stats(clean).collect()[0]
    assert (day.total_flights, day.delayed_flights, day.cancelled_flights) == (5, 3, 2)
    assert day.on_time_flights == 0                       # 5 - 3 - 2, the row both delayed and cancelled counted twice
    assert (day.carrier_cancel_total, day.weather_cancel_total) == (1, 1)
    assert day.carrier_delay_total_minutes == 15.0 and day.weather_delay_total_minutes is None
    assert day.all_delay_total_minutes == 20.0 and day.nas_delay_flights == 1
    origin = measures.origin_daily_stats(clean).collect()[0]
    assert origin.weather_delay_total_minutes == 0.0      # zero-filled in the airport reports
    carrier = measures.airline_daily_stats(clean).collect()[0]
    assert carrier.weather_delay_total_minutes is None


def test_on_time_may_be_negative(spark):
    rows = [_row(op_carrier_fl_num=1, arr_delay=10.0, cancellation_code="C")]
    day = measures.daily_stats(clean_flights(_flights(spark, rows))).collect()[0]
    assert day.on_time_flights == -1


def test_overall_stats_over_no_rows(spark):
    empty = clean_flights(_flights(spark, [_row(dep_delay=None)]))
    stats = {r.statistic: r.value for r in measures.overall_stats(empty).collect()}
    assert stats["total_flights"] == 0.0 and stats["total_delayed_flights"] == 0.0
    assert stats["avg_delay_minutes"] is None


def test_overall_mean_rounds_halves_up(spark):
    rows = [_row(op_carrier_fl_num=i, dep_delay=d) for i, d in enumerate([1.0, 1.01, 1.005, 1.0])]
    stats = {r.statistic: r.value for r in measures.overall_stats(clean_flights(_flights(spark, rows))).collect()}
    mean = (1.0 + 1.01 + 1.005 + 1.0) / 4
    assert stats["avg_delay_minutes"] == math.floor(mean * 100 + 0.5) / 100


def test_stored_columns_are_those_of_the_record_that_counts(spark, odd_dir):
    columns = ["flight_date", "origin", "op_carrier_fl_num", "crs_arr_time", "dep_delay", "arr_delay"]
    # Flight 1 has records that differ in a stored column, flight 2 in others only, flight 3 in whether a value is there.
    rows = [_row(op_carrier_fl_num=1, arr_delay=9.0, year=2025), _row(op_carrier_fl_num=1, arr_delay=5.0, year=2026),
            _row(op_carrier_fl_num=2, year=2025), _row(op_carrier_fl_num=2, year=2026),
            _row(op_carrier_fl_num=3, arr_delay=None, year=2025), _row(op_carrier_fl_num=3, arr_delay=4.0, year=2026)]
    for flights in (_flights(spark, rows), read_flights(spark, odd_dir)):
        stored = cleaning.stored_clean_flights(flights, columns)
        assert sorted(map(str, stored.collect())) == sorted(map(str, clean_flights(flights).select(*columns).collect()))


def test_stored_columns_sort_no_whole_records_of_flights_that_agree(spark, small_dir, monkeypatch):
    sorted_records = []
    whole = cleaning.dedup_flights
    monkeypatch.setattr(cleaning, "dedup_flights", lambda df, keys: sorted_records.append(df.count()) or whole(df, keys))
    flights = read_flights(spark, small_dir)
    cleaning.stored_clean_flights(flights, ["flight_date", "dep_delay"])
    assert sum(sorted_records) < flights.count() / 20
