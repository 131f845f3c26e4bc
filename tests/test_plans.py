"""Checks on physical plans: the shape that keeps the jobs fast and skew-proof at scale."""

from flightdeck.plans import  reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_dedup_limits_each_key_before_the_shuffle(spark, small_dir):
    plan = _plan(reports.daily_stats_report(spark, small_dir))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_scan_prunes_columns_for_training_rows(spark, small_dir):
    from flightdeck.plans import learning

    plan = _plan(learning.training_rows_report(spark, small_dir))
    assert "taxi_in" not in plan and "wheels_off" not in plan


def test_messages_are_parsed_once(spark, small_dir):
    from flightdeck.plans import jobs

    assert _plan(jobs.decode_flight_messages_report(spark, small_dir)).count("from_json") == 1
