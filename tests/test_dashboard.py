import pytest

from flightdeck.plans import  overview


def test_empty_range_gives_zero_row(spark, small_dir):
    row = overview.main_kpis_report(spark, small_dir, "2030-01-01", "2030-01-31").collect()
    assert [tuple(r) for r in row] == [(0, 0, 0, 0)]
    ratios = overview.summary_ratios_report(spark, small_dir, "2030-01-01", "2030-01-31").collect()
    assert [tuple(r) for r in ratios] == [(0.0, 0.0, 0.0, 0.0, 0.0)]
