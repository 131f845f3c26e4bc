"""Reports rebuilt date by date against reports rebuilt as a whole."""

import pytest
from pyspark.sql import functions as F

from flightdeck.operators.clean import clean_flights
from flightdeck.plans import incremental, jobs
from flightdeck.sources import lake, messages, serving

TOTALS = ["flight_date", "total_flights", "delayed_flights", "cancelled_flights", "on_time_flights"]


@pytest.mark.parametrize("data", ["small_dir", "odd_dir"])
def test_two_runs_give_the_reports_of_a_full_rebuild(spark, request, data):
    data_dir = request.getfixturevalue(data)
    table = spark.read.parquet(f"{data_dir}/flight_messages.parquet")
    full = jobs.split_report(jobs.all_reports(clean_flights(lake.lake_rows(table))), "daily_stats").select(*TOTALS)
    found = incremental.incremental_refresh_report(spark, data_dir).cache()
    assert sorted(map(str, found.select(*TOTALS).collect())) == sorted(map(str, full.collect()))
    later = table.where(F.col("publish_ts") >= F.lit("2025-06-01 00:00:00 UTC").cast("timestamp"))
    dates = set(incremental.touched_dates(later))
    assert {r.flight_date for r in found.collect() if r.rebuilt} == dates & {r.flight_date for r in found.collect()}


def test_unfinished_rebuild_is_taken_up_again_and_a_run_without_messages_does_nothing(spark, tiny_dir, tmp_path, monkeypatch):
    log, path, target, checkpoints = (str(tmp_path / name) for name in ("log", "lake", "serving", "checkpoints"))
    messages.write_message_log(spark.read.parquet(f"{tiny_dir}/flight_messages.parquet"), log, 1)

    def run():
        incremental.refresh_new_dates(messages.message_stream(spark, log), path, target, checkpoints)

    with monkeypatch.context() as broken:
        broken.setattr(serving, "publish_table", lambda *args, **options: 1 / 0)
        with pytest.raises(Exception, match="ZeroDivision"):
            run()
    assert not serving.is_published(spark, target, incremental.TABLE)
    run()
    before = incremental.current_reports(spark, target).collect()
    monkeypatch.setattr(incremental, "rebuild_dates", lambda *args: 1 / 0)
    run()
    assert sorted(map(str, incremental.current_reports(spark, target).collect())) == sorted(map(str, before)) and before


def test_touched_dates_read_only_the_date_of_a_message(spark, monkeypatch):
    # Made-up messages: a date, the same date again, one that is no date, none at all, and broken text.
    texts = ['{"FL_DATE": "3/5/2025 12:00:00 AM"}', '{"FL_DATE": "3/5/2025 12:00:00 AM", "YEAR": 1}', '{"FL_DATE": "soon"}', '{"FL_DATE": NaN}', "{broken"]
    batch = spark.createDataFrame([(text.encode(),) for text in texts], "msg_value binary")
    monkeypatch.setattr(messages, "flight_columns", lambda fields: 1 / 0)
    found = incremental.touched_dates(batch)
    assert len(found) == 2 and set(map(str, found)) == {"2025-03-05", "None"}
    assert incremental.touched_dates(batch.where("msg_value = CAST('{broken' AS BINARY)")) == []
