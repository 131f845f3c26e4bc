"""Connections and the jobs that watch the message stream."""

import pytest
from pyspark.sql import functions as F

from flightdeck.plans import connections
from flightdeck.sources import messages
from flightdeck.streaming import checks, sinks


def test_connections_meet_by_carrier_airport_and_time(spark, small_dir):
    from flightdeck.operators.clean import clean_flights
    from flightdeck.sources.tables import read_flights

    plan = connections.connections(clean_flights(read_flights(spark, small_dir)))._jdf.queryExecution().optimizedPlan().toString()
    join = next(line for line in plan.splitlines() if "Join Inner" in line)
    assert "stretch" in join and "airport" in join and "op_unique_carrier" in join


def _log(spark, small_dir, folder, parts=3):
    messages.write_message_log(spark.read.parquet(f"{small_dir}/flight_messages.parquet"), folder, parts)
    return messages.message_stream(spark, folder, files_per_trigger=1)


def test_every_message_is_quarantined_or_accepted_once_however_often_the_job_runs(spark, tiny_dir, tmp_path):
    stream = _log(spark, tiny_dir, str(tmp_path / "log"))
    folders = [str(tmp_path / name) for name in ("quarantine", "accepted", "checkpoint")]
    for _ in range(2):
        checks.split_messages(stream, *folders)
    # A checkpoint lost after the last batch makes the job write its batches again.
    checks.split_messages(stream, *folders[:2], str(tmp_path / "again"))
    split = [checks.read_split(spark, folder, stream, side) for folder, side in zip(folders, (True, False))]
    ids = sorted(r.msg_id for part in split for r in part.select("msg_id").collect())
    assert ids == sorted(r.msg_id for r in spark.read.parquet(f"{tiny_dir}/flight_messages.parquet").select("msg_id").collect())


def test_alerts_are_not_repeated_by_a_restart(spark, small_dir, tmp_path):
    stream = _log(spark, small_dir, str(tmp_path / "log"))
    usual = spark.createDataFrame([("ATL", 10.0), ("ORD", 12.0)], "origin string, usual_taxi_out double")
    usual = usual.union(spark.read.parquet(f"{small_dir}/flight_legs.parquet").selectExpr("origin", "15D").distinct().where("origin NOT IN ('ATL', 'ORD')"))
    for _ in range(2):
        schema = checks.watch_taxi_out(stream, usual, str(tmp_path / "alerts"), str(tmp_path / "checkpoint"))
    found = sinks.read_appended(spark, str(tmp_path / "alerts"), schema)
    assert found.count() == found.select("msg_id").distinct().count() > 0


def test_checked_messages_lie_in_partitions_of_bounded_size(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(checks, "MESSAGES_PER_PARTITION", 100)
    messages.write_message_log(spark.read.parquet(f"{small_dir}/flight_messages.parquet"), str(tmp_path / "log"), 1)
    checks.split_messages(messages.message_stream(spark, str(tmp_path / "log")), *[str(tmp_path / name) for name in ("bad", "good", "checkpoint")])
    # Each task writes the messages of its partition to one file.
    in_file = spark.read.parquet(str(tmp_path / "good")).groupBy(F.input_file_name()).count()
    assert in_file.agg(F.max("count")).first()[0] <= 110
