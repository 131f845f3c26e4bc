import os

import pytest
from pyspark.sql import functions as F

from flightdeck.plans import jobs, reports
from flightdeck.sources import archive, lake, messages, serving
from flightdeck.sources.tables import read_flights
from tests.helpers import assert_same_rows


def _nan_to_null(df):
    return df.select(*[F.when(F.isnan(c), None).otherwise(F.col(c)).alias(c) if t == "double" else F.col(c)
                       for c, t in df.dtypes])


def test_encode_then_decode_returns_rows(spark, odd_dir):
    flights = read_flights(spark, odd_dir)
    back = messages.decode_messages(messages.encode_messages(flights), "value", keep=[])
    assert _nan_to_null(flights).exceptAll(back).count() == 0
    assert back.exceptAll(_nan_to_null(flights)).count() == 0


def test_every_message_has_a_key(spark, odd_dir):
    assert messages.encode_messages(read_flights(spark, odd_dir)).where(F.col("key").isNull()).count() == 0


def test_decode_handles_dirty_values(spark):
    # Made-up messages: a NaN token, a number with a fraction, the odd spelling, and broken text.
    raw = [
        (1, '{"DEP_TIME": 905.0, "CANCELLATION_CODE": NaN, "DEP_DELAY": NaN, "ORIGIN": "ABC", "DIV_AIRPORT_LANDings": 1}'),
        (2, '{bad'),
        (3, ''),
        (4, '{"DIV_AIRPORT_LANDINGS": 2.0, "ORIGIN_CITY_NAME": "Town, ST"}'),
    ]
    df = spark.createDataFrame(raw, "msg_id long, v string").withColumn("msg_value", F.col("v").cast("binary"))
    rows = {r.msg_id: r for r in messages.decode_messages(df, keep=["msg_id"]).collect()}
    assert rows[1].dep_time == 905 and rows[1].cancellation_code is None and rows[1].dep_delay is None
    assert rows[1].origin == "ABC" and rows[1].div_airport_landings == 1
    assert all(v is None for k, v in rows[2].asDict().items() if k != "msg_id")
    assert all(v is None for k, v in rows[3].asDict().items() if k != "msg_id")
    assert rows[4].div_airport_landings == 2 and rows[4].origin_city_name == "Town, ST"


def test_refresh_publishes_the_four_reports(spark, small_dir, duck_small, tmp_path):
    target, staging = str(tmp_path / "serving"), str(tmp_path / "staging")
    out = {r.report: r.rows_written for r in
           jobs.refresh_reports(read_flights(spark, small_dir), target, staging).collect()}
    for name, sql in [("daily_stats", reports.DAILY_STATS_SQL),
                      ("airline_daily_stats", reports.AIRLINE_DAILY_STATS_SQL),
                      ("origin_daily_stats", reports.ORIGIN_DAILY_STATS_SQL),
                      ("dest_daily_stats", reports.DEST_DAILY_STATS_SQL)]:
        table = serving.serving_scan(spark, target, name)
        assert_same_rows(table, duck_small, sql)
        assert out[name] == table.count()


def test_refresh_keeps_old_tables_when_nothing_survives(spark, tiny_dir, tmp_path):
    target = str(tmp_path / "serving")
    flights = read_flights(spark, tiny_dir)
    first = {r.report: r.rows_written for r in jobs.refresh_reports(flights, target, str(tmp_path / "a")).collect()}
    empty = flights.where(F.col("origin").isNull())
    second = {r.report: r.rows_written for r in jobs.refresh_reports(empty, target, str(tmp_path / "b")).collect()}
    assert first == second and first["daily_stats"] > 0


def test_refresh_attempts_all_reports_then_fails(spark, tiny_dir, tmp_path, monkeypatch):
    calls = []
    real = serving.publish_table

    def flaky(df, target, table, mode="overwrite", **options):
        calls.append(table)
        if table == "airline_daily_stats":
            raise OSError("store unavailable")
        return real(df, target, table, mode, **options)

    monkeypatch.setattr(serving, "publish_table", flaky)
    with pytest.raises(RuntimeError, match="reports failed to publish: airline_daily_stats$"):
        jobs.refresh_reports(read_flights(spark, tiny_dir), str(tmp_path / "s"), str(tmp_path / "st"))
    assert sorted(calls) == sorted(jobs.REPORTS)
    for name in ("daily_stats", "origin_daily_stats", "dest_daily_stats"):
        assert serving.serving_scan(spark, str(tmp_path / "s"), name).count() > 0


def _message_log(spark, data_dir, folder, files=4):
    messages.write_message_log(spark.read.parquet(f"{data_dir}/flight_messages.parquet"), folder, files)
    return folder


def test_lake_ingest_resumes_without_repeats(spark, tiny_dir, tmp_path):
    log = _message_log(spark, tiny_dir, str(tmp_path / "log"))
    lake_path, ck = str(tmp_path / "lake"), str(tmp_path / "ck")
    lake.lake_ingest(messages.message_stream(spark, log), lake_path, ck)
    n1 = lake.lake_scan(spark, lake_path).count()
    lake.lake_ingest(messages.message_stream(spark, log), lake_path, ck)
    assert lake.lake_scan(spark, lake_path).count() == n1 == spark.read.parquet(log).count()
    june = lake.lake_scan(spark, lake_path, "2025-06-01", "2025-06-30")
    assert june.where(~F.col("fl_date").startswith("6/")).count() == 0


def test_a_date_gets_one_file_per_ingest(spark, tiny_dir, tmp_path):
    log = _message_log(spark, tiny_dir, str(tmp_path / "log"))
    lake.lake_ingest(messages.message_stream(spark, log), str(tmp_path / "lake"), str(tmp_path / "ck"))
    dates = [folder for folder in (tmp_path / "lake").glob("year=*/month=*/day=*")]
    assert dates and all(len(list(folder.glob("*.parquet"))) == 1 for folder in dates)


def test_hourly_refresh_matches_reports_over_the_lake(spark, tiny_dir, tmp_path):
    log = _message_log(spark, tiny_dir, str(tmp_path / "log"))
    args = (str(tmp_path / "lake"), str(tmp_path / "ck"), str(tmp_path / "serving"))
    first = jobs.hourly_refresh(messages.message_stream(spark, log), *args, str(tmp_path / "s1")).collect()
    second = jobs.hourly_refresh(messages.message_stream(spark, log), *args, str(tmp_path / "s2")).collect()
    assert first == second
    lake_rows = lake.lake_scan(spark, args[0])
    from flightdeck.operators import measures
    from flightdeck.operators.clean import clean_flights
    expected = measures.daily_stats(clean_flights(lake_rows)).count()
    assert {r.report: r.rows_written for r in first}["daily_stats"] == expected


def test_csv_archive_round_trips_and_appends_only_new(spark, tiny_dir, tmp_path):
    src = spark.read.parquet(f"{tiny_dir}/flight_messages.parquet")
    log = str(tmp_path / "log")
    messages.write_message_log(src.where(F.col("msg_id") <= 150), log + "/a", 2)
    stream_dir = str(tmp_path / "feed")
    os.makedirs(stream_dir)
    for f in os.listdir(log + "/a"):
        if f.endswith(".parquet"):
            os.link(os.path.join(log + "/a", f), os.path.join(stream_dir, "a-" + f))
    path, ck = str(tmp_path / "archive"), str(tmp_path / "ck")
    archive.csv_archive(messages.message_stream(spark, stream_dir), path, ck)
    first_files = sorted(f for f in os.listdir(path) if f.endswith(".csv"))
    messages.write_message_log(src.where(F.col("msg_id") > 150), log + "/b", 2)
    for f in os.listdir(log + "/b"):
        if f.endswith(".parquet"):
            os.link(os.path.join(log + "/b", f), os.path.join(stream_dir, "b-" + f))
    archive.csv_archive(messages.message_stream(spark, stream_dir), path, ck)
    back = archive.read_archive(spark, path)
    expected = archive.reduced_rows(src)
    assert back.count() == src.count()
    assert back.exceptAll(expected).count() == 0 and expected.exceptAll(back).count() == 0
    assert set(first_files) <= set(f for f in os.listdir(path) if f.endswith(".csv"))


def test_csv_scan_reads_headed_files(spark, tiny_dir, tmp_path):
    from flightdeck.sources.tables import csv_scan

    flights = read_flights(spark, tiny_dir)
    upper = flights.select(*[F.col(c).alias(c.upper()) for c in flights.columns])
    upper.write.options(header=True, quote='"', escape='"').csv(str(tmp_path / "csv"))
    back = csv_scan(spark, str(tmp_path / "csv"))
    assert back.columns == flights.columns
    assert back.count() == flights.count()
    assert back.where(F.col("origin_city_name").contains(",")).count() == \
        flights.where(F.col("origin_city_name").contains(",")).count()


def test_csv_stream_reads_the_archive_format(spark, tiny_dir, tmp_path):
    from flightdeck.streaming.sinks import preview_sink

    src = spark.read.parquet(f"{tiny_dir}/flight_messages.parquet")
    archive.reduced_rows(src).write.options(**archive.CSV_OPTIONS).csv(str(tmp_path / "csv"))
    q = preview_sink(archive.csv_stream(spark, str(tmp_path / "csv"), 1), sink="memory", name="csv_preview")
    q.processAllAvailable()
    q.stop()
    assert spark.table("csv_preview").count() == src.count()


def test_message_decoding_matches_sql(spark, small_dir, duck_small, odd_dir, duck_odd):
    for data_dir, con in ((small_dir, duck_small), (odd_dir, duck_odd)):
        assert_same_rows(jobs.decode_flight_messages_report(spark, data_dir), con, jobs.DECODE_FLIGHT_MESSAGES_SQL)


def test_archive_and_refresh_outputs_match_sql(spark, small_dir, duck_small):
    assert_same_rows(jobs.csv_archive_report(spark, small_dir), duck_small, jobs.CSV_ARCHIVE_SQL)
    assert_same_rows(jobs.refresh_daily_reports_report(spark, small_dir), duck_small, jobs.REFRESH_DAILY_REPORTS_SQL)
    assert_same_rows(jobs.hourly_refresh_report(spark, small_dir), duck_small, jobs.HOURLY_REFRESH_SQL)
    assert_same_rows(jobs.lake_ingest_report(spark, small_dir), duck_small, jobs.LAKE_INGEST_SQL)


def test_message_key_falls_back_to_value_digest(spark, tiny_dir):
    flights = read_flights(spark, tiny_dir).limit(3).withColumn("origin", F.lit(None).cast("string"))
    encoded = messages.encode_messages(flights).collect()
    assert all(r.key.startswith("md5-") and len(r.key) == 36 for r in encoded)


def test_a_longer_message_log_has_more_files_and_not_longer_ones(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(messages, "MESSAGES_PER_FILE", 100)
    table = spark.read.parquet(f"{small_dir}/flight_messages.parquet")
    messages.write_message_log(table, str(tmp_path / "log"))
    log = spark.read.parquet(str(tmp_path / "log"))
    sizes = [r["count"] for r in log.groupBy(F.input_file_name()).count().collect()]
    assert sum(sizes) == table.count() and len(sizes) >= table.count() // 150 and max(sizes) <= 300


def test_each_file_of_the_log_has_its_own_task_in_the_lake_job(spark, tiny_dir, tmp_path, monkeypatch):
    log = _message_log(spark, tiny_dir, str(tmp_path / "log"), 32)
    files = len(list((tmp_path / "log").glob("*.parquet")))
    with_task = lake.lake_rows
    monkeypatch.setattr(lake, "lake_rows", lambda rows: with_task(rows).withColumn("dest", F.spark_partition_id().cast("string")))
    lake.lake_ingest(messages.message_stream(spark, log), str(tmp_path / "lake"), str(tmp_path / "ck"))
    assert lake.lake_scan(spark, str(tmp_path / "lake")).select("dest").distinct().count() == files > 24


def test_each_file_of_the_log_has_its_own_task_in_the_archive_job(spark, tiny_dir, tmp_path):
    log = _message_log(spark, tiny_dir, str(tmp_path / "log"), 32)
    archive.csv_archive(messages.message_stream(spark, log), str(tmp_path / "archive"), str(tmp_path / "ck"))
    assert len(list((tmp_path / "archive").glob("*.csv"))) == len(list((tmp_path / "log").glob("*.parquet"))) > 24


def test_refresh_sorts_few_files_in_a_task(spark, tiny_dir, tmp_path, monkeypatch):
    read_flights(spark, tiny_dir).repartition(128).write.parquet(str(tmp_path / "flights"))
    parts, clean = [], jobs.clean_flights
    monkeypatch.setattr(jobs, "clean_flights", lambda flights: parts.append(flights.rdd.getNumPartitions()) or clean(flights))
    jobs.refresh_reports(spark.read.parquet(str(tmp_path / "flights")), str(tmp_path / "serving"), str(tmp_path / "staging"))
    assert parts[0] >= 128 // 4
