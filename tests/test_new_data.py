"""Jobs that run again over tables that have grown, and writes that fail."""

import os

import pytest
from pyspark.sql import functions as F

from flightdeck.plans import jobs
from flightdeck.sources import archive, serving
from flightdeck.sources.tables import csv_scan


@pytest.fixture
def growing(spark, tiny_dir, tmp_path):
    """A data folder with the first half of the messages, and a function that adds the others."""
    table = spark.read.parquet(f"{tiny_dir}/flight_messages.parquet")
    middle = table.approxQuantile("msg_id", [0.5], 0)[0]
    folder = str(tmp_path / "data")
    table.where(F.col("msg_id") <= middle).write.parquet(f"{folder}/flight_messages.parquet")
    return folder, lambda: table.where(F.col("msg_id") > middle).write.mode("append").parquet(f"{folder}/flight_messages.parquet"), table


def test_an_interrupted_export_is_completed(spark, growing):
    folder, grow, table = growing
    log = jobs.message_log_folder(spark, folder)
    os.remove(os.path.join(log, "_SUCCESS"))
    grow()
    assert jobs.message_log_folder(spark, folder) == log
    assert spark.read.parquet(log).select("msg_id").distinct().count() == spark.read.parquet(log).count() == table.count()


def test_a_failed_write_leaves_the_published_table(spark, tmp_path):
    target = str(tmp_path)
    serving.publish_table(spark.range(5), target, "report")
    broken = spark.range(10, numPartitions=4).select(F.when(F.col("id") == 9, F.raise_error(F.lit("lost"))).otherwise(F.col("id")).cast("long").alias("id"))
    with pytest.raises(Exception, match="lost"):
        serving.publish_table(broken, target, "report", check_empty=False)
    assert serving.serving_scan(spark, target, "report").count() == 5
    serving.publish_table(spark.range(2), target, "report", "append")
    assert serving.serving_scan(spark, target, "report").count() == 7
    serving.publish_table(spark.range(3), target, "report")
    assert serving.serving_scan(spark, target, "report").count() == 3


def test_csv_scan_reads_whole_numbers_written_as_decimals(spark, tmp_path):
    (tmp_path / "legs.csv").write_text("DEP_TIME,ORIGIN\n905.0,AAA\n906,BBB\n,CCC\n")
    rows = csv_scan(spark, str(tmp_path / "legs.csv")).select("origin", "dep_time").collect()
    assert sorted(map(tuple, rows)) == [("AAA", 905), ("BBB", 906), ("CCC", None)]


def test_archive_keeps_blanks_and_empty_text(spark, tmp_path):
    # Made-up field values: padded, empty and missing text.
    values = ['{"ORIGIN": " AB ", "DEST": "", "TAIL_NUM": null}']
    feed, out = str(tmp_path / "feed"), str(tmp_path / "out")
    messages = spark.createDataFrame([(1, v) for v in values], "msg_id long, v string")
    messages.select("msg_id", F.lit("t").alias("topic"), F.current_timestamp().alias("publish_ts"), F.lit(None).cast("binary").alias("msg_key"), F.col("v").cast("binary").alias("msg_value")).write.parquet(feed)
    archive.csv_archive(jobs.messages.message_stream(spark, feed), out, str(tmp_path / "ck"))
    assert tuple(archive.read_archive(spark, out).select("origin", "dest", "tail_num").first()) == (" AB ", "", None)
