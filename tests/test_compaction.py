"""Merging the lake's files between runs of the ingestion."""

from pyspark.sql import functions as F

from flightdeck.plans import jobs
from flightdeck.sources import compaction, lake, messages, serving


def _same_rows(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_lake_keeps_its_rows_through_merges_failures_and_new_messages(spark, odd_dir, tmp_path, monkeypatch):
    log, path, checkpoint = (str(tmp_path / name) for name in ("log", "lake", "checkpoint"))
    table = spark.read.parquet(f"{odd_dir}/flight_messages.parquet")

    def ingest(rest):
        messages.write_message_log(table.where(f"msg_id % 3 = {rest}"), log, 2)
        lake.lake_ingest(messages.message_stream(spark, log), path, checkpoint)

    def expected(*rests):
        return lake.lake_rows(table.where((F.col("msg_id") % 3).isin(*rests)))

    ingest(0)
    ingest(1)
    columns = expected(0).columns
    # A run that fails before its list is published changes nothing.
    with monkeypatch.context() as broken:
        broken.setattr(serving, "publish_table", lambda *args, **options: 1 / 0)
        try:
            compaction.compact_lake(spark, path).collect()
        except ZeroDivisionError:
            pass
    assert _same_rows(compaction.read_lake(spark, path).select(columns), expected(0, 1))

    merged = compaction.compact_lake(spark, path).collect()
    assert any(r.files_before > 1 for r in merged) and all(r.files_after == 1 for r in merged)
    assert _same_rows(compaction.read_lake(spark, path).select(columns), expected(0, 1))
    files = compaction.lake_files(spark, path).select("file")
    held = {r.file for r in files.collect()}
    again = compaction.compact_lake(spark, path).collect()
    assert all(r.files_before == r.files_after == 1 for r in again)
    assert {r.file for r in compaction.lake_files(spark, path).select("file").collect()} == held

    ingest(2)
    assert _same_rows(compaction.read_lake(spark, path).select(columns), expected(0, 1, 2))
    last = compaction.compact_lake(spark, path).collect()
    assert any(r.files_before == 2 for r in last) and all(r.files_after == 1 for r in last)
    assert sum(r.rows for r in last) == table.count()
    assert _same_rows(compaction.read_lake(spark, path).select(columns), expected(0, 1, 2))


def test_large_dates_keep_several_files(spark, tiny_dir, tmp_path):
    log, path = str(tmp_path / "log"), str(tmp_path / "lake")
    table = spark.read.parquet(f"{tiny_dir}/flight_messages.parquet")
    for half in (0, 1):
        messages.write_message_log(table.where(f"msg_id % 2 = {half}"), log, 1)
        lake.lake_ingest(messages.message_stream(spark, log), path, str(tmp_path / "checkpoint"))
    rows = compaction.compact_lake(spark, path, file_bytes=30_000)
    assert rows.where("files_after > files_before").isEmpty()
    assert rows.agg(F.sum("rows")).first()[0] == table.count()


def test_compaction_job(spark, tiny_dir):
    found = jobs.compact_lake_report(spark, tiny_dir).collect()
    assert found and all(r.files_after == 1 <= r.files_before for r in found)
