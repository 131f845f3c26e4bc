import os
import time

from flightdeck.ml import models
from flightdeck.sources import messages
from flightdeck.streaming import  sinks


def _ordered_feed(spark, data_dir, folder, parts=4):
    """Message files cut by msg_id, with increasing modification times so a file stream reads them in order."""
    src = spark.read.parquet(f"{data_dir}/flight_messages.parquet")
    staging = folder + "-staging"
    messages.write_message_log(src, staging, parts)
    os.makedirs(folder)
    files = sorted(f for f in os.listdir(staging) if f.endswith(".parquet"))
    now = time.time() - 1000
    for i, f in enumerate(files):
        dst = os.path.join(folder, f"{i:03d}.parquet")
        os.link(os.path.join(staging, f), dst)
        os.utime(dst, (now + i * 10, now + i * 10))
    return folder


def _drain(stream, root, keys, mode="update"):
    spark = stream.sparkSession
    sinks.upsert_stream(stream, root + "/t", root + "/ck", mode).awaitTermination()
    return sinks.read_latest(spark, root + "/t", keys) if keys else sinks.read_appended(spark, root + "/t")


def test_replayed_batch_is_written_once(spark, tmp_path):
    writer = sinks.batch_folder_writer(str(tmp_path / "t"))
    batch = spark.createDataFrame([("A", 1), ("B", 2)], "k string, v int")
    writer(batch, 7)
    writer(batch, 7)
    assert sinks.read_latest(spark, str(tmp_path / "t"), ["k"]).count() == 2


def _tree(spark, data_dir):
    train, _ = models.split_rows(spark.read.parquet(f"{data_dir}/flight_legs.parquet"))
    return models.tree_pipeline(max_depth=6).fit(train)


def test_compaction_keeps_newest_row_per_key(spark, tmp_path):
    writer = sinks.batch_folder_writer(str(tmp_path / "t"))
    # Made-up updates of two keys over three micro-batches.
    writer(spark.createDataFrame([("A", 1), ("B", 1)], "k string, v int"), 0)
    writer(spark.createDataFrame([("A", 2)], "k string, v int"), 1)
    writer(spark.createDataFrame([("B", 3)], "k string, v int"), 2)
    out = sinks.compact_latest(spark, str(tmp_path / "t"), ["k"], str(tmp_path / "c"))
    assert sorted(tuple(r) for r in out.collect()) == [("A", 2), ("B", 3)]
