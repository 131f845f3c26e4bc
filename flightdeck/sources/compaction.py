"""Merging the many small files that ingestion leaves in the lake.

The lake is the target of a stream, whose own log decides which of its files
count.  So compaction never touches that folder.  It writes merged files to a
folder beside it and then publishes a list: the merged files, and the lake files
they stand for.  Readers take the merged files and those lake files that no list
names.  Until the list is complete the old files count, so an interrupted run
loses and repeats nothing, and ingestion goes on undisturbed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.session import job_dir
from flightdeck.sources import serving

FILE_BYTES = 128 << 20
"""A date gets one file for each so many bytes."""

PARTITION = ["year", "month", "day"]
_LIST = "files"


def _beside(lake_path: str) -> str:
    return lake_path.rstrip("/") + "-merged"


def _name(file: str, folders: int = len(PARTITION)) -> str:
    """A file by its partition folders and name, which don't depend on how its path is written."""
    return "/".join(file.split("/")[-folders - 1:])


def _listed(spark: SparkSession, lake_path: str) -> tuple[set[str], set[str]]:
    """The merged files that count, and the lake files they stand for."""
    folder = _beside(lake_path)
    if not serving.is_published(spark, folder, _LIST):
        return set(), set()
    rows = serving.serving_scan(spark, folder, _LIST).collect()
    return {r.file for r in rows if r.merged}, {r.file for r in rows if not r.merged}


def _scan(spark: SparkSession, lake_path: str) -> DataFrame:
    """The rows of the lake and the ``_file`` each is from, with that file's ``_bytes`` and the row's ``_place``."""
    lake = spark.read.parquet(lake_path)
    merged, replaced = _listed(spark, lake_path)
    # As in any file scan, the names of all files pass through the Spark driver.
    recent = [file for file in lake.inputFiles() if _name(file) not in replaced]
    found = None
    for base, files in ((lake_path, recent), (_beside(lake_path), [f"{_beside(lake_path)}/{file}" for file in sorted(merged)])):
        if files:
            rows = spark.read.schema(lake.schema).option("basePath", base).parquet(*files).select(
                *lake.columns, F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_size").alias("_bytes"),
                F.col("_metadata.row_index").alias("_place"))
            found = rows if found is None else found.unionByName(rows)
    return found if found is not None else lake.selectExpr("*", "'' AS _file", "0L AS _bytes", "0L AS _place")


def read_lake(spark: SparkSession, lake_path: str) -> DataFrame:
    """The rows of the lake with their partition columns, from merged files where there are any."""
    return _scan(spark, lake_path).drop("_file", "_bytes", "_place")


def lake_files(spark: SparkSession, lake_path: str) -> DataFrame:
    """The files that make up the lake: partition, name, ``bytes`` and ``rows``."""
    return _scan(spark, lake_path).groupBy(*PARTITION, F.col("_file").alias("file"), F.col("_bytes").alias("bytes")).agg(F.count("*").alias("rows"))


def _merge(spark: SparkSession, lake_path: str, before: DataFrame, file_bytes: int) -> None:
    needed = before.groupBy(*PARTITION).agg(F.count("*").alias("n"), F.ceil(F.sum("bytes") / file_bytes).cast("int").alias("needed"))
    same = " AND ".join(f"f.{c} <=> n.{c}" for c in PARTITION)
    crowded = before.alias("f").join(needed.where("n > needed").alias("n"), F.expr(same))
    old = {row.file for row in crowded.select("f.file").collect()}
    if not old:
        return
    wanted = needed.where("n > needed").drop("n")
    rows = _scan(spark, lake_path).alias("f").join(wanted.alias("n"), F.expr(same)).select("f.*", "needed")
    # Rows are dealt by where they lay, so that a repeated task writes the same ones.
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64("_file", "_place"), "needed")).repartition(*PARTITION, "_part")
    run = f"run={uuid.uuid4().hex}"
    dealt.drop("_file", "_bytes", "_place", "_part", "needed").write.partitionBy(*PARTITION).parquet(f"{_beside(lake_path)}/{run}")
    new = [_name(file, len(PARTITION) + 1) for file in spark.read.parquet(f"{_beside(lake_path)}/{run}").inputFiles()]
    merged, replaced = _listed(spark, lake_path)
    kept = merged - {_name(file, len(PARTITION) + 1) for file in old}
    gone = replaced | {_name(file) for file in old if "/run=" not in file}
    listed = [(file, True) for file in sorted(kept.union(new))] + [(file, False) for file in sorted(gone)]
    serving.publish_table(spark.createDataFrame(listed, "file string, merged boolean"), _beside(lake_path), _LIST, check_empty=False)


def compact_lake(spark: SparkSession, lake_path: str, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Merge the files of each date that has more than it needs; other dates are left alone.

    Returns per partition (year, month, day; NULL for rows without a date) the
    ``rows`` it holds and its number of files before and after.  Replaced files
    stay where they are, for readers that still use them.
    """
    listing = job_dir(spark, "lake_files")
    lake_files(spark, lake_path).write.parquet(listing)
    before = spark.read.parquet(listing)
    _merge(spark, lake_path, before, file_bytes)
    both = before.withColumn("old", F.lit(1)).unionByName(lake_files(spark, lake_path).withColumn("old", F.lit(0)))
    return both.groupBy(*PARTITION).agg(
        F.sum(F.col("rows") * F.col("old")).alias("rows"), F.sum("old").cast("long").alias("files_before"),
        F.sum(1 - F.col("old")).cast("long").alias("files_after"))
