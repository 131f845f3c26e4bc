"""Reading the collections and writing intermediate tables to shared storage."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from flightdeck.session import job_dir

BATCH_ROWS = 1000
"""Whole texts that Python gets at a time, where their number is bounded."""
_BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    The copy cuts the lineage: later steps and retries after a lost executor
    read it instead of computing ``df`` again.
    """
    path = job_dir(df.sparkSession, f"llm-{name}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def small_batches(spark: SparkSession, rows: int = BATCH_ROWS) -> Iterator[None]:
    """Jobs run in this block hand Python at most ``rows`` rows at a time.

    Whole texts make Spark's usual batches of 10,000 rows tens of megabytes long,
    and an executor holds several of them outside its heap.
    """
    before = spark.conf.get(_BATCH_SETTING)
    spark.conf.set(_BATCH_SETTING, str(rows))
    try:
        yield
    finally:
        spark.conf.set(_BATCH_SETTING, before)


def keep_batches_small(spark: SparkSession, rows: int = BATCH_ROWS) -> None:
    """From now on all jobs of the session hand Python at most ``rows`` rows at a time.

    This is for results that are computed only after the function that describes
    them has returned.  A smaller number that is already set stays.
    """
    if not 0 < int(spark.conf.get(_BATCH_SETTING)) <= rows:
        spark.conf.set(_BATCH_SETTING, str(rows))
