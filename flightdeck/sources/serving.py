"""Publishing report tables to a serving store and reading them back.

A target is either a folder or a JDBC URL.  In a folder each write goes to a
Parquet folder of its own.  Once it is complete, the table's ``versions`` get a
row that lists the folders the table now consists of.  Readers follow the newest
row, so a failed or unfinished write leaves the table as it was.  Writes run on the executors; nothing
passes through the Spark driver.
"""

from __future__ import annotations

import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.session import path_exists


def _is_jdbc(target: str) -> bool:
    return target.startswith("jdbc:")


_VERSION = "folders array<string>, published_at bigint"


def _versions(target: str, table: str) -> str:
    return os.path.join(target, table, "versions")


def is_published(spark: SparkSession, target: str, table: str) -> bool:
    """Whether a folder target has a complete version of the table."""
    return _is_jdbc(target) or path_exists(spark, os.path.join(_versions(target, table), "_SUCCESS"))


def _folders(spark: SparkSession, target: str, table: str) -> list[str]:
    """The folders that make up the newest version."""
    listed = spark.read.schema(_VERSION).parquet(_versions(target, table))
    return listed.agg(F.max_by("folders", "published_at")).first()[0]


def publish_table(df: DataFrame, target: str, table: str, mode: str = "overwrite",
                  jdbc_properties: dict | None = None, check_empty: bool = True) -> bool:
    """Replace (``overwrite``) or extend (``append``) a serving table.

    An empty input writes nothing and leaves the old table in place; a
    caller that already knows the input is not empty passes
    ``check_empty=False`` to skip the test.  Returns whether anything was
    written.
    """
    if check_empty and df.isEmpty():
        return False
    if _is_jdbc(target):
        props = {"batchsize": "1000", **(jdbc_properties or {})}
        df.write.mode(mode).jdbc(target, table, properties=props)
        return True
    spark, folder = df.sparkSession, f"data-{uuid.uuid4().hex}"
    df.write.parquet(os.path.join(target, table, folder))
    kept = _folders(spark, target, table) if mode == "append" and is_published(spark, target, table) else []
    version = spark.createDataFrame([([*kept, folder], time.time_ns())], _VERSION)
    version.coalesce(1).write.mode("append").parquet(_versions(target, table))
    return True


def serving_scan(spark: SparkSession, target: str, table: str,
                 jdbc_properties: dict | None = None) -> DataFrame:
    """A published table; filters on the result are pushed to the store."""
    if _is_jdbc(target):
        return spark.read.jdbc(target, table, properties=jdbc_properties or {})
    return spark.read.parquet(*[os.path.join(target, table, folder) for folder in _folders(spark, target, table)])
