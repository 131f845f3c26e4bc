"""Reading the flight tables and publishing report tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegerType

from flightdeck.schema import FLIGHT_SCHEMA

FLIGHT_TABLE = "flight_legs"
MESSAGE_TABLE = "flight_messages"
AIRLINE_TABLE = "airlines"
AIRPORT_TABLE = "airports"


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """The on-time records, cast to the canonical record types."""
    return as_flight_record(read_table(spark, data_dir, FLIGHT_TABLE))


def as_flight_record(df: DataFrame) -> DataFrame:
    """The 62 canonical columns in record order; casts only where a type differs, NULL where absent."""
    have = {f.name: f.dataType for f in df.schema.fields}
    if [(f.name, f.dataType) for f in df.schema.fields] == [(f.name, f.dataType) for f in FLIGHT_SCHEMA.fields]:
        return df
    return df.select(*[
        (F.col(f.name) if have.get(f.name) == f.dataType
         else F.col(f.name).cast(f.dataType) if f.name in have
         else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in FLIGHT_SCHEMA.fields
    ])


def csv_scan(spark: SparkSession, path: str, infer_types: bool = False) -> DataFrame:
    """Flight records from headed CSV files, cast by name to the canonical types.

    Header names may be in any case.  Columns that are absent come back NULL.
    Whole numbers may be written like ``905.0``, as exports of columns with gaps are.
    """
    raw = spark.read.option("header", True).option("inferSchema", infer_types).csv(path)
    by_lower = {c.lower(): c for c in raw.columns}

    def typed(c: Column, kind: DataType) -> Column:
        return c.try_cast("double").try_cast(kind) if isinstance(kind, IntegerType) else c.try_cast(kind)

    return raw.select(*[
        (typed(F.col(f"`{by_lower[f.name]}`"), f.dataType) if f.name in by_lower
         else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in FLIGHT_SCHEMA.fields
    ])
