"""Cleaning of flight records before they are counted or learned from."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightdeck.functions.dates import parse_flight_date
from flightdeck.schema import FLIGHT_COLUMNS, FLIGHT_KEY
from flightdeck.session import job_dir

# Fields a flight must have to be counted in the daily reports.
REQUIRED_FIELDS = ["fl_date", "op_unique_carrier", "origin", "dest", "dep_delay", "distance"]


def normalize_types(df: DataFrame) -> DataFrame:
    """Cast delays and distance to double and add the parsed ``flight_date``."""
    return df.withColumns({
        "dep_delay": F.col("dep_delay").cast("double"),
        "arr_delay": F.col("arr_delay").cast("double"),
        "distance": F.col("distance").cast("double"),
        "flight_date": parse_flight_date(F.col("fl_date")),
    })


def _present(types: dict[str, str], name: str) -> Column:
    c = F.col(name)
    if types[name] in ("double", "float"):
        return c.isNotNull() & ~F.isnan(c)
    return c.isNotNull()


def drop_incomplete(df: DataFrame, required: list[str] | None = None) -> DataFrame:
    """Drop rows with NULL (or NaN, for floating columns) in any required field."""
    required = REQUIRED_FIELDS if required is None else required
    types = dict(df.dtypes)
    cond = F.lit(True)
    for name in required:
        cond = cond & _present(types, name)
    return df.where(cond)


def dedup_flights(df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Keep one row per flight key.

    Among rows sharing a key, the survivor is the first when the remaining
    columns are compared in record order, ascending, with NULLs last.

    Written as ``row_number() == 1`` over the key, which Spark plans as a
    partial group limit inside each map task before the shuffle: a key
    repeated in a third of all rows still sends one row per task across
    the network, and the final limit runs per key after it.
    """
    keys = FLIGHT_KEY if keys is None else keys
    rest = [c for c in df.columns if c not in keys]
    version = F.expr(
        f"row_number() OVER (PARTITION BY {', '.join(f'`{k}`' for k in keys)} "
        f"ORDER BY {', '.join(f'`{c}` ASC NULLS LAST' for c in rest)})"
    )
    return df.withColumn("_version", version).where(F.col("_version") == 1).drop("_version")


def clean_flights(df: DataFrame, required: list[str] | None = None) -> DataFrame:
    """Typed, complete and deduplicated flights with a ``flight_date`` column.

    ``flight_date`` is NULL where the date text does not parse; such rows
    are kept, since completeness is tested on the text itself.
    """
    return dedup_flights(_complete_flights(df, required), _DATED_KEY)


# flight_date is a function of the date text, so grouping on it too changes
# nothing but lets date filters move below the deduplication.
_DATED_KEY = [*FLIGHT_KEY, "flight_date"]


def _complete_flights(df: DataFrame, required: list[str] | None = None) -> DataFrame:
    present = set(df.columns)
    return drop_incomplete(normalize_types(df.select(*[c for c in FLIGHT_COLUMNS if c in present])), required)


def stored_clean_flights(df: DataFrame, columns: list[str]) -> DataFrame:
    """Some columns of ``clean_flights``, kept in shared storage for jobs that read them more than once.

    Records of one flight mostly agree in a few columns, and then any of them
    will do.  So only flights whose records differ there are shuffled with all
    columns, to find the one that counts.
    """
    spark, root = df.sparkSession, job_dir(df.sparkSession, "clean_flights")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(os.path.join(root, name))
        return spark.read.schema(rows.schema).parquet(os.path.join(root, name))

    flights, agree = _complete_flights(df), F.lit(True)
    values = [c for c in columns if c not in _DATED_KEY]
    for c in values:
        agree = agree & ((F.count(c) == 0) | (F.count(c) == F.count("*")) & (F.min(c) == F.max(c)))
    once = stored(flights.groupBy(*_DATED_KEY).agg(*[F.min(c).alias(c) for c in values], agree.alias("_agree")), "flights")
    # A fingerprint stands for the flight; those that share one are treated alike.
    key = F.xxhash64(*_DATED_KEY).alias("_key")
    differing = stored(once.where("NOT _agree").select(key).distinct(), "differing")
    chosen = dedup_flights(flights.withColumn("_key", key).join(differing, "_key", "left_semi").drop("_key"), _DATED_KEY)
    agreeing = once.withColumn("_key", key).join(differing, "_key", "left_anti")
    return agreeing.select(*columns).unionByName(stored(chosen.select(*columns), "chosen"))


def fill_model_inputs(df: DataFrame) -> DataFrame:
    """Departure delay, distance and taxi-out as doubles with gaps (NULL or NaN) filled by 0."""
    def filled(c: str) -> Column:
        v = F.col(c).cast("double")
        return F.when(v.isNull() | F.isnan(v), F.lit(0.0)).otherwise(v)

    return df.withColumns({c: filled(c) for c in ("dep_delay", "distance", "taxi_out")})
