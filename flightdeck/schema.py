"""Schemas of the flight record in its three shapes.

* The canonical record: 62 nullable fields in the order of the on-time
  export, lower-case names, as stored in the lake and in ``flight_legs``.
* The wire record: the same fields with upper-case names inside a JSON
  message.  Producers write integer fields with gaps as ``905.0``, so
  decoding reads every number as double and casts it back.
* The reduced record: 56 fields, without the cancellation code and the
  five delay causes, with actual clock times and flags typed ``double``.
"""

from __future__ import annotations

from pyspark.sql import types as T

INT = "int"
DOUBLE = "double"
STRING = "string"

# The 62 fields of the canonical flight record, in export order.
FLIGHT_FIELDS: list[tuple[str, str]] = [
    ("year", INT),
    ("quarter", INT),
    ("month", INT),
    ("day_of_month", INT),
    ("day_of_week", INT),
    ("fl_date", STRING),
    ("op_unique_carrier", STRING),
    ("op_carrier_airline_id", INT),
    ("op_carrier", STRING),
    ("tail_num", STRING),
    ("op_carrier_fl_num", INT),
    ("origin_airport_id", INT),
    ("origin_airport_seq_id", INT),
    ("origin_city_market_id", INT),
    ("origin", STRING),
    ("origin_city_name", STRING),
    ("origin_state_abr", STRING),
    ("origin_state_fips", INT),
    ("origin_state_nm", STRING),
    ("origin_wac", INT),
    ("dest_airport_id", INT),
    ("dest_airport_seq_id", INT),
    ("dest_city_market_id", INT),
    ("dest", STRING),
    ("dest_city_name", STRING),
    ("dest_state_abr", STRING),
    ("dest_state_fips", INT),
    ("dest_state_nm", STRING),
    ("dest_wac", INT),
    ("crs_dep_time", INT),
    ("dep_time", INT),
    ("dep_delay", DOUBLE),
    ("dep_delay_new", DOUBLE),
    ("dep_del15", INT),
    ("dep_delay_group", INT),
    ("dep_time_blk", STRING),
    ("taxi_out", DOUBLE),
    ("wheels_off", INT),
    ("wheels_on", INT),
    ("taxi_in", DOUBLE),
    ("crs_arr_time", INT),
    ("arr_time", INT),
    ("arr_delay", DOUBLE),
    ("arr_delay_new", DOUBLE),
    ("arr_del15", INT),
    ("arr_delay_group", INT),
    ("arr_time_blk", STRING),
    ("cancelled", INT),
    ("cancellation_code", STRING),
    ("diverted", INT),
    ("crs_elapsed_time", DOUBLE),
    ("actual_elapsed_time", DOUBLE),
    ("air_time", DOUBLE),
    ("flights", DOUBLE),
    ("distance", DOUBLE),
    ("distance_group", INT),
    ("carrier_delay", DOUBLE),
    ("weather_delay", DOUBLE),
    ("nas_delay", DOUBLE),
    ("security_delay", DOUBLE),
    ("late_aircraft_delay", DOUBLE),
    ("div_airport_landings", INT),
]

FLIGHT_COLUMNS: list[str] = [name for name, _ in FLIGHT_FIELDS]
FLIGHT_TYPES: dict[str, str] = dict(FLIGHT_FIELDS)

CAUSE_COLUMNS = ["carrier_delay", "weather_delay", "nas_delay", "security_delay", "late_aircraft_delay"]

# Fields missing from the reduced (56-field) record.
REDUCED_MISSING = ["cancellation_code", *CAUSE_COLUMNS]

# Fields the reduced record types as double although they are int in the canonical one.
REDUCED_AS_DOUBLE = [
    "dep_time", "dep_del15", "dep_delay_group", "wheels_off", "wheels_on", "arr_time",
    "arr_del15", "arr_delay_group", "cancelled", "diverted", "div_airport_landings",
]

REDUCED_FIELDS: list[tuple[str, str]] = [
    (name, DOUBLE if name in REDUCED_AS_DOUBLE else kind)
    for name, kind in FLIGHT_FIELDS
    if name not in REDUCED_MISSING
]

# Key of a flight leg as delivered: date text, carrier, number, route and scheduled departure.
FLIGHT_KEY = ["fl_date", "op_unique_carrier", "op_carrier_fl_num", "origin", "dest", "crs_dep_time"]

# A few producers spell the last field with a lower-case tail.
DIVERSION_WIRE_ALIASES = ["DIV_AIRPORT_LANDINGS", "DIV_AIRPORT_LANDings"]


def _spark_type(kind: str) -> T.DataType:
    return {INT: T.IntegerType(), DOUBLE: T.DoubleType(), STRING: T.StringType()}[kind]


def struct_of(fields: list[tuple[str, str]]) -> T.StructType:
    return T.StructType([T.StructField(name, _spark_type(kind), True) for name, kind in fields])


FLIGHT_SCHEMA = struct_of(FLIGHT_FIELDS)
REDUCED_SCHEMA = struct_of(REDUCED_FIELDS)

