"""Flight messages: JSON flight records with an optional key, as a broker log carries them.

``decode_messages`` turns raw message bytes into canonical flight columns
and ``encode_messages`` does the reverse.  Both are column expressions, so
they serve a batch table, a file stream and a Kafka stream alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightdeck.functions.keys import flight_id
from flightdeck.schema import DIVERSION_WIRE_ALIASES, FLIGHT_FIELDS

# Columns of a message log, as a broker or its file export holds them.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("publish_ts", T.TimestampType()),
    T.StructField("msg_key", T.BinaryType()),
    T.StructField("msg_value", T.BinaryType()),
])

LIVE_TOPIC = "ops.flight.live"
REPLAY_TOPIC = "ops.flight.replay"


# A NaN token where text is expected reaches Spark as one of these texts.
_NAN_TEXTS = ["NaN", '"NaN"']

_KINDS = {kind: [name for name, of in FLIGHT_FIELDS if of == kind] for kind in ("string", "double", "int")}


def text_value(raw: Column) -> Column:
    """The value of a text field of a ``parsed_message``."""
    return F.when(~raw.isin(_NAN_TEXTS), raw)


def _values(fields: Column, kind: str) -> Column:
    """The values of all fields of one kind, as an array in record order."""
    def value(raw: Column) -> Column:
        if kind == "string":
            return text_value(raw)
        number = raw.try_cast("double")
        clean = F.when(~F.isnan(number), number)
        return clean if kind == "double" else clean.try_cast("int")

    names = [[*DIVERSION_WIRE_ALIASES] if name == "div_airport_landings" else [name.upper()] for name in _KINDS[kind]]
    if all(len(spellings) == 1 for spellings in names):
        raw = F.transform(F.array(*[F.lit(spellings[0]) for spellings in names]), lambda name: fields[name])
    else:
        wanted = F.array(*[F.array(*[F.lit(name) for name in spellings]) for spellings in names])
        raw = F.transform(wanted, lambda spellings: F.coalesce(fields[spellings[0]], fields[F.element_at(spellings, -1)]))
    return F.transform(raw, value)


def parsed_message(value: Column) -> Column:
    """A message value (binary or text) as a map of its fields, NULL if it is malformed or empty."""
    return F.from_json(value.cast("string"), T.MapType(T.StringType(), T.StringType()), {"mode": "PERMISSIVE"})


def message_fields(value: Column) -> Column:
    """The flight fields of a message value (binary or text): an array for each kind of value.

    The message is read as a map, which keeps field names case-sensitive; the
    last field arrives under two spellings.  A malformed or empty message gives
    NULL.  Arrays let the same few expressions serve all fields: written out for
    each field they make a method too long for the JVM to compile.
    """
    by_kind = F.transform(F.array(parsed_message(value)), lambda fields: F.when(
        fields.isNotNull(), F.struct(*[_values(fields, kind).alias(kind) for kind in _KINDS])))
    return by_kind[0]


def flight_columns(fields: Column) -> list[Column]:
    """The 62 canonical flight columns from the ``message_fields`` of a message.

    Numbers are read as double and cast to the canonical type, so ``905.0``
    becomes 905; NaN (number or text) becomes NULL.
    """
    return [fields[kind][_KINDS[kind].index(name)].alias(name) for name, kind in FLIGHT_FIELDS]


def decode_messages(messages: DataFrame, value: str = "msg_value", keep: list[str] | None = None) -> DataFrame:
    """Flight rows of a message log, with the ``keep`` columns of each message in front.

    The fields are a column of their own, so that a message is parsed once and not
    once for each flight column.
    """
    keep = [c for c in (keep if keep is not None else ["msg_id", "topic", "publish_ts"]) if c in messages.columns]
    parsed = messages.select(*keep, message_fields(F.col(value)).alias("_fields"))
    return parsed.select(*keep, *flight_columns(F.col("_fields")))


def encode_messages(flights: DataFrame) -> DataFrame:
    """One keyed JSON message per row: ``key`` text and ``value`` text.

    The value holds all 62 fields under upper-case names, NULL and NaN both
    written as ``null``.  The key is the flight id, or an MD5 of the value
    where the id is NULL, so every message has one.
    """
    def wire(name: str, kind: str) -> Column:
        c = F.col(name)
        if kind == "double":
            c = F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)
        return c.alias(name.upper())

    value = F.to_json(F.struct(*[wire(n, k) for n, k in FLIGHT_FIELDS]), {"ignoreNullFields": "false"})
    with_value = flights.withColumn("value", value)
    return with_value.select(F.coalesce(flight_id(), F.concat(F.lit("md5-"), F.md5("value"))).alias("key"), "value")


# One task sorts and writes the messages of a file.
MESSAGES_PER_FILE = 100_000
# Read in a task that decodes messages: so little that each file of the log has its own.
FILE_MEGABYTES = 4


def write_message_log(messages: DataFrame, folder: str, files: int | None = None, order: str = "msg_id",
                      max_records_per_file: int = 1_000_000) -> None:
    """Append messages to a log of Parquet files, cut into ``files`` ranges of ``order``.

    By default a range has about ``MESSAGES_PER_FILE`` messages, so that more of them
    make more tasks and not longer ones.  Each range is further split into files of at
    most ``max_records_per_file`` messages, so file size stays bounded however long the
    log is.  A file stream over the folder then reads the log one or more files per
    micro-batch.
    """
    if files is None:
        files = max(8, -(-messages.select(order).count() // MESSAGES_PER_FILE))
    (messages.repartitionByRange(files, order).sortWithinPartitions(order)
     .write.mode("append").option("maxRecordsPerFile", max_records_per_file).parquet(folder))


def message_stream(spark: SparkSession, folder: str, files_per_trigger: int | None = None) -> DataFrame:
    """A stream over an exported message log (or any folder of message Parquet files)."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def broker_messages(records: DataFrame) -> DataFrame:
    """Records as the Spark Kafka connector reads them, with the columns of the message log.

    Offsets count within a partition, so ``msg_id`` is made of both: the offset
    above 16 bits for the partition.  It is unique in a topic and ascends in
    delivery order within each partition.
    """
    msg_id = F.shiftleft(F.col("offset"), 16).bitwiseOR(F.col("partition").cast("long"))
    headers = [c for c in ("headers",) if c in records.columns]
    return records.select(msg_id.alias("msg_id"), "topic", F.col("timestamp").alias("publish_ts"),
                          F.col("key").alias("msg_key"), F.col("value").alias("msg_value"), *headers)


def kafka_message_stream(spark: SparkSession, servers: str, topic: str, profile: str = "replay") -> DataFrame:
    """A Kafka topic as a message stream with the log's columns.

    Profiles: ``replay`` starts at the earliest offset and fails on data
    loss; ``live`` starts at the latest offset and reads committed records
    only; ``preview`` starts at the earliest offset, reads committed
    records and carries the record headers.  Needs the Spark Kafka
    connector on the classpath.
    """
    profiles = {
        "replay": {"startingOffsets": "earliest", "failOnDataLoss": "true"},
        "live": {"startingOffsets": "latest", "kafka.isolation.level": "read_committed"},
        "preview": {"startingOffsets": "earliest", "kafka.isolation.level": "read_committed",
                    "includeHeaders": "true"},
    }
    options = {"kafka.bootstrap.servers": servers, "subscribe": topic, **profiles[profile]}
    return broker_messages(spark.readStream.format("kafka").options(**options).load())


def write_messages(encoded: DataFrame, folder: str, max_records_per_file: int = 500_000) -> None:
    """Write keyed messages (``key``, ``value`` text) as compressed JSON-lines files.

    Every message repeats all field names, so compression saves most of the space.
    Compressed files can't be read in parts, which is why their length is bounded.
    """
    encoded.write.mode("errorifexists").option("maxRecordsPerFile", max_records_per_file).json(folder, compression="gzip")


def read_messages(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema("key string, value string").json(folder)
