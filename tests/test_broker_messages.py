"""Records of a broker topic as messages of the log."""

from pyspark.sql import functions as F

from flightdeck.sources import messages
from flightdeck.sources.messages import MESSAGE_SCHEMA, broker_messages
from flightdeck.sources.tables import read_flights

RECORDS = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"


def test_message_ids_are_unique_across_partitions_and_ascend_within_each(spark):
    places = [(partition, offset) for partition in (0, 1, 65_535) for offset in (0, 1, 2, 1 << 40)]
    rows = [(None, f"{place}".encode(), "t", *place, None, 0) for place in places]
    found = broker_messages(spark.createDataFrame(rows, RECORDS))
    assert found.columns == MESSAGE_SCHEMA.fieldNames() and dict(found.dtypes)["msg_id"] == "bigint"
    ids = {bytes(r.msg_value).decode(): r.msg_id for r in found.collect()}
    assert len(set(ids.values())) == len(places)
    for partition in (0, 1, 65_535):
        own = [ids[f"{place}"] for place in places if place[0] == partition]
        assert own == sorted(own) and own[0] >= 0


def test_headers_are_kept_where_the_topic_is_read_with_them(spark):
    records = spark.createDataFrame([], RECORDS + ", headers array<struct<key: string, value: binary>>")
    assert broker_messages(records).columns[-1] == "headers"


def test_replayed_messages_take_little_space_in_files_of_bounded_length(spark, small_dir, tmp_path):
    encoded = messages.encode_messages(read_flights(spark, small_dir).limit(2000))
    folder = tmp_path / "messages"
    messages.write_messages(encoded, str(folder), max_records_per_file=500)
    files = list(folder.glob("part-*"))
    written = messages.read_messages(spark, str(folder))
    length = written.selectExpr("sum(octet_length(value))").first()[0]
    assert written.count() == 2000 and len(files) >= 4
    assert sum(file.stat().st_size for file in files) < length / 5


def test_fields_of_a_message_come_as_one_array_for_each_kind(spark):
    # Made-up messages: both spellings of the last field, NaN as number and text, and a broken one.
    texts = ['{"ORIGIN": "NaN", "YEAR": "2025.0", "DEP_DELAY": NaN, "DIV_AIRPORT_LANDings": 3}', '{"ORIGIN": "JFK", "DIV_AIRPORT_LANDINGS": 1}', "{broken"]
    log = spark.createDataFrame([(i, text.encode()) for i, text in enumerate(texts)], "msg_id long, msg_value binary").coalesce(1)
    fields = log.select(messages.message_fields(F.col("msg_value")).alias("f")).schema["f"].dataType
    assert [kind.dataType.typeName() for kind in fields] == ["array"] * 3
    found = messages.decode_messages(log).select("msg_id", "origin", "year", "dep_delay", "div_airport_landings").orderBy("msg_id").collect()
    assert [tuple(r) for r in found] == [(0, None, 2025, None, 3), (1, "JFK", None, None, 1), (2, None, None, None, None)]
