"""What the live stream tells of running operations: disrupted airports and aircraft that come in late.

Both jobs allow for messages that arrive days late.  Watermarks of ten days bound
what a stream remembers, and what a late message changes is settled when the
stored results are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightdeck.functions.schedule import calendar_day, scheduled_arrival, scheduled_departure
from flightdeck.sources.messages import LIVE_TOPIC, decode_messages

HORIZON = "10 days"
DELAYED_MINUTES = 15
GAP_MINUTES = 60
LONGEST_TURNAROUND = "INTERVAL 24 HOURS"


def timed_flights(messages: DataFrame) -> DataFrame:
    """Live flights with a fingerprint of their message and scheduled ``departs`` and ``arrives`` timestamps."""
    live = messages.where(F.col("topic") == LIVE_TOPIC).withColumn("message", F.sha2("msg_value", 256))
    flights = decode_messages(live, keep=["msg_id", "message"]).withColumn("day", calendar_day())
    return flights.withColumns({
        "departs": F.timestamp_seconds(scheduled_departure(F.col("day")) * 60),
        "arrives": F.timestamp_seconds(scheduled_arrival(F.col("day")) * 60)})


def delayed_departures(messages: DataFrame) -> DataFrame:
    """Per message once: origin, moment and delay of each departure that was late by 15 minutes or more."""
    late = timed_flights(messages).where(f"origin IS NOT NULL AND dep_delay >= {DELAYED_MINUTES}")
    moment = F.timestamp_micros((F.unix_micros("departs") + F.round(F.col("dep_delay") * 60_000_000)).cast("long"))
    moments = late.select("message", "origin", moment.alias("moment"), "dep_delay").where("moment IS NOT NULL")
    return moments.withWatermark("moment", HORIZON).dropDuplicates(["message", "moment"]).drop("message")


def summed_departures(departures: DataFrame) -> DataFrame:
    """Delayed departures added up where they fall on the same moment, so a busy airport is no longer than a clock."""
    return departures.groupBy("origin", "moment").agg(
        F.count("*").alias("departures"), F.sum("dep_delay").alias("minutes"), F.max("dep_delay").alias("worst"))


def disruption_episodes(summed: DataFrame, gap: int = GAP_MINUTES) -> DataFrame:
    """Delayed departures of an origin that follow each other by at most ``gap`` minutes, as one episode each."""
    order = Window.partitionBy("origin").orderBy("moment")
    apart = F.coalesce(F.unix_micros("moment") - F.unix_micros(F.lag("moment").over(order)) > gap * 60_000_000, F.lit(True))
    numbered = summed.withColumn("first", apart.cast("int")).withColumn("episode", F.sum("first").over(order))
    return numbered.groupBy("origin", "episode").agg(
        F.min("moment").alias("started_at"), F.max("moment").alias("ended_at"), F.sum("departures").alias("delayed_departures"),
        F.sum("minutes").alias("delay_minutes"), F.max("worst").alias("worst_delay")).drop("episode")


def turnarounds(messages: DataFrame) -> DataFrame:
    """Each arrival paired with the departures of its aircraft from the same airport in the next 24 hours.

    Both sides are forgotten once no flight within the horizon can match them.
    A nearer departure that is reported later just adds a pair.
    """
    flights = timed_flights(messages)
    arrivals = flights.where("arr_delay IS NOT NULL").select(
        F.col("msg_id").alias("inbound_id"), "message", "tail_num", F.col("dest").alias("airport"), "arrives", "arr_delay").withWatermark("arrives", HORIZON)
    departures = flights.select(
        F.col("msg_id").alias("outbound_id"), F.col("tail_num").alias("next_tail"), F.col("origin").alias("next_origin"), "departs").withWatermark("departs", HORIZON)
    return arrivals.join(departures, F.expr(
        f"tail_num = next_tail AND airport = next_origin AND departs > arrives AND departs <= arrives + {LONGEST_TURNAROUND}")).drop("next_tail", "next_origin")


def next_departures(pairs: DataFrame) -> DataFrame:
    """The next departure of each arrival, with the planned time on the ground and what the delay leaves of it.

    Messages delivered more than once count under their smallest id.
    """
    nearest = pairs.groupBy("message").agg(
        F.min("inbound_id").alias("inbound_id"), F.min(F.struct("departs", "outbound_id")).alias("next"),
        *[F.first(c).alias(c) for c in ("tail_num", "airport", "arrives", "arr_delay")])
    planned = F.expr("(unix_seconds(next.departs) - unix_seconds(arrives)) div 60")
    return nearest.select("inbound_id", "next.outbound_id", "tail_num", "airport", planned.alias("planned_minutes"), (planned - F.col("arr_delay")).alias("left_minutes"))
