"""What is known of each city right now: its latest observation, its silences.

Both are kept as tables that can absorb further messages at any time and in
any order, and always equal what all messages together would give.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteolake.operators.transforms import filter_success, flatten_observations, parse_messages

CONDITIONS = ("city string, temperature double, humidity int, sky_condition string, actual_weather_time timestamp, "
              "updated_at timestamp, partition int, offset long")
_NEWEST = ("actual_weather_time", "updated_at", "partition", "offset")
_VALUES = ("temperature", "humidity", "sky_condition")

SPANS = "city string, first_at timestamp, last_at timestamp"


def observed_conditions(messages: DataFrame) -> DataFrame:
    """Status-200 messages of a named city and a known time, as ``CONDITIONS``."""
    payloads = filter_success(parse_messages(messages, keep=("timestamp", "partition", "offset")))
    rows = flatten_observations(payloads, F.col("timestamp"), keep=("partition", "offset"))
    return rows.where("city != '' AND actual_weather_time IS NOT NULL").select(
        "city", *_VALUES, "actual_weather_time", F.col("ingested_at").alias("updated_at"), "partition", "offset")


def latest_conditions(conditions: DataFrame) -> DataFrame:
    """One row per city: its latest observation, as reported last.

    All values come from one message, missing ones included.  The result can be
    joined to further rows and reduced again.
    """
    latest = conditions.groupBy("city").agg(F.max(F.struct(*_NEWEST, *_VALUES)).alias("latest"))
    return latest.select("city", *[f"latest.{c}" for c in (*_VALUES, *_NEWEST)])


def message_spans(messages: DataFrame) -> DataFrame:
    """First and last message per city and hour; messages of no city count for the null city.

    An hour holds no silence of interest, so a city with very many messages is
    reduced before the shuffle.
    """
    rows = parse_messages(messages, keep=("timestamp",))
    city = F.when((F.col("cod") == 200) & (F.col("name") != ""), F.col("name"))
    return rows.groupBy(city.alias("city"), F.date_trunc("hour", "timestamp").alias("hour")) \
        .agg(F.min("timestamp").alias("first_at"), F.max("timestamp").alias("last_at")).drop("hour")


def joined_spans(spans: DataFrame, quiet: str) -> DataFrame:
    """Spans of each city that lie no more than ``quiet`` apart, joined to one."""
    order = Window.partitionBy("city").orderBy("first_at", "last_at")
    before = F.max("last_at").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("first_at") > before + F.expr(f"INTERVAL {quiet}"), F.lit(True))
    numbered = spans.withColumn("opens", opens.cast("int")).withColumn("number", F.sum("opens").over(order))
    return numbered.groupBy("city", "number").agg(
        F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at")).drop("number")


def silences(spans: DataFrame, quiet: str) -> DataFrame:
    """Silences of more than ``quiet`` between and after the joined spans of each city.

    A silence that lasts counts once any message, of whatever city, is later
    than its alarm.
    """
    clock = spans.agg(F.max("last_at"))
    resumed = F.lead("first_at").over(Window.partitionBy("city").orderBy("first_at"))
    return spans.where("city IS NOT NULL").select(
        "city", F.col("last_at").alias("last_message_at"),
        (F.col("last_at") + F.expr(f"INTERVAL {quiet}")).alias("alarm_at"), resumed.alias("resumed_at")) \
        .where(F.col("alarm_at") < clock.scalar())
