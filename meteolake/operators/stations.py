"""Where observations come from, and their weather by local calendar day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteolake.functions import decode_utf8, epoch_to_timestamp
from meteolake.operators.transforms import filter_success, parse_documents
from meteolake.schemas import STATION_SCHEMA

ARRIVAL = ("timestamp", "partition", "offset")


def _number(path: str) -> Column:
    """A number of the document; the parser also reads a quoted ``"NaN"`` as one, which is text."""
    value = F.col(path)
    odd = F.isnan(value) | (F.abs(value) == float("inf"))
    quoted = odd & F.col("_text").rlike(rf'"{path.split(".")[-1]}"\s*:\s*"')
    return F.when(~F.coalesce(quoted, F.lit(False)), value)


def station_messages(messages: DataFrame) -> DataFrame:
    """Status-200 messages of known stations, with their position and text."""
    docs = parse_documents(messages, decode_utf8(F.col("value")), ARRIVAL, keep_text=True, schema=STATION_SCHEMA)
    return filter_success(docs).where(F.col("id").isNotNull())


def city_registry(messages: DataFrame) -> DataFrame:
    """One row per station: name, country, place and time zone by its newest observation.

    All of these come from one message, so a late message of an older
    observation changes nothing.  Messages without a name are left out.
    """
    newest = F.max_by(
        F.struct("name", F.col("sys.country").alias("country"), _number("coord.lat").alias("latitude"),
                 _number("coord.lon").alias("longitude"), F.col("timezone").alias("utc_offset_seconds")),
        F.struct("dt", *ARRIVAL))
    return station_messages(messages).where("name != ''").groupBy(F.col("id").alias("city_id")).agg(
        newest.alias("newest"), F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen")) \
        .select("city_id", "newest.*", "first_seen", "last_seen")


def local_daily_weather(messages: DataFrame) -> DataFrame:
    """Weather per station and day of its own time zone, each observation counted once.

    Of messages about the same observation the last to arrive counts.
    Temperatures beyond 70 degrees either way are left out as faulty.
    """
    temperature, wind = F.col("main.temp"), _number("wind.speed")
    day = F.to_date(epoch_to_timestamp(F.try_add("dt", F.col("timezone").cast("long"))))
    measures = F.struct(
        day.alias("local_date"), F.when(temperature.between(-70, 70), temperature).alias("temp"),
        F.col("main.humidity").alias("humidity"), F.col("main.pressure").alias("pressure"),
        F.when(~F.isnan(wind), wind).alias("wind"), "visibility")
    seen = station_messages(messages).where("dt is not null and timezone is not null") \
        .groupBy(F.col("id").alias("city_id"), "dt").agg(F.max_by(measures, F.struct(*ARRIVAL)).alias("last")) \
        .select("city_id", "last.*")
    days = seen.groupBy("city_id", "local_date").agg(
        F.count("*").alias("observations"), F.min("temp").alias("min_temp"), F.max("temp").alias("max_temp"),
        F.avg("temp").alias("mean_temp"), F.avg("humidity").alias("mean_humidity"),
        F.avg("pressure").alias("mean_pressure"), F.max("wind").alias("max_wind_speed"),
        F.min("visibility").alias("min_visibility"))
    names = city_registry(messages).select("city_id", F.col("name").alias("city"))
    return days.join(names, "city_id", "left").select("city_id", "local_date", "city", *days.columns[2:])
