"""Parsing, flattening and reshaping of observations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteolake.functions import (
    date_parts, decode_utf8, epoch_to_timestamp, payload_fields,
)
from meteolake.schemas import PAYLOAD_SCHEMA

POSITION = ("partition", "offset")


def parse_documents(df: DataFrame, text: Column, keep: tuple[str, ...] = (),
                    keep_text: bool = False, schema: T.StructType = PAYLOAD_SCHEMA) -> DataFrame:
    """Parse JSON documents into the fields of ``schema``; no row dropped.

    A row that is not exactly one JSON object gets null in every field.  The
    parser reads a quoted ``"NaN"`` as a number; such a temperature is text and
    becomes null like any other text.
    """
    x = df.select(*keep, text.alias("_text")).select(*keep, "_text", payload_fields(F.col("_text"), schema))
    temperature = F.col("main.temp")
    odd = F.isnan(temperature) | (F.abs(temperature) == float("inf"))
    quoted = odd & F.col("_text").rlike(r'"temp"\s*:\s*"')
    main = F.when(quoted, F.col("main").withField("temp", F.lit(None).cast("double"))).otherwise(F.col("main"))
    extra = [F.col("_text")] if keep_text else []
    return x.withColumn("main", main).select(*keep, *extra, *schema.names)


def parse_messages(messages: DataFrame, keep: tuple[str, ...] = POSITION) -> DataFrame:
    """Decode every message into ``name, dt, main, weather, cod``; no row dropped.

    ``keep`` names message columns carried alongside (its position by default).
    """
    return parse_documents(messages, decode_utf8(F.col("value")), keep)


def filter_success(df: DataFrame, column: str = "cod", ok: int = 200) -> DataFrame:
    """Keep payloads whose status is ``ok``; a null status is dropped."""
    return df.filter(F.col(column) == ok)


def _first_description() -> Column:
    # get() is null for an empty or null list instead of failing.
    return F.get(F.col("weather"), 0).getField("description")


def flatten_observations(payloads: DataFrame, ingested_at: Column | None = None,
                         keep: tuple[str, ...] = ()) -> DataFrame:
    """Payload fields to Silver columns, stamping the arrival time.

    ``ingested_at`` defaults to the processing time of the (micro-)batch.
    """
    return payloads.select(
        *keep,
        F.col("name").alias("city"),
        F.col("main.temp").alias("temperature"),
        F.col("main.humidity").alias("humidity"),
        _first_description().alias("sky_condition"),
        epoch_to_timestamp(F.col("dt")).alias("actual_weather_time"),
        (ingested_at if ingested_at is not None else F.current_timestamp()).alias("ingested_at"),
    )


def flatten_raw_batch(payloads: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Batch form of ``flatten_observations``: time named ``observation_time``."""
    return payloads.select(
        *keep,
        F.col("name").alias("city"),
        F.col("main.temp").alias("temperature"),
        F.col("main.humidity").alias("humidity"),
        _first_description().alias("sky_condition"),
        epoch_to_timestamp(F.col("dt")).alias("observation_time"),
    )


def add_ingestion_partitions(df: DataFrame, ts: str = "ingested_at") -> DataFrame:
    """``year, month, day`` of the arrival time (the streaming Silver layout)."""
    return df.withColumns(date_parts(F.col(ts)))


def add_event_partitions(df: DataFrame, ts: str = "observation_time") -> DataFrame:
    """``year, month, day`` of the observation time (the batch Silver layout)."""
    return df.withColumns(date_parts(F.col(ts)))


def add_report_buckets(df: DataFrame, ts: str = "actual_weather_time") -> DataFrame:
    """``report_date`` and ``report_hour`` (UTC) of the observation time."""
    t = F.col(ts)
    return df.withColumns({"report_date": F.to_date(t),
                           "report_hour": F.date_trunc("hour", t)})


def add_full_date(df: DataFrame) -> DataFrame:
    """A real date from ``year, month, day``; null when any part is null."""
    return df.withColumn("full_date", F.try_make_timestamp(
        F.col("year"), F.col("month"), F.col("day"), F.lit(0), F.lit(0), F.lit(0)
    ).cast("date"))


def monitor_lines(payloads: DataFrame, keep: tuple[str, ...] = POSITION) -> DataFrame:
    """One readable line per message, never failing on missing fields.

    ``city | temperature°C | HH:mm:ss`` with placeholders "Unknown city",
    "??" and "no time" (also for ``dt`` 0).
    """
    city = F.coalesce(F.col("name"), F.lit("Unknown city"))
    temp = F.col("main.temp")
    dt = F.col("dt")
    time_text = F.when(dt.isNull() | (dt == 0), F.lit("no time")).otherwise(
        F.coalesce(F.date_format(epoch_to_timestamp(dt), "HH:mm:ss"), F.lit("no time")))
    temp_text = F.coalesce(temp.cast("string"), F.lit("??"))
    return payloads.select(
        *keep,
        city.alias("city"),
        temp.alias("temperature"),
        time_text.alias("time_text"),
        F.concat(city, F.lit(" | "), temp_text, F.lit("°C | "), time_text).alias("line"),
    )


def union_silver_feeds(stream: DataFrame, batch: DataFrame) -> DataFrame:
    """Both Silver feeds with the current column set and a ``feed`` label.

    Batch rows keep their observation-date parts and have no arrival time;
    humidity is widened to bigint in both.
    """
    cols = ["city", "temperature", "humidity", "sky_condition",
            "actual_weather_time", "ingested_at", "year", "month", "day"]
    s = stream.select(
        F.lit("stream").alias("feed"),
        *[F.col(c).cast("bigint").alias(c) if c == "humidity" else F.col(c) for c in cols])
    b = batch.select(
        F.lit("batch").alias("feed"),
        F.col("city"), F.col("temperature"), F.col("humidity").cast("bigint").alias("humidity"),
        F.col("sky_condition"), F.col("observation_time").alias("actual_weather_time"),
        F.lit(None).cast("timestamp").alias("ingested_at"),
        F.col("year"), F.col("month"), F.col("day"))
    return s.unionByName(b)
