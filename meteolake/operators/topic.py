"""Audits of the raw topic: drops, offset gaps and redeliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake.functions import decode_utf8, is_json_object, top_level_text
from meteolake.operators.transforms import parse_documents


def dropped_messages(messages: DataFrame) -> DataFrame:
    """Messages the Silver stream drops (parsed ``cod`` is not 200), with why.

    ``reason`` is "unparseable" when the value is not one JSON object, else
    "bad_status"; ``status_text`` is the top-level ``cod`` as text.
    """
    parsed = parse_documents(messages, decode_utf8(F.col("value")), ("partition", "offset"),
                             keep_text=True)
    # The validity check and the status text are computed for dropped rows only.
    dropped = parsed.filter(~F.coalesce(F.col("cod") == 200, F.lit(False)))
    ok = is_json_object(F.col("_text"))
    return dropped.select(
        "partition", "offset",
        F.when(ok, F.lit("bad_status")).otherwise(F.lit("unparseable")).alias("reason"),
        F.when(ok, top_level_text(F.col("_text"), "cod")).alias("status_text"),
    )


def offset_gaps(messages: DataFrame) -> DataFrame:
    """Per topic partition: offset range, rows and offsets missing in it."""
    return messages.groupBy("topic", "partition").agg(
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("offset").alias("_distinct"),
    ).select("topic", "partition", "min_offset", "max_offset", "messages",
             (F.col("max_offset") - F.col("min_offset") + 1 - F.col("_distinct")).alias("missing"))


def redelivered_messages(messages: DataFrame) -> DataFrame:
    """Values delivered more than once, byte for byte; missing values count as equal.

    Grouping on the exact bytes is one partial-then-final aggregation, so the
    copies of a value are counted on the map side before they are shuffled.
    """
    g = messages.groupBy("value").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min(F.struct("partition", "offset")).alias("first"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )
    return g.filter(F.col("copies") >= 2).select(
        F.col("first.partition").alias("partition"), F.col("first.offset").alias("offset"),
        "copies", "first_seen", "last_seen")


def arrival_counts(payload_rows: DataFrame, late_seconds: int = 3600) -> DataFrame:
    """Messages per UTC arrival date: all, kept (cod 200) and late kept ones."""
    kept = F.coalesce(F.col("cod") == 200, F.lit(False))
    # Compared in microseconds: a message 3600.5 s after its observation is late.
    late = kept & F.col("dt").isNotNull() & (
        F.unix_micros(F.col("timestamp")) - F.col("dt") * 1_000_000 > late_seconds * 1_000_000)
    return payload_rows.groupBy(F.to_date("timestamp").alias("arrival_date")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(kept).alias("kept"),
        F.count_if(late).alias("late"),
    )
