"""Streaming queries run to the end of a stored copy of the topic.

Each replays ``weather_messages`` as a stream with a catch-up trigger,
waits for it to drain and returns what the sink holds.  In production the
same jobs read the live topic with ``read_message_stream`` and a
processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.operators import live
from meteolake.operators.aggregates import disputed_hours, gold_drift, order_hourly
from meteolake.plans.topic import hourly_gold_from_messages, silver_from_messages
from meteolake.sources.tables import read_table
from meteolake.schemas import SILVER_STREAM_SCHEMA
from meteolake.session import new_work_dir, use_utc
from meteolake.sources.lake import read_folders
from meteolake.sources.messages import table_message_stream
from meteolake.streaming import gate, jobs, live as live_jobs

HOUR_KEY = ["city", "report_date", "report_hour"]


def _source(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    jobs.use_rocksdb_state(spark)
    return table_message_stream(spark, tables_dir)


def _drain(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_to_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver as the streaming ingest writes it (arrival = batch time)."""
    work = new_work_dir(spark, "stream-silver")
    _drain(jobs.stream_to_silver_job(_source(spark, tables_dir), f"{work}/silver",
                                     f"{work}/checkpoint", available_now=True))
    return read_folders(spark, f"{work}/silver", SILVER_STREAM_SCHEMA)


def monitor_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monitor's lines, consumed beside the Silver writer (fan-out)."""
    work = new_work_dir(spark, "stream-monitor")
    queries = jobs.fan_out(spark, lambda: _source(spark, tables_dir), f"{work}/silver",
                           f"{work}/monitor", f"{work}/checkpoints", available_now=True)
    for q in queries:
        _drain(q)
    return spark.read.parquet(f"{work}/monitor").select(
        "partition", "offset", "city", "temperature", "time_text", "line")


def stream_hourly_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current hourly Gold after the stream has consumed the whole topic."""
    work = new_work_dir(spark, "stream-gold")
    _drain(jobs.stream_hourly_gold_job(_source(spark, tables_dir), f"{work}/changes",
                                       f"{work}/checkpoint", available_now=True))
    current = jobs.latest_version(spark.read.parquet(f"{work}/changes"), HOUR_KEY)
    return order_hourly(current.select(
        "city", "report_date", "report_hour", "avg_temp", "max_temp", "min_temp",
        "max_humidity", "total_measurements", "current_sky"))


def stream_dedup_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = new_work_dir(spark, "stream-dedup")
    _drain(jobs.stream_dedup_silver_job(_source(spark, tables_dir), f"{work}/silver",
                                        f"{work}/checkpoint", available_now=True))
    return spark.read.parquet(f"{work}/silver").select(
        "city", "temperature", "humidity", "sky_condition", "actual_weather_time")


def stream_arrival_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = new_work_dir(spark, "stream-arrivals")
    _drain(jobs.stream_arrival_counts_job(_source(spark, tables_dir), f"{work}/changes",
                                          f"{work}/checkpoint", available_now=True))
    current = jobs.latest_version(spark.read.parquet(f"{work}/changes"), ["arrival_date"])
    return current.select("arrival_date", "messages", "kept", "late")


def stream_with_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message of the gated stream, with its minute and where the gate sent it."""
    work = new_work_dir(spark, "stream-gated")
    gated = gate.GatedStream(spark, f"{work}/silver", f"{work}/quarantine", f"{work}/verdicts", f"{work}/held")
    _drain(gated.start(_source(spark, tables_dir), f"{work}/checkpoint", available_now=True))
    gated.finish()
    return gated.routed_messages()


def stream_current_conditions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every city's latest observation, as served after the last message."""
    work = new_work_dir(spark, "stream-conditions")
    _drain(live_jobs.current_conditions_job(_source(spark, tables_dir), f"{work}/table", f"{work}/checkpoint",
                                            available_now=True))
    return live_jobs.read_served(spark, f"{work}/table", live.CONDITIONS).select(
        "city", "temperature", "humidity", "sky_condition", "actual_weather_time", "updated_at")


def silent_city_alarms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All silences of more than three hours that the stream has raised an alarm for."""
    work = new_work_dir(spark, "stream-silences")
    _drain(live_jobs.silent_city_job(_source(spark, tables_dir), f"{work}/table", f"{work}/alarms", f"{work}/checkpoint",
                                     available_now=True))
    return live.silences(live_jobs.read_served(spark, f"{work}/table", live.SPANS), live_jobs.QUIET)


def stream_gold_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours where the streamed hourly Gold differs from a batch rebuild.

    Both are computed from the topic.  Where an observation was reported with
    differing values, each may rightly keep another report, so such hours count
    only if they are missing or their numbers of measurements differ.
    """
    streamed = stream_hourly_gold(spark, tables_dir)
    messages = read_table(spark, tables_dir, "weather_messages")
    drift = gold_drift(streamed, hourly_gold_from_messages(messages))
    disputed = disputed_hours(silver_from_messages(messages))
    excused = F.col("in_stream") & F.col("in_batch") & ~F.array_contains("differs_in", "total_measurements")
    return drift.join(disputed, excused & drift["city"].eqNullSafe(disputed["city"])
                      & drift["report_hour"].eqNullSafe(disputed["hour"]), "left_anti")
