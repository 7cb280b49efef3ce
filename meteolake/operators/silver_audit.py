"""Audits of Silver: repeats, conflicts, lateness, freshness and feed overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteolake.functions import seconds_between

T = "actual_weather_time"


def duplicate_conflicts(silver: DataFrame) -> DataFrame:
    """Observations reported more than once with disagreeing values.

    ``versions`` counts distinct (temperature, humidity, sky) triples with
    null equal to null and NaN equal to NaN (grouping semantics).
    """
    keyed = silver.filter(F.col("city").isNotNull() & F.col(T).isNotNull())
    g = keyed.groupBy("city", T).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct(F.struct("temperature", "humidity", "sky_condition")).alias("versions"),
        F.min("temperature").alias("min_temp"),
        F.max("temperature").alias("max_temp"),
    )
    return g.filter(F.col("versions") >= 2)


def duplicate_rate_by_city(silver: DataFrame) -> DataFrame:
    """Rows that repeat an observation time already present, per city."""
    g = silver.groupBy("city").agg(
        F.count(F.lit(1)).alias("row_count"),
        (F.count_distinct(T) + F.max(F.when(F.col(T).isNull(), 1).otherwise(0))).alias("observations"),
    )
    return g.withColumn("duplicate_rows", F.col("row_count") - F.col("observations")) \
        .withColumn("duplicate_share", F.col("duplicate_rows") / F.col("row_count")) \
        .withColumn("observations", F.col("observations").cast("bigint"))


def late_arrivals(silver: DataFrame) -> DataFrame:
    """Rows filed under an arrival date other than their observation date."""
    x = silver.filter(F.col(T).isNotNull()).select(
        F.make_date("year", "month", "day").alias("ingest_date"),
        F.to_date(T).alias("observation_date"),
        F.floor(seconds_between(F.col("ingested_at"), F.col(T))).alias("delay"))
    return x.filter(~F.col("ingest_date").eqNullSafe(F.col("observation_date"))).groupBy(
        "ingest_date", "observation_date").agg(
        F.count(F.lit(1)).alias("rows"), F.max("delay").cast("bigint").alias("max_delay_seconds"))


def city_freshness(silver: DataFrame) -> DataFrame:
    """Latest observation and arrival per city and its lag behind the feed.

    The feed's latest arrival is a scalar subquery evaluated once.
    """
    feed_latest = silver.select(F.max("ingested_at")).scalar()
    g = silver.filter(F.col("city").isNotNull()).groupBy("city").agg(
        F.max(T).alias("latest_observation"), F.max("ingested_at").alias("latest_ingestion"))
    return g.withColumn("lag_seconds", F.floor(
        seconds_between(feed_latest, F.col("latest_observation"))).cast("bigint"))


def feed_reconciliation(stream: DataFrame, batch: DataFrame) -> DataFrame:
    """Observation times per city-day seen by the stream feed, the batch feed or both.

    Both feeds are tagged and unioned, then one aggregation keyed on the
    observation finds where each was seen: no join.
    """
    s = stream.select("city", F.col(T).alias("t"), F.lit(1).alias("in_s"), F.lit(0).alias("in_b"))
    b = batch.select("city", F.col("observation_time").alias("t"), F.lit(0).alias("in_s"),
                     F.lit(1).alias("in_b"))
    obs = s.unionByName(b).filter(F.col("city").isNotNull() & F.col("t").isNotNull()) \
        .groupBy("city", "t").agg(F.max("in_s").alias("s"), F.max("in_b").alias("b"))
    return obs.groupBy("city", F.to_date("t").alias("obs_date")).agg(
        F.count_if((F.col("s") == 1) & (F.col("b") == 0)).alias("stream_only"),
        F.count_if((F.col("s") == 0) & (F.col("b") == 1)).alias("batch_only"),
        F.count_if((F.col("s") == 1) & (F.col("b") == 1)).alias("both"),
    )


def ingestion_lag_quantiles(silver: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50/90/99th percentiles of arrival delay per arrival day."""
    lag = seconds_between(F.col("ingested_at"), F.col(T))
    q = F.percentile_approx("lag", [0.5, 0.9, 0.99], accuracy)
    return silver.filter(F.col(T).isNotNull()).withColumn("lag", lag) \
        .groupBy("year", "month", "day").agg(F.count(F.lit(1)).alias("rows"), q.alias("q")) \
        .select("year", "month", "day", "rows", F.col("q")[0].alias("p50"),
                F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def duplicate_raw_documents(docs: DataFrame) -> DataFrame:
    """Bodies stored under two or more object keys."""
    g = docs.filter(~F.col("object_key").endswith("/") & F.col("body").isNotNull()
                    & (F.col("body") != "")).groupBy("body").agg(
        F.min("object_key").alias("first_key"),
        F.count(F.lit(1)).alias("copies"),
        F.max("object_key").alias("last_key"))
    return g.filter(F.col("copies") >= 2).select("first_key", "copies", "last_key")


def feed_outages(silver: DataFrame, min_hours: float = 3.0) -> DataFrame:
    """Stretches of more than ``min_hours`` without any observation of a city.

    Observation times are first reduced to the first and last time of each
    city-hour (partial aggregation); the gap after an hour is the distance
    from its last observation to the first one of the city's next hour with
    data.  The window therefore runs over city-hours, bounded by the
    calendar, yet the gaps are exact.
    """
    obs = silver.filter(F.col("city").isNotNull() & F.col(T).isNotNull())
    hours = obs.groupBy("city", F.date_trunc("hour", T).alias("hour")).agg(
        F.min(T).alias("first_t"), F.max(T).alias("last_t"))
    w = Window.partitionBy("city").orderBy("hour")
    gaps = hours.select("city", F.col("last_t").alias("outage_start"),
                        F.lead("first_t").over(w).alias("outage_end"))
    length = seconds_between(F.col("outage_end"), F.col("outage_start")) / 3600.0
    return gaps.filter(F.col("outage_end").isNotNull()).withColumn("hours", length) \
        .filter(F.col("hours") > min_hours)
