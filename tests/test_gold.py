"""Hourly and daily Gold and the dashboard figures on hand-computed rows."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

import rows
from meteolake.operators.aggregates import daily_stats, dedup_observations, order_daily
from meteolake.operators.transforms import union_silver_feeds


def test_dedup_is_idempotent_and_keeps_an_input_row(spark):
    s = rows.golden_silver(spark)
    once = dedup_observations(s)
    twice = dedup_observations(once)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    assert once.count() == 6
    assert set(map(tuple, once.collect())) <= set(map(tuple, s.collect()))


def test_dedup_treats_null_keys_as_equal(spark):
    s = rows.golden_silver(spark).withColumn("city", F.lit(None).cast("string")) \
        .withColumn("actual_weather_time", F.lit(None).cast("timestamp"))
    assert dedup_observations(s).count() == 1


def _daily(spark):
    batch = spark.createDataFrame([], "city string, temperature double, humidity bigint, sky_condition string, "
                                      "observation_time timestamp, year int, month int, day int")
    return daily_stats(union_silver_feeds(rows.golden_silver(spark), batch))


def test_daily_gold_golden(spark):
    got = [(r.city, r.year, r.month, r.day, r.avg_temp, r.max_temp, r.min_temp, r.avg_humidity,
            r.measurements_count) for r in order_daily(_daily(spark)).collect()]
    assert got == [
        ("Kyiv", 2024, 1, 1, 7.95, 12.0, -3.5, 62.0, 5),
        ("Lviv", 2024, 1, 1, 4.0, 4.0, 4.0, 90.0, 1),
        ("Lviv", 2024, 1, 2, 6.0, 6.0, 6.0, 40.0, 1),
    ]
