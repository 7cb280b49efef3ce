"""Iterative three-sigma clipping and a next-day forecast over daily means."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteolake.functions import mean_of
from meteolake.session import cut_lineage

T = "actual_weather_time"


def robust_city_normals(r: DataFrame, sigmas: float = 3.0, min_readings: int = 3) -> DataFrame:
    """Per city and calendar month: mean and spread after repeated clipping.

    Each round computes the mean and sample standard deviation of the
    remaining readings of every still-changing group and removes readings
    more than ``sigmas`` deviations away.  A group is final once a round
    removes nothing or fewer than ``min_readings`` remain; final groups
    leave the loop, so later rounds only touch groups still changing.  Each
    round is one aggregation and one join, and the surviving readings are
    checkpointed to keep the plan short.  The loop on the driver only looks
    at whether anything is left to do.
    """
    keys = ["city", "month"]
    live = r.select("city", F.month(T).alias("month"), T, "temperature")
    initial = live.groupBy(*keys).agg(F.count(F.lit(1)).alias("n0"))
    done = []
    for rnd in itertools.count(1):  # ends, as every further round removes a reading
        stats = live.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("n"),
            F.avg("temperature").alias("mu"),
            F.stddev_samp("temperature").alias("sd"))
        joined = live.join(stats, keys)
        flag = (F.col("n") >= min_readings) & \
            F.coalesce(F.abs(F.col("temperature") - F.col("mu")) > sigmas * F.col("sd"), F.lit(False))
        joined = joined.withColumn("out", flag)
        removed = joined.groupBy(*keys).agg(F.count_if("out").alias("removed"))
        removed = cut_lineage(removed)
        final_keys = removed.filter(F.col("removed") == 0).select(*keys)
        done.append(live.join(final_keys, keys, "left_semi")
                    .withColumn("rounds", F.lit(rnd - 1)))
        changing = removed.filter(F.col("removed") > 0).select(*keys)
        if changing.isEmpty():
            break
        live = cut_lineage(joined.filter(~F.col("out")).select("city", "month", T, "temperature")
                           .join(changing, keys, "left_semi"))
    kept = done[0]
    for part in done[1:]:
        kept = kept.unionByName(part)
    final = kept.groupBy(*keys).agg(
        mean_of("temperature").alias("mean_temp"),
        F.stddev_samp("temperature").alias("stddev_temp"),
        F.count(F.lit(1)).alias("kept"),
        F.max("rounds").cast("int").alias("rounds"))
    return final.join(initial, keys).select(
        "city", "month", "mean_temp", "stddev_temp", "kept",
        (F.col("n0") - F.col("kept")).alias("dropped"), "rounds")


def next_day_forecast(daily_means: DataFrame, window_days: int = 7,
                      weight_last: float = 0.6) -> DataFrame:
    """Forecast each city's next-day mean temperature.

    The forecast blends persistence (the latest daily mean) with the mean of
    the last ``window_days`` observed days.  The same rule is replayed over
    each city's history to report its one-day-ahead mean absolute error next
    to that of plain persistence.  The window runs over city-days, bounded
    by the calendar.
    """
    w = Window.partitionBy("city").orderBy("obs_date")
    recent = w.rowsBetween(-(window_days - 1), Window.currentRow)
    d = daily_means.withColumn("recent_mean", F.avg("mean_temp").over(recent)) \
        .withColumn("forecast", weight_last * F.col("mean_temp")
                    + (1 - weight_last) * F.col("recent_mean")) \
        .withColumn("next_date", F.lead("obs_date").over(w)) \
        .withColumn("next_mean", F.lead("mean_temp").over(w)) \
        .withColumn("rn_desc", F.row_number().over(
            Window.partitionBy("city").orderBy(F.col("obs_date").desc())))
    one_ahead = F.col("next_date") == F.date_add("obs_date", 1)
    err = F.when(one_ahead, F.abs(F.col("forecast") - F.col("next_mean")))
    err_p = F.when(one_ahead, F.abs(F.col("mean_temp") - F.col("next_mean")))
    scores = d.groupBy("city").agg(
        F.count(F.lit(1)).alias("history_days"),
        F.avg(err).alias("backtest_mae"),
        F.avg(err_p).alias("persistence_mae"))
    last = d.filter(F.col("rn_desc") == 1).select(
        "city", F.col("obs_date").alias("last_date"),
        F.date_add("obs_date", 1).alias("forecast_date"),
        F.col("forecast").alias("forecast_temp"))
    return last.join(scores, "city")
