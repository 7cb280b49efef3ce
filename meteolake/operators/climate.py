"""Climate analytics over Silver readings.

A *reading* is a distinct ``(city, actual_weather_time, temperature)`` with
none null and a finite temperature within -70..70: re-polled repeats count
once and a revised temperature is another reading.  Dates and hours are UTC.

Per-city sequence work (runs, gaps, spells) is done at hour or day grain
wherever the question allows, so a window partition holds one row per hour
or day of a city, bounded by the calendar rather than by data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteolake.functions import mean_of, plausible_temperature

T = "actual_weather_time"


def readings(silver: DataFrame) -> DataFrame:
    """Distinct plausible readings (partial aggregation collapses repeats)."""
    return silver.select("city", T, "temperature").filter(
        F.col("city").isNotNull() & F.col(T).isNotNull() & plausible_temperature()
    ).distinct()


def daily_temperature_range(r: DataFrame) -> DataFrame:
    return r.groupBy("city", F.to_date(T).alias("obs_date")).agg(
        F.min("temperature").alias("min_temp"),
        F.max("temperature").alias("max_temp"),
        F.count(F.lit(1)).alias("readings"),
    ).withColumn("temp_range", F.col("max_temp") - F.col("min_temp")).select(
        "city", "obs_date", "min_temp", "max_temp", "temp_range", "readings")


def city_daily_extremes(r: DataFrame) -> DataFrame:
    """Hottest and coldest reading of each city, with the earliest such date."""
    day = F.unix_date(F.to_date(T))
    agg = r.groupBy("city").agg(
        F.max(F.struct(F.col("temperature").alias("t"), (-day).alias("d"))).alias("hot"),
        F.min(F.struct(F.col("temperature").alias("t"), day.alias("d"))).alias("cold"),
    )
    return agg.select(
        "city",
        F.date_from_unix_date(-F.col("hot.d")).alias("hottest_day"),
        F.col("hot.t").alias("hottest_temp"),
        F.date_from_unix_date(F.col("cold.d")).alias("coldest_day"),
        F.col("cold.t").alias("coldest_temp"),
    )


def city_day_means(r: DataFrame) -> DataFrame:
    return r.groupBy("city", F.to_date(T).alias("obs_date")).agg(
        mean_of("temperature").alias("mean_temp"), F.count(F.lit(1)).alias("readings"))


def warmest_cities_per_day(r: DataFrame, top: int = 10) -> DataFrame:
    """Top ``top`` cities per date by mean temperature (ties by city).

    A rank filter over a window lets Spark limit each date's rows before the
    shuffle (window group limit), so only ``top`` rows per date and map task
    move.
    """
    w = Window.partitionBy("obs_date").orderBy(F.col("mean_temp").desc(), F.col("city").asc())
    return city_day_means(r).withColumn("rank", F.row_number().over(w)) \
        .filter(F.col("rank") <= top) \
        .select("obs_date", F.col("rank").cast("int").alias("rank"), "city", "mean_temp")


def missing_hours(r: DataFrame) -> DataFrame:
    """Hours 0-23 without a reading per city and date.

    Hours are folded into a 24-bit mask with ``bit_or``: a fixed-width
    aggregate that Spark hash-aggregates partially on the map side.
    """
    mask = r.groupBy("city", F.to_date(T).alias("obs_date")).agg(
        F.expr(f"bit_or(shiftleft(1, hour(`{T}`)))").alias("mask"))
    return mask.select(
        "city", "obs_date",
        F.bit_count("mask").cast("int").alias("covered_hours"),
        F.expr("filter(sequence(0, 23), h -> ((mask >> h) & 1) = 0)").alias("missing"),
    )


def stuck_sensor_runs(r: DataFrame, min_length: int = 6) -> DataFrame:
    """Maximal runs of consecutive readings with the same temperature.

    Readings are ordered per city by time, then temperature.  Runs are found
    inside each city-hour (a bounded window partition), then runs touching an
    hour boundary are stitched across consecutive non-empty hours at
    city-hour grain, which is bounded by the calendar.  No task ever holds
    all readings of a city.
    """
    chunk = F.date_trunc("hour", F.col(T))
    x = r.withColumn("chunk", chunk)
    w_all = Window.partitionBy("city", "chunk").orderBy(T, "temperature")
    w_val = Window.partitionBy("city", "chunk", "temperature").orderBy(T)
    x = x.withColumn("rn", F.row_number().over(w_all)) \
         .withColumn("isl", F.col("rn") - F.row_number().over(w_val)) \
         .withColumn("n_chunk", F.count(F.lit(1)).over(Window.partitionBy("city", "chunk")))
    runs = x.groupBy("city", "chunk", "temperature", "isl").agg(
        F.min(T).alias("run_start"), F.max(T).alias("run_end"),
        F.count(F.lit(1)).alias("readings"),
        F.min("rn").alias("first_rn"), F.max("rn").alias("last_rn"),
        F.first("n_chunk").alias("n_chunk"),
    ).withColumn("is_first", F.col("first_rn") == 1) \
     .withColumn("is_last", F.col("last_rn") == F.col("n_chunk"))
    inner = runs.filter(~F.col("is_first") & ~F.col("is_last"))
    edge = runs.filter(F.col("is_first") | F.col("is_last"))
    # Stitch boundary runs: each continues the previous boundary run when that
    # one ends its hour, this one starts the next non-empty hour and the
    # temperatures agree.
    we = Window.partitionBy("city").orderBy("run_start", "first_rn")
    edge = edge.withColumn("prev_last", F.lag("is_last").over(we)) \
               .withColumn("prev_temp", F.lag("temperature").over(we)) \
               .withColumn("prev_chunk", F.lag("chunk").over(we))
    cont = (F.coalesce(F.col("prev_last"), F.lit(False)) & F.col("is_first")
            & (F.col("prev_temp") == F.col("temperature")) & (F.col("prev_chunk") != F.col("chunk")))
    edge = edge.withColumn("grp", F.sum(F.when(cont, 0).otherwise(1)).over(
        we.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    stitched = edge.groupBy("city", "grp").agg(
        F.min("run_start").alias("run_start"), F.max("run_end").alias("run_end"),
        F.sum("readings").alias("readings"), F.first("temperature").alias("temperature"))
    allruns = inner.select("city", "run_start", "run_end", "readings", "temperature") \
        .unionByName(stitched.select("city", "run_start", "run_end", "readings", "temperature"))
    return allruns.filter(F.col("readings") >= min_length) \
        .withColumn("readings", F.col("readings").cast("bigint"))


def sky_condition_mix(silver: DataFrame) -> DataFrame:
    """Share of each sky condition in a city-month (distinct observations)."""
    obs = silver.select("city", T, "sky_condition").filter(
        F.col("city").isNotNull() & F.col(T).isNotNull() & F.col("sky_condition").isNotNull()
    ).distinct()
    counts = obs.groupBy("city", F.year(T).alias("year"), F.month(T).alias("month"),
                         "sky_condition").agg(F.count(F.lit(1)).alias("observations"))
    w = Window.partitionBy("city", "year", "month")
    return counts.withColumn("share", F.col("observations") / F.sum("observations").over(w))


def monthly_city_climate(r: DataFrame) -> DataFrame:
    return r.groupBy("city", F.year(T).alias("year"), F.month(T).alias("month")).agg(
        F.count(F.lit(1)).alias("readings"),
        mean_of("temperature").alias("mean_temp"),
        F.min("temperature").alias("min_temp"),
        F.max("temperature").alias("max_temp"),
        F.stddev_samp("temperature").alias("stddev_temp"),
    )


def temperature_outliers(r: DataFrame, min_readings: int = 10, sigmas: float = 3.0) -> DataFrame:
    """Readings more than ``sigmas`` standard deviations from their city-month mean.

    The city-month statistics are one row per city and month; joining them
    back is left to adaptive execution (broadcast when small, skew-split
    sort-merge otherwise).
    """
    # Stating the join keys' non-null filter up front keeps both uses of
    # ``keyed`` identical, so the deduplicating shuffle is computed once and
    # reused instead of running twice.
    keyed = r.withColumns({"year": F.year(T), "month": F.month(T)}).filter(
        F.col("year").isNotNull() & F.col("month").isNotNull())
    stats = keyed.groupBy("city", "year", "month").agg(
        F.count(F.lit(1)).alias("n"),
        mean_of("temperature").alias("month_mean"),
        F.stddev_samp("temperature").alias("month_stddev"),
    ).filter((F.col("n") >= min_readings) & (F.col("month_stddev") > 0))
    j = keyed.join(stats, ["city", "year", "month"])
    dev = F.col("temperature") - F.col("month_mean")
    return j.filter(F.abs(dev) > sigmas * F.col("month_stddev")).select(
        "city", T, "temperature", "month_mean", "month_stddev",
        (dev / F.col("month_stddev")).alias("z"))


def humidity_temperature_correlation(silver: DataFrame) -> DataFrame:
    pairs = silver.select("city", T, "temperature", "humidity").filter(
        F.col("city").isNotNull() & F.col(T).isNotNull() & F.col("humidity").isNotNull()
        & plausible_temperature()).distinct()
    return pairs.groupBy("city").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.corr("temperature", F.col("humidity").cast("double")).alias("correlation"),
    ).withColumn("correlation", F.when(~F.isnan("correlation"), F.col("correlation")))


def hourly_rollup(r: DataFrame) -> DataFrame:
    """Counts and means at city-date-hour, city-date, city and overall level.

    One ``rollup`` (an Expand feeding one partial aggregation), so even the
    single overall group is summed on the map side first.
    """
    keyed = r.withColumns({"obs_date": F.to_date(T), "obs_hour": F.hour(T)})
    out = keyed.rollup("city", "obs_date", "obs_hour").agg(
        F.grouping_id().alias("gid"),
        F.count(F.lit(1)).alias("readings"),
        mean_of("temperature").alias("mean_temp"),
    )
    level = F.when(F.col("gid") == 0, 0).when(F.col("gid") == 1, 1) \
        .when(F.col("gid") == 3, 2).otherwise(3)
    return out.select(level.cast("int").alias("level"), "city", "obs_date", "obs_hour",
                      "readings", "mean_temp")


def diurnal_profile(r: DataFrame) -> DataFrame:
    return r.groupBy("city", F.hour(T).alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("readings"),
        mean_of("temperature").alias("mean_temp"),
        F.min("temperature").alias("min_temp"),
        F.max("temperature").alias("max_temp"),
    )


def city_day_extremes(r: DataFrame) -> DataFrame:
    return r.groupBy("city", F.to_date(T).alias("obs_date")).agg(
        F.min("temperature").alias("day_min"), F.max("temperature").alias("day_max"))


def frost_days_per_month(r: DataFrame) -> DataFrame:
    days = city_day_extremes(r)
    return days.groupBy("city", F.year("obs_date").alias("year"), F.month("obs_date").alias("month")).agg(
        F.count(F.lit(1)).cast("int").alias("days_observed"),
        F.count_if(F.col("day_min") < 0.0).cast("int").alias("frost_days"),
    )


def heat_wave_spells(r: DataFrame, threshold: float = 30.0, min_days: int = 3) -> DataFrame:
    """Runs of consecutive hot dates (daily maximum >= ``threshold``).

    Works at city-day grain: consecutive dates share ``date - row_number``.
    """
    hot = city_day_extremes(r).filter(F.col("day_max") >= threshold)
    w = Window.partitionBy("city").orderBy("obs_date")
    hot = hot.withColumn("grp", F.date_sub(F.col("obs_date"), F.row_number().over(w).cast("int")))
    spells = hot.groupBy("city", "grp").agg(
        F.min("obs_date").alias("spell_start"), F.max("obs_date").alias("spell_end"),
        F.count(F.lit(1)).cast("int").alias("days"), F.max("day_max").alias("peak_temp"))
    return spells.filter(F.col("days") >= min_days).drop("grp")


def city_hour_means(r: DataFrame) -> DataFrame:
    return r.groupBy("city", F.date_trunc("hour", T).alias("report_hour")).agg(
        mean_of("temperature").alias("hour_mean"))


def sudden_temperature_jumps(r: DataFrame, limit: float = 10.0) -> DataFrame:
    """Hour-to-hour changes of the hourly mean beyond ``limit`` degrees.

    The previous hour is found by an equi-join on ``hour - 1h``: no ordering
    of a city's history is needed.
    """
    h = city_hour_means(r)
    prev = h.select("city", (F.col("report_hour") + F.expr("INTERVAL 1 HOUR")).alias("report_hour"),
                    F.col("hour_mean").alias("previous_mean"))
    j = h.join(prev, ["city", "report_hour"])
    change = F.col("hour_mean") - F.col("previous_mean")
    return j.select("city", "report_hour", "previous_mean", "hour_mean", change.alias("change")) \
        .filter(F.abs(F.col("change")) > limit)


def gap_filled_hourly_series(r: DataFrame) -> DataFrame:
    """Every hour from each city's first to last reading hour.

    Hours with readings carry their mean; each gap between two reading hours
    is generated from that pair and filled by linear interpolation in time.
    The window runs over city-hours, bounded by the calendar.  A gap is
    generated in blocks of a day: the blocks are spread over tasks before
    their hours are generated, so a long gap neither builds one huge array
    nor lands in one task.
    """
    h = city_hour_means(r)
    w = Window.partitionBy("city").orderBy("report_hour")
    pairs = h.withColumn("next_hour", F.lead("report_hour").over(w)) \
             .withColumn("next_mean", F.lead("hour_mean").over(w))
    observed = pairs.select("city", "report_hour", F.col("hour_mean").alias("temp"),
                            F.lit(False).alias("filled"))
    span = ((F.unix_seconds("next_hour") - F.unix_seconds("report_hour")) / 3600).cast("bigint")
    gaps = pairs.filter(F.col("next_hour") > F.col("report_hour") + F.expr("INTERVAL 1 HOUR")) \
        .withColumn("span", span)
    blocks = gaps.withColumn("block", F.explode(F.sequence(F.lit(0).cast("bigint"),
                                                           F.expr("(span - 2) div 24")))) \
        .repartition("city", "report_hour", "block")
    hours = blocks.withColumn("k", F.explode(F.sequence(
        F.col("block") * 24 + 1, F.least(F.col("block") * 24 + 24, F.col("span") - 1))))
    filled = hours.select(
        "city",
        F.timestamp_seconds(F.unix_seconds("report_hour") + F.col("k") * 3600).alias("report_hour"),
        (F.col("hour_mean") + (F.col("next_mean") - F.col("hour_mean")) * F.col("k") / F.col("span"))
        .alias("temp"),
        F.lit(True).alias("filled"))
    return observed.unionByName(filled)


def approx_daily_city_count(r: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Readings per date (exact) and distinct cities (HLL sketch).

    A mergeable HLL sketch (about 1.6% relative standard error with
    ``lg_config_k=12``) that keeps small sets as exact lists of hashed
    values, so a day with few cities is counted exactly.  Sketches skip
    empty strings, hence the prefix.
    """
    return r.groupBy(F.to_date(T).alias("obs_date")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("c"), "city"), lg_config_k)).alias("cities"))


def approx_city_month_quantiles(r: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 95th percentile per city-month (mergeable quantile sketch)."""
    q = F.percentile_approx("temperature", [0.5, 0.95], accuracy)
    return r.groupBy("city", F.year(T).alias("year"), F.month(T).alias("month")).agg(
        F.count(F.lit(1)).alias("readings"), q.alias("q")
    ).select("city", "year", "month", "readings",
             F.col("q")[0].alias("median_temp"), F.col("q")[1].alias("p95_temp"))
