"""Deduplication, hourly and daily Gold statistics and their orderings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteolake.functions import mean_of
from meteolake.operators.transforms import add_report_buckets

OBSERVATION_KEY = ("city", "actual_weather_time")


def dedup_observations(df: DataFrame, keys=OBSERVATION_KEY,
                       prefer: tuple[str, ...] | None = None) -> DataFrame:
    """One row per key (null equals null), each an unchanged input row.

    Among a key's rows the one that is smallest in ``prefer`` columns (then
    in all remaining columns) is kept; by default the earliest arrival.  The
    choice is deterministic, so a recomputed task picks the same row, and
    the operator is idempotent.  It is an aggregation keyed on ``keys``:
    repeats collapse on the map side before the shuffle, so a hot key does
    not overload a reducer.
    """
    keys = list(keys)
    others = [c for c in df.columns if c not in keys]
    if prefer is None:
        prefer = tuple(c for c in ("ingested_at",) if c in others)
    order = list(prefer) + [c for c in others if c not in prefer]
    picked = F.min(F.struct(*[F.col(c).alias(f"_{i}") for i, c in enumerate(order)]))
    out = df.groupBy(*keys).agg(picked.alias("_row"))
    return out.select(*[F.col(c) if c in keys else
                        F.col("_row").getField(f"_{order.index(c)}").alias(c)
                        for c in df.columns])


def hourly_stats(deduped: DataFrame, time_col: str = "actual_weather_time") -> DataFrame:
    """Hourly Gold: per city, UTC date and hour of observation.

    ``avg_temp`` is the mean of non-null temperatures rounded half up to two
    places; ``max_temp``/``min_temp`` rank NaN above every number;
    ``total_measurements`` counts rows, null temperatures included;
    ``current_sky`` is the sky of the latest observation in the hour.
    """
    t = F.col(time_col)
    return add_report_buckets(deduped, time_col).groupBy("city", "report_date", "report_hour").agg(
        mean_of("temperature", 2).alias("avg_temp"),
        F.max("temperature").alias("max_temp"),
        F.min("temperature").alias("min_temp"),
        F.max("humidity").alias("max_humidity"),
        F.count(F.lit(1)).alias("total_measurements"),
        F.max(F.struct(t.alias("t"), F.col("sky_condition").alias("s"))).getField("s")
        .alias("current_sky"),
    )


def order_hourly(gold: DataFrame) -> DataFrame:
    """Newest hour first, then warmest, then city; nulls last."""
    return gold.orderBy(F.col("report_hour").desc_nulls_last(),
                        F.col("avg_temp").desc_nulls_last(),
                        F.col("city").asc_nulls_last())


def daily_stats(silver: DataFrame, time_col: str = "actual_weather_time") -> DataFrame:
    """Daily Gold: per city and UTC observation day; every row counts.

    Means are unrounded; null time gives null date parts and its own group.
    """
    t = F.col(time_col)
    return silver.groupBy(
        "city", F.year(t).alias("year"), F.month(t).alias("month"), F.dayofmonth(t).alias("day"),
    ).agg(
        mean_of("temperature").alias("avg_temp"),
        F.max("temperature").alias("max_temp"),
        F.min("temperature").alias("min_temp"),
        F.avg("humidity").alias("avg_humidity"),
        F.count(F.lit(1)).alias("measurements_count"),
    )


DAY = ("city", "year", "month", "day")
#: What daily totals hold besides their key, and how two totals of a day are joined.
_TOTALS = {"rows": F.sum, "temps": F.sum, "hundredths": F.sum, "inexact": F.sum, "temp_sum": F.sum, "max_temp": F.max,
           "min_temp": F.min, "humidities": F.sum, "humidity_sum": F.sum, "increments": F.sum}


def daily_totals(silver: DataFrame, time_col: str = "actual_weather_time") -> DataFrame:
    """Sums and extremes per city and UTC observation day, which can be added up later.

    Temperatures are summed in whole hundredths, so means do not depend on how
    rows were divided; a value that is none is counted in ``inexact``.
    """
    t, temp, time = F.col("temperature"), F.col("temperature").cast("double"), F.col(time_col)
    usable = ~F.isnan(temp) & (F.abs(temp) <= 1.0e6)
    hundredths = F.when(usable, F.round(temp * 100).cast("long"))
    inexact = t.isNotNull() & ~F.coalesce(hundredths / F.lit(100.0) == temp, F.lit(False))
    return silver.groupBy("city", F.year(time).alias("year"), F.month(time).alias("month"), F.dayofmonth(time).alias("day")) \
        .agg(F.count("*").alias("rows"), F.count(t).alias("temps"), F.sum(hundredths).alias("hundredths"),
             F.count_if(inexact).alias("inexact"), F.sum(temp).alias("temp_sum"), F.max(t).alias("max_temp"),
             F.min(t).alias("min_temp"), F.count("humidity").alias("humidities"), F.sum("humidity").alias("humidity_sum"),
             F.lit(1).cast("long").alias("increments"))


def add_totals(totals: DataFrame) -> DataFrame:
    """One row per day from any number of daily totals."""
    return totals.groupBy(*DAY).agg(*[join(c).alias(c) for c, join in _TOTALS.items()])


def daily_stats_of_totals(totals: DataFrame) -> DataFrame:
    """Daily Gold from added-up totals, with the number of increments behind each row."""
    exact = F.col("hundredths") / (F.col("temps") * 100.0)
    mean = F.when(F.col("inexact") > 0, F.col("temp_sum") / F.col("temps")).otherwise(exact)
    return totals.select(
        *DAY, F.when(F.col("temps") > 0, mean).alias("avg_temp"), "max_temp", "min_temp",
        F.when(F.col("humidities") > 0, F.col("humidity_sum") / F.col("humidities")).alias("avg_humidity"),
        F.col("rows").alias("measurements_count"), F.col("increments").cast("int").alias("increments"))


def order_daily(gold: DataFrame) -> DataFrame:
    """Ascending by date, then city; nulls first."""
    return gold.orderBy(*[F.col(c).asc_nulls_first() for c in ("year", "month", "day", "city")])


def _fingerprints(gold: DataFrame) -> DataFrame:
    """One number per report date that tells tables apart, in whatever order their rows come."""
    row = F.xxhash64("city", "report_hour", *[c for c in GOLD_MEASURES if c != "current_sky"])
    return gold.groupBy("report_date").agg(F.struct(F.count("*").alias("hours"), F.bit_xor(row).alias("rows")).alias("print"))


def differing_dates(left: DataFrame, right: DataFrame) -> DataFrame:
    """Report dates (the null date too) on which two hourly Gold tables are not alike."""
    a, b = _fingerprints(left), _fingerprints(right).withColumnsRenamed({"report_date": "other_date", "print": "other"})
    return a.join(b, a["report_date"].eqNullSafe(b["other_date"]), "full_outer") \
        .where(~F.col("print").eqNullSafe(F.col("other"))) \
        .select(F.coalesce("report_date", "other_date").alias("report_date"))


def disputed_hours(silver: DataFrame) -> DataFrame:
    """Hours (city, hour) with an observation reported with differing values.

    Deduplication has a choice there, so Gold built in another way may differ.
    """
    reported, time = F.struct("temperature", "humidity"), F.col("actual_weather_time")
    return silver.groupBy("city", time).agg(F.min(reported).alias("least"), F.max(reported).alias("most")) \
        .where(~F.col("least").eqNullSafe(F.col("most"))).select("city", F.date_trunc("hour", time).alias("hour")).distinct()


def stale_dates(written: DataFrame, rebuilt: DataFrame, silver: DataFrame) -> DataFrame:
    """Report dates of a written hourly Gold that a rebuild from Silver would change.

    Counts the hours that only one of them has and those that differ.  Where
    Silver holds differing reports of one observation, a rebuild may choose
    another one, so only the number of measurements is compared there.
    ``current_sky`` is never compared.  Dates are compared by fingerprint first,
    and only the hours of differing ones are joined.
    """
    dates = differing_dates(written, rebuilt)

    def of_dates(rows: DataFrame, day) -> DataFrame:
        return rows.join(dates.select(F.col("report_date").alias("_date")), day.eqNullSafe(F.col("_date")), "left_semi")

    disputed = disputed_hours(of_dates(silver, F.to_date("actual_weather_time"))) \
        .withColumnsRenamed({"city": "d_city", "hour": "d_hour"}).withColumn("disputed", F.lit(True))
    measures = [c for c in GOLD_MEASURES if c not in ("current_sky", "total_measurements")]
    old = of_dates(written, F.col("report_date")).select(
        F.col("city").alias("w_city"), F.col("report_date").alias("w_date"), F.col("report_hour").alias("w_hour"),
        F.col("total_measurements").alias("w_total"), F.struct(*measures).alias("w_measures"), F.lit(True).alias("in_written"))
    new = of_dates(rebuilt, F.col("report_date")).select(
        "city", "report_date", "report_hour", "total_measurements", F.struct(*measures).alias("measures"),
        F.lit(True).alias("in_rebuilt"))
    hours = new.join(old, new["city"].eqNullSafe(old["w_city"]) & new["report_hour"].eqNullSafe(old["w_hour"]), "full_outer") \
        .join(disputed, F.col("city").eqNullSafe(F.col("d_city")) & F.col("report_hour").eqNullSafe(F.col("d_hour")), "left")
    missing, extra = F.col("in_written").isNull(), F.col("in_rebuilt").isNull()
    changed = ~missing & ~extra & (~F.col("total_measurements").eqNullSafe(F.col("w_total")) | (
        F.col("disputed").isNull() & ~F.col("measures").eqNullSafe(F.col("w_measures"))))
    return hours.groupBy(F.when(extra, F.col("w_date")).otherwise(F.col("report_date")).alias("report_date")).agg(
        F.count_if(missing).alias("missing_hours"), F.count_if(extra).alias("extra_hours"),
        F.count_if(changed).alias("changed_hours")).where("missing_hours + extra_hours + changed_hours > 0")


def observation_versions(silver: DataFrame) -> DataFrame:
    """Every version of each observation, with the time span in which Silver showed it.

    The state at an arrival time is the row with the highest temperature, then
    humidity, then sky condition; null ranks lowest and NaN highest.  Arrivals
    that change nothing belong to the version before them; a state that returns
    after another is a version of its own.  Rows without a city or a time are
    left out.
    """
    state = F.max(F.struct("temperature", "humidity", "sky_condition")).alias("state")
    states = silver.where(F.col("city").isNotNull() & F.col("actual_weather_time").isNotNull()) \
        .groupBy(*OBSERVATION_KEY, "ingested_at").agg(state)
    order = Window.partitionBy(*OBSERVATION_KEY).orderBy("ingested_at")
    changes = states.withColumn("before", F.lag("state").over(order)).where(~F.col("state").eqNullSafe(F.col("before")))
    return changes.select(
        *OBSERVATION_KEY, F.row_number().over(order).alias("version"), "state.*", F.col("ingested_at").alias("valid_from"),
        F.lead("ingested_at").over(order).alias("valid_to"))


GOLD_MEASURES = ["avg_temp", "max_temp", "min_temp", "max_humidity", "total_measurements", "current_sky"]


def gold_drift(left: DataFrame, right: DataFrame, left_name: str = "stream",
               right_name: str = "batch") -> DataFrame:
    """Hours where two hourly Gold tables disagree.

    A null-safe full outer join on ``(city, report_hour)``; one row per hour
    missing from either side or differing in any measure (NaN equals NaN),
    with the names of the differing measures and both sides' mean and count.
    """
    key = ["city", "report_hour"]
    a = left.select(*key, *[F.col(c).alias(f"l_{c}") for c in GOLD_MEASURES], F.lit(True).alias("in_l"))
    b = right.select(*[F.col(k).alias(f"r_{k}") for k in key],
                     *[F.col(c).alias(f"r_{c}") for c in GOLD_MEASURES], F.lit(True).alias("in_r"))
    j = a.join(b, [a[k].eqNullSafe(b[f"r_{k}"]) for k in key], "full_outer")
    differs = [F.when(~F.col(f"l_{c}").eqNullSafe(F.col(f"r_{c}")), F.lit(c)) for c in GOLD_MEASURES]
    out = j.select(
        F.coalesce("city", "r_city").alias("city"),
        F.coalesce("report_hour", "r_report_hour").alias("report_hour"),
        F.coalesce("in_l", F.lit(False)).alias(f"in_{left_name}"),
        F.coalesce("in_r", F.lit(False)).alias(f"in_{right_name}"),
        F.when(F.col("in_l") & F.col("in_r"), F.filter(F.array(*differs), lambda x: x.isNotNull()))
        .otherwise(F.array().cast("array<string>")).alias("differs_in"),
        F.col("l_avg_temp").alias(f"{left_name}_avg_temp"),
        F.col("r_avg_temp").alias(f"{right_name}_avg_temp"),
        F.col("l_total_measurements").alias(f"{left_name}_measurements"),
        F.col("r_total_measurements").alias(f"{right_name}_measurements"),
    )
    return out.filter(~F.col(f"in_{left_name}") | ~F.col(f"in_{right_name}") | (F.size("differs_in") > 0))
