"""Climate analytics queries over Silver readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meteolake.operators import climate as ops
from meteolake.operators import normals
from meteolake.session import use_utc
from meteolake.sources.tables import read_table


def _silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "silver_stream")


def _readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.readings(_silver(spark, tables_dir))


def city_daily_extremes(spark, tables_dir):
    return ops.city_daily_extremes(_readings(spark, tables_dir))


def daily_temperature_range(spark, tables_dir):
    return ops.daily_temperature_range(_readings(spark, tables_dir))


def warmest_cities_per_day(spark, tables_dir):
    return ops.warmest_cities_per_day(_readings(spark, tables_dir))


def missing_hours(spark, tables_dir):
    return ops.missing_hours(_readings(spark, tables_dir))


def stuck_sensor_runs(spark, tables_dir):
    return ops.stuck_sensor_runs(_readings(spark, tables_dir))


def sky_condition_mix(spark, tables_dir):
    return ops.sky_condition_mix(_silver(spark, tables_dir))


def monthly_city_climate(spark, tables_dir):
    return ops.monthly_city_climate(_readings(spark, tables_dir))


def temperature_outliers(spark, tables_dir):
    return ops.temperature_outliers(_readings(spark, tables_dir))


def humidity_temperature_correlation(spark, tables_dir):
    return ops.humidity_temperature_correlation(_silver(spark, tables_dir))


def hourly_rollup(spark, tables_dir):
    return ops.hourly_rollup(_readings(spark, tables_dir))


def heat_wave_spells(spark, tables_dir):
    return ops.heat_wave_spells(_readings(spark, tables_dir))


def frost_days_per_month(spark, tables_dir):
    return ops.frost_days_per_month(_readings(spark, tables_dir))


def sudden_temperature_jumps(spark, tables_dir):
    return ops.sudden_temperature_jumps(_readings(spark, tables_dir))


def gap_filled_hourly_series(spark, tables_dir):
    return ops.gap_filled_hourly_series(_readings(spark, tables_dir))


def diurnal_profile(spark, tables_dir):
    return ops.diurnal_profile(_readings(spark, tables_dir))


def approx_daily_city_count(spark, tables_dir):
    return ops.approx_daily_city_count(_readings(spark, tables_dir))


def approx_city_month_quantiles(spark, tables_dir):
    return ops.approx_city_month_quantiles(_readings(spark, tables_dir))


def robust_city_normals(spark, tables_dir):
    return normals.robust_city_normals(_readings(spark, tables_dir))


def next_day_temperature_forecast(spark, tables_dir):
    return normals.next_day_forecast(ops.city_day_means(_readings(spark, tables_dir)))
