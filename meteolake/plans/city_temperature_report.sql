-- Per-city mean, minimum and maximum of hourly Gold avg_temp (DuckDB).
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY city, actual_weather_time
        ORDER BY ingested_at ASC NULLS FIRST, temperature ASC NULLS FIRST, humidity ASC NULLS FIRST,
                 sky_condition ASC NULLS FIRST, year ASC NULLS FIRST, month ASC NULLS FIRST,
                 day ASC NULLS FIRST) AS rn
    FROM silver_stream
), dedup AS (
    SELECT *,
        CASE WHEN isnan(temperature) OR abs(temperature) > 1e6 THEN NULL
             ELSE CAST(round(temperature * 100) AS BIGINT) END AS h
    FROM ranked WHERE rn = 1
), grouped AS (
    SELECT city,
        CAST(actual_weather_time AS DATE) AS report_date,
        date_trunc('hour', actual_weather_time) AS report_hour,
        count(temperature) AS n,
        sum(h) AS s,
        count(*) FILTER (WHERE temperature IS NOT NULL AND NOT (h IS NOT NULL AND CAST(h AS DOUBLE) / 100 = temperature)) AS inexact,
        avg(temperature) AS fmean,
        max(temperature) AS max_temp,
        min(temperature) AS min_temp,
        max(humidity) AS max_humidity,
        count(*) AS total_measurements,
        first(sky_condition ORDER BY actual_weather_time DESC NULLS LAST) AS current_sky
    FROM dedup
    GROUP BY ALL
), gold AS (
SELECT city, report_date, report_hour,
    CASE WHEN n = 0 THEN NULL
         WHEN inexact > 0 THEN round(fmean, 2)
         ELSE CAST(sign(s) * ((2 * abs(s) + n) // (2 * n)) AS DOUBLE) / 100 END AS avg_temp,
    max_temp, min_temp, max_humidity, total_measurements, current_sky
FROM grouped
)
SELECT city, avg(avg_temp) AS mean_avg_temp, min(avg_temp) AS min_avg_temp,
       max(avg_temp) AS max_avg_temp, count(*) AS hour_groups
FROM gold GROUP BY city
