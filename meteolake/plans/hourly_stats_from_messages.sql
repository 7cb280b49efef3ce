-- Hourly temperature statistics per city from the raw topic (DuckDB).
-- Keeps the same observation per key as the Spark job (smallest temperature,
-- humidity, sky with nulls first) and the sky of the latest observation.
WITH decoded AS (
    SELECT try(decode(value)) AS s FROM weather_messages
), docs AS (
    SELECT CASE WHEN s IS NOT NULL AND json_valid(s) AND json_type(s) = 'OBJECT' THEN s END AS d
    FROM decoded
), payload AS (
    SELECT
        json_extract_string(d, '$.name') AS city,
        CASE WHEN json_type(d, '$.dt') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(d, '$.dt') AS BIGINT) END AS dt,
        CASE WHEN json_type(d, '$.main') = 'OBJECT' AND json_type(d, '$.main.temp') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
             THEN CAST(json_extract(d, '$.main.temp') AS DOUBLE) END AS temperature,
        CASE WHEN json_type(d, '$.main') = 'OBJECT' AND json_type(d, '$.main.humidity') IN ('BIGINT', 'UBIGINT')
             THEN TRY_CAST(json_extract(d, '$.main.humidity') AS INTEGER) END AS humidity,
        CASE WHEN json_type(d, '$.weather') = 'ARRAY' THEN json_extract_string(d, '$.weather[0].description') END AS sky_condition,
        CASE WHEN json_type(d, '$.cod') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(d, '$.cod') AS INTEGER) END AS cod
    FROM docs
), kept AS (
    SELECT city, temperature, humidity, sky_condition,
           CAST(to_timestamp(dt) AS TIMESTAMP) AS actual_weather_time
    FROM payload WHERE cod = 200
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY city, actual_weather_time
        ORDER BY temperature ASC NULLS FIRST, humidity ASC NULLS FIRST, sky_condition ASC NULLS FIRST) AS rn
    FROM kept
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
)
SELECT city, report_date, report_hour,
    CASE WHEN n = 0 THEN NULL
         WHEN inexact > 0 THEN round(fmean, 2)
         ELSE CAST(sign(s) * ((2 * abs(s) + n) // (2 * n)) AS DOUBLE) / 100 END AS avg_temp,
    max_temp, min_temp, max_humidity, total_measurements, current_sky
FROM grouped
