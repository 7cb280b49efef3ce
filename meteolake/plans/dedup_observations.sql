-- One Silver row per (city, observation time), earliest arrival kept (DuckDB).
SELECT city, temperature, humidity, sky_condition, actual_weather_time, ingested_at, year, month, day
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY city, actual_weather_time
        ORDER BY ingested_at ASC NULLS FIRST, temperature ASC NULLS FIRST, humidity ASC NULLS FIRST,
                 sky_condition ASC NULLS FIRST, year ASC NULLS FIRST, month ASC NULLS FIRST,
                 day ASC NULLS FIRST) AS rn
    FROM silver_stream)
WHERE rn = 1
