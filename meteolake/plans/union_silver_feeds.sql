-- Both Silver feeds with the current column set (DuckDB).
SELECT 'stream' AS feed, city, temperature, CAST(humidity AS BIGINT) AS humidity, sky_condition,
       actual_weather_time, ingested_at, year, month, day FROM silver_stream
UNION ALL
SELECT 'batch', city, temperature, humidity, sky_condition, observation_time, NULL, year, month, day
FROM silver_batch
