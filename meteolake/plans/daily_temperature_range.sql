-- Daily minimum, maximum and spread per city (DuckDB).
WITH readings AS (
    SELECT DISTINCT city, actual_weather_time AS t, temperature FROM silver_stream
    WHERE city IS NOT NULL AND actual_weather_time IS NOT NULL AND temperature IS NOT NULL
      AND NOT isnan(temperature) AND temperature BETWEEN -70 AND 70
)
SELECT city, CAST(t AS DATE) AS obs_date, min(temperature) AS min_temp, max(temperature) AS max_temp,
       max(temperature) - min(temperature) AS temp_range, count(*) AS readings
FROM readings GROUP BY ALL
