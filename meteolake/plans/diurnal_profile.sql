-- Mean temperature by UTC hour of day per city (DuckDB).
WITH readings AS (
    SELECT DISTINCT city, actual_weather_time AS t, temperature FROM silver_stream
    WHERE city IS NOT NULL AND actual_weather_time IS NOT NULL AND temperature IS NOT NULL
      AND NOT isnan(temperature) AND temperature BETWEEN -70 AND 70
)
SELECT city, CAST(hour(t) AS INTEGER) AS hour_of_day, count(*) AS readings, avg(temperature) AS mean_temp,
       min(temperature) AS min_temp, max(temperature) AS max_temp
FROM readings GROUP BY ALL
