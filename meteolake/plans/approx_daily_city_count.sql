-- Distinct reporting cities per day (exact) (DuckDB).
WITH readings AS (
    SELECT DISTINCT city, actual_weather_time AS t, temperature FROM silver_stream
    WHERE city IS NOT NULL AND actual_weather_time IS NOT NULL AND temperature IS NOT NULL
      AND NOT isnan(temperature) AND temperature BETWEEN -70 AND 70
)
SELECT CAST(t AS DATE) AS obs_date, count(*) AS readings, count(DISTINCT city) AS cities FROM readings GROUP BY ALL
