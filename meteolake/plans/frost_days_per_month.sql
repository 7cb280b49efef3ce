-- Frost days per city and month (DuckDB).
WITH readings AS (
    SELECT DISTINCT city, actual_weather_time AS t, temperature FROM silver_stream
    WHERE city IS NOT NULL AND actual_weather_time IS NOT NULL AND temperature IS NOT NULL
      AND NOT isnan(temperature) AND temperature BETWEEN -70 AND 70
)
, days AS (
    SELECT city, CAST(t AS DATE) AS d, min(temperature) AS day_min FROM readings GROUP BY ALL
)
SELECT city, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
       CAST(count(*) AS INTEGER) AS days_observed, CAST(count(*) FILTER (WHERE day_min < 0) AS INTEGER) AS frost_days
FROM days GROUP BY ALL
