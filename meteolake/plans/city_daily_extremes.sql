-- Hottest and coldest reading of each city, earliest date on ties (DuckDB).
WITH readings AS (
    SELECT DISTINCT city, actual_weather_time AS t, temperature FROM silver_stream
    WHERE city IS NOT NULL AND actual_weather_time IS NOT NULL AND temperature IS NOT NULL
      AND NOT isnan(temperature) AND temperature BETWEEN -70 AND 70
)
SELECT city,
       arg_min(CAST(t AS DATE), (-temperature, CAST(t AS DATE))) AS hottest_day, max(temperature) AS hottest_temp,
       arg_min(CAST(t AS DATE), (temperature, CAST(t AS DATE))) AS coldest_day, min(temperature) AS coldest_temp
FROM readings GROUP BY city
