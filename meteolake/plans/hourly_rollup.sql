-- Reading counts and means at four levels (DuckDB).
WITH readings AS (
    SELECT DISTINCT city, actual_weather_time AS t, temperature FROM silver_stream
    WHERE city IS NOT NULL AND actual_weather_time IS NOT NULL AND temperature IS NOT NULL
      AND NOT isnan(temperature) AND temperature BETWEEN -70 AND 70
)
SELECT CAST(CASE grouping(city, CAST(t AS DATE), CAST(hour(t) AS INTEGER)) WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 3 THEN 2 ELSE 3 END AS INTEGER) AS level,
       city, CAST(t AS DATE) AS obs_date, CAST(hour(t) AS INTEGER) AS obs_hour,
       count(*) AS readings, avg(temperature) AS mean_temp
FROM readings GROUP BY ROLLUP (city, CAST(t AS DATE), CAST(hour(t) AS INTEGER))
