-- Runs of three or more consecutive hot days (DuckDB).
WITH readings AS (
    SELECT DISTINCT city, actual_weather_time AS t, temperature FROM silver_stream
    WHERE city IS NOT NULL AND actual_weather_time IS NOT NULL AND temperature IS NOT NULL
      AND NOT isnan(temperature) AND temperature BETWEEN -70 AND 70
)
, hot AS (
    SELECT city, CAST(t AS DATE) AS d, max(temperature) AS day_max FROM readings GROUP BY ALL HAVING max(temperature) >= 30
), grp AS (
    SELECT *, d - CAST(row_number() OVER (PARTITION BY city ORDER BY d) AS INTEGER) AS g FROM hot
)
SELECT city, min(d) AS spell_start, max(d) AS spell_end, CAST(count(*) AS INTEGER) AS days, max(day_max) AS peak_temp
FROM grp GROUP BY city, g HAVING count(*) >= 3
