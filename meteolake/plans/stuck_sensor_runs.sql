-- Runs of six or more identical consecutive readings (DuckDB).
WITH readings AS (
    SELECT DISTINCT city, actual_weather_time AS t, temperature FROM silver_stream
    WHERE city IS NOT NULL AND actual_weather_time IS NOT NULL AND temperature IS NOT NULL
      AND NOT isnan(temperature) AND temperature BETWEEN -70 AND 70
)
, ordered AS (
    SELECT *, row_number() OVER (PARTITION BY city ORDER BY t, temperature)
              - row_number() OVER (PARTITION BY city, temperature ORDER BY t) AS g
    FROM readings
)
SELECT city, min(t) AS run_start, max(t) AS run_end, count(*) AS readings, temperature
FROM ordered GROUP BY city, temperature, g HAVING count(*) >= 6
