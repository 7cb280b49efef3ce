-- Per city, stretches of more than three hours without an observation (DuckDB).
WITH obs AS (
    SELECT DISTINCT city, actual_weather_time AS t FROM silver_stream
    WHERE city IS NOT NULL AND actual_weather_time IS NOT NULL
), gaps AS (
    SELECT city, t AS outage_start, lead(t) OVER (PARTITION BY city ORDER BY t) AS outage_end FROM obs
)
SELECT city, outage_start, outage_end,
       (epoch_us(outage_end) - epoch_us(outage_start)) / 1e6 / 3600.0 AS hours
FROM gaps WHERE outage_end IS NOT NULL AND (epoch_us(outage_end) - epoch_us(outage_start)) / 1e6 / 3600.0 > 3
