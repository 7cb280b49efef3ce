-- Hour-to-hour jumps of the hourly mean beyond 10 degrees (DuckDB).
WITH readings AS (
    SELECT DISTINCT city, actual_weather_time AS t, temperature FROM silver_stream
    WHERE city IS NOT NULL AND actual_weather_time IS NOT NULL AND temperature IS NOT NULL
      AND NOT isnan(temperature) AND temperature BETWEEN -70 AND 70
)
, h AS (
    SELECT city, date_trunc('hour', t) AS report_hour, avg(temperature) AS hour_mean FROM readings GROUP BY ALL
)
SELECT cur.city, cur.report_hour, prev.hour_mean AS previous_mean, cur.hour_mean, cur.hour_mean - prev.hour_mean AS change
FROM h cur JOIN h prev ON cur.city = prev.city AND prev.report_hour = cur.report_hour - INTERVAL 1 HOUR
WHERE abs(cur.hour_mean - prev.hour_mean) > 10
