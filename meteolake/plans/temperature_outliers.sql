-- Readings far from their city-month norm (DuckDB).
WITH readings AS (
    SELECT DISTINCT city, actual_weather_time AS t, temperature FROM silver_stream
    WHERE city IS NOT NULL AND actual_weather_time IS NOT NULL AND temperature IS NOT NULL
      AND NOT isnan(temperature) AND temperature BETWEEN -70 AND 70
)
, stats AS (
    SELECT city, year(t) AS y, month(t) AS m, count(*) AS n, avg(temperature) AS month_mean,
           stddev_samp(temperature) AS month_stddev
    FROM readings GROUP BY ALL HAVING count(*) >= 10
)
SELECT r.city, r.t AS actual_weather_time, r.temperature, month_mean, month_stddev,
       (r.temperature - month_mean) / month_stddev AS z
FROM readings r JOIN stats s ON r.city = s.city AND year(r.t) = s.y AND month(r.t) = s.m
WHERE month_stddev > 0 AND abs(r.temperature - month_mean) > 3 * month_stddev
