-- Every hour between each city's first and last reading, gaps interpolated (DuckDB).
WITH readings AS (
    SELECT DISTINCT city, actual_weather_time AS t, temperature FROM silver_stream
    WHERE city IS NOT NULL AND actual_weather_time IS NOT NULL AND temperature IS NOT NULL
      AND NOT isnan(temperature) AND temperature BETWEEN -70 AND 70
)
, h AS (
    SELECT city, date_trunc('hour', t) AS hr, avg(temperature) AS m FROM readings GROUP BY ALL
), span AS (
    SELECT city, min(hr) AS lo, max(hr) AS hi FROM h GROUP BY city
), grid AS (
    SELECT city, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS hr FROM span
), joined AS (
    SELECT g.city, g.hr, h.m,
           max(h.hr) OVER (PARTITION BY g.city ORDER BY g.hr ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS prev_hr,
           min(h.hr) OVER (PARTITION BY g.city ORDER BY g.hr ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS next_hr
    FROM grid g LEFT JOIN h ON g.city = h.city AND g.hr = h.hr
)
SELECT j.city, j.hr AS report_hour,
       CASE WHEN j.m IS NOT NULL THEN j.m
            ELSE p.m + (n.m - p.m) * (epoch(j.hr) - epoch(j.prev_hr)) / (epoch(j.next_hr) - epoch(j.prev_hr)) END AS temp,
       j.m IS NULL AS filled
FROM joined j LEFT JOIN h p ON p.city = j.city AND p.hr = j.prev_hr
              LEFT JOIN h n ON n.city = j.city AND n.hr = j.next_hr
