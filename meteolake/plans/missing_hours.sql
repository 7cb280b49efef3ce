-- UTC hours without readings per city and day (DuckDB).
WITH readings AS (
    SELECT DISTINCT city, actual_weather_time AS t, temperature FROM silver_stream
    WHERE city IS NOT NULL AND actual_weather_time IS NOT NULL AND temperature IS NOT NULL
      AND NOT isnan(temperature) AND temperature BETWEEN -70 AND 70
)
, hours AS (
    SELECT city, CAST(t AS DATE) AS obs_date, list(DISTINCT CAST(hour(t) AS INTEGER)) AS hs FROM readings GROUP BY ALL
)
SELECT city, obs_date, CAST(len(hs) AS INTEGER) AS covered_hours,
       list_filter(range(0, 24)::INTEGER[], lambda h: NOT list_contains(hs, h)) AS missing
FROM hours
