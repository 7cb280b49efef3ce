-- Monthly share of each sky condition per city (DuckDB).
WITH obs AS (
    SELECT DISTINCT city, actual_weather_time AS t, sky_condition FROM silver_stream
    WHERE city IS NOT NULL AND actual_weather_time IS NOT NULL AND sky_condition IS NOT NULL
), c AS (
    SELECT city, CAST(year(t) AS INTEGER) AS year, CAST(month(t) AS INTEGER) AS month, sky_condition,
           count(*) AS observations FROM obs GROUP BY ALL
)
SELECT *, observations / sum(observations) OVER (PARTITION BY city, year, month) AS share FROM c
