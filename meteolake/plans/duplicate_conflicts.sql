-- Observations reported more than once with disagreeing values (DuckDB).
WITH v AS (
    SELECT city, actual_weather_time,
           count(*) AS row_count,
           count(DISTINCT (temperature, humidity, sky_condition)) AS versions,
           min(temperature) AS min_temp, max(temperature) AS max_temp
    FROM silver_stream WHERE city IS NOT NULL AND actual_weather_time IS NOT NULL
    GROUP BY ALL
)
SELECT * FROM v WHERE versions >= 2
