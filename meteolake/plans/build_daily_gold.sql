-- Daily Gold over both Silver feeds by UTC observation day (DuckDB).
WITH feeds AS (
    SELECT city, temperature, CAST(humidity AS BIGINT) AS humidity, actual_weather_time AS t FROM silver_stream
    UNION ALL
    SELECT city, temperature, humidity, observation_time AS t FROM silver_batch
)
SELECT city, CAST(year(t) AS INTEGER) AS year, CAST(month(t) AS INTEGER) AS month,
       CAST(day(t) AS INTEGER) AS day,
       avg(temperature) AS avg_temp, max(temperature) AS max_temp, min(temperature) AS min_temp,
       avg(humidity) AS avg_humidity, count(*) AS measurements_count
FROM feeds GROUP BY ALL
