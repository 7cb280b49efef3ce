-- Daily Gold of both Silver feeds, with the number of increments behind each day (DuckDB).
WITH feeds AS (
    SELECT 'batch' AS increment, city, temperature, humidity, observation_time AS t FROM silver_batch
    UNION ALL
    SELECT strftime(ingested_at, '%Y-%m'), city, temperature, humidity, actual_weather_time FROM silver_stream
)
SELECT city, CAST(year(t) AS INTEGER) AS year, CAST(month(t) AS INTEGER) AS month, CAST(day(t) AS INTEGER) AS day,
       avg(temperature) AS avg_temp, max(temperature) AS max_temp, min(temperature) AS min_temp,
       avg(humidity) AS avg_humidity, count(*) AS measurements_count, CAST(count(DISTINCT increment) AS INTEGER) AS increments
FROM feeds GROUP BY city, year(t), month(t), day(t)
