-- Dashboard headline figures over daily Gold (DuckDB).
WITH feeds AS (
    SELECT city, temperature, actual_weather_time AS t FROM silver_stream
    UNION ALL
    SELECT city, temperature, observation_time AS t FROM silver_batch
), daily AS (
    SELECT city, avg(temperature) AS avg_temp, count(*) AS measurements_count
    FROM feeds GROUP BY city, year(t), month(t), day(t)
)
SELECT count(DISTINCT city) AS total_cities,
       CASE WHEN count(*) FILTER (WHERE isnan(avg_temp)) > 0 THEN 'NaN'::DOUBLE
            ELSE CAST(round(avg(CASE WHEN NOT isnan(avg_temp) THEN CAST(CAST(avg_temp AS VARCHAR) AS DECIMAL(38, 18)) END), 2) AS DOUBLE) END AS avg_global_temp,
       CAST(sum(measurements_count) AS BIGINT) AS total_measurements
FROM daily
HAVING count(*) > 0
