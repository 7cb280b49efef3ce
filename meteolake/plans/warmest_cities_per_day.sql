-- Ten warmest cities of each day (DuckDB).
WITH readings AS (
    SELECT DISTINCT city, actual_weather_time AS t, temperature FROM silver_stream
    WHERE city IS NOT NULL AND actual_weather_time IS NOT NULL AND temperature IS NOT NULL
      AND NOT isnan(temperature) AND temperature BETWEEN -70 AND 70
)
, means AS (
    SELECT city, CAST(t AS DATE) AS obs_date,
           CAST(sum(CAST(round(temperature * 100) AS BIGINT)) AS DOUBLE) / (count(*) * 100.0) AS mean_temp
    FROM readings GROUP BY ALL
), ranked AS (
    SELECT obs_date, CAST(row_number() OVER (PARTITION BY obs_date ORDER BY mean_temp DESC, city ASC) AS INTEGER) AS rank,
           city, mean_temp FROM means
)
SELECT * FROM ranked WHERE rank <= 10
