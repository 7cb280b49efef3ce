-- Repeated observation rows per city (DuckDB).
SELECT city, count(*) AS row_count,
       count(DISTINCT actual_weather_time) + max(CASE WHEN actual_weather_time IS NULL THEN 1 ELSE 0 END) AS observations,
       count(*) - observations AS duplicate_rows,
       duplicate_rows / count(*) AS duplicate_share
FROM silver_stream GROUP BY city
