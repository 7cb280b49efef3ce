-- Whole-batch verdict per arrival day of Silver (DuckDB).
SELECT year, month, day, count(*) AS row_count,
       count(*) FILTER (WHERE city IS NULL OR temperature IS NULL OR humidity IS NULL OR sky_condition IS NULL) AS null_count,
       count(*) FILTER (WHERE temperature < -70 OR temperature > 70 OR isnan(temperature)) AS anomaly_count,
       null_count = 0 AND anomaly_count = 0 AS passed
FROM silver_stream GROUP BY year, month, day
