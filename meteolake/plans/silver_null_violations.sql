-- Silver rows breaking the null rule (DuckDB).
SELECT * FROM silver_stream
WHERE city IS NULL OR temperature IS NULL OR humidity IS NULL OR sky_condition IS NULL
