-- Silver rows with a temperature outside -70..70 or NaN (DuckDB).
SELECT * FROM silver_stream WHERE temperature < -70 OR temperature > 70 OR isnan(temperature)
