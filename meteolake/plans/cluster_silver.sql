-- Clustering changes no row (DuckDB).
SELECT * FROM silver_stream
