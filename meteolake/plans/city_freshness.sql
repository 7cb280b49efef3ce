-- Latest observation and arrival per city and its lag behind the feed (DuckDB).
SELECT city, max(actual_weather_time) AS latest_observation, max(ingested_at) AS latest_ingestion,
       CAST(floor((epoch_us((SELECT max(ingested_at) FROM silver_stream)) - epoch_us(max(actual_weather_time))) / 1000000.0) AS BIGINT) AS lag_seconds
FROM silver_stream WHERE city IS NOT NULL GROUP BY city
