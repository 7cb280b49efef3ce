-- Silver rows filed under another date than their observation date (DuckDB).
WITH x AS (
    SELECT make_date(year, month, day) AS ingest_date,
           CAST(actual_weather_time AS DATE) AS observation_date,
           floor((epoch_us(ingested_at) - epoch_us(actual_weather_time)) / 1000000.0) AS delay
    FROM silver_stream WHERE actual_weather_time IS NOT NULL
)
SELECT ingest_date, observation_date, count(*) AS rows, CAST(max(delay) AS BIGINT) AS max_delay_seconds
FROM x WHERE ingest_date IS DISTINCT FROM observation_date GROUP BY ALL
