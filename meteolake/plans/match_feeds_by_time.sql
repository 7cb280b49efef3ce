-- Each batch observation with the nearest streaming one within ten minutes (DuckDB).
WITH batch AS (
    SELECT city, observation_time, max(CASE WHEN NOT isnan(temperature) THEN temperature END) AS batch_temperature
    FROM silver_batch WHERE city IS NOT NULL AND observation_time IS NOT NULL GROUP BY ALL
), stream AS (
    SELECT city, actual_weather_time AS stream_time, max(CASE WHEN NOT isnan(temperature) THEN temperature END) AS stream_temperature
    FROM silver_stream WHERE city IS NOT NULL AND actual_weather_time IS NOT NULL GROUP BY ALL
)
SELECT b.city, observation_time, batch_temperature, stream_time, stream_temperature,
       stream_temperature - batch_temperature AS difference
FROM batch b LEFT JOIN stream s ON b.city = s.city
    AND s.stream_time BETWEEN observation_time - INTERVAL 600 SECONDS AND observation_time + INTERVAL 600 SECONDS
QUALIFY row_number() OVER (PARTITION BY b.city, observation_time
                           ORDER BY abs(epoch_us(stream_time) - epoch_us(observation_time)), stream_time) = 1
