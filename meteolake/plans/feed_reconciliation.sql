-- Observation times per city and day found in the stream feed, the batch feed or both (DuckDB).
WITH s AS (SELECT DISTINCT city, actual_weather_time AS t FROM silver_stream
           WHERE city IS NOT NULL AND actual_weather_time IS NOT NULL),
     b AS (SELECT DISTINCT city, observation_time AS t FROM silver_batch
           WHERE city IS NOT NULL AND observation_time IS NOT NULL),
     o AS (SELECT coalesce(s.city, b.city) AS city, coalesce(s.t, b.t) AS t,
                  s.t IS NOT NULL AS in_s, b.t IS NOT NULL AS in_b
           FROM s FULL OUTER JOIN b ON s.city = b.city AND s.t = b.t)
SELECT city, CAST(t AS DATE) AS obs_date,
       count(*) FILTER (WHERE in_s AND NOT in_b) AS stream_only,
       count(*) FILTER (WHERE in_b AND NOT in_s) AS batch_only,
       count(*) FILTER (WHERE in_s AND in_b) AS both
FROM o GROUP BY ALL
