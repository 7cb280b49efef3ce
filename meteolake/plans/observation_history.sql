-- Every version of each observation with the span in which Silver showed it (DuckDB).
WITH ranked AS (
    SELECT city, actual_weather_time, ingested_at, temperature, humidity, sky_condition
    FROM silver_stream WHERE city IS NOT NULL AND actual_weather_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY city, actual_weather_time, ingested_at
        ORDER BY temperature DESC NULLS LAST, humidity DESC NULLS LAST, sky_condition DESC NULLS LAST) = 1
), compared AS (
    SELECT *, lag(ingested_at) OVER w IS NULL
        OR (lag(temperature) OVER w, lag(humidity) OVER w, lag(sky_condition) OVER w)
           IS DISTINCT FROM (temperature, humidity, sky_condition) AS opens
    FROM ranked WINDOW w AS (PARTITION BY city, actual_weather_time ORDER BY ingested_at)
), versions AS (SELECT * FROM compared WHERE opens)
SELECT city, actual_weather_time,
       CAST(row_number() OVER w AS INTEGER) AS version, temperature, humidity, sky_condition,
       ingested_at AS valid_from, lead(ingested_at) OVER w AS valid_to
FROM versions WINDOW w AS (PARTITION BY city, actual_weather_time ORDER BY ingested_at)
