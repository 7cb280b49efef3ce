-- Daily Gold of the poll results whose whole upload hour passed the gate (DuckDB).
WITH accepted AS (
    SELECT 'raw/weather_' || city_query || '_' || strftime(requested_at, '%Y%m%d_%H%M%S') || '.json' AS object_key,
           requested_at, request_id, body
    FROM api_responses WHERE status BETWEEN 200 AND 399 AND json_valid(body) AND json_type(body) = 'OBJECT'
), landed AS (
    SELECT date_trunc('hour', requested_at) AS batch_id, body AS d FROM accepted
    QUALIFY row_number() OVER (PARTITION BY object_key ORDER BY requested_at DESC, request_id DESC) = 1
), parsed AS (
    SELECT batch_id,
        CASE WHEN json_type(d, '$.name') = 'VARCHAR' THEN json_extract_string(d, '$.name') END AS city,
        CASE WHEN json_type(d, '$.dt') IN ('BIGINT', 'UBIGINT')
             THEN CAST(to_timestamp(TRY_CAST(json_extract(d, '$.dt') AS BIGINT)) AS TIMESTAMP) END AS t,
        CASE WHEN json_type(d, '$.main') = 'OBJECT' AND json_type(d, '$.main.temp') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
             THEN CAST(json_extract(d, '$.main.temp') AS DOUBLE) END AS temperature,
        CASE WHEN json_type(d, '$.main') = 'OBJECT' AND json_type(d, '$.main.humidity') IN ('BIGINT', 'UBIGINT')
             THEN TRY_CAST(json_extract(d, '$.main.humidity') AS INTEGER) END AS humidity,
        CASE WHEN json_type(d, '$.weather') = 'ARRAY' THEN json_extract_string(d, '$.weather[0].description') END AS sky
    FROM landed
), passed AS (
    SELECT * FROM parsed QUALIFY bool_and(coalesce(city IS NOT NULL AND humidity IS NOT NULL AND sky IS NOT NULL
        AND temperature BETWEEN -70 AND 70 AND NOT isnan(temperature), false)) OVER (PARTITION BY batch_id)
)
SELECT city, CAST(year(t) AS INTEGER) AS year, CAST(month(t) AS INTEGER) AS month, CAST(day(t) AS INTEGER) AS day,
       avg(temperature) AS avg_temp, max(temperature) AS max_temp, min(temperature) AS min_temp,
       avg(humidity) AS avg_humidity, count(*) AS measurements_count
FROM passed GROUP BY city, year(t), month(t), day(t)
