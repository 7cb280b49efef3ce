-- Accepted poll responses keyed as landed raw documents; latest request wins (DuckDB).
WITH accepted AS (
    SELECT 'raw/weather_' || city_query || '_' || strftime(requested_at, '%Y%m%d_%H%M%S') || '.json' AS object_key,
           request_id, requested_at, body
    FROM api_responses
    WHERE status BETWEEN 200 AND 399 AND json_valid(body) AND json_type(body) = 'OBJECT'
)
SELECT object_key, arg_max(request_id, (requested_at, request_id)) AS request_id,
       arg_max(body, (requested_at, request_id)) AS document
FROM accepted GROUP BY object_key
