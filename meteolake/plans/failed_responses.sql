-- Unsuccessful polls with the API's error message (DuckDB).
SELECT request_id, city_query, status,
       CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN json_extract_string(body, '$.message') END AS message
FROM api_responses WHERE status IS DISTINCT FROM 200
