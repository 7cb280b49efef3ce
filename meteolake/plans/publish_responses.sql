-- Successful poll bodies as unkeyed messages (DuckDB).
SELECT request_id, CAST(NULL AS BLOB) AS key, encode(body) AS value FROM api_responses WHERE status = 200
