-- Daily health of API polling (DuckDB).
SELECT CAST(requested_at AS DATE) AS request_date, count(*) AS requests,
       count(*) FILTER (WHERE status = 200) AS ok,
       count(*) FILTER (WHERE status BETWEEN 400 AND 499) AS client_errors,
       count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS server_errors,
       count(*) FILTER (WHERE status IS NULL) AS timeouts,
       (count(*) - ok) / count(*) AS error_share
FROM api_responses GROUP BY ALL
