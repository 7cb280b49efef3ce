-- Canonical API name for each poll-list spelling of a city (DuckDB).
WITH named AS (
    SELECT city_query, json_extract_string(body, '$.name') AS name
    FROM api_responses
    WHERE status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
      AND json_type(body, '$.name') = 'VARCHAR'
), counts AS (
    SELECT city_query, name, count(*) AS n FROM named GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY city_query ORDER BY n DESC, name) AS rn,
           sum(n) OVER (PARTITION BY city_query) AS responses,
           count(*) OVER (PARTITION BY city_query) AS name_variants
    FROM counts
)
SELECT city_query, name AS canonical_name, CAST(responses AS BIGINT) AS responses, name_variants,
       n / responses AS canonical_share
FROM ranked WHERE rn = 1
