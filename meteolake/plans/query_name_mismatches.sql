-- Poll-list names that differ from the names the API returned (DuckDB).
WITH named AS (
    SELECT city_query, json_extract_string(body, '$.name') AS name
    FROM api_responses
    WHERE status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
      AND json_type(body, '$.name') = 'VARCHAR'
)
SELECT city_query, name,
       CASE WHEN lower(regexp_replace(city_query, '^\s+|\s+$', '', 'g')) = lower(regexp_replace(name, '^\s+|\s+$', '', 'g'))
            THEN 'case_or_space' ELSE 'different' END AS kind,
       count(*) AS responses
FROM named WHERE city_query <> name GROUP BY city_query, name
