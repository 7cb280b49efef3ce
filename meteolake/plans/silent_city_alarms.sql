-- Silences of more than three hours between or after a city's messages (DuckDB).
WITH docs AS (
    SELECT "timestamp" AS sent_at,
        CASE WHEN json_valid(try(decode(value))) AND json_type(try(decode(value))) = 'OBJECT' THEN try(decode(value)) END AS d
    FROM weather_messages
), named AS (
    SELECT DISTINCT json_extract_string(d, '$.name') AS city, sent_at FROM docs
    WHERE json_type(d, '$.name') = 'VARCHAR' AND json_extract_string(d, '$.name') <> ''
      AND json_type(d, '$.cod') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(d, '$.cod') AS BIGINT) = 200
), following AS (
    SELECT city, sent_at, lead(sent_at) OVER (PARTITION BY city ORDER BY sent_at) AS resumed_at FROM named
)
SELECT city, sent_at AS last_message_at, sent_at + INTERVAL 3 HOURS AS alarm_at, resumed_at FROM following
WHERE (resumed_at IS NULL OR resumed_at > sent_at + INTERVAL 3 HOURS)
  AND sent_at + INTERVAL 3 HOURS < (SELECT max("timestamp") FROM weather_messages)
