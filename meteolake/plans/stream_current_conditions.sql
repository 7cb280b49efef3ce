-- Every city's latest observation over the whole topic, as reported last (DuckDB).
WITH docs AS (
    SELECT "partition", "offset", "timestamp",
        CASE WHEN json_valid(try(decode(value))) AND json_type(try(decode(value))) = 'OBJECT' THEN try(decode(value)) END AS d
    FROM weather_messages
), payload AS (
    SELECT "partition", "offset", "timestamp" AS updated_at,
        CASE WHEN json_type(d, '$.name') = 'VARCHAR' THEN json_extract_string(d, '$.name') END AS city,
        CASE WHEN json_type(d, '$.dt') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(d, '$.dt') AS BIGINT) END AS dt,
        CASE WHEN json_type(d, '$.main') = 'OBJECT' AND json_type(d, '$.main.temp') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
             THEN CAST(json_extract(d, '$.main.temp') AS DOUBLE) END AS temperature,
        CASE WHEN json_type(d, '$.main') = 'OBJECT' AND json_type(d, '$.main.humidity') IN ('BIGINT', 'UBIGINT')
             THEN TRY_CAST(json_extract(d, '$.main.humidity') AS INTEGER) END AS humidity,
        CASE WHEN json_type(d, '$.weather') = 'ARRAY' THEN json_extract_string(d, '$.weather[0].description') END AS sky_condition,
        CASE WHEN json_type(d, '$.cod') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(d, '$.cod') AS INTEGER) END AS cod
    FROM docs
)
SELECT city, temperature, humidity, sky_condition, CAST(to_timestamp(dt) AS TIMESTAMP) AS actual_weather_time, updated_at
FROM payload WHERE cod = 200 AND city <> '' AND dt IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY city ORDER BY dt DESC, updated_at DESC, "partition" DESC, "offset" DESC) = 1
