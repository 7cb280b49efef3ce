-- Messages the Silver stream drops, with the reason (DuckDB).
WITH decoded AS (
    SELECT "partition", "offset", "timestamp", try(decode(value)) AS s FROM weather_messages
), docs AS (
    SELECT *, CASE WHEN s IS NOT NULL AND json_valid(s) AND json_type(s) = 'OBJECT' THEN s END AS d
    FROM decoded
), payload AS (
    SELECT "partition", "offset", "timestamp", s, d,
        json_extract_string(d, '$.name') AS name,
        CASE WHEN json_type(d, '$.dt') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(d, '$.dt') AS BIGINT) END AS dt,
        CASE WHEN json_type(d, '$.main') = 'OBJECT' AND json_type(d, '$.main.temp') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
             THEN CAST(json_extract(d, '$.main.temp') AS DOUBLE) END AS temp,
        CASE WHEN json_type(d, '$.main') = 'OBJECT' AND json_type(d, '$.main.humidity') IN ('BIGINT', 'UBIGINT')
             THEN TRY_CAST(json_extract(d, '$.main.humidity') AS INTEGER) END AS humidity,
        CASE WHEN json_type(d, '$.weather') = 'ARRAY' THEN json_extract_string(d, '$.weather[0].description') END AS sky,
        CASE WHEN json_type(d, '$.cod') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(d, '$.cod') AS INTEGER) END AS cod
    FROM docs
)
SELECT "partition", "offset",
       CASE WHEN d IS NULL THEN 'unparseable' ELSE 'bad_status' END AS reason,
       CASE WHEN d IS NOT NULL THEN json_extract_string(d, '$.cod') END AS status_text
FROM payload WHERE cod IS DISTINCT FROM 200
