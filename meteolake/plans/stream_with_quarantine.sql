-- Every message of the gated stream with its minute and the minute's verdict (DuckDB).
WITH docs AS (
    SELECT "partition", "offset", date_trunc('minute', "timestamp") AS batch_start,
        CASE WHEN json_valid(try(decode(value))) AND json_type(try(decode(value))) = 'OBJECT' THEN try(decode(value)) END AS d
    FROM weather_messages
), payload AS (
    SELECT "partition", "offset", batch_start, d,
        CASE WHEN json_type(d, '$.name') = 'VARCHAR' THEN json_extract_string(d, '$.name') END AS city,
        CASE WHEN json_type(d, '$.dt') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(d, '$.dt') AS BIGINT) END AS dt,
        CASE WHEN json_type(d, '$.main') = 'OBJECT' AND json_type(d, '$.main.temp') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
             THEN CAST(json_extract(d, '$.main.temp') AS DOUBLE) END AS temperature,
        CASE WHEN json_type(d, '$.main') = 'OBJECT' AND json_type(d, '$.main.humidity') IN ('BIGINT', 'UBIGINT')
             THEN TRY_CAST(json_extract(d, '$.main.humidity') AS INTEGER) END AS humidity,
        CASE WHEN json_type(d, '$.weather') = 'ARRAY' THEN json_extract_string(d, '$.weather[0].description') END AS sky_condition,
        CASE WHEN json_type(d, '$.cod') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(d, '$.cod') AS INTEGER) END AS cod
    FROM docs
), members AS (
    SELECT *, city IS NULL OR temperature IS NULL OR humidity IS NULL OR sky_condition IS NULL
              OR temperature < -70 OR temperature > 70 OR isnan(temperature) AS defective
    FROM payload WHERE d IS NULL OR cod = 200
)
SELECT "partition", "offset", batch_start,
       CASE WHEN bool_or(defective) OVER (PARTITION BY batch_start) THEN 'quarantine' ELSE 'silver' END AS destination,
       city, temperature, humidity, sky_condition, CAST(to_timestamp(dt) AS TIMESTAMP) AS actual_weather_time
FROM members
